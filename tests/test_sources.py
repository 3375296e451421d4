import pytest

from tests.support import START, at, create_df, collect_sorted_rows
from tidings import schemas
from tidings.sources.dataset import Dataset
from tidings.sources.replay import Replay
from tidings.sources.streams import Source, convert_kafka_to_lines
from tidings.streaming.runtime import start_batches


def line_ids_by_batch(spark, sources, checkpoint_dir):
    batches = []

    def record_line_ids(batch_df, load_id):
        batches.append(
            [line_id for (line_id,) in collect_sorted_rows(batch_df, "line_id")]
        )

    for source in sources:
        start_batches(
            source.lines(spark), record_line_ids, str(checkpoint_dir), once=True
        ).awaitTermination()
    return batches


@pytest.fixture
def capture(spark):
    """Return 90 lines in reverse order, the earliest 60 of which share an arrival timestamp."""
    rows = [
        (line_id, at(max(line_id - 59, 0)), None) for line_id in reversed(range(90))
    ]
    return create_df(spark, schemas.LINES, rows)


def test_replay_preserves_arrival_order_and_splits_tied_timestamps(
    spark, capture, tmp_path
):
    replay = Replay.in_arrival_order(capture, min_parts=3)
    batches = line_ids_by_batch(spark, replay, tmp_path)
    assert sum(batches, []) == list(range(90))
    assert len(batches) == replay.batches == 3
    assert max(map(len, batches)) < 45


@pytest.mark.parametrize(
    ("time", "sizes"), [(at(1), [60, 30]), (START, [90]), (at(99), [90])]
)
def test_replay_splits_at_any_timestamp(spark, capture, tmp_path, time, sizes):
    batches = line_ids_by_batch(spark, Replay.split_at(capture, time), tmp_path)
    assert list(map(len, batches)) == sizes


def test_dataset_reads_multi_file_table_as_batch_and_stream(spark, capture, tmp_path):
    capture.repartition(3).write.parquet(str(tmp_path / "wire_lines.parquet"))
    dataset = Dataset(spark, str(tmp_path))
    assert collect_sorted_rows(dataset.table("wire_lines")) == collect_sorted_rows(
        capture
    )
    batches = line_ids_by_batch(
        spark, [dataset.source("wire_lines")], tmp_path / "progress"
    )
    assert batches == [list(range(90))]


def test_kafka_line_ids_are_unique_across_partitions(spark):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    kafka_df = create_df(
        spark, schema, [(0, 5, START, "é".encode()), (1, 5, START, None)]
    )
    assert collect_sorted_rows(convert_kafka_to_lines(kafka_df)) == [
        (5, START, "é"),
        (2**48 + 5, START, None),
    ]


def test_socket_source_returns_stream_with_line_columns(spark):
    # The stream is never started, so nothing connects to the dummy address.
    lines_df = Source(
        format="socket", options={"host": "relay.example", "port": "9"}
    ).lines(spark)
    assert lines_df.isStreaming and lines_df.columns == schemas.LINES.names
