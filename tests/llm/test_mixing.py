from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tidings.llm import mixing


def create_source_docs(spark, counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, None, None, source, doc_id % 13 or None)
        for doc_id, source in enumerate(sources)
    ]
    return create_df(spark, DOCUMENTS, rows)


def max_share_deviation(schedule, weights):
    """Return the largest deviation of any source from its target slot count over all schedule prefixes."""
    total_weight = sum(weights.values())
    counts = Counter()
    max_deviation = 0
    for num_slots, source in enumerate(schedule, start=1):
        counts[source] += 1
        lags = (
            Fraction(weight * num_slots, total_weight) - counts[name]
            for name, weight in weights.items()
        )
        max_deviation = max(max_deviation, *map(abs, lags))
    return max_deviation


@given(st.lists(st.integers(1, 60), min_size=1, max_size=9))
def test_share_deviation_stays_below_one_block(shares):
    schedule = mixing.earliest_deadline_first(shares).tolist()
    assert max_share_deviation(schedule, dict(enumerate(shares))) < 1


def test_converts_weights_to_exact_integer_shares():
    assert mixing.to_integer_shares({"b": 0.3, None: 0.15, "a": 0.55, "c": 0}) == {
        "a": 11,
        "b": 6,
        None: 3,
    }
    for weights in ({"a": -1}, {"a": 1, "b": 1e-9}):
        with pytest.raises(ValueError):
            mixing.to_integer_shares(weights)
    assert mixing.quantise_weights({"a": 1, "b": 1e-9}, steps=100) == {"a": 100, "b": 1}


def test_weights_cover_requested_amounts():
    amounts = {"a": 10**9, "b": 12_345_678, "c": 1}
    weights, total = mixing.amounts_to_weights(amounts)
    step = total // sum(weights.values())
    assert all(0 <= step * weights[name] - amounts[name] < step for name in amounts)


def test_every_prefix_of_mix_matches_target_weights(spark, both_join_ways):
    counts = {"hot": 400, "small": 7, None: 60, "unwanted": 5}
    weights = {"hot": 5, "small": 3, None: 2}
    docs = with_conflicting_columns(
        create_source_docs(spark, counts), "Position", "share"
    )
    mixed = mixing.mix(docs, weights, total=330, block_size=3)
    rows = collect_sorted_rows(
        mixed, "position", "slot", "source", "epoch", "doc_id", "share"
    )
    sampled = [row for row in rows if row[0] is not None]
    assert [row[:2] for row in sampled] == [
        (position, position // 3) for position in range(330)
    ]
    assert all(row[2] == sampled[row[1] * 3][2] for row in sampled)
    assert max_share_deviation([row[2] for row in sampled[::3]], weights) < 1
    assert {row[4:] for row in rows} == {(doc_id, "extra") for doc_id in range(472)}
    small_source_rows = [row[3:5] for row in sampled if row[2] == "small"]
    assert [epoch for epoch, _ in small_source_rows] == [i // 7 for i in range(99)]
    assert len(set(small_source_rows)) == 99


def test_size_based_blocks_assign_documents_by_start_offset(spark):
    docs = create_source_docs(spark, {"a": 150, "b": 20})
    weights = {"a": 0.75, "b": 0.25}
    mixed = mixing.mix(docs, weights, total=800, block_size=10, size=F.col("n_chars"))
    sampled = collect_sorted_rows(
        mixed.where("slot IS NOT NULL"), "position", "source", "n_chars"
    )
    schedule = [name for _ in range(20) for name in "aaab" for _ in range(10)]
    for name in weights:
        positions = [i for i, source in enumerate(schedule) if source == name]
        offset = 0
        for position, _, size in (row for row in sampled if row[1] == name):
            assert position == positions[offset]
            offset += size or 1
        assert offset >= len(positions)


def test_samples_each_row_at_most_once_when_repeat_is_disabled(spark):
    docs = create_source_docs(spark, {"a": 10, "b": 1})
    mixed = mixing.mix(
        docs.union(docs), {"a": 1, "b": 1, "absent": 1}, total=30, repeat=False
    )
    assert collect_sorted_rows(
        mixed.groupBy("source").agg(F.count("*"), F.count("slot"))
    ) == [
        ("a", 20, 10),
        ("b", 2, 2),
    ]


def test_mix_order_is_independent_of_partitioning(spark):
    docs = create_source_docs(spark, {"a": 50, "b": 30})
    baseline, repartitioned = (
        mixing.mix(df, {"a": 1, "b": 2}, 70) for df in (docs, docs.repartition(5))
    )
    assert collect_sorted_rows(baseline) == collect_sorted_rows(repartitioned)


def test_empty_input_returns_empty_mix(spark):
    docs = create_source_docs(spark, {})
    assert (
        collect_sorted_rows(mixing.mix(docs, mixing.source_sizes(docs), total=0)) == []
    )
