"""Tests that tasks failing after emitting their rows, as on executor loss, do not affect results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tidings.scaling.ordering import number_rows
from tidings.scaling.scratch import materialize
from tidings.schemas import LONG, struct
from tidings.sinks.tables import Table

ROW_COUNT = 50_000


@pytest.fixture
def flaky(spark):
    """Return a range DataFrame whose tasks fail on the first attempt after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return spark.range(ROW_COUNT, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_materialize_metrics_do_not_double_count_retried_tasks(flaky):
    materialized = materialize(flaky, "numbers", total=F.sum("id"))
    assert materialized.count == materialized.rows.count() == ROW_COUNT
    assert materialized.measures["total"] == sum(range(ROW_COUNT))


def test_append_writes_rows_exactly_once_after_retries(spark, flaky, tmp_path):
    table = Table(spark, str(tmp_path), struct(id=LONG))
    table.append(flaky)
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(ROW_COUNT)]


def test_row_numbers_have_no_gaps_after_retries(flaky):
    numbered_df = number_rows(flaky, "position", [F.desc("id")])
    assert collect_sorted_rows(numbered_df) == [
        (i, ROW_COUNT - i) for i in range(ROW_COUNT)
    ]
