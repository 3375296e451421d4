"""Intermediate results stored in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next iteration of a loop, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, protects it from executor loss and gives the
optimizer accurate sizes. The application's scratch directory is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidings.folders import ManagedFolder
from tidings.scaling.sizes import Sized, total_bytes
from tidings.session import is_local, setting_unless_set

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], ManagedFolder] = {}
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_dir(spark: SparkSession, label: str) -> ManagedFolder:
    """Return a new directory that all executors can access and that lasts until the application exits."""
    shared_dir = _get_shared_dir(spark)
    app_key = (spark.sparkContext.applicationId, shared_dir)
    if app_key not in _application_dirs:
        _application_dirs[app_key] = ManagedFolder(spark, shared_dir, "tidings")
        _application_dirs[app_key].delete_on_exit()
    return ManagedFolder(spark, _application_dirs[app_key].path, label)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share")


@dataclass(frozen=True)
class Materialized(Sized):
    """A materialized intermediate result and the metrics collected while writing it."""

    count: int
    measures: dict[str, Any]
    folder: ManagedFolder

    def discard(self) -> None:
        """Delete the files early to free storage. ``rows`` must not be used afterwards."""
        self.folder.delete()


def materialize(rows: DataFrame, label: str, **metrics: Column) -> Materialized:
    """Compute ``rows`` once and write them to Parquet, collecting ``metrics`` in the same pass.

    Intermediate shuffle files are cleaned up immediately, since they will not be read again.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, label)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(scratch_dir.delete)
    aggregates = {"_count": F.count("*"), "_size": total_bytes(rows), **metrics}
    observation = Observation()
    observed_df = rows.observe(
        observation, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    with setting_unless_set(spark, SHUFFLE_CLEANUP_CONF, "true"):
        observed_df.write.parquet(scratch_dir.path)
    stats = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir.path)
    return Materialized(
        materialized_df, stats.pop("_size"), stats.pop("_count"), stats, scratch_dir
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete all results that this thread materialized in the block or decorated function."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
