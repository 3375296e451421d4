"""Helpers for running this package's NumPy and Python code on Arrow batches in Spark workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.scaling.scratch import create_scratch_dir

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]

_PACKAGE_NAME = __name__.partition(".")[0]
_prepared_applications: set[str] = set()


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *cols: Column
) -> Column:
    """Apply ``func`` to batches of ``cols`` as an Arrow UDF that returns one value per row."""
    _prepare(SparkSession.active())
    return F.arrow_udf(lambda *arrays: func(*arrays), return_type)(*cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _prepare(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``func`` returns for each batch, pre-aggregating per partition."""

    def partial_sum(batches: Batches) -> Batches:
        yield to_sparse_batch(sum(map(func, batches), np.zeros(shape)))

    return sum_sparse_entries(
        map_batches(df, partial_sum, "cell long, value double"), shape
    )


def to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    """Return an array's non-zero entries as a batch of ``cell`` (flat index) and ``value``."""
    indices = np.flatnonzero(values)
    return pa.record_batch(
        {"cell": indices, "value": values.ravel()[indices].astype(np.float64)}
    )


def sum_sparse_entries(entries: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum ``to_sparse_batch`` rows into a dense array. ``shape`` bounds the number of rows collected."""
    sums = entries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total


def _prepare(spark: SparkSession) -> None:
    """Ship the package to the workers and lower the Arrow batch size unless it is already configured.

    Spark's 64 MiB default suits narrow rows, but text expands several times over during processing.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId not in _prepared_applications:
        scratch_dir = create_scratch_dir(spark, "library")
        scratch_dir.publish(f"{scratch_dir.name}.zip", _zip_package())
        sc.addPyFile(f"{scratch_dir.uri}/{scratch_dir.name}.zip")
        _prepared_applications.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, module in _iter_modules(files(_PACKAGE_NAME), _PACKAGE_NAME):
            archive.writestr(name, module.read_bytes())
    return buffer.getvalue()


def _iter_modules(
    directory: Traversable, path: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
