"""Helpers for building inputs and comparing results. All test messages and names are synthetic."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidings import schemas
from tidings.scaling.sizes import BROADCAST_BYTES_CONF
from tidings.sources.dataset import TABLE_SCHEMAS
from tidings.sources.streams import Source

START = datetime(2022, 12, 24, 12, tzinfo=UTC)
NO_BROADCASTS = {
    BROADCAST_BYTES_CONF: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

LEXICON = {
    "love": 3.2,
    "great": 3.1,
    "happy": 2.7,
    "kind": 2.4,
    "good": 1.9,
    "pretty": 1.1,
    "okay": 0.293,
    "joke": 0.0,
    "slow": -0.9,
    "no": -1.2,
    "doubt": -1.5,
    "bomb": -2.2,
    "bad": -2.5,
    "fail": -2.5,
    "horrible": -2.5,
    ":)": 2.0,
}
MODIFIERS = [
    ("very", "booster", 0.293),
    ("so", "booster", 0.293),
    ("pretty", "booster", 0.293),
    ("slightly", "booster", -0.293),
    ("not", "negator", 0.0),
    ("never", "negator", 0.0),
    ("without", "negator", 0.0),
    ("no", "negator", 0.0),
]


def at(minutes=0, seconds=0):
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def minute_label(minutes=0):
    """Return the window label for the minute at the given offset from ``START``."""
    return f"{at(minutes):%Y-%m-%d %H:%M:%S}"


def post(post_id, text="", **columns):
    defaults = {"author_id": 1, "created_at": START, "received_at": START, "lang": "en"}
    return {"post_id": post_id, "text": text, **defaults, **columns}


def make_referencing_post(
    post_id, ref_post_id, ref_type="replied_to", text="", **columns
):
    return post(post_id, text, ref_type=ref_type, ref_post_id=ref_post_id, **columns)


def wire_line(text, minutes=0):
    created_at = None if minutes is None else at(minutes).isoformat()
    return json.dumps({"text": text, "created_at": created_at})


def envelope(text, minutes=0, tags=(), **data):
    message = {"text": text, "created_at": at(minutes).isoformat(), **data}
    return json.dumps(
        {"data": message, "matching_rules": [{"tag": tag} for tag in tags]}
    )


def make_line_rows(payloads, first=1):
    """Convert payloads to ``LINES`` rows with arrival times one second apart."""
    return [
        (line_id, at(seconds=line_id), payload)
        for line_id, payload in enumerate(payloads, first)
    ]


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts; missing columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def evaluate_expression(spark, expression_fn, values, data_type="string"):
    """Evaluate a single-column expression on each value and return the results in input order."""
    input_df = create_df(spark, f"place long, value {data_type}", enumerate(values))
    result_df = input_df.select(
        "place", expression_fn(input_df["value"]).alias("result")
    )
    return [result for _, result in collect_sorted_rows(result_df)]


def lines(spark, payloads):
    return create_df(spark, schemas.LINES, make_line_rows(payloads))


def create_posts_df(spark, rows):
    return create_df(spark, schemas.POSTS, rows)


def write_dataset(folder, **tables):
    """Write a Parquet dataset and return its path; unspecified tables are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class StreamInputDir:
    """A streaming source directory; each added file is read as one micro-batch, in order."""

    def __init__(self, folder, schema=schemas.LINES):
        self._folder = Path(folder)
        self._schema = schema
        self._rows = 0
        self._folder.mkdir()
        self.source = Source(str(folder), "parquet", {"maxFilesPerTrigger": "1"})

    def add(self, rows):
        temp_path = self._folder / ".draft"
        pq.write_table(arrow_table(self._schema, rows), temp_path)
        os.utime(temp_path, (at(seconds=self._rows).timestamp(),) * 2)
        temp_path.rename(self._folder / f"{self._rows:06d}.parquet")
        self._rows += len(rows)

    def add_lines(self, *payloads):
        self.add(make_line_rows(payloads, first=self._rows + 1))


def uncommit_last_batch(checkpoint_dir):
    """Delete a checkpoint's latest commit to simulate a failure just before the batch committed."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        (entry.name for entry in commits_dir.iterdir() if entry.name.isdigit()), key=int
    )
    (commits_dir / last_batch_id).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_rows(result, *columns):
    """Collect a DataFrame or Arrow table as a list of tuples, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_sorted_rows(result, *columns):
    """Like ``collect_rows``, but sorted, with nulls first."""
    return sorted(collect_rows(result, *columns), key=_sort_key)


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return (True, [_sort_key(element) for element in value])
    return (value is not None, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def execute(spark, url, sql):
    """Execute a single SQL statement over JDBC."""
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(sql)
    connection.close()


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order and small float differences."""
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    sort_columns = [
        name for name in actual.column_names if name not in float_columns
    ] + float_columns
    for got, wanted in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert all(
            map(_values_match, got, wanted)
        ), f"{sort_columns}: {got} instead of {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
