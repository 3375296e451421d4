"""JDBC sink for writing job output to a relational database table."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from tidings.scaling.scratch import cached, materialize
from tidings.schemas import LONG, STRING, TIMESTAMP, struct
from tidings.sinks.target import LoadId, get_schema_columns, create_empty_df

MAX_STAGING_ATTEMPTS = 4

_PARTITION_RANGE_OPTIONS = ("partitionColumn", "lowerBound", "upperBound")
_LOAD_LOG_SCHEMA = struct(load_name=STRING, load_number=LONG)
# Sentinel row in the load log, locked by writers and by readers that need a consistent snapshot.
_LOCK_LOAD_ID = LoadId("(lock)")
# The longest string type that every database can compare; Derby has the lowest limit.
_COMPARABLE_TEXT_TYPE = "VARCHAR(32672)"


class DatabaseTable:
    """A JDBC table with atomic, idempotent loads.

    Readers never see a missing table, a partial write or a duplicate batch. Executors write each
    load in parallel to ``NAME_staged``. A single database transaction then copies it to the table
    and records the load in ``NAME_loads``.

    ``options`` are Spark JDBC options, such as ``user``, ``driver`` and ``numPartitions``, and apply
    to every connection. An existing table may have extra database-generated columns. ``serial`` can
    name one of them; it is added as an identity column when this class creates the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
        serial: str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.schema = StructType([field for field in schema if field.name != serial])
        self._serial = serial
        self._options = {**(options or {}), "url": url}
        self._staged = f"{name}_staged"
        self._loads = f"{name}_loads"

    def create(self) -> None:
        """Create the table and its load log if they do not exist, preserving any existing rows."""
        self._writer(create_empty_df(self.spark, self.schema), self.name).mode(
            "ignore"
        ).save()
        log_writer = self._writer(
            create_empty_df(self.spark, _LOAD_LOG_SCHEMA), self._loads
        )
        log_writer.option("createTableColumnTypes", "load_name VARCHAR(255)").mode(
            "ignore"
        ).save()
        if not self._has(_LOCK_LOAD_ID):
            existing_cols = [name.lower() for name in self._query(self.name).columns]
            with self._transaction() as txn:
                if self._serial and self._serial.lower() not in existing_cols:
                    identity_ddl = f"{self._serial} BIGINT GENERATED ALWAYS AS IDENTITY"
                    txn.change(f"ALTER TABLE {self.name} ADD COLUMN {identity_ddl}")
                txn.change(f"INSERT INTO {self._loads} VALUES (?, ?)", *_LOCK_LOAD_ID)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame. Each action queries the database again.

        The read is split into ``numPartitions`` ranges of the serial or timestamp column, by default
        one per core.
        """
        return self._query(self.name, self._spans())

    def read_together(self, queries: Mapping[str, str | None]) -> dict[str, DataFrame]:
        """Push queries down to the database and return their results from one consistent snapshot.

        In a query, ``{table}`` is the table and ``{NAME}`` is a column; ``None`` selects all rows.
        A table with a ``serial`` is append-only, so its snapshot is the rows up to the current maximum
        ID and results are fetched lazily. Otherwise results are fetched while writers are blocked.
        """
        with self._transaction() as txn:
            self._lock(txn)
            column_exprs = {
                field.name: self._comparable(field, txn) for field in self.schema
            }
            snapshot_sql = f"SELECT * FROM {self.name}"
            if self._serial:
                [max_id] = txn.first_row(f"SELECT MAX({self._serial}) FROM {self.name}")
                snapshot_sql += f" WHERE {self._serial} <= {int(max_id or 0)}"

            def fetch(sql: str | None) -> DataFrame:
                query = (
                    sql.format(table=f"({snapshot_sql}) stored", **column_exprs)
                    if sql
                    else snapshot_sql
                )
                result_df = self._query(
                    f"({query}) fetched", {} if sql else self._spans()
                )
                return (
                    result_df
                    if self._serial
                    else materialize(result_df, "fetched").rows
                )

            results = {sql: fetch(sql) for sql in set(queries.values())}
        return {name: results[sql] for name, sql in queries.items()}

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Append rows. Return False if the load was already applied."""
        return self._publish(df, load_id, keep_old=True)

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Overwrite all rows. Return False if the load was already applied."""
        return self._publish(df, load_id, keep_old=False)

    def compact(self) -> None:
        """No-op: the database manages its own storage."""

    def clean_up(self) -> None:
        """No-op: the database retains old versions only while readers need them."""

    def _query(
        self, table: str, partition_options: Mapping[str, str] | None = None
    ) -> DataFrame:
        options = {
            key: value
            for key, value in self._options.items()
            if key not in _PARTITION_RANGE_OPTIONS
        }
        reader = self.spark.read.format("jdbc").options(
            **options | dict(partition_options or {})
        )
        return reader.option("dbtable", table).load()

    def _spans(self) -> dict[str, str]:
        """Return JDBC partitioning options for a parallel read, deriving them if not configured."""
        if "partitionColumn" in self._options:
            return {key: self._options[key] for key in _PARTITION_RANGE_OPTIONS}
        timestamp_cols = [
            field.name for field in self.schema if field.dataType == TIMESTAMP
        ]
        if not (column := self._serial or next(iter(timestamp_cols), None)):
            return {}
        with self._transaction() as txn:
            column_sql = self._serial or txn.quote(column)
            lower, upper = txn.first_row(
                f"SELECT MIN({column_sql}), MAX({column_sql}) FROM {self.name}"
            )
        num_partitions = self._options.get(
            "numPartitions", str(self.spark.sparkContext.defaultParallelism)
        )
        return (
            dict(
                zip(_PARTITION_RANGE_OPTIONS, (column, lower, upper)),
                numPartitions=num_partitions,
            )
            if lower
            else {}
        )

    def _comparable(self, field: StructField, txn: "_Statements") -> str:
        """Return a column's SQL expression that supports GROUP BY and sorts by code point, not locale."""
        quoted_name = txn.quote(field.name)
        if field.dataType != STRING:
            return quoted_name
        if self._options["url"].startswith("jdbc:postgresql:"):
            return f'{quoted_name} COLLATE "C"'
        return f"CAST({quoted_name} AS {_COMPARABLE_TEXT_TYPE})"

    def _lock(self, txn: "_Statements") -> None:
        name_col, number_col = map(txn.quote, _LOAD_LOG_SCHEMA.names)
        txn.change(
            f"UPDATE {self._loads} SET {number_col} = 0 WHERE {name_col} = ?",
            _LOCK_LOAD_ID.name,
        )

    def _publish(self, df: DataFrame, load_id: LoadId | None, keep_old: bool) -> bool:
        if load_id and self._has(load_id):
            return False
        self._stage(df)
        with self._transaction() as txn:
            self._lock(txn)
            columns_sql = ", ".join(map(txn.quote, self.schema.names))
            if not keep_old:
                txn.change(f"DELETE FROM {self.name}")
            txn.change(
                f"INSERT INTO {self.name} ({columns_sql}) SELECT {columns_sql} FROM {self._staged}"
            )
            if load_id:
                name_predicate = f"{txn.quote('load_name')} = ?"
                txn.change(
                    f"DELETE FROM {self._loads} WHERE {name_predicate}", load_id.name
                )
                txn.change(f"INSERT INTO {self._loads} VALUES (?, ?)", *load_id)
        return True

    def _has(self, load_id: LoadId) -> bool:
        with self._transaction() as txn:
            name_col, number_col = map(txn.quote, _LOAD_LOG_SCHEMA.names)
            return (
                txn.count(
                    f"{self._loads} WHERE {name_col} = ? AND {number_col} >= ?",
                    *load_id,
                )
                > 0
            )

    def _stage(self, df: DataFrame) -> None:
        """Write to the staging table, retrying if its row count does not match the DataFrame's.

        Rows are duplicated when an executor is lost after committing but before reporting success.
        """
        with cached(df.select(*get_schema_columns(self.schema))) as staging_df:
            expected_count = staging_df.count()
            for _ in range(MAX_STAGING_ATTEMPTS):
                self._writer(staging_df, self._staged).mode("overwrite").save()
                with self._transaction() as txn:
                    if txn.count(self._staged) == expected_count:
                        return
        raise RuntimeError(f"retried tasks keep writing rows to {self._staged} twice")

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        return df.write.format("jdbc").options(**self._options, dbtable=table)

    @contextmanager
    def _transaction(self) -> Iterator["_Statements"]:
        """Open a transaction on a connection from Spark's own JDBC connection factory."""
        jvm = self.spark._jvm
        spark_sql = self.spark._jvm.org.apache.spark.sql
        scala_options = jvm.PythonUtils.toScalaMap(
            self._options | {"dbtable": self.name}
        )
        jdbc_options = spark_sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        dialect = spark_sql.jdbc.JdbcDialects.get(self._options["url"])
        connection = dialect.createConnectionFactory(jdbc_options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield _Statements(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class _Statements:
    """Executes parameterized SQL on a single JDBC connection."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def quote(self, column: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{column}{quote_char}"

    def change(self, sql: str, *params: object) -> int:
        return self._prepare(sql, params).executeLargeUpdate()

    def count(self, from_clause: str, *params: object) -> int:
        return int(self.first_row(f"SELECT COUNT(*) FROM {from_clause}", *params)[0])

    def first_row(self, sql: str, *params: object) -> list[str | None]:
        result_set = self._prepare(sql, params).executeQuery()
        result_set.next()
        column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
        return [result_set.getString(index) for index in column_indexes]

    def _prepare(self, sql: str, params: tuple) -> JavaObject:
        statement = self._connection.prepareStatement(sql)
        for position, value in enumerate(params, start=1):
            statement.setObject(position, value)
        return statement
