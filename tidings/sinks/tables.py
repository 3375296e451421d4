"""Parquet tables that support append, replace and upsert alongside concurrent readers.

Spark's ``append`` mode duplicates rows when a batch is replayed, and ``overwrite`` makes the table
temporarily unavailable. Each write therefore goes to a new folder of plain Parquet and is committed
by a small versioned manifest that lists the folder. A table supports one writer at a time.
"""

import json
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidings.folders import Folder, ManagedFolder
from tidings.functions.times import utc_date
from tidings.scaling.joins import lookup_join
from tidings.scaling.ordering import assign_sequential_ids
from tidings.scaling.scratch import temporary_results
from tidings.scaling.sizes import Sized
from tidings.schemas import BOOLEAN, LONG, struct
from tidings.sinks.target import LoadId, Target, get_schema_columns, create_empty_df

RETAINED_VERSIONS = 12
COMPACT_FOLDERS = 16
COMPACT_BYTES = 512 * 1024**2

_MANIFESTS_DIR = "_manifests"
# Including the oldest folder may increase the size of a compaction by at most this factor.
_GROWTH_FACTOR = 2.5


@dataclass(frozen=True)
class Manifest:
    """A table snapshot: its data folders and the last committed number for each load name."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    last_id: int = 0

    @classmethod
    def newest(cls, manifests_dir: Folder) -> "Manifest":
        name = manifests_dir.last_name("[0-9]*.json")
        data = json.loads(manifests_dir.read_text(name)) if name else {}
        return cls(**{f.name: data[f.name] for f in fields(cls) if f.name in data})

    @property
    def file_name(self) -> str:
        return f"{self.version:010d}.json"

    def has(self, load_id: LoadId | None) -> bool:
        return (
            load_id is not None and self.loads.get(load_id.name, -1) >= load_id.number
        )

    def folders_of(self, partitions: Collection[str] | None) -> list[str]:
        return [
            name
            for name in self.folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]


class Table:
    """A table with a declared schema, stored in a folder on a shared file system.

    If ``part`` is given, rows are partitioned by that expression and partitions can be read
    individually. If ``serial`` is given, that column is filled with consecutive ids starting at 1.

    Writes never modify existing files; use ``compact`` to merge small folders. Superseded data is
    retained for readers for ``kept_versions`` more writes or until ``clean_up``, and is then deleted
    if this instance wrote it. ``unused_folders`` lists the folders orphaned by earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
        serial: str | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key: list[str] = []
        self._part = part
        self._serial = serial
        self._kept_versions = kept_versions
        self._folder = Folder(spark, self.path)
        self._manifests = self._folder.child(_MANIFESTS_DIR)
        self._sizes: dict[str, int] = {}
        self._delete_own: dict[str, Callable[[], object]] = {}
        self._retired: deque[set[str]] = deque()

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        if not self.exists():
            self._commit(Manifest(), [])

    def exists(self) -> bool:
        return self._current().version > 0

    def has(self, load_id: LoadId) -> bool:
        """Return whether the load has already been committed."""
        return self._current().has(load_id)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot isolated from later writes, optionally pruned to ``partitions``."""
        return self._rows_of(self._current().folders_of(partitions))

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Append rows in a new folder. Return False if the load was already committed."""
        return self._add(df, load_id, keep_old=True)

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> bool:
        """Overwrite the table with ``df``, which may be derived from its current rows.

        Return False if the load was already committed.
        """
        return self._add(df, load_id, keep_old=False)

    def compact(
        self, min_folders: int = COMPACT_FOLDERS, max_bytes: float = COMPACT_BYTES
    ) -> None:
        """Compact each partition's newest folders if at least ``min_folders`` are of similar size.

        Each call rewrites at most ``max_bytes``, so it is cheap enough to run between micro-batches.
        A folder is compacted again only once newer data has grown to roughly the same size.
        """
        manifest = self._current()
        folders_by_partition = defaultdict(list)
        to_compact = set()
        for name in reversed(manifest.folders):
            folders_by_partition[_parse_partition_value(name)].append(name)
        for names in (
            names
            for names in folders_by_partition.values()
            if len(names) >= min_folders
        ):
            cumulative_bytes = [0, *accumulate(map(self._size, names))]
            for count in range(len(names), min_folders - 1, -1):
                if cumulative_bytes[count] <= min(
                    max_bytes, _GROWTH_FACTOR * cumulative_bytes[count - 1]
                ):
                    to_compact.update(names[:count])
                    max_bytes -= cumulative_bytes[count]
                    break
        if to_compact:
            compacted_df = self._rows_of(sorted(to_compact)).hint("rebalance")
            unchanged = [name for name in manifest.folders if name not in to_compact]
            self._commit(
                manifest, unchanged + self._write(compacted_df, manifest.version + 1)
            )

    def clean_up(self, keep: int = 0) -> None:
        """Delete superseded files written by this instance, retaining the last ``keep`` versions."""
        while len(self._retired) > keep:
            for name in self._retired.popleft():
                self._sizes.pop(name, None)
                if delete := self._delete_own.pop(name, None):
                    delete()

    def unused_folders(self) -> list[str]:
        """List unreferenced folders, which the owner can delete while the table is not in use."""
        on_disk = self._folder.names()
        if self._part is not None:
            on_disk = [
                f"{parent}/{name}"
                for parent in on_disk
                for name in self._folder.child(parent).names()
            ]
        unused = set(on_disk) - set(self._current().folders)
        return [f"{self.path}/{name}" for name in sorted(unused)]

    @temporary_results()
    def _add(self, df: DataFrame, load_id: LoadId | None, keep_old: bool) -> bool:
        manifest = self._current()
        if manifest.has(load_id):
            return False
        if self._serial:
            without_id_df = df.select(
                [name for name in self.schema.names if name != self._serial]
            )
            df, last_id = assign_sequential_ids(
                without_id_df, self._serial, manifest.last_id
            )
            manifest = replace(manifest, last_id=last_id)
        new_folders = self._write(df, manifest.version + 1)
        self._commit(
            manifest,
            manifest.folders + new_folders if keep_old else new_folders,
            load_id,
        )
        return True

    def _current(self) -> Manifest:
        manifest = Manifest.newest(self._manifests)
        if manifest.version and manifest.key != self.key:
            raise ValueError(f"{self.path} has the key {manifest.key}, not {self.key}")
        return manifest

    def _size(self, folder: str) -> int:
        if folder not in self._sizes:
            self._sizes[folder] = self._folder.child(folder).size()
        return self._sizes[folder]

    def _rows_of(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders, self.schema)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _write(self, df: DataFrame, version: int) -> list[str]:
        """Stage rows in new folders that are not yet visible to readers, and return their names."""
        folder = ManagedFolder(self.spark, self.path, f"v{version:010d}")
        output_df = self._as_stored(df, version)
        if self._part is None:
            output_df.write.parquet(folder.path)
            delete_callbacks = {folder.name: folder.delete}
        else:
            # Rebalancing coalesces each small partition into one file and splits large ones.
            partitioned_df = output_df.withColumn("part", self._part).hint(
                "rebalance", "part"
            )
            partitioned_df.write.partitionBy("part").parquet(folder.path)
            delete_callbacks = {
                f"{folder.name}/{name}": partial(folder.delete, name)
                for name in folder.names()
            }
        self._delete_own.update(delete_callbacks)
        return list(delete_callbacks)

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        return df.select(*get_schema_columns(self.schema))

    def _commit(
        self, previous: Manifest, folders: list[str], load_id: LoadId | None = None
    ) -> None:
        loads = previous.loads | ({load_id.name: load_id.number} if load_id else {})
        manifest = Manifest(
            previous.version + 1, folders, loads, self.key, previous.last_id
        )
        name = manifest.file_name
        content = json.dumps(asdict(manifest)).encode()
        self._delete_own[name] = self._manifests.publish(name, content)
        self._retired.append({previous.file_name, *previous.folders} - set(folders))
        self.clean_up(self._kept_versions)


class KeyedTable(Table):
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    The ``part`` expression must yield the same partition for every write of a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        **kwargs,
    ):
        super().__init__(spark, path, schema, **kwargs)
        self.key = list(key)
        self._stored_schema = StructType(
            [*schema, *struct(_version=LONG, _removed=BOOLEAN)]
        )

    def read(
        self, partitions: Collection[str] | None = None, among: Sized | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` and keys in ``among``."""
        folders = self._current().folders_of(partitions)
        changelog_df = self._scan(folders, self._stored_schema)
        if among is not None and folders:
            join_key = F.struct(*among.rows.columns).alias("_wanted")
            keys = Sized(among.rows.select(join_key).distinct(), among.size)
            changelog_df = lookup_join(
                changelog_df.select("*", join_key), keys, ["_wanted"], "left_semi"
            )
        needs_dedup = len(folders) > len(set(map(_parse_partition_value, folders)))
        latest_df = self._latest(changelog_df) if needs_dedup else changelog_df
        return latest_df.where(~F.col("_removed")).select(*self.schema.names)

    def upsert(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        remove_if: Column | None = None,
    ) -> bool:
        """Upsert rows, deleting keys where ``remove_if`` is true. Keys in ``df`` must be unique."""
        if remove_if is not None:
            df = df.withColumn("_removed", remove_if)
        return self.append(df, load_id)

    def state(self) -> Manifest:
        """Return the current manifest, which can later be passed to ``upserts_since``."""
        return self._current()

    def upserts_since(self, snapshot: Manifest) -> DataFrame:
        """Return the latest change per key since an earlier ``state``, with its ``_removed`` flag.

        Older rows are not read. The table must not have been replaced or compacted in the meantime.
        """
        current_folders = set(self._current().folders)
        snapshot_folders = set(snapshot.folders)
        if not snapshot_folders <= current_folders:
            raise ValueError(
                f"{self.path} was rewritten after version {snapshot.version}"
            )
        return self._latest(
            self._scan(sorted(current_folders - snapshot_folders), self._stored_schema)
        )

    def _rows_of(self, folders: Sequence[str]) -> DataFrame:
        """Return the latest row per key, keeping tombstones only while they may mask older rows."""
        latest_df = self._latest(self._scan(folders, self._stored_schema))
        partition_folders = self._current().folders_of(
            set(map(_parse_partition_value, folders))
        )
        return (
            latest_df.where(~F.col("_removed"))
            if len(folders) == len(partition_folders)
            else latest_df
        )

    def _latest(self, changelog_df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in (*self.schema.names, "_removed") if name not in self.key
        ]
        agg_exprs = [F.max_by(name, "_version").alias(name) for name in value_columns]
        return changelog_df.groupBy(*self.key).agg(*agg_exprs)

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        is_removed = (
            F.col("_removed").eqNullSafe(True)
            if "_removed" in df.columns
            else F.lit(False)
        )
        return df.select(
            *get_schema_columns(self.schema),
            F.lit(version).cast(LONG).alias("_version"),
            is_removed.alias("_removed"),
        )


class DailyTable(Table):
    """A table partitioned by the UTC date of ``created_at``, for per-day reads and deletes."""

    # This sorts lexicographically after every date, so it never falls before a cutoff day.
    _UNDATED = "undated"

    def __init__(self, spark: SparkSession, path: str, schema: StructType, **kwargs):
        day = F.coalesce(utc_date("created_at").cast("string"), F.lit(self._UNDATED))
        super().__init__(spark, path, schema, part=day, **kwargs)

    def read_day(self, day: date | None) -> DataFrame:
        """Read only the partition for ``day``, or the null-timestamp partition if it is None."""
        return self.read({str(day or self._UNDATED)})

    def read_before(self, day: date) -> DataFrame:
        """Read all rows dated before ``day``, each with the table ``_version`` that added it."""
        stored_schema = StructType([*self.schema, *struct(_version=LONG)])
        folders = [
            name
            for name in self._current().folders
            if _parse_partition_value(name) < str(day)
        ]
        return self._scan(folders, stored_schema)

    def drop_before(self, day: date) -> None:
        """Drop partitions before ``day`` without rewriting the rest. Undated rows are retained."""
        manifest = self._current()
        retained = [
            name
            for name in manifest.folders
            if _parse_partition_value(name) >= str(day)
        ]
        if retained != manifest.folders:
            self._commit(manifest, retained)

    def _as_stored(self, df: DataFrame, version: int) -> DataFrame:
        return (
            super()
            ._as_stored(df, version)
            .withColumn("_version", F.lit(version).cast(LONG))
        )


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]


def open_existing_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Open the table at ``path`` for reading, as a ``KeyedTable`` if its manifest has a key."""
    key = Manifest.newest(Folder(spark, path).child(_MANIFESTS_DIR)).key
    return KeyedTable(spark, path, schema, key) if key else Table(spark, path, schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current snapshot of the table at ``path``."""
    return open_existing_table(spark, path, schema).read()


def open_target(
    spark: SparkSession, target: str | Target, schema: StructType
) -> Target:
    """Return the given target, or the Parquet table at the given path, creating it if needed."""
    table = Table(spark, target, schema) if isinstance(target, str) else target
    table.create()
    return table
