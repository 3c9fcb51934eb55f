"""Lake tables with atomic writes.

Overwriting a Parquet directory deletes the old table before the new one is complete, so every write
is first staged in its own directory. A ``PlainTable`` then renames that directory into place, so
any tool can read it. A ``Table`` leaves it where it is and commits a manifest of the current
directories, which also gives readers snapshot isolation and makes writes incremental.
Files are never deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from serieslake.session import materialize, get_int_setting
from serieslake.sources.files import CSV_OPTIONS, Folder

Check = Callable[[DataFrame], None]
CommitMetadata = Mapping[str, str | int | float | None]

MOST_WRITES = 12
CSV_CELLS_SETTING = "spark.serieslake.csvCellsPerFile"
DEFAULT_CSV_CELLS = 2_000_000

_WRITE_COLUMN = "write_id"
_DELETED = "_deleted"
_DESCRIPTION = "_table.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        **CSV_OPTIONS,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class PlainTable:
    """A single-writer Parquet or CSV table whose directory contains only the current rows.

    Uncommitted and superseded writes are kept in the sibling ``_writes`` directory. An overwrite
    takes two renames, so readers never see a mix of old and new data, but in-flight scans must be
    retried. If a writer crashes between the renames, the next table access completes the swap.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        parent, separator, self._name = self.path.rpartition("/")
        self._parent = Folder(spark, parent if separator else ".")
        self._writes = f"_writes/{self._name}"

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        self._swap_in_ready()
        return self._parent.has(f"{self._name}/{_DESCRIPTION}")

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._description(self._name)["notes"] if self.exists() else {}

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and uncommitted writes, for manual cleanup."""
        return [
            f"{self._parent.path}/{self._writes}/{name}"
            for name in self._parent.names(self._writes)
        ]

    def column_names(self) -> list[str]:
        """Return the column names as originally written."""
        return StructType.fromJson(self._description(self._name)["schema"]).names

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows, using the stored schema by default."""
        if not self.exists():
            raise FileNotFoundError(f"no complete table at {self.path}")
        return self._scan(self._name, schema)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self.publish(self.stage(rows, notes))

    def stage(self, rows: DataFrame, notes: CommitMetadata | None = None) -> str:
        """Write ``rows`` to a staging directory and return its name, for reading or publishing."""
        if not self.exists() and self._parent.names(self._name):
            raise FileExistsError(
                f"{self.path} holds files that are not a table of this library"
            )
        staging_dir = f"{self._writes}/staged-{uuid.uuid4().hex}"
        options = _write_options(rows, self.file_format)
        rows.write.save(
            f"{self._parent.path}/{staging_dir}", self.file_format, **options
        )
        metadata = {
            "format": self.file_format,
            "schema": rows.schema.jsonValue(),
            "notes": dict(notes or {}),
        }
        self._parent.create_text(f"{staging_dir}/{_DESCRIPTION}", json.dumps(metadata))
        return staging_dir

    def read_staged(self, staging_dir: str) -> DataFrame:
        """Read a staged write that has not been committed yet."""
        return self._scan(staging_dir)

    def publish(self, staging_dir: str) -> None:
        """Commit a staged write, replacing the table's contents."""
        self._parent.rename(staging_dir, f"{self._writes}/ready")
        self._swap_in_ready()

    def _swap_in_ready(self) -> None:
        if self._parent.has(f"{self._writes}/ready"):
            if self._parent.has(self._name):
                self._parent.rename(
                    self._name, f"{self._writes}/superseded-{uuid.uuid4().hex}"
                )
            self._parent.rename(f"{self._writes}/ready", self._name)

    def _description(self, folder: str) -> dict:
        return json.loads(self._parent.read_text(f"{folder}/{_DESCRIPTION}"))

    def _scan(self, folder: str, schema: StructType | str | None = None) -> DataFrame:
        metadata = self._description(folder)
        schema = schema or _disambiguate_column_names(
            StructType.fromJson(metadata["schema"])
        )
        reader = self.spark.read.options(**_FORMAT_OPTIONS[metadata["format"]])
        return reader.load(f"{self._parent.path}/{folder}", metadata["format"], schema)


@dataclass(frozen=True)
class Version:
    """The manifest of one ``Table`` snapshot. Version 0 is the table before its first write."""

    number: int = 0
    file_format: str = "parquet"
    schema: dict | None = None
    partition_by: str | None = None
    keys: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)
    has_deletions: bool = False
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        """The distinct write IDs in this version, oldest first."""
        return list(dict.fromkeys(map(_get_write_id, self.folders)))


class Table:
    """A versioned, single-writer Parquet or CSV table that supports appends and upserts.

    Both operations only add files. Reads resolve the latest rows per key (merge-on-read), and
    small recent writes are compacted once the table has more than ``MOST_WRITES`` writes.

    ``partition_by`` names a low-cardinality integer or date column, such as the year; rows with
    the same keys must be in the same partition. ``notes`` is metadata committed with the rows,
    which lets a job record its progress atomically.

    Each task writes its own file, so ``rows.repartition(n)`` produces ``n`` files. Partitions are
    already well sized after a scan or a shuffle. When they are not, e.g. after a selective filter,
    ``rebalance`` adds a shuffle to avoid small files; partitioned tables do this by default.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        rebalance: bool | None = None,
    ):
        self.spark = spark
        self.partition_by = partition_by
        self.file_format = file_format
        self.rebalance = rebalance
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._writes = Folder(spark, f"{self.path}/_writes")

    def version(self) -> Version:
        """Return the latest committed version.

        Version numbers are contiguous, so a galloping search finds it without listing the
        thousands of manifests that a streaming job produces.
        """
        number, stride = 0, 1
        while stride:
            if self._folder.has(_version_file(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        if not number:
            return Version(file_format=self.file_format, partition_by=self.partition_by)
        return Version(**json.loads(self._folder.read_text(_version_file(number))))

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._folder.has(_version_file(1))

    def notes(self) -> dict:
        """Return the accumulated commit metadata."""
        return self.version().notes

    def layout(self) -> str | None:
        """Return the partition column of the stored table, if any."""
        return self.version().partition_by

    def size(self) -> int:
        """Return the size of the latest snapshot in bytes."""
        return sum(map(self._writes.size, self.version().folders))

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted write directories, removable once no reader uses them."""
        active = self.version().writes
        return [
            f"{self._writes.path}/{name}"
            for name in self._writes.names()
            if name not in active
        ]

    def read(self, filter_df: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame.

        ``filter_df`` contains a subset of the key and partition columns. If given, the read is
        pruned to the partitions and rows that match one of its rows, using null-safe equality.
        """
        version = self.version()
        folders = version.folders
        if filter_df is not None and version.partition_by in filter_df.columns:
            values = filter_df.select(version.partition_by).distinct().collect()
            folders = _get_partition_folders(version, [value for (value,) in values])
        rows = self._scan(version, folders)
        if filter_df is not None:
            keys_df = filter_df.distinct().toDF(
                *(f"_wanted_{name}" for name in filter_df.columns)
            )
            join_conditions = [
                F.col(name).eqNullSafe(F.col(f"_wanted_{name}"))
                for name in filter_df.columns
            ]
            rows = rows.join(keys_df, join_conditions, "left_semi")
        return _resolve_current_rows(rows, version)

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the table with ``rows``.

        ``check`` validates the staged rows before they become visible. If it raises, the commit
        is aborted and the table is unchanged.
        """
        number = self.version().number + 1
        schema = rows.schema.jsonValue()
        empty_version = Version(
            number, self.file_format, schema, self.partition_by, notes=dict(notes or {})
        )
        staged = self._with_write(empty_version, rows)
        if check:
            check(_resolve_current_rows(self._scan(staged, staged.folders), staged))
        self._publish(staged)

    def trim(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        whole: Collection,
        partly: Collection,
    ) -> None:
        """Keep the partitions in ``whole`` as is, filter those in ``partly`` and drop the rest."""
        base = self.version()
        rows = filter_fn(
            _resolve_current_rows(
                self._scan(base, _get_partition_folders(base, partly)), base
            )
        )
        staged = replace(
            base, number=base.number + 1, folders=_get_partition_folders(base, whole)
        )
        self._publish(self._with_write(staged, rows))

    def append(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        unless: Sequence[str] = (),
    ) -> None:
        """Append ``rows``, skipping any whose ``unless`` key already exists in their partition."""
        if unless and self.exists():
            rows = materialize(rows)
            existing_df = self.read(
                rows.select(*unless, *filter(None, [self.partition_by]))
            )
            rows = rows.join(
                existing_df.select(*unless), list(unless), "left_anti"
            ).select(*rows.columns)
        self._add(rows, notes)

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        notes: CommitMetadata | None = None,
        delete: DataFrame | None = None,
        newest_by: Sequence[str] = (),
    ) -> None:
        """Upsert ``changes_df``, replacing all existing rows with the same keys (null-safe).

        An existing row takes precedence if its ``newest_by`` values are greater. Existing rows
        whose keys appear in ``delete`` are deleted unconditionally in the same commit.
        """
        if delete is not None:
            tombstones_df = delete.withColumn(_DELETED, F.lit(True))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add(changes_df, notes, keys=list(keys), newest_by=list(newest_by))

    def compact(self) -> None:
        """Compact all writes into one, so that reads need no shuffle."""
        base = self.version()
        self._publish(
            self._gathered(replace(base, number=base.number + 1), base.writes)
        )

    def _add(
        self, rows: DataFrame, notes: CommitMetadata | None, **key_columns: list[str]
    ) -> None:
        base = self.version()
        schema = rows.drop(_DELETED).schema.jsonValue()
        notes = {**base.notes, **(notes or {})}
        staged = replace(
            base, number=base.number + 1, schema=schema, notes=notes, **key_columns
        )
        has_deletions = base.has_deletions or _DELETED in rows.columns
        staged = self._with_write(replace(staged, has_deletions=has_deletions), rows)
        if len(staged.writes) > MOST_WRITES:
            # Compaction skips older writes as long as each is larger than all later ones combined.
            sizes = [self._writes.size(write_id) for write_id in staged.writes]
            small_indices = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            staged = self._gathered(staged, staged.writes[next(small_indices, -2) :])
        self._publish(staged)

    def _gathered(self, version: Version, write_ids: list[str]) -> Version:
        """Return ``version`` with its trailing writes, ``write_ids``, compacted into one."""
        older_folders = [
            folder
            for folder in version.folders
            if _get_write_id(folder) not in write_ids
        ]
        rows = self._scan(version, version.folders[len(older_folders) :])
        # Tombstones must be retained as long as older writes remain.
        rows = (
            _get_latest_per_key(rows, version).drop(_WRITE_COLUMN)
            if older_folders
            else _resolve_current_rows(rows, version)
        )
        return self._with_write(
            replace(version, folders=older_folders), rows, rebalance=True
        )

    def _with_write(
        self, version: Version, rows: DataFrame, rebalance: bool = False
    ) -> Version:
        """Write ``rows`` to a new directory and return an uncommitted version that includes it."""
        write_id = f"{_WRITE_COLUMN}={version.number:012d}-{uuid.uuid4().hex}"
        writer = _create_writer(rows, version.partition_by, rebalance or self.rebalance)
        options = _write_options(rows, version.file_format)
        writer.save(f"{self._writes.path}/{write_id}", version.file_format, **options)
        new_folders = [write_id]
        if version.partition_by:
            new_folders = [
                f"{write_id}/{entry}"
                for entry in self._writes.names(write_id)
                if "=" in entry
            ]
        return replace(version, folders=version.folders + new_folders)

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        if not version.number:
            raise FileNotFoundError(f"no complete table at {self.path}")
        schema = StructType.fromJson(version.schema).add(_WRITE_COLUMN, "string")
        if version.has_deletions:
            schema.add(_DELETED, "boolean")
        options = {
            "basePath": self._writes.path,
            **_FORMAT_OPTIONS[version.file_format],
        }
        paths = [f"{self._writes.path}/{folder}" for folder in folders]
        return self.spark.read.load(paths, version.file_format, schema, **options)

    def _publish(self, version: Version) -> None:
        """Commit ``version``. Raises ``FileExistsError`` if a concurrent writer committed first."""
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )


class DeltaTable:
    """A Delta Lake table supporting reads and full overwrites. Requires the Delta Lake package."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        rebalance: bool | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self.rebalance = rebalance

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return Folder(self.spark, self.path).has("_delta_log")

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        if not self.exists():
            return {}
        commit = self.spark.sql(f"DESCRIBE HISTORY delta.`{self.path}` LIMIT 1").first()
        return json.loads(commit["userMetadata"] or "{}")

    def layout(self) -> str | None:
        """Return the partition column of the stored table, if any."""
        return next(iter(self._detail("partitionColumns")), None)

    def size(self) -> int:
        """Return the size of the latest snapshot in bytes."""
        return self._detail("sizeInBytes")

    def _detail(self, name: str):
        return self.spark.sql(f"DESCRIBE DETAIL delta.`{self.path}`").first()[name]

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.spark.read.load(self.path, "delta")

    def replace(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        check: Check | None = None,
    ) -> None:
        """Overwrite the table with ``rows`` in a single commit; see ``Table.replace``."""
        if check:
            check(rows)
        options = {
            "overwriteSchema": "true",
            "userMetadata": json.dumps(dict(notes or {})),
        }
        writer = _create_writer(rows, self.partition_by, self.rebalance)
        writer.save(self.path, "delta", "overwrite", **options)


def _get_latest_per_key(rows: DataFrame, version: Version) -> DataFrame:
    """Return each key's latest tombstone, if any, and the latest rows among those written since."""
    if not version.keys or len(version.writes) < 2:
        return rows
    keys = list(dict.fromkeys(filter(None, [*version.keys, version.partition_by])))
    write_id, conditions = F.col(_WRITE_COLUMN), []
    if version.has_deletions:
        tombstone_write_id = F.when(F.col(_DELETED), write_id).otherwise("")
        conditions.append(
            write_id >= F.max(tombstone_write_id).over(Window.partitionBy(*keys))
        )
        keys.append(_DELETED)
    latest_window = Window.partitionBy(*keys).orderBy(
        *map(F.desc, [*version.newest_by, write_id])
    )
    for condition in (*conditions, F.rank().over(latest_window) == 1):
        rows = rows.withColumn("_stays", condition).filter("_stays").drop("_stays")
    return rows


def _resolve_current_rows(rows: DataFrame, version: Version) -> DataFrame:
    rows = _get_latest_per_key(rows, version)
    if version.has_deletions:
        rows = rows.filter(F.isnull(_DELETED))
    return rows.select(*StructType.fromJson(version.schema).names)


def _disambiguate_column_names(schema: StructType) -> StructType:
    """Append the column index to case-insensitive duplicate names, as Spark's CSV reader does."""
    counts = Counter(name.lower() for name in schema.names)
    return StructType(
        [
            (
                StructField(f"{col.name}{i}", col.dataType)
                if counts[col.name.lower()] > 1
                else col
            )
            for i, col in enumerate(schema)
        ]
    )


def _get_write_id(folder: str) -> str:
    return folder.split("/")[0]


def _get_partition_folders(version: Version, values: Collection) -> list[str]:
    """Return the directories for the given partition values."""
    names = {
        f"{version.partition_by}={_NULL_PARTITION if value is None else value}"
        for value in values
    }
    return [folder for folder in version.folders if folder.split("/")[-1] in names]


def _version_file(number: int) -> str:
    return f"_versions/{number:012d}.json"


def _write_options(rows: DataFrame, file_format: str) -> dict:
    """Return the writer options, capping rows per CSV file as multiline CSV is not splittable."""
    options = _FORMAT_OPTIONS[file_format]
    spark = rows.sparkSession
    if file_format != "csv":
        return options
    max_rows = max(
        get_int_setting(spark, CSV_CELLS_SETTING, DEFAULT_CSV_CELLS)
        // len(rows.columns),
        1,
    )
    session_limit = get_int_setting(spark, "spark.sql.files.maxRecordsPerFile", 0)
    return (
        options
        if 0 < session_limit < max_rows
        else options | {"maxRecordsPerFile": max_rows}
    )


def _create_writer(
    rows: DataFrame, partition_by: str | None, rebalance: bool | None
) -> DataFrameWriter:
    """Create a writer, optionally rebalancing to merge small partitions and split skewed ones."""
    partition_cols = [partition_by] if partition_by else []
    if rebalance or (rebalance is None and partition_cols):
        rows = rows.hint("rebalance", *partition_cols)
    return rows.write.partitionBy(*partition_cols)
