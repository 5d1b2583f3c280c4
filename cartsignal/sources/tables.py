"""Parquet tables with atomic commits. Jobs never delete their files.

Spark's built-in overwrite deletes the old files before the new ones are complete, and its append exposes a batch one
file at a time. These tables write to a staging location first, where data can be validated, and then commit atomically.

An :class:`AppendedTable` is ordinary partitioned Parquet, with each batch committed by a directory rename::

    <table>/batch=<name>/[<date column>=<date>/]part-*.parquet

A :class:`VersionedTable` has one directory per write, and a small manifest that lists the current ones::

    <table>/_data/<version>/[<partition column>=<value>/]part-*.parquet
    <table>/pointers/<number>.json
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from cartsignal.functions.times import utc_date
from cartsignal.sources import files
from cartsignal.sources.frames import (
    as_struct,
    cluster_for_write,
    date_hint_column,
    create_small_df,
)

# Maps each UTC date partition column to the timestamp column it is derived from.
DATE_PARTITION_SOURCES = {
    "event_date": "event_timestamp",
    "snapshot_date": "event_timestamp",
    "arrival_date": "server_timestamp",
    "log_date": "logged_at",
}


class MicroBatch(NamedTuple):
    """Micro-batch identifier that tables use to detect replays."""

    query_id: str
    batch_id: int


class Published(NamedTuple):
    """A job's output: a plain Parquet directory (``folder``), its data (``rows``) and run metadata (``notes``)."""

    folder: str
    rows: DataFrame
    notes: Mapping


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a Parquet file or directory, or the current rows of either table type, applying ``schema`` if given."""
    df = _read_managed_table(spark, path)
    if df is None:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return (
        df.to(as_struct(schema))
        if schema
        else df.drop(*[name for name in df.columns if name[0] == "_"])
    )


def read_dated(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Like :func:`read_table`, but include date hint columns so ``frames.filter_time_range`` can prune partitions."""
    df = _read_managed_table(spark, path)
    if df is None:
        return read_table(spark, path, schema)
    hints = {
        name: date_hint_column(time_column)
        for name, time_column in DATE_PARTITION_SOURCES.items()
        if name in df.columns
    }
    df = df.withColumnsRenamed(hints)
    return df.to(_with_date_fields(as_struct(schema), hints.values())) if schema else df


def current_folder(spark: SparkSession, path: str) -> str:
    """Return the path a plain Parquet reader should use to read an output's current data."""
    table = VersionedTable(spark, path)
    return table.folder if table.version else path


class AppendedTable:
    """An append-only table. ``dated_by`` lists the ``DATE_PARTITION_SOURCES`` columns to derive and partition by."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        dated_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = as_struct(schema)
        self.dated_by = list(dated_by)

    @classmethod
    def as_stored(cls, spark: SparkSession, path: str) -> "AppendedTable | None":
        if not files.is_file(spark, path) and files.exists(
            spark, f"{path}/_layout.json"
        ):
            return cls(
                spark,
                path,
                **json.loads(files.read_text(spark, f"{path}/_layout.json")),
            )
        return None

    @property
    def is_unwritten(self) -> bool:
        return not _list_visible_names(self.spark, self.path)

    def declare(self) -> "AppendedTable":
        """Persist the layout so readers can start before the first write, or validate it if the table exists."""
        existing_table = self.as_stored(self.spark, self.path)
        if existing_table is None:
            _require_unused_path(self.spark, self.path)
            layout = {"schema": self.schema.toDDL(), "dated_by": self.dated_by}
            files.create_text_atomic(
                self.spark, f"{self.path}/_layout.json", json.dumps(layout)
            )
        else:
            _require_layout(
                self.path,
                (existing_table.schema, existing_table.dated_by),
                (self.schema, self.dated_by),
            )
        return self

    def read(self) -> DataFrame:
        return self._scan(self.path)

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append rows to the declared table. Replayed micro-batches are skipped."""
        folder = self._folder_of(batch or MicroBatch(str(uuid.uuid4()), 0))
        if not files.exists(self.spark, folder):
            date_columns = [
                utc_date(DATE_PARTITION_SOURCES[name]).alias(name)
                for name in self.dated_by
            ]
            df = df.to(self.schema).select("*", *date_columns)
            staging_path = f"{self.path}/_staging/{uuid.uuid4().hex}"
            (
                cluster_for_write(df, self.dated_by[0]) if date_columns else df
            ).write.partitionBy(self.dated_by).parquet(staging_path)
            self.commit(staging_path, folder)

    def commit(self, staging_path: str, folder: str) -> None:
        files.move(self.spark, staging_path, folder)

    def rows_of(self, batch: MicroBatch) -> DataFrame:
        return self._scan(self._folder_of(batch))

    def _folder_of(self, batch: MicroBatch) -> str:
        return f"{self.path}/batch={batch.query_id}-{batch.batch_id}"

    def _scan(self, folder: str) -> DataFrame:
        schema = _with_date_fields(self.schema, self.dated_by)
        return self.spark.read.schema(schema).parquet(folder).select(*schema.names)


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not visible to readers until committed."""

    table: "VersionedTable"
    schema: StructType
    folder: str
    subfolders: list[str]

    def read(self) -> DataFrame:
        return self.table.scan(
            self.schema, {self.folder: [""]} if self.subfolders else {}
        )


@dataclass(frozen=True)
class _Manifest:
    """Metadata for one table version.

    ``folders`` maps each partition subfolder to the write folder containing it. Unpartitioned tables use the key ''.
    """

    number: int = 0
    schema: str | None = None
    partition_by: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)


class VersionedTable:
    """A table that supports full and partition-level overwrites, with one writer at a time.

    ``schema`` is needed only to declare or read a table that has never been written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._seen = _Manifest()

    @classmethod
    def as_stored(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open the table at ``path`` with its existing partitioning, if any."""
        return cls(spark, path, partition_by=cls(spark, path)._current().partition_by)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current().number

    @property
    def notes(self) -> Mapping:
        """Lightweight metadata committed alongside the data, such as job progress."""
        return self._current().notes

    @property
    def partitions(self) -> set[str]:
        return set(map(_partition_value, self._current().folders))

    @property
    def folder(self) -> str:
        """The plain Parquet directory holding the current version of an unpartitioned table."""
        if "" not in self._current().folders:
            raise ValueError(
                f"the rows of {self.path} are not in one folder; read them with read_table"
            )
        return self._location(self._current().folders[""])

    def declare(self, notes: Mapping | None = None) -> "VersionedTable":
        """Create an empty table if none exists, so readers can start before the first write."""
        if not self.version:
            self.commit(
                StagedWrite(self, as_struct(self.schema), folder="", subfolders=[]),
                notes=notes,
            )
        return self

    def has_applied(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None
            and self._current().batches.get(batch.query_id, -1) >= batch.batch_id
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current version, optionally pruned to ``partitions``. Files in other partitions are not listed."""
        manifest = self._current()
        if not (manifest.schema or self.schema):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        requested_partitions = None if partitions is None else set(map(str, partitions))
        subfolders_by_folder: dict[str, list[str]] = {}
        for subfolder, folder in manifest.folders.items():
            if (
                requested_partitions is None
                or _partition_value(subfolder) in requested_partitions
            ):
                subfolders_by_folder.setdefault(folder, []).append(subfolder)
        return self.scan(
            as_struct(manifest.schema or self.schema), subfolders_by_folder
        )

    def scan(
        self, schema: StructType, subfolders_by_folder: Mapping[str, list[str]]
    ) -> DataFrame:
        paths = [
            f"{self._location(folder)}/{name}"
            for folder, names in subfolders_by_folder.items()
            for name in names
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._location(""))
            .parquet(*paths)
            .to(schema)
        )

    def overwrite(self, df: DataFrame, notes: Mapping | None = None) -> None:
        self.commit(self.stage(df), replace_all=True, notes=notes)

    def overwrite_partitions(self, df: DataFrame, partitions: Iterable) -> None:
        """Overwrite the partitions present in ``df``, and clear any other partitions listed in ``partitions``."""
        self.commit(self.stage(df), replace_partitions=partitions)

    def stage(self, df: DataFrame, cluster: bool = True) -> StagedWrite:
        """Write ``df`` without committing it. ``cluster`` shuffles the data to reduce the file count per partition."""
        folder = f"_version={self.version + 1}-{uuid.uuid4().hex}"
        if self.partition_by:
            clustered_df = cluster_for_write(df, self.partition_by) if cluster else df
            clustered_df.write.partitionBy(self.partition_by).parquet(
                self._location(folder)
            )
            subfolders = [
                name
                for name in files.children(self.spark, self._location(folder))
                if "=" in name
            ]
        else:
            # Some readers would infer an extra partition column from a directory name containing "=".
            folder, subfolders = folder.replace("_version=", "version-"), [""]
            df.write.parquet(self._location(folder))
        return StagedWrite(self, df.schema.toNullable(), folder, subfolders)

    def commit(
        self,
        staged: StagedWrite,
        *,
        replace_all: bool = False,
        replace_partitions: Iterable = (),
        batch: MicroBatch | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Commit a staged write, replacing the partitions it contains and any in ``replace_partitions``.

        With ``replace_all``, the whole table is replaced.
        """
        old_manifest = self._current()
        replaced_partitions = set(map(str, replace_partitions))
        retained_folders = {
            subfolder: folder
            for subfolder, folder in old_manifest.folders.items()
            if not replace_all
            and _partition_value(subfolder) not in replaced_partitions
        }
        if not old_manifest.number:
            _require_unused_path(self.spark, self.path)
        if retained_folders:
            _require_layout(
                self.path,
                (as_struct(old_manifest.schema), old_manifest.partition_by),
                (staged.schema, self.partition_by),
            )
        new_manifest = _Manifest(
            number=old_manifest.number + 1,
            schema=staged.schema.toDDL(),
            partition_by=self.partition_by,
            folders=retained_folders | dict.fromkeys(staged.subfolders, staged.folder),
            batches=old_manifest.batches
            | ({batch.query_id: batch.batch_id} if batch else {}),
            notes=old_manifest.notes | dict(notes or {}),
        )
        files.create_text_atomic(
            self.spark,
            self._pointer_file(new_manifest.number),
            json.dumps(asdict(new_manifest)),
        )
        self._seen = new_manifest

    def _current(self) -> _Manifest:
        # Manifests are numbered consecutively, so an exponential search finds the latest without listing them all.
        version, step = self._seen.number, 1
        while step:
            if files.exists(self.spark, self._pointer_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen.number:
            self._seen = _Manifest(
                **json.loads(files.read_text(self.spark, self._pointer_file(version)))
            )
        return self._seen

    def _location(self, folder: str) -> str:
        return f"{self.path}/_data/{folder}"

    def _pointer_file(self, version: int) -> str:
        # Manifests are deliberately not hidden, so reading the table root as Parquet fails rather than finding no data.
        return f"{self.path}/pointers/{version}.json"


def _read_managed_table(spark: SparkSession, path: str) -> DataFrame | None:
    versioned_table = VersionedTable(spark, path)
    table = (
        versioned_table
        if versioned_table.version
        else AppendedTable.as_stored(spark, path)
    )
    return table and table.read()


def _with_date_fields(schema: StructType, names: Iterable[str]) -> StructType:
    return StructType([*schema, *(StructField(name, DateType()) for name in names)])


def _list_visible_names(spark: SparkSession, path: str) -> set[str]:
    return {name for name in files.children(spark, path) if name[0] not in "_."}


def _require_unused_path(spark: SparkSession, path: str) -> None:
    # An interrupted first commit may have left a pointers directory with no manifest.
    if (
        _list_visible_names(spark, path) - {"pointers"}
        or _read_managed_table(spark, path) is not None
    ):
        raise FileExistsError(f"{path} already holds other data")


def _require_layout(path: str, *layouts: tuple[StructType, object]) -> None:
    existing, incoming = (
        ({c.name: c.dataType.simpleString() for c in schema}, partitioning)
        for schema, partitioning in layouts
    )
    if existing != incoming:
        raise ValueError(
            f"the table at {path} is laid out as {existing}, not as {incoming}"
        )


def _partition_value(subfolder: str) -> str:
    return unquote(subfolder.partition("=")[2])
