"""Table storage built on immutable Parquet folders and versioned manifests.

Parquet cannot be updated in place, and a job that fails while overwriting a folder leaves neither the old rows nor
the new. Every write therefore goes to a new folder, and a small versioned manifest then lists the folders that make
up the table::

    live_data/batch=3f9c/day=2025-01-14/part-00000.parquet
    live_data/_listings/0000000007.json

A write is invisible until its manifest is committed. Untouched folders stay in the manifest, so dropping or adding
partitions costs only those partitions, and jobs that work on different folders do not interfere with each other.
This module never deletes files; see `Table.unused_folders`.
"""

import json
from collections import Counter
from collections.abc import Callable, Container, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugehouse.functions.clock import iso_date, in_time_range
from gaugehouse.schemas import TableSpec
from gaugehouse.sources.catalog import sync_table_partitions
from gaugehouse.sources.files import Folder

# Partition values are ISO date prefixes of these lengths, so they sort chronologically.
_PERIOD_LENGTHS = {"day": 10, "month": 7, "year": 4}
# Ranges of about a million consecutive ids are assigned to buckets round-robin.
_BUCKET_BITS, _BUCKETS = 20, 1024
# The folder name under which Spark writes rows whose partition value is null.
NULL_PERIOD = "__HIVE_DEFAULT_PARTITION__"


class IdempotencyToken(NamedTuple):
    """Identifies a write that must be applied only once. A table stores the last committed ``mark`` per ``name``."""

    name: str
    mark: str = ""


class StagedWrite(NamedTuple):
    """Folders that are fully written but not yet committed."""

    folders: Sequence[str]
    highest_id: int | None = None


class ConcurrentModificationError(RuntimeError):
    """Another job committed a conflicting change first. This commit was not applied; retry the job."""


class ConcurrentAppendError(ConcurrentModificationError):
    """Another job concurrently appended rows whose ids or keys may conflict with this write."""


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    highest_id: int | None = None
    deliveries: dict[str, str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    additions: int = 0
    databases: list[str] = field(default_factory=list)


class Table:
    """A table snapshot, taken on open and refreshed when this instance commits. A missing table is treated as empty."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._home = Folder(spark, location)
        self.location = self._home.location
        self._listing = self._newest_after(_Manifest())

    @property
    def exists(self) -> bool:
        return self._listing.number > 0

    @property
    def highest_id(self) -> int:
        """The ``id`` high-water mark, or 0 if there is none. Used to assign new ids without a table scan."""
        return self._listing.highest_id or 0

    @property
    def notes(self) -> dict:
        """Commit metadata that jobs record so they can resume after an interruption."""
        return self._listing.notes

    def has_taken(self, delivery: IdempotencyToken) -> bool:
        return self._listing.deliveries.get(delivery.name) == delivery.mark

    def folders(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        """Return the folders that may contain rows in the time range ``[start, end)``."""
        if start is None and end is None:
            return list(self._listing.folders)
        first_period = self._period_name(start or datetime.min)
        last_period = (
            ""
            if end == datetime.min
            else self._period_name((end or datetime.max) - timedelta.resolution)
        )
        periods = {folder: self.period_of(folder) for folder in self._listing.folders}
        return [
            folder
            for folder, period in periods.items()
            if period is None or first_period <= period <= last_period
        ]

    def folders_on(self, days: Iterable[str | None]) -> list[str]:
        """Return the folders that may contain rows for the given ISO dates. None matches null timestamps."""
        return self.folders_of(
            {None, *(self._period_name(day) if day else NULL_PERIOD for day in days)}
        )

    def folders_holding(self, df: DataFrame) -> list[str]:
        """Return the folders that may contain rows of ``df``, reading only its partition source column."""
        periods = {row[0] for row in df.select(self.period()).distinct().collect()}
        return self.folders_of({None, *periods}) if periods else []

    def folders_of(self, periods: Container[str | None]) -> list[str]:
        return [
            folder
            for folder in self._listing.folders
            if self.period_of(folder) in periods
        ]

    def undated_folders(self) -> list[str]:
        """Return the folders of the null partition, whose rows have no timestamp and match no time range."""
        return [
            folder
            for folder in self._listing.folders
            if self.period_of(folder) == NULL_PERIOD
        ]

    def adopted_folders(self) -> list[str]:
        return [
            folder
            for folder in self._listing.folders
            if not folder.startswith("batch=")
        ]

    def crowded_folders(self, max_folders: int) -> list[str]:
        """Return the folders of every partition that is fragmented across more than ``max_folders`` folders."""
        folder_counts = Counter(map(self.period_of, self._listing.folders))
        return [
            folder
            for folder in self._listing.folders
            if folder_counts[self.period_of(folder)] > max_folders
        ]

    def unused_folders(self) -> list[str]:
        """Return paths orphaned by replaced data or aborted writes. Safe to delete only while no job is running."""
        active_folders = set(self._listing.folders)
        return [
            self.path_of(folder)
            for folder in self._written("batch=*")
            if folder not in active_folders
        ]

    def period_of(self, folder: str) -> str | None:
        """Return a folder's partition value, or None if it may contain rows from any partition."""
        return (
            folder.rpartition("=")[2]
            if folder.startswith("batch=") and "/" in folder
            else None
        )

    def period(self) -> Column:
        """Return an expression for each row's partition value, in the same format as `period_of`."""
        layout = self.spec.layout
        if layout is None:
            return F.lit(None).cast("string")
        if layout.period == "bucket":
            partition_value = F.pmod(
                F.shiftright(layout.column, _BUCKET_BITS), F.lit(_BUCKETS)
            ).cast("string")
        else:
            partition_value = F.substring(
                iso_date(layout.column), 1, _PERIOD_LENGTHS[layout.period]
            )
        return F.coalesce(partition_value, F.lit(NULL_PERIOD))

    def path_of(self, folder: str) -> str:
        return f"{self.location}/{folder}" if folder.startswith("batch=") else folder

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the given folders, or the whole table by default."""
        paths = [
            self.path_of(folder)
            for folder in (self._listing.folders if folders is None else folders)
        ]
        reader = self.spark.read.option("recursiveFileLookup", True)
        return (
            reader.schema(self.spec.schema) if self.spec.fields or not paths else reader
        ).parquet(*paths)

    def read_between(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read the rows in the time range ``[start, end)``. Other partitions are pruned before file listing."""
        return self.read(self.folders(start, end)).filter(
            in_time_range(self.spec.layout.column, start, end)
        )

    def show_in(self, database: str) -> None:
        """Sync the table to a catalog database, now and on every subsequent commit."""
        self._publish(
            lambda latest: replace(
                latest, databases=sorted({database, *latest.databases})
            )
        )

    def adopt(self, location: str) -> None:
        """Idempotently register existing Parquet files with the table, without copying or ever modifying them."""
        folder = Folder(self.spark, location).location
        if not self.has_taken(IdempotencyToken(folder)):
            max_id_row = self.read([folder]).select("id").orderBy(F.desc("id")).first()
            self.commit(
                StagedWrite([folder], max_id_row.id if max_id_row else None),
                delivery=IdempotencyToken(folder),
            )

    def start_from(self, source: "Table") -> None:
        """Initialize a new table as a shallow clone of ``source``, for testing jobs without copying data."""
        self.commit(
            StagedWrite(
                [source.path_of(folder) for folder in source.folders()],
                source.highest_id,
            ),
            **source.notes,
        )

    def append(
        self, df: DataFrame, delivery: IdempotencyToken | None = None, **notes
    ) -> None:
        """Append rows. Do nothing if the ``delivery`` token has already been committed."""
        self.replace(df, [], delivery, **notes)

    def replace(
        self,
        df: DataFrame,
        folders: Sequence[str] | None = None,
        delivery: IdempotencyToken | None = None,
        **notes,
    ) -> None:
        """Atomically replace ``folders`` (all by default) with ``df`` and record ``notes`` as commit metadata."""
        if not (delivery and self.has_taken(delivery)):
            replaced = self.folders() if folders is None else folders
            self.commit(self.write(df), replaced=replaced, delivery=delivery, **notes)

    def rewrite(
        self,
        df: DataFrame,
        folders: Sequence[str],
        delivery: IdempotencyToken | None = None,
        **notes,
    ) -> None:
        """Like `replace`, but allows concurrent appends. All rows in ``df`` must come from ``folders``."""
        self.commit(
            self.write(df),
            replaced=folders,
            delivery=delivery,
            adds_rows=False,
            **notes,
        )

    def insert(
        self,
        df: DataFrame,
        commit: Callable[[StagedWrite], None],
        min_offset: int | None = None,
        check_keys: bool = True,
    ) -> int:
        """Offset the 1-based ids in ``df``, write and ``commit`` the rows, and return the offset used.

        The offset is the greater of the table's highest id and ``min_offset``. After a concurrent append, the write is
        retried with new ids, unless ``check_keys`` is set and the other job inserted one of the same unique keys.
        """
        while True:
            offset, known_folders = (
                self.highest_id
                if min_offset is None
                else max(self.highest_id, min_offset)
            ), set(self.folders())
            try:
                commit(self.write(df.withColumn("id", F.col("id") + offset)))
                return offset
            except ConcurrentAppendError:
                appended_df = self.read(
                    [folder for folder in self.folders() if folder not in known_folders]
                )
                if (
                    check_keys
                    and not df.join(
                        appended_df, list(self.spec.unique), "left_semi"
                    ).isEmpty()
                ):
                    raise

    def write(self, df: DataFrame, num_files: int | None = None) -> StagedWrite:
        """Stage ``df`` in the table's schema and layout for a later `commit`, generating ids if the column is missing.

        Spark chooses the file count unless ``num_files`` is given. A value of 1 writes one file per table partition.
        """
        layout = self.spec.layout
        has_ids = "id" in self.spec.columns
        needs_ids = has_ids and "id" not in df.columns
        if self.spec.fields:
            input_fields = (
                column
                for column in self.spec.fields
                if not (needs_ids and column.name == "id")
            )
            df = df.selectExpr(
                *(
                    f"CAST({col.name} AS {col.type.simpleString()}) AS {col.name}"
                    for col in input_fields
                )
            )
        df = self._arrange(df, num_files)
        if needs_ids:
            df = df.select(
                (F.monotonically_increasing_id() + (self.highest_id + 1)).alias("id"),
                "*",
            )
        observation = Observation() if has_ids else None
        batch_folder = f"batch={uuid4().hex}"
        if observation:
            df = df.observe(observation, F.max("id").alias("highest_id"))
        df.write.parquet(
            self.path_of(batch_folder), partitionBy=layout and layout.partition
        )
        return StagedWrite(
            self._written(batch_folder), observation and observation.get["highest_id"]
        )

    def commit(
        self,
        *staged: StagedWrite,
        replaced: Sequence[str] = (),
        delivery: IdempotencyToken | None = None,
        adds_rows: bool = True,
        **notes,
    ) -> None:
        """Atomically add the ``staged`` folders, remove the ``replaced`` ones, and record ``notes`` as commit metadata.

        Uses optimistic concurrency control. Other jobs' commits since this snapshot are preserved, and conflict only
        if they replaced one of the same folders, changed one of the same notes, or added rows when this commit also
        sets ``adds_rows``.
        """
        snapshot, removed = self._listing, set(replaced)

        def update_manifest(latest: _Manifest) -> _Manifest:
            if removed - set(latest.folders) or any(
                latest.notes.get(key) != snapshot.notes.get(key) for key in notes
            ):
                raise ConcurrentModificationError(self.location)
            if adds_rows and latest.additions != snapshot.additions:
                raise ConcurrentAppendError(self.location)
            max_ids = [
                source.highest_id
                for source in (latest, *staged)
                if source.highest_id is not None
            ]
            return replace(
                latest,
                folders=[
                    folder
                    for source in (latest, *staged)
                    for folder in source.folders
                    if folder not in removed
                ],
                highest_id=max(max_ids, default=None),
                deliveries=latest.deliveries
                | ({delivery.name: delivery.mark} if delivery else {}),
                notes=latest.notes | notes,
                additions=latest.additions + adds_rows,
            )

        self._publish(update_manifest)

    def _arrange(self, df: DataFrame, num_files: int | None) -> DataFrame:
        layout = self.spec.layout
        if layout is None:
            if num_files:
                return df.repartition(num_files)
            # Each task produces only a few rejected rows, so rebalance to avoid writing many small files.
            return df if self.spec.fields else df.hint("rebalance")
        df = df.withColumn(layout.partition, self.period())
        sort_keys = (layout.partition, *(layout.order or self.spec.columns[:1]))
        if num_files:
            df = (
                df.repartition(layout.partition)
                if num_files == 1
                else df.repartitionByRange(num_files, *sort_keys)
            )
        else:
            # Both shuffles handle skew by splitting a high-volume day or node across as many tasks as needed.
            df = (
                df.repartitionByRange(*sort_keys)
                if layout.order
                else df.hint("rebalance", layout.partition)
            )
        return df.sortWithinPartitions(*sort_keys)

    def _written(self, batch_pattern: str) -> list[str]:
        return self._home.glob(
            f"{batch_pattern}/{self.spec.layout.partition}=*"
            if self.spec.layout
            else batch_pattern
        )

    def _publish(self, update_manifest: Callable[[_Manifest], _Manifest]) -> None:
        while True:
            self._listing = self._newest_after(self._listing)
            manifest = replace(
                update_manifest(self._listing), number=self._listing.number + 1
            )
            with suppress(FileExistsError):
                self._home.create_text(
                    _manifest_path(manifest.number),
                    json.dumps(asdict(manifest), indent=1),
                )
                break
        self._listing, synced_manifest = manifest, None
        # Check for a newer manifest after each sync, so a slower job cannot leave stale folders in the catalog.
        while self._listing.databases and synced_manifest is not self._listing:
            synced_manifest = self._listing
            for database in synced_manifest.databases:
                sync_table_partitions(database, self)
            self._listing = self._newest_after(synced_manifest)

    def _newest_after(self, manifest: _Manifest) -> _Manifest:
        """Find the latest manifest by exponential search, which relies on version numbers having no gaps."""
        version, step = manifest.number, 1
        while self._home.exists(_manifest_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._home.exists(_manifest_path(version + step))
        return (
            manifest
            if version == manifest.number
            else _Manifest(**json.loads(self._home.read_text(_manifest_path(version))))
        )

    def _period_name(self, timestamp: datetime | str) -> str:
        return str(timestamp)[: _PERIOD_LENGTHS[self.spec.layout.period]]


@dataclass(frozen=True)
class Store:
    """The root folder for one site's tables, quarantine tables, models and streaming checkpoints."""

    spark: SparkSession
    location: str

    def table(self, spec: TableSpec) -> Table:
        """Open the latest snapshot of a table."""
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    def quarantine(self, job_name: str) -> Table:
        """Open a job's quarantine table, which holds each rejected row as received, with its ``outcome``."""
        return self.table(TableSpec(f"quarantine/{job_name}"))


def _manifest_path(version: int) -> str:
    return f"_listings/{version:010}.json"
