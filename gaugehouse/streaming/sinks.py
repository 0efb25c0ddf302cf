"""Streaming sinks. Every sink can be stopped at any point and resumed from its checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from gaugehouse.operators.keyed import last_per_key
from gaugehouse.schemas import BIGINT, Field, PartitionLayout, TableSpec
from gaugehouse.sources.store import Store

# Pass as the trigger interval to process all available data and then stop.
AVAILABLE_NOW = None


@dataclass(frozen=True)
class AppendSink:
    """Appends a stream to a Parquet directory in the store with exactly-once semantics."""

    name: str

    def start(
        self, df: DataFrame, store: Store, interval: timedelta | None
    ) -> StreamingQuery:
        return (
            _build_stream_writer(df, store, self.name, interval)
            .format("parquet")
            .start(self._location(store))
        )

    def read(self, store: Store) -> DataFrame:
        """Read the rows written so far. Requires at least one completed micro-batch."""
        return store.spark.read.parquet(self._location(store))

    def follow(self, store: Store, schema: StructType) -> DataFrame:
        """Read the sink as a stream for a downstream job. Columns missing from the data are null."""
        return store.spark.readStream.schema(schema).parquet(self._location(store))

    def _location(self, store: Store) -> str:
        return f"{store.location}/{self.name}"


@dataclass(frozen=True)
class UpsertSink:
    """Upserts a streaming aggregate into a merge-on-read table in the store, with one row per key.

    Each micro-batch appends only its changed rows and reads select the latest row per key, so replaying a micro-batch
    is idempotent. A day's appends are compacted whenever their count exceeds ``merge_after``.
    """

    name: str
    keys: tuple[Field, ...]
    values: tuple[Field, ...]
    split_by_day_of: str | None = None
    merge_after: int = 30

    @property
    def spec(self) -> TableSpec:
        return TableSpec(
            self.name,
            (*self.keys, *self.values, Field("micro_batch", BIGINT)),
            unique=tuple(key.name for key in self.keys),
            layout=(
                PartitionLayout("day", "day", self.split_by_day_of)
                if self.split_by_day_of
                else None
            ),
        )

    def start(
        self, aggregate_df: DataFrame, store: Store, interval: timedelta | None
    ) -> StreamingQuery:
        return for_each_batch(
            aggregate_df, partial(self.add, store), store, self.name, interval
        )

    def add(self, store: Store, batch_df: DataFrame, batch_id: int) -> None:
        table = store.table(self.spec)
        table.append(batch_df.withColumn("micro_batch", F.lit(batch_id)))
        if folders_to_compact := table.crowded_folders(self.merge_after):
            table.replace(
                self._newest(table.read(folders_to_compact)), folders_to_compact
            )

    def read(self, store: Store) -> DataFrame:
        return self._newest(store.table(self.spec).read()).drop("micro_batch")

    def _newest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.spec.unique, "micro_batch")


def for_each_batch(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    store: Store,
    name: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch's new or updated rows. It must tolerate a replay of the last batch."""
    return (
        _build_stream_writer(df, store, name, interval)
        .outputMode("update")
        .foreachBatch(handler)
        .start()
    )


def _build_stream_writer(
    df: DataFrame, store: Store, name: str, interval: timedelta | None
) -> DataStreamWriter:
    writer = df.writeStream.option(
        "checkpointLocation", f"{store.location}/checkpoints/{name}"
    )
    if interval is AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )
