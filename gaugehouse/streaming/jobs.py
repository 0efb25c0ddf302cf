"""Structured Streaming jobs. Each takes a store and a streaming DataFrame, starts a query and returns it.

Restarting a job on the same store resumes from its checkpoint without data loss or duplicates. Pass `AVAILABLE_NOW`
as ``interval`` to process the available data and then stop. See `transforms` for ``lateness``.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.clock import MINUTE, utc_now
from gaugehouse.jobs.ingest import ingest_sample_log
from gaugehouse.jobs.registry import merge_node_edits
from gaugehouse.operators.alarms import active_alarms
from gaugehouse.operators.health import SESSION_TIMEOUT, build_server_sessions
from gaugehouse.operators.readings import get_latest_values
from gaugehouse.operators.registry import get_latest_valid_changes
from gaugehouse.operators.series import POLLING_INTERVAL
from gaugehouse.schemas import BIGINT, LIVE, TEXT, TIME, Field
from gaugehouse.sources.store import Store
from gaugehouse.streaming import transforms
from gaugehouse.streaming.sinks import AppendSink, UpsertSink, for_each_batch

COLLECTED_READINGS = AppendSink("collected_readings")
UNIQUE_READINGS = AppendSink("unique_readings")
OPEN_ALARMS = AppendSink("open_alarms")

CURRENT_VALUES = UpsertSink(
    "current_values",
    keys=(LIVE.field("node_id"),),
    values=tuple(
        map(
            LIVE.field,
            (
                "display_name",
                "value",
                "data_type",
                "timestamp",
                "quality",
                "server_timestamp",
            ),
        )
    ),
)
PRODUCER_WINDOWS = UpsertSink(
    "producer_windows",
    keys=(Field("window_start", TIME), Field("display_name", TEXT)),
    values=(Field("record_count", BIGINT),),
    split_by_day_of="window_start",
)
SERVER_MINUTES = UpsertSink(
    "server_minutes",
    keys=(Field("server_id", BIGINT), Field("minute_start", TIME)),
    values=(
        Field("good", BIGINT),
        Field("rejected", BIGINT),
        Field("first_received", TIME),
        Field("last_received", TIME),
    ),
    split_by_day_of="minute_start",
)


def stream_ingest(
    store: Store,
    samples: DataFrame,
    variables: DataFrame,
    interval: timedelta | None = POLLING_INTERVAL,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Convert Good-quality samples of discovered variables to readings and append them to `COLLECTED_READINGS`."""
    return COLLECTED_READINGS.start(
        transforms.samples_to_readings(samples, variables, lateness), store, interval
    )


def follow_ingest(store: Store) -> DataFrame:
    """Read the output of `stream_ingest` as a stream with the live schema, using ``sample_id`` as ``id``."""
    readings = COLLECTED_READINGS.follow(store, LIVE.schema.add("sample_id", BIGINT))
    return readings.withColumn("id", F.col("sample_id")).select(*LIVE.columns)


def stream_load_live(
    store: Store, samples: DataFrame, interval: timedelta | None = MINUTE
) -> StreamingQuery:
    """Stream samples into the live table, enforcing its limits and unique key and quarantining rejected rows.

    Each sample is stored or quarantined exactly once, even if it is redelivered or its micro-batch is replayed.
    Every micro-batch adds a directory to the table, so compact it daily.
    """

    def load_batch(batch_df: DataFrame, _: int) -> None:
        ingest_sample_log(store, batch_df)

    return for_each_batch(samples, load_batch, store, "load_live", interval)


def stream_dedup(
    store: Store,
    readings: DataFrame,
    interval: timedelta | None = POLLING_INTERVAL,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Deduplicate readings by node and timestamp, appending the first of each to `UNIQUE_READINGS`."""
    return UNIQUE_READINGS.start(
        transforms.deduplicate_readings(readings, lateness), store, interval
    )


def stream_active_alarms(
    store: Store,
    alarms: DataFrame,
    servers: DataFrame,
    interval: timedelta | None = POLLING_INTERVAL,
) -> StreamingQuery:
    """Append alarms that are open on arrival to `OPEN_ALARMS`. Later clear events do not retract them."""
    return OPEN_ALARMS.start(active_alarms(alarms, servers), store, interval)


def stream_latest_values(
    store: Store, live: DataFrame, interval: timedelta | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Upsert each node's latest value into `CURRENT_VALUES`. Uses no watermark, as idle nodes must never expire."""
    return CURRENT_VALUES.start(get_latest_values(live), store, interval)


def stream_top_producers(
    store: Store,
    live: DataFrame,
    interval: timedelta | None = MINUTE,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert reading counts per display name into `PRODUCER_WINDOWS` (one-hour windows, ten-minute slide)."""
    return PRODUCER_WINDOWS.start(
        transforms.count_readings_per_window(live, lateness=lateness), store, interval
    )


def stream_ingest_metrics(
    store: Store,
    samples: DataFrame,
    interval: timedelta | None = MINUTE,
    lateness: timedelta | None = None,
) -> StreamingQuery:
    """Upsert ingest counts per server and minute into `SERVER_MINUTES`, the source for `read_current_sessions`."""
    return SERVER_MINUTES.start(
        transforms.aggregate_server_minutes(samples, lateness), store, interval
    )


def read_current_sessions(
    store: Store, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Return each server's connection sessions, derived from the output of `stream_ingest_metrics`.

    State is keyed by server and minute rather than by session. This distributes a busy server across the cluster and
    avoids retracting earlier results when a late sample merges two sessions.
    """
    return build_server_sessions(
        SERVER_MINUTES.read(store).withColumn(
            "samples", F.col("good") + F.col("rejected")
        ),
        timeout,
    )


def stream_node_updates(
    store: Store,
    changes: DataFrame,
    interval: timedelta | None = MINUTE,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Merge a stream of edits into the node registry. Each micro-batch rewrites the affected ID buckets.

    The streaming state holds each node's latest edit, so a late-arriving older edit never overwrites it.
    """

    def merge_batch(latest_changes: DataFrame, _: int) -> None:
        merge_node_edits(store, latest_changes, clock())

    return for_each_batch(
        get_latest_valid_changes(changes), merge_batch, store, "node_updates", interval
    )
