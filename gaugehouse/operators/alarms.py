"""Views and analyses of the alarm log."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    elapsed_micros,
    floor_time,
    timestamp_ntz_lit,
)
from gaugehouse.operators.keyed import all_not_null, join_lookup
from gaugehouse.operators.numbering import add_row_numbers
from gaugehouse.operators.series import NODE_KEYS, extract_measurements
from gaugehouse.operators.slices import join_as_of, aggregate_runs
from gaugehouse.operators.spans import (
    compute_surrounding_statistics,
    with_nearby_events,
)
from gaugehouse.sources.scratch import checkpoint

CONDITION_KEY = ("server_id", "source_node", "condition_name")

# A plant operator is assumed to handle up to FLOOD_THRESHOLD activations per FLOOD_WINDOW.
FLOOD_WINDOW = 10 * MINUTE
FLOOD_THRESHOLD = 10


def is_open() -> Column:
    """Return whether an alarm is active and unacknowledged. An alarm with either flag null is never open."""
    return F.col("active_state") & ~F.col("acknowledged")


def filter_open_alarms(alarms: DataFrame) -> DataFrame:
    return alarms.filter(is_open())


def active_alarms(alarms: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the open alarms of registered servers, with server name and endpoint. ``alarms`` may be a stream."""
    server_lookup = servers.select(
        F.col("id").alias("server_id"), "server_name", "endpoint_url"
    )
    return (
        filter_open_alarms(alarms)
        .join(server_lookup, "server_id")
        .select(*alarms.columns, "server_name", "endpoint_url")
    )


def rank_alarms(alarms: DataFrame) -> DataFrame:
    """Add ``position``, ranking alarms by severity and then event time, both descending with nulls first."""
    return add_row_numbers(
        alarms,
        [
            F.desc_nulls_first("severity"),
            F.desc_nulls_first("event_time"),
            F.desc("id"),
        ],
        "position",
    )


def distinct_activations(alarms: DataFrame) -> DataFrame:
    """Return one row per condition activation, deduplicating events that were sent more than once."""
    activations = alarms.filter(
        F.col("active_state") & all_not_null("server_id", "event_time")
    )
    return activations.select(*CONDITION_KEY, "event_time").distinct()


def to_reading_keys(alarms: DataFrame) -> DataFrame:
    """Project alarms to ``alarm_id``, ``node_id`` and ``timestamp`` for joining with readings."""
    return alarms.select(
        F.col("id").alias("alarm_id"),
        F.col("source_node").alias("node_id"),
        F.col("event_time").alias("timestamp"),
    )


def alarm_last_reading(alarms: DataFrame, live: DataFrame) -> DataFrame:
    """As-of join each alarm to its source node's latest reading at or before the event, and add the reading's age."""
    readings = live.select("node_id", "timestamp", "id", "value", "data_type")
    return join_as_of(
        to_reading_keys(alarms), readings, NODE_KEYS, ["timestamp", "id"]
    ).select(
        "alarm_id",
        F.col("match.id").alias("reading_id"),
        "match.value",
        "match.data_type",
        elapsed_micros("match.timestamp", "timestamp").alias("age_us"),
    )


def alarm_window_readings(
    alarms: DataFrame, live: DataFrame, window_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the count and mean of the source node's measurements in the windows before and after each active alarm."""
    join_keys = ("node_id", "timestamp")
    active = to_reading_keys(alarms.filter("active_state")).filter(
        all_not_null(*join_keys)
    )
    window_stats = compute_surrounding_statistics(
        active.select(*join_keys).distinct(),
        extract_measurements(live),
        NODE_KEYS,
        window_size,
    )
    return join_lookup(active, window_stats, join_keys).drop(*join_keys)


def alarm_episodes(alarms: DataFrame) -> DataFrame:
    """Return one row per period in which a condition was active, from activation to the next clear event, if any."""
    events = alarms.filter(all_not_null(*CONDITION_KEY, "active_state", "event_time"))
    runs = aggregate_runs(
        events,
        CONDITION_KEY,
        ["event_time", "id"],
        ["active_state"],
        totals={"severity": F.max},
    )
    return runs.filter("active_state").select(
        F.col("id").alias("first_id"),
        *CONDITION_KEY,
        F.col("event_time").alias("raised_at"),
        F.col("next_time").alias("cleared_at"),
        F.col("length").alias("active_rows"),
        F.col("severity").alias("worst_severity"),
    )


def nuisance_alarms(
    alarms: DataFrame,
    now: datetime,
    fleeting_limit: timedelta = MINUTE,
    standing_limit: timedelta = DAY,
    min_repeats: int = 3,
) -> DataFrame:
    """Find chattering and standing conditions, which are candidates for a new alarm limit, a delay or removal.

    A condition ``is_chattering`` if at least ``min_repeats`` episodes that began in the same clock hour cleared within
    ``fleeting_limit``. It ``is_standing`` if its last episode began at least ``standing_limit`` ago and has not cleared.
    """
    is_fleeting = F.col("cleared_at") - F.col("raised_at") <= F.lit(fleeting_limit)
    hourly_stats = (
        alarm_episodes(alarms.filter(F.col("event_time") <= timestamp_ntz_lit(now)))
        .groupBy(*CONDITION_KEY, floor_time("raised_at", HOUR))
        .agg(
            F.count("*").alias("episodes"),
            F.count_if(is_fleeting).alias("fleeting"),
            F.max(F.when(F.col("cleared_at").isNull(), F.col("raised_at"))).alias(
                "open_since"
            ),
        )
    )
    conditions = hourly_stats.groupBy(*CONDITION_KEY).agg(
        F.sum("episodes").alias("episodes"),
        F.sum("fleeting").alias("fleeting"),
        F.max("open_since").alias("open_since"),
        (F.max("fleeting") >= min_repeats).alias("is_chattering"),
        (F.max("open_since") <= timestamp_ntz_lit(now - standing_limit))
        .eqNullSafe(True)
        .alias("is_standing"),
    )
    return conditions.filter(F.col("is_chattering") | F.col("is_standing"))


def alarm_floods(
    alarms: DataFrame,
    window_size: timedelta = FLOOD_WINDOW,
    threshold: int = FLOOD_THRESHOLD,
) -> DataFrame:
    """Return one row per server and run of consecutive windows that each have more than ``threshold`` activations."""
    window_counts = (
        distinct_activations(alarms)
        .groupBy("server_id", floor_time("event_time", window_size).alias("start"))
        .count()
    )
    # Gaps and islands: start - window_size * row_number is constant across consecutive windows, so it identifies a flood.
    flood_key = F.col("start") - F.lit(window_size) * F.row_number().over(
        Window.partitionBy("server_id").orderBy("start")
    )
    return (
        window_counts.filter(F.col("count") > threshold)
        .withColumn("flood", flood_key)
        .groupBy("server_id", "flood")
        .agg(
            F.min("start").alias("flood_start"),
            (F.max("start") + F.lit(window_size)).alias("flood_end"),
            F.sum("count").alias("raises"),
            F.max("count").alias("peak"),
        )
        .drop("flood")
    )


def alarm_top_sources(alarms: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each server's ``top_n`` source nodes by activation count, with their share of the server's total."""
    sources = (
        distinct_activations(alarms)
        .groupBy("server_id", "source_node")
        .agg(F.count("*").alias("raises"))
    )
    totals = sources.groupBy("server_id").agg(F.sum("raises").alias("total"))
    is_null_source = F.col("source_node").isNull()
    position = F.row_number().over(
        Window.partitionBy("server_id").orderBy(
            is_null_source, F.desc("raises"), "source_node"
        )
    )
    top_sources = sources.withColumn("position", position).filter(
        (F.col("position") <= top_n) & ~is_null_source
    )
    return top_sources.join(totals, "server_id").select(
        "server_id",
        "position",
        "source_node",
        "raises",
        (F.col("raises") / F.col("total")).alias("share"),
    )


def alarm_rollup(alarms: DataFrame) -> DataFrame:
    """Count alarms per server, type and day, with subtotals. ``level`` is the number of grouping columns."""
    dimensions = ("server_id", "alarm_type", "day")
    # Pre-aggregate at the finest grain so that the rollup does not replicate the raw log once per level.
    daily_stats = (
        alarms.withColumn("day", day_of("event_time"))
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("alarms"),
            F.count_if(is_open()).alias("open"),
            F.max("severity").alias("worst"),
        )
    )
    totals = daily_stats.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("alarms").alias("alarms"),
        F.sum("open").alias("open_alarms"),
        F.max("worst").alias("worst_severity"),
    )
    return totals.select(
        "level", *dimensions, "alarms", "open_alarms", "worst_severity"
    )


def alarm_followers(alarms: DataFrame, max_lag: timedelta = MINUTE) -> DataFrame:
    """Per condition pair, count ``leader`` activations followed by ``follower`` within ``max_lag`` on the same server."""
    activations = distinct_activations(
        alarms.filter(all_not_null("condition_name"))
    ).withColumnRenamed("event_time", "timestamp")
    activation_counts = checkpoint(
        activations.groupBy("server_id", "timestamp", "condition_name").count()
    )
    leaders = activation_counts.withColumnRenamed("condition_name", "leader")
    followers = activation_counts.withColumnRenamed("condition_name", "follower")
    pair_counts = (
        with_nearby_events(
            leaders, followers, ["server_id"], max_lag, kinds=["follower"]
        )
        .filter(F.col("event_after") & (F.col("leader") != F.col("follower")))
        .groupBy("leader", "follower")
        .agg(F.sum("count").alias("followed"))
    )
    totals = leaders.groupBy("leader").agg(F.sum("count").alias("leader_raises"))
    confidence = F.col("followed") / F.col("leader_raises")
    return join_lookup(pair_counts, totals, ["leader"]).withColumn(
        "confidence", confidence
    )
