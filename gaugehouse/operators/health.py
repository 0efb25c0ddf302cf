"""How well servers and nodes deliver: silence, gaps, outages, wrong types, short replies and wrong clocks."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    HOUR,
    MINUTE,
    day_of,
    elapsed_micros,
    timestamp_ntz_lit,
)
from gaugehouse.functions.status import is_good
from gaugehouse.functions.values import has_known_type, type_name
from gaugehouse.operators.alarms import filter_open_alarms
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, all_not_null, join_lookup
from gaugehouse.operators.medians import compute_exact_medians
from gaugehouse.operators.samples import deduplicate_samples
from gaugehouse.operators.slices import aggregate_runs, with_previous

# A server that has been silent for longer than this has lost its session.
SESSION_TIMEOUT = MINUTE


def summarise_server_health(
    servers: DataFrame,
    nodes: DataFrame,
    samples: DataFrame,
    alarms: DataFrame,
    now: datetime,
    recent: timedelta = HOUR,
) -> DataFrame:
    """One status line per registered server. Every input is reduced to one row per server before the joins."""
    monitored = (
        nodes.filter("is_monitored")
        .groupBy("server_id")
        .agg(F.count("*").alias("monitored"))
    )
    last_received = samples.groupBy("server_id").agg(
        F.max("received_ts").alias("last_received")
    )
    recent_samples = (
        deduplicate_samples(
            samples.filter(F.col("received_ts") > timestamp_ntz_lit(now - recent)),
            "server_id",
            "status_code",
        )
        .groupBy("server_id")
        .agg(
            F.count("*").alias("recent_samples"),
            F.count_if(is_good()).alias("recent_good"),
        )
    )
    open_alarms = (
        filter_open_alarms(alarms)
        .groupBy("server_id")
        .agg(
            F.count("*").alias("open_alarms"), F.max("severity").alias("worst_severity")
        )
    )
    status = servers.select(F.col("id").alias("server_id"), "server_name")
    for part in (monitored, recent_samples, last_received, open_alarms):
        status = status.join(part, "server_id", "left")
    return status.fillna(
        0, ["monitored", "recent_samples", "recent_good", "open_alarms"]
    )


def find_stale_nodes(
    nodes: DataFrame,
    servers: DataFrame,
    samples: DataFrame,
    now: datetime,
    patience: timedelta = HOUR,
) -> DataFrame:
    """The monitored nodes of active servers that have sent no Good sample for ``patience`` or longer."""
    active = servers.filter("is_active").select(F.col("id").alias("server_id"))
    watched = nodes.filter("is_monitored").join(active, "server_id", "left_semi")
    received = F.col("received_ts")
    seen = (
        samples.filter(received <= timestamp_ntz_lit(now))
        .groupBy(*SERVER_NODE_KEYS)
        .agg(
            F.max(received).alias("last_seen"),
            F.max(F.when(is_good(), received)).alias("last_good"),
        )
    )
    is_stale = F.col("last_good").isNull() | (
        F.col("last_good") <= timestamp_ntz_lit(now - patience)
    )
    return (
        join_lookup(watched, seen, SERVER_NODE_KEYS)
        .filter(is_stale)
        .select("id", *SERVER_NODE_KEYS, "last_seen", "last_good")
    )


def find_reading_gaps(
    samples: DataFrame, nodes: DataFrame, tolerated_intervals: int = 3
) -> DataFrame:
    """One row per pause of a monitored node that is longer than ``tolerated_intervals`` of its sampling intervals."""
    interval_us = F.when(
        F.col("is_monitored"), F.col("sampling_interval").cast("bigint") * 1000
    )
    intervals = nodes.groupBy(*SERVER_NODE_KEYS).agg(
        F.max_by(interval_us, "id").alias("interval_us")
    )
    times = samples.select(*SERVER_NODE_KEYS, "received_ts").distinct()
    watched = join_lookup(
        times, intervals.filter(F.col("interval_us") > 0), SERVER_NODE_KEYS, "inner"
    )
    return (
        with_previous(watched, SERVER_NODE_KEYS, "received_ts")
        .withColumn("pause_us", elapsed_micros("previous.received_ts", "received_ts"))
        .filter(F.col("pause_us") > tolerated_intervals * F.col("interval_us"))
        .select(
            *SERVER_NODE_KEYS,
            F.col("previous.received_ts").alias("gap_start"),
            F.col("received_ts").alias("gap_end"),
            F.expr("pause_us DIV interval_us - 1").alias("missed"),
        )
    )


def find_quality_outages(samples: DataFrame) -> DataFrame:
    """One row per unbroken run of a node's samples that are not Good, with the time at which it recovered."""
    gated = deduplicate_samples(
        samples, *SERVER_NODE_KEYS, "received_ts", "status_code"
    ).withColumn("is_good", is_good())
    found = aggregate_runs(
        gated,
        SERVER_NODE_KEYS,
        ["received_ts", "sample_id"],
        ["is_good"],
        opening=["status_code"],
    )
    return found.filter(~F.col("is_good")).select(
        F.col("sample_id").alias("first_sample_id"),
        *SERVER_NODE_KEYS,
        F.col("status_code").alias("first_status"),
        F.col("received_ts").alias("started"),
        F.col("length").alias("samples"),
        F.col("next_time").alias("recovered"),
    )


def detect_type_drift(nodes: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per registered node and type that its samples had although the registry declares another."""
    typed = deduplicate_samples(
        samples.filter(has_known_type()),
        *SERVER_NODE_KEYS,
        "type_id",
        "is_array",
        "received_ts",
    )
    observed = typed.groupBy(*SERVER_NODE_KEYS, type_name().alias("observed_type")).agg(
        F.count("*").alias("samples"),
        F.min("received_ts").alias("first_seen"),
        F.max("received_ts").alias("last_seen"),
    )
    return (
        nodes.select("id", *SERVER_NODE_KEYS, F.col("data_type").alias("declared_type"))
        .join(observed, list(SERVER_NODE_KEYS))
        .filter(F.col("declared_type") != F.col("observed_type"))
        .drop(*SERVER_NODE_KEYS)
    )


def compute_poll_completeness(polls: DataFrame) -> DataFrame:
    """Per server and day, how many polls failed or were answered with too few or too many results."""
    asked, got = F.col("asked"), F.col("got")
    sizes = polls.select(
        "poll_id",
        "server_id",
        day_of("received_ts").alias("day"),
        F.array_size("node_ids").alias("asked"),
        # One field is enough to measure the list, and spares reading the others.
        F.array_size("results.type_id").alias("got"),
    ).distinct()
    return sizes.groupBy("server_id", "day").agg(
        F.count("*").alias("polls"),
        F.count_if(got.isNull()).alias("failed"),
        F.count_if(got < asked).alias("short_replies"),
        F.count_if(got > asked).alias("long_replies"),
        F.sum(asked).alias("requested"),
        F.sum(F.least(asked, F.coalesce(got, F.lit(0)))).alias("answered"),
    )


def compute_clock_offsets(samples: DataFrame) -> DataFrame:
    """Per server and day, the least, median and greatest lead of its clock over the collector's, in microseconds."""
    offsets = deduplicate_samples(
        samples.filter(all_not_null("server_id", "server_ts", "received_ts")),
        "server_id",
        day_of("received_ts").alias("day"),
        elapsed_micros("received_ts", "server_ts").alias("offset"),
    )
    extremes = F.min("offset").alias("min_us"), F.max("offset").alias("max_us")
    return compute_exact_medians(
        offsets, ["server_id", "day"], "offset", *extremes
    ).select(
        "server_id",
        "day",
        F.col("size").alias("samples"),
        "min_us",
        F.col("median").alias("median_us"),
        "max_us",
    )


def build_server_sessions(
    minutes: DataFrame, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Each server's connected periods, from its ``first_received``, ``last_received`` and ``samples`` per minute.

    No pause within a clock minute can reach the timeout, so a minute never has to be looked into.
    """
    if timeout < MINUTE:
        raise ValueError("The session timeout must be at least one minute.")
    in_order = Window.partitionBy("server_id").orderBy("first_received")
    pause = F.col("first_received") - F.lag("last_received").over(in_order)
    return (
        minutes.withColumn("reconnects", pause > F.lit(timeout))
        .withColumn("session", F.count_if("reconnects").over(in_order))
        .groupBy("server_id", "session")
        .agg(
            F.min("first_received").alias("session_start"),
            F.max("last_received").alias("session_end"),
            F.sum("samples").alias("samples"),
        )
        .drop("session")
    )
