"""Root cause ranking for alarm floods.

Every node that raised an alarm during a flood is a candidate, scored on three features between 0 and 1:

* ``earliness``: 1 for the first node to raise an alarm, decaying with a half-life of one minute;
* ``reach``: the fraction of the other candidates in the same equipment as the node, or anywhere below it;
* ``deviation``: how far the node's measurements were from their normal range just before its first activation.

The ``score`` is their weighted sum. It is a heuristic for prioritizing investigation, not a probability.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    MINUTE,
    elapsed_micros,
    floor_time,
    duration_micros,
)
from gaugehouse.operators.alarms import FLOOD_WINDOW, alarm_floods, distinct_activations
from gaugehouse.operators.hierarchy import compute_address_space_paths
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, all_not_null, join_lookup
from gaugehouse.operators.numbering import add_row_numbers
from gaugehouse.operators.series import NODE_KEYS, extract_measurements
from gaugehouse.operators.sketches import approx_value_percentiles
from gaugehouse.operators.spans import compute_surrounding_statistics
from gaugehouse.sources.scratch import stage

EVIDENCE_WEIGHTS = {"earliness": 0.45, "reach": 0.2, "deviation": 0.35}

_FLOOD_KEY = ["server_id", "flood_start"]


def alarm_root_causes(
    alarms: DataFrame,
    live: DataFrame,
    refs: DataFrame,
    lookback: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Rank each flood's candidates, with the highest score at ``position`` 1. ``refs`` are resolved browse references."""
    candidates = stage(_find_candidates(alarms))
    floods = candidates.groupBy(*_FLOOD_KEY).agg(
        F.min("timestamp").alias("onset"), F.count("*").alias("suspects")
    )
    evidence = (
        join_lookup(candidates, floods, _FLOOD_KEY)
        .join(
            _count_related_candidates(candidates, refs),
            [*_FLOOD_KEY, "node_id"],
            "left",
        )
        .join(
            _score_deviations(candidates, live, lookback),
            ["node_id", "timestamp"],
            "left",
        )
        .withColumn(
            "earliness",
            F.pow(0.5, elapsed_micros("onset", "timestamp") / duration_micros(MINUTE)),
        )
        .withColumn("reach", F.try_divide(F.col("alongside"), F.col("suspects") - 1))
        .fillna(0.0, list(EVIDENCE_WEIGHTS))
        .withColumn(
            "score",
            sum(F.col(name) * weight for name, weight in EVIDENCE_WEIGHTS.items()),
        )
    )
    return (
        add_row_numbers(
            evidence,
            [F.desc("score"), "timestamp", "node_id"],
            "position",
            within=_FLOOD_KEY,
        )
        .withColumn("position", F.col("position").cast("int"))
        .withColumnsRenamed({"node_id": "source_node", "timestamp": "first_raise"})
        .select(
            *_FLOOD_KEY,
            "flood_end",
            "position",
            "source_node",
            "first_raise",
            "raises",
            *EVIDENCE_WEIGHTS,
            "score"
        )
    )


def _find_candidates(alarms: DataFrame) -> DataFrame:
    """Return the activation count and first activation ``timestamp`` for each flood and source node."""
    num_windows = (
        elapsed_micros("flood_start", "flood_end") / duration_micros(FLOOD_WINDOW)
    ).cast("int")
    flood_windows = alarm_floods(alarms).withColumn(
        "index", F.explode(F.sequence(F.lit(0), num_windows - 1))
    )
    flood_windows = flood_windows.withColumn(
        "slot", F.col("flood_start") + F.lit(FLOOD_WINDOW) * F.col("index")
    )
    return (
        distinct_activations(alarms)
        .filter(all_not_null("source_node"))
        .withColumn("slot", floor_time("event_time", FLOOD_WINDOW))
        .join(flood_windows, ["server_id", "slot"])
        .groupBy(*_FLOOD_KEY, "flood_end", F.col("source_node").alias("node_id"))
        .agg(F.min("event_time").alias("timestamp"), F.count("*").alias("raises"))
    )


def _count_related_candidates(candidates: DataFrame, refs: DataFrame) -> DataFrame:
    """For each candidate, count the other candidates of the same flood in its parent's subtree."""
    # Build paths from ordinals because display names can be ambiguous. Each path prefix identifies one ancestor.
    ordinal_refs = refs.withColumn("display_name", F.col("ordinal").cast("string"))
    paths = compute_address_space_paths(
        join_lookup(
            ordinal_refs,
            candidates.select("server_id").distinct(),
            ["server_id"],
            "semi",
        )
    )
    candidate_paths = candidates.join(paths, list(SERVER_NODE_KEYS))
    subtree_counts = (
        candidate_paths.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.col("depth") - 1))
        )
        .groupBy(
            *_FLOOD_KEY, F.expr("substring_index(path, '/', level)").alias("ancestor")
        )
        .agg((F.count("*") - 1).alias("alongside"))
    )
    with_parent = candidate_paths.withColumn(
        "ancestor", F.expr("substring_index(path, '/', depth - 1)")
    )
    return join_lookup(with_parent, subtree_counts, [*_FLOOD_KEY, "ancestor"]).select(
        *_FLOOD_KEY, "node_id", "alongside"
    )


def _score_deviations(
    candidates: DataFrame, live: DataFrame, lookback: timedelta
) -> DataFrame:
    """Score each candidate's pre-alarm mean: 0 at its median, 0.5 at one p05-p95 range away, approaching 1 beyond."""
    readings = join_lookup(
        live, candidates.select("node_id").distinct(), NODE_KEYS, "semi"
    )
    first_activations = candidates.select("node_id", "timestamp").distinct()
    window_stats = compute_surrounding_statistics(
        first_activations, extract_measurements(readings), NODE_KEYS, lookback
    )
    distance = F.abs(F.col("mean_before") - F.col("p50"))
    # Enforce a minimum width so that rounding error in a constant sensor's mean does not count as a deviation.
    width = F.greatest(F.col("p95") - F.col("p05"), F.abs("p50") * 1e-6)
    return join_lookup(
        window_stats, approx_value_percentiles(readings), NODE_KEYS, "inner"
    ).select(
        "node_id",
        "timestamp",
        F.try_divide(distance, distance + width).alias("deviation"),
    )
