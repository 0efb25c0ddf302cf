"""Pairwise correlation between the sensors of each server.

A self-join on server and minute would produce one row per sensor pair per minute. To avoid that, each day's sensors are
split into blocks of bounded size, ordered by start time. Each task processes a tile (two blocks that overlap in time)
as a sensor-by-minute matrix and emits the moments of each sensor pair. The moments are then merged across days.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    DAY,
    MINUTE,
    floor_micros,
    to_micros,
    duration_micros,
)
from gaugehouse.functions.status import is_good
from gaugehouse.functions.values import FLOAT_TAGS, TYPE_IDS
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, join_lookup
from gaugehouse.session import lists_by_sorting
from gaugehouse.sources.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MINUTES_PER_DAY = DAY // MINUTE
_DAY_KEY = ["server_id", "day"]
_PAIR_KEY = ["server_id", "node_a", "node_b"]
# Per side of a pair: minimum, mean offset from the minimum, and sum of squared deviations, in units of 2^exponent.
_SIDE_SCHEMA_TEMPLATE = (
    "exponent_{0} int, least_{0} double, mean_{0} double, squares_{0} double"
)
_MOMENTS_SCHEMA = (
    "server_id bigint, node_a string, node_b string, minutes bigint, products double, "
    f"{_SIDE_SCHEMA_TEMPLATE.format('a')}, {_SIDE_SCHEMA_TEMPLATE.format('b')}"
)


def sensor_correlation(
    samples: DataFrame, min_minutes: int = 10, sensors_per_block: int = 256
) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair on a server, over the minutes where both have a value.

    The correlation is null if either sensor is constant over those minutes.
    """

    def compute_tile_moments(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _pair_moments(key[0], key[2] == key[3], pdf, min_minutes)

    tiles = assign_to_tiles(samples, min_minutes, sensors_per_block).groupBy(
        *_DAY_KEY, "left", "right"
    )
    return _merge_daily_moments(
        tiles.applyInPandas(compute_tile_moments, _MOMENTS_SCHEMA)
    ).where(F.col("minutes") >= min_minutes)


def assign_to_tiles(
    samples: DataFrame, min_minutes: int, sensors_per_block: int
) -> DataFrame:
    """Replicate each sensor's daily series to every block pair (``left``, ``right``) where it may overlap others."""
    minute_of_day = F.pmod("minute", F.lit(_MINUTES_PER_DAY)).cast("smallint")
    points = F.collect_list(F.struct(minute_of_day.alias("minute"), "number"))
    other_day_minutes = (F.col("minutes") - F.size("points")).alias("elsewhere")
    # The daily aggregation and the per-sensor total share one shuffle and one sort. Skew is limited because each sensor
    # has at most one row per minute at this point.
    sensor_days = (
        _last_value_per_minute(samples)
        .repartition(*SERVER_NODE_KEYS)
        .groupBy(
            *SERVER_NODE_KEYS, F.floor(F.col("minute") / _MINUTES_PER_DAY).alias("day")
        )
        .agg(
            points.alias("points"),
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
        )
        .withColumn(
            "minutes",
            F.sum(F.size("points")).over(Window.partitionBy(*SERVER_NODE_KEYS)),
        )
        .where(F.col("minutes") >= min_minutes)
        .select(
            *_DAY_KEY,
            "node_id",
            "first",
            "last",
            other_day_minutes,
            "points.minute",
            "points.number",
        )
    )
    with lists_by_sorting(samples.sparkSession):
        sensor_days = stage(sensor_days)
    # There is at most one row per minute of the day, which bounds the window partition and the arrays collected below.
    starts = sensor_days.groupBy(*_DAY_KEY, "first").agg(
        F.count("*").alias("sensors"), F.max("last").alias("last")
    )
    ranked = starts.withColumn(
        "end", F.sum("sensors").over(Window.partitionBy(*_DAY_KEY).orderBy("first"))
    )
    ranked = ranked.withColumn("start", F.col("end") - F.col("sensors"))
    blocks = F.sequence(
        F.floor(F.col("start") / sensors_per_block),
        F.floor((F.col("end") - 1) / sensors_per_block),
    )
    intervals = F.collect_list(F.struct("first", "last", blocks.alias("blocks"))).over(
        Window.partitionBy(*_DAY_KEY)
    )
    overlapping = F.filter(
        "everyone",
        lambda other: (other.first <= F.col("last")) & (other.last >= F.col("first")),
    )
    overlapping_blocks = F.array_distinct(F.flatten(overlapping["blocks"])).alias(
        "partners"
    )
    layouts = ranked.withColumn("everyone", intervals).select(
        *_DAY_KEY, "first", "start", "sensors", overlapping_blocks
    )

    block = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("node_id"), F.col("sensors")))
        / sensors_per_block
    )
    assigned = join_lookup(sensor_days, layouts, [*_DAY_KEY, "first"]).withColumns(
        {"block": block, "partner": F.explode("partners")}
    )
    tile_keys = F.least("block", "partner").alias("left"), F.greatest(
        "block", "partner"
    ).alias("right")
    return assigned.select(
        *_DAY_KEY, *tile_keys, "block", "node_id", "elsewhere", "minute", "number"
    )


def _merge_daily_moments(moments: DataFrame) -> DataFrame:
    """Convert each pair's daily moments to a common scale and compute the correlation from within- and between-day terms."""
    pair_window = Window.partitionBy(*_PAIR_KEY)
    minutes = F.col("minutes")
    for side in "ab":
        exponent, minimum, mean, scale = (
            F.col(f"{name}_{side}") for name in ("exponent", "least", "mean", "scale")
        )
        moments = (
            moments.withColumn(
                f"scale_{side}",
                F.pow(2.0, exponent - F.max(exponent).over(pair_window)),
            )
            .withColumn(
                f"mean_{side}",
                minimum * scale
                - F.min(minimum * scale).over(pair_window)
                + mean * scale,
            )
            .withColumn(
                f"mean_{side}",
                mean
                - F.sum(minutes * mean).over(pair_window)
                / F.sum(minutes).over(pair_window),
            )
        )

    def total_comoment(within_col: str, side_x: str, side_y: str) -> Column:
        between_days = minutes * F.col(f"mean_{side_x}") * F.col(f"mean_{side_y}")
        return F.sum(
            F.col(within_col) * F.col(f"scale_{side_x}") * F.col(f"scale_{side_y}")
            + between_days
        )

    denominator = F.sqrt(
        total_comoment("squares_a", "a", "a") * total_comoment("squares_b", "b", "b")
    )
    ratio = F.try_divide(total_comoment("products", "a", "b"), denominator)
    correlation = F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
    return moments.groupBy(*_PAIR_KEY).agg(
        F.sum(minutes).alias("minutes"), correlation.alias("correlation")
    )


def _last_value_per_minute(samples: DataFrame) -> DataFrame:
    """Return the last finite floating-point value with Good status for each sensor and epoch minute."""
    is_float = F.col("type_id").isin(*(TYPE_IDS[tag] for tag in FLOAT_TAGS)) & ~F.col(
        "is_array"
    ).eqNullSafe(True)
    minute = F.call_function(
        "div",
        floor_micros(to_micros("received_ts"), MINUTE),
        F.lit(duration_micros(MINUTE)),
    )
    return (
        samples.where(is_good() & is_float & (F.abs("v_double") < float("inf")))
        .groupBy(*SERVER_NODE_KEYS, minute.alias("minute"))
        .agg(F.max_by("v_double", F.struct("received_ts", "sample_id")).alias("number"))
    )


def _pair_moments(
    server_id: int, is_diagonal_tile: bool, pdf: pd.DataFrame, min_minutes: int
) -> pd.DataFrame:
    """Compute a tile's pairwise moments, pruning pairs that cannot reach ``min_minutes`` even with their other days."""
    pdf = pdf.sort_values("node_id")
    node_ids, block, other_day_minutes = (
        pdf[column].to_numpy() for column in ("node_id", "block", "elsewhere")
    )
    minutes, minute_indices = np.unique(
        np.concatenate(pdf.minute.tolist()), return_inverse=True
    )
    values = np.full((len(node_ids), len(minutes)), np.nan)
    values[np.repeat(np.arange(len(node_ids)), pdf.minute.map(len)), minute_indices] = (
        np.concatenate(pdf.number.tolist())
    )
    present = ~np.isnan(values)

    overlap = (present.astype(float) @ present.T.astype(float)).astype(int)
    can_reach_min = (overlap > 0) & (
        overlap + np.minimum.outer(other_day_minutes, other_day_minutes) >= min_minutes
    )
    pair_mask = np.triu(can_reach_min, 1) & (
        (block[:, None] != block) | is_diagonal_tile
    )
    pairs = []
    for x_index in np.flatnonzero(pair_mask.any(axis=1)):
        y_indices = np.flatnonzero(pair_mask[x_index])
        y_values = values[np.ix_(y_indices, present[x_index])]
        x_values = np.where(
            np.isnan(y_values), np.nan, values[x_index, present[x_index]]
        )
        (x, *x_stats), (y, *y_stats) = _centre_rows(x_values), _centre_rows(y_values)
        columns = (
            node_ids[y_indices],
            overlap[x_index, y_indices],
            (x * y).sum(axis=1),
            *x_stats,
            *y_stats,
        )
        pairs.extend((server_id, node_ids[x_index], *pair) for pair in zip(*columns))
    return pd.DataFrame(pairs)


def _centre_rows(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the mean-centred rows (NaN becomes 0), then each row's exponent, minimum, mean offset and sum of squares.

    Each row is first scaled by a power of two so that squaring cannot overflow, then shifted by its minimum so that
    a constant row yields exact zeros.
    """
    _, exponents = np.frexp(
        np.maximum(
            np.nanmax(np.abs(matrix), axis=1), np.finfo(float).smallest_subnormal
        )
    )
    scaled = np.ldexp(matrix, -exponents[:, None])
    minimums = np.nanmin(scaled, axis=1)
    means = np.nanmean(scaled - minimums[:, None], axis=1)
    deviations = np.nan_to_num(scaled - minimums[:, None] - means[:, None])
    return deviations, exponents, minimums, means, (deviations * deviations).sum(axis=1)
