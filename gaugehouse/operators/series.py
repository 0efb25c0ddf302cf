"""Time series operations on stored readings: rollups, resampling, run detection, counters and uptime.

Quality is ignored throughout, since only Good samples are stored by the collector.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_of,
    floor_micros,
    floor_time,
    from_micros,
    to_micros,
    duration_micros,
)
from gaugehouse.functions.values import (
    is_counter_reading,
    is_finite_float_reading,
    is_boolean_reading,
    parse_boolean,
)
from gaugehouse.operators.keyed import all_not_null, last_per_key
from gaugehouse.operators.slices import aggregate_runs, with_next, with_previous
from gaugehouse.operators.spans import with_trailing_statistics

NODE_KEYS = ("node_id",)

POLLING_INTERVAL = timedelta(seconds=10)
# Maximum time a value is carried forward without a newer reading.
MAX_HOLD_DURATION = timedelta(minutes=10)


def numbers(readings: DataFrame) -> DataFrame:
    """Keep readings with a finite floating-point value, and add the parsed value as ``number``."""
    return readings.filter(is_finite_float_reading()).withColumn(
        "number", F.col("value").try_cast("double")
    )


def extract_measurements(live: DataFrame) -> DataFrame:
    """Return one ``number`` per node and timestamp, with the sensor's normal range as ``low`` and ``high``."""
    return _deduplicate_readings(
        numbers(live),
        number=F.col("number"),
        low=F.col("min_value").cast("double"),
        high=F.col("max_value").cast("double"),
    )


def _deduplicate_readings(readings: DataFrame, **values: Column) -> DataFrame:
    """Deduplicate by node and non-null timestamp, keeping the lowest ``id`` and that row's ``values``."""
    return (
        readings.filter(all_not_null("timestamp"))
        .groupBy("node_id", "timestamp")
        .agg(
            F.min("id").alias("id"),
            *(F.min_by(value, "id").alias(name) for name, value in values.items())
        )
    )


def compute_hourly_rollup(live: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean, first and last measurement per node and clock hour."""
    return (
        extract_measurements(live)
        .groupBy("node_id", floor_time("timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("readings"),
            F.min("number").alias("lowest"),
            F.max("number").alias("highest"),
            F.avg("number").alias("mean"),
            F.min_by("number", "timestamp").alias("opening"),
            F.max_by("number", "timestamp").alias("closing"),
        )
    )


def compute_rolling_statistics(
    live: DataFrame, window_duration: timedelta = 10 * MINUTE
) -> DataFrame:
    """Return each measurement with its node's count, mean, min and max over the trailing ``window_duration``."""
    return with_trailing_statistics(
        extract_measurements(live).select("id", "node_id", "timestamp", "number"),
        NODE_KEYS,
        window_duration,
    )


def compute_time_weighted_average(
    live: DataFrame, max_hold: timedelta = MAX_HOLD_DURATION
) -> DataFrame:
    """Compute the mean per node and clock hour, weighting each measurement by its hold duration."""
    series = with_next(
        extract_measurements(live).select("node_id", "timestamp", "number"),
        NODE_KEYS,
        "timestamp",
    )
    return (
        _split_hold_time_by_period(series, HOUR, max_hold)
        .groupBy("node_id", "period")
        .agg(
            F.sum("held_us").alias("held_us"),
            F.sum(F.col("number") * F.col("held_us")).alias("area"),
        )
        .select(
            "node_id",
            from_micros("period").alias("hour_start"),
            "held_us",
            (F.col("area") / F.col("held_us")).alias("mean"),
        )
    )


def compute_daily_on_time(
    live: DataFrame, max_hold: timedelta = MAX_HOLD_DURATION
) -> DataFrame:
    """Compute the microseconds spent on and off, and the off-to-on transition count, per boolean signal and day."""
    states = _deduplicate_readings(
        live.filter(is_boolean_reading()), is_on=parse_boolean()
    )
    intervals = _split_hold_time_by_period(
        with_next(states, NODE_KEYS, "timestamp", "is_on"), DAY, max_hold
    )
    is_on = F.col("is_on")
    zero = F.lit(0).cast("bigint")

    def build_metrics(
        timestamp: Column, on_us: Column, off_us: Column, starts: int
    ) -> Column:
        return F.struct(
            day_of(timestamp).alias("day"),
            on_us.alias("on_us"),
            off_us.alias("off_us"),
            F.lit(starts).alias("starts"),
        )

    # Emit each start from the preceding off reading, but attribute it to the day of the on reading, whatever the gap.
    precedes_start = (
        ~is_on & F.col("next.is_on") & (F.col("period") <= F.col("held_from"))
    )
    on_us = F.when(is_on, F.col("held_us")).otherwise(zero)
    metrics = F.array(
        build_metrics(from_micros("period"), on_us, F.col("held_us") - on_us, 0),
        F.when(precedes_start, build_metrics(F.col("next.timestamp"), zero, zero, 1)),
    )
    return (
        intervals.select("node_id", F.inline(metrics))
        .filter(all_not_null("day"))
        .groupBy("node_id", "day")
        .agg(*(F.sum(column).alias(column) for column in ("on_us", "off_us", "starts")))
    )


def _split_hold_time_by_period(
    series: DataFrame, period: timedelta, max_hold: timedelta
) -> DataFrame:
    """Split each reading's hold interval into one row per ``period``, with the overlap in microseconds."""
    start = F.col("held_from")
    end = F.col("held_until")
    periods = F.sequence(
        floor_micros(start, period),
        end - 1,
        F.lit(duration_micros(period)).cast("bigint"),
    )
    return (
        series.withColumn("held_from", to_micros("timestamp"))
        .withColumn(
            "held_until",
            F.least(to_micros("next.timestamp"), start + duration_micros(max_hold)),
        )
        .withColumn("period", F.explode(periods))
        .withColumn(
            "held_us",
            F.least(end, F.col("period") + duration_micros(period))
            - F.greatest(start, F.col("period")),
        )
    )


def resample_forward_fill(
    live: DataFrame, step: timedelta = POLLING_INTERVAL, max_hold: timedelta = MINUTE
) -> DataFrame:
    """Resample each series to a regular grid, forward-filling the latest reading less than ``max_hold`` old."""
    timestamped = live.filter(all_not_null("timestamp")).select(
        "id", "node_id", "value", "data_type", "timestamp"
    )
    # Only the last reading at or before each grid time is used, which reduces a dense series to one row per step.
    aligned = timestamped.withColumn(
        "first_shown", -floor_micros(-to_micros("timestamp"), step)
    )
    latest_per_step = with_next(
        last_per_key(aligned, ["node_id", "first_shown"], "timestamp", "id"),
        NODE_KEYS,
        "timestamp",
    )
    fill_end = F.least(
        to_micros("next.timestamp"), to_micros("timestamp") + duration_micros(max_hold)
    )
    grid = F.sequence(
        "first_shown", F.col("until") - 1, F.lit(duration_micros(step)).cast("bigint")
    )
    return (
        latest_per_step.withColumn("until", fill_end)
        .withColumn(
            "grid", F.explode(F.when(F.col("first_shown") < F.col("until"), grid))
        )
        .select(
            "node_id",
            from_micros("grid").alias("grid_time"),
            "value",
            "data_type",
            "timestamp",
        )
    )


def value_runs(live: DataFrame) -> DataFrame:
    """Return one row per node and run of unchanged value and type, to identify state changes and frozen sensors."""
    runs = aggregate_runs(
        live.filter(all_not_null("timestamp")),
        NODE_KEYS,
        ["timestamp", "id"],
        ["value", "data_type"],
    )
    return runs.select(
        F.col("id").alias("first_id"),
        "node_id",
        "value",
        "data_type",
        F.col("timestamp").alias("started"),
        F.col("last_time").alias("last_seen"),
        F.col("length").alias("readings"),
        F.col("next_time").alias("changed_at"),
    )


def find_frozen_sensors(
    live: DataFrame, min_readings: int = 20, min_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find runs where an analogue sensor repeated one value for at least ``min_readings`` and ``min_duration``."""
    runs = aggregate_runs(
        extract_measurements(live), NODE_KEYS, ["timestamp"], ["number"]
    )
    is_frozen = (F.col("length") >= min_readings) & (
        F.col("last_time") - F.col("timestamp") >= F.lit(min_duration)
    )
    return runs.filter(is_frozen).select(
        "node_id",
        F.col("timestamp").alias("frozen_since"),
        F.col("last_time").alias("last_seen"),
        "number",
        F.col("length").alias("readings"),
        F.col("next_time").alias("moved_at"),
    )


def find_range_excursions(live: DataFrame) -> DataFrame:
    """Return one row per run of consecutive measurements above, or below, the sensor's normal range."""
    numeric_value = F.col("number")
    side = F.when(numeric_value > F.col("high"), "high").when(
        numeric_value < F.col("low"), "low"
    )
    classified = extract_measurements(live).withColumns(
        {"side": side, "least": numeric_value, "greatest": numeric_value}
    )
    runs = aggregate_runs(
        classified,
        NODE_KEYS,
        ["timestamp"],
        ["side"],
        totals={"least": F.min, "greatest": F.max},
    )
    return runs.filter(all_not_null("side")).select(
        "node_id",
        F.col("timestamp").alias("started"),
        "side",
        F.col("last_time").alias("ended"),
        F.col("length").alias("readings"),
        F.when(F.col("side") == "high", F.col("greatest"))
        .otherwise(F.col("least"))
        .alias("peak"),
    )


def compute_counter_increase(live: DataFrame) -> DataFrame:
    """Compute each counter's daily increase, treating any decrease as a reset to zero."""
    counters = _deduplicate_readings(
        live.filter(is_counter_reading()),
        total=F.col("value").try_cast("decimal(20,0)"),
    )
    total = F.col("total")
    prev_total = F.col("previous.total")
    delta = F.when(total < prev_total, total).otherwise(
        total - F.coalesce(prev_total, total)
    )
    return (
        with_previous(counters, NODE_KEYS, "timestamp", "total")
        .groupBy("node_id", day_of("timestamp").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(delta.cast("decimal(38,0)")).alias("increase"),
            F.count_if(total < prev_total).alias("resets"),
        )
    )
