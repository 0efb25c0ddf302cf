"""Change point detection for persistent shifts in a sensor's level or noise, e.g. after wear, repair or recalibration.

Readings are first aggregated to an hourly level (the median) and noise (half the interquartile range). This removes
spikes and bounds each series to one point per hour, regardless of sampling rate. Hours without readings are skipped.
A change point is detected between two hours if

* the difference between the means on either side is statistically significant and large relative to their variability,
* a step function fits these hours better than a linear trend, which rules out drift, and
* both the old and the new state persist over a much longer window, as far as data is available.

The raw readings in those two hours are then used to refine the change time to the second.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugehouse.functions.clock import HOUR, SECOND, floor_time
from gaugehouse.operators.keyed import all_not_null
from gaugehouse.operators.series import numbers
from gaugehouse.sources.scratch import stage

# Minimums for a step: hours on each side, effect size in standard deviations, and t-value.
_MIN_HOURS = 4
_STRENGTH_THRESHOLD = 1.5
_T_VALUE_THRESHOLD = 6.5
# Minimum step relative to the larger side. Noise must double or halve; a level need only exceed rounding error.
_MIN_NOISE_STEP = 0.5
_MIN_LEVEL_STEP = 1e-9
# Minimum readings per hour needed to estimate noise.
_MIN_NOISE_READINGS = 8

_CHANGE_KEY = ("node_id", "kind", "hour")


def sensor_change_points(
    readings: DataFrame, short_window_hours: int = 24, long_window_hours: int = 168
) -> DataFrame:
    """Return one row per change: its ``kind`` ('level' or 'noise'), ``changed_at``, and the metric before and after.

    ``strength`` is the step size in standard deviations, or null if the surrounding hours have zero variance.
    """
    values = (
        numbers(readings)
        .filter(all_not_null("timestamp"))
        .select("node_id", "timestamp", "number")
    )
    values = values.withColumn("hour", floor_time("timestamp", HOUR))
    hourly_stats = _clip_isolated_outliers(_compute_hourly_stats(values))
    changes = stage(
        _detect_hourly_changes(hourly_stats, short_window_hours, long_window_hours)
    )
    return changes.join(
        _refine_change_times(changes, values), list(_CHANGE_KEY)
    ).select("node_id", "changed_at", "kind", "before", "after", "strength")


def _compute_hourly_stats(values: DataFrame) -> DataFrame:
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    noise = F.when(F.col("readings") >= _MIN_NOISE_READINGS, (q3 - q1) / 2)
    metrics = F.explode(F.create_map(F.lit("level"), median, F.lit("noise"), noise))
    return (
        values.groupBy("node_id", "hour")
        .agg(
            F.percentile_approx("number", [0.25, 0.5, 0.75], 1000).alias("quartiles"),
            F.count("*").alias("readings"),
        )
        .select(
            "node_id", "hour", median.alias("level"), metrics.alias("kind", "measure")
        )
        .filter(all_not_null("measure"))
    )


def _clip_isolated_outliers(hourly_stats: DataFrame) -> DataFrame:
    """Clip each hour to the second-lowest and second-highest values in its window to suppress isolated spikes."""
    window_values = F.col("around")
    clipped = F.least(
        F.greatest("measure", window_values[1]), F.element_at(window_values, -2)
    )
    return (
        hourly_stats.withColumn(
            "around",
            F.sort_array(
                F.collect_list("measure").over(_series_window().rowsBetween(-10, 10))
            ),
        )
        .withColumn(
            "measure",
            F.when(F.size(window_values) > 2, clipped).otherwise(F.col("measure")),
        )
        .drop("around")
    )


def _with_before_after_stats(
    hourly_stats: DataFrame, short_hours: int, long_hours: int
) -> DataFrame:
    """Add rolling statistics for the windows before and after the start of each hour."""
    window = _series_window()
    before_window = window.rowsBetween(-short_hours, -1)
    after_window = window.rowsBetween(0, short_hours - 1)
    current_hour = F.struct("hour", "level")
    return hourly_stats.withColumn("place", F.row_number().over(window)).withColumns(
        {
            "n_before": F.count("*").over(before_window),
            "n_after": F.count("*").over(after_window),
            "before": F.avg("measure").over(before_window),
            "after": F.avg("measure").over(after_window),
            "step_error": F.regr_syy("measure", "place").over(before_window)
            + F.regr_syy("measure", "place").over(after_window),
            "slope": F.regr_slope("measure", "place").over(
                window.rowsBetween(-short_hours, short_hours - 1)
            ),
            "long_before": F.avg("measure").over(window.rowsBetween(-long_hours, -1)),
            "long_after": F.avg("measure").over(window.rowsBetween(0, long_hours - 1)),
            "adjoining": F.array(F.lag(current_hour).over(window), current_hour),
        }
    )


def _detect_hourly_changes(
    hourly_stats: DataFrame, short_hours: int, long_hours: int
) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    step = F.abs(after - before)
    count = F.col("n_before") + F.col("n_after")
    variance = F.try_divide("step_error", count - 2)
    # Reduction in squared error from a step fit and from a linear fit, relative to a constant fit.
    step_gain = step * step * F.col("n_before") * F.col("n_after") / count
    linear_gain = F.pow("slope", 2) * count * (count * count - 1) / 12

    min_step_ratio = F.when(F.col("kind") == "noise", _MIN_NOISE_STEP).otherwise(
        _MIN_LEVEL_STEP
    )
    is_large = (step > min_step_ratio * F.greatest(F.abs(before), F.abs(after))) & (
        step * step >= _STRENGTH_THRESHOLD**2 * variance
    )
    is_significant = (F.least("n_before", "n_after") >= _MIN_HOURS) & (
        step_gain >= _T_VALUE_THRESHOLD**2 * variance
    )
    is_stable_before = F.abs(F.col("long_before") - before) < F.abs(
        F.col("long_before") - after
    )
    is_stable_after = F.abs(F.col("long_after") - after) < F.abs(
        F.col("long_after") - before
    )

    is_change = (
        is_large
        & is_significant
        & (step_gain > linear_gain)
        & is_stable_before
        & is_stable_after
    )
    candidate = F.when(is_change, F.struct(step_gain.alias("gain"), "hour"))
    return (
        _with_before_after_stats(hourly_stats, short_hours, long_hours)
        .withColumn(
            "is_clearest",
            candidate
            == F.max(candidate).over(
                _series_window().rowsBetween(1 - short_hours, short_hours - 1)
            ),
        )
        .filter("is_clearest")
        .select(
            *_CHANGE_KEY,
            "before",
            "after",
            F.try_divide(step, F.sqrt(variance)).alias("strength"),
            "adjoining"
        )
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy("node_id", "kind").orderBy("hour")


def _refine_change_times(changes: DataFrame, values: DataFrame) -> DataFrame:
    """Locate each change at the peak of a cumulative sum: +1 per reading closer to the old state, -1 otherwise."""
    adjacent_hours = changes.withColumnRenamed("hour", "change_hour").select(
        "*", F.inline("adjoining")
    )
    metric = F.when(F.col("kind") == "level", F.col("number")).otherwise(
        F.abs(F.col("number") - F.col("level"))
    )
    old_state_vote = F.when(
        F.abs(metric - F.col("before")) < F.abs(metric - F.col("after")), 1
    ).otherwise(-1)
    cumulative_window = Window.partitionBy(*_CHANGE_KEY).orderBy("starts_at")
    return (
        values.join(adjacent_hours, ["node_id", "hour"])
        .groupBy(
            "node_id",
            "kind",
            F.col("change_hour").alias("hour"),
            floor_time("timestamp", SECOND),
        )
        .agg(
            F.sum(old_state_vote).alias("votes"), F.min("timestamp").alias("starts_at")
        )
        .withColumn("lead", F.sum("votes").over(cumulative_window) - F.col("votes"))
        .groupBy(*_CHANGE_KEY)
        .agg(F.max_by("starts_at", F.struct("lead", "starts_at")).alias("changed_at"))
    )
