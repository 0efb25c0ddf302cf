"""Sensor drift estimation using a linear regression per sensor."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    DAY,
    elapsed_micros,
    timestamp_ntz_lit,
    duration_micros,
)
from gaugehouse.operators.series import extract_measurements


def sensor_drift_trends(
    live: DataFrame, now: datetime, min_readings: int = 10, min_span: timedelta = DAY
) -> DataFrame:
    """Return the least-squares ``slope_per_day`` and fitted ``level_now`` for each sensor with enough measurements.

    A constant sensor gets a slope of exactly 0, regardless of rounding error in the fit.
    """
    fits = (
        extract_measurements(live)
        .withColumn(
            "days",
            elapsed_micros(timestamp_ntz_lit(now), "timestamp") / duration_micros(DAY),
        )
        .groupBy("node_id")
        .agg(
            F.count("*").alias("readings"),
            (F.max("timestamp") - F.min("timestamp")).alias("span"),
            F.when(F.min("number") == F.max("number"), F.min("number")).alias(
                "constant"
            ),
            F.regr_slope("number", "days").alias("slope"),
            F.regr_intercept("number", "days").alias("intercept"),
        )
    )
    return fits.filter(
        (F.col("readings") >= min_readings) & (F.col("span") >= F.lit(min_span))
    ).select(
        "node_id",
        "readings",
        F.when(F.col("constant").isNull(), F.col("slope"))
        .otherwise(0.0)
        .alias("slope_per_day"),
        F.coalesce("constant", "intercept").alias("level_now"),
    )
