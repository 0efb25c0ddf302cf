"""Anomaly scoring against outlier-robust sensor baselines: the median and median absolute deviation (MAD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.keyed import join_lookup
from gaugehouse.operators.medians import compute_exact_medians
from gaugehouse.operators.series import NODE_KEYS, numbers
from gaugehouse.schemas import DOUBLE, TEXT, Field, TableSpec
from gaugehouse.sources.scratch import stage

BASELINES = TableSpec(
    "models/sensor_baselines",
    (Field("node_id", TEXT), Field("centre", DOUBLE), Field("spread", DOUBLE)),
)


def fit_baselines(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute the median (``centre``) and MAD (``spread``) per sensor with at least ``min_readings`` numeric values."""
    values = numbers(readings).select("node_id", "number")
    medians = compute_exact_medians(values, NODE_KEYS, "number").filter(
        F.col("size") >= min_readings
    )
    centres = stage(medians.select("node_id", F.col("median").alias("centre")))
    abs_deviation = F.abs(F.col("number") - F.col("centre"))
    deviations = join_lookup(values, centres, NODE_KEYS, "inner").withColumn(
        "distance", abs_deviation
    )
    median_deviations = compute_exact_medians(
        deviations, NODE_KEYS, "distance", F.first("centre").alias("centre")
    )
    return median_deviations.select(
        "node_id", "centre", F.col("median").alias("spread")
    )


def score_readings(readings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score numeric readings by absolute deviation from the sensor median, in MADs. ``score`` is null if MAD is 0."""
    score = F.try_divide(F.abs(F.col("number") - F.col("centre")), F.col("spread"))
    joined = numbers(readings).join(baselines, "node_id")
    return joined.select(
        "id", "node_id", "number", "centre", "spread", score.alias("score")
    )
