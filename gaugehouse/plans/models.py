"""Plans that fit and apply statistical and ML models on fleet data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.models import (
    anomalies,
    change_points,
    clusters,
    correlation,
    root_causes,
    trends,
)
from gaugehouse.models.alarm_risk import AlarmRiskModel
from gaugehouse.models.forecast import Forecaster
from gaugehouse.operators.series import extract_measurements
from gaugehouse.plans.context import (
    AS_OF,
    load_all_readings,
    load_resolved_references,
    create_scratch_store,
    table,
)
from gaugehouse.schemas import ALARMS, ARCHIVE, LIVE, SAMPLES
from gaugehouse.sources.scratch import checkpoint


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between sensors on the same server, at one-minute resolution."""
    return correlation.sensor_correlation(table(spark, data_dir, SAMPLES))


def sensor_drift_trends(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fit a linear trend for each sensor to detect gradual drift."""
    return trends.sensor_drift_trends(table(spark, data_dir, LIVE), now)


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each sensor's baseline level and spread from the archive, then score the live readings."""
    baselines_table = create_scratch_store(spark, data_dir).table(anomalies.BASELINES)
    baselines_table.replace(anomalies.fit_baselines(table(spark, data_dir, ARCHIVE)))
    return anomalies.score_readings(
        table(spark, data_dir, LIVE), baselines_table.read()
    )


def forecast_next_reading(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2025, 1, 8, 12)
) -> DataFrame:
    """Train and save a forecasting model on measurements before ``split``, then predict those from ``split`` on."""
    measurements_df = checkpoint(
        extract_measurements(table(spark, data_dir, LIVE)).drop("low", "high")
    )
    model = Forecaster(create_scratch_store(spark, data_dir))
    model.train(measurements_df, before=split)
    return model.predict(measurements_df, since=split)


def predict_alarms(
    spark: SparkSession, data_dir: str, split: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Train and save an alarm risk model on data before ``split``, then score measurements from ``split`` on."""
    live_df = table(spark, data_dir, LIVE)
    alarms_df = table(spark, data_dir, ALARMS)
    model = AlarmRiskModel(create_scratch_store(spark, data_dir))
    model.train(live_df, alarms_df, before=split)
    return model.score(live_df, alarms_df, since=split)


def cluster_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sensors into four clusters by their proportions of Good, empty and late samples."""
    return clusters.cluster_sensors(table(spark, data_dir, SAMPLES))


def sensor_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points (sustained shifts in level or noise) over each sensor's full history."""
    return change_points.sensor_change_points(load_all_readings(spark, data_dir))


def alarm_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nodes in each alarm flood by root cause likelihood, with supporting evidence."""
    alarms_df = table(spark, data_dir, ALARMS)
    live_df = table(spark, data_dir, LIVE)
    return root_causes.alarm_root_causes(
        alarms_df, live_df, load_resolved_references(spark, data_dir)
    )
