"""Plans over the alarm log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import alarms
from gaugehouse.plans.context import AS_OF, table
from gaugehouse.schemas import ALARMS, LIVE, SERVERS


def active_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alarms with their servers, ranked by highest severity and then most recent event time."""
    return alarms.rank_alarms(
        alarms.active_alarms(
            table(spark, data_dir, ALARMS), table(spark, data_dir, SERVERS)
        )
    )


def alarm_last_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each alarm to its source node's latest stored value as of the event time."""
    return alarms.alarm_last_reading(
        table(spark, data_dir, ALARMS), table(spark, data_dir, LIVE)
    )


def alarm_window_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor's mean over the five minutes before and after each active alarm."""
    return alarms.alarm_window_readings(
        table(spark, data_dir, ALARMS), table(spark, data_dir, LIVE)
    )


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each alarm condition was active."""
    return alarms.alarm_episodes(table(spark, data_dir, ALARMS))


def nuisance_alarms(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find conditions that are chattering (rapidly raised and cleared) or standing (active for at least a day)."""
    return alarms.nuisance_alarms(table(spark, data_dir, ALARMS), now)


def alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a server raised more than ten alarms per ten-minute window."""
    return alarms.alarm_floods(table(spark, data_dir, ALARMS))


def alarm_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's top ten nodes by number of alarms raised."""
    return alarms.alarm_top_sources(table(spark, data_dir, ALARMS))


def alarm_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms by server, type and day, with subtotals and a grand total."""
    return alarms.alarm_rollup(table(spark, data_dir, ALARMS))


def alarm_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one condition follows another within a minute, to help identify redundant alarms."""
    return alarms.alarm_followers(table(spark, data_dir, ALARMS))
