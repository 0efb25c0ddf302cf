"""Plans that monitor data freshness, completeness and quality across the server fleet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import health, sketches
from gaugehouse.plans.context import AS_OF, table
from gaugehouse.schemas import ALARMS, NODES, POLLS, SAMPLES, SERVERS


def server_health(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Summarise monitored nodes, the last hour's samples and open alarms, with one row per registered server."""
    return health.summarise_server_health(
        *(table(spark, data_dir, spec) for spec in (SERVERS, NODES, SAMPLES, ALARMS)),
        now
    )


def stale_nodes(spark: SparkSession, data_dir: str, now: datetime = AS_OF) -> DataFrame:
    """Find monitored nodes on active servers with no Good sample in the last hour."""
    return health.find_stale_nodes(
        *(table(spark, data_dir, spec) for spec in (NODES, SERVERS, SAMPLES)), now
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in which a monitored node missed several sampling intervals."""
    return health.find_reading_gaps(
        table(spark, data_dir, SAMPLES), table(spark, data_dir, NODES)
    )


def quality_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's runs of consecutive rejected samples, with their recovery times."""
    return health.find_quality_outages(table(spark, data_dir, SAMPLES))


def type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nodes whose observed data type differs from the type declared in the registry."""
    return health.detect_type_drift(
        table(spark, data_dir, NODES), table(spark, data_dir, SAMPLES)
    )


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of read responses per server and day."""
    return health.compute_poll_completeness(table(spark, data_dir, POLLS))


def clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the clock offset from the collector per server and day."""
    return health.compute_clock_offsets(table(spark, data_dir, SAMPLES))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, fleet-wide percentiles of the delay before samples reach the collector."""
    return sketches.approx_delay_percentiles(table(spark, data_dir, SAMPLES))
