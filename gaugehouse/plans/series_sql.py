"""DuckDB reference queries for the time series plans."""

from gaugehouse.plans.shared_sql import MEASUREMENTS, build_numbered_runs_sql

_IS_FIRST_STORED = "row_number() OVER (PARTITION BY node_id, timestamp ORDER BY id) = 1"
_SERIES_WINDOW = "(PARTITION BY node_id ORDER BY timestamp)"


def _build_hold_time_sql(relation: str, unit: str) -> str:
    """Build a subquery splitting each reading's hold time into ``held`` microseconds per ``period`` of one ``unit``."""
    return f"""(
    SELECT *, epoch_us(least(held_until, period + INTERVAL 1 {unit})) - epoch_us(greatest(timestamp, period)) AS held
    FROM (
        SELECT *, date_trunc('{unit}', timestamp) + unnest([INTERVAL 0 {unit}, INTERVAL 1 {unit}]) AS period
        FROM (
            SELECT *, least(lead(timestamp) OVER {_SERIES_WINDOW}, timestamp + INTERVAL 10 MINUTE) AS held_until FROM {relation}
        )
    ) WHERE period < held_until
)"""


HOURLY_ROLLUP = f"""
SELECT node_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS readings, min(number) AS lowest,
    max(number) AS highest, avg(number) AS mean, arg_min(number, timestamp) AS opening,
    arg_max(number, timestamp) AS closing
FROM {MEASUREMENTS} GROUP BY ALL
"""

TIME_WEIGHTED_AVERAGE = f"""
SELECT node_id, period AS hour_start, sum(held)::BIGINT AS held_us, sum(number * held) / sum(held) AS mean
FROM {_build_hold_time_sql(MEASUREMENTS, "hour")} GROUP BY ALL
"""

ROLLING_STATISTICS = f"""
SELECT id, node_id, timestamp, number, count(*) OVER span AS readings, avg(number) OVER span AS mean,
    min(number) OVER span AS lowest, max(number) OVER span AS highest
FROM {MEASUREMENTS}
WINDOW span AS (PARTITION BY node_id ORDER BY epoch_us(timestamp) RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW)
"""

RESAMPLE_FORWARD_FILL = """
SELECT node_id, grid_time, value, data_type, timestamp
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, timestamp) + to_seconds(unnest(range(0, 70, 10))) AS grid_time
    FROM live_data
) WHERE timestamp <= grid_time AND timestamp > grid_time - INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY node_id, grid_time ORDER BY timestamp DESC, id DESC) = 1
"""

VALUE_RUNS = f"""
SELECT arg_min(id, place) AS first_id, node_id, value, data_type, min(timestamp) AS started,
    max(timestamp) AS last_seen, count(*) AS readings,
    lead(min(timestamp)) OVER (PARTITION BY node_id ORDER BY run) AS changed_at
FROM {build_numbered_runs_sql("(FROM live_data WHERE timestamp IS NOT NULL)", "node_id", "timestamp, id", "value, data_type")}
GROUP BY node_id, run, value, data_type
"""

FROZEN_SENSORS = f"""
SELECT node_id, min(timestamp) AS frozen_since, max(timestamp) AS last_seen, number, count(*) AS readings,
    lead(min(timestamp)) OVER (PARTITION BY node_id ORDER BY run) AS moved_at
FROM {build_numbered_runs_sql(MEASUREMENTS, "node_id", "timestamp", "number")}
GROUP BY node_id, run, number QUALIFY readings >= 20 AND last_seen >= frozen_since + INTERVAL 5 MINUTE
"""

DEADBAND_COMPRESSION = f"""
WITH series AS (
    SELECT node_id,
        list([{{'id': id, 'timestamp': timestamp, 'number': number, 'band': greatest((high - low) / 100, 0)}}]
            ORDER BY timestamp) AS points
    FROM {MEASUREMENTS} GROUP BY node_id
), thinned AS (
    SELECT node_id, unnest(list_reduce(points,
        lambda kept, point: if(abs(point[1].number - kept[-1].number) > point[1].band, kept || point, kept))) AS point
    FROM series
)
SELECT point.id AS id, node_id, point.timestamp AS timestamp, point.number AS number FROM thinned
"""

COUNTER_INCREASE = f"""
WITH counts AS (
    SELECT node_id, timestamp, try_cast(value AS HUGEINT) AS total FROM live_data
    WHERE timestamp IS NOT NULL AND data_type IN ('UInt16', 'UInt32', 'UInt64')
        AND regexp_full_match(value, '[0-9]{{1,20}}')
    QUALIFY {_IS_FIRST_STORED}
)
SELECT node_id, timestamp::DATE AS day, count(*) AS readings,
    sum(if(step < 0, total, step))::DECIMAL(38, 0) AS increase, count(*) FILTER (step < 0) AS resets
FROM (SELECT *, coalesce(total - lag(total) OVER {_SERIES_WINDOW}, 0) AS step FROM counts) GROUP BY ALL
"""

_BOOLEAN_STATES = f"""(
    SELECT *, lag(value) OVER {_SERIES_WINDOW} AS previous
    FROM (
        SELECT node_id, timestamp, value FROM live_data
        WHERE timestamp IS NOT NULL AND data_type = 'Boolean' AND value IN ('True', 'False') QUALIFY {_IS_FIRST_STORED}
    )
)"""

ON_TIME_PER_DAY = f"""
SELECT node_id, period::DATE AS day, sum(if(value = 'True', held, 0))::BIGINT AS on_us,
    sum(if(value = 'False', held, 0))::BIGINT AS off_us,
    count(*) FILTER (value = 'True' AND previous = 'False' AND period <= timestamp) AS starts
FROM {_build_hold_time_sql(_BOOLEAN_STATES, "day")} GROUP BY ALL
"""

_RANGE_FLAGGED_MEASUREMENTS = f"(SELECT *, CASE WHEN number > high THEN 'high' WHEN number < low THEN 'low' END AS side FROM {MEASUREMENTS})"

RANGE_EXCURSIONS = f"""
SELECT node_id, min(timestamp) AS started, side, max(timestamp) AS ended, count(*) AS readings,
    if(side = 'high', max(number), min(number)) AS peak
FROM {build_numbered_runs_sql(_RANGE_FLAGGED_MEASUREMENTS, "node_id", "timestamp", "side")} WHERE side IS NOT NULL GROUP BY node_id, run, side
"""
