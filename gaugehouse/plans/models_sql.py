"""DuckDB reference queries for the model plans. Some cover only the output that is independent of model fitting."""

from gaugehouse.plans.shared_sql import IS_GOOD, IS_NUMBER, MEASUREMENTS, NOW, SAMPLES

SENSOR_CORRELATION = f"""
WITH numbers AS (
    SELECT server_id, node_id, date_trunc('minute', received_ts) AS minute, v_double AS number FROM raw_samples
    WHERE {IS_GOOD} AND type_id IN (10, 11) AND is_array IS NOT TRUE AND isfinite(v_double)
    QUALIFY row_number() OVER (PARTITION BY server_id, node_id, minute ORDER BY received_ts DESC, sample_id DESC) = 1
)
SELECT server_id, a.node_id AS node_a, b.node_id AS node_b, count(*) AS minutes,
    if(min(a.number) < max(a.number) AND min(b.number) < max(b.number), corr(a.number, b.number), NULL) AS correlation
FROM numbers a JOIN numbers b USING (server_id, minute)
WHERE a.node_id < b.node_id GROUP BY ALL HAVING count(*) >= 10
"""

SENSOR_DRIFT_TRENDS = f"""
SELECT node_id, count(*) AS readings, if(min(number) = max(number), 0, regr_slope(number, days)) AS slope_per_day,
    avg(number) - slope_per_day * avg(days) AS level_now
FROM (SELECT *, (epoch_us(timestamp) - epoch_us({NOW})) / 86400e6 AS days FROM {MEASUREMENTS})
GROUP BY node_id HAVING count(*) >= 10 AND max(timestamp) >= min(timestamp) + INTERVAL 24 HOUR
"""

SENSOR_ANOMALY_SCORES = f"""
WITH past AS (SELECT node_id, try_cast(value AS DOUBLE) AS number FROM historical_data WHERE {IS_NUMBER}), centres AS (
    SELECT node_id, list(number ORDER BY number)[(count(*) + 1) // 2] AS centre
    FROM past GROUP BY node_id HAVING count(*) >= 20
), baselines AS (
    SELECT node_id, centre, list_sort(list(abs(number - centre)))[(count(*) + 1) // 2] AS spread
    FROM past JOIN centres USING (node_id) GROUP BY node_id, centre
)
SELECT id, node_id, try_cast(value AS DOUBLE) AS number, centre, spread,
    abs(number - centre) / nullif(spread, 0) AS score
FROM live_data JOIN baselines USING (node_id) WHERE {IS_NUMBER}
"""

# Measurements to forecast, with the training mean as the baseline the model must outperform.
FORECAST_TARGETS = f"""
SELECT id, node_id, timestamp, number AS actual, training_mean
FROM {MEASUREMENTS} JOIN (
    SELECT node_id, avg(number) AS training_mean FROM {MEASUREMENTS} WHERE timestamp < TIMESTAMP '2025-01-08 12:00:00'
    GROUP BY node_id HAVING count(*) >= 20
) USING (node_id)
WHERE timestamp >= TIMESTAMP '2025-01-08 12:00:00'
"""

ALARM_LABELS = f"""
SELECT id, node_id, timestamp, EXISTS (
    FROM alarm_log
    WHERE active_state AND source_node = node_id
        AND event_time > timestamp AND event_time <= timestamp + INTERVAL 15 MINUTE
) AS label
FROM {MEASUREMENTS} WHERE timestamp >= TIMESTAMP '2025-01-01'
"""

DELIVERY_PROFILES = f"""
SELECT server_id, node_id, count(*) FILTER ({IS_GOOD}) / count(*) AS good_share,
    count(*) FILTER (type_id IS NULL) / count(*) AS empty_share,
    count(*) FILTER (received_ts > source_ts + INTERVAL 60 SECOND) / count(*) AS late_share
FROM {SAMPLES} GROUP BY ALL HAVING count(*) >= 20
"""
