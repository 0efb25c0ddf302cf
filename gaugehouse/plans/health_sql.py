"""DuckDB reference queries for the health plans."""

from gaugehouse.plans.shared_sql import (
    IS_GOOD,
    NOW,
    SAMPLES,
    TYPE_TAG,
    build_numbered_runs_sql,
)

SERVER_HEALTH = f"""
WITH recent AS (FROM {SAMPLES} WHERE received_ts > {NOW} - INTERVAL 1 HOUR),
    standing AS (FROM alarm_log WHERE active_state AND NOT acknowledged)
SELECT id AS server_id, server_name,
    (SELECT count(*) FROM node_registry node WHERE node.server_id = server.id AND is_monitored) AS monitored,
    (SELECT count(*) FROM recent WHERE recent.server_id = server.id) AS recent_samples,
    (SELECT count(*) FROM recent WHERE recent.server_id = server.id AND {IS_GOOD}) AS recent_good,
    (SELECT max(received_ts) FROM raw_samples WHERE raw_samples.server_id = server.id) AS last_received,
    (SELECT count(*) FROM standing WHERE standing.server_id = server.id) AS open_alarms,
    (SELECT max(severity) FROM standing WHERE standing.server_id = server.id) AS worst_severity
FROM plant_servers server
"""

STALE_NODES = f"""
SELECT id, server_id, node_id, max(received_ts) AS last_seen, max(received_ts) FILTER ({IS_GOOD}) AS last_good
FROM node_registry LEFT JOIN (FROM raw_samples WHERE received_ts <= {NOW}) USING (server_id, node_id)
WHERE is_monitored AND server_id IN (SELECT id FROM plant_servers WHERE is_active)
GROUP BY id, server_id, node_id HAVING last_good IS NULL OR last_good <= {NOW} - INTERVAL 1 HOUR
"""

READING_GAPS = """
WITH settings AS (
    FROM node_registry QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY id DESC) = 1
), pauses AS (
    SELECT server_id, node_id, received_ts AS gap_start,
        lead(received_ts) OVER (PARTITION BY server_id, node_id ORDER BY received_ts) AS gap_end
    FROM (SELECT DISTINCT server_id, node_id, received_ts FROM raw_samples)
)
SELECT server_id, node_id, gap_start, gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) // (sampling_interval::BIGINT * 1000) - 1 AS missed
FROM pauses JOIN settings USING (server_id, node_id)
WHERE is_monitored AND sampling_interval > 0
    AND epoch_us(gap_end) - epoch_us(gap_start) > sampling_interval::BIGINT * 3000
"""

_QUALITY_FLAGGED_SAMPLES = f"(SELECT *, {IS_GOOD} AS is_good FROM {SAMPLES})"

QUALITY_OUTAGES = f"""
SELECT arg_min(sample_id, place) AS first_sample_id, server_id, node_id,
    first(status_code ORDER BY place) AS first_status, min(received_ts) AS started, count(*) AS samples,
    lead(min(received_ts)) OVER (PARTITION BY server_id, node_id ORDER BY run) AS recovered
FROM {build_numbered_runs_sql(_QUALITY_FLAGGED_SAMPLES, "server_id, node_id", "received_ts, sample_id", "is_good")}
GROUP BY server_id, node_id, run, is_good QUALIFY NOT is_good
"""

TYPE_DRIFT = f"""
SELECT id, data_type AS declared_type, observed_type, count(*) AS samples, min(received_ts) AS first_seen,
    max(received_ts) AS last_seen
FROM node_registry
JOIN (SELECT *, {TYPE_TAG} AS observed_type FROM {SAMPLES} WHERE type_id BETWEEN 1 AND 15) USING (server_id, node_id)
WHERE data_type <> observed_type GROUP BY ALL
"""

POLL_COMPLETENESS = """
SELECT server_id, received_ts::DATE AS day, count(*) AS polls, count(*) FILTER (results IS NULL) AS failed,
    count(*) FILTER (len(results) < len(node_ids)) AS short_replies,
    count(*) FILTER (len(results) > len(node_ids)) AS long_replies,
    sum(len(node_ids))::BIGINT AS requested, sum(least(len(node_ids), coalesce(len(results), 0)))::BIGINT AS answered
FROM (SELECT DISTINCT ON (poll_id) * FROM read_batches) GROUP BY ALL
"""

CLOCK_OFFSETS = f"""
SELECT server_id, received_ts::DATE AS day, count(*) AS samples, min(ahead) AS min_us,
    list(ahead ORDER BY ahead)[(count(*) + 1) // 2] AS median_us, max(ahead) AS max_us
FROM (SELECT *, epoch_us(server_ts) - epoch_us(received_ts) AS ahead FROM {SAMPLES} WHERE server_ts IS NOT NULL)
GROUP BY ALL
"""
