"""DuckDB SQL for the expected output of each streaming plan once all input is processed."""

from gaugehouse.plans.ingest_sql import INGEST_SAMPLE_LOG
from gaugehouse.plans.readings_sql import LATEST_VALUES
from gaugehouse.plans.registry_sql import UPDATE_NODES
from gaugehouse.plans.shared_sql import (
    DISCOVERED_VARIABLES,
    IS_GOOD,
    OPEN_ALARMS,
    SAMPLES,
    build_rendered_samples_sql,
)

STREAM_INGEST = f"""
SELECT sample_id, server_id, node_id, display_name, value, data_type, received_ts AS timestamp, quality
FROM {build_rendered_samples_sql(SAMPLES)}
JOIN (SELECT DISTINCT server_id, node_id, display_name FROM {DISCOVERED_VARIABLES}) USING (server_id, node_id)
WHERE {IS_GOOD}
"""

# Assumes all samples arrive in one micro-batch. Otherwise, the first sample to arrive for each key is kept.
STREAM_LOAD_LIVE = f"SELECT * EXCLUDE (sample_id) FROM ({INGEST_SAMPLE_LOG})"

# Which duplicate is kept depends on arrival order, so select only the key columns.
UNIQUE_READING_KEYS = """
SELECT node_id, timestamp FROM incoming_readings
QUALIFY node_id IS NULL OR timestamp IS NULL OR row_number() OVER (PARTITION BY node_id, timestamp) = 1
"""

STREAM_LATEST_VALUES = LATEST_VALUES

STREAM_TOP_PRODUCERS = """
SELECT window_start, display_name, count(*) AS record_count
FROM (
    SELECT display_name,
        time_bucket(INTERVAL 10 MINUTE, timestamp) - to_minutes(unnest(range(0, 60, 10))) AS window_start
    FROM live_data WHERE timestamp IS NOT NULL
) GROUP BY ALL
"""

STREAM_ACTIVE_ALARMS = f"SELECT * FROM {OPEN_ALARMS}"

STREAM_INGEST_METRICS = f"""
SELECT server_id, date_trunc('minute', received_ts) AS minute_start, count(*) FILTER ({IS_GOOD}) AS good,
    count(*) FILTER (NOT {IS_GOOD}) AS rejected
FROM {SAMPLES} GROUP BY ALL
"""

STREAM_SERVER_SESSIONS = f"""
WITH instants AS (
    SELECT server_id, received_ts, count(*) AS arrived,
        received_ts > lag(received_ts) OVER (PARTITION BY server_id ORDER BY received_ts) + INTERVAL 60 SECOND AS is_new
    FROM {SAMPLES} GROUP BY server_id, received_ts
)
SELECT server_id, min(received_ts) AS session_start, max(received_ts) AS session_end, sum(arrived)::BIGINT AS samples
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY server_id ORDER BY received_ts) AS number FROM instants)
GROUP BY server_id, number
"""

STREAM_NODE_UPDATES = f"""
SELECT id, display_name, description, is_monitored, sampling_interval, updated_at FROM ({UPDATE_NODES})
"""
