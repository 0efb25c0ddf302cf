"""DuckDB reference queries for the maintenance plans."""

from gaugehouse.plans.ingest_sql import LOAD_ALARMS, build_append_sql
from gaugehouse.plans.shared_sql import IS_NUMBER, NOW, OPEN_ALARMS, build_too_long_sql

_IS_DELETED = f"coalesce(timestamp < {NOW} - INTERVAL 30 DAY, false)"
_IS_ARCHIVED = f"coalesce(timestamp < {NOW} - INTERVAL 7 DAY, false)"
_READING_COLUMNS = (
    "node_id, display_name, value, data_type, timestamp, quality, server_timestamp"
)

SETUP_DATABASE = f"""
SELECT 'plant_servers' AS object_name, 'table' AS kind,
    count(*) + 2 - count(DISTINCT endpoint_url)
        FILTER (endpoint_url IN ('tcp://main.works.example', 'tcp://spare.works.example')) AS row_count
FROM plant_servers
UNION ALL SELECT 'node_registry', 'table', count(*) FROM node_registry
UNION ALL SELECT 'alarm_log', 'table', count(*) FROM alarm_log
UNION ALL SELECT 'live_data', 'table', count(*) FROM live_data
UNION ALL SELECT 'historical_data', 'table', count(*) FROM historical_data
UNION ALL SELECT 'latest_values', 'view', count(DISTINCT node_id) FROM live_data
UNION ALL SELECT 'active_alarms', 'view', count(*) FROM {OPEN_ALARMS}
"""

RETENTION_PREVIEW = f"""
SELECT timestamp::DATE AS day,
    CASE WHEN {_IS_DELETED} THEN 'delete' WHEN {_IS_ARCHIVED} THEN 'archive' ELSE 'keep' END AS fate,
    count(*) AS row_count, coalesce(sum(strlen(value)), 0)::BIGINT AS value_bytes
FROM live_data GROUP BY ALL
"""


def _build_cleanup_sql(live_relation: str, delete_predicate: str = _IS_DELETED) -> str:
    return f"""
SELECT * FROM {live_relation} WHERE NOT ({delete_predicate})
UNION ALL BY NAME
SELECT coalesce(highest, 0) + 1 AS id, 'system' AS node_id, 'data_cleanup' AS display_name, deleted::VARCHAR AS value,
    'Integer' AS data_type, {NOW} AS timestamp, 'Good' AS quality
FROM (SELECT max(id) AS highest, count(*) FILTER ({delete_predicate}) AS deleted FROM {live_relation})
"""


CLEAN_OLD_DATA = _build_cleanup_sql("live_data")

VIEWS_AFTER_WRITES = f"""
WITH appended AS ({build_append_sql("live_data", "incoming_readings")})
SELECT stage, 'latest_values' AS view_name, {_READING_COLUMNS}
FROM (SELECT 'before' AS stage, * FROM live_data UNION ALL SELECT 'after', * FROM ({_build_cleanup_sql("appended")}))
QUALIFY row_number() OVER (PARTITION BY stage, node_id ORDER BY timestamp DESC NULLS FIRST, id DESC) = 1
UNION ALL BY NAME
SELECT 'after' AS stage, 'active_alarms' AS view_name, id AS alarm_id, server_name
FROM {OPEN_ALARMS} JOIN ({LOAD_ALARMS}) USING (id) WHERE outcome = 'stored'
"""

# IDs are excluded because generated IDs only need to be unique.
READINGS_AFTER_BUSY_MAINTENANCE = f"""
WITH morning AS ({build_append_sql("live_data", "(FROM incoming_readings WHERE hour(sent_ts) < 12)")}),
cleaned AS ({_build_cleanup_sql("morning", f"{_IS_DELETED} AND id IN (SELECT id FROM live_data)")}),
afternoon AS ({build_append_sql("cleaned", "(FROM incoming_readings WHERE hour(sent_ts) >= 12)")})
SELECT if({_IS_ARCHIVED} AND id IN (SELECT id FROM cleaned), 'archive', 'live') AS place, {_READING_COLUMNS} FROM afternoon
UNION ALL
SELECT 'archive', {_READING_COLUMNS} FROM historical_data
"""

BACKFILL_LIVE_METADATA = f"""
WITH agreed AS (
    SELECT node_id, if(count(DISTINCT namespace_uri) = 1, min(namespace_uri), NULL) AS uri,
        if(count(DISTINCT browse_name) = 1, min(browse_name), NULL) AS name
    FROM node_registry GROUP BY node_id
), fitting AS (
    SELECT node_id, if({build_too_long_sql(uri=500)}, NULL, uri[:500]) AS uri, if({build_too_long_sql(name=200)}, NULL, name[:200]) AS name
    FROM agreed
)
SELECT live.* REPLACE (coalesce(namespace_uri, uri) AS namespace_uri, coalesce(browse_name, name) AS browse_name),
    (live.namespace_uri IS NULL AND uri IS NOT NULL)::INT + (live.browse_name IS NULL AND name IS NOT NULL)::INT
        AS filled
FROM live_data live LEFT JOIN fitting USING (node_id)
"""

# IDs are excluded because generated IDs only need to be unique.
ARCHIVED_READINGS = f"""
SELECT {_READING_COLUMNS}, archive_date, false AS is_new FROM historical_data
UNION ALL
SELECT {_READING_COLUMNS}, timestamp::DATE, true FROM live_data WHERE {_IS_ARCHIVED}
"""

DAILY_MAINTENANCE = f"""
SELECT if({_IS_ARCHIVED}, 'archive', 'live') AS place, {_READING_COLUMNS} FROM ({CLEAN_OLD_DATA})
UNION ALL
SELECT 'archive', {_READING_COLUMNS} FROM historical_data
"""

ARCHIVE_AFTER_RESTART = f"""
SELECT place, timestamp::DATE AS day, count(*) AS row_count, count(DISTINCT node_id) AS nodes
FROM (
    SELECT if({_IS_ARCHIVED}, 'archive', 'live') AS place, node_id, timestamp FROM live_data
    UNION ALL
    SELECT 'archive', node_id, timestamp FROM historical_data
) GROUP BY ALL
"""

WRITE_HISTORY_BY_YEAR = """
SELECT year(timestamp)::INT AS archive_year, count(*) AS row_count, count(DISTINCT node_id) AS nodes,
    min(timestamp)::DATE AS first_date, max(timestamp)::DATE AS last_date
FROM historical_data GROUP BY ALL
"""

WRITE_LIVE_BY_DAY = """
SELECT timestamp::DATE AS day, count(*) AS row_count, count(DISTINCT node_id) AS nodes,
    min(timestamp) AS oldest, max(timestamp) AS latest
FROM live_data GROUP BY ALL
"""

REFRESH_DAILY_ROLLUP = f"""
SELECT node_id, timestamp::DATE AS day, count(*) AS row_count, count(number) AS numbers,
    min(number) AS lowest, max(number) AS highest, avg(number) AS mean
FROM (
    SELECT *, if({IS_NUMBER}, try_cast(value AS DOUBLE), NULL) AS number FROM ({ARCHIVED_READINGS})
) GROUP BY ALL
"""

CHECK_KEYS = """
SELECT table_name, id, 'unknown_server' AS rule, NULL::BIGINT AS first_id
FROM (
    SELECT 'node_registry' AS table_name, id, server_id FROM node_registry
    UNION ALL SELECT 'alarm_log', id, server_id FROM alarm_log
) WHERE server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM plant_servers)
UNION ALL
SELECT 'node_registry', id, 'repeated_key', min(id) OVER (PARTITION BY server_id, node_id) AS first_id
FROM node_registry WHERE server_id IS NOT NULL QUALIFY first_id < id
UNION ALL
SELECT 'live_data', id, 'repeated_key', min(id) OVER (PARTITION BY node_id, timestamp) AS first_id
FROM live_data WHERE timestamp IS NOT NULL QUALIFY first_id < id
"""

DATABASE_ROUND_TRIP = "SELECT * FROM live_data"
