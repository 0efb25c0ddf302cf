"""DuckDB reference queries for the readings plans."""

from gaugehouse.plans.shared_sql import NOW

LATEST_VALUES = """
SELECT node_id, display_name, value, data_type, timestamp, quality, server_timestamp FROM live_data
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC NULLS FIRST, id DESC) = 1
"""

RECENT_READINGS = """
SELECT *, row_number() OVER (ORDER BY timestamp DESC NULLS FIRST, id DESC)::INT AS position FROM live_data
QUALIFY position <= 10
"""

TABLE_SUMMARY = """
SELECT count(*) AS total_records, max(timestamp) AS latest_data, min(timestamp) AS oldest_data FROM live_data
"""

TOP_PRODUCERS = f"""
SELECT display_name, count(*) AS record_count, rank() OVER (ORDER BY count(*) DESC) AS position
FROM live_data WHERE timestamp > {NOW} - INTERVAL 1 HOUR GROUP BY display_name
"""

LOOKUP_SERIES = """
SELECT lookup, row_number() OVER (PARTITION BY lookup ORDER BY timestamp DESC, id DESC) AS position,
    id, node_id, display_name, value, data_type, timestamp, quality
FROM (
    SELECT 'node_id' AS lookup, * FROM live_data WHERE node_id = 'ns=2;s=Velmora1.Mill1.Vibration'
    UNION ALL SELECT 'display_name', * FROM live_data WHERE display_name = 'OilPress'
    UNION ALL SELECT 'data_type', * FROM live_data WHERE data_type = 'Boolean'
    UNION ALL SELECT 'quality', * FROM live_data WHERE quality = 'GoodClamped'
) WHERE timestamp >= TIMESTAMP '2024-12-20' AND timestamp < TIMESTAMP '2025-01-10'
"""

TYPED_VALUES = r"""
SELECT id,
    CASE WHEN data_type = 'Boolean' THEN CASE value WHEN 'True' THEN true WHEN 'False' THEN false END END AS v_bool,
    CASE WHEN regexp_full_match(data_type, 'S?Byte|U?Int(16|32|64)|Integer')
            AND regexp_full_match(value, '-?[0-9]{1,20}')
        THEN try_cast(value AS DECIMAL(20, 0)) END AS v_int,
    CASE WHEN data_type IN ('Single', 'Double') AND (
            value IN ('NaN', 'Infinity', '-Infinity')
            OR regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?(E[+-][0-9]{2,3})?')
        ) THEN coalesce(try_cast(value AS DOUBLE), if(value[1] = '-', '-Infinity', 'Infinity')::DOUBLE) END AS v_double,
    CASE WHEN data_type = 'DateTime' AND length(value) = 19 AND value >= '0001'
            AND strftime(try_cast(value AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S') = value
        THEN try_cast(value AS TIMESTAMP) END AS v_time,
    CASE WHEN data_type IN ('String', 'Guid') THEN value END AS v_text,
    v_bool IS NOT NULL OR v_int IS NOT NULL OR v_double IS NOT NULL OR v_time IS NOT NULL
        OR v_text IS NOT NULL AS parsed
FROM live_data
"""

EXPORT_REPORT_LINES = """
SELECT translate(concat(display_name, ': ', value, ' @ ', strftime(timestamp, '%Y-%m-%dT%H:%M:%S')),
    chr(13) || chr(10), '  ') AS line
FROM live_data
"""

SERIES_ACROSS_ARCHIVE = """
SELECT node_id, display_name, value, data_type, timestamp, quality, place,
    count(*) OVER (PARTITION BY node_id, timestamp) AS copies
FROM (SELECT *, 'archive' AS place FROM historical_data UNION ALL BY NAME SELECT *, 'live' AS place FROM live_data)
WHERE timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY place, id) = 1
"""
