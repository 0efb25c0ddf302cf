"""DuckDB reference queries for the ingest plans.

Generated ids are only required to increase, so the queries for plans that return them omit that column.
"""

from gaugehouse.plans.shared_sql import (
    DISCOVERED_VARIABLES,
    IS_GOOD,
    NOW,
    SAMPLES,
    SEVERITY,
    STATUS_NAME,
    build_rendered_samples_sql,
    build_too_long_sql,
)

_MAX_COLUMN_LENGTHS = {
    "node_id": 200,
    "display_name": 200,
    "data_type": 50,
    "quality": 50,
    "namespace_uri": 500,
    "browse_name": 200,
    "unit_of_measure": 50,
}

_REGISTERED_NAMES = """(
    SELECT server_id, node_id, display_name AS name FROM node_registry
    QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY id DESC) = 1
)"""

_SAMPLE_REJECTION_REASON = f"""CASE WHEN NOT {IS_GOOD} THEN 'not_good'
    WHEN node_id IS NULL OR {build_too_long_sql(node_id=200, display_name=200)} THEN 'invalid' END"""

_STORED_READING_COLUMNS = "node_id[:200] AS node_id, display_name[:200] AS display_name, value, data_type, timestamp, quality"


def _build_outcomes_sql(
    incoming_sql: str,
    rejection_reason_sql: str,
    order_by: str,
    existing: str = "live_data",
) -> str:
    return f"""(
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN timestamp IS NULL THEN 'stored'
        WHEN row_number() OVER (PARTITION BY fault, node_id[:200], timestamp ORDER BY {order_by}) > 1 THEN 'conflict'
        WHEN EXISTS (FROM {existing} held WHERE held.node_id = offer.node_id[:200] AND held.timestamp = offer.timestamp)
            THEN 'conflict'
        ELSE 'stored' END AS outcome
    FROM (SELECT *, {rejection_reason_sql} AS fault FROM {incoming_sql}) offer
)"""


def _build_latest_samples_sql(as_of: str) -> str:
    return f"""(
    SELECT * FROM raw_samples WHERE received_ts <= {as_of}
    QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY received_ts DESC, sample_id DESC) = 1
)"""


_READ_RESULTS = f"""(
    SELECT *, received_ts AS timestamp
    FROM {DISCOVERED_VARIABLES} LEFT JOIN {_build_latest_samples_sql(NOW)} USING (server_id, node_id)
)"""
_REQUEST_OUTCOMES = _build_outcomes_sql(
    build_rendered_samples_sql(_READ_RESULTS),
    _SAMPLE_REJECTION_REASON,
    "server_id, position",
)

_NAMED_SAMPLES = f"""(
    SELECT *, coalesce(name, 'Unknown') AS display_name, received_ts AS timestamp
    FROM {SAMPLES} LEFT JOIN {_REGISTERED_NAMES} USING (server_id, node_id)
)"""

_NAMED_POLL_RESULTS = f"""(
    SELECT *, coalesce(name, 'Unknown') AS display_name
    FROM (
        SELECT poll_id, server_id, received_ts AS timestamp, place::INT AS position, node_ids[place] AS node_id,
            unnest(results[place])
        FROM (
            SELECT *, unnest(range(1, least(len(node_ids), coalesce(len(results), 0)) + 1)) AS place
            FROM (SELECT DISTINCT ON (poll_id) * FROM read_batches)
        )
    ) LEFT JOIN {_REGISTERED_NAMES} USING (server_id, node_id)
)"""

RENDER_VALUES = (
    f"SELECT sample_id, value, data_type FROM {build_rendered_samples_sql(SAMPLES)}"
)

LABEL_QUALITY = f"""
SELECT sample_id, {SEVERITY} AS severity, {STATUS_NAME} AS quality, {IS_GOOD} AS accepted FROM {SAMPLES}
"""

READ_SNAPSHOT = f"""
SELECT id, server_id, node_id, sample_id, received_ts, status_code, type_id, v_bool, v_int, v_double, v_text, v_time
FROM node_registry LEFT JOIN {_build_latest_samples_sql("TIMESTAMP '2025-01-14 18:00:00'")} USING (server_id, node_id)
WHERE is_monitored
"""

COLLECTED_READINGS = f"SELECT {_STORED_READING_COLUMNS} FROM {_REQUEST_OUTCOMES} WHERE outcome = 'stored'"

COLLECT_RUN_REPORT = f"""
SELECT server_id,
    (SELECT count(DISTINCT ordinal) FROM browse_refs refs WHERE refs.server_id = known.server_id AND parent_id = 'i=85')
        AS root_objects,
    count(outcome) AS requested, count(*) FILTER (outcome = 'not_good') AS not_good,
    count(*) FILTER (outcome IN ('invalid', 'conflict')) AS failed, count(*) FILTER (outcome = 'stored') AS stored
FROM (SELECT id AS server_id FROM plant_servers UNION SELECT server_id FROM browse_refs) known
LEFT JOIN {_REQUEST_OUTCOMES} USING (server_id)
GROUP BY server_id
"""

INGEST_SAMPLE_LOG = f"""
SELECT sample_id, {_STORED_READING_COLUMNS} FROM {_build_outcomes_sql(build_rendered_samples_sql(_NAMED_SAMPLES), _SAMPLE_REJECTION_REASON, "sample_id")}
WHERE outcome = 'stored'
"""

INGEST_READ_BATCHES = f"""
SELECT poll_id, position, node_id, display_name, value, data_type, timestamp, quality, outcome
FROM {_build_outcomes_sql(build_rendered_samples_sql(_NAMED_POLL_RESULTS), _SAMPLE_REJECTION_REASON, "poll_id, position", existing="(FROM live_data LIMIT 0)")}
"""

_READING_REJECTION_REASON = f"""CASE WHEN node_id IS NULL OR {build_too_long_sql(**_MAX_COLUMN_LENGTHS)}
    OR abs(min_value) >= 1000000000 OR abs(max_value) >= 1000000000 THEN 'invalid' END"""

APPEND_OUTCOMES = f"SELECT row_id, outcome FROM {_build_outcomes_sql('incoming_readings', _READING_REJECTION_REASON, 'row_id')}"


def build_append_sql(live_sql: str, incoming_sql: str) -> str:
    """Build SQL for the live table after appending readings. New ids increase but may differ from the job's."""
    truncated_columns = ", ".join(
        f"{column}[:{max_length}] AS {column}"
        for column, max_length in _MAX_COLUMN_LENGTHS.items()
    )
    return f"""
    FROM {live_sql} UNION ALL BY NAME
    SELECT (SELECT coalesce(max(id), 0) FROM {live_sql}) + row_number() OVER (ORDER BY row_id) AS id,
        value, timestamp, server_timestamp, {truncated_columns}
    FROM {_build_outcomes_sql(incoming_sql, _READING_REJECTION_REASON, "row_id", live_sql)} WHERE outcome = 'stored'
"""


APPEND_BATCHES_ATOMIC = f"""
WITH RECURSIVE batches AS (
    SELECT batch_id, min(sent_ts) AS stamp, count(*) AS offered, list(node_id[:200]) AS nodes,
        bool_or(node_id IS NULL OR {build_too_long_sql(node_id=200, display_name=200, data_type=50, quality=50)}) AS is_invalid
    FROM incoming_readings GROUP BY batch_id
), queue AS (
    SELECT batch_id, stamp, offered, nodes, row_number() OVER (PARTITION BY stamp ORDER BY batch_id) AS turn,
        CASE WHEN is_invalid THEN 'invalid' WHEN len(list_distinct(nodes)) < offered THEN 'repeated_node' END AS fault
    FROM batches
), tried AS (
    SELECT stamp, 0::BIGINT AS turn, NULL::VARCHAR AS outcome,
        coalesce(list(node_id) FILTER (node_id IS NOT NULL), []) AS taken
    FROM (SELECT DISTINCT stamp FROM batches) LEFT JOIN live_data ON live_data.timestamp = stamp GROUP BY stamp
    UNION ALL
    SELECT queue.stamp, queue.turn, coalesce(fault, if(list_has_any(nodes, taken), 'conflict', 'stored')),
        if(fault IS NULL AND NOT list_has_any(nodes, taken), taken || nodes, taken)
    FROM tried JOIN queue ON queue.stamp = tried.stamp AND queue.turn = tried.turn + 1
)
SELECT batch_id, stamp AS timestamp, outcome, offered, if(outcome = 'stored', offered, 0) AS stored
FROM queue JOIN tried USING (stamp, turn)
"""

LOAD_ALARMS = f"""
SELECT id, CASE
    WHEN {build_too_long_sql(source_node=200, condition_name=200, alarm_type=100)} THEN 'too_long'
    WHEN server_id IS NOT NULL AND server_id NOT IN (SELECT id FROM plant_servers) THEN 'unknown_server'
    ELSE 'stored' END AS outcome
FROM alarm_log
"""

CHECK_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT row_id, '{column}' AS column_name, '{rule}' AS rule FROM incoming_readings WHERE {violation_predicate}"
    for column, rule, violation_predicate in (
        ("node_id", "not_null", "node_id IS NULL"),
        *(
            (column, "too_long", build_too_long_sql(**{column: max_length}))
            for column, max_length in _MAX_COLUMN_LENGTHS.items()
        ),
        *(
            (column, "out_of_range", f"abs({column}) >= 1000000000")
            for column in ("min_value", "max_value")
        ),
    )
)

ASSIGN_IDS = """
SELECT row_id,
    row_number() OVER (ORDER BY timestamp NULLS LAST, row_id) + (SELECT coalesce(max(id), 0) FROM live_data) AS id
FROM incoming_readings
"""
