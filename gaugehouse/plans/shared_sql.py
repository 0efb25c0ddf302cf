"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each table must be registered as a view of the same name."""

NOW = "TIMESTAMP '2025-01-15 12:00:00'"

IS_GOOD = "coalesce((status_code & 3221225472) = 0, false)"

SEVERITY = """CASE (status_code >> 30) & 3
    WHEN 0 THEN 'Good' WHEN 1 THEN 'Uncertain' WHEN 2 THEN 'Bad' WHEN 3 THEN 'Bad' END"""

STATUS_NAME = f"""CASE printf('%04X', (status_code >> 16) & 65535)
    WHEN '0030' THEN 'GoodClamped' WHEN '0096' THEN 'GoodLocalOverride'
    WHEN '4090' THEN 'UncertainLastUsableValue' WHEN '4093' THEN 'UncertainSensorNotAccurate'
    WHEN '8005' THEN 'BadCommunicationError' WHEN '800A' THEN 'BadTimeout'
    WHEN '8034' THEN 'BadNodeIdUnknown' WHEN '808C' THEN 'BadSensorFailure'
    ELSE {SEVERITY} END"""

TYPE_TAG = """CASE WHEN type_id BETWEEN 1 AND 15 THEN
    ['Boolean', 'SByte', 'Byte', 'Int16', 'UInt16', 'Int32', 'UInt32', 'Int64', 'UInt64', 'Single', 'Double',
     'String', 'DateTime', 'Guid', 'Byte[]'][type_id] || if(is_array, '[]', '')
    ELSE 'Unknown' END"""

IS_NUMBER = r"""(data_type IN ('Double', 'Single')
    AND regexp_full_match(value, '-?[0-9]{1,20}(\.[0-9]+)?(E[+-][0-9]{2})?'))"""

SAMPLES = "(SELECT DISTINCT ON (sample_id) * FROM raw_samples)"

MEASUREMENTS = f"""(
    SELECT id, node_id, timestamp, try_cast(value AS DOUBLE) AS number,
        min_value::DOUBLE AS low, max_value::DOUBLE AS high
    FROM live_data WHERE timestamp IS NOT NULL AND {IS_NUMBER}
    QUALIFY row_number() OVER (PARTITION BY node_id, timestamp ORDER BY id) = 1
)"""

RESOLVED_REFS = """(
    SELECT server_id, parent_id, ordinal, display_name, node_class,
        CASE WHEN namespace_uri IS NULL THEN child_id
            ELSE if(lowest = 0, '', 'ns=' || lowest || ';') || regexp_replace(child_id, '^ns=[0-9]+;', '')
        END AS node_id
    FROM (SELECT DISTINCT * FROM browse_refs)
    LEFT JOIN (SELECT server_id, namespace_uri, min(namespace_index) AS lowest FROM server_namespaces GROUP BY ALL)
        USING (server_id, namespace_uri)
)"""

DISCOVERED_VARIABLES = f"""(
    WITH slots AS (
        SELECT *, row_number() OVER (PARTITION BY server_id, parent_id ORDER BY ordinal) AS slot FROM {RESOLVED_REFS}
    ), kept AS (
        SELECT child.server_id, child.node_id, coalesce(child.display_name, 'Unknown') AS name,
            row_number() OVER (PARTITION BY child.server_id ORDER BY top.slot, child.slot)::INT AS position
        FROM slots top JOIN slots child ON child.server_id = top.server_id AND child.parent_id = top.node_id
        WHERE top.parent_id = 'i=85' AND top.slot <= 5 AND child.slot <= 10
            AND child.node_class = 'Variable' AND child.node_id IS NOT NULL
        QUALIFY position <= 15
    )
    SELECT server_id, position, node_id,
        first_value(name) OVER (PARTITION BY server_id, node_id ORDER BY position DESC) AS display_name
    FROM kept
)"""

OPEN_ALARMS = """(
    SELECT alarm.*, server_name, endpoint_url
    FROM alarm_log alarm JOIN plant_servers server ON server.id = alarm.server_id
    WHERE active_state AND NOT acknowledged
)"""


def build_too_long_sql(**max_lengths: int) -> str:
    """Build a predicate that is true if any column exceeds its maximum length, ignoring trailing spaces."""
    predicates = (
        f"regexp_matches(substr({column}, {limit + 1}), '[^ ]')"
        for column, limit in max_lengths.items()
    )
    return f"coalesce({' OR '.join(predicates)}, false)"


def build_rendered_samples_sql(samples_relation: str) -> str:
    """Build a subquery that adds ``value``, ``data_type`` and ``quality`` to samples, in their storage format.

    Floats are rounded from their shortest decimal representation: ``digits`` holds the significant digits, and
    ``power`` is the base-10 exponent of the leading digit.
    """
    return f"""(
    WITH shortest AS (
        SELECT *, if(type_id = 10, 7, 15) AS kept_digits,
            if(isfinite(v_double) AND v_double <> 0, abs(v_double)::VARCHAR, NULL) AS form,
            split_part(form, 'e', 1) AS mantissa,
            ltrim(replace(mantissa, '.', ''), '0') AS all_digits,
            coalesce(try_cast(split_part(form, 'e', 2) AS INT), 0)
                + length(all_digits) - 1 - length(split_part(mantissa, '.', 2)) AS first_power,
            ((rpad(all_digits, kept_digits + 1, '0')::BIGINT + 5) // 10)::VARCHAR AS rounded
        FROM {samples_relation}
    ), parts AS (
        SELECT *, rtrim(rounded, '0') AS digits, (first_power + length(rounded) - kept_digits)::INT AS power,
            {TYPE_TAG} AS data_type, {STATUS_NAME} AS quality
        FROM shortest
    )
    SELECT *, coalesce(CASE
        WHEN type_id IS NULL THEN 'null'
        WHEN data_type LIKE '%[]' THEN 'System.' || data_type
        WHEN type_id = 1 THEN CASE v_bool WHEN true THEN 'True' WHEN false THEN 'False' END
        WHEN type_id BETWEEN 2 AND 9 THEN v_int::VARCHAR
        WHEN type_id = 13 THEN strftime(v_time, '%Y-%m-%dT%H:%M:%S')
        WHEN type_id IN (10, 11) THEN CASE
            WHEN isnan(v_double) THEN 'NaN'
            WHEN v_double = 0 THEN '0'
            ELSE if(v_double < 0, '-', '') || CASE
                WHEN isinf(v_double) THEN 'Infinity'
                WHEN power < -4 OR power >= kept_digits
                    THEN rtrim(digits[1] || '.' || digits[2:], '.') || printf('E%+03d', power)
                WHEN power < 0 THEN '0.' || repeat('0', -power - 1) || digits
                ELSE rtrim(rpad(digits, power + 1, '0') || '.' || digits[power + 2:], '.') END END
        END, v_text, 'null') AS value
    FROM parts
)"""


def build_numbered_runs_sql(
    relation: str, partition_by: str, order_by: str, state_columns: str
) -> str:
    """Build a subquery adding a row number (``place``) and a ``run`` ID incremented when ``state_columns`` change."""
    return f"""(
    SELECT *, count_if(starts) OVER (PARTITION BY {partition_by} ORDER BY place) AS run
    FROM (
        SELECT *, row_number() OVER series AS place, ({state_columns}) IS DISTINCT FROM lag(({state_columns})) OVER series AS starts
        FROM {relation} WINDOW series AS (PARTITION BY {partition_by} ORDER BY {order_by})
    )
)"""
