"""DuckDB reference queries for the alarm plans."""

from gaugehouse.plans.shared_sql import (
    MEASUREMENTS,
    NOW,
    OPEN_ALARMS,
    build_numbered_runs_sql,
)

_RAISE_EVENTS = """(
    SELECT DISTINCT server_id, source_node, condition_name, event_time FROM alarm_log
    WHERE active_state AND server_id IS NOT NULL AND event_time IS NOT NULL
)"""

_CONDITION_KEYS = "server_id, source_node, condition_name"

_CONDITION_EVENTS = """(
    FROM alarm_log
    WHERE server_id IS NOT NULL AND source_node IS NOT NULL AND condition_name IS NOT NULL
        AND active_state IS NOT NULL AND event_time IS NOT NULL
)"""

ACTIVE_ALARMS = f"""
SELECT *, row_number() OVER (ORDER BY severity DESC NULLS FIRST, event_time DESC NULLS FIRST, id DESC) AS position
FROM {OPEN_ALARMS}
"""

ALARM_LAST_READING = """
SELECT alarm.id AS alarm_id, reading.id AS reading_id, value, data_type,
    epoch_us(event_time) - epoch_us(timestamp) AS age_us
FROM alarm_log alarm LEFT JOIN live_data reading ON node_id = source_node AND timestamp <= event_time
QUALIFY row_number() OVER (PARTITION BY alarm.id ORDER BY timestamp DESC, reading.id DESC) = 1
"""

ALARM_WINDOW_READINGS = f"""
SELECT alarm.id AS alarm_id,
    count(*) FILTER (timestamp < event_time) AS n_before, avg(number) FILTER (timestamp < event_time) AS mean_before,
    count(*) FILTER (timestamp >= event_time) AS n_after, avg(number) FILTER (timestamp >= event_time) AS mean_after
FROM alarm_log alarm
LEFT JOIN {MEASUREMENTS} ON node_id = source_node
    AND timestamp >= event_time - INTERVAL 5 MINUTE AND timestamp < event_time + INTERVAL 5 MINUTE
WHERE active_state AND source_node IS NOT NULL AND event_time IS NOT NULL
GROUP BY alarm.id
"""


def _build_episodes_sql(events_sql: str) -> str:
    return f"""
SELECT arg_min(id, place) AS first_id, {_CONDITION_KEYS}, min(event_time) AS raised_at,
    lead(min(event_time)) OVER (PARTITION BY {_CONDITION_KEYS} ORDER BY run) AS cleared_at,
    count(*) AS active_rows, max(severity) AS worst_severity
FROM {build_numbered_runs_sql(events_sql, _CONDITION_KEYS, "event_time, id", "active_state")}
GROUP BY {_CONDITION_KEYS}, run, active_state QUALIFY active_state
"""


ALARM_EPISODES = _build_episodes_sql(_CONDITION_EVENTS)

NUISANCE_ALARMS = f"""
WITH episodes AS (
    SELECT *, cleared_at <= raised_at + INTERVAL 1 MINUTE AS is_fleeting,
        count_if(is_fleeting) OVER (PARTITION BY {_CONDITION_KEYS}, date_trunc('hour', raised_at)) AS fleeting_that_hour
    FROM ({_build_episodes_sql(f"(FROM {_CONDITION_EVENTS} WHERE event_time <= {NOW})")})
)
SELECT {_CONDITION_KEYS}, count(*) AS episodes, count(*) FILTER (is_fleeting) AS fleeting,
    max(raised_at) FILTER (cleared_at IS NULL) AS open_since,
    coalesce(max(fleeting_that_hour) >= 3, false) AS is_chattering,
    coalesce(open_since <= {NOW} - INTERVAL 1 DAY, false) AS is_standing
FROM episodes GROUP BY {_CONDITION_KEYS} HAVING is_chattering OR is_standing
"""

ALARM_FLOODS = f"""
WITH flooded AS (
    SELECT server_id, time_bucket(INTERVAL 10 MINUTE, event_time) AS slot, count(*) AS raised
    FROM {_RAISE_EVENTS} GROUP BY ALL HAVING count(*) > 10
), marked AS (
    SELECT *, slot - INTERVAL 10 MINUTE IS DISTINCT FROM lag(slot) OVER (PARTITION BY server_id ORDER BY slot) AS starts
    FROM flooded
)
SELECT server_id, min(slot) AS flood_start, max(slot) + INTERVAL 10 MINUTE AS flood_end, sum(raised)::BIGINT AS raises,
    max(raised) AS peak
FROM (SELECT *, count_if(starts) OVER (PARTITION BY server_id ORDER BY slot) AS flood FROM marked)
GROUP BY server_id, flood
"""

ALARM_TOP_SOURCES = f"""
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY raises DESC, source_node)::INT AS position,
    source_node, raises, share
FROM (
    SELECT server_id, source_node, count(*) AS raises, count(*) / sum(count(*)) OVER (PARTITION BY server_id) AS share
    FROM {_RAISE_EVENTS} GROUP BY server_id, source_node
) WHERE source_node IS NOT NULL QUALIFY position <= 10
"""

ALARM_ROLLUP = """
SELECT (3 - grouping(server_id) - grouping(alarm_type) - grouping(day))::INT AS level, server_id, alarm_type, day,
    count(*) AS alarms, count(*) FILTER (active_state AND NOT acknowledged) AS open_alarms,
    max(severity) AS worst_severity
FROM (SELECT *, event_time::DATE AS day FROM alarm_log)
GROUP BY ROLLUP (server_id, alarm_type, day) HAVING count(*) > 0
"""

ALARM_FOLLOWERS = f"""
WITH named AS (
    SELECT *, row_number() OVER (ORDER BY server_id, source_node, condition_name, event_time) AS raise,
        count(*) OVER (PARTITION BY condition_name) AS total
    FROM {_RAISE_EVENTS} WHERE condition_name IS NOT NULL
)
SELECT earlier.condition_name AS leader, later.condition_name AS follower, count(DISTINCT earlier.raise) AS followed,
    earlier.total AS leader_raises, followed / earlier.total AS confidence
FROM named earlier
JOIN named later ON later.server_id = earlier.server_id AND later.condition_name <> earlier.condition_name
    AND later.event_time > earlier.event_time AND later.event_time <= earlier.event_time + INTERVAL 60 SECOND
GROUP BY earlier.condition_name, later.condition_name, earlier.total
"""
