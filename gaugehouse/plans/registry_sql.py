"""DuckDB reference queries for the registry plans."""

from gaugehouse.plans.address_space_sql import ADDRESS_SPACE_PATHS
from gaugehouse.plans.shared_sql import (
    NOW,
    RESOLVED_REFS,
    build_numbered_runs_sql,
    build_too_long_sql,
)

# IDs are excluded because generated IDs only need to be monotonically increasing.
REGISTERED_SERVERS = f"""
SELECT * EXCLUDE (id) FROM plant_servers
UNION ALL
SELECT server_name[:200], endpoint_url[:500], server_uri[:500], product_name[:200],
    NULL, {NOW}, is_active, 'Unknown', NULL
FROM server_offers
WHERE server_name IS NOT NULL AND endpoint_url IS NOT NULL
    AND NOT {build_too_long_sql(server_name=200, product_name=200, endpoint_url=500, server_uri=500)}
    AND endpoint_url[:500] NOT IN (SELECT endpoint_url FROM plant_servers)
QUALIFY row_number() OVER (PARTITION BY endpoint_url[:500] ORDER BY offer_id) = 1
"""

REFRESH_SERVER_STATUS = f"""
SELECT server.* REPLACE (
    coalesce(heard, last_connected) AS last_connected,
    CASE WHEN heard >= {NOW} - INTERVAL 60 SECOND THEN 'Connected' WHEN heard IS NOT NULL THEN 'Disconnected'
        ELSE connection_status END AS connection_status
)
FROM plant_servers server
LEFT JOIN (SELECT server_id, max(received_ts) AS heard FROM raw_samples WHERE received_ts <= {NOW} GROUP BY ALL)
    ON server_id = id AND heard >= coalesce(last_connected, heard)
"""

UPDATE_NODES = f"""
WITH winners AS (
    SELECT * FROM node_changes WHERE NOT {build_too_long_sql(display_name=200)}
    QUALIFY row_number() OVER (PARTITION BY registry_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT id, server_id, node_id, display_name, description, is_monitored, sampling_interval, created_at, updated_at
FROM node_registry ANTI JOIN winners ON registry_id = id
UNION ALL
SELECT id, server_id, node_id, winners.display_name[:200], winners.description, winners.is_monitored,
    winners.sampling_interval, created_at, {NOW}
FROM node_registry JOIN winners ON registry_id = id
"""

NODE_SETTINGS_HISTORY = f"""
WITH counted AS (
    SELECT registry_id, changed_at, display_name[:200] AS name, description, is_monitored, sampling_interval
    FROM node_changes WHERE NOT {build_too_long_sql(display_name=200)}
    QUALIFY row_number() OVER (PARTITION BY registry_id, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT registry_id, run::BIGINT AS version, name, description, is_monitored, sampling_interval,
        min(changed_at) AS valid_from
    FROM {build_numbered_runs_sql("counted", "registry_id", "changed_at", "name, description, is_monitored, sampling_interval")}
    GROUP BY ALL
)
SELECT registry_id, version, server_id, node_id, name AS display_name, versions.description, versions.is_monitored,
    versions.sampling_interval, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version) AS valid_to
FROM versions JOIN node_registry ON id = registry_id
"""

SYNC_NODE_REGISTRY = f"""
WITH browsed AS (
    SELECT * FROM (
        SELECT * FROM {RESOLVED_REFS}
        QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY parent_id, ordinal) = 1
    ) WHERE length(node_id) <= 200 AND NOT {build_too_long_sql(display_name=200, node_class=50)}
)
SELECT id AS old_id, server_id, node_id, display_name, node_class, is_monitored, sampling_interval, created_at,
    updated_at, 'kept' AS action
FROM node_registry ANTI JOIN browsed USING (server_id, node_id)
UNION ALL
SELECT id, server_id, node_id, browsed.display_name[:200], browsed.node_class[:50], is_monitored, sampling_interval,
    created_at, {NOW}, 'updated'
FROM node_registry JOIN browsed USING (server_id, node_id)
UNION ALL
SELECT NULL, server_id, node_id, display_name[:200], node_class[:50], false, 1000, {NOW}, {NOW}, 'inserted'
FROM browsed ANTI JOIN node_registry USING (server_id, node_id)
"""

SPLIT_NODE_IDS = """
WITH pieces AS (
    SELECT id, regexp_extract(node_id, '^ns=([0-9]{1,5});', 1) AS digits,
        regexp_replace(node_id, '^ns=[0-9]{1,5};', '') AS rest,
        coalesce(try_cast(digits AS INT), 0) AS namespace_index, rest[1] AS id_type,
        if(id_type = 'i', try_cast(rest[3:] AS BIGINT)::VARCHAR, rest[3:]) AS identifier
    FROM node_registry
), well_formed AS (
    SELECT * FROM pieces
    WHERE namespace_index <= 65535 AND (
        rest[:2] IN ('s=', 'g=', 'b=') AND length(rest) > 2
        OR regexp_full_match(rest, 'i=[0-9]{1,10}') AND try_cast(identifier AS BIGINT) <= 4294967295
    )
)
SELECT id, id_type IS NOT NULL AS valid, well_formed.namespace_index, id_type, identifier,
    if(well_formed.namespace_index = 0, '', 'ns=' || well_formed.namespace_index || ';') || id_type || '=' || identifier
        AS canonical_id
FROM node_registry LEFT JOIN well_formed USING (id)
"""

REGISTRY_DRIFT = f"""
WITH reachable AS (SELECT server_id, node_id FROM ({ADDRESS_SPACE_PATHS})), registered AS (
    SELECT server_id, node_id FROM node_registry
    WHERE node_id <> 'i=85' AND server_id IN (SELECT server_id FROM browse_refs)
)
SELECT *, 'unregistered' AS finding FROM (FROM reachable EXCEPT FROM registered)
UNION ALL
SELECT *, 'unreachable' FROM (FROM registered EXCEPT FROM reachable)
"""
