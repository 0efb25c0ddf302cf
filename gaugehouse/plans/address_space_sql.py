"""DuckDB reference queries for the address space plans."""

from gaugehouse.plans.shared_sql import DISCOVERED_VARIABLES, RESOLVED_REFS

_EDGES_CTE = f"edges AS (SELECT * FROM {RESOLVED_REFS} WHERE node_id IS NOT NULL)"

_CLOSURE_CTE = f"""{_EDGES_CTE}, closure AS (
    SELECT DISTINCT server_id, parent_id AS ancestor, node_id FROM edges
    UNION
    SELECT closure.server_id, ancestor, edges.node_id
    FROM closure JOIN edges ON edges.server_id = closure.server_id AND edges.parent_id = closure.node_id
)"""

RESOLVE_NODE_IDS = f"SELECT server_id, parent_id, ordinal, node_id FROM {RESOLVED_REFS}"

BROWSE_ROOT_CHILDREN = f"""
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY ordinal)::INT AS position,
    node_id, display_name, node_class
FROM {RESOLVED_REFS} WHERE parent_id = 'i=85'
"""

DISCOVER_VARIABLES = f"SELECT * FROM {DISCOVERED_VARIABLES}"

BROWSE_TO_DEPTH = f"""
WITH RECURSIVE {_EDGES_CTE}, chains AS (
    SELECT server_id, node_id, display_name, node_class, [ordinal] AS route FROM edges WHERE parent_id = 'i=85'
    UNION ALL
    SELECT edges.server_id, edges.node_id, edges.display_name, edges.node_class, list_append(route, ordinal)
    FROM chains JOIN edges ON edges.server_id = chains.server_id AND edges.parent_id = chains.node_id
    WHERE len(route) < 3
), first_chains AS (
    SELECT * FROM chains WHERE node_class = 'Variable'
    QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY len(route), route) = 1
)
SELECT server_id, row_number() OVER (PARTITION BY server_id ORDER BY len(route), route)::INT AS position,
    node_id, len(route)::INT AS depth, coalesce(display_name, 'Unknown') AS display_name
FROM first_chains QUALIFY position <= 50
"""

ADDRESS_SPACE_PATHS = f"""
WITH RECURSIVE {_EDGES_CTE}, chains AS (
    SELECT server_id, node_id, parent_id, coalesce(display_name, 'Unknown') AS path, [ordinal] AS route,
        ['i=85', node_id] AS visited
    FROM edges WHERE parent_id = 'i=85' AND node_id <> 'i=85'
    UNION ALL
    SELECT edges.server_id, edges.node_id, edges.parent_id, path || '/' || coalesce(display_name, 'Unknown'),
        list_append(route, ordinal), list_append(visited, edges.node_id)
    FROM chains JOIN edges ON edges.server_id = chains.server_id AND edges.parent_id = chains.node_id
    WHERE NOT list_contains(visited, edges.node_id)
)
SELECT server_id, node_id, len(route)::INT AS depth, parent_id, path FROM chains
QUALIFY row_number() OVER (PARTITION BY server_id, node_id ORDER BY len(route), route) = 1
"""

REFERENCE_CYCLES = f"""
WITH RECURSIVE {_CLOSURE_CTE}
SELECT there.server_id, there.node_id, min(there.ancestor) AS group_id, count(*) AS group_size
FROM closure there
JOIN closure back ON back.server_id = there.server_id
    AND back.ancestor = there.node_id AND back.node_id = there.ancestor
GROUP BY there.server_id, there.node_id
"""

SUBTREE_READING_COUNTS = f"""
WITH RECURSIVE {_CLOSURE_CTE}
SELECT server_id, ancestor AS parent_id, count(*) FILTER (node_id <> ancestor) AS descendants,
    count(sent) FILTER (node_id <> ancestor) AS reporting,
    coalesce(sum(sent) FILTER (node_id <> ancestor), 0)::BIGINT AS samples
FROM closure
LEFT JOIN (SELECT server_id, node_id, count(DISTINCT sample_id) AS sent FROM raw_samples GROUP BY ALL)
    USING (server_id, node_id)
GROUP BY server_id, ancestor
"""
