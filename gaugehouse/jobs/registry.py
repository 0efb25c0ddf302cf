"""Jobs that maintain the server and node registries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.functions.node_ids import parse_node_id
from gaugehouse.operators.constraints import (
    INVALID,
    apply_defaults,
    truncate_to_max_length,
    mark_invalid,
    with_rejection_reasons,
)
from gaugehouse.operators.discovery import resolve_node_ids
from gaugehouse.operators.health import SESSION_TIMEOUT
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, all_not_null
from gaugehouse.operators.numbering import assign_ids
from gaugehouse.operators.registry import (
    apply_updates,
    get_browsed_nodes,
    build_settings_history,
    with_updated_at,
    get_latest_valid_changes,
)
from gaugehouse.schemas import NODE_HISTORY, NODES, SERVERS
from gaugehouse.session import side_by_side
from gaugehouse.sources.scratch import checkpoint, stage
from gaugehouse.sources.store import Store, Table


def record_settings_history(store: Store, changes: DataFrame) -> None:
    """Rebuild each node's settings history from the full change log in ``changes``."""
    store.table(NODE_HISTORY).replace(
        build_settings_history(changes, store.table(NODES).read())
    )


def refresh_server_status(
    store: Store,
    samples: DataFrame,
    now: datetime,
    timeout: timedelta = SESSION_TIMEOUT,
) -> None:
    """Update each server's ``last_connected`` and ``connection_status`` from its latest sample received by ``now``.

    A server is 'Connected' if it was last seen within the timeout, and 'Disconnected' otherwise. Servers with no
    samples, or only samples older than ``last_connected``, are left unchanged.
    """
    servers_table = store.table(SERVERS)
    received_df = samples.filter(F.col("received_ts") <= timestamp_ntz_lit(now))
    last_seen_df = received_df.groupBy(F.col("server_id").alias("id")).agg(
        F.max("received_ts").alias("heard")
    )
    should_update = F.col("heard") == F.greatest("heard", "last_connected")
    status = F.when(
        F.col("heard") >= timestamp_ntz_lit(now - timeout), "Connected"
    ).otherwise("Disconnected")
    updates = {
        "last_connected": F.greatest("heard", "last_connected"),
        "connection_status": F.when(should_update, status).otherwise(
            F.col("connection_status")
        ),
    }
    servers_table.replace(
        servers_table.read().join(last_seen_df, "id", "left").withColumns(updates)
    )
