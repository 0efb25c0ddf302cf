"""Expose a store's tables as a catalog database for SQL clients and dashboards.

Each active folder of a stored table is a partition of an external table in the companion database ``<name>_files``.
The main database has a view per table, with the same name and columns, that filters on the active folders. This makes
writes visible atomically and prevents SQL clients from bypassing the constraints that the jobs enforce.
"""

import hashlib
import re
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from gaugehouse.sources.store import Table

# The latest value for each node, and the open alarms of registered servers.
VIEW_DEFINITIONS = {
    "latest_values": """
        SELECT node_id, display_name, value, data_type, timestamp, quality, server_timestamp
        FROM (
            SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY timestamp DESC NULLS FIRST, id DESC) AS age
            FROM {database}.live_data
        )
        WHERE age = 1
    """,
    "active_alarms": """
        SELECT alarm.*, server.server_name, server.endpoint_url
        FROM {database}.alarm_log AS alarm JOIN {database}.plant_servers AS server ON server.id = alarm.server_id
        WHERE alarm.active_state AND NOT alarm.acknowledged
        ORDER BY alarm.severity DESC NULLS FIRST, alarm.event_time DESC NULLS FIRST, alarm.id DESC
    """,
}

_FOLDER_KEY_LENGTH = 16


def ensure_tables(database: str, location: str, tables: list["Table"]) -> None:
    """Create the databases and tables if missing, replace the views, and enable catalog sync for future writes."""
    spark = tables[0].spark
    for name in (database, f"{database}_files"):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {_sql_string_literal(f'{location}/catalog/{name}')}"
        )
    for table in tables:
        table_view, external_table = _qualified_table_names(database, table)
        partition_ddl = (
            f"{table.spec.layout.partition} STRING, " if table.spec.layout else ""
        )
        location_literal = _sql_string_literal(
            f"{location}/catalog/{database}_files/{table.spec.name}"
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {external_table} ({table.spec.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_ddl}folder STRING) LOCATION {location_literal}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table_view} AS {_current_rows_sql(external_table, table)}"
        )
        table.show_in(database)
    for view, query in VIEW_DEFINITIONS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quoted(database)}.{view} AS {query.format(database=quoted(database))}"
        )


def sync_table_partitions(database: str, table: "Table") -> None:
    """Sync a table's catalog partitions and view. Do nothing if the view is not in this session's catalog."""
    spark, (table_view, external_table) = table.spark, _qualified_table_names(
        database, table
    )
    if not spark.catalog.tableExists(table_view):
        return
    registered = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {external_table}").collect()
    }
    current = {
        _partition_name(table, folder): table.path_of(folder)
        for folder in table.folders()
    }
    if added := current.keys() - registered:
        add_clauses = (
            f"{_partition_clause(name)} LOCATION {_sql_string_literal(current[name])}"
            for name in added
        )
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(add_clauses)}"
        )
    spark.sql(f"ALTER VIEW {table_view} AS {_current_rows_sql(external_table, table)}")
    if stale := [
        name
        for name in registered - current.keys()
        if re.search(f"folder=[0-9a-f]{{{_FOLDER_KEY_LENGTH}}}$", name)
    ]:
        spark.sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(_partition_clause, stale))}"
        )


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _qualified_table_names(database: str, table: "Table") -> list[str]:
    return [
        f"{quoted(name)}.{table.spec.name}" for name in (database, f"{database}_files")
    ]


def _current_rows_sql(external_table: str, table: "Table") -> str:
    folder_keys = (
        ", ".join(
            _sql_string_literal(_folder_key(folder)) for folder in table.folders()
        )
        or "NULL"
    )
    return f"SELECT {', '.join(map(quoted, table.spec.columns))} FROM {external_table} WHERE folder IN ({folder_keys})"


def _folder_key(folder: str) -> str:
    return hashlib.sha256(folder.encode()).hexdigest()[:_FOLDER_KEY_LENGTH]


def _partition_name(table: "Table", folder: str) -> str:
    """Return a folder's catalog partition name, such as ``day=2025-01-14/folder=3f9c``."""
    period = re.sub("^_.*", "none", table.period_of(folder) or "any")
    return (
        f"{table.spec.layout.partition}={period}/" if table.spec.layout else ""
    ) + f"folder={_folder_key(folder)}"


def _partition_clause(name: str) -> str:
    pairs = (part.split("=") for part in name.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_sql_string_literal(value)}' for column, value in pairs)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
