"""Collect, store, maintain and query sensor telemetry. SITE is the store's root directory."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from gaugehouse import schemas
from gaugehouse.functions.clock import utc_now
from gaugehouse.jobs import collect, ingest, maintenance, registry, setup
from gaugehouse.operators import readings
from gaugehouse.operators.discovery import (
    DiscoveryLimits,
    discover_variables,
    resolve_node_ids,
)
from gaugehouse.operators.retention import DAYS_LIVE, DAYS_TO_KEEP
from gaugehouse.plans.index import get_all_plans
from gaugehouse.session import build_session
from gaugehouse.sources.landed import read_landing_table, landing_path, landing
from gaugehouse.sources.relational import Database, publish_table
from gaugehouse.sources.store import Store
from gaugehouse.sources.text import write_lines
from gaugehouse.streaming import jobs as streams
from gaugehouse.streaming.sinks import AVAILABLE_NOW

Arguments = argparse.Namespace

_STORED_TABLE_SPECS = {spec.name: spec for spec in schemas.STORED_TABLES}


def _setup(store: Store, args: Arguments) -> None:
    """Create the tables, views and default servers. Later writes to the store are synced to the catalog."""
    setup.setup_database(store, args.database, args.now)
    _write_or_show(setup.count_objects(store, args.database))


def _import(store: Store, args: Arguments) -> None:
    """Import existing tables from the landing directory as is, preserving their ids."""
    for name in args.tables:
        store.table(_STORED_TABLE_SPECS[name]).adopt(
            landing_path(args.landing, _STORED_TABLE_SPECS[name])
        )
        maintenance.compact(store, _STORED_TABLE_SPECS[name])


def _upgrade(store: Store, args: Arguments) -> None:
    """Enforce the unique key (node, timestamp) on an imported live table."""
    maintenance.upgrade_live_table(store)


def _collect(store: Store, args: Arguments) -> None:
    """Discover every server's variables and store their latest Good samples."""
    refs, namespaces, samples = _read_inputs(
        store, args, schemas.BROWSE_REFS, schemas.NAMESPACES, schemas.SAMPLES
    )
    limits = DiscoveryLimits(args.max_roots, args.max_children, args.max_nodes)
    result = collect.collect_snapshot(
        store, refs, namespaces, samples, args.now, limits
    )
    _write_or_show(
        collect.ingest_report(
            store.table(schemas.SERVERS).read(), refs, result.outcomes
        ).orderBy("server_id")
    )
    for row in result.newest:
        print(f"{row.display_name}: {row.value} @ {row.timestamp}")


def _load(store: Store, args: Arguments) -> None:
    """Load one kind of landing data, quarantine rejected rows, and count rows by outcome."""
    spec, loader = _LOADERS[args.kind]
    _write_or_show(
        loader(store, *_read_inputs(store, args, spec), args).groupBy("outcome").count()
    )


_LOADERS: dict[
    str, tuple[schemas.TableSpec, Callable[[Store, DataFrame, Arguments], DataFrame]]
] = {
    "samples": (
        schemas.SAMPLES,
        lambda store, df, args: ingest.ingest_sample_log(
            store, df, args.delivery
        ).outcomes,
    ),
    "polls": (
        schemas.POLLS,
        lambda store, df, args: ingest.ingest_read_batches(
            store, df, args.delivery
        ).outcomes,
    ),
    "readings": (
        schemas.INCOMING_READINGS,
        lambda store, df, args: ingest.append_readings(
            store, df, args.now, args.delivery
        ).outcomes,
    ),
    "batches": (
        schemas.INCOMING_READINGS,
        lambda store, df, args: ingest.append_batches(store, df, args.delivery),
    ),
    "alarms": (
        schemas.ALARMS,
        lambda store, df, args: ingest.load_alarms(store, df, args.now),
    ),
    "servers": (
        schemas.SERVER_OFFERS,
        lambda store, df, args: registry.register_servers(store, df, args.now).outcomes,
    ),
    "node-changes": (
        schemas.NODE_CHANGES,
        lambda store, df, args: registry.update_nodes(store, df, args.now),
    ),
}


def _sync(store: Store, args: Arguments) -> None:
    """Update the node registry from the browse results, and the servers' connection status from the samples."""
    refs, namespaces, samples = _read_inputs(
        store, args, schemas.BROWSE_REFS, schemas.NAMESPACES, schemas.SAMPLES
    )
    registry.refresh_server_status(store, samples, args.now)
    _write_or_show(
        registry.sync_node_registry(store, refs, namespaces, args.now)
        .groupBy("action")
        .count()
    )


def _backfill(store: Store, args: Arguments) -> None:
    """Backfill missing namespaces and browse names in live readings from the node registry."""
    print(f"filled {maintenance.backfill_live_metadata(store).count()}")


def _history(store: Store, args: Arguments) -> None:
    """Rebuild each node's settings history from the full change log."""
    registry.record_settings_history(
        store, *_read_inputs(store, args, schemas.NODE_CHANGES)
    )
    _write_or_show(store.table(schemas.NODE_HISTORY).read())


def _clean(store: Store, args: Arguments) -> None:
    """Delete old live readings."""
    print(f"deleted {maintenance.clean_old_data(store, args.now, args.days_to_keep)}")


def _archive(store: Store, args: Arguments) -> None:
    """Move old live readings to the archive."""
    print(f"archived {maintenance.archive_old_data(store, args.now, args.days_live)}")


def _maintain(store: Store, args: Arguments) -> None:
    """Run daily maintenance: clean, then archive."""
    result = maintenance.daily_maintenance(
        store, args.now, args.days_to_keep, args.days_live
    )
    print(f"deleted {result.deleted}, archived {result.archived}")


def _compact(store: Store, args: Arguments) -> None:
    """Compact each table's small files and list the directories it no longer references."""
    for name in args.tables:
        maintenance.compact(store, _STORED_TABLE_SPECS[name], args.file_bytes)
        for path in store.table(_STORED_TABLE_SPECS[name]).unused_folders():
            print(path)


def _stream(store: Store, args: Arguments) -> None:
    """Run a streaming job on files arriving in the landing directory."""
    spec, start_query = _STREAMS[args.job]
    options = {"interval": args.interval} if "interval" in args else {}
    if args.lateness is not None:
        if "lateness" not in inspect.signature(start_query).parameters:
            raise SystemExit(
                f"The job {args.job} never drops late rows, so it takes no --lateness."
            )
        options["lateness"] = args.lateness
    if start_query is streams.stream_ingest:
        refs = resolve_node_ids(
            *_read_inputs(store, args, schemas.BROWSE_REFS, schemas.NAMESPACES)
        )
        options["variables"] = discover_variables(refs)
    if start_query is streams.stream_active_alarms:
        options["servers"] = store.table(schemas.SERVERS).read()
    if args.follow_ingest and spec is not schemas.LIVE:
        raise SystemExit(
            f"The job {args.job} does not read live rows, so it cannot --follow-ingest."
        )
    stream_df = (
        streams.follow_ingest(store)
        if args.follow_ingest
        else landing(store.spark, args.landing, spec)
    )
    start_query(store, stream_df, **options).awaitTermination()


_STREAMS = {
    "ingest": (schemas.SAMPLES, streams.stream_ingest),
    "load-live": (schemas.SAMPLES, streams.stream_load_live),
    "metrics": (schemas.SAMPLES, streams.stream_ingest_metrics),
    "dedup": (schemas.INCOMING_READINGS, streams.stream_dedup),
    "latest-values": (schemas.LIVE, streams.stream_latest_values),
    "top-producers": (schemas.LIVE, streams.stream_top_producers),
    "active-alarms": (schemas.ALARMS, streams.stream_active_alarms),
    "node-updates": (schemas.NODE_CHANGES, streams.stream_node_updates),
}


def _query(store: Store, args: Arguments) -> None:
    """Run a predefined plan. SITE is never modified, even if the plan runs a job."""
    plan = get_all_plans()[args.name]
    options = {"now": args.now} if "now" in inspect.signature(plan).parameters else {}
    _write_or_show(plan(store.spark, store.location, **options), args.output)


def _lookup(store: Store, args: Arguments) -> None:
    """Look up live readings by time range and column values, newest first."""
    live_df = store.table(schemas.LIVE).read_between(args.start, args.end)
    _write_or_show(
        readings.lookup_series(
            live_df, **dict(match.split("=", 1) for match in args.match)
        ),
        args.output,
    )


def _export(store: Store, args: Arguments) -> None:
    """Write the live table as text files with one line per reading."""
    write_lines(
        readings.format_report_lines(store.table(schemas.LIVE).read()), args.target
    )


def _publish(store: Store, args: Arguments) -> None:
    """Publish tables to a relational database, inserting only missing rows."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.url, properties, args.connections, args.transaction_rows)
    for name in args.tables:
        publish_table(store.table(_STORED_TABLE_SPECS[name]).read(), database, name)


def _read_inputs(
    store: Store, args: Arguments, *specs: schemas.TableSpec
) -> list[DataFrame]:
    return [read_landing_table(store.spark, args.landing, spec) for spec in specs]


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "tables": {"nargs": "+", "choices": _STORED_TABLE_SPECS},
    "kind": {"choices": _LOADERS},
    "job": {"choices": _STREAMS},
    "name": {
        "choices": get_all_plans(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "target": {"help": "a new folder"},
    "--landing": {"help": "the folder of landed files (default: SITE)"},
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the job's clock (default: the present time in UTC)",
    },
    "--database": {
        "default": "telemetry",
        "help": "the catalog database (default: %(default)s)",
    },
    "--delivery": {
        "help": "a name for these rows, under which they are loaded only once"
    },
    "--max-roots": {"type": int, "default": DiscoveryLimits.roots},
    "--max-children": {"type": int, "default": DiscoveryLimits.children},
    "--max-nodes": {"type": int, "default": DiscoveryLimits.nodes},
    "--days-to-keep": {"type": int, "default": DAYS_TO_KEEP},
    "--days-live": {"type": int, "default": DAYS_LIVE},
    "--file-bytes": {
        "type": int,
        "default": maintenance.FILE_BYTES,
        "help": "the size of file to aim at",
    },
    "--interval": {
        "type": _parse_seconds,
        "default": argparse.SUPPRESS,
        "help": "seconds between looks for new files",
    },
    "--once": {
        "dest": "interval",
        "action": "store_const",
        "const": AVAILABLE_NOW,
        "default": argparse.SUPPRESS,
        "help": "take in what has landed, then stop",
    },
    "--lateness": {
        "type": _parse_seconds,
        "help": "drop rows that are this many seconds late, to bound the state",
    },
    "--follow-ingest": {
        "action": "store_true",
        "help": "read what the ingest stream collects, not landed files",
    },
    "--start": {"type": datetime.fromisoformat},
    "--end": {"type": datetime.fromisoformat},
    "--match": {"action": "append", "default": [], "metavar": "COLUMN=VALUE"},
    "--output": {
        "help": "write the whole result to this new Parquet folder, instead of showing its first rows"
    },
    "--url": {"required": True, "help": "the JDBC address"},
    "--properties": {
        "type": Path,
        "help": "a JSON file of JDBC options, such as the user and the password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "how many write at the same time",
    },
    "--transaction-rows": {
        "type": int,
        "default": Database.transaction_rows,
        "help": "rows to commit at a time",
    },
}

_COMMANDS = {
    "setup": (_setup, "--database", "--now"),
    "import": (_import, "tables", "--landing"),
    "upgrade": (_upgrade,),
    "collect": (
        _collect,
        "--landing",
        "--now",
        "--max-roots",
        "--max-children",
        "--max-nodes",
    ),
    "load": (_load, "kind", "--landing", "--now", "--delivery"),
    "sync": (_sync, "--landing", "--now"),
    "backfill": (_backfill,),
    "history": (_history, "--landing"),
    "clean": (_clean, "--now", "--days-to-keep"),
    "archive": (_archive, "--now", "--days-live"),
    "maintain": (_maintain, "--now", "--days-to-keep", "--days-live"),
    "compact": (_compact, "tables", "--file-bytes"),
    "stream": (
        _stream,
        "job",
        "--landing",
        "--interval",
        "--once",
        "--lateness",
        "--follow-ingest",
    ),
    "query": (_query, "name", "--now", "--output"),
    "lookup": (_lookup, "--start", "--end", "--match", "--output"),
    "export": (_export, "target"),
    "publish": (
        _publish,
        "tables",
        "--url",
        "--properties",
        "--connections",
        "--transaction-rows",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="gaugehouse", description=__doc__)
    parser.set_defaults(landing=None, now=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("site", metavar="SITE")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.landing, args.now = args.landing or args.site, args.now or utc_now()
    args.run(Store(build_session(), args.site), args)
