"""Table constraints applied to DataFrames: defaults, column limits, unique keys and server foreign keys.

Parquet enforces none of them. These functions flag or separate the violating rows, so that an invalid row never
blocks the others.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gaugehouse.functions.clock import timestamp_ntz_lit
from gaugehouse.operators.keyed import all_not_null, join_lookup
from gaugehouse.schemas import (
    ALARMS,
    CURRENT_TIME_DEFAULT,
    LIVE,
    NODES,
    Field,
    TableSpec,
)
from gaugehouse.sources.scratch import stage

# Possible outcomes of inserting a row into a table.
STORED = "stored"
INVALID = "invalid"
CONFLICT = "conflict"


def apply_defaults(df: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Add the table columns missing from ``df`` with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: (
                timestamp_ntz_lit(now)
                if field.default is CURRENT_TIME_DEFAULT
                else F.lit(field.default).cast(field.type)
            )
            for field in missing_fields
        }
    )


def truncate_to_max_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Truncate string columns to their maximum length. For valid rows, this only removes trailing spaces."""
    bounded_fields = [
        field for field in spec.fields if field.length and field.name in df.columns
    ]
    return df.withColumns(
        {field.name: _truncated_column(field) for field in bounded_fields}
    )


def _truncated_column(field: Field) -> Column:
    return (
        F.substring(field.name, 1, field.length) if field.length else F.col(field.name)
    )


def is_valid(df: DataFrame, spec: TableSpec) -> Column:
    """Return whether a row satisfies the constraints of every table column present in ``df``."""
    return F.expr(
        " AND ".join(
            f"NOT ({violation_sql})" for _, _, violation_sql in _column_rules(df, spec)
        )
        or "true"
    )


def constraint_violations(df: DataFrame, spec: TableSpec) -> Column:
    """Return a row's constraint violations as an array of (``column_name``, ``rule``) structs."""
    case_exprs = (
        f"CASE WHEN {violation_sql} THEN struct('{column}' AS column_name, '{rule}' AS rule) END"
        for column, rule, violation_sql in _column_rules(df, spec)
    )
    return F.expr(f"array_compact(array({', '.join(case_exprs)}))")


def _column_rules(df: DataFrame, spec: TableSpec) -> Iterator[tuple[str, str, str]]:
    """Yield the column name, rule name and SQL violation predicate for each column constraint."""
    for field in spec.fields:
        name = field.name
        if name not in df.columns:
            continue
        if field.required:
            yield name, "not_null", f"{name} IS NULL"
        if field.length:
            yield name, "too_long", f"{name} IS NOT NULL AND length(rtrim({name})) > {field.length}"
        if isinstance(field.type, DecimalType):
            cast_sql = f"try_cast({name} AS {field.type.simpleString()})"
            yield name, "out_of_range", f"{name} IS NOT NULL AND {cast_sql} IS NULL"


def validate_columns(df: DataFrame, spec: TableSpec, key: str) -> DataFrame:
    """Return one row per constraint violation, with the source row's ``key``, ``column_name`` and ``rule``."""
    return df.filter(~is_valid(df, spec)).select(
        key, F.inline(constraint_violations(df, spec))
    )


def mark_invalid(incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Set ``outcome`` to 'invalid' for rows that violate a column constraint and have no outcome yet."""
    prior_outcome = F.col("outcome") if "outcome" in incoming.columns else F.lit(None)
    return incoming.withColumn(
        "outcome", F.coalesce(prior_outcome, F.when(~is_valid(incoming, spec), INVALID))
    )


def with_rejection_reasons(rejected: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reasons``, the column constraints that each row violates."""
    return rejected.withColumn("reasons", constraint_violations(rejected, spec))


def enforce_unique(
    existing: DataFrame, incoming: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Enforce the table's unique key, marking each incoming row with a null ``outcome`` as 'stored' or 'conflict'.

    First write wins: existing rows take precedence, then incoming rows sorted by ``order_by``, which must uniquely
    identify a row. Keys containing a null never conflict. Keys are compared after truncation to their stored length.

    Conflicting keys and their winning rows are found by aggregation, so even a heavily skewed key sends a task at most
    one row from each upstream task. Conflicts are usually rare, in which case the incoming rows are not shuffled.
    """
    keys = list(spec.unique)
    truncated_keys = {f"_{key}": _truncated_column(spec.field(key)) for key in keys}
    is_candidate = F.col("outcome").isNull() & all_not_null(*keys)
    sort_key = F.col(*order_by) if len(order_by) == 1 else F.struct(*order_by)
    keyed = incoming.withColumns(truncated_keys)
    incoming_keys = keyed.filter(is_candidate).select(
        *truncated_keys, sort_key.alias("_offer")
    )
    existing_keys = (
        existing.filter(all_not_null(*keys)).select(*keys).toDF(*truncated_keys)
    )
    is_new_key = F.count("_offer") == F.count("*")
    conflicting_keys = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*truncated_keys)
        .agg(
            F.when(is_new_key, F.min("_offer")).alias("_winner"),
            ((F.count("_offer") > 0) & (F.count("*") > 1)).alias("_is_contested"),
        )
        .filter("_is_contested")
    )
    is_duplicate = F.col("_is_contested") & ~sort_key.eqNullSafe(F.col("_winner"))
    outcome = F.coalesce("outcome", F.when(is_duplicate, CONFLICT).otherwise(STORED))
    joined = join_lookup(keyed, stage(conflicting_keys), list(truncated_keys))
    return joined.withColumn("outcome", outcome).select(*incoming.columns)


def with_first_duplicate_id(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``first_id``: the lowest id with the same ``keys``, or null if the row is the first occurrence."""
    duplicate_keys = (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    first_id = F.when(F.col("first_id") < F.col("id"), F.col("first_id")).alias(
        "first_id"
    )
    return join_lookup(df, duplicate_keys, keys).select(*df.columns, first_id)


def flag_unknown_servers(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Add ``unknown_server``: whether the row references an unregistered server. False if ``server_id`` is null."""
    known_servers = servers.select(
        F.col("id").alias("server_id"), F.lit(True).alias("_is_known")
    )
    is_unknown = F.col("server_id").isNotNull() & F.col("_is_known").isNull()
    return df.join(known_servers, "server_id", "left").select(
        *df.columns, is_unknown.alias("unknown_server")
    )


def check_foreign_keys(df: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the rows that reference an unregistered server."""
    return (
        flag_unknown_servers(df, servers)
        .filter("unknown_server")
        .drop("unknown_server")
    )


def check_keys(
    servers: DataFrame, nodes: DataFrame, alarms: DataFrame, live: DataFrame
) -> DataFrame:
    """Audit stored tables, returning one row per foreign key or unique key violation."""

    def find_orphans(df: DataFrame, spec: TableSpec) -> DataFrame:
        orphans = check_foreign_keys(df, servers).withColumn(
            "first_id", F.lit(None).cast("bigint")
        )
        return format_violations(orphans, spec, "unknown_server")

    def find_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
        return format_violations(
            with_first_duplicate_id(df, spec.unique).filter(all_not_null("first_id")),
            spec,
            "repeated_key",
        )

    def format_violations(df: DataFrame, spec: TableSpec, rule: str) -> DataFrame:
        return df.select(
            F.lit(spec.name).alias("table_name"),
            "id",
            F.lit(rule).alias("rule"),
            "first_id",
        )

    return (
        find_orphans(nodes, NODES)
        .unionByName(find_orphans(alarms, ALARMS))
        .unionByName(find_duplicates(nodes, NODES))
        .unionByName(find_duplicates(live, LIVE))
    )
