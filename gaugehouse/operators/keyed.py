"""Skew-tolerant deduplication and joins by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Node ids are unique only within a server.
SERVER_NODE_KEYS = ("server_id", "node_id")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Partial aggregation reduces rows before the shuffle."""
    return _select_row_per_key(df, keys, F.min_by, order_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. A streaming query keeps only that row as state."""
    return _select_row_per_key(df, keys, F.max_by, order_by)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable,
    order_by: Sequence[Column | str],
) -> DataFrame:
    value_cols = [column for column in df.columns if column not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_picked")
    )
    return selected.select(
        *(column if column in keys else f"_picked.{column}" for column in df.columns)
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table that has one row per key.

    Lookup tables grow with the fleet, so there is no broadcast hint: Spark broadcasts based on the measured size.
    Otherwise Spark splits a skewed key across tasks, but only if the join does not share its partitioning with an
    upstream or downstream operator, such as an aggregation on the same keys. Adding the key hash to the join keys
    prevents that sharing.
    """
    left, right = (side.withColumn("_key_hash", F.hash(*keys)) for side in (df, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def all_not_null(*columns: str) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition
