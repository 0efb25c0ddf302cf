"""DataFrame utilities shared by the operators. All avoid collisions with input column names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of 64-bit words in a bitmap, which bounds its broadcast size.
_BITMAP_WORDS = 1 << 21
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    By default a batch can hold a whole partition of long texts, and idle Python workers retain that memory.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def digest(value: Column) -> Column:
    """Return a 128-bit hash of a value."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def uniform(*values: Column) -> Column:
    """Hash ``values`` to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with any column of ``df``."""
    existing, prefix = {column.lower() for column in df.columns}, "_"
    while any(prefix + name in existing for name in names):
        prefix += "_"
    return [prefix + name for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    Wrapping the struct in ``explode`` stops the optimiser from inlining it into every filter that uses a field.
    """
    (name,) = unique_column_names(df, "fields")
    exploded = df.withColumn(name, F.explode(F.array(struct_col)))
    return exploded.withColumns(
        {field: F.col(name)[field] for field in exploded.schema[name].dataType.names}
    ).drop(name)


def with_lookup_struct(
    df: DataFrame, join_keys: Sequence[Column], lookup: DataFrame, name: str
) -> DataFrame:
    """Add the matching ``lookup`` row as the struct ``name``, using a null-safe left join on its leading columns.

    Spark broadcasts the lookup if its measured size is small. Otherwise it can split skewed keys across tasks, because
    a null-safe join does not share its partitioning with any upstream or downstream aggregation.
    """
    conditions = [
        key.eqNullSafe(F.col(name)[column])
        for key, column in zip(join_keys, lookup.columns)
    ]
    return df.join(lookup.select(F.struct("*").alias(name)), conditions, "left")


def split_by_bitmap(
    df: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the single-column ``keys_df`` and definite non-matches.

    This pre-filter avoids shuffling wide rows for a selective join. The bitmap has a fixed size, so false positives
    increase as ``keys_df`` nears 100 million keys. Always follow it with an exact join.
    """

    def get_word_and_mask(value: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(value), F.lit(64 * _BITMAP_WORDS)).cast("int")
        return F.shiftright(bit_index, 6), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), bit_index % 64
        )

    word_col, bits_col = unique_column_names(df, "word", "bits")
    build_word, build_mask = get_word_and_mask(keys_df[0])
    bitmap = keys_df.groupBy(build_word.alias(word_col)).agg(
        F.bit_or(build_mask).alias(bits_col)
    )
    probe_word, probe_mask = get_word_and_mask(key)
    probed = df.join(F.broadcast(bitmap), probe_word == F.col(word_col), "left")
    may_match = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(probe_mask) != 0
    return probed.filter(may_match).drop(word_col, bits_col), probed.filter(
        ~may_match
    ).drop(word_col, bits_col)


def bounded_sample(
    df: DataFrame, key: Column, limit: int, stratum: Column | None = None
) -> DataFrame:
    """Sample at most ``limit`` training rows by hashing ``key``, roughly balanced across strata."""
    stratum_hash = F.xxhash64(F.lit(0) if stratum is None else stratum)
    strata = (
        df.groupBy(stratum_hash.alias("group"))
        .count()
        .orderBy(F.desc("count"), "group")
        .limit(limit)
        .collect()
    )
    if not strata:
        return df
    stratum_sizes = F.expr(
        f"map({', '.join(f'{name}L, {size}L' for name, size in strata)})"
    )
    priority = uniform(key) * stratum_sizes[stratum_hash]
    return df.filter(priority < limit / len(strata)).orderBy(priority).limit(limit)
