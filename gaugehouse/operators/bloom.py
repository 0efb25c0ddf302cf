"""Bloom filtering to drop non-matching rows before a join shuffles them.

This is the runtime Bloom filter that Spark's optimizer injects into some large batch joins. PySpark does not expose its
two Catalyst expressions, so they are accessed through the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugehouse.sources.scratch import stage


def apply_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose keys might be in ``lookup``. False positives are possible, so the join is still required.

    The filter is built once, and ``df`` may be a stream. Regardless of the lookup size, Spark caps the filter at
    ``spark.sql.optimizer.runtime.bloomFilter.maxNumBits``, 8 MB by default. Saturation only adds false positives.
    """
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        # Skip the filter: a join would cast these keys to a common type, but their hashes differ.
        return df
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    num_items = F.lit(max(lookup.count(), 1)).cast("bigint")
    bloom = stage(
        lookup.agg(
            _call_internal_function(
                spark, "aggregate.BloomFilterAggregate", key_hash, num_items
            ).alias("bloom")
        )
    )
    return df.filter(
        _call_internal_function(
            spark, "BloomFilterMightContain", bloom.scalar(), key_hash
        )
    )


def _call_internal_function(spark: SparkSession, name: str, *args: Column) -> Column:
    expression_class = getattr(
        spark._jvm, f"org.apache.spark.sql.catalyst.expressions.{name}"
    )
    expression = expression_class(
        *(spark._jsparkSession.expression(arg._jc) for arg in args)
    )
    return Column(
        spark._jvm.org.apache.spark.sql.classic.ExpressionUtils.column(expression)
    )
