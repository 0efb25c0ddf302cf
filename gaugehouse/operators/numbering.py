"""Global row numbers and surrogate ids, computed without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugehouse.operators.keyed import join_lookup
from gaugehouse.sources.scratch import checkpoint, stage

# monotonically_increasing_id stores a row's index within its partition in the lower 33 bits.
_PARTITION_ID_STRIDE = 1 << 33


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number rows from 1 by ``order_by``, restarting for each non-null value of ``within``.

    The ordering must have no ties. Rows are range-partitioned into evenly sized partitions regardless of skew, and
    each partition is numbered independently. Only one row per partition is collected, to compute its offset. The sort
    is checkpointed because range boundaries are sampled and would change on recomputation.
    """
    order_by = [*within, *order_by]
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )

    offsets, next_number = {}, 1
    for partition_id, min_id, row_count in sorted(
        partitioned.groupBy("_range").agg(F.min(output_col), F.count("*")).collect()
    ):
        offsets[partition_id] = next_number - min_id
        next_number += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = partitioned.withColumn(
        output_col, F.col(output_col) + F.expr(f"array({offsets_sql})[_range]")
    )

    if within:
        group_starts = numbered.groupBy(*within).agg(F.min(output_col).alias("_start"))
        numbered = join_lookup(numbered, group_starts, within, "inner").withColumn(
            output_col, F.col(output_col) - F.col("_start") + 1
        )
    return numbered.select(*df.columns, output_col)


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], above: int
) -> DataFrame:
    """Assign consecutive ``id`` values in ``order_by`` order, starting at ``above + 1``."""
    return (
        add_row_numbers(df, order_by, "_number")
        .withColumn("id", F.col("_number") + above)
        .drop("_number")
    )


def stage_with_increasing_ids(sorted_df: DataFrame) -> DataFrame:
    """Stage sorted rows with a monotonically increasing ``id`` starting at 1. Allowing gaps saves a pass.

    Sorting produces partitions of similar size, so each is allocated an id block sized for the largest partition.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "id": F.monotonically_increasing_id() % _PARTITION_ID_STRIDE + 1,
    }
    observation = Observation()
    staged = stage(
        sorted_df.withColumns(position_cols).observe(
            observation, F.max("id").alias("longest")
        )
    )
    partition_offset = F.col("_range").cast("bigint") * (
        observation.get["longest"] or 0
    )
    return staged.withColumn("id", partition_offset + F.col("id")).drop("_range")
