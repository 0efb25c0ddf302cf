"""Sliding time-window aggregates whose per-row cost does not grow with the number of rows in the window.

Spark recomputes a sliding window frame for every row, and a range join pairs every row with all others in its
window: both are quadratic for a high-frequency sensor. Instead, time is bucketed into blocks of the window length.
Any window is then the tail of one block plus the head of the next, and both are plain running aggregates. Values are
never subtracted, so a very large value causes no residual rounding error once it has left the window.

Blocks longer than the slice width (see `slices`) are split into slices, so that a high-frequency sensor is
partitioned at the same granularity here.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import floor_micros, to_micros, duration_micros
from gaugehouse.operators.slices import get_slice_width

# Output column name -> (aggregate function, input column). The function must be able to merge its own partial results.
Aggregates = Mapping[str, tuple[Callable[[Column], Column], Column]]


def with_trailing_statistics(
    df: DataFrame, keys: Sequence[str], duration: timedelta
) -> DataFrame:
    """Add ``readings``, ``mean``, ``lowest`` and ``highest`` of ``number`` over (timestamp - duration, timestamp].

    Timestamps must be unique within a series.
    """
    # Each row appears in its own block and is replicated to the next block at the same offset.
    is_original = F.col("_shift") == 0
    current_value = F.when(is_original, F.col("number"))
    previous_value = F.when(~is_original, F.col("number"))
    blocks_df = _replicate_to_blocks(df, duration, shifts=(0, 1))
    head_aggs = _build_sum_aggregates(
        "head", current_value
    ) | _build_min_max_aggregates("head", current_value)
    tail_aggs = _build_sum_aggregates(
        "tail", previous_value
    ) | _build_min_max_aggregates("tail", previous_value)
    reading_count = F.col("_head_count") + F.col("_tail_count")
    statistics = (
        reading_count.alias("readings"),
        F.try_divide(
            F.col("_head_sum") + F.coalesce("_tail_sum", F.lit(0.0)), reading_count
        ).alias("mean"),
        F.least("_head_min", "_tail_min").alias("lowest"),
        F.greatest("_head_max", "_tail_max").alias("highest"),
    )
    return (
        _with_running_aggregates(
            blocks_df, keys, duration, is_original, head_aggs, tail_aggs
        )
        .filter(is_original)
        .select(*df.columns, *statistics)
    )


def compute_surrounding_statistics(
    probes_df: DataFrame,
    readings_df: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
) -> DataFrame:
    """Count and average ``number`` over [timestamp - duration, timestamp) and [timestamp, timestamp + duration).

    ``probes_df`` must contain distinct, non-null keys and timestamps. Returns ``n_before``, ``mean_before``,
    ``n_after`` and ``mean_after`` for each probe.
    """
    # Replicate each probe to three blocks to pick up each block's aggregates before its offset and from it onwards.
    combined_df = _replicate_to_blocks(
        probes_df.select(*keys, "timestamp"), duration, shifts=(-1, 0, 1)
    ).unionByName(
        _replicate_to_blocks(
            readings_df.select(*keys, "timestamp", "number"), duration, shifts=(0,)
        ),
        allowMissingColumns=True,
    )
    number = F.col("number")
    partials_df = _with_running_aggregates(
        combined_df,
        keys,
        duration,
        number,
        _build_sum_aggregates("head", number),
        _build_sum_aggregates("tail", number),
    )

    def sum_partials(metric: str, start_shift: int) -> Column:
        relative_block = F.col("_shift") - start_shift
        return F.sum(
            F.when(relative_block == 0, F.col(f"_tail_{metric}")).when(
                relative_block == 1, F.col(f"_head_{metric}")
            )
        )

    by_probe = partials_df.filter(number.isNull()).groupBy(*keys, "timestamp")
    return by_probe.agg(
        sum_partials("count", -1).alias("n_before"),
        F.try_divide(sum_partials("sum", -1), sum_partials("count", -1)).alias(
            "mean_before"
        ),
        sum_partials("count", 0).alias("n_after"),
        F.try_divide(sum_partials("sum", 0), sum_partials("count", 0)).alias(
            "mean_after"
        ),
    )


def with_nearby_events(
    df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    kinds: Sequence[str] = (),
) -> DataFrame:
    """Flag whether an event with the same key occurs within ``duration`` strictly before or strictly after each row.

    Adds ``event_before`` and ``event_after``. Only the first and last event of a block affect the result, so events
    are pre-aggregated to four offsets per block before the join. If ``kinds`` (columns of ``events_df``) is given,
    each row is returned once per kind of event that occurs near it.
    """
    offset, shift = F.col("_offset"), F.col("_shift")
    event_bounds_df = (
        _replicate_to_blocks(events_df, duration, shifts=(-1, 0, 1))
        .groupBy(*keys, "_block", *kinds)
        .agg(
            F.max(F.when(shift == 1, offset)).alias("_last_in_previous"),
            F.min(F.when(shift == 0, offset)).alias("_first"),
            F.max(F.when(shift == 0, offset)).alias("_last"),
            F.min(F.when(shift == -1, offset)).alias("_first_in_next"),
        )
    )
    has_event_before = (F.col("_first") < offset) | (
        F.col("_last_in_previous") >= offset
    )
    has_event_after = (F.col("_last") > offset) | (F.col("_first_in_next") <= offset)
    return (
        _replicate_to_blocks(df, duration, shifts=(0,))
        .join(event_bounds_df, [*keys, "_block"], "left")
        .select(
            *df.columns,
            *kinds,
            has_event_before.eqNullSafe(True).alias("event_before"),
            has_event_after.eqNullSafe(True).alias("event_after"),
        )
    )


def _replicate_to_blocks(
    df: DataFrame, duration: timedelta, shifts: Sequence[int]
) -> DataFrame:
    """Emit one copy of each row per shift, moved that many blocks ahead and keeping its offset within the block."""
    shift = F.explode(F.lit(list(shifts))) if len(shifts) > 1 else F.lit(*shifts)
    return (
        df.withColumn("_at", to_micros("timestamp"))
        .withColumn("_offset", F.pmod("_at", F.lit(duration_micros(duration))))
        .withColumn("_shift", shift)
        .withColumn(
            "_block",
            F.col("_at")
            - F.col("_offset")
            + F.col("_shift").cast("bigint") * duration_micros(duration),
        )
    )


def _build_sum_aggregates(prefix: str, value: Column) -> Aggregates:
    return {
        f"_{prefix}_count": (F.sum, value.isNotNull().cast("int")),
        f"_{prefix}_sum": (F.sum, value),
    }


def _build_min_max_aggregates(prefix: str, value: Column) -> Aggregates:
    return {f"_{prefix}_min": (F.min, value), f"_{prefix}_max": (F.max, value)}


def _with_running_aggregates(
    blocks_df: DataFrame,
    keys: Sequence[str],
    duration: timedelta,
    tiebreaker: Column,
    head_aggs: Aggregates,
    tail_aggs: Aggregates,
) -> DataFrame:
    """Add ``head_aggs`` from the block start to the current row, and ``tail_aggs`` from that row to the block end."""
    aggregates = {**head_aggs, **tail_aggs}
    slice_width = get_slice_width(blocks_df)
    block_keys = [*keys, "_block"]
    slice_keys = [*keys, "_block", "_slice"]

    def build_running_columns(
        inputs: Mapping[str, Column],
        partition_keys: list[str],
        frame_end: int,
        order_column: str,
        *tiebreakers: Column,
    ) -> dict:
        sort_orders = (F.asc_nulls_first(order_column), *map(F.asc, tiebreakers)), (
            F.desc_nulls_first(order_column),
            *map(F.desc, tiebreakers),
        )
        running_window = Window.partitionBy(*partition_keys).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        head_window, tail_window = (
            running_window.orderBy(*order) for order in sort_orders
        )
        return {
            name: aggregates[name][0](value).over(
                head_window if name in head_aggs else tail_window
            )
            for name, value in inputs.items()
        }

    sliced_df = blocks_df.withColumn(
        "_slice", floor_micros(F.col("_offset"), slice_width)
    )
    inputs = {name: value for name, (_, value) in aggregates.items()}
    if slice_width < duration:
        # Carry over the totals of the block's other slices as one extra row per slice. Its null offset sorts first.
        slice_totals_df = sliced_df.groupBy(*slice_keys).agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        carryover_df = slice_totals_df.withColumns(
            build_running_columns(
                {name: F.col(name) for name in inputs}, block_keys, -1, "_slice"
            )
        )
        sliced_df = sliced_df.unionByName(carryover_df, allowMissingColumns=True)
        inputs = {name: F.coalesce(name, value) for name, value in inputs.items()}
    return sliced_df.withColumns(
        build_running_columns(inputs, slice_keys, 0, "_offset", tiebreaker)
    ).filter(F.col("_offset").isNotNull())
