"""Skew-resistant time series operations that stay parallel regardless of series length.

A window partitioned only by sensor would send a hot key, such as a sensor with a third of all readings, to a single
task. Instead, each series is split into time slices that are processed independently. A second window, over at most
two rows per slice, then propagates values across slice boundaries. Results do not depend on the slice width.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.functions.clock import floor_micros, to_micros
from gaugehouse.operators.keyed import all_not_null, join_lookup

# Session config key for the slice width. Lower it if a slice of the busiest series is too large for one task.
SLICE_SECONDS_KEY = "spark.gaugehouse.sliceSeconds"
_DEFAULT_SLICE_SECONDS = "600"


def get_slice_width(df: DataFrame) -> timedelta:
    return timedelta(
        seconds=float(
            df.sparkSession.conf.get(SLICE_SECONDS_KEY, _DEFAULT_SLICE_SECONDS)
        )
    )


def with_slice(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``_slice``, the start of each row's time slice, in microseconds."""
    return df.withColumn(
        "_slice", floor_micros(to_micros(time_col), get_slice_width(df))
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, *columns: str
) -> DataFrame:
    """Add the lag of ``time_col`` and ``columns`` as the struct ``previous``. Timestamps must be unique per series."""
    return _with_adjacent_row(df, keys, time_col, columns, "previous", -1)


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, *columns: str
) -> DataFrame:
    """Add the lead of ``time_col`` and ``columns`` as the struct ``next``. Timestamps must be unique per series."""
    return _with_adjacent_row(df, keys, time_col, columns, "next", 1)


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    output_col: str,
    offset: int,
) -> DataFrame:
    adjacent_row = F.lead(F.struct(time_col, *columns), offset)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    sliced = with_slice(df, time_col).withColumns(
        {
            output_col: adjacent_row.over(slice_window),
            "_is_far_end": F.lag(time_col, offset).over(slice_window).isNull(),
        }
    )
    sliced = sliced.withColumn("_is_open", F.col(output_col).isNull())
    boundary_rows = (
        sliced.filter(F.col("_is_open") | F.col("_is_far_end"))
        .withColumn(
            output_col, adjacent_row.over(Window.partitionBy(*keys).orderBy(time_col))
        )
        .filter("_is_open")
    )
    return (
        sliced.filter(~F.col("_is_open"))
        .unionByName(boundary_rows)
        .select(*df.columns, output_col)
    )


def aggregate_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
    opening: Sequence[str] = (),
    totals: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Collapse consecutive rows with null-safe equal ``state_cols`` into one row per run (gaps and islands).

    ``order_by`` is the time column followed by any tie-breakers. Each run has its ``keys`` and ``state_cols``, plus:

    * the ``order_by`` and ``opening`` columns of its first row;
    * ``last_time`` and ``length``;
    * ``next_time``, the start of the next run, or null;
    * each column in ``totals``, aggregated by its function. The function must be able to re-aggregate its own
      partial results, as min, max and sum can.
    """
    time_col, totals = order_by[0], totals or {}
    df = df.select(*keys, *order_by, *state_cols, *opening, *totals)
    if len(order_by) == 1:
        sliced = with_slice(df, time_col)
    else:
        # Duplicate timestamps make time slices unbounded in size, so use range partitions instead.
        sliced = df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )

    def merge_runs(partial_runs: DataFrame, is_contiguous: Column) -> DataFrame:
        """Merge contiguous partial runs with the same state within each slice."""
        slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        continues_run = is_contiguous & F.lag(F.struct(*state_cols)).over(
            slice_window
        ).eqNullSafe(F.struct(*state_cols))
        next_time = F.coalesce("next_time", F.lead(time_col).over(slice_window))
        return (
            partial_runs.withColumns(
                {
                    "_starts": ~continues_run,
                    "_place": F.row_number().over(slice_window),
                    "next_time": next_time,
                }
            )
            .withColumn(
                "_run",
                F.count_if("_starts").over(
                    slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy(*keys, "_slice", "_run", *state_cols)
            .agg(
                *(
                    F.min_by(column, "_place").alias(column)
                    for column in (*order_by, *opening)
                ),
                F.max("last_time").alias("last_time"),
                F.sum("length").alias("length"),
                F.max_by("next_time", "_place").alias("next_time"),
                *(agg_fn(column).alias(column) for column, agg_fn in totals.items()),
            )
        )

    single_row_runs = sliced.withColumns(
        {"last_time": F.col(time_col), "length": F.lit(1), "next_time": F.lit(None)}
    )
    slice_runs = merge_runs(single_row_runs, F.lit(True))

    # Only a slice's first and last runs can cross a boundary, so only those are merged in a shared null slice.
    is_first_run = F.col("_run") == 1
    is_complete = ~is_first_run & F.col("next_time").isNotNull()
    return merge_runs(
        slice_runs.withColumn("_slice", F.when(is_complete, F.col("_slice"))),
        is_first_run,
    ).drop("_slice", "_run")


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the struct ``match`` to each left row: the latest right row with the same keys at or before its time.

    ``order_by`` is the time column shared by both sides, followed by any tie-breakers for ``right``. Lookback is
    unbounded, and rows with a null key or time never match. Only slices containing a left row are sorted, and no
    candidate pairs are generated.
    """
    time_col = order_by[0]
    slice_keys = [*keys, "_slice"]
    is_joinable = all_not_null(*keys, time_col)
    value_cols = [
        column for column in right.columns if column not in (*keys, *order_by)
    ]
    candidates = with_slice(
        right.filter(is_joinable).select(
            *keys, time_col, F.struct(*order_by, *value_cols).alias("match")
        ),
        time_col,
    )
    lookup_times = with_slice(
        left.filter(is_joinable).select(
            *keys, time_col, F.lit(True).alias("_is_probed")
        ),
        time_col,
    )

    def get_latest_matches(
        events: DataFrame, partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> DataFrame:
        """Return the latest match up to each requested ``order_col`` value, inclusive (0) or exclusive (-1)."""
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return (
            events.unionByName(lookup_times, allowMissingColumns=True)
            .groupBy(*partition_cols, order_col)
            .agg(F.max("match").alias("match"), F.max("_is_probed").alias("_is_probed"))
            .withColumn("match", F.last("match", ignorenulls=True).over(running_window))
            .filter("_is_probed")
            .drop("_is_probed")
        )

    # Matches carried forward from earlier slices have a null time, so they sort first within the slice.
    carried_forward = get_latest_matches(candidates, keys, "_slice", -1)
    slice_candidates = join_lookup(
        candidates, lookup_times.select(*slice_keys).distinct(), slice_keys, "left_semi"
    )
    matches = get_latest_matches(
        slice_candidates.unionByName(carried_forward, allowMissingColumns=True),
        slice_keys,
        time_col,
        0,
    )
    return join_lookup(left, matches, [*keys, time_col]).select(*left.columns, "match")
