"""Apply a Python function to each group's rows, for logic that Spark expressions cannot implement."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.sources.scratch import stage

GroupScanFunction = Callable[[Iterator[tuple]], Iterable[tuple]]

# Maximum size of a group that a single task may hold in memory.
MAX_ROWS_PER_TASK = 20_000

_ROWS_PER_BATCH = 1_000


class StepResult(NamedTuple):
    """Output of one distributed step: final results (``answers``) and the reduced input still to process (``rest``)."""

    answers: DataFrame | None = None
    rest: DataFrame | None = None


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: GroupScanFunction,
    output_schema: str,
) -> DataFrame:
    """Stream each group's non-key columns through ``scan_fn``, sorted by ``order_by``.

    ``scan_fn`` must yield rows matching ``output_schema``, and ``df`` must not contain nulls. Unlike
    ``applyInPandas``, this never needs a whole group in memory, and many small groups share one Arrow batch.
    """
    # Repartition by hash: after a join on the keys, Spark would skip a shuffle on them but might still split that join.
    partitioned = df.select(*keys, *df.drop(*keys).columns).repartition(
        F.xxhash64(*keys)
    )
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def scan_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (
            record
            for batch in batches
            for record in zip(*(batch[name].tolist() for name in batch))
        )
        results = (
            (*key, *result)
            for key, group in groupby(records, get_key)
            for result in scan_fn(map(get_values, group))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pd.DataFrame(chunk)

    key_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in partitioned.dtypes[: len(keys)]
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInPandas(
        scan_partition, f"{key_schema}, {output_schema}"
    )


def solve_groups_iteratively(
    df: DataFrame,
    key: str,
    max_group_size: int,
    scan_fn: GroupScanFunction,
    step_fn: Callable[[DataFrame], StepResult],
    output_schema: str,
) -> DataFrame:
    """Run a per-group computation that would otherwise need iterative joins, on groups of any size.

    Groups with at most ``max_group_size`` rows are processed by `scan_groups` in a single shuffle. Larger groups go
    through one distributed ``step_fn`` iteration, and the process repeats on their remaining rows.
    """
    results = []
    while df is not None:
        df = stage(df)
        large_groups = df.groupBy(key).count().where(F.col("count") > max_group_size)
        if large_groups.isEmpty():
            results.append(scan_groups(df, [key], [], scan_fn, output_schema))
            break
        large_groups = stage(large_groups)
        results.append(
            scan_groups(
                df.join(large_groups, key, "left_anti"),
                [key],
                [],
                scan_fn,
                output_schema,
            )
        )
        step_output, df = step_fn(df.join(large_groups, key, "left_semi"))
        if step_output is not None:
            results.append(step_output)
    return reduce(DataFrame.unionByName, results)
