"""Deadband compression: keep a measurement only when it differs from the last kept value by more than the deadband.

Each decision depends on the previous one, so no window function can express this, and a sequential scan would send a
sensor's whole series to one task. The exact result is computed in parallel, in three passes over time slices:

1. Find each slice's *entry points*: the measurements that could be the first one kept, given the range of all earlier
   values, each with the resulting last kept value of the slice. A series that stays within its deadband has none.
2. Scan the slices of each series in order, selecting the applicable entry point by binary search.
3. Compress each slice that has such an entry point, starting from that point.

The first and last passes are vectorised across many slices.
"""

import math
import sys
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.scans import scan_groups
from gaugehouse.operators.series import extract_measurements
from gaugehouse.operators.slices import with_slice
from gaugehouse.sources.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SLICE_KEYS = ["node_id", "_slice"]
_MAX_POINTS_PER_CHUNK = 1 << 17


def deadband_compression(
    readings: DataFrame, bands_per_range: float = 100
) -> DataFrame:
    """Return the measurements kept by deadband compression.

    The deadband is the sensor's normal range divided by ``bands_per_range``, or 0 if it has no range.
    """

    @F.arrow_udf("array<bigint>")
    def deadband_udf(numbers: pa.Array, bands: pa.Array, starts: pa.Array) -> pa.Array:
        return _apply_in_chunks(_apply_deadband, numbers, bands, starts)

    slices = stage(slice_measurements(readings, bands_per_range))
    starts = scan_groups(
        compute_slice_transitions(slices),
        ["node_id"],
        ["_slice"],
        _select_entry_points,
        "_slice long, start long",
    )
    compressed = slices.join(starts, _SLICE_KEYS).withColumn(
        "places", deadband_udf("points.number", "points.band", "start")
    )
    kept_points = compressed.select(
        "node_id", F.inline(F.transform("places", lambda index: F.col("points")[index]))
    )
    return kept_points.select("id", "node_id", "timestamp", "number")


def slice_measurements(readings: DataFrame, bands_per_range: float) -> DataFrame:
    """Return one row per node and slice, with time-ordered ``points`` and their ``lowest`` and ``highest`` values."""
    band = F.greatest((F.col("high") - F.col("low")) / bands_per_range, F.lit(0.0))
    points = F.sort_array(
        F.collect_list(F.struct("timestamp", "id", "number", band.alias("band")))
    )
    slices = (
        with_slice(extract_measurements(readings), "timestamp")
        .repartition(*_SLICE_KEYS)
        .groupBy(*_SLICE_KEYS)
    )
    return slices.agg(
        points.alias("points"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )


def compute_slice_transitions(slices: DataFrame) -> DataFrame:
    """Return each slice's entry points in time order, with their indices (``places``) and last kept values (``exits``).

    The applicable entry point is the first whose ``floors`` to ``ceilings`` range excludes the previously kept value.
    """

    @F.arrow_udf(
        "places array<bigint>, exits array<double>, floors array<double>, ceilings array<double>"
    )
    def transitions_udf(
        numbers: pa.Array, bands: pa.Array, least: pa.Array, most: pa.Array
    ) -> pa.Array:
        return _apply_in_chunks(_find_transitions, numbers, bands, least, most)

    # Use infinity as the initial kept value of a series, so that its first measurement always exceeds the deadband.
    prior_window = (
        Window.partitionBy("node_id")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_min, prior_max = (
        F.coalesce(bound.over(prior_window), F.lit(math.inf))
        for bound in (F.min("lowest"), F.max("highest"))
    )
    with_bounds = slices.join(
        slices.select(*_SLICE_KEYS, prior_min.alias("least"), prior_max.alias("most")),
        _SLICE_KEYS,
    )
    transitions = with_bounds.select(
        *_SLICE_KEYS,
        transitions_udf("points.number", "points.band", "least", "most").alias(
            "entries"
        ),
    )
    return transitions.select(*_SLICE_KEYS, "entries.*")


class _FlattenedSlices:
    """The points of a batch of slices, flattened into contiguous arrays."""

    def __init__(self, numbers: pa.Array, bands: pa.Array):
        sizes = numbers.value_lengths().to_numpy()
        self.offsets = np.append(0, np.cumsum(sizes))
        self.slice = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(self.slice)) - self.offsets[self.slice]
        self.numbers = numbers.flatten().to_numpy()
        self.floors, self.ceilings = (
            _find_band_boundary(self.numbers, bands.flatten().to_numpy(), sign)
            for sign in (-1, 1)
        )

    def next_kept(self) -> np.ndarray:
        """Return, for each point, the index of the next point kept in its slice, assuming the point itself is kept.

        A point with no successor maps to itself.
        """
        sparse_table = [(1, self.floors, self.ceilings)]
        while 2 * sparse_table[-1][0] <= self.place.max():
            size, floors, ceilings = sparse_table[-1]
            merged_bounds = np.maximum(floors, np.roll(floors, -size)), np.minimum(
                ceilings, np.roll(ceilings, -size)
            )
            sparse_table.append((2 * size, *merged_bounds))
        indices = np.arange(len(self.numbers))
        slice_ends = self.offsets[self.slice + 1]
        next_indices = indices + 1
        for size, floors, ceilings in reversed(sparse_table):
            span_starts = np.minimum(next_indices, indices[-1])
            within_band = (floors[span_starts] <= self.numbers) & (
                self.numbers <= ceilings[span_starts]
            )
            next_indices += size * (within_band & (next_indices + size <= slice_ends))
        return np.where(next_indices < slice_ends, next_indices, indices)

    def by_slice(self, values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(mask))[self.offsets], values[mask]
        )


def _find_transitions(
    numbers: pa.Array, bands: pa.Array, least: pa.Array, most: pa.Array
) -> pa.Array:
    points = _FlattenedSlices(numbers, bands)
    least, most = (bound.to_numpy()[points.slice] for bound in (least, most))
    floors = np.maximum(
        least, pd.Series(points.floors).groupby(points.slice).cummax().to_numpy()
    )
    ceilings = np.minimum(
        most, pd.Series(points.ceilings).groupby(points.slice).cummin().to_numpy()
    )
    prev_floors = np.where(points.place == 0, least, np.roll(floors, 1))
    prev_ceilings = np.where(points.place == 0, most, np.roll(ceilings, 1))
    is_entry = (prev_floors <= prev_ceilings) & (
        (floors > prev_floors) | (ceilings < prev_ceilings)
    )

    last_kept = points.next_kept()
    while not np.array_equal(successors := last_kept[last_kept], last_kept):
        last_kept = successors
    columns = {
        "places": points.place,
        "exits": points.numbers[last_kept],
        "floors": floors,
        "ceilings": ceilings,
    }
    return pa.StructArray.from_arrays(
        [points.by_slice(values, is_entry) for values in columns.values()],
        list(columns),
    )


def _select_entry_points(slices: Iterable[tuple]) -> Iterator[tuple]:
    last_value = math.inf
    for slice_id, positions, exit_values, floors, ceilings in slices:
        entry_index = bisect_left(
            range(len(positions)),
            True,
            key=lambda i: not floors[i] <= last_value <= ceilings[i],
        )
        if entry_index < len(positions):
            last_value = exit_values[entry_index]
            yield slice_id, positions[entry_index]


def _apply_deadband(numbers: pa.Array, bands: pa.Array, starts: pa.Array) -> pa.Array:
    points = _FlattenedSlices(numbers, bands)
    is_kept = points.place == starts.to_numpy()[points.slice]
    successors = points.next_kept()
    for _ in range(int(points.place.max()).bit_length()):
        is_kept[successors[is_kept]] = True
        successors = successors[successors]
    return points.by_slice(points.place, is_kept)


def _find_band_boundary(
    numbers: np.ndarray, bands: np.ndarray, sign: int
) -> np.ndarray:
    """Return the inclusive lower (``sign=-1``) or upper (``sign=1``) bound of each value's deadband.

    Bisection makes the bound exact in double precision.
    """
    tolerance = 4 * np.spacing(np.abs(numbers) + bands)
    inside = numbers + sign * np.maximum(bands - tolerance, 0)
    outside = numbers + sign * (bands + tolerance)
    pending = np.flatnonzero(bands)
    while len(pending):
        midpoints = (inside[pending] + outside[pending]) / 2
        is_between = (midpoints != inside[pending]) & (midpoints != outside[pending])
        pending = pending[is_between]
        midpoints = midpoints[is_between]
        within_band = np.abs(numbers[pending] - midpoints) <= bands[pending]
        inside[pending[within_band]], outside[pending[~within_band]] = (
            midpoints[within_band],
            midpoints[~within_band],
        )
    return inside


def _apply_in_chunks(
    func: Callable[..., pa.Array], numbers: pa.Array, *other_columns: pa.Array
) -> pa.Array:
    """Apply ``func`` to chunks of whole slices, so that its memory usage does not grow with the batch size."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(numbers.value_lengths()) // _MAX_POINTS_PER_CHUNK, prepend=-1)
    ).tolist()
    chunks = map(slice, starts, [*starts[1:], len(numbers)])
    return pa.concat_arrays(
        [
            func(*(column[chunk] for column in (numbers, *other_columns)))
            for chunk in chunks
        ]
    )
