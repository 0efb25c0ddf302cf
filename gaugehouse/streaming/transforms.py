"""Transformations on streaming DataFrames.

By default there is no watermark, so late rows are never dropped but state grows without bound. Where a function takes
``lateness``, setting it adds a watermark that bounds the state and drops rows more than that far behind the latest one.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    HOUR,
    MINUTE,
    from_micros,
    to_micros,
    duration_micros,
)
from gaugehouse.functions.status import is_good
from gaugehouse.operators.bloom import apply_bloom_filter
from gaugehouse.operators.keyed import SERVER_NODE_KEYS, all_not_null
from gaugehouse.operators.samples import (
    VALUE_COLUMNS,
    get_latest_display_names,
    split_by_quality,
    to_live_rows,
)
from gaugehouse.schemas import LIVE
from gaugehouse.session import broadcast_limit
from gaugehouse.sources.scratch import stage

_SALT_BUCKETS = 32


def samples_to_readings(
    samples: DataFrame, variables: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Return one reading per distinct Good-quality sample of the discovered ``variables`` (a static DataFrame)."""
    good_samples, _ = split_by_quality(samples)
    projected = good_samples.select(
        "sample_id", *SERVER_NODE_KEYS, "received_ts", *VALUE_COLUMNS
    )
    enriched = _join_static_table(
        projected,
        get_latest_display_names(variables, "position"),
        SERVER_NODE_KEYS,
        row_id="sample_id",
    )
    return to_live_rows(
        _deduplicate_with_watermark(enriched, ["sample_id"], "received_ts", lateness),
        "sample_id",
        "server_id",
    )


def deduplicate_readings(
    readings: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Keep the first row to arrive per node and timestamp. Rows with a null in either pass through statelessly."""
    has_key = all_not_null(*LIVE.unique)
    deduplicated = _deduplicate_with_watermark(
        readings.filter(has_key), ["node_id"], "timestamp", lateness
    )
    return deduplicated.drop("_event_time").unionByName(readings.filter(~has_key))


def aggregate_server_minutes(
    samples: DataFrame, lateness: timedelta | None = None
) -> DataFrame:
    """Count distinct ``good`` and ``rejected`` samples per server and minute, with the first and last arrival times."""
    projected = samples.select(
        "sample_id", "server_id", "received_ts", is_good().alias("is_good")
    )
    minute_stats = (
        _deduplicate_with_watermark(projected, ["sample_id"], "received_ts", lateness)
        .groupBy("server_id", F.window("_event_time", _format_duration(MINUTE)))
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("rejected"),
            F.min("received_ts").alias("first_received"),
            F.max("received_ts").alias("last_received"),
        )
    )
    return _with_window_start(minute_stats, "minute_start")


def count_readings_per_window(
    live: DataFrame,
    duration: timedelta = HOUR,
    slide: timedelta = 10 * MINUTE,
    lateness: timedelta | None = None,
) -> DataFrame:
    """Count readings per display name in each sliding window."""
    counts = (
        _with_watermark(live, "timestamp", lateness)
        .groupBy(
            F.window(
                "_event_time", _format_duration(duration), _format_duration(slide)
            ),
            "display_name",
        )
        .agg(F.count("*").alias("record_count"))
    )
    return _with_window_start(counts, "window_start")


def _join_static_table(
    stream: DataFrame, lookup: DataFrame, join_keys: Sequence[str], row_id: str
) -> DataFrame:
    """Perform a stream-static join, materializing the lookup table once instead of for every micro-batch.

    Adaptive query execution does not apply to stateful streams, so estimate the table's size here and broadcast it if
    it is within the session's threshold. Otherwise, apply a Bloom filter to shuffle only rows that may match, and salt
    the join keys so that a hot key cannot overload a single task.
    """
    lookup = stage(lookup)
    size_bytes = (
        lookup.agg(
            F.sum(
                F.octet_length(F.concat_ws("", *lookup.columns))
                + 8 * len(lookup.columns)
            )
        ).first()[0]
        or 0
    )
    if size_bytes <= broadcast_limit(lookup.sparkSession):
        return stream.join(F.broadcast(lookup), list(join_keys))
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    candidates = apply_bloom_filter(
        _deduplicate_before_shuffle(stream, [row_id]), lookup, join_keys
    )
    salted_stream = candidates.withColumn(
        "_salt", F.pmod(F.hash(row_id), F.lit(_SALT_BUCKETS))
    )
    # Without the hint, Spark would size the salted table from its compressed files and broadcast every replicated row.
    return salted_stream.join(salted_lookup.hint("merge"), [*join_keys, "_salt"]).drop(
        "_salt"
    )


def _deduplicate_with_watermark(
    df: DataFrame, keys: Sequence[str], time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Keep the first row per ``keys`` and ``time_col``. The timestamp is shuffled only once, as ``_event_time``."""
    locally_deduplicated = _deduplicate_before_shuffle(df, [*keys, time_col])
    watermarked = _with_watermark(locally_deduplicated, time_col, lateness)
    deduplicated = watermarked.drop(time_col).dropDuplicates([*keys, "_event_time"])
    return deduplicated.withColumn(
        time_col, from_micros(F.unix_micros("_event_time"))
    ).select(*watermarked.columns)


def _deduplicate_before_shuffle(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch that a task reads.

    Spark does no map-side deduplication on streams, so a producer stuck resending one row would overload a task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(batch.num_rows)]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def _with_watermark(
    df: DataFrame, time_col: str, lateness: timedelta | None
) -> DataFrame:
    """Add ``_event_time`` and set a watermark on it if ``lateness`` is given.

    Watermarks require an instant, so the wall-clock time is interpreted as UTC regardless of the session time zone.
    """
    events = df.withColumn("_event_time", F.timestamp_micros(to_micros(time_col)))
    return (
        events
        if lateness is None
        else events.withWatermark("_event_time", _format_duration(lateness))
    )


def _with_window_start(df: DataFrame, output_col: str) -> DataFrame:
    return df.withColumn(output_col, from_micros(F.unix_micros("window.start"))).drop(
        "window"
    )


def _format_duration(duration: timedelta) -> str:
    return f"{duration_micros(duration)} microseconds"
