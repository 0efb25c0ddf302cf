"""One-step-ahead forecasting of sensor values.

Sensor values are mean-reverting, so a prediction interpolates between a baseline level and the previous measurement::

    predicted = level + persistence * (previous - level)

The level is the sensor's median. The persistence is fitted across all sensors, separately for each bucket of the time
gap since the previous measurement. Errors are summed as integers, so the model is independent of row order and
retraining is deterministic.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import (
    SECOND,
    elapsed_micros,
    timestamp_ntz_lit,
    duration_micros,
)
from gaugehouse.operators.keyed import all_not_null
from gaugehouse.operators.medians import compute_exact_medians
from gaugehouse.operators.series import NODE_KEYS
from gaugehouse.operators.slices import with_previous
from gaugehouse.schemas import BIGINT, DOUBLE, TEXT, Field, TableSpec
from gaugehouse.sources.store import Store

LEVELS = TableSpec(
    "models/forecast_levels", (Field("node_id", TEXT), Field("level", DOUBLE))
)
PERSISTENCE = TableSpec(
    "models/forecast_persistence",
    (Field("pause_class", BIGINT), Field("persistence", DOUBLE)),
)

_PERSISTENCE_STEPS = 20
# Gap buckets with fewer training examples than this fall back to the default persistence.
_MIN_EXAMPLES = 20
_DEFAULT_PERSISTENCE = 0.8


@dataclass(frozen=True)
class Forecaster:
    """A forecast model persisted in a store. Its methods take the output of `extract_measurements`."""

    store: Store

    def train(
        self, measurements: DataFrame, before: datetime, min_readings: int = 20
    ) -> None:
        """Fit and save the model on measurements earlier than ``before``, for sensors with at least ``min_readings``."""
        history = measurements.filter(F.col("timestamp") < timestamp_ntz_lit(before))
        levels = compute_exact_medians(history, NODE_KEYS, "number").filter(
            F.col("size") >= min_readings
        )
        self.store.table(LEVELS).replace(levels.withColumnRenamed("median", "level"))

        actual = F.col("number") - F.col("level")
        previous = F.col("previous.number") - F.col("level")
        # Normalize the error by the size of the deviations so that neither a sensor's scale nor an outlier dominates.
        error = F.try_divide(
            F.abs(actual - F.col("persistence") * previous),
            F.abs(actual) + F.abs(previous),
        )
        candidates = F.lit(
            [step / _PERSISTENCE_STEPS for step in range(_PERSISTENCE_STEPS + 1)]
        )
        best_persistence = (
            self._with_inputs(history)
            .withColumn("persistence", F.explode(candidates))
            .groupBy("pause_class", "persistence")
            .agg(
                F.sum((error * 10_000).cast("bigint")).alias("error"),
                F.count(error).alias("examples"),
            )
            .filter(F.col("examples") >= _MIN_EXAMPLES)
            .groupBy("pause_class")
            .agg(
                F.min_by("persistence", F.struct("error", "persistence")).alias(
                    "persistence"
                )
            )
        )
        self.store.table(PERSISTENCE).replace(best_persistence)

    def predict(self, measurements: DataFrame, since: datetime) -> DataFrame:
        """Return ``predicted`` and ``actual`` values for the measurements of trained sensors at or after ``since``."""
        persistence = F.coalesce("persistence", F.lit(_DEFAULT_PERSISTENCE))
        predicted = (1 - persistence) * F.col("level") + persistence * F.col(
            "previous.number"
        )
        return (
            self._with_inputs(measurements)
            .filter(F.col("timestamp") >= timestamp_ntz_lit(since))
            # Safe to broadcast: the timestamp range allows at most 20 gap buckets.
            .join(
                F.broadcast(self.store.table(PERSISTENCE).read()), "pause_class", "left"
            )
            .select(
                "id",
                "node_id",
                "timestamp",
                F.col("number").alias("actual"),
                predicted.alias("predicted"),
            )
        )

    def _with_inputs(self, measurements: DataFrame) -> DataFrame:
        series = with_previous(
            measurements.select("id", "node_id", "timestamp", "number"),
            NODE_KEYS,
            "timestamp",
            "number",
        )
        features = series.filter(all_not_null("previous")).join(
            self.store.table(LEVELS).read(), "node_id"
        )
        return features.withColumn("pause_class", _gap_bucket())


def _gap_bucket() -> Column:
    """Bucket the seconds since the previous measurement on a base-4 log scale."""
    seconds = elapsed_micros("previous.timestamp", "timestamp") / duration_micros(
        SECOND
    )
    return F.floor(F.log(4.0, seconds + 1))
