"""Logistic regression model for the risk that a sensor raises an alarm soon.

All features are dimensionless and bounded, so a single model covers all sensors, including unseen ones. Features use
only the current measurement and earlier data.
"""

import math
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import MINUTE, timestamp_ntz_lit
from gaugehouse.operators.alarms import to_reading_keys
from gaugehouse.operators.keyed import all_not_null
from gaugehouse.operators.series import NODE_KEYS, extract_measurements
from gaugehouse.operators.spans import with_nearby_events, with_trailing_statistics
from gaugehouse.schemas import DOUBLE, Field, TableSpec
from gaugehouse.sources.scratch import checkpoint
from gaugehouse.sources.store import Store

FEATURES = (
    "above_middle",
    "below_middle",
    "has_no_range",
    "rise",
    "fall",
    "lead_over_mean",
    "alarmed_lately",
)
WEIGHTS = TableSpec(
    "models/alarm_risk", tuple(Field(name, DOUBLE) for name in ("intercept", *FEATURES))
)


@dataclass(frozen=True)
class AlarmRiskModel:
    """Alarm risk model persisted in a store. ``horizon`` is both the prediction horizon and the lookback window."""

    store: Store
    horizon: timedelta = 15 * MINUTE

    def train(self, readings: DataFrame, alarms: DataFrame, before: datetime) -> None:
        """Train on the readings and alarms earlier than ``before``, and save the weights."""
        # Exclude measurements within one horizon of the cutoff, since their labels are not known yet.
        eligible = readings.filter(
            F.col("timestamp") < timestamp_ntz_lit(before - self.horizon)
        )
        examples = self._examples(
            eligible, alarms.filter(F.col("event_time") < timestamp_ntz_lit(before))
        )
        examples = checkpoint(examples.select(F.col("label").cast("double"), *FEATURES))
        weights = _fit(examples)
        weights_df = (
            self.store.spark.range(1, numPartitions=1)
            .select(*map(F.lit, weights))
            .toDF(*WEIGHTS.columns)
        )
        self.store.table(WEIGHTS).replace(weights_df)

    def score(
        self, readings: DataFrame, alarms: DataFrame, since: datetime
    ) -> DataFrame:
        """Predict ``risk`` for each measurement at or after ``since``. ``label`` is whether an alarm followed."""
        weights = self.store.table(WEIGHTS).read().first()
        if weights is None:
            raise RuntimeError("This store has no alarm model yet. Train one first.")
        log_odds = sum(
            (F.col(name) * weights[name] for name in FEATURES), F.lit(weights.intercept)
        )
        examples = self._examples(
            readings.filter(
                F.col("timestamp") > timestamp_ntz_lit(since - self.horizon)
            ),
            alarms,
        )
        return examples.filter(F.col("timestamp") >= timestamp_ntz_lit(since)).select(
            "id",
            "node_id",
            "timestamp",
            "label",
            (1 / (1 + F.exp(-log_odds))).alias("risk"),
        )

    def _examples(self, readings: DataFrame, alarms: DataFrame) -> DataFrame:
        active_alarms = to_reading_keys(alarms.filter("active_state")).filter(
            all_not_null("node_id", "timestamp")
        )
        with_stats = with_trailing_statistics(
            extract_measurements(readings), NODE_KEYS, self.horizon
        )
        with_events = with_nearby_events(
            with_stats, active_alarms, NODE_KEYS, self.horizon
        )

        value = F.col("number")
        range_width = F.when(F.col("high") > F.col("low"), F.col("high") - F.col("low"))
        # Sensors usually read near the midpoint of their range, so twice the mean approximates an unknown range.
        scale = F.coalesce(range_width, 2 * F.abs("mean"))
        midpoint_offset = value - (F.col("low") + F.col("high")) / 2
        return with_events.withColumns(
            {
                "label": F.col("event_after"),
                "above_middle": _clamped_ratio(midpoint_offset, range_width),
                "below_middle": _clamped_ratio(-midpoint_offset, range_width),
                "has_no_range": range_width.isNull().cast("double"),
                "rise": _clamped_ratio(value - F.col("lowest"), scale),
                "fall": _clamped_ratio(F.col("highest") - value, scale),
                "lead_over_mean": _clamped_ratio(value - F.col("mean"), scale),
                "alarmed_lately": F.col("event_before").cast("double"),
            }
        )


def _clamped_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` clamped to [0, 1], or 0 if the ratio is null or undefined."""
    return F.least(
        F.greatest(F.try_divide(numerator, denominator), F.lit(0.0)), F.lit(1.0)
    )


def _fit(examples: DataFrame) -> list[float]:
    """Fit and return the intercept and feature weights. Fall back to the base rate if either class is missing."""
    n_positive, n_negative = examples.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_positive and n_negative):
        return [math.log((n_positive + 1) / (n_negative + 1))] + [0.0] * len(FEATURES)
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=50).fit(vectors)
    return [model.intercept, *model.coefficients.toArray().tolist()]
