"""K-means clustering of sensors with similar sample delivery problems."""

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.functions.clock import MINUTE
from gaugehouse.functions.status import is_good
from gaugehouse.operators.keyed import SERVER_NODE_KEYS
from gaugehouse.operators.samples import deduplicate_samples
from gaugehouse.sources.scratch import checkpoint

SHARE_FEATURES = ["good_share", "empty_share", "late_share"]

_K_MEANS_RESTARTS = 20


def delivery_profiles(
    samples: DataFrame, min_samples: int = 20, late_threshold: timedelta = MINUTE
) -> DataFrame:
    """Compute the fractions of Good, empty and late samples for each sensor with at least ``min_samples`` samples."""
    is_late = F.col("received_ts") - F.col("source_ts") > F.lit(late_threshold)
    flags = dict(zip(SHARE_FEATURES, (is_good(), F.col("type_id").isNull(), is_late)))
    return (
        deduplicate_samples(
            samples,
            *SERVER_NODE_KEYS,
            *(flag.alias(name) for name, flag in flags.items()),
        )
        .groupBy(*SERVER_NODE_KEYS)
        .agg(
            F.count("*").alias("samples"),
            *((F.count_if(name) / F.count("*")).alias(name) for name in SHARE_FEATURES),
        )
        .filter(F.col("samples") >= min_samples)
        .drop("samples")
    )


def cluster_sensors(samples: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Assign each delivery profile a k-means ``cluster``. No cluster is empty, given enough distinct profiles."""
    profiles = checkpoint(delivery_profiles(samples))
    assembler = VectorAssembler(inputCols=SHARE_FEATURES, outputCol="features")
    # Healthy sensors all have the same profile, so fit on distinct profiles weighted by their counts.
    points = checkpoint(assembler.transform(profiles.groupBy(*SHARE_FEATURES).count()))
    n_clusters = min(n_clusters, points.count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))

    kmeans = KMeans(
        k=n_clusters,
        initSteps=n_clusters,
        tol=1e-12,
        maxIter=300,
        weightCol="count",
        predictionCol="cluster",
    )
    for seed in range(_K_MEANS_RESTARTS):
        model = kmeans.setSeed(seed).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(assembler.transform(profiles)).drop("features")
    raise RuntimeError(
        f"Each of {_K_MEANS_RESTARTS} starts left one of the {n_clusters} clusters empty."
    )
