"""K-means clustering of schedules by punctuality and session outcome."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayfacts.scratch import materialize

_COUNT_PREFIXES = ("in_scope", "successful", "no_data", "failed")
SHARE_COLUMNS = tuple(f"{name}_share" for name in _COUNT_PREFIXES)

MAX_ITERATIONS = 40
TOLERANCE = 1e-3

# Each cluster is labelled with the first rule that its centroid matches.
PATTERNS = {
    "failing": "failed_share >= 0.4",
    "dataless": "no_data_share >= 0.4",
    "off_schedule": "in_scope_share < 0.6",
    "healthy": "successful_share >= 0.7",
    "mixed": "true",
}


def cluster_outcomes(schedule_facts: DataFrame, k: int, seed: int) -> DataFrame:
    """Return the session shares and ``cluster_id`` for each schedule fact row that has sessions.

    Ratios of small counts produce many duplicates, so k-means is fitted on weighted distinct points.
    """
    points = materialize(
        schedule_facts.where("total_session_count > 0").selectExpr(
            "schedule_kind",
            "schedule_id",
            "transaction_id",
            *(
                f"{prefix}_session_count / total_session_count AS {prefix}_share"
                for prefix in _COUNT_PREFIXES
            ),
        )
    )
    weighted_points = materialize(points.groupBy(*SHARE_COLUMNS).count())
    if k == 1 or weighted_points.count() < 2:
        return points.withColumn("cluster_id", F.lit(0))
    features = array_to_vector(F.array(*SHARE_COLUMNS))
    kmeans = KMeans(
        k=k,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        weightCol="count",
        predictionCol="cluster_id",
    )
    model = kmeans.fit(weighted_points.withColumn("features", features))
    return model.transform(points.withColumn("features", features)).drop("features")


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size, centroid and pattern label."""
    pattern = F.coalesce(
        *(F.when(F.expr(rule), name) for name, rule in PATTERNS.items())
    )
    return (
        clustered.groupBy("cluster_id")
        .agg(
            F.count("*").alias("row_count"),
            *(F.avg(name).alias(name) for name in SHARE_COLUMNS),
        )
        .withColumn("pattern", pattern)
    )
