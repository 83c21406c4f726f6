"""Default Spark configuration for the CLI. These settings do not affect job results."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    # Joins on shipments and containers rely on AQE to split skewed partitions, even if that adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch reruns the same plans, which generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "quayfacts") -> SparkSession.Builder:
    """Return a builder with ``SPARK_CONFIG`` applied. Master and memory settings are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
