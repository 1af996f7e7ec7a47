"""Default Spark session configuration for the jobs. None of these settings affects results."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "sitelens") -> SparkSession.Builder:
    """A builder with ``SETTINGS``. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
