"""Spark session setup for command-line runs. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution chooses broadcast joins from runtime sizes and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows are much larger in memory than in Parquet, which matters for broadcast size estimates.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Above 2000 shuffle partitions Spark would average the block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Iterative jobs run the same few plans repeatedly, and should compile them only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("pairgauge")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
