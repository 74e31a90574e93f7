"""Spark session setup for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column operation makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run compiles several hundred generated classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session, leaving master, memory and shuffle partitions to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session tuned to use all its cores on small files."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
            **(settings or {}),
        }
    )
