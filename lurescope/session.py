"""Build a SparkSession with the recommended settings. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A single scoring run exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every sort and aggregate zeroes a full memory page, by default up to 64 MB. A task can still address 32 GB.
    "spark.buffer.pageSize": "4m",
    # The jobs add no session artifacts, so tasks do not need a separate class loader per session and stream.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "lurescope", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
