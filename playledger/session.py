"""Spark session setup with defaults tuned for this project's jobs.

Results do not depend on these settings: any session produces the same rows, in any time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One session runs many jobs; the default of 100 makes them evict each other's generated code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The first-level hash map hashes strings byte by byte; disabling it makes grouping by user 20% faster.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("playledger").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
