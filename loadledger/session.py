"""Spark session setup, tuned for this library's jobs.

Results are the same in any session; these settings only improve performance or reduce noise.
"""

from pyspark.sql import SparkSession

SETTINGS = {
    # Optimise skewed joins even when that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job has more stages than fit in the default codegen cache, and those stages repeat.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A per-session class loader forces remote class lookups in every task that compiles code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "loadledger",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()
