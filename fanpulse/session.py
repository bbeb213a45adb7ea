"""SparkSession builder and the default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Use 1/16 of Spark's default limit, because each task holds several off-heap copies of its batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

SETTINGS = {
    ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs share most of their stages; a larger codegen cache avoids recompiling them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. The master, resources and ``spark.checkpoint.dir`` come from the cluster."""
    return (
        SparkSession.builder.appName("fanpulse")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
