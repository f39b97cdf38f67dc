"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs generate more classes than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfscope")
    return builder.config(
        map={**_DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
