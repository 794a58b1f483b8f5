"""Build a Spark session tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    # Above 2,000 partitions Spark averages block sizes, which hides skew from adaptive execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Long-running streams checkpoint in every micro-batch; let Spark clean up unused checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SQL_DEFAULTS = {
    # Readings compress to about five bytes per row, so split even small files across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.files.maxPartitionBytes": "32m",
    # Tables are partitioned by month; one task per partition would cost more than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster config override the SQL defaults."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("skyledger").config(map=startup_conf).getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
