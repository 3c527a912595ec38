"""SparkSession creation and configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings affect results, so they are also applied to externally created sessions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

TUNING_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use hash aggregation for daily and monthly sketches; by default Spark sorts at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The decoders generate large methods, and the JVM won't JIT-compile any over 8,000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("bridgelens").config(
        map={**TUNING_CONF, **(conf or {})}
    )
    return apply_required_conf(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_required_conf(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results, most importantly the UTC time zone."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
