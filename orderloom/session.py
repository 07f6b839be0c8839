"""Spark session creation and configuration. Library functions work with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Parquet skips pages by value for IN lists up to this length, but only by min/max range for longer ones. With Spark's
# default of 10, thousands of keys need so many lists that the generated filter code fails to compile.
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
IN_FILTER_PUSHDOWN_DEFAULTS = {IN_FILTER_THRESHOLD_SETTING: "128"}

SESSION_SETTINGS = {
    **IN_FILTER_PUSHDOWN_DEFAULTS,
    # Lookup joins rely on adaptive query execution to split skewed keys, so enable it regardless of cluster defaults.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh compiles several hundred plan fragments, many of which are shared across tables.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Skew detection is based on shuffle bytes, and rows with a hot key compress so well that Spark's default thresholds
# trigger too late. These values apply unless the cluster sets its own.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SKEW_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def compression_options(spark: SparkSession, table_format: str) -> dict[str, str]:
    """Return writer options that use Zstandard for Parquet, matching ORC's default, unless the session sets a codec.

    Spark's default Parquet codec (Snappy) only compresses repeated sequences, so random IDs take about twice the space.
    """
    use_zstd = (
        table_format == "parquet"
        and spark.conf.get("spark.sql.parquet.compression.codec", None) is None
    )
    return {"compression": "zstd"} if use_zstd else {}


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
