"""Detect anomalies in daily order volume. A drop often indicates a missed load, and a spike a promotion."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_number
from orderloom.operators.series import fill_gaps
from orderloom.plans.tables import open_tables

# The baseline is the median for the same weekday over the preceding weeks. Days with too little history are skipped.
BASELINE_WEEKS = 8
MIN_BASELINE_WEEKS = 4
# An anomaly must differ from the baseline by more than both this ratio and this many Poisson standard deviations.
ANOMALY_RATIO_THRESHOLD = 1.5
ANOMALY_DEVIATION_THRESHOLD = 3


def detect_volume_anomalies(orders: DataFrame) -> DataFrame:
    """Return anomalous days with their count (``orders``), baseline (``usual_orders``) and type (``finding``)."""
    order_count = F.col("orders")
    baseline = F.col("usual_orders")
    daily_counts = (
        orders.dropna(subset="purchase_date")
        .groupBy(day_number("purchase_date").alias("day"))
        .count()
    )
    # The window runs over aggregated data with one row per day.
    baseline_window = (
        Window.partitionBy(F.pmod("day", 7))
        .orderBy("day")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    with_baseline = (
        fill_gaps(daily_counts.withColumnRenamed("count", "orders"), [], "day")
        .fillna(0, subset="orders")
        .withColumn(
            "usual_orders", F.percentile(order_count, 0.5).over(baseline_window)
        )
        .withColumn("weeks", F.count("*").over(baseline_window))
    )
    exceeds_ratio = (order_count > baseline * ANOMALY_RATIO_THRESHOLD) | (
        order_count * ANOMALY_RATIO_THRESHOLD < baseline
    )
    exceeds_deviation = F.abs(
        order_count - baseline
    ) > ANOMALY_DEVIATION_THRESHOLD * F.sqrt(F.greatest(baseline, F.lit(1)))
    anomaly_type = (
        F.when(order_count == 0, "no_orders")
        .when(order_count < baseline, "drop")
        .otherwise("spike")
    )
    return with_baseline.filter(
        (F.col("weeks") >= MIN_BASELINE_WEEKS) & exceeds_ratio & exceeds_deviation
    ).select(
        F.date_from_unix_date("day").alias("day"),
        order_count,
        baseline,
        anomaly_type.alias("finding"),
    )


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days whose order count deviates significantly from the same weekday in the preceding weeks."""
    return detect_volume_anomalies(open_tables(spark, data_dir).purchases())
