"""Detect orders with inconsistent timestamps or status, which distort delivery metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.tables import open_tables


def timeline_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition on silver orders. Null timestamps never violate ordering rules."""
    purchased_at = F.col("order_purchase_timestamp")
    approved_at = F.col("order_approved_at")
    shipped_at = F.col("order_delivered_carrier_date")
    delivered_at = F.col("order_delivered_customer_date")
    has_delivered_status = F.col("order_status").eqNullSafe("delivered")
    return {
        "no_purchase_time": purchased_at.isNull(),
        "approved_before_purchase": approved_at < purchased_at,
        "shipped_before_approval": shipped_at < approved_at,
        "delivered_before_shipped": delivered_at < shipped_at,
        "delivered_before_purchase": delivered_at < purchased_at,
        "delivered_without_time": has_delivered_status & delivered_at.isNull(),
        "time_without_delivered": ~has_delivered_status & delivered_at.isNotNull(),
        "delivered_without_estimate": delivered_at.isNotNull()
        & F.isnull("order_estimated_delivery_date"),
    }


def find_rule_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule."""
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in timeline_rules().items())
    )
    rule_results = orders.select(
        "order_id", F.explode(violations).alias("rule"), "order_status", "purchase_date"
    )
    return rule_results.dropna(subset="rule")


def order_timeline_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders whose timestamps are missing, out of sequence or inconsistent with their status."""
    return find_rule_violations(open_tables(spark, data_dir)["silver_orders"])
