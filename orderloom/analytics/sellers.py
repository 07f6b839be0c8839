"""Seller revenue concentration and service-level metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import to_cents, total
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.plans.tables import open_tables

# A seller gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked sellers.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"


def rank_sellers_by_revenue(items: DataFrame) -> DataFrame:
    """Rank sellers with positive revenue and add their revenue share, cumulative share and ABC class."""
    cents = F.col("cents")
    cumulative_cents = F.col("through")
    total_cents = F.col("all_cents")
    revenues = (
        items.dropna(subset="seller_id")
        .groupBy("seller_id")
        .agg(to_cents(total("price")).alias("cents"))
    )
    ranked = (
        build_ordered_groups(
            revenues.filter(cents > 0), [], [F.negative(cents), "seller_id"]
        )
        .with_running_sum("rank", F.lit(1))
        .with_running_sum("through", cents)
        .with_total("all_cents", cents)
        .to_frame()
    )
    prior_total = (cumulative_cents - cents).cast("decimal(19, 0)")
    grand_total = total_cents.cast("decimal(19, 0)")
    classes = (
        F.when(prior_total * 100 < grand_total * limit, name)
        for name, limit in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "seller_id",
        "rank",
        (cents / 100).alias("revenue"),
        (cents / total_cents).alias("revenue_share"),
        (cumulative_cents / total_cents).alias("cumulative_share"),
        F.coalesce(*classes, F.lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue and classify them by cumulative share."""
    return rank_sellers_by_revenue(open_tables(spark, data_dir)["silver_order_items"])


def compute_service_levels(
    items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute cancellation, late handover, on-time and review metrics over each seller's distinct matched orders."""
    shipments = (
        items.dropna(subset=["seller_id", "order_id"])
        .groupBy("seller_id", "order_id")
        .agg(F.min("shipping_limit_date").alias("deadline"))
    )
    outcome_cols = (
        "order_status",
        "order_delivered_carrier_date",
        "on_time_flag",
        "review_score",
    )
    is_late = F.col("order_delivered_carrier_date") > F.col("deadline")
    return (
        lookup(
            shipments,
            orders.join(reviews, "order_id", "left"),
            "order_id",
            *outcome_cols,
            how="inner"
        )
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
            (100 * F.avg(is_late.cast("int"))).alias("late_handover_pct"),
            (100 * F.avg("on_time_flag")).alias("on_time_pct"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("avg_review"),
        )
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report service-level metrics per seller to identify which sellers to promote and which need follow-up."""
    tables = open_tables(spark, data_dir)
    return compute_service_levels(
        tables["silver_order_items"], tables["silver_orders"], tables["silver_reviews"]
    )
