"""Point-in-time seller and buyer features for order models, as of each purchase timestamp.

Only events strictly before the purchase are included, which prevents data leakage and training/serving skew. Each
fact becomes an event that increments a seller's totals when it becomes available, or decrements them when it
expires or is superseded. Features are computed from the cumulative sums of prior events.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import zero_if_null
from orderloom.operators.frames import union_by_name
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.operators.star import Dimension, star_join
from orderloom.operators.timeline import with_point_in_time_sums
from orderloom.plans.silver import cast_to_silver_schema
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

FEATURE_TABLE = "point_in_time_features"
RECENT_DAYS = 90

_PERSON_KEY = "customer_unique_id"


def build_purchase_features(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return one row per dated silver order and seller, with seller and buyer history prior to the purchase.

    ``reviews`` must be the raw reviews: an order's score comes from its latest review answered before that time.
    """
    dated_orders = orders.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        F.col("order_delivered_customer_date").alias("delivered_at"),
        "on_time_flag",
    ).dropna(subset=["order_id", "purchased_at"])
    purchases = materialize(
        star_join(
            dated_orders,
            [Dimension(customers.select("customer_id", _PERSON_KEY), "customer_id")],
        )
    )
    order_sellers = items.select("order_id", "seller_id").dropna().distinct()
    sales = materialize(order_sellers.join(_with_buyer_orders(purchases), "order_id"))

    spine = sales.select(
        "order_id", "seller_id", F.col("purchased_at").alias("at"), "buyer_orders"
    )
    return with_point_in_time_sums(
        spine, _build_seller_events(sales, reviews), "seller_id", "at"
    ).select(
        "order_id",
        "seller_id",
        F.col("at").alias("purchased_at"),
        F.col("orders").alias("seller_orders"),
        F.col("deliveries").alias("seller_deliveries_90d"),
        F.try_divide(100 * F.col("on_time"), "deliveries").alias(
            "seller_on_time_pct_90d"
        ),
        F.try_divide("points", "scores").alias("seller_avg_review"),
        "buyer_orders",
    )


def point_in_time_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the feature table with seller and buyer features as of each purchase."""
    tables = open_tables(spark, data_dir)
    inputs = (
        tables["silver_orders"],
        tables.raw("order_items"),
        tables.raw("reviews"),
        tables["silver_customers"],
    )
    return get_or_create_warehouse(spark, warehouse).publish(
        FEATURE_TABLE, build_purchase_features(*inputs)
    )


def compute_score_changes(reviews: DataFrame) -> DataFrame:
    """Return each change to an order's review score, as deltas of its value (``points``) and count (``scores``)."""
    answered = cast_to_silver_schema(reviews, "reviews").dropna(
        subset=["order_id", "review_answer_timestamp"]
    )
    latest_review = F.max(F.struct("review_creation_date", "review_score")).alias(
        "review"
    )
    review_events = answered.groupBy(
        "order_id", F.col("review_answer_timestamp").alias("answered_at")
    ).agg(latest_review)
    history = build_ordered_groups(
        review_events, ["order_id"], ["answered_at"]
    ).with_running_max("now", F.col("review"))
    current_score = F.col("now.review_score").cast("long")
    previous_score = F.col("before.review_score").cast("long")
    return (
        history.with_previous("before", F.col("now"))
        .to_frame()
        .filter(~current_score.eqNullSafe(previous_score))
        .select(
            "order_id",
            "answered_at",
            (zero_if_null(current_score) - zero_if_null(previous_score)).alias(
                "points"
            ),
            (
                current_score.isNotNull().cast("int")
                - previous_score.isNotNull().cast("int")
            ).alias("scores"),
        )
    )


def _with_buyer_orders(purchases: DataFrame) -> DataFrame:
    identified = purchases.dropna(subset=_PERSON_KEY)
    purchase_events = identified.select(
        _PERSON_KEY, "purchased_at", F.lit(1).alias("buyer_orders")
    )
    with_counts = with_point_in_time_sums(
        identified, purchase_events, _PERSON_KEY, "purchased_at"
    )
    return union_by_name([with_counts, purchases.filter(F.isnull(_PERSON_KEY))]).drop(
        "customer_id", _PERSON_KEY
    )


def _build_seller_events(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    def to_events(df: DataFrame, event_time: Column, **deltas: Column) -> DataFrame:
        # Timestamps can be out of order. Clamp to the purchase time, since nothing about an order is known earlier.
        delta_cols = (delta.alias(name) for name, delta in deltas.items())
        return df.select(
            "seller_id", F.greatest("purchased_at", event_time).alias("at"), *delta_cols
        )

    delivered = sales.dropna(subset="delivered_at")
    delivered_at = F.col("delivered_at")
    on_time = F.col("on_time_flag")
    score_changes = lookup(
        sales,
        compute_score_changes(reviews),
        "order_id",
        "answered_at",
        "points",
        "scores",
        how="inner",
    )
    return union_by_name(
        [
            to_events(sales, F.col("purchased_at"), orders=F.lit(1)),
            to_events(delivered, delivered_at, deliveries=F.lit(1), on_time=on_time),
            to_events(
                delivered,
                delivered_at + F.expr(f"INTERVAL {RECENT_DAYS} DAYS"),
                deliveries=F.lit(-1),
                on_time=-on_time,
            ),
            to_events(
                score_changes,
                F.col("answered_at"),
                points=F.col("points"),
                scores=F.col("scores"),
            ),
        ]
    )
