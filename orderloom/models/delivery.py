"""Predict an order's delivery time and late-delivery risk at the time of purchase.

Both models use the distance to the farthest seller, the customer's state, the promised delivery time, the purchase
date and the sellers' handling times before the cutoff. To prevent data leakage, features exclude a scored order's
post-purchase events and all carrier handovers on or after the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.analytics.geography import LocationLookup
from orderloom.functions.dates import day_number, seconds_between
from orderloom.models import DEFAULT_CUTOFF, linear
from orderloom.plans.tables import Tables, open_tables
from orderloom.sources.scratch import materialize

_SECONDS_PER_DAY = 86_400
# Orders placed on or after this weekday (Monday = 0) are delayed by the weekend.
_FRIDAY = 4


def build_purchase_facts(tables: Tables, cutoff: date) -> DataFrame:
    """Materialize one row per order that has a purchase date, with its purchase-time features and delivery outcome."""
    handling_days = (
        seconds_between("order_approved_at", "order_delivered_carrier_date")
        / _SECONDS_PER_DAY
    )
    is_before_cutoff = (F.col("purchase_date") < cutoff) & (
        F.col("order_delivered_carrier_date").cast("date") < cutoff
    )
    log_handling_days = F.when(
        is_before_cutoff & (handling_days >= 0), F.log1p(handling_days)
    )
    orders = materialize(
        tables["silver_orders"]
        .dropna(subset=["order_id", "purchase_date"])
        .select(
            "order_id",
            "customer_id",
            "purchase_date",
            "delivery_days",
            (1 - F.col("on_time_flag")).alias("is_late"),
            (
                day_number("order_estimated_delivery_date")
                - day_number("purchase_date")
            ).alias("promised_days"),
            log_handling_days.alias("handling"),
        )
    )
    order_sellers = (
        tables["silver_order_items"].select("order_id", "seller_id").dropna().distinct()
    )
    shipments = LocationLookup(tables).with_distance(order_sellers, orders, "handling")
    shipments = materialize(shipments.select("order_id", "seller_id", "km", "handling"))
    encoded_shipments = linear.with_category_mean(
        shipments, "seller_id", F.col("handling"), "seller_pace"
    )
    seller_features = encoded_shipments.groupBy("order_id").agg(
        F.max("km").alias("km"), F.avg("seller_pace").alias("seller_pace")
    )
    return materialize(
        tables.with_customer(
            orders.join(seller_features, "order_id", "left"), "customer_state"
        )
    )


def late_delivery_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for each order placed on or after the cutoff."""
    facts = build_purchase_facts(open_tables(spark, data_dir), cutoff)
    facts, probability = _fit_model(facts, cutoff, F.col("is_late"), "binomial")
    return facts.filter(F.col("purchase_date") >= cutoff).select(
        "order_id",
        "purchase_date",
        "is_late",
        F.coalesce(probability, F.lit(0.5)).alias("late_probability"),
    )


def delivery_days_estimate(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict delivery days for each order placed on or after the cutoff.

    Falls back to the promised days if there is no training data. Delivery times are long-tailed, so the model is fit
    on a log scale to estimate the typical value rather than the mean.
    """
    facts = build_purchase_facts(open_tables(spark, data_dir), cutoff)
    facts, log_days = _fit_model(facts, cutoff, _log_days("delivery_days"), "gaussian")
    predicted_days = F.greatest(
        F.coalesce(F.expm1(log_days), F.col("promised_days")), F.lit(0.0)
    )
    return facts.filter(F.col("purchase_date") >= cutoff).select(
        "order_id",
        "purchase_date",
        "delivery_days",
        predicted_days.alias("predicted_days"),
    )


def _fit_model(
    facts: DataFrame, cutoff: date, label: Column, family: str
) -> tuple[DataFrame, Column]:
    """Fit on pre-cutoff orders and return the facts with target-encoded customer state, and a prediction expression."""
    is_training = F.col("purchase_date") < cutoff
    facts = materialize(
        linear.with_category_mean(
            facts, "customer_state", F.when(is_training, label), "state_outcome"
        )
    )
    features = [
        F.col("km") / 1000,
        F.sqrt(F.col("km") / 1000),
        F.col("seller_pace"),
        _log_days("promised_days"),
        F.isnull("promised_days").cast("int"),
        (F.weekday("purchase_date") >= _FRIDAY).cast("int"),
        *((F.month("purchase_date") == month).cast("int") for month in range(1, 13)),
        F.col("state_outcome"),
    ]
    return facts, linear.fit(facts.filter(is_training), features, label, family)


def _log_days(days_col: str) -> Column:
    """Return ln(1 + days), clamping negative durations to 0."""
    return F.log1p(F.when(F.col(days_col) < 0, 0).otherwise(F.col(days_col)))
