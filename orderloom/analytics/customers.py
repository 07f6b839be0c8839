"""Customer analytics by ``customer_unique_id``: RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_number, month_label, month_number
from orderloom.functions.money import zero_if_null, round_money, total
from orderloom.operators.ordered import build_ordered_groups
from orderloom.plans.tables import Tables, open_tables
from orderloom.sources.scratch import materialize

MAX_RFM_SCORE = 5


def get_identified_customer_orders(tables: Tables) -> DataFrame:
    """Return orders that have a purchase date and a ``customer_unique_id``, with their revenue."""
    orders = tables.order_fact("customer_id", "purchase_date", "order_revenue")
    return tables.with_customer(orders, "customer_unique_id").dropna(
        subset=["purchase_date", "customer_unique_id"]
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute ``recency_days`` (relative to the latest order overall), ``orders`` and ``revenue`` per customer."""
    customers = materialize(
        orders.groupBy("customer_unique_id").agg(
            F.max(day_number("purchase_date")).alias("last_day"),
            F.count("*").alias("orders"),
            round_money(zero_if_null(total("order_revenue"))).alias("revenue"),
        )
    )
    latest_day = customers.agg(F.max("last_day")).first()[0] or 0
    recency = latest_day - F.col("last_day")
    return customers.select(
        "customer_unique_id", recency.alias("recency_days"), "orders", "revenue"
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add a quintile score from 1 to 5 per RFM measure, based on the share of customers with a strictly worse value.

    Scores are monotonic in their measure, so only the distinct values are ranked to find each score's lower
    bound. Customers are then scored against those few thresholds without a sort or a join.
    """
    measures = {
        "recency_score": F.negative("recency_days"),
        "frequency_score": F.col("orders"),
        "revenue_score": F.col("revenue"),
    }
    customer_count = F.col("holders")
    value_counts = (
        customers.select(
            *(value.cast("double").alias(name) for name, value in measures.items())
        )
        .unpivot([], None, "measure", "value")
        .groupBy("measure", "value")
        .agg(F.count("*").alias("holders"))
    )
    cumulative_counts = (
        build_ordered_groups(value_counts, ["measure"], ["value"])
        .with_running_sum("through", customer_count)
        .with_total("everyone", customer_count)
        .to_frame()
    )
    score = 1 + F.call_function(
        "div", MAX_RFM_SCORE * (F.col("through") - customer_count), F.col("everyone")
    )
    # Safe to collect: at most one row per measure and score.
    bounds = (
        cumulative_counts.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def score_measure(name: str) -> Column:
        candidates = (
            F.when(measures[name] >= bound.value, bound.score)
            for bound in bounds
            if bound.measure == name
        )
        return F.array_max(F.array(F.lit(1), *candidates))

    return customers.withColumns({name: score_measure(name) for name in measures})


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each unique customer by recency, frequency and monetary value, across all their customer ids."""
    return with_rfm_scores(
        compute_rfm_metrics(
            get_identified_customer_orders(open_tables(spark, data_dir))
        )
    )


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute active buyers, retention and revenue by cohort month and months since first purchase."""
    # One row per customer and month, so partition size in both windows is bounded by the number of months.
    activity = (
        orders.groupBy(
            "customer_unique_id", month_number("purchase_date").alias("month")
        )
        .agg(total("order_revenue").alias("revenue"))
        .withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_unique_id"))
        )
    )
    cohort_activity = activity.groupBy(
        "cohort", (F.col("month") - F.col("cohort")).alias("months_since")
    ).agg(
        F.count("*").alias("active_buyers"),
        zero_if_null(total("revenue")).alias("revenue"),
    )
    cohort_size = F.first("active_buyers").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return cohort_activity.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_buyers",
        (F.col("active_buyers") / cohort_size).alias("retention"),
        "revenue",
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention over time for each monthly cohort of first-time buyers."""
    return compute_cohort_retention(
        get_identified_customer_orders(open_tables(spark, data_dir))
    )
