"""Delivery times, on-time rates and their effect on review scores."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_number, seconds_between, year_month
from orderloom.functions.money import total
from orderloom.functions.orders import is_canceled_order, is_low_score
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.series import fill_gaps
from orderloom.plans.tables import open_tables
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

# Start and end timestamp columns for each fulfilment stage.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def build_delivery_mart(fact: DataFrame) -> DataFrame:
    """Count orders by month and customer state, with delivery time, on-time rate and reviews for delivered orders."""
    delivery_days = F.col("delivery_days")

    def if_delivered(name: str) -> Column:
        return F.when(delivery_days.isNotNull(), F.col(name))

    # The exact percentile keeps a count per distinct value, and whole days have low cardinality at any order volume.
    percentiles = F.percentile(delivery_days, [0.5, 0.9])
    return fact.groupBy(year_month("purchase_date"), "customer_state").agg(
        F.count("*").alias("orders"),
        F.count(delivery_days).alias("delivered"),
        F.avg(delivery_days).alias("avg_delivery_days"),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        (100 * F.avg(if_delivered("on_time_flag"))).alias("on_time_pct"),
        F.avg(if_delivered("review_score")).alias("avg_review"),
    )


def delivery_by_month_state(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the delivery mart, ``gold_delivery_by_month_state``."""
    columns = (
        "purchase_date",
        "customer_state",
        "delivery_days",
        "on_time_flag",
        "review_score",
    )
    mart = build_delivery_mart(open_tables(spark, data_dir).order_fact(*columns))
    return get_or_create_warehouse(spark, warehouse).publish(
        "gold_delivery_by_month_state", mart
    )


def compute_route_metrics(item_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Aggregate items, freight and delivery metrics by seller and customer state, counting an order once per route."""
    shipments = item_fact.groupBy("order_id", "seller_state").agg(
        F.count("*").alias("items"), total("freight_value").alias("freight")
    )
    # An order has at most one row per state here, so this join cannot skew.
    return (
        shipments.join(order_fact, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("items").alias("items"),
            total("freight").alias("freight"),
            F.count("*").alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            (100 * F.avg("on_time_flag")).alias("on_time_pct"),
        )
    )


def delivery_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare state-to-state shipping routes by volume, freight, delivery time and on-time rate."""
    tables = open_tables(spark, data_dir)
    return compute_route_metrics(
        tables.item_fact("order_id", "seller_state", "freight_value"),
        tables.order_fact(
            "order_id", "customer_state", "delivery_days", "on_time_flag"
        ),
    )


def aggregate_scores_by_delay(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate review scores by days between the estimated and actual delivery dates (negative when early)."""
    delay = day_number("order_delivered_customer_date") - day_number(
        "order_estimated_delivery_date"
    )
    return (
        orders.join(reviews, "order_id", "left")
        .groupBy(delay.alias("delay_days"))
        .agg(
            F.count("*").alias("orders"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("avg_review"),
            (100 * F.avg(is_low_score().cast("int"))).alias("low_score_pct"),
        )
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how review scores vary with delivery delay in days."""
    tables = open_tables(spark, data_dir)
    return aggregate_scores_by_delay(tables["silver_orders"], tables["silver_reviews"])


def compute_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 95th percentile duration in hours per purchase month and stage."""
    durations = (
        orders.dropna(subset="purchase_date")
        .select(
            year_month("purchase_date"),
            *(seconds_between(*cols).alias(stage) for stage, cols in STAGES.items())
        )
        .unpivot("year_month", list(STAGES), "stage", "seconds")
        .filter(F.col("seconds") >= 0)
        .withColumn("hours", F.col("seconds").cast("double") / 3600)
    )
    stats = exact_quantiles(
        durations,
        ["year_month", "stage"],
        "hours",
        {"median_hours": 0.5, "p95_hours": 0.95},
    )
    return stats.withColumnsRenamed({"value_count": "orders", "mean": "avg_hours"})


def fulfilment_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly delivery time into approval, seller handling and carrier transit."""
    return compute_stage_durations(open_tables(spark, data_dir)["silver_orders"])


def compute_daily_backlog(orders: DataFrame, last_day: Column) -> DataFrame:
    """Count open and overdue orders per customer state and day, through day number ``last_day``.

    To avoid exploding orders into one row per day, each emits +1 when it opens or becomes overdue and -1 when it
    is delivered. Running sums per state give the counts. Rows with no open orders are omitted.
    """
    purchase_day = day_number("purchase_date")
    due_day = day_number("order_estimated_delivery_date")
    delivery_day = day_number("order_delivered_customer_date")
    overdue_from = F.when(due_day.isNotNull(), F.greatest(purchase_day, due_day))

    def is_undelivered_on(day: Column) -> Column:
        return day.isNotNull() & (delivery_day.isNull() | (delivery_day > day))

    def delta(day: Column, open_delta: int, overdue_delta: Column) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("open_by"),
            overdue_delta.alias("overdue_by"),
        )

    overdue = is_undelivered_on(overdue_from).cast("int")
    deltas = F.array(
        delta(purchase_day, 1, F.lit(0)),
        delta(overdue_from, 0, overdue),
        delta(delivery_day, -1, F.negative(overdue)),
    )
    daily_deltas = (
        orders.filter(~is_canceled_order() & is_undelivered_on(purchase_day))
        .select("customer_state", F.inline(deltas))
        .groupBy("customer_state", "day")
        .agg(F.sum("open_by").alias("open_by"), F.sum("overdue_by").alias("overdue_by"))
        .filter(F.col("day") <= last_day)
    )
    running_window = Window.partitionBy("customer_state").orderBy("day")
    return (
        fill_gaps(daily_deltas, ["customer_state"], "day", last=last_day)
        .select(
            F.date_from_unix_date("day").alias("day"),
            "customer_state",
            F.sum("open_by").over(running_window).alias("open_orders"),
            F.sum("overdue_by").over(running_window).alias("overdue_orders"),
        )
        .filter(F.col("open_orders") > 0)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open and overdue orders per day and customer state."""
    tables = open_tables(spark, data_dir)
    _, last_day = tables.calendar_ends()
    return compute_daily_backlog(
        tables.with_customer(tables["silver_orders"], "customer_state"), last_day
    )
