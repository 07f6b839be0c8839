"""Sales over time, by category and by product."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import day_number, month_label, month_number
from orderloom.functions.money import (
    exceeds,
    zero_if_null,
    divide_if_positive,
    round_money,
    total,
)
from orderloom.operators.joins import lookup
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.series import fill_gaps
from orderloom.plans import gold
from orderloom.plans.tables import open_tables

# A price is an outlier if it differs from the product median by more than this factor, given enough observations.
OUTLIER_FACTOR = 5
MIN_PRICES_FOR_MEDIAN = 5


def compute_monthly_kpis(orders: DataFrame) -> DataFrame:
    """Compute monthly KPIs from orders with ``purchase_date``, ``order_revenue`` and ``customer_unique_id``."""
    customer = F.col("customer_unique_id")
    month = F.col("month")
    revenue = F.col("revenue")
    # One row per customer and month, so window partition size is bounded by the number of months.
    activity = (
        orders.dropna(subset="purchase_date")
        .groupBy(customer, month_number("purchase_date").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            total("order_revenue").alias("revenue"),
            F.count("order_revenue").alias("priced_orders"),
        )
        .withColumn(
            "is_first", month == F.min(month).over(Window.partitionBy(customer))
        )
    )
    monthly_totals = activity.groupBy(month).agg(
        F.sum("orders").alias("orders"),
        total(revenue).alias("revenue"),
        F.try_divide(total(revenue), F.sum("priced_orders")).alias("avg_order_value"),
        F.count(customer).alias("buyers"),
        F.count_if(customer.isNotNull() & F.col("is_first")).alias("new_buyers"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    month_window = Window.orderBy(month)
    return (
        fill_gaps(monthly_totals, [], "month")
        .fillna(0, subset=["orders", "revenue", "buyers", "new_buyers"])
        .select(
            month_label(month).alias("year_month"),
            *monthly_totals.drop("month").columns,
            divide_if_positive(revenue, F.lag(revenue, 1).over(month_window)).alias(
                "month_ratio"
            ),
            divide_if_positive(revenue, F.lag(revenue, 12).over(month_window)).alias(
                "year_ratio"
            ),
            total(revenue, over=month_window.partitionBy(F.floor(month / 12))).alias(
                "revenue_ytd"
            ),
        )
    )


def monthly_sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly KPIs for the sales dashboard: orders, revenue, buyers, growth and year-to-date revenue."""
    tables = open_tables(spark, data_dir)
    orders = tables.order_fact("customer_id", "purchase_date", "order_revenue")
    return compute_monthly_kpis(tables.with_customer(orders, "customer_unique_id"))


def build_revenue_series(
    fact: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    """Compute daily, trailing 7- and 28-day, and cumulative revenue per category between two day numbers."""
    daily_revenue = (
        fact.dropna(subset=["purchase_date", "category_english"])
        .groupBy("category_english", day_number("purchase_date").alias("day"))
        .agg(total("price").alias("revenue"))
    )
    category_window = Window.partitionBy("category_english").orderBy("day")
    frame_starts = {
        "revenue": 0,
        "revenue_7d": -6,
        "revenue_28d": -27,
        "revenue_to_date": Window.unboundedPreceding,
    }
    return fill_gaps(
        daily_revenue, ["category_english"], "day", first_day, last_day
    ).select(
        "category_english",
        F.date_from_unix_date("day").alias("day"),
        *(
            round_money(
                zero_if_null(
                    total("revenue", over=category_window.rowsBetween(frame_start, 0))
                )
            ).alias(name)
            for name, frame_start in frame_starts.items()
        ),
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per category for every calendar day, with trailing and running totals."""
    tables = open_tables(spark, data_dir)
    return build_revenue_series(
        tables.item_fact("purchase_date", "category_english", "price"),
        *tables.calendar_ends(),
    )


def build_sales_cube(order_lines: DataFrame) -> DataFrame:
    """Build a sales cube over year, category and customer state; ``rolled_up`` is the grouping id bitmask.

    An order has one year and one state but may span categories. Flagging one line per order makes the distinct
    counts additive, so the cube is built from a small pre-aggregate instead of eight copies of the fact table.
    """
    dimensions = ("year", "category_english", "customer_state")
    sums = (
        total("revenue").alias("revenue"),
        total("freight").alias("freight"),
        F.sum("items").alias("items"),
    )
    is_first = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category_english"))
        == 1
    )
    pre_aggregated = (
        order_lines.withColumns(
            {
                "year": F.year("purchase_date"),
                "marked_order": F.when(is_first, F.col("order_id")),
            }
        )
        .groupBy(*dimensions)
        .agg(
            *sums,
            F.count("order_id").alias("orders_in_category"),
            F.count("marked_order").alias("orders_once"),
        )
    )
    orders = F.when(
        F.grouping("category_english") == 1, F.sum("orders_once")
    ).otherwise(F.sum("orders_in_category"))
    return (
        pre_aggregated.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sums,
            orders.alias("orders"),
        )
        .select("rolled_up", *dimensions, "revenue", "freight", "items", "orders")
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales by year, category and customer state, with exact order counts in every subtotal."""
    return build_sales_cube(open_tables(spark, data_dir).order_lines("customer_state"))


def get_top_products(
    items: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products by revenue in each category, ranked from 1."""
    totals = items.groupBy("product_id").agg(
        *gold.sales_aggregates(), F.count("*").alias("items")
    )
    product_revenue = totals.dropna(subset="revenue").withColumn(
        "revenue", round_money(F.col("revenue"))
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows per category.
    rank = F.row_number().over(
        Window.partitionBy("category_english").orderBy(F.desc("revenue"), "product_id")
    )
    return (
        product_revenue.join(products, "product_id")
        .select(
            "category_english",
            rank.alias("rank"),
            "product_id",
            "revenue",
            "items",
            "orders",
        )
        .filter(F.col("rank") <= top_n)
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten products by revenue in each category."""
    tables = open_tables(spark, data_dir)
    return get_top_products(tables["silver_order_items"], tables["silver_products"])


def find_price_outliers(items: DataFrame) -> DataFrame:
    """Return items priced more than a factor of ``OUTLIER_FACTOR`` above or below their product's exact median."""
    price = F.col("price")
    median = F.col("median_price")
    priced_items = items.dropna(subset=["product_id", "price"])
    medians = exact_quantiles(
        priced_items, ["product_id"], "price", {"median_price": 0.5}
    )
    valid_medians = medians.filter(
        (F.col("value_count") >= MIN_PRICES_FOR_MEDIAN) & (median > 0)
    )
    is_high = exceeds(price, median * OUTLIER_FACTOR)
    is_low = exceeds(median, price * OUTLIER_FACTOR)
    return (
        lookup(priced_items, valid_medians, "product_id", "median_price", how="inner")
        .filter(is_high | is_low)
        .select("order_id", "order_item_id", "product_id", "seller_id", price, median)
        .withColumn("direction", F.when(is_high, "high").otherwise("low"))
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report items with outlier prices for their product, such as misplaced decimal points that inflate revenue."""
    return find_price_outliers(open_tables(spark, data_dir)["silver_order_items"])
