"""Key business reports over the gold layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import round_money
from orderloom.plans import gold
from orderloom.plans.tables import STAR_SCHEMA_BUILDERS, open_tables
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

SALES_BY_QUARTER_AND_ROUTE = """
    WITH shipments AS (
        SELECT order_id, customer_id, purchase_date, customer_state, seller_state,
               sum(price) AS revenue, sum(product_weight_g) AS weight_g
        FROM gold_fact_order_items
        LEFT JOIN gold_dim_product USING (product_id)
        GROUP BY ALL
    )
    SELECT day.Year AS year, day.Quarter AS quarter, shipments.customer_state, seller_state,
           sum(revenue) AS revenue, sum(weight_g) / 1000 AS weight_kg,
           count(order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers
    FROM shipments
    JOIN gold_dim_date AS day ON day.Date = purchase_date
    LEFT JOIN gold_dim_customer USING (customer_id)
    GROUP BY ALL
"""


def get_top_categories(item_fact: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top ``limit`` categories by revenue, rounded to cents, with their order counts."""
    totals = (
        item_fact.groupBy("category_english")
        .agg(*gold.sales_aggregates())
        .withColumn("revenue", round_money(F.col("revenue")))
    )
    return totals.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("category_english")
    ).limit(limit)


def top_categories(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return the top 15 categories by revenue with their order counts, optionally for one ``yyyy-MM`` month."""
    tables = open_tables(spark, data_dir)
    if month:
        return get_top_categories(tables.of_month("gold_fact_order_items", month))
    return get_top_categories(tables.item_fact("order_id", "category_english", "price"))


def summarize_deliveries(order_fact: DataFrame) -> DataFrame:
    """Return one row of delivery KPIs over orders with non-null ``delivery_days``, regardless of order status."""
    return order_fact.dropna(subset="delivery_days").agg(
        F.round(F.avg("delivery_days"), 1).alias("avg_delivery_days"),
        F.round(F.avg(100 * F.col("on_time_flag")), 1).alias("on_time_pct"),
        F.round(F.avg("review_score"), 2).alias("avg_review"),
    )


def delivery_kpis(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return mean delivery time, on-time percentage and mean review score of delivered orders, optionally for one month."""
    tables = open_tables(spark, data_dir)
    if month:
        return summarize_deliveries(tables.of_month("gold_orders_enriched", month))
    return summarize_deliveries(
        tables.order_fact("delivery_days", "on_time_flag", "review_score")
    )


def sql_over_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    sql: str = SALES_BY_QUARTER_AND_ROUTE,
) -> DataFrame:
    """Publish the item fact and its four dimensions, then run a SQL query against them.

    The default query reports sales by quarter and route. To query a warehouse that is already up to date, use
    :meth:`Warehouse.sql`.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    star_tables = [
        name for name in STAR_SCHEMA_BUILDERS if name != "gold_orders_enriched"
    ]
    warehouse.replace_all(
        open_tables(spark, data_dir, ignoring=star_tables).recipes(star_tables)
    )
    return warehouse.sql(sql)
