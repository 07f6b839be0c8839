"""Jobs that rebuild a single table of the model and return the stored result, for when only that table is stale.

Each job takes a directory for :func:`~orderloom.plans.tables.open_tables` and the target warehouse, and logs the
number of rows written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.operators.frames import union_by_name
from orderloom.plans import gold, silver
from orderloom.plans.tables import open_tables
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse


def silver_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per order, with parsed timestamps, purchase date, delivery days and the on-time flag."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_orders")


def silver_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish all order items, with numeric price and freight."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_order_items")


def silver_products(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per product, with a numeric weight and an English category."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_products")


def silver_customers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per customer ID, with the person's unique ID, city and state."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_customers")


def silver_sellers(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish one row per seller, with city and state."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_sellers")


def silver_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the total amount paid and the number of payment types for each order."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_payments")


def silver_reviews(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the latest review score for each order."""
    return _rebuild_table(spark, data_dir, warehouse, "silver_reviews")


def gold_dim_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the date dimension: one row per day from the first purchase to the last."""
    return _rebuild_table(spark, data_dir, warehouse, "gold_dim_date")


def gold_fact_order_items(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the item fact table: each unit sold, with purchase date, category, and seller and customer states."""
    return _rebuild_table(spark, data_dir, warehouse, "gold_fact_order_items")


def gold_orders_enriched(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the order fact table, with delivery metrics, item totals, payments, review score and customer state."""
    return _rebuild_table(spark, data_dir, warehouse, "gold_orders_enriched")


def gold_revenue_by_category_month(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the revenue mart: revenue, orders and items by purchase month and category."""
    return _rebuild_table(spark, data_dir, warehouse, "gold_revenue_by_category_month")


def gold_seller_performance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the seller mart and return it by descending revenue. It is sorted on read, since tables are unordered."""
    return _rebuild_table(
        spark, data_dir, warehouse, "gold_seller_performance"
    ).orderBy(F.desc_nulls_last("revenue"))


def gold_dimensions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the product, customer and seller dimensions, and return the members of all three."""
    warehouse = get_or_create_warehouse(spark, warehouse)
    dimensions = ("product", "customer", "seller")
    warehouse.replace_all(
        open_tables(spark, data_dir).recipes(
            f"gold_dim_{dimension}" for dimension in dimensions
        )
    )

    def get_members(dimension: str) -> DataFrame:
        column_mapping = {
            f"{dimension}_id": "member_id",
            f"{dimension}_city": "city",
            f"{dimension}_state": "state",
        }
        dimension_df = warehouse.table(f"gold_dim_{dimension}").withColumnsRenamed(
            column_mapping
        )
        return dimension_df.select(F.lit(dimension).alias("dimension"), "*")

    return union_by_name(get_members(dimension) for dimension in dimensions)


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, freight and item count per order ID, including IDs with no matching order. Writes no table."""
    return gold.item_totals(open_tables(spark, data_dir)["silver_order_items"])


def table_overwrite(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Change a published table's grain: write every payment to ``payments``, then overwrite it with totals by type.

    Readers keep using the same table name and see none of the old rows or schema.
    """
    warehouse = get_or_create_warehouse(spark, warehouse)
    payments = open_tables(spark, data_dir).raw("payments")
    warehouse.replace("payments", payments)
    totals_by_type = (
        silver.cast_to_silver_schema(payments, "payments")
        .groupBy("payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            total("payment_value").alias("payment_value"),
        )
    )
    return warehouse.publish("payments", totals_by_type)


def _rebuild_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, name: str
) -> DataFrame:
    return get_or_create_warehouse(spark, warehouse).publish(
        name, open_tables(spark, data_dir, ignoring=[name])[name]
    )
