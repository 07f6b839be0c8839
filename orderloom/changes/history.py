"""SCD Type 2 history tables that track order and customer attributes with their validity periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.changes.orders import get_update_status
from orderloom.operators.periods import collapse_into_periods
from orderloom.plans.tables import open_tables
from orderloom.sources.raw import read_raw
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each order's status validity periods by change time, deduplicating redelivered updates."""
    changes = updates.dropna(subset="order_id").select(
        "order_id", "update_id", "changed_at", get_update_status()
    )
    return collapse_into_periods(
        changes.distinct(), "order_id", "status", "changed_at", "update_id"
    ).select(
        "order_id",
        "version",
        "status",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        F.col("row_count").alias("update_count"),
    )


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``order_status_history`` with each order's statuses and their validity periods."""
    history = build_status_history(read_raw(spark, data_dir, "raw_order_updates"))
    return get_or_create_warehouse(spark, warehouse).publish(
        "order_status_history", history
    )


def build_customer_state_history(orders: DataFrame) -> DataFrame:
    """Build each customer's state validity periods. ``orders`` must include the unique customer ID and state."""
    columns = (
        "customer_unique_id",
        "customer_state",
        "order_purchase_timestamp",
        "order_id",
    )
    return collapse_into_periods(
        orders.dropna(subset=columns), *columns
    ).withColumnRenamed("row_count", "orders")


def customer_state_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite ``customer_state_history``, which supplements the customer dimension with moves between states."""
    tables = open_tables(spark, data_dir)
    history = build_customer_state_history(
        tables.with_customer(tables.purchases(), "customer_unique_id", "customer_state")
    )
    return get_or_create_warehouse(spark, warehouse).publish(
        "customer_state_history", history
    )
