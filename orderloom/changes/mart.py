"""Update the revenue mart incrementally by overwriting only the month partitions affected by order changes.

Distinct order counts are not additive, so each affected month is recomputed from a stored table with one line per
order and category. Like the mart, that table is partitioned by month. Partition columns come last in a table's
schema, so the mart is exposed as a view that restores the published column order.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.changes.orders import get_latest_updates
from orderloom.functions.dates import year_month
from orderloom.operators.joins import lookup
from orderloom.plans.gold import revenue_by_category_month
from orderloom.plans.tables import open_tables
from orderloom.sources import filesystem
from orderloom.sources.layout import Layout
from orderloom.sources.raw import read_raw
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

MART_TABLE = "gold_revenue_by_category_month"
MONTHS_TABLE = "gold_revenue_months"
LINES_TABLE = "gold_order_category_lines"
MART_COLUMNS = ("year_month", "category_english", "revenue", "orders", "items")

_SWAP_DIR = "pending_months"


def store_mart(warehouse: Warehouse, order_lines: DataFrame) -> None:
    """Overwrite the mart and its underlying order lines table."""
    lines = order_lines.select(
        "order_id", "category_english", "revenue", "items", "year_month"
    )
    _record_swap(warehouse, set())
    warehouse.replace(LINES_TABLE, _rebalance_by_month(lines), Layout("year_month"))
    warehouse.replace(
        MONTHS_TABLE,
        _rebalance_by_month(revenue_by_category_month(warehouse.table(LINES_TABLE))),
        Layout("year_month"),
    )
    warehouse.publish_view(
        MART_TABLE,
        f"SELECT {', '.join(MART_COLUMNS)} FROM {{namespace}}.{MONTHS_TABLE}",
        reads=[MONTHS_TABLE],
    )


def apply_order_changes(warehouse: Warehouse, versions: DataFrame) -> set[str | None]:
    """Move the items of changed orders to their new month partitions, and return the rewritten months.

    ``versions`` contains the current version of each changed order. Items of deleted orders go to the null partition.
    Multiple partitions cannot be swapped atomically, so the new lines and affected months are staged first.
    If a swap is interrupted by a failure, the next call completes it.
    """
    _finish_swap(warehouse)
    purchased_at = F.when(~F.col("is_deleted"), F.col("order_purchase_timestamp"))
    new_months = versions.withColumn("purchased", purchased_at).select(
        "order_id", year_month("purchased").alias("new_month")
    )
    lines = warehouse.table(LINES_TABLE)
    moves = materialize(
        lookup(
            lines.select("order_id", "year_month"),
            new_months,
            "order_id",
            "new_month",
            how="inner",
        )
        .filter(~F.col("year_month").eqNullSafe(F.col("new_month")))
        .distinct()
    )
    months = {
        row[0]
        for row in moves.select(F.explode(F.array("year_month", "new_month")))
        .distinct()
        .collect()
    }
    if not months:
        return months

    month_filter = F.col("year_month").isin(*(months - {None}))
    affected_lines = lines.filter(
        month_filter | F.isnull("year_month") if None in months else month_filter
    )
    flagged_lines = lookup(
        affected_lines,
        moves.withColumn("has_moved", F.lit(True)),
        "order_id",
        "new_month",
        "has_moved",
    )
    target_month = F.when(F.col("has_moved"), F.col("new_month")).otherwise(
        F.col("year_month")
    )
    new_lines = flagged_lines.withColumn("year_month", target_month).select(
        *lines.columns
    )
    _rebalance_by_month(new_lines).write.parquet(
        warehouse.path(f"{_SWAP_DIR}/lines"), "overwrite"
    )
    _record_swap(warehouse, months)
    _finish_swap(warehouse)
    return months


def category_month_incremental(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the revenue mart built from the export, apply the change log incrementally, and return the mart."""
    warehouse = get_or_create_warehouse(spark, warehouse)
    store_mart(warehouse, open_tables(spark, data_dir).order_lines())
    apply_order_changes(
        warehouse, get_latest_updates(read_raw(spark, data_dir, "raw_order_updates"))
    )
    return warehouse.table(MART_TABLE)


def _record_swap(warehouse: Warehouse, months: set[str | None]) -> None:
    filesystem.write_text(
        warehouse.spark,
        warehouse.path(f"{_SWAP_DIR}/months.json"),
        json.dumps(list(months)),
    )


def _finish_swap(warehouse: Warehouse) -> None:
    for name in (LINES_TABLE, MART_TABLE):
        warehouse.attach(name)
    if months := json.loads(
        filesystem.read_text(
            warehouse.spark, warehouse.path(f"{_SWAP_DIR}/months.json")
        )
        or "[]"
    ):
        lines = warehouse.spark.read.parquet(warehouse.path(f"{_SWAP_DIR}/lines"))
        warehouse.replace_partitions(
            MONTHS_TABLE,
            _rebalance_by_month(revenue_by_category_month(lines)),
            "year_month",
            months,
        )
        warehouse.replace_partitions(LINES_TABLE, lines, "year_month", months)
        _record_swap(warehouse, set())


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month before writing. Unlike a repartition, this splits a skewed month across many tasks."""
    return df.hint("rebalance", "year_month")
