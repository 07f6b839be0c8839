"""Compact stored tables so that queries for one month or a few orders can skip most of the data.

Compaction reads no sources and changes no rows: each table is read back and validated before its name is switched to
the new files. Any increments loaded since the last refresh are merged into the table during the rewrite.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.money import total
from orderloom.operators.frames import union_by_name
from orderloom.plans.gold import with_month
from orderloom.plans.migration import build_round_trip_check
from orderloom.plans.refresh import monthly_layout, revenue_sql
from orderloom.plans.tables import FACT_SOURCES
from orderloom.sources.layout import Layout
from orderloom.sources.warehouse import Warehouse

ROWS_PER_FILE = 100_000

# The lookup key of each table that incremental loads query by key.
LOOKUP_KEYS = {
    **dict.fromkeys(("bronze_orders", "bronze_payments", "bronze_reviews"), "order_id"),
    **dict.fromkeys(
        ("silver_orders", "silver_order_items", "silver_payments", "silver_reviews"),
        "order_id",
    ),
    "silver_customers": "customer_id",
    "silver_products": "product_id",
    "silver_sellers": "seller_id",
    "gold_seller_performance": "seller_id",
}


def compact_facts(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Partition both fact tables by purchase month and compact them into a few files, each sorted by order.

    The tables gain a ``year_month`` column that enables partition pruning. Null months get their own partition.
    Later refreshes and loads preserve this layout.
    """
    layout = monthly_layout(rows_per_file)

    def compact_table(name: str) -> None:
        df = with_month(warehouse.attach(name))
        warehouse.rewrite(
            name, df, check=build_round_trip_check(df, name), layout=layout
        )

    run_concurrently(warehouse.spark, FACT_SOURCES, compact_table)


def sort_by_lookup_keys(
    warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Sort tables by their lookup keys, so that a load reads one page per key instead of scanning the table.

    The sort order lasts until the next refresh, which lays these tables out for its own joins.
    """

    def sort_table(name: str) -> None:
        df = warehouse.attach(name)
        layout = Layout.sorted(LOOKUP_KEYS[name], rows_per_file)
        warehouse.rewrite(
            name, df, check=build_round_trip_check(df, name), layout=layout
        )

    # A table without a format is a view maintained by another job.
    stored_tables = [
        name
        for name in LOOKUP_KEYS
        if (entry := warehouse.entry(name)) and entry.table_format
    ]
    run_concurrently(warehouse.spark, stored_tables, sort_table)


def describe_fact_files(warehouse: Warehouse) -> DataFrame:
    """Return the row count, revenue, file count and maximum rows per file for each stored fact table and month."""

    def get_file_stats(name: str) -> DataFrame:
        df = with_month(warehouse.table(name)).withColumn("file", F.input_file_name())
        by_file = df.groupBy(F.lit(name).alias("table_name"), "year_month", "file")
        return by_file.agg(F.count("*").alias("rows"), F.expr(revenue_sql(name)))

    return (
        union_by_name(map(get_file_stats, FACT_SOURCES))
        .groupBy("table_name", "year_month")
        .agg(
            F.sum("rows").alias("row_count"),
            total("revenue").alias("revenue"),
            F.count("*").alias("file_count"),
            F.max("rows").alias("largest_file_rows"),
        )
    )
