"""Migrate a warehouse to another table format, preserving table names and without rereading its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators.frames import column, union_by_name
from orderloom.plans import reports
from orderloom.sources.warehouse import Validator, Warehouse


def migrate(warehouse: Warehouse, table_format: str) -> list[str]:
    """Convert all tables that are stored in another format, and return their names.

    A table is replaced only after its converted copy has been read back and validated against the original. A failed
    migration can be rerun.
    """
    formats = {
        name: warehouse.stored_format(name) for name in warehouse.attach_stored()
    }
    # Skip views, which have no storage format.
    names = [
        name
        for name, stored_format in formats.items()
        if stored_format not in (table_format, None)
    ]

    def convert_table(name: str) -> None:
        original_df = warehouse.table(name)
        warehouse.rewrite(
            name, original_df, table_format, build_round_trip_check(original_df, name)
        )

    run_concurrently(warehouse.spark, names, convert_table)
    return names


def build_round_trip_check(original_df: DataFrame, name: str) -> Validator:
    """Return a validator that raises unless a rewritten table has the same columns, types and rows as the original."""

    def validate(stored_df: DataFrame) -> None:
        if _fingerprint_table(stored_df) != _fingerprint_table(original_df):
            raise RuntimeError(
                f"{name} does not read back the same from its new files."
            )

    return validate


def get_stored_metrics(warehouse: Warehouse) -> DataFrame:
    """Return each table's format, plus the row counts and both headline reports that a migration must preserve."""

    def describe_table(name: str) -> DataFrame:
        stored_format = (
            F.lit(warehouse.stored_format(name)).cast("string").alias("table_format")
        )
        row_count = F.count("*").cast("double").alias("value")
        return warehouse.table(name).agg(
            F.lit("table").alias("section"),
            F.lit(name).alias("name"),
            stored_format,
            row_count,
        )

    categories = reports.get_top_categories(
        warehouse.table("gold_fact_order_items")
    ).select(
        F.lit("top_category").alias("section"),
        F.col("category_english").alias("name"),
        F.col("revenue").alias("value"),
    )
    kpis = reports.summarize_deliveries(
        warehouse.table("gold_orders_enriched")
    ).unpivot([], None, "name", "value")
    table_stats = map(describe_table, warehouse.table_names())
    return union_by_name(
        [*table_stats, categories, kpis.withColumn("section", F.lit("delivery_kpi"))]
    )


def _fingerprint_table(df: DataFrame) -> tuple:
    """Return the column names and types, the row count, and a checksum that is independent of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (
        expr for name in df.columns for expr in (column(name), column(name).isNull())
    )
    return (
        df.dtypes,
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38, 0)"))
        ).first(),
    )
