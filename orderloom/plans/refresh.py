"""Full refresh of the warehouse from the CSV files of a full export."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import total, total_sql
from orderloom.functions.parsing import TIMESTAMP_TYPE, parse_as
from orderloom.operators.frames import get_shuffle_partitions, union_by_name
from orderloom.plans import bronze, gold
from orderloom.plans.tables import (
    FACT_SOURCES,
    MART_BUILDERS,
    SILVER_BUILDERS,
    STAR_SCHEMA_BUILDERS,
    Tables,
)
from orderloom.sources.layout import Layout
from orderloom.sources.warehouse import Warehouse

# Table -> (source used to estimate its size, join key). Bucketing by the key avoids a shuffle in the fact joins.
_JOIN_KEYS = {
    "silver_orders": ("bronze_orders", "order_id"),
    "silver_payments": ("bronze_orders", "order_id"),
    "silver_reviews": ("bronze_orders", "order_id"),
    "silver_customers": ("bronze_customers", "customer_id"),
    "silver_products": ("bronze_products", "product_id"),
    "silver_sellers": ("bronze_sellers", "seller_id"),
}
# Skip bucketing below this threshold to avoid small files.
MIN_ROWS_PER_BUCKET = 20_000

# The revenue column of each table that contains marketplace revenue.
_REVENUE_COLUMN = {
    "silver_order_items": "price",
    "gold_fact_order_items": "price",
    "gold_orders_enriched": "order_revenue",
    "gold_revenue_by_category_month": "revenue",
    "gold_seller_performance": "revenue",
}


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    manifest: bronze.Manifest = bronze.DEFAULT_MANIFEST,
    load_id: str | None = None,
    validate: Callable[[str, DataFrame], None] | None = None,
    rows_per_file: int | None = None,
) -> dict[str, int]:
    """Overwrite the 9 bronze, 7 silver and 8 gold tables, and return their row counts.

    Each stage reads the stored output of earlier stages and writes its tables concurrently. A failed refresh is
    safe to rerun. If both runs use the same ``load_id`` (an identifier for the export, such as its date), the retry
    skips the tables that were already completed, unless a source file changed between the runs.

    Readers see each table's previous version until the new one is complete. ``validate`` is called with the table
    name and the new data before publishing, and can raise to block the publish.

    If ``rows_per_file`` is set, both fact tables are written directly in :func:`monthly_layout` and need no
    compaction. If it is omitted, fact tables that are already partitioned by month keep their layout.
    """
    fact_layout = None if rows_per_file is None else monthly_layout(rows_per_file)
    load_id = (
        load_id
        and f"{load_id}_{bronze.fingerprint_files(warehouse.spark, landing_dir, manifest)}"
    )
    row_counts = bronze.ingest(warehouse, landing_dir, manifest, load_id, validate)
    for stage in (SILVER_BUILDERS, STAR_SCHEMA_BUILDERS, MART_BUILDERS):
        builders = Tables(warehouse.table, stored=row_counts).recipes(stage)
        layouts = {
            name: _choose_layout(warehouse, name, row_counts, fact_layout)
            for name in stage
        }
        monthly_builders = {
            name: partial(_with_month, builders[name])
            for name in stage
            if layouts[name].partition_by
        }
        row_counts |= warehouse.replace_all(
            builders | monthly_builders, load_id, layouts, validate
        )
    return row_counts


def monthly_layout(rows_per_file: int) -> Layout:
    """Return a fact table layout partitioned by purchase month, with few files, each sorted by ``order_id``."""
    return Layout.sorted("order_id", rows_per_file, partition_by="year_month")


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """List every table in the namespace with its layer, row count and revenue, for reconciliation across layers."""

    def summarize_table(name: str) -> DataFrame:
        label_exprs = f"'{name}' AS table_name", f"'{name.partition('_')[0]}' AS layer"
        return warehouse.table(name).selectExpr(
            *label_exprs, "count(*) AS row_count", revenue_sql(name)
        )

    return union_by_name(summarize_table(name) for name in warehouse.table_names())


def monthly_coverage(warehouse: Warehouse) -> DataFrame:
    """Return stored row counts and mart revenue per month. A stale table from an older load shows up as a gap."""
    sources = {
        "calendar_days": ("gold_dim_date", "Date"),
        "silver_rows": ("silver_orders", "purchase_date"),
        "order_fact_rows": ("gold_orders_enriched", "purchase_date"),
        "item_fact_rows": ("gold_fact_order_items", "purchase_date"),
    }
    flagged_dfs = [
        warehouse.table(name).select(year_month(date_column), F.lit(True).alias(metric))
        for metric, (name, date_column) in sources.items()
    ]
    mart = warehouse.table("gold_revenue_by_category_month").select(
        "year_month", "revenue"
    )
    return (
        union_by_name([*flagged_dfs, mart])
        .groupBy("year_month")
        .agg(
            *(F.count(metric).alias(metric) for metric in sources),
            total("revenue").alias("mart_revenue"),
        )
    )


def purchases_by_month(warehouse: Warehouse, name: str) -> DataFrame:
    """Return row count and revenue per purchase month for the currently published version of an order or item table."""
    df = warehouse.table(name)
    if "purchase_date" not in df.columns:
        df = df.withColumn(
            "purchase_date", parse_as(F.col("order_purchase_timestamp"), TIMESTAMP_TYPE)
        )
    by_month = df.groupBy(F.lit(name).alias("table_name"), year_month("purchase_date"))
    return by_month.agg(F.count("*").alias("row_count"), F.expr(revenue_sql(name)))


def revenue_sql(name: str) -> str:
    """Return the SQL aggregate for a table's ``revenue``, which is null if the table has no revenue column."""
    return f"{total_sql(_REVENUE_COLUMN[name]) if name in _REVENUE_COLUMN else 'double(NULL)'} AS revenue"


def _choose_layout(
    warehouse: Warehouse,
    name: str,
    row_counts: Mapping[str, int],
    fact_layout: Layout | None,
) -> Layout:
    spark = warehouse.spark
    if name in _JOIN_KEYS:
        source, join_key = _JOIN_KEYS[name]
        if row_counts.get(source, 0) >= MIN_ROWS_PER_BUCKET * get_shuffle_partitions(
            spark
        ):
            return Layout.bucketed(spark, join_key)
    elif name in FACT_SOURCES and fact_layout:
        return fact_layout.sized_for(spark, row_counts[FACT_SOURCES[name]])
    elif (
        name in FACT_SOURCES
        and (entry := warehouse.entry(name))
        and entry.layout.rows_per_file
    ):
        return entry.layout.sized_for(spark, row_counts[FACT_SOURCES[name]])
    return Layout()


def _with_month(recipe: Callable[[], DataFrame]) -> DataFrame:
    return gold.with_month(recipe())
