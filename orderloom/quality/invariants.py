"""Invariants that must hold regardless of source data quality. Check them before exposing a warehouse to readers.

Only stored tables are read. A failed check means that a table is missing, partially written, stale or corrupt,
for example after an interrupted refresh that was not rerun.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import zero_if_null, total
from orderloom.operators.frames import labels, union_by_name
from orderloom.plans.tables import BRONZE_TABLES, TABLE_BUILDERS
from orderloom.sources.warehouse import Warehouse

# Summation order only changes totals by fractions of a cent.
_TOLERANCE = 0.005


def _metrics_by_table() -> dict[str, dict[str, Column]]:
    """Return the metric expressions for each table. All of a table's metrics are computed in one scan."""
    row_count = F.count("*")

    def count_distinct_keys(column: str) -> Column:
        return F.count_distinct(F.array(column))

    day_span = F.datediff(F.max("purchase_date"), F.min("purchase_date")) + 1
    return {
        "bronze_orders": {"keys": count_distinct_keys("order_id")},
        "bronze_order_items": {"rows": row_count},
        "bronze_products": {"keys": count_distinct_keys("product_id")},
        "bronze_customers": {"keys": count_distinct_keys("customer_id")},
        "bronze_sellers": {"keys": count_distinct_keys("seller_id")},
        "silver_orders": {"rows": row_count, "days": day_span},
        "silver_order_items": {"rows": row_count, "revenue": total("price")},
        "gold_dim_date": {"rows": row_count},
        "gold_dim_product": {"rows": row_count},
        "gold_dim_customer": {"rows": row_count},
        "gold_dim_seller": {"rows": row_count},
        "gold_fact_order_items": {"rows": row_count, "revenue": total("price")},
        "gold_orders_enriched": {"rows": row_count},
        "gold_revenue_by_category_month": {
            "items": F.sum("items"),
            "revenue": total("revenue"),
        },
        "gold_seller_performance": {"revenue": total("revenue")},
    }


# Metric -> the upstream metric that it must equal.
INVARIANTS = {
    "silver_orders.rows": "bronze_orders.keys",
    "silver_order_items.rows": "bronze_order_items.rows",
    "gold_dim_date.rows": "silver_orders.days",
    "gold_dim_product.rows": "bronze_products.keys",
    "gold_dim_customer.rows": "bronze_customers.keys",
    "gold_dim_seller.rows": "bronze_sellers.keys",
    "gold_fact_order_items.rows": "silver_order_items.rows",
    "gold_fact_order_items.revenue": "silver_order_items.revenue",
    "gold_orders_enriched.rows": "silver_orders.rows",
    "gold_revenue_by_category_month.items": "gold_fact_order_items.rows",
    "gold_revenue_by_category_month.revenue": "gold_fact_order_items.revenue",
    "gold_seller_performance.revenue": "gold_fact_order_items.revenue",
}


def check_warehouse_invariants(warehouse: Warehouse) -> DataFrame:
    """Check that all 24 tables are stored, and that row counts, day counts and revenue reconcile across layers.

    Return one row per invariant, with its actual and expected values and whether it ``holds``. A value that cannot
    be computed is null.
    """
    expected_tables = (*BRONZE_TABLES, *TABLE_BUILDERS)
    tables = {
        name: warehouse.attach(name)
        for name in expected_tables
        if warehouse.entry(name)
    }

    def compute_metrics(table: str, metrics: dict[str, Column]) -> DataFrame:
        agg_exprs = (
            zero_if_null(expr).cast("double").alias(name)
            for name, expr in metrics.items()
        )
        unpivoted = tables[table].agg(*agg_exprs).unpivot([], None, "figure", "value")
        return unpivoted.select(
            F.struct(
                F.concat(F.lit(f"{table}."), "figure").alias("figure"), "value"
            ).alias("entry")
        )

    existence_metrics = {"complete": 1.0} | {
        f"{name}.stored": float(name in tables) for name in expected_tables
    }
    existence_df = labels(
        warehouse.spark,
        [
            {"figure": metric, "value": value}
            for metric, value in existence_metrics.items()
        ],
    )
    metric_dfs = (
        compute_metrics(table, metrics)
        for table, metrics in _metrics_by_table().items()
        if table in tables
    )
    entries = union_by_name(
        [existence_df.select(F.struct("figure", "value").alias("entry")), *metric_dfs]
    )
    invariants = {f"{name}.stored": "complete" for name in expected_tables} | INVARIANTS
    metric_values = entries.agg(
        F.map_from_entries(F.collect_list("entry")).alias("values")
    )
    invariant_map = F.create_map(
        *(F.lit(metric) for pair in invariants.items() for metric in pair)
    )
    actual = F.col("values")[F.col("figure")]
    expected = F.col("values")[F.col("must_equal")]
    return metric_values.select(
        "values", F.explode(invariant_map).alias("figure", "must_equal")
    ).select(
        "figure",
        "must_equal",
        actual.alias("actual"),
        expected.alias("expected"),
        F.coalesce(F.abs(actual - expected) < _TOLERANCE, F.lit(False)).alias("holds"),
    )
