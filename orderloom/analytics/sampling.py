"""A referentially consistent extract for analysts: sampled orders with their items, payments and reviews."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.plans.tables import open_tables
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

# Maps each detail table extracted with the orders to its row count column.
_DETAIL_COUNT_COLUMNS = {
    "order_items": "item_rows",
    "payments": "payment_rows",
    "reviews": "review_rows",
}


def sample_orders_by_stratum(
    orders: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly one in ``one_in`` orders per stratum, rounded up, taking the lowest seeded order id hashes."""
    order_hash = F.xxhash64(F.lit(seed), "order_id").alias("_ticket")
    hashed = orders.dropna(subset="order_id").select(
        "order_id", stratum_col, order_hash
    )
    ranked = (
        build_ordered_groups(hashed, [stratum_col], ["_ticket", "order_id"])
        .with_running_sum("_place", F.lit(1))
        .with_total("_population", F.lit(1))
        .to_frame()
    )
    sampled = ranked.filter((F.col("_place") - 1) * one_in < F.col("_population"))
    return orders.join(sampled.select("order_id"), "order_id", "left_semi").select(
        *orders.columns
    )


def order_sample_extract(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    seed: int = 0,
    one_in: int = 10,
) -> DataFrame:
    """Return a deterministic order sample (10% by default), stratified by customer state, with detail row counts.

    Writes ``sample_orders``, ``sample_order_items``, ``sample_payments`` and ``sample_reviews``.
    """
    tables = open_tables(spark, data_dir)
    warehouse = get_or_create_warehouse(spark, warehouse)
    population = tables.with_customer(tables["silver_orders"], "customer_state")
    sampled = warehouse.publish(
        "sample_orders",
        sample_orders_by_stratum(population, "customer_state", one_in, seed),
    )

    def filter_to_sample(source: str) -> DataFrame:
        return lookup(tables.raw(source), sampled, "order_id", how="left_semi")

    warehouse.replace_all(
        {
            f"sample_{source}": partial(filter_to_sample, source)
            for source in _DETAIL_COUNT_COLUMNS
        }
    )
    summary = sampled.select("order_id", "customer_state", "purchase_date")
    for source, count_col in _DETAIL_COUNT_COLUMNS.items():
        counts = (
            warehouse.table(f"sample_{source}")
            .groupBy("order_id")
            .agg(F.count("*").alias(count_col))
        )
        summary = summary.join(counts, "order_id", "left")
    return summary.fillna(0, subset=list(_DETAIL_COUNT_COLUMNS.values()))
