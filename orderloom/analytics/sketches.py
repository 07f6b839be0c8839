"""Approximate aggregations using bounded-size sketches, for metrics that need a full shuffle to compute exactly."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import seconds_between
from orderloom.operators.frames import labels, union_by_name
from orderloom.plans.tables import open_tables
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

SUMMARY_TABLE = "gold_category_month_sketches"

# 2**14 registers: at most 16 KB per sketch, with a standard error under 1%.
_HLL_PRECISION = 14
# Rollup level names, indexed by grouping ID.
_ROLLUP_LEVELS = ("month_category", "month", "category", "total")

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# This many counters keep the count error below 0.03% of all rows, regardless of row order. A 0.15% threshold
# therefore reports every ID with a share of at least 0.2%, and none with a share under 0.1%.
_MAX_COUNTERS = 10_000
_MIN_HEAVY_HITTER_SHARE = 0.0015
# Per-partition sketches are pre-merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def build_sketches(order_lines: DataFrame) -> DataFrame:
    """Aggregate item counts and HyperLogLog sketches of orders and buyers per month and category."""

    def hll_sketch(col_name: str) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_PRECISION
        )

    return order_lines.groupBy("year_month", "category_english").agg(
        F.sum("items").alias("items"),
        hll_sketch("order_id").alias("orders"),
        hll_sketch("customer_unique_id").alias("buyers"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Compute item counts and approximate distinct orders and buyers at all four levels, using only the sketches."""
    dimensions = ("year_month", "category_english")
    estimates = sketches.cube(*dimensions).agg(
        F.lit(list(_ROLLUP_LEVELS))[F.grouping_id().cast("int")].alias("level"),
        F.sum("items").alias("items"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("orders", "buyers")
        ),
    )
    return estimates.select("level", *dimensions, "items", "orders", "buyers")


def approx_distinct_rollup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store mergeable sketches per month and category, and roll up distinct orders and buyers from them."""
    tables = open_tables(spark, data_dir)
    sketches = build_sketches(
        tables.with_customer(tables.order_lines("customer_id"), "customer_unique_id")
    )
    return roll_up_sketches(
        get_or_create_warehouse(spark, warehouse).publish(SUMMARY_TABLE, sketches)
    )


def estimate_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery time in minutes, per customer state and overall."""
    seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    scopes = F.array(
        F.struct(F.lit("state").alias("scope"), "customer_state"),
        F.struct(F.lit("all").alias("scope"), F.lit(None).alias("customer_state")),
    )
    durations = orders.filter(seconds.isNotNull()).select(
        F.inline(scopes), F.floor(seconds / 60).cast("bigint").alias("minutes")
    )
    estimates = F.percentile_approx(
        "minutes", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    # Always emit the overall row, even when there are no delivered orders.
    return (
        union_by_name([durations, labels(orders.sparkSession, [{"scope": "all"}])])
        .groupBy("scope", "customer_state")
        .agg(
            F.count("minutes").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times, for setting promised delivery dates."""
    tables = open_tables(spark, data_dir)
    return estimate_delivery_percentiles(
        tables.with_customer(tables["silver_orders"], "customer_state")
    )


def find_heavy_hitters(df: DataFrame, *columns: str) -> DataFrame:
    """Return the IDs that account for a large share of each string column's non-null rows, with estimated counts."""
    ids = df.unpivot([], list(columns), "column_name", "id").dropna()
    sketches = (
        ids.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(id, {_MAX_COUNTERS})").alias("summary"),
            F.count("*").alias("rows"),
        )
        .groupBy("column_name")
        .agg(
            F.expr("approx_top_k_combine(summary)").alias("summary"),
            F.sum("rows").alias("total_rows"),
        )
    )
    top_k = F.inline(F.expr(f"approx_top_k_estimate(summary, {_MAX_COUNTERS})")).alias(
        "id", "estimated_rows"
    )
    return sketches.select("column_name", top_k, "total_rows").filter(
        F.col("estimated_rows") >= _MIN_HEAVY_HITTER_SHARE * F.col("total_rows")
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sellers and products that account for a large share of all items sold."""
    return find_heavy_hitters(
        open_tables(spark, data_dir).raw("order_items"), "seller_id", "product_id"
    )
