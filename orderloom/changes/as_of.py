"""Point-in-time monthly metrics as of the end of each past day, to explain why published numbers changed.

Metrics are computed from deltas rather than by replaying orders day by day. Whenever an order's latest version
changes, the old version is retracted from its month and the new one is added. The deltas are then summed cumulatively.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import zero_if_null, total
from orderloom.operators.frames import union_by_name
from orderloom.plans.gold import item_totals
from orderloom.plans.silver import cast_to_silver_schema, with_delivery_metrics
from orderloom.plans.tables import open_tables
from orderloom.sources.raw import read_raw

_VERSION_COLUMNS = (
    "changed_at",
    "update_id",
    "is_deleted",
    "purchase_date",
    "delivery_days",
    "on_time_flag",
)
_COUNT_COLUMNS = ("orders", "delivered", "days", "on_time")


def compute_version_deltas(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Emit each version with ``sign`` 1 on the ``day`` it takes effect (null for the export) and -1 when superseded."""
    changes = with_delivery_metrics(
        cast_to_silver_schema(updates, "orders")
    ).withColumn("day", F.col("received_at").cast("date"))
    versions = union_by_name(
        [snapshot.withColumn("is_deleted", F.lit(False)), changes]
    ).dropna(subset="order_id")
    # Deduplicate to one row per order and day, regardless of the number of updates.
    daily_latest = versions.groupBy("order_id", "day").agg(
        F.max(F.struct(*_VERSION_COLUMNS)).alias("version")
    )
    prior_window = (
        Window.partitionBy("order_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = daily_latest.withColumn(
        "beaten", F.max("version").over(prior_window)
    ).filter(F.isnull("beaten") | (F.col("version") > F.col("beaten")))
    signs = {"version": 1, "beaten": -1}
    deltas = (
        F.struct(F.lit(sign).alias("sign"), F.col(name).alias("order"))
        for name, sign in signs.items()
    )
    return transitions.select("order_id", "day", F.inline(F.array(*deltas))).select(
        "order_id", "day", "sign", "order.*"
    )


def compute_metrics_as_of(
    snapshot: DataFrame, updates: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute order metrics per purchase month as of each day on which an update was received."""
    version_deltas = compute_version_deltas(snapshot, updates).filter(
        ~F.col("is_deleted") & F.isnotnull("purchase_date")
    )
    sign = F.col("sign")
    is_delivered = F.isnotnull("delivery_days")
    daily_deltas = (
        version_deltas.join(item_totals(items), "order_id", "left")
        .groupBy("day", year_month("purchase_date"))
        .agg(
            F.sum(sign).alias("orders"),
            total(sign * zero_if_null("order_revenue")).alias("revenue"),
            F.sum(sign * is_delivered.cast("int")).alias("delivered"),
            F.sum(sign * zero_if_null("delivery_days")).alias("days"),
            F.sum(
                F.when(is_delivered, sign * F.col("on_time_flag")).otherwise(0)
            ).alias("on_time"),
        )
    )
    running_window = Window.partitionBy("year_month").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in _COUNT_COLUMNS}
        | {
            "revenue": total("revenue", over=running_window),
            "until": F.lead("day").over(running_window),
        }
    )
    # The array size is bounded by the number of calendar days, not by the number of updates.
    update_days = updates.agg(F.collect_set(F.col("received_at").cast("date"))).scalar()
    day = F.col("as_of_day")
    is_effective = F.coalesce(day >= F.col("day"), F.lit(True)) & F.coalesce(
        day < F.col("until"), F.lit(True)
    )
    totals_with_days = running_totals.filter(F.col("orders") > 0).withColumn(
        "all_days", update_days
    )
    return (
        totals_with_days.withColumn("as_of_day", F.explode("all_days"))
        .filter(is_effective)
        .select(
            "as_of_day",
            "year_month",
            "orders",
            "revenue",
            "delivered",
            F.try_divide("days", "delivered").alias("avg_delivery_days"),
            F.try_divide(100 * F.col("on_time"), "delivered").alias("on_time_pct"),
        )
    )


def monthly_figures_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly order, revenue and delivery metrics as of the end of each day in the change log."""
    tables = open_tables(spark, data_dir, ignoring=["silver_orders"])
    updates = read_raw(spark, data_dir, "raw_order_updates")
    return compute_metrics_as_of(
        tables["silver_orders"], updates, tables["silver_order_items"]
    )
