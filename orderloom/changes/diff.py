"""Row-level diff between two snapshots of the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.changes.orders import get_latest_updates
from orderloom.plans.silver import ORDER_DETAIL_COLUMNS
from orderloom.plans.tables import open_tables
from orderloom.sources.raw import read_raw


def diff_orders(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserted, deleted and updated orders, listing the changed columns for updates.

    Both snapshots must have one typed row per order. Rows with a null ID cannot be joined and are ignored.
    """

    def pack_details(orders: DataFrame, alias: str) -> DataFrame:
        return orders.dropna(subset="order_id").select(
            "order_id", F.struct(*ORDER_DETAIL_COLUMNS).alias(alias)
        )

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "deleted")
        .otherwise("updated")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in ORDER_DETAIL_COLUMNS
        )
    )
    return (
        pack_details(old_df, "before")
        .join(pack_details(new_df, "after"), "order_id", "full")
        .filter(~before.eqNullSafe(after))
        .select(
            "order_id",
            change_type.alias("change_type"),
            F.when(change_type == "updated", changed_columns).alias("changed_columns"),
            before.order_status.alias("old_status"),
            after.order_status.alias("new_status"),
        )
    )


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exported orders with their state after applying the full change log.

    Orders absent from the log are identical in both snapshots, so only those in the log are compared.
    """
    updates = read_raw(spark, data_dir, "raw_order_updates")
    updated_ids = updates.select("order_id").distinct()
    snapshot = open_tables(spark, data_dir)["silver_orders"].join(
        updated_ids, "order_id", "semi"
    )
    return diff_orders(
        snapshot, get_latest_updates(updates).filter(~F.col("is_deleted"))
    )
