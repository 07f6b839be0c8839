"""Upsert the change log into the silver orders table.

Each update contains the full order after the change. The greatest ``changed_at``, then ``update_id``, takes
precedence regardless of arrival order, and any update supersedes the export. Deletes are stored as tombstones, so
that a late-arriving older update cannot restore a deleted order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.dedupe import deduplicate_by_max
from orderloom.operators.frames import split_by_time_range
from orderloom.plans.silver import (
    ORDER_DETAIL_COLUMNS,
    cast_to_silver_schema,
    with_delivery_metrics,
)
from orderloom.plans.tables import open_tables
from orderloom.sources.merged import MergedTable, make_sql_reducer
from orderloom.sources.raw import read_raw
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

PRECEDENCE_COLUMNS = ("changed_at", "last_update_id")
DELETED_STATUS = "deleted"
SILVER_COLUMNS = (
    "order_id",
    *ORDER_DETAIL_COLUMNS,
    "purchase_date",
    "delivery_days",
    "on_time_flag",
)

# Relies on PRECEDENCE_COLUMNS directly following order_id in the stored schema.
_LATEST_VERSION_SQL = """
    SELECT order_id, kept.*
    FROM (SELECT order_id, max(struct(* EXCEPT (order_id))) AS kept FROM {rows} GROUP BY order_id)
"""


def get_update_status() -> Column:
    """Return the order ``status`` set by an update, treating deletion as a status."""
    return (
        F.when(F.col("is_deleted"), DELETED_STATUS)
        .otherwise(F.col("order_status"))
        .alias("status")
    )


def to_order_versions(updates: DataFrame) -> DataFrame:
    """Convert each update to an order version with silver column types."""
    versions = updates.withColumnRenamed("update_id", "last_update_id")
    return cast_to_silver_schema(
        versions.select(
            "order_id", *PRECEDENCE_COLUMNS, "is_deleted", *ORDER_DETAIL_COLUMNS
        ),
        "orders",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order, which may be a tombstone."""
    return deduplicate_by_max(versions, "order_id", PRECEDENCE_COLUMNS)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order in the change log."""
    return get_latest_versions(to_order_versions(updates.dropna(subset="order_id")))


class CurrentOrdersTable:
    """A stored orders table that merges change log batches idempotently and in any order.

    After each load or merge, the warehouse view ``name`` exposes the given ``columns`` of all non-deleted orders.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "silver_orders",
        columns: Sequence[str] = (*SILVER_COLUMNS, "last_update_id"),
    ):
        self._warehouse = warehouse
        self._name = name
        self._columns = columns
        self._table = MergedTable(
            warehouse.spark,
            warehouse.path(f"runs/{name}"),
            make_sql_reducer(_LATEST_VERSION_SQL),
        )

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with an export's silver orders, as initial versions that any update supersedes."""
        initial_versions = orders.select(
            "order_id",
            F.lit(None).cast("timestamp_ntz").alias("changed_at"),
            F.lit(None).cast("bigint").alias("last_update_id"),
            F.lit(False).alias("is_deleted"),
            *ORDER_DETAIL_COLUMNS,
        )
        self._table.replace(with_delivery_metrics(initial_versions))
        self._publish()

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Upsert a change log batch. The cost scales with the batch size, not the table size."""
        self._table.merge(
            with_delivery_metrics(to_order_versions(updates.dropna(subset="order_id"))),
            batch_id,
        )
        self._publish()

    def read(self) -> DataFrame:
        """Return the current, non-deleted orders."""
        return self._warehouse.attach(self._name)

    def _publish(self) -> None:
        latest_sql = _LATEST_VERSION_SQL.format(rows=self._table.unfolded_sql())
        select_list = ", ".join(self._columns)
        self._warehouse.publish_view(
            self._name, f"SELECT {select_list} FROM ({latest_sql}) WHERE NOT is_deleted"
        )


def split_by_arrival_time(updates: DataFrame, batch_count: int) -> list[DataFrame]:
    """Split the change log into consecutive, equal-length ``received_at`` intervals."""
    return split_by_time_range(updates, "received_at", batch_count)


def silver_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    batch_count: int = 2,
) -> DataFrame:
    """Store the exported orders as ``silver_orders``, merge the change log into it batch by batch, and return it."""
    orders = CurrentOrdersTable(get_or_create_warehouse(spark, warehouse))
    orders.load(
        open_tables(spark, data_dir, ignoring=["silver_orders"])["silver_orders"]
    )
    for batch in split_by_arrival_time(
        read_raw(spark, data_dir, "raw_order_updates"), batch_count
    ):
        orders.merge(batch)
    return orders.read()
