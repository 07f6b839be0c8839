"""Streaming jobs that consume the order change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.changes.orders import (
    PRECEDENCE_COLUMNS,
    CurrentOrdersTable,
    to_order_versions,
    get_update_status,
    get_latest_versions,
)
from orderloom.functions.orders import is_canceled_order
from orderloom.streaming.job import StreamJob, advance_state, deduplicate_stream

LATE_ARRIVAL_THRESHOLD = "1 HOUR"

_STATE_COLUMNS = (
    "order_id",
    "last_update_id",
    "changed_at",
    "customer_id",
    "order_status",
    "purchase_date",
    "delivery_days",
    "on_time_flag",
)
_SUM_COUNTS_SQL = "SELECT window_start, status, sum(updates) AS updates, sum(late_updates) AS late_updates FROM {rows} GROUP BY ALL"


class OrderState(StreamJob):
    """Maintains each order's current status and delivery metrics using only the change log."""

    name = "order_state"

    def changes(self) -> DataFrame:
        return self.arriving("raw_order_updates")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        CurrentOrdersTable(self.warehouse, self.name, _STATE_COLUMNS).merge(
            batch_df, batch_id
        )


class HourlyStatusCounts(StreamJob):
    """Counts total and late-arriving order updates by hourly window and status, deduplicating redelivered events."""

    name = "hourly_status_counts"

    def changes(self) -> DataFrame:
        is_late = F.col("received_at") > F.col("changed_at") + F.expr(
            f"INTERVAL {LATE_ARRIVAL_THRESHOLD}"
        )
        updates_df = self.arriving("raw_order_updates").select(
            "update_id",
            F.window("changed_at", "1 hour"),
            get_update_status(),
            is_late.alias("is_late"),
        )
        return deduplicate_stream(
            updates_df.withColumn("window_start", F.col("window.start")).drop("window")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.select(
            "window_start",
            "status",
            F.lit(1).alias("updates"),
            F.col("is_late").cast("int").alias("late_updates"),
        )
        if not self.merge_and_publish(counts_df, batch_id, _SUM_COUNTS_SQL):
            advance_state(batch_df)


class OverdueOrders(StreamJob):
    """Maintains open alerts in ``overdue_orders`` for undelivered orders past their estimated delivery date.

    Deadlines are checked against the maximum event time, never processing time, so replays produce the same alerts.
    Streaming state tracks each order's latest version. Only orders pending delivery are stored in the watchlist
    and re-evaluated as event time advances.
    """

    name = "overdue_orders"

    def changes(self) -> DataFrame:
        versions_df = to_order_versions(self.arriving("raw_order_updates"))
        # Also emit each update under a null sentinel key, whose latest version tracks the maximum event time.
        keyed_df = versions_df.withColumn(
            "order_id", F.explode(F.array("order_id", F.lit(None)))
        )
        is_pending = (
            ~F.col("is_deleted")
            & ~is_canceled_order()
            & F.isnull("order_delivered_customer_date")
        )
        due_date = F.when(is_pending, F.col("order_estimated_delivery_date"))
        return get_latest_versions(
            keyed_df.select(
                "order_id",
                *PRECEDENCE_COLUMNS,
                "order_status",
                due_date.alias("awaited_by"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.merged_table(self._still_watched, "_watchlist")
        if not table.rewrite(batch_df, batch_id):
            advance_state(batch_df)
        watchlist_df = table.read()
        max_event_time = (
            watchlist_df.filter(F.isnull("order_id")).select("changed_at").scalar()
        )
        alerts_df = watchlist_df.filter(
            F.isnotnull("order_id") & (F.col("awaited_by") < max_event_time)
        ).select(
            "order_id",
            "order_status",
            F.col("awaited_by").alias("order_estimated_delivery_date"),
            F.datediff(
                max_event_time.cast("date"), F.col("awaited_by").cast("date")
            ).alias("overdue_days"),
        )
        self.warehouse.replace(self.name, alerts_df)

    @staticmethod
    def _still_watched(versions_df: DataFrame) -> DataFrame:
        return get_latest_versions(versions_df).filter(
            F.isnotnull("awaited_by") | F.isnull("order_id")
        )
