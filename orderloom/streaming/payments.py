"""Match orders to payments regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total_sql
from orderloom.operators.dedupe import nulls_last_sort_key
from orderloom.operators.frames import union_by_name
from orderloom.plans.silver import cast_to_silver_schema
from orderloom.streaming.job import StreamJob

_AGGREGATE_BY_ORDER_SQL = f"""
    SELECT order_id, min(`order`) AS `order`, sum(payment_rows) AS payment_rows,
           {total_sql("payment_value")} AS payment_value
    FROM {{rows}} GROUP BY order_id
"""
_OUTPUT_COLUMNS_SQL = """
    order_id,
    CASE WHEN `order` IS NULL THEN 'awaiting_order' WHEN payment_rows = 0 THEN 'awaiting_payment' ELSE 'matched' END
        AS match_state,
    `order`.order_status, date(`order`.order_purchase_timestamp) AS purchase_date, payment_rows, payment_value
"""


class OrderPaymentMatch(StreamJob):
    """Tracks the match state, order status, purchase date and total paid for each order ID in either stream.

    A stream-stream join would require a time bound, and duplicate order rows would fan out payments.
    Unioning the streams and aggregating by order ID avoids both problems.
    """

    name = "order_payment_match"

    def changes(self) -> DataFrame:
        orders_df = cast_to_silver_schema(self.arriving("raw_orders"), "orders").select(
            "order_id",
            nulls_last_sort_key(
                ["customer_id", "order_status", "order_purchase_timestamp"]
            ).alias("order"),
            F.lit(0).alias("payment_rows"),
        )
        payments_df = cast_to_silver_schema(
            self.arriving("raw_payments"), "payments"
        ).select("order_id", F.lit(1).alias("payment_rows"), "payment_value")
        return union_by_name([orders_df, payments_df]).dropna(subset="order_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.merge_and_publish(
            batch_df, batch_id, _AGGREGATE_BY_ORDER_SQL, _OUTPUT_COLUMNS_SQL
        )
