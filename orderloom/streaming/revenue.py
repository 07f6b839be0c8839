"""Incrementally update the revenue mart from the order items stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import zero_if_null, total
from orderloom.operators.frames import is_broadcastable, union_by_name
from orderloom.operators.keys import filter_by_keys
from orderloom.plans.silver import clean_items
from orderloom.plans.tables import Tables
from orderloom.sources.raw import MAX_BYTES_PER_BATCH
from orderloom.sources.scratch import cached, materialize
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.job import StreamJob, advance_state, deduplicate_stream

# Streaming joins get no AQE skew handling. Unless products are broadcast, salt the join key into this many buckets.
_PRODUCT_SALT_BUCKETS = 16


class CategoryMonthRevenue(StreamJob):
    """Maintains revenue, exact distinct order counts and item counts by month and category.

    Revenue and item counts are additive across batches. Stateful deduplication counts each (order, category) pair
    only in the first batch that contains it, so earlier batches' input is never rescanned.
    """

    name = "category_month_revenue"

    def __init__(
        self,
        warehouse: Warehouse,
        inbox: str,
        tables: Tables,
        max_batch_bytes: int = MAX_BYTES_PER_BATCH,
    ):
        """Snapshot the product categories from ``tables``. Orders are looked up there for each batch."""
        super().__init__(warehouse, inbox, max_batch_bytes)
        self._tables = tables
        self._categories = materialize(
            tables["silver_products"].select("product_id", "category_english")
        )
        self._mart = self.merged_table(
            lambda df: _aggregate_category_metrics(df, "year_month")
        )

    def changes(self) -> DataFrame:
        items_df = self._with_category(clean_items(self.arriving("raw_order_items")))
        sales_df = items_df.select(
            "order_id",
            "category_english",
            F.col("price").alias("revenue"),
            F.lit(1).alias("items"),
        )
        new_pairs_df = deduplicate_stream(
            items_df.select("order_id", "category_english").dropna(subset="order_id")
        )
        return union_by_name([sales_df, new_pairs_df.withColumn("orders", F.lit(1))])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_category_metrics(batch_df, "order_id")) as metrics_df:
            advance_state(metrics_df)
            orders_df = filter_by_keys(
                self._tables.purchases(), metrics_df.select("order_id")
            )
            enriched_df = metrics_df.join(
                orders_df.select("order_id", year_month("purchase_date")),
                "order_id",
                "left",
            )
            self._mart.rewrite(enriched_df.drop("order_id"), batch_id)
        self.warehouse.publish_view(self.name, self._mart.unfolded_sql())

    def _with_category(self, items_df: DataFrame) -> DataFrame:
        if is_broadcastable(self._categories):
            return items_df.join(F.broadcast(self._categories), "product_id", "left")
        salted_df = items_df.withColumn(
            "salt", F.pmod(F.hash(*items_df.columns), F.lit(_PRODUCT_SALT_BUCKETS))
        )
        replicated_df = self._categories.withColumn(
            "salt", F.explode(F.lit(list(range(_PRODUCT_SALT_BUCKETS))))
        )
        return salted_df.join(replicated_df, ["product_id", "salt"], "left")


def _aggregate_category_metrics(df: DataFrame, group_key: str) -> DataFrame:
    count_exprs = (
        zero_if_null(F.sum(name)).alias(name) for name in ("orders", "items")
    )
    return df.groupBy(group_key, "category_english").agg(
        total("revenue").alias("revenue"), *count_exprs
    )
