"""Audits of the primary and foreign key constraints that the sources should satisfy but do not enforce."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import zero_if_null
from orderloom.operators.frames import union_by_name
from orderloom.plans.tables import open_tables

# Each source's primary key: a string column, plus a sequence number for the two composite keys.
PRIMARY_KEYS = {
    "orders": ("order_id",),
    "customers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
    "order_items": ("order_id", "order_item_id"),
    "payments": ("order_id", "payment_sequential"),
}


class ForeignKey(NamedTuple):
    """A column of a child source that references a column of a parent source."""

    child: str
    column: str
    parent: str
    parent_column: str


FOREIGN_KEYS = (
    ForeignKey("order_items", "order_id", "orders", "order_id"),
    ForeignKey("payments", "order_id", "orders", "order_id"),
    ForeignKey("reviews", "order_id", "orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("orders", "customer_id", "customers", "customer_id"),
    ForeignKey(
        "products",
        "product_category_name",
        "category_translation",
        "product_category_name",
    ),
    ForeignKey(
        "customers",
        "customer_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
    ForeignKey(
        "sellers",
        "seller_zip_code_prefix",
        "geolocation",
        "geolocation_zip_code_prefix",
    ),
)


def repeated_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and ``version_count`` (the number of distinct rows)."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_counts = distinct_rows.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("version_count")
    )
    return key_counts.filter(F.col("row_count") > 1)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in the sources. One version means harmless exact duplicates; more mean conflicting rows."""
    tables = open_tables(spark, data_dir)
    audits = (
        repeated_keys(tables.raw(source), key_columns)
        .withColumnsRenamed(dict(zip(key_columns, ("key_text", "key_number"))))
        .withColumn("source_table", F.lit(f"raw_{source}"))
        for source, key_columns in PRIMARY_KEYS.items()
    )
    return union_by_name(audits).select(
        "source_table", "key_text", "key_number", "row_count", "version_count"
    )


def link_integrity(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row of referential integrity metrics for two single-column DataFrames of keys.

    The two sides are unioned and aggregated by key instead of joined. Duplicate parent keys then cause no fan-out,
    and partial aggregation reduces a hot key to one row per task.
    """
    children = child_keys.toDF("key").withColumn("is_child", F.lit(True))
    parents = parent_keys.toDF("key").dropna().withColumn("is_child", F.lit(False))
    key_stats = (
        children.unionByName(parents)
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.bool_and("is_child").alias("lacks_parent"),
        )
    )
    child_count = F.col("children")
    is_orphan = F.col("key").isNotNull() & F.col("lacks_parent")
    return key_stats.agg(
        zero_if_null(F.sum(child_count)).alias("child_rows"),
        zero_if_null(F.sum(F.when(F.col("key").isNull(), child_count))).alias(
            "null_rows"
        ),
        zero_if_null(F.sum(F.when(is_orphan, child_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
        F.count_if(child_count == 0).alias("unused_parent_keys"),
    )


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null keys, orphan keys and unreferenced parent keys for each foreign key in the sources."""
    tables = open_tables(spark, data_dir)

    def audit_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        child_keys = tables.raw(foreign_key.child).select(foreign_key.column)
        parent_keys = tables.raw(foreign_key.parent).select(foreign_key.parent_column)
        return link_integrity(child_keys, parent_keys).select(
            F.lit(f"raw_{foreign_key.child}").alias("child_table"),
            F.lit(foreign_key.column).alias("child_column"),
            "*",
        )

    return union_by_name(map(audit_foreign_key, FOREIGN_KEYS))
