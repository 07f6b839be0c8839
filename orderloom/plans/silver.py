"""The silver layer: typed, deduplicated entities, with payments and reviews aggregated to order grain.

Values that fail to parse become null and the row is kept; ``quality.unreadable`` reports such values.
Deduplication is deterministic: rows sharing a key are ranked by their values, so a rerun keeps the same row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.functions.parsing import parse_columns
from orderloom.operators.dedupe import deduplicate_by_max, deduplicate_by_min
from orderloom.operators.joins import lookup
from orderloom.sources.raw import COLUMNS, PARSED_COLUMNS, SOURCE_COLUMNS

UNKNOWN_CATEGORY = "unknown"

# Non-key order columns, listed in the precedence used to rank duplicate orders.
ORDER_DETAIL_COLUMNS = SOURCE_COLUMNS["orders"][1:]


def cast_to_silver_schema(df: DataFrame, source: str) -> DataFrame:
    """Cast a source's columns to their silver types, regardless of inferred types. Extra columns pass through."""
    return parse_columns(df, COLUMNS[f"raw_{source}"] | PARSED_COLUMNS.get(source, {}))


def with_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Add ``purchase_date``, ``delivery_days`` and ``on_time_flag`` to typed orders.

    Delivery days are calendar days and may be negative. The flag compares timestamps, so a delivery during the
    estimated delivery day counts as late. It is null for undelivered orders, and 0 for deliveries with no estimate.
    """
    purchase_date = F.col("order_purchase_timestamp").cast("date")
    delivered_at = F.col("order_delivered_customer_date")
    is_on_time = F.coalesce(
        delivered_at <= F.col("order_estimated_delivery_date"), F.lit(False)
    )
    return orders.withColumns(
        {
            "purchase_date": purchase_date,
            "delivery_days": F.datediff(delivered_at.cast("date"), purchase_date),
            "on_time_flag": F.when(delivered_at.isNotNull(), is_on_time.cast("int")),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping one whole row each, with parsed timestamps and delivery metrics."""
    ranking_columns = [name for name in ORDER_DETAIL_COLUMNS if name in orders.columns]
    return with_delivery_metrics(
        deduplicate_by_min(
            cast_to_silver_schema(orders, "orders"), "order_id", ranking_columns
        )
    )


def clean_purchases(orders: DataFrame) -> DataFrame:
    """Return the customer, status, purchase timestamp and ``purchase_date`` of :func:`clean_orders` at half the cost.

    Duplicate orders are ranked by these columns first, so the other timestamps cannot affect them and are not read.
    """
    purchases = cast_to_silver_schema(
        orders.select(
            "order_id", "customer_id", "order_status", "order_purchase_timestamp"
        ),
        "orders",
    )
    return deduplicate_by_min(purchases, "order_id").withColumn(
        "purchase_date", F.col("order_purchase_timestamp").cast("date")
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Return all items with numeric price and freight. Duplicates are kept because each may be another unit sold."""
    return cast_to_silver_schema(items, "order_items")


def clean_translations(translations: DataFrame) -> DataFrame:
    """Return one ``category_english`` per translated category name, taking the minimum if there are several."""
    english_name = F.col("product_category_name_english")
    translated = cast_to_silver_schema(translations, "category_translation").filter(
        english_name.isNotNull()
    )
    return translated.groupBy("product_category_name").agg(
        F.min(english_name).alias("category_english")
    )


def clean_products(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return one row per product, with a numeric weight and its English category, defaulting to ``unknown``."""
    typed = cast_to_silver_schema(
        products.select("product_id", "product_category_name", "product_weight_g"),
        "products",
    )
    deduplicated = deduplicate_by_min(typed, "product_id")
    return lookup(
        deduplicated,
        clean_translations(translations),
        "product_category_name",
        "category_english",
    ).select(
        "product_id",
        "product_category_name",
        F.coalesce("category_english", F.lit(UNKNOWN_CATEGORY)).alias(
            "category_english"
        ),
        "product_weight_g",
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per customer id. The person behind it, ``customer_unique_id``, may have many of those."""
    projected = customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    return deduplicate_by_min(
        cast_to_silver_schema(projected, "customers"), "customer_id"
    )


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Return one row per seller, with city and state."""
    return deduplicate_by_min(
        cast_to_silver_schema(
            sellers.select("seller_id", "seller_city", "seller_state"), "sellers"
        ),
        "seller_id",
    )


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Return the total paid and the payment type count per order. The total includes duplicates and is net of refunds."""
    total_paid = total("payment_value")
    type_count = F.count_distinct("payment_type")
    by_order = cast_to_silver_schema(payments, "payments").groupBy("order_id")
    return by_order.agg(
        total_paid.alias("payment_value"), type_count.alias("payment_type_count")
    )


def select_dated_scores(reviews: DataFrame) -> DataFrame:
    """Select and cast the columns that rank an order's reviews: creation date first, then score."""
    return cast_to_silver_schema(
        reviews.select("order_id", "review_creation_date", "review_score"), "reviews"
    )


def latest_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the latest review score for each order, even if it is null. Ties on date go to the highest score."""
    return deduplicate_by_max(select_dated_scores(reviews), "order_id").drop(
        "review_creation_date"
    )
