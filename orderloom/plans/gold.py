"""The gold layer: a date dimension, fact tables at two grains, and marts.

Price and freight are at item grain; payments, reviews and delivery are at order grain. Each grain has its own
fact table, so that no order-level amount is repeated per item. Rows are not filtered by status, and an unmatched
foreign key produces nulls instead of dropping the row.

Spark executes a left join even if none of its columns is used. The fact builders therefore take their lookup tables
as optional arguments: omitting one skips the join and leaves out its columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import total
from orderloom.operators.star import Dimension, star_join

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "purchase_date",
    "product_id",
    "category_english",
    "seller_id",
    "seller_state",
    "customer_id",
    "customer_state",
    "price",
    "freight_value",
)

ORDER_FACT_COLUMNS = (
    "customer_id",
    "order_id",
    "purchase_date",
    "order_status",
    "delivery_days",
    "on_time_flag",
    "order_revenue",
    "order_freight",
    "item_count",
    "payment_value",
    "payment_type_count",
    "review_score",
    "customer_state",
)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first purchase to the last, or no rows if no order has a date."""
    date_range = orders.agg(
        F.sequence(F.min("purchase_date"), F.max("purchase_date")).alias("days")
    )
    return date_range.select(F.explode("days").alias("Date")).select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("MonthNo"),
        F.monthname("Date").alias("Month"),
        year_month("Date").alias("YearMonth"),
        F.format_string("Q%d", F.quarter("Date")).alias("Quarter"),
    )


def item_fact(
    items: DataFrame,
    orders: DataFrame | None = None,
    products: DataFrame | None = None,
    customers: DataFrame | None = None,
    sellers: DataFrame | None = None,
) -> DataFrame:
    """Return one fact row per item row. The category is null for a missing product and ``unknown`` if untranslated."""
    # Join orders and their customers last, because orders widen the rows the most.
    dimensions = [
        *_optional_dimension(products, "product_id", "category_english"),
        *_optional_dimension(sellers, "seller_id", "seller_state"),
        *_optional_dimension(orders, "order_id", "purchase_date", "customer_id"),
        *_optional_dimension(
            None if orders is None else customers, "customer_id", "customer_state"
        ),
    ]
    return _select_existing_columns(star_join(items, dimensions), ITEM_FACT_COLUMNS)


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate items by order ID into revenue (excluding freight), freight and item count."""
    return items.groupBy("order_id").agg(
        total("price").alias("order_revenue"),
        total("freight_value").alias("order_freight"),
        F.count("*").alias("item_count"),
    )


def order_fact(
    orders: DataFrame,
    items: DataFrame | None = None,
    payments: DataFrame | None = None,
    reviews: DataFrame | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Return one fact row per order. Missing items, payments or reviews produce nulls, not zeros."""
    fact = _select_existing_columns(orders, ORDER_FACT_COLUMNS)
    # All inputs have one row per order, so these joins cannot skew, and they share the same partitioning.
    for order_level_df in (
        None if items is None else item_totals(items),
        payments,
        reviews,
    ):
        if order_level_df is not None:
            fact = fact.join(order_level_df, "order_id", "left")
    enriched_df = star_join(
        fact,
        _optional_dimension(customers, "customer_id", "customer_state"),
        keys_from=orders,
    )
    return _select_existing_columns(enriched_df, ORDER_FACT_COLUMNS)


def order_lines(items: DataFrame, *order_columns: str) -> DataFrame:
    """Aggregate items by order and category, keeping the given order-level columns.

    An order has few lines regardless of its item count, and a category's line count equals its distinct order count.
    """
    return items.groupBy("order_id", "category_english", *order_columns).agg(
        total("price").alias("revenue"),
        total("freight_value").alias("freight"),
        F.count("*").alias("items"),
    )


def revenue_by_category_month(lines: DataFrame) -> DataFrame:
    """Aggregate order lines into revenue, distinct orders and items by month and category, keeping null groups."""
    return lines.groupBy("year_month", "category_english").agg(
        total("revenue").alias("revenue"),
        F.count("order_id").alias("orders"),
        F.sum("items").alias("items"),
    )


def seller_performance(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Return revenue, distinct order count and mean item price for each seller that has items."""
    mean_price = F.try_divide(total("price"), F.count("price"))
    totals = items.groupBy("seller_id").agg(
        *sales_aggregates(), mean_price.alias("avg_item_price")
    )
    return totals.join(sellers, "seller_id", "left").select(
        "seller_id", "seller_state", "revenue", "orders", "avg_item_price"
    )


def sales_aggregates() -> tuple[Column, Column]:
    """Return aggregate expressions over items: ``revenue`` (price excluding freight) and distinct ``orders``."""
    return total("price").alias("revenue"), F.count_distinct("order_id").alias("orders")


def with_month(fact: DataFrame) -> DataFrame:
    """Add ``year_month`` if it is missing. An existing partition column is kept so that filters can prune on it."""
    return (
        fact
        if "year_month" in fact.columns
        else fact.select("*", year_month("purchase_date"))
    )


def _optional_dimension(
    df: DataFrame | None, join_key: str, *columns: str
) -> list[Dimension]:
    return (
        [] if df is None else [Dimension(df.selectExpr(join_key, *columns), join_key)]
    )


def _select_existing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(*(name for name in columns if name in df.columns))
