"""Reconciliation checks for fact totals, payments and category translations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import zero_if_null, round_money, to_cents, total
from orderloom.operators.frames import union_by_name
from orderloom.operators.joins import lookup
from orderloom.plans import silver
from orderloom.plans.tables import open_tables

# Differences up to this amount are treated as rounding errors and are not reported.
TOLERANCE_CENTS = 1


def reconcile_facts(item_fact: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Compare monthly item counts and revenue across both fact tables, counting orphan items and empty orders."""
    item_totals = (
        item_fact.groupBy("order_id", year_month("purchase_date"))
        .agg(F.count("*").alias("rows"), total("price").alias("price"))
        .join(
            order_fact.select("order_id", F.lit(True).alias("is_known")),
            "order_id",
            "left",
        )
    )
    order_totals = order_fact.select(
        year_month("purchase_date"),
        "item_count",
        "order_revenue",
        F.isnull("item_count").alias("is_empty"),
    )
    return (
        union_by_name([item_totals, order_totals])
        .groupBy("year_month")
        .agg(
            zero_if_null(F.sum("rows")).alias("item_fact_items"),
            round_money(zero_if_null(total("price"))).alias("item_fact_revenue"),
            zero_if_null(F.sum("item_count")).alias("order_fact_items"),
            round_money(zero_if_null(total("order_revenue"))).alias(
                "order_fact_revenue"
            ),
            zero_if_null(F.sum(F.when(F.isnull("is_known"), F.col("rows")))).alias(
                "orphan_items"
            ),
            F.count_if("is_empty").alias("orders_without_items"),
        )
    )


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the item and order facts, whose totals differ because only the item fact includes orphan items."""
    tables = open_tables(spark, data_dir)
    return reconcile_facts(
        tables.item_fact("order_id", "purchase_date", "price"),
        tables.order_fact("order_id", "purchase_date", "item_count", "order_revenue"),
    )


def mispaid_orders(order_fact: DataFrame) -> DataFrame:
    """Return orders whose payments differ from price plus freight, with amounts in cents and the likely reason."""
    difference = F.col("paid_cents") - F.col("billed_cents")
    mismatch_reason = (
        F.when(F.isnull("item_count"), "no_items")
        .when(F.isnull("payment_value"), "no_payment")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    order_amounts = order_fact.dropna(subset="order_id").withColumns(
        {
            "billed_cents": to_cents(
                zero_if_null("order_revenue") + zero_if_null("order_freight")
            ),
            "paid_cents": to_cents(zero_if_null("payment_value")),
        }
    )
    return order_amounts.filter(F.abs(difference) > TOLERANCE_CENTS).select(
        "order_id",
        "order_status",
        "billed_cents",
        "paid_cents",
        difference.alias("difference_cents"),
        mismatch_reason.alias("finding"),
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders whose paid amount differs from the billed amount."""
    columns = (
        "order_id",
        "order_status",
        "order_revenue",
        "order_freight",
        "item_count",
        "payment_value",
    )
    return mispaid_orders(open_tables(spark, data_dir).order_fact(*columns))


def find_missing_translations(
    products: DataFrame, translations: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the product count, item count and revenue for each untranslated category."""
    sales = items.groupBy("product_id").agg(
        F.count("*").alias("items"), total("price").alias("revenue")
    )
    # A category can legitimately translate to "unknown", so filtering on the label alone is not enough.
    candidates = products.filter(F.col("category_english") == silver.UNKNOWN_CATEGORY)
    untranslated = lookup(
        candidates,
        silver.clean_translations(translations),
        "product_category_name",
        how="left_anti",
    )
    return (
        untranslated.join(sales, "product_id", "left")
        .groupBy("product_category_name")
        .agg(
            F.count("*").alias("products"),
            zero_if_null(F.sum("items")).alias("items"),
            total("revenue").alias("revenue"),
        )
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories missing from the translation table and the revenue each contributes to ``unknown``."""
    tables = open_tables(spark, data_dir)
    return find_missing_translations(
        tables["silver_products"],
        tables.raw("category_translation"),
        tables["silver_order_items"],
    )
