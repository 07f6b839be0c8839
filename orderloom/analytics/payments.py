"""Payment method mix and allocation of payments to sellers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import year_month
from orderloom.functions.money import zero_if_null, divide_if_positive, to_cents, total
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.plans.silver import cast_to_silver_schema
from orderloom.plans.tables import open_tables


def aggregate_payments_by_month_and_type(
    payments: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute payment and order counts, value, monthly share and mean installments by purchase month and type."""
    paid = F.col("paid")
    totals = (
        lookup(payments, orders, "order_id", "purchase_date")
        .groupBy(year_month("purchase_date"), "payment_type")
        .agg(
            F.count("*").alias("payments"),
            F.count_distinct("order_id").alias("orders"),
            total("payment_value").alias("paid"),
            F.avg("payment_installments").alias("avg_installments"),
        )
    )
    share = divide_if_positive(paid, total(paid, over=Window.partitionBy("year_month")))
    return totals.select(
        *totals.drop("avg_installments").columns,
        share.alias("paid_share"),
        "avg_installments"
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly breakdown of payments by type."""
    tables = open_tables(spark, data_dir)
    return aggregate_payments_by_month_and_type(
        cast_to_silver_schema(tables.raw("payments"), "payments"), tables.purchases()
    )


def allocate_payments_to_sellers(
    items: DataFrame, order_payments: DataFrame
) -> DataFrame:
    """Allocate each order's payment to its sellers pro rata by price plus freight, preserving the total to the cent.

    Uses the largest remainder method in integer arithmetic: shares are rounded down and leftover cents go to the
    largest remainders. If all sellers in an order have zero weight, the payment is split equally.
    """
    weight = F.greatest(
        to_cents(zero_if_null(total("price")) + zero_if_null(total("freight_value"))),
        F.lit(0),
    )
    weights = (
        items.dropna(subset="order_id")
        .groupBy("order_id", "seller_id")
        .agg(weight.alias("weight_cents"))
    )
    orders = (
        weights.groupBy("order_id")
        .agg(F.sum("weight_cents").alias("total_weight"), F.count("*").alias("sellers"))
        .join(order_payments.dropna(subset="payment_value"), "order_id")
        .withColumn("order_cents", to_cents(F.col("payment_value")))
    )
    is_weighted = F.col("total_weight") > 0
    effective_weight = F.when(is_weighted, F.col("weight_cents")).otherwise(1)
    denominator = F.when(is_weighted, F.col("total_weight")).otherwise(F.col("sellers"))
    numerator = F.col("order_cents").cast("decimal(19, 0)") * effective_weight
    shares = lookup(
        weights,
        orders,
        "order_id",
        "total_weight",
        "sellers",
        "order_cents",
        how="inner",
    ).select(
        "order_id",
        "seller_id",
        "weight_cents",
        "order_cents",
        F.pmod(numerator, denominator).cast("bigint").alias("remainder"),
        F.call_function(
            "div", numerator - F.pmod(numerator, denominator), denominator
        ).alias("floor_cents"),
    )
    ranked = (
        build_ordered_groups(
            shares,
            ["order_id"],
            [F.negative("remainder"), F.isnull("seller_id"), "seller_id"],
        )
        .with_running_sum("place", F.lit(1))
        .with_total("handed_out", F.col("floor_cents"))
        .to_frame()
    )
    extra_cent = (F.col("place") <= F.col("order_cents") - F.col("handed_out")).cast(
        "int"
    )
    paid_cents = F.col("floor_cents") + extra_cent
    return ranked.select(
        "order_id", "seller_id", "weight_cents", paid_cents.alias("paid_cents")
    )


def seller_payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order's payment among its sellers so that the shares sum exactly to the amount paid."""
    tables = open_tables(spark, data_dir)
    return allocate_payments_to_sellers(
        tables["silver_order_items"], tables["silver_payments"]
    )
