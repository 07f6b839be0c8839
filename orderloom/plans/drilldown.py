"""Drill-down queries for a few months or orders, whose cost does not grow with the amount of history.

The queries work on any table layout. They resolve the relevant months first, from the date dimension or the orders,
and push them down to the scan, so fact tables that are partitioned by month benefit from partition pruning.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import zero_if_null
from orderloom.operators.frames import union_by_name
from orderloom.operators.keys import filter_by_keys
from orderloom.operators.star import Dimension, star_join
from orderloom.plans import gold
from orderloom.plans.tables import Tables, open_tables
from orderloom.sources.scratch import materialize

# Each comparison period and its offset in months before the reporting month.
_COMPARISON_MONTH_OFFSETS = {"previous_month": 1, "previous_year": 12}
_ITEM_COLUMNS = tuple(
    name for name in gold.ITEM_FACT_COLUMNS if name not in gold.ORDER_FACT_COLUMNS
)


def month_close(
    spark: SparkSession, data_dir: str, month: str | None = None
) -> DataFrame:
    """Return one month's sales per category, with month-over-month and year-over-year growth.

    ``month`` is formatted as ``yyyy-MM`` and defaults to the latest month. Every category with sales in any of the
    three months is included, even the null category. Revenue is null if no priced items were sold. Growth is a
    fraction of the prior revenue, and is null unless that revenue is positive.
    """
    tables = open_tables(spark, data_dir)
    month = month or tables["gold_dim_date"].agg(F.max("YearMonth")).first()[0]
    months = (
        {
            lag: _subtract_months(month, lag)
            for lag in (0, *_COMPARISON_MONTH_OFFSETS.values())
        }
        if month
        else {}
    )
    items = tables.of_months(
        "gold_fact_order_items",
        months.values(),
        "order_id",
        "category_english",
        "price",
    )
    sales = items.groupBy("year_month", "category_english").agg(
        *gold.sales_aggregates(), F.count("*").alias("items")
    )

    def get_metric(name: str, lag: int = 0) -> Column:
        return F.max(F.when(F.col("year_month") == months.get(lag), F.col(name)))

    comparison_df = sales.groupBy("category_english").agg(
        get_metric("revenue").alias("revenue"),
        *(zero_if_null(get_metric(name)).alias(name) for name in ("orders", "items")),
        *(
            get_metric("revenue", lag).alias(f"{name}_revenue")
            for name, lag in _COMPARISON_MONTH_OFFSETS.items()
        ),
    )
    baselines = {
        f"growth_on_{name}": F.col(f"{name}_revenue")
        for name in _COMPARISON_MONTH_OFFSETS
    }
    growth = (
        F.when(prior > 0, F.try_divide("revenue", prior) - 1).alias(name)
        for name, prior in baselines.items()
    )
    return comparison_df.select(
        F.lit(months.get(0)).cast("string").alias("year_month"), "*", *growth
    )


def get_order_details(tables: Tables, order_ids: DataFrame) -> DataFrame:
    """Return one row per item for the given ``order_id`` values, with the columns of both fact tables.

    An order without items yields one row with null item columns. Items without a matching order have null order
    columns. IDs that are null, repeated or absent from both tables add no rows. Order-level amounts are repeated on
    every row of the order, so they must not be summed.
    """
    keys = materialize(order_ids.select("order_id").dropna().distinct())
    orders = materialize(filter_by_keys(tables["gold_orders_enriched"], keys))
    # Include the null month, because items without a matching order have no date.
    months = {
        None,
        *(
            row[0]
            for row in gold.with_month(orders).select("year_month").distinct().collect()
        ),
    }
    candidate_items = tables.of_months(
        "gold_fact_order_items", months, "order_id", *_ITEM_COLUMNS
    )
    items = materialize(filter_by_keys(candidate_items, keys))
    details = union_by_name(
        [
            star_join(items, [Dimension(orders, "order_id")]),
            orders.join(items, "order_id", "left_anti"),
        ]
    )
    return details.select(*gold.ORDER_FACT_COLUMNS, *_ITEM_COLUMNS)


def _subtract_months(month: str, count: int) -> str:
    month_start = datetime.strptime(month, "%Y-%m")
    year, month_index = divmod(
        12 * month_start.year + month_start.month - 1 - count, 12
    )
    return f"{year:04}-{month_index + 1:02}"
