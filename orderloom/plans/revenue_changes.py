"""Incrementally update the revenue mart from changed orders, without rescanning the affected months.

Distinct order counts are additive across whole orders, but not across items. As long as all items of an order are
replaced together, a group's new metrics equal its old metrics, minus the removed items', plus the added items'.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.money import total
from orderloom.operators.frames import union_by_name
from orderloom.operators.keys import isin_null_safe, filter_by_keys
from orderloom.plans import gold
from orderloom.sources.scratch import Materializer, materialize

_GROUP_KEYS = ("year_month", "category_english")
_METRIC_COLUMNS = ("revenue", "orders", "items")

# Trust a revenue subtraction only if the operands are small enough for cent precision and the result is not near zero.
_MAX_EXACT_REVENUE = 1e12
_MIN_REMAINING_SHARE = 1e-5
_HALF_CENT = 0.005


class MartChange(NamedTuple):
    """The keys of the affected ``groups``, and the updated ``rows`` for those that still have items."""

    groups: DataFrame
    rows: DataFrame


def compute_revenue_change(
    mart: DataFrame,
    removed: DataFrame,
    added: DataFrame,
    fact: DataFrame,
    materializer: Materializer = materialize,
) -> MartChange:
    """Compute the update to a previously up-to-date ``mart`` after all item fact rows of some orders were replaced.

    The updated ``fact`` is read only to recompute groups where subtraction is unreliable: the remaining revenue is
    near zero (it could be 0, or all prices could be null), or a huge or non-finite price causes precision loss.
    """
    retractions = _aggregate_revenue(removed).select(
        *_GROUP_KEYS, *(F.negative(name).alias(name) for name in _METRIC_COLUMNS)
    )
    deltas = materializer(
        union_by_name(
            [
                retractions.withColumn("lost_revenue", F.col("revenue")),
                _aggregate_revenue(added),
            ]
        )
    )
    revenue = total("revenue")
    max_abs_revenue = F.max(F.abs("revenue"))
    is_exact = (max_abs_revenue < _MAX_EXACT_REVENUE) & (
        F.abs(revenue) > _MIN_REMAINING_SHARE * max_abs_revenue + _HALF_CENT
    )
    is_reliable = (F.sum("items") == 0) | (F.count("lost_revenue") == 0) | is_exact
    sums = (
        revenue.alias("revenue"),
        F.sum("orders").alias("orders"),
        F.sum("items").alias("items"),
    )
    mart_with_deltas = union_by_name(
        [filter_by_keys(mart, deltas.select(*_GROUP_KEYS)), deltas]
    )
    adjusted = materializer(
        mart_with_deltas.groupBy(*_GROUP_KEYS).agg(
            is_reliable.alias("is_settled"), *sums
        )
    )

    updated_rows = adjusted.filter("is_settled AND items > 0").drop("is_settled")
    groups_to_recompute = adjusted.filter("NOT is_settled").select(*_GROUP_KEYS)
    if months := {
        row[0] for row in groups_to_recompute.select("year_month").distinct().collect()
    }:
        items_in_months = gold.with_month(fact).filter(
            isin_null_safe("year_month", months)
        )
        updated_rows = updated_rows.unionByName(
            _aggregate_revenue(filter_by_keys(items_in_months, groups_to_recompute))
        )
    return MartChange(adjusted.select(*_GROUP_KEYS), updated_rows)


def _aggregate_revenue(items: DataFrame) -> DataFrame:
    return gold.revenue_by_category_month(
        gold.order_lines(gold.with_month(items), "year_month")
    )
