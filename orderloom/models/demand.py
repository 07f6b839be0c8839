"""Forecast weekly units per category and report them alongside the actuals.

Weekly category sales are noisy, so the forecast is top-down. The level is the median of recent marketplace-wide weekly
totals, which is robust to promotional spikes. It is allocated to categories by their exponentially weighted share.
"""

import statistics
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize

DEFAULT_FIRST_WEEK = date(2024, 9, 30)

_LEVEL_WEEKS = 8
_SHARE_HALF_LIFE_WEEKS = 8


def forecast_demand(
    item_fact: DataFrame, first_week: date, horizon_weeks: int = 4
) -> DataFrame:
    """Return weekly actual and forecast units from ``first_week`` for each category with sales before that date."""
    week, units = F.col("week"), F.col("units")
    weekly_units = materialize(
        item_fact.dropna(subset=["purchase_date", "category_english"])
        .groupBy(
            "category_english",
            F.floor(F.datediff("purchase_date", F.lit(first_week)) / 7).alias("week"),
        )
        .agg(F.count("*").alias("units"))
    )

    def sum_week_units(week_offset: int) -> Column:
        return F.coalesce(F.sum(F.when(week == week_offset, units)), F.lit(0))

    weighted_units = F.sum(
        F.when(week < 0, units * F.pow(2, week / _SHARE_HALF_LIFE_WEEKS))
    )
    weighted_total, *recent_totals = weekly_units.agg(
        weighted_units, *map(sum_week_units, range(-_LEVEL_WEEKS, 0))
    ).first()
    scale_factor = (
        statistics.median(recent_totals) / weighted_total if weighted_total else 0.0
    )
    category_forecasts = weekly_units.groupBy("category_english").agg(
        (weighted_units * scale_factor).alias("forecast_items"),
        F.array(*map(sum_week_units, range(horizon_weeks))).alias("actuals"),
    )
    return (
        category_forecasts.dropna(subset="forecast_items")
        .select("*", F.posexplode("actuals").alias("ahead", "actual_items"))
        .withColumn("week_start", F.date_add(F.lit(first_week), 7 * F.col("ahead")))
        .select("category_english", "week_start", "actual_items", "forecast_items")
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = DEFAULT_FIRST_WEEK
) -> DataFrame:
    """Forecast four weeks of units per category from ``first_week`` (a Monday), using only earlier purchases."""
    return forecast_demand(
        open_tables(spark, data_dir).item_fact("purchase_date", "category_english"),
        first_week,
    )
