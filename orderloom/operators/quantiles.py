"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordered import build_ordered_groups


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count``, ``mean`` and one column per named quantile for each group, ignoring null values.

    Quantile q of n sorted values is the value at zero-based position q * (n - 1), interpolated linearly.
    Spark's ``percentile`` gives the same result, but holds all distinct values of a group in one task's memory. Here
    value frequencies are computed first, and cumulative counts locate the two values around each position.
    """
    frequency = F.col("_copies")
    counts_df = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_copies"))
    )
    cumulative_df = (
        build_ordered_groups(counts_df, keys, [value_col])
        .with_running_sum("_through", frequency)
        .with_total("value_count", frequency)
        .to_frame()
    )

    def get_value_at(position: Column) -> Column:
        return F.max(
            F.when(F.col("_through") - frequency <= position, F.col(value_col))
        )

    def interpolate_quantile(q: float) -> Column:
        position = (F.col("value_count") - 1) * q
        weight = F.max(position - F.floor(position))
        lower = get_value_at(F.floor(position))
        upper = get_value_at(F.ceil(position))
        return F.when(lower == upper, lower).otherwise(
            (1 - weight) * lower + weight * upper
        )

    return cumulative_df.groupBy(*keys).agg(
        F.sum(frequency).alias("value_count"),
        (F.sum(F.col(value_col) * frequency) / F.sum(frequency)).alias("mean"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
