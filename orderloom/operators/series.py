"""Gap filling for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Give each group a row for every integer step from ``first`` to ``last``, defaulting to the group's own range.

    ``df`` must have at most one row per group and step, and none outside the range. Added rows are null in all other
    columns. Each row is exploded to fill the gap after it, which avoids a calendar join. A step is a day or a month,
    which bounds the size of a group.
    """
    current_step = F.col(step_col)
    window = Window.partitionBy(*keys).orderBy(step_col)
    start = (
        current_step
        if first is None
        else F.when(F.lag(step_col).over(window).isNull(), first).otherwise(
            current_step
        )
    )
    end = F.coalesce(
        F.lead(step_col).over(window) - 1, current_step if last is None else last
    )
    exploded_df = df.withColumn("_steps", F.sequence(start, end)).withColumn(
        "_step", F.explode("_steps")
    )
    values = (
        F.when(F.col("_step") == current_step, F.col(name)).alias(name)
        for name in df.drop(*keys, step_col).columns
    )
    return exploded_df.select(*keys, F.col("_step").alias(step_col), *values)
