"""Convert a log of observations into validity periods, as in a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.ordered import build_ordered_groups


def collapse_into_periods(
    df: DataFrame, key: str, value_col: str, time_col: str, tiebreaker_col: str
) -> DataFrame:
    """Merge each key's consecutive rows with the same ``value_col`` into one period, using null-safe equality.

    Rows are ordered by ``time_col`` and then ``tiebreaker_col``, which together must be unique per key. Returns the
    key, a 1-based ``version``, the value, ``valid_from``, ``valid_to`` (the next period's start, null for the last)
    and ``row_count``.
    """
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    current_value = F.struct(value_col)
    starts_period = ~current_value.eqNullSafe(F.col("_previous"))
    versioned_df = (
        build_ordered_groups(
            df.select(key, value_col, time_col, tiebreaker_col),
            [key],
            [time_col, tiebreaker_col],
        )
        .with_previous("_previous", current_value)
        .with_running_sum("version", starts_period.cast("int"))
        .to_frame()
    )

    # A row that starts a new period also closes the previous one, so it is emitted once for each.
    ends_previous = starts_period & F.col("_previous").isNotNull()
    end_flags = F.when(ends_previous, F.array(F.lit(False), F.lit(True))).otherwise(
        F.array(F.lit(False))
    )
    is_end = F.col("_is_end")
    return (
        versioned_df.withColumn("_is_end", F.explode(end_flags))
        .groupBy(
            key,
            (F.col("version") - is_end.cast("int")).cast("int").alias("version"),
            F.when(is_end, F.col("_previous")[value_col])
            .otherwise(F.col(value_col))
            .alias(value_col),
        )
        .agg(
            F.min(time_col).alias("valid_from"),
            F.max(F.when(is_end, F.col(time_col))).alias("valid_to"),
            F.count_if(~is_end).alias("row_count"),
        )
    )
