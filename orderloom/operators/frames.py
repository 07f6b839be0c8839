"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The size Spark reports for an input with no size statistics.
_UNKNOWN_SIZE = 2**63 - 1


def column(name: str) -> Column:
    """Reference a column by its exact name. Names from CSV headers may contain dots and backticks."""
    return F.col(quoted(name))


def quoted(name: str) -> str:
    """Quote a name or path as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_by_time_range(
    df: DataFrame, time_col: str, num_splits: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive time ranges of equal length. ``time_col`` must not contain nulls."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_time is None:
        return []
    # Pass boundaries as strings, since Spark would interpret a datetime in the system time zone.
    boundaries = (
        F.lit(str(min_time + (max_time - min_time) * step / num_splits))
        for step in range(1, num_splits)
    )
    boundary_filters = [
        F.lit(True),
        *(F.col(time_col) >= boundary.cast("timestamp_ntz") for boundary in boundaries),
        F.lit(False),
    ]
    return [df.filter(start & ~end) for start, end in pairwise(boundary_filters)]


def labels(spark: SparkSession, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Create a small DataFrame of literal rows, such as those a report must include even when its input is empty."""
    structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the plan's leaf nodes from statistics, or None if unknown. No data is scanned."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return size if size < _UNKNOWN_SIZE else None


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the plan's total input size is within the session's auto-broadcast threshold."""
    size = estimate_input_bytes(df)
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return size is not None and size <= threshold


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count before a fan-out, so AQE does not coalesce partitions by their current size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
