"""Deduplicate to one row per key, selected by value so the result is independent of row order and task retries.

Both operators are aggregations. Map-side partial aggregation means that a key with millions of duplicates shuffles
only one row per task. Null keys are treated as a single group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import quoted


def nulls_last_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in order, nulls last, for use with ``min``."""
    sort_fields = (
        f"{quoted(name)} IS NULL AS {quoted(f'_no_{name}')}, {quoted(name)}"
        for name in columns
    )
    return F.expr(f"struct({', '.join(sort_fields)})")


def deduplicate_by_min(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep the minimum row per key, ordered by the ``by`` columns and then the remaining columns, nulls last."""
    return _deduplicate(
        df, key, F.min(nulls_last_sort_key(_get_sort_columns(df, key, by)))
    )


def deduplicate_by_max(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Keep the maximum row per key, ordered by the ``by`` columns and then the remaining columns, nulls lowest."""
    return _deduplicate(
        df,
        key,
        F.expr(
            f"max(struct({', '.join(map(quoted, _get_sort_columns(df, key, by)))}))"
        ),
    )


def _get_sort_columns(df: DataFrame, key: str, by: Sequence[str]) -> list[str]:
    return [*by, *(name for name in df.columns if name != key and name not in by)]


def _deduplicate(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    select_exprs = (
        quoted(name) if name == key else f"_kept.{quoted(name)}" for name in df.columns
    )
    return df.groupBy(key).agg(agg_expr.alias("_kept")).selectExpr(*select_exprs)
