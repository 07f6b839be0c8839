"""Filter a table by a set of keys, using predicate pushdown to avoid a full scan."""

from collections.abc import Callable, Collection, Sequence
from functools import cache
from itertools import batched, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import is_broadcastable, quoted
from orderloom.operators.joins import join_null_safe
from orderloom.operators.sieve import bloom_filter_contains
from orderloom.session import IN_FILTER_THRESHOLD_SETTING

# Maximum number of keys to list in IN filters. Affects how much data is scanned, not the result.
MAX_LISTED_KEYS = 10_000
# Maximum number of range predicates used for larger key sets.
MAX_KEY_RANGES = 64
_MAX_PREFIX_LENGTH = 64
# The initial prefix length is estimated from a sample. The groups are always computed from all keys.
_SAMPLED_KEYS_PER_GROUP = 10

# Inclusive (min, max) key bounds.
KeyRange = tuple[str, str]


def isin_null_safe(col_name: str, values: Collection[str | int | None]) -> Column:
    """Build an IN predicate in which None matches null. Supports partition and bucket pruning."""
    return _isin_chunked(col_name, values, max(len(values), 1))


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys_df`` on all of its columns, using null-safe equality.

    A join would scan the whole table, so a large table is filtered with an IN list when the key is a single string
    column with few enough values. If it is bucketed or sorted by that column, only matching buckets or pages are read.
    Filtering on thousands of keys is faster in a session with :data:`~orderloom.session.IN_FILTER_PUSHDOWN_DEFAULTS`.

    For larger key sets, the table is pre-filtered using :func:`compute_key_cover` and then semi-joined. Any number of
    time-ordered ids can therefore skip the older data in a sorted table. Random ids get no data skipping, but few
    non-matching rows are shuffled. ``keys_df`` is read several times and should be materialized.
    """
    return build_key_filter(keys_df)(df)


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`filter_by_keys` transform that computes its predicate once and can be reused across tables."""
    [(col_name, data_type), *other_cols] = keys_df.dtypes

    @cache
    def build_predicate() -> tuple[Column, bool]:
        """Return a predicate with no false negatives, and whether it also has no false positives."""
        chunk_size = max(
            int(keys_df.sparkSession.conf.get(IN_FILTER_THRESHOLD_SETTING)), 10
        )
        values = [
            row[0] for row in keys_df.distinct().limit(MAX_LISTED_KEYS + 1).collect()
        ]
        if len(values) <= MAX_LISTED_KEYS:
            return _isin_with_pushdown(col_name, values, chunk_size), True
        values, ranges = compute_key_cover(keys_df)
        is_covered = _is_in_ranges(col_name, ranges) | _isin_with_pushdown(
            col_name, values, chunk_size
        )
        return (
            is_covered
            if is_broadcastable(keys_df)
            else is_covered & bloom_filter_contains(col_name, keys_df)
        ), False

    def apply_filter(df: DataFrame) -> DataFrame:
        if not other_cols and data_type == "string" and not is_broadcastable(df):
            is_candidate, is_exact = build_predicate()
            df = df.filter(is_candidate)
            if is_exact:
                return df
        return join_null_safe(df, keys_df, keys_df.columns, "left_semi")

    return apply_filter


def compute_key_cover(
    keys_df: DataFrame,
    max_values: int = MAX_LISTED_KEYS,
    max_ranges: int = MAX_KEY_RANGES,
) -> tuple[list[str | None], list[KeyRange]]:
    """Cover all keys of one string column with at most ``max_values`` values and ``max_ranges`` ascending ranges.

    Keys are grouped by the longest prefix that yields few enough groups. Sequential ids collapse into a range, while an
    older outlier stays a single value and does not widen that range. Random ids yield ranges over the whole key space.
    """
    if max_values < 2 or max_ranges < 1:
        raise ValueError("A cover needs room for null, one more value and one range.")
    keys_df = keys_df.toDF("key")
    lengths = F.explode(
        F.sequence(F.lit(0), F.least(F.length("key"), F.lit(_MAX_PREFIX_LENGTH)))
    )
    prefix_count = F.approx_count_distinct(F.left("key", "length"), rsd=0.02).alias(
        "prefixes"
    )
    sample_df = keys_df.sample(
        min(_SAMPLED_KEYS_PER_GROUP * max_values / max(keys_df.count(), 1), 1.0), seed=0
    )
    estimates = (
        sample_df.withColumn("length", lengths)
        .groupBy("length")
        .agg(prefix_count)
        .collect()
    )
    length_cutoff = min(
        (length for length, count in estimates if count > max_values),
        default=_MAX_PREFIX_LENGTH + 1,
    )
    # The estimate may be too low, so fall back to shorter prefixes. The empty prefix always fits the limit.
    for length in reversed(range(max(length_cutoff, 1))):
        bounds_df = keys_df.groupBy(F.substring("key", 1, length)).agg(
            F.min("key"), F.max("key")
        )
        if len(groups := bounds_df.limit(max_values + 1).collect()) <= max_values:
            break
    ranges = _merge_ranges(
        sorted(
            (min_key, max_key) for _, min_key, max_key in groups if min_key != max_key
        ),
        max_ranges,
    )
    single_keys = (min_key for _, min_key, max_key in groups if min_key == max_key)
    return [
        key
        for key in single_keys
        if key is None or not any(low <= key <= high for low, high in ranges)
    ], ranges


def _merge_ranges(ranges: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge ascending ranges, keeping only the widest gaps. A shorter common prefix between bounds is a wider gap."""
    gaps_by_width = sorted(
        range(1, len(ranges)),
        key=lambda i: len(commonprefix([ranges[i - 1][1], ranges[i][0]])),
    )
    split_points = sorted({0, *gaps_by_width[: max_ranges - 1], len(ranges)})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def _is_in_ranges(col_name: str, ranges: Sequence[KeyRange]) -> Column:
    """Build a binary search predicate over ascending ranges, so that each row needs few comparisons."""
    key = quoted(col_name)

    def exclude_gaps(subranges: Sequence[KeyRange]) -> str:
        if len(subranges) == 1:
            return "true"
        lower = subranges[: len(subranges) // 2]
        upper = subranges[len(subranges) // 2 :]
        is_below = f"{key} <= {_to_sql_literal(lower[-1][1])}"
        is_above = f"{key} >= {_to_sql_literal(upper[0][0])}"
        return f"({is_below} AND {exclude_gaps(lower)} OR {is_above} AND {exclude_gaps(upper)})"

    if not ranges:
        return F.lit(False)
    is_in_bounds = f"{key} >= {_to_sql_literal(ranges[0][0])} AND {key} <= {_to_sql_literal(ranges[-1][1])}"
    return F.expr(f"{is_in_bounds} AND {exclude_gaps(ranges)}")


def _isin_with_pushdown(
    col_name: str, values: Collection[str | None], chunk_size: int
) -> Column:
    # The first predicate costs one hash lookup per row. The second can be pushed down to the file scan.
    return isin_null_safe(col_name, values) & _isin_chunked(
        col_name, values, chunk_size
    )


def _isin_chunked(
    col_name: str, values: Collection[str | int | None], chunk_size: int
) -> Column:
    chunks = batched(map(_to_sql_literal, sorted(set(values) - {None})), chunk_size)
    predicates = [
        f"{quoted(col_name)} IN ({', '.join(literals)})" for literals in chunks
    ]
    return F.expr(
        _combine_with_or(
            [*predicates, f"{quoted(col_name)} IS NULL"]
            if None in values
            else predicates
        )
    )


def _to_sql_literal(value: str | int) -> str:
    if isinstance(value, int):
        return str(value)
    # Hex-encode non-alphanumeric strings so that the literal does not depend on the session's escaping rules.
    return (
        f"'{value}'"
        if value.isalnum()
        else f"CAST(X'{value.encode().hex()}' AS STRING)"
    )


def _combine_with_or(predicates: list[str]) -> str:
    """Combine predicates with OR as a balanced tree, since a chain of thousands would overflow the stack."""
    if len(predicates) < 2:
        return predicates[0] if predicates else "false"
    return f"({_combine_with_or(predicates[: len(predicates) // 2])} OR {_combine_with_or(predicates[len(predicates) // 2 :])})"
