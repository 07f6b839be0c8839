"""Join a fact table to its dimensions when any join key may be heavily skewed.

One pass over the fact table finds the hot keys of all dimensions. The few dimension rows for those keys are broadcast,
and all other rows are joined on the dimension's unsalted key. A dimension that is bucketed by its key, or was just
deduplicated by it, is therefore not shuffled, and none of its rows are replicated.

The fact table is shuffled once per large dimension, and most of its bytes are ids. The shuffle codec cannot compress
hexadecimal digests, so these ids are packed as binary, except in the join that uses them as its key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import (
    column,
    estimate_input_bytes,
    is_broadcastable,
    quoted,
    get_shuffle_partitions,
)
from orderloom.operators.keys import isin_null_safe
from orderloom.sources.scratch import materialize, materialize_counted

# A key is hot if its rows exceed both half an average shuffle partition and this share of all rows.
_MIN_HOT_SHARE = 1 / 5000
# Approximate number of rows sampled for a key at the hot threshold. The sample affects partitioning, not the result.
_SAMPLED_ROWS_PER_HOT_KEY = 40
_ASSUMED_BYTES_PER_ROW = 50
_MAX_HASHED_BYTES = 32 << 20
# Number of salt values: far more than the number of partitions, but only two bytes per row.
_SCATTER_KEY_COUNT = 1 << 16
_ORIGIN = "_star_origin"
_ASIDE = "_star_aside"
_PACKED = "_star_packed_"


class Dimension(NamedTuple):
    """A dimension table. ``rows`` holds a unique string or integer ``key`` and the attribute columns to add."""

    rows: DataFrame
    key: str


def star_join(
    fact_df: DataFrame,
    dimensions: Sequence[Dimension],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left-join the dimensions in order. No fact row is dropped or duplicated, and null keys never match.

    Each join key is a column of the fact table or of an earlier dimension. A dimension whose inputs are within the
    session's broadcast threshold is broadcast in full, and if all are, nothing is read before the join runs. Otherwise
    the fact table and each dimension are scanned at most one extra time, reading only their joined columns. Pass
    ``keys_from`` to sample it instead of the fact table, if it is a cheaper source of the same keys.
    """
    large_dim_keys = [
        dimension.key
        for dimension in dimensions
        if not is_broadcastable(dimension.rows)
    ]
    sample_df, hot_keys = (
        _find_hot_keys(
            fact_df if keys_from is None else keys_from, dimensions, large_dim_keys
        )
        if large_dim_keys
        else (None, {})
    )
    join_keys = [key for _, key in dimensions]
    packed_cols = []
    # A retried task reads the same rows, so the partition id is a stable salt that spreads even exact duplicates.
    salt = F.xxhash64(
        F.spark_partition_id(),
        *(column(key) for key in join_keys if key in fact_df.columns),
    )
    joined_df = (
        fact_df.withColumn(_ORIGIN, F.pmod(salt, F.lit(_SCATTER_KEY_COUNT)))
        if hot_keys
        else fact_df
    )
    for dim_df, key in dimensions:
        if key in packed_cols:
            joined_df = _unpack_hex_columns(joined_df, [key])
            packed_cols.remove(key)
        if key in large_dim_keys:
            pack_candidates = {*fact_df.columns, *join_keys}.difference(
                packed_cols, [key]
            )
            string_cols = [
                name
                for name, data_type in joined_df.dtypes
                if name in pack_candidates and data_type == "string"
            ]
            joined_df, packed_cols = (
                _pack_hex_columns(joined_df, string_cols),
                packed_cols + string_cols,
            )
        if key in hot_keys:
            is_sampled = set(dim_df.columns) <= set(sample_df.columns)
            hot_source_df = (
                sample_df.select(*map(column, dim_df.columns)).distinct()
                if is_sampled
                else dim_df
            )
            joined_df = _skew_join(
                joined_df,
                Dimension(dim_df, key),
                hot_source_df,
                hot_keys[key],
                F.xxhash64(_ORIGIN),
            )
        else:
            joined_df = joined_df.join(
                (
                    _hint_hash_join_if_small(dim_df)
                    if key in large_dim_keys
                    else F.broadcast(dim_df)
                ),
                key,
                "left",
            )
    joined_df = _unpack_hex_columns(joined_df, packed_cols)
    return joined_df.drop(_ORIGIN) if hot_keys else joined_df


def _pack_hex_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Pack hex strings as binary to halve their size. Values that do not round-trip exactly remain strings."""
    if not col_names:
        return df
    decoded = {name: F.unhex(column(name)) for name in col_names}
    packed = {
        _PACKED + name: F.when(F.lower(F.hex(binary)) == column(name), binary)
        for name, binary in decoded.items()
    }
    return df.withColumns(packed).withColumns(
        {
            name: F.when(_packed_column(name).isNull(), column(name))
            for name in col_names
        }
    )


def _unpack_hex_columns(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    if not col_names:
        return df
    unpacked = {
        name: F.coalesce(F.lower(F.hex(_packed_column(name))), column(name))
        for name in col_names
    }
    return df.withColumns(unpacked).drop(*(_PACKED + name for name in col_names))


def _packed_column(col_name: str) -> Column:
    return column(_PACKED + col_name)


def _find_hot_keys(
    fact_df: DataFrame, dimensions: Sequence[Dimension], keys: list[str]
) -> tuple[DataFrame, dict[str, list]]:
    """Return a materialized fact sample with these join keys, and each skewed key's hot values, including null."""
    required_cols, required_dims = set(keys), []
    for dimension in reversed(dimensions):
        if required_cols.intersection(dimension.rows.columns) - {dimension.key}:
            required_cols.add(dimension.key)
            required_dims.insert(0, dimension)

    hot_share = max(
        1 / (2 * get_shuffle_partitions(fact_df.sparkSession)), _MIN_HOT_SHARE
    )
    sampled_bytes = _SAMPLED_ROWS_PER_HOT_KEY / hot_share * _ASSUMED_BYTES_PER_ROW
    fraction = sampled_bytes / max(estimate_input_bytes(fact_df) or 0, sampled_bytes)
    fact_keys = (column(name) for name in fact_df.columns if name in required_cols)
    sample_df, sample_size = materialize_counted(
        fact_df.select(*fact_keys).sample(fraction, seed=0)
    )
    for dim_df, key in required_dims:
        sample_df = materialize(
            sample_df.join(dim_df.join(sample_df, key, "left_semi"), key, "left")
        )

    # Explode to one row per sampled row and join key, with the other keys set to null.
    key_index = F.col("_place")
    exploded_df = sample_df.withColumn(
        "_place", F.explode(F.lit(list(range(len(keys)))))
    )
    counts_df = exploded_df.groupBy(
        key_index, *(F.when(key_index == i, column(key)) for i, key in enumerate(keys))
    ).count()
    hot_keys: dict[str, list] = {}
    for i, *values in counts_df.filter(
        F.col("count") > hot_share * sample_size
    ).collect():
        hot_keys.setdefault(keys[i], []).append(values[i])
    return sample_df, hot_keys


def _skew_join(
    fact_df: DataFrame,
    dimension: Dimension,
    hot_source_df: DataFrame,
    hot_values: list,
    salt: Column,
) -> DataFrame:
    """Left-join a dimension. Hot rows are shuffled on salted keys without matching, then matched by broadcast join."""
    dim_df, key = dimension
    is_hot = isin_null_safe(key, hot_values)
    non_null_values = [value for value in hot_values if value is not None]
    salted_key = F.pmod(salt, F.lit(2**31)).try_cast(fact_df.schema[key].dataType)
    # Save a hot row's original key in a struct, which is null and takes no space in the other rows.
    salted_cols = {
        key: F.when(is_hot, salted_key).otherwise(column(key)),
        _ASIDE: F.when(is_hot, F.struct(column(key))),
    }
    cold_df = _hint_hash_join_if_small(
        dim_df.toDF(*(f"_cold_{name}" for name in dim_df.columns))
    )
    joined_df = fact_df.withColumns(salted_cols).join(
        cold_df, (column(key) == column(f"_cold_{key}")) & F.isnull(_ASIDE), "left"
    )
    dim_cols = {name: column(f"_cold_{name}") for name in dim_df.columns if name != key}
    if non_null_values:
        # Safe to broadcast: fewer than 1 / _MIN_HOT_SHARE rows.
        hot_df = hot_source_df.filter(isin_null_safe(key, non_null_values)).toDF(
            *(f"_hot_{name}" for name in dim_df.columns)
        )
        joined_df = joined_df.join(
            F.broadcast(hot_df), F.col(_ASIDE)[key] == column(f"_hot_{key}"), "left"
        )
        dim_cols = {
            name: F.coalesce(column(f"_hot_{name}"), value)
            for name, value in dim_cols.items()
        }
    restored_key = {
        key: F.when(F.isnull(_ASIDE), column(key)).otherwise(F.col(_ASIDE)[key])
    }
    return joined_df.withColumns(restored_key | dim_cols).selectExpr(
        *map(quoted, [*fact_df.columns, *dim_cols])
    )


def _hint_hash_join_if_small(dim_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting the fact table, if dimension partitions are known to be small.

    Dimension keys are unique, so all partitions are about the same size.
    """
    input_bytes = estimate_input_bytes(dim_df)
    max_bytes = _MAX_HASHED_BYTES * get_shuffle_partitions(dim_df.sparkSession)
    return (
        dim_df.hint("shuffle_hash")
        if input_bytes is not None and input_bytes <= max_bytes
        else dim_df
    )
