"""Many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import is_broadcastable, get_shuffle_partitions

_MAX_HOT_KEYS = 1000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    *columns: str,
    how: str = "left",
    spread_by: Column | str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``columns`` from a lookup ``table`` with one row per ``key``, or at most a few. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts a table that is below the
    broadcast threshold. A larger one is shuffled, and adaptive query execution (AQE) splits the skewed partitions
    of ``rows`` across tasks. However, skew join optimization only applies if both inputs come directly from a
    shuffle and no downstream operator relies on the join's partitioning. That rules it out whenever the table was
    just deduplicated by the join key or the result is grouped by it. Adding a hash of the key to the join condition
    gives the join its own partitioning, so it stays eligible anywhere in a plan.

    AQE detects skew from partition sizes in bytes and the session's thresholds. For known hot keys, enable salting
    by setting ``spread_by`` to a value that varies within a key. Unless the table is small enough to broadcast, an
    extra pass then finds the frequent keys, and their rows are salted across all partitions regardless of the AQE
    settings. Pass ``keys_from`` to run that pass on a cheaper source of the same keys.
    """
    lookup_key = _unused_name("_found_key", rows)
    lookup_df = table.select(F.col(key).alias(lookup_key), *columns)
    if spread_by is not None and not is_broadcastable(table):
        return _salted_join(
            rows,
            lookup_df,
            key,
            how,
            spread_by,
            rows if keys_from is None else keys_from,
        )
    # Hash a tag along with the key, so that different lookups on the same key do not share a partitioning either.
    lookup_tag = F.lit(",".join((how, *columns)))
    same_hash = F.xxhash64(key, lookup_tag) == F.xxhash64(lookup_key, lookup_tag)
    return rows.join(
        lookup_df, same_hash & (F.col(key) == F.col(lookup_key)), how
    ).drop(lookup_key)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions: list[Column] = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    spread_by: Column | str,
    keys_from: DataFrame,
) -> DataFrame:
    """Join with salted hot keys, replicating the lookup rows for those keys once per salt value."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    lookup_key = lookup_df.columns[0]
    lookup_salt = _unused_name("_found_salt", rows)
    support = 1 / min(2 * num_salts, _MAX_HOT_KEYS)
    hot_key_hashes = (
        keys_from.select(F.xxhash64(key).alias("digest"))
        .freqItems(["digest"], support)
        .first()[0]
    )
    salt = F.when(
        F.xxhash64(key).isin(hot_key_hashes),
        F.pmod(F.xxhash64(spread_by), F.lit(num_salts)),
    ).otherwise(0)
    max_salt = F.when(
        F.xxhash64(lookup_key).isin(hot_key_hashes), num_salts - 1
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        lookup_salt, F.explode(F.sequence(F.lit(0), max_salt))
    )
    join_condition = (F.col(key) == F.col(lookup_key)) & (
        salt.cast("int") == F.col(lookup_salt)
    )
    return rows.join(replicated_df, join_condition, how).drop(lookup_key, lookup_salt)


def _unused_name(name: str, rows: DataFrame) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
