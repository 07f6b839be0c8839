"""A Bloom filter that discards non-matching rows without a shuffle when the key set is too large to broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import column

# The false positive rate is about 1 / _BITS_PER_KEY.
_BITS_PER_KEY = 32
# Caps the bitmap at 8 MB. Beyond two million keys false positives increase, but there are never false negatives.
_MAX_WORDS = 1 << 20


def bloom_filter_contains(col_name: str, keys_df: DataFrame) -> Column:
    """Build a non-null predicate that is true for all values in single-column ``keys_df`` and false for most others.

    It checks one bit in a bitmap of the key hashes, so both columns must have the same type. Null is treated as a
    regular key. ``keys_df`` is read more than once and should be materialized.
    """
    word_count = min(keys_df.count() * _BITS_PER_KEY // 64 + 1, _MAX_WORDS)

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        digest = F.xxhash64(value)
        return F.pmod(F.shiftright(digest, 6), F.lit(word_count)).cast(
            "int"
        ), digest.bitwiseAND(63).cast("int")

    word, bit = get_bit_position(column(keys_df.columns[0]))
    masks_df = keys_df.select(word.alias("word"), bit.alias("bit")).selectExpr(
        "word", "shiftleft(1L, bit) AS bits"
    )
    zeros_df = keys_df.sparkSession.range(word_count).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words_df = (
        masks_df.union(zeros_df).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    bitmap = words_df.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    word, bit = get_bit_position(column(col_name))
    return F.bit_get(F.get(bitmap, word), bit) == 1
