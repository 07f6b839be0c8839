"""Exact co-occurrence counts for item pairs that share at least two baskets, even if one basket holds most items.

Pair generation is quadratic in basket size. That is fine for ordinary baskets, and avoidable for wide ones: a pair
that shares two baskets is already generated by the smaller one. Each item is therefore excluded from pair generation
in its widest basket, which is only checked afterwards for the candidate pairs generated elsewhere. Items that
remain in a wide basket also belong to an even wider one, and are paired in blocks distributed across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.frames import repartition_for_fanout
from orderloom.operators.joins import lookup
from orderloom.sources.scratch import materialize, materialize_counted

# A basket with more items than this is considered wide. Affects partitioning, not the result.
BLOCK_SIZE = 100


def count_repeated_pairs(
    basket_items_df: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs (``first`` < ``second``) that share at least two baskets, with the count in ``baskets``.

    ``basket_items_df`` must have distinct (``basket``, ``item``) rows. It is read twice and should be materialized.
    """
    # An item that appears in only one basket cannot be part of a repeated pair.
    recurring_df = basket_items_df.groupBy("item").count().filter(F.col("count") > 1)
    basket_items_df = materialize(
        lookup(
            basket_items_df, recurring_df, "item", how="left_semi", spread_by="basket"
        )
    )
    sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    wide_baskets_df, wide_count = materialize_counted(
        sizes_df.filter(F.col("size") > block_size)
    )
    if wide_count:
        counts_df = _count_pairs_with_wide_baskets(
            basket_items_df, wide_baskets_df, block_size
        )
    else:
        counts_df = _count_pairs(
            _pairs_within_blocks(
                basket_items_df.groupBy("basket").agg(
                    F.collect_list("item").alias("items")
                )
            )
        )
    return counts_df.filter(F.col("baskets") >= 2)


def _count_pairs_with_wide_baskets(
    basket_items_df: DataFrame, wide_baskets_df: DataFrame, block_size: int
) -> DataFrame:
    wide_items_df = materialize(
        lookup(
            basket_items_df,
            wide_baskets_df,
            "basket",
            "size",
            how="inner",
            spread_by="item",
        )
    )
    widest_df = materialize(
        wide_items_df.groupBy("item").agg(
            F.max(F.struct("size", "basket")).alias("widest")
        )
    )

    with_size_df = lookup(
        basket_items_df, wide_baskets_df, "basket", "size", spread_by="item"
    )
    with_widest_df = lookup(
        with_size_df,
        widest_df,
        "item",
        "widest",
        spread_by="basket",
        keys_from=basket_items_df,
    )
    block_count = F.coalesce(F.ceil(F.col("size") / block_size), F.lit(1))
    blocks_df = materialize(
        with_widest_df.filter(~F.col("basket").eqNullSafe(F.col("widest.basket")))
        .groupBy(
            "basket",
            block_count.alias("block_count"),
            F.pmod(F.xxhash64("item"), block_count).alias("block"),
        )
        .agg(F.collect_list("item").alias("items"))
    )
    counts_df = _count_pairs(
        _pairs_within_blocks(blocks_df).unionByName(_pairs_across_blocks(blocks_df))
    )

    # Of the two baskets that a pair's items were excluded from, only the smaller can contain both items.
    for side in ("first", "second"):
        counts_df = lookup(
            counts_df, widest_df.toDF(side, f"{side}_widest"), side, f"{side}_widest"
        )
    first_widest = F.col("first_widest")
    second_widest = F.col("second_widest")
    other_item = F.when(first_widest <= second_widest, F.col("second")).when(
        first_widest > second_widest, F.col("first")
    )
    join_key = F.struct(
        F.least(first_widest, second_widest).basket.alias("basket"),
        other_item.alias("item"),
    )
    membership_df = wide_items_df.select(
        F.struct("basket", "item").alias("membership"), F.lit(1).alias("held")
    )
    return lookup(
        counts_df.withColumn("membership", join_key),
        membership_df,
        "membership",
        "held",
    ).select(
        "first",
        "second",
        (F.col("baskets") + F.coalesce("held", F.lit(0))).alias("baskets"),
    )


def _pairs_within_blocks(blocks_df: DataFrame) -> DataFrame:
    exploded_df = blocks_df.select("items", F.posexplode("items").alias("index", "one"))
    return exploded_df.select(
        "one",
        F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias("other"),
    )


def _pairs_across_blocks(blocks_df: DataFrame) -> DataFrame:
    """Pair the items of each block with those of every later block in the same basket."""
    later_block = F.explode(F.sequence(F.col("block") + 1, F.col("block_count") - 1))
    replicated_df = blocks_df.filter(F.col("block") + 1 < F.col("block_count")).select(
        "basket", later_block.alias("block"), F.col("items").alias("visitors")
    )
    joined_df = repartition_for_fanout(replicated_df, "basket", "block").join(
        blocks_df.filter(F.col("block") > 0), ["basket", "block"]
    )
    return joined_df.select(F.explode("visitors").alias("one"), "items").select(
        "one", F.explode("items").alias("other")
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    sorted_pair = (
        F.least("one", "other").alias("first"),
        F.greatest("one", "other").alias("second"),
    )
    return pairs_df.groupBy(*sorted_pair).agg(F.count("*").alias("baskets"))
