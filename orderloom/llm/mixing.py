"""Mix data sources to target weights with a cap on document repetition, implemented in Spark SQL."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import temp_column_name
from orderloom.operators.ordered import build_ordered_groups
from orderloom.sources.scratch import materialize, working_space

# Hash buckets per source. Sampling whole buckets keeps the state small and spreads a skewed source across all tasks.
_NUM_BUCKETS = 1024


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``weight_cycle``.

    Sources are sorted by code point, nulls last.
    Other input columns are ignored. Empty input returns an empty DataFrame.
    """
    sources = docs.select("source").distinct()
    numbered = build_ordered_groups(
        sources, [], [F.col("source").isNull(), "source"]
    ).with_running_sum("number", F.lit(1))
    weight = F.get(
        F.array(*map(F.lit, weight_cycle)),
        ((F.col("number") - 1) % len(weight_cycle)).cast("int"),
    )
    return numbered.to_frame().select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_col: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    ``budget`` times the sum of ``size_col`` is allocated to sources in proportion to ``weights``. Each source is capped
    at ``max_epochs`` times its own size; any excess is redistributed by weight, or dropped once all sources are capped.
    Every document gets one copy per full epoch of its source. For the remaining fractional epoch, documents are
    sampled using ``seed`` until the target is met as closely as their sizes allow.

    Null is treated as its own source, and null or negative sizes count as 0. Sources without a positive weight get no
    copies, and duplicate weight entries are summed. Rows with the same id, including null, are sampled together.
    The result does not depend on row order or partitioning. Documents are never split, regardless of size.
    Existing columns with the output names are overwritten. Empty input returns an empty DataFrame.
    """
    join_key = temp_column_name("place")
    bucket_key = F.struct(
        "source",
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(_NUM_BUCKETS)).alias("lot"),
    )
    with working_space(docs.sparkSession) as store:
        doc_sizes = docs.select(
            bucket_key.alias("place"), F.greatest(size_col, F.lit(0)).alias("size")
        ).select("place.*", "size")
        bucket_sizes = store(
            doc_sizes.groupBy("source", "lot").agg(F.sum("size").alias("size"))
        )
        sources = store(_join_source_weights(bucket_sizes, weights, max_epochs))
        level = _solve_water_filling(sources, budget)
        target_size = F.when(
            F.col("weight") > 0, F.least("capacity", F.col("weight") * level)
        ).otherwise(0.0)
        plan = materialize(
            _allocate_bucket_copies(sources.withColumn("target", target_size))
        ).withColumnRenamed("place", join_key)
    return (
        docs.drop("source_size", "target", "copies")
        .withColumn(join_key, bucket_key)
        .join(plan, join_key)
        .drop(join_key)
    )


def repeat_documents(planned_docs: DataFrame) -> DataFrame:
    """Repeat each row from :func:`plan_mix` ``copies`` times, adding a 1-based ``epoch`` to each copy.

    An existing ``epoch`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return planned_docs.filter(F.col("copies") > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _join_source_weights(
    bucket_sizes: DataFrame, weights: DataFrame, max_epochs: int
) -> DataFrame:
    source_key = F.struct("source").alias("key")
    source_sizes = bucket_sizes.groupBy(source_key).agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("lot", "size"))).alias("lots"),
    )
    source_weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return source_sizes.join(source_weights, "key", "left").withColumn(
        "capacity", F.col("source_size").cast("double") * max_epochs
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the size per unit of weight that uses the whole budget, with each source capped at its capacity.

    Each iteration caps the saturated sources and redistributes the remainder, so the level never decreases.
    """
    level = 0.0
    while True:
        is_weighted = F.col("weight") > 0
        is_capped = F.col("capacity") <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_weighted & is_capped, F.col("capacity"))),
            F.sum(F.when(is_weighted & ~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return math.inf
        next_level = (budget * total_size - (capped_size or 0)) / uncapped_weight
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level


def _allocate_bucket_copies(sources: DataFrame) -> DataFrame:
    """Compute the number of copies per bucket, filling the fractional epoch greedily in bucket order.

    The smallest skipped bucket is added at the end if that brings the total closer to the target.
    """

    def add_bucket_if_fits(acc: Column, bucket: Column) -> Column:
        fits = (bucket["size"] <= acc["room"]) & (acc["room"] > 0)
        selected_state = F.struct(
            (acc["room"] - bucket["size"]).alias("room"), acc["passed"].alias("passed")
        )
        skipped_state = F.struct(
            acc["room"].alias("room"),
            F.array_append(acc["passed"], bucket).alias("passed"),
        )
        return F.when(fits, selected_state).otherwise(skipped_state)

    def get_excluded_buckets(acc: Column) -> Column:
        by_size = F.sort_array(
            F.transform(
                acc["passed"],
                lambda bucket: F.struct(bucket["size"], bucket["lot"].alias("lot")),
            )
        )
        reduces_error = F.try_element_at(by_size, F.lit(1))["size"] < 2 * acc["room"]
        return F.when(
            reduces_error, F.slice(by_size["lot"], 2, _NUM_BUCKETS)
        ).otherwise(by_size["lot"])

    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_size = F.col("target") - full_epochs * F.col("source_size")
    initial_state = F.struct(
        remaining_size.alias("room"), F.slice("lots", 1, 0).alias("passed")
    )
    sampled = sources.withColumns(
        {
            "epochs": full_epochs,
            "left_out": F.aggregate(
                "lots", initial_state, add_bucket_if_fits, get_excluded_buckets
            ),
        }
    )
    return sampled.withColumn("lot", F.explode("lots.lot")).select(
        F.struct("key.source", "lot").alias("place"),
        "source_size",
        "target",
        (F.col("epochs") + (~F.array_contains("left_out", F.col("lot"))).cast("int"))
        .cast("int")
        .alias("copies"),
    )
