"""Recommend products to past buyers.

Each candidate is scored against every product a customer has purchased, using three terms: co-purchase frequency,
its share of the category if both are in the same one, and its share of all purchases. The maximum score is used.
Scores are integers scaled by 1e6, so rankings do not depend on row order.

A customer's ranking is therefore a merge of ranked candidate lists: one per purchased product, one per category,
and the best sellers. Only already purchased products are filtered out, which bounds how deep each list must be
read. The result is exact without joining every buyer of a popular product to all of its co-purchased products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.analytics.baskets import build_copurchase_edges
from orderloom.models import DEFAULT_CUTOFF
from orderloom.operators.frames import repartition_for_fanout, union_by_name
from orderloom.operators.graph import symmetrize_edges
from orderloom.operators.joins import lookup
from orderloom.operators.ordered import build_ordered_groups
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize, materialize_counted

# Smoothing added to a product's buyer count, so that chance co-purchases of a rare product do not score highly.
_PRIOR_BUYERS = 10
# Global popularity is weighted as this many of a customer's own purchases.
_PRIOR_PURCHASES = 12
# Customers with at most this many products have their candidate lists merged as arrays in a single row. This only
# affects how the work is distributed, not the results.
MAX_OWNED_IN_ONE_ROW = 256
# Scores stay below 2**24, which leaves this many bits of a long for the popularity rank (``place``).
_POPULARITY_RANK_BITS = 39

_PERSON_KEY = "customer_unique_id"
_CATEGORY_COLUMN = "category_english"


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Recommend ``top_k`` unpurchased products per customer from materialized customer/order/product/category rows.

    Products are keyed internally by ``place``, their rank by buyer count, which is compact and also breaks ties.
    """
    purchased, purchase_count = materialize_counted(
        purchases.select(_PERSON_KEY, "product_id", _CATEGORY_COLUMN).distinct()
    )
    buyer_counts = purchased.groupBy("product_id", _CATEGORY_COLUMN).agg(
        F.count("*").alias("buyers")
    )
    by_popularity = build_ordered_groups(
        buyer_counts, [], [F.negative("buyers"), "product_id"]
    )
    products = materialize(by_popularity.with_running_sum("place", F.lit(1)).to_frame())
    with_rank = lookup(
        purchased, products, "product_id", "place", how="inner", spread_by=_PERSON_KEY
    )
    purchased = materialize(with_rank.drop("product_id"))

    candidate_lists = materialize(
        _build_candidate_lists(purchases, products, purchase_count)
    )
    product_counts = purchased.groupBy(_PERSON_KEY).agg(F.count("*").alias("owns"))
    heavy_buyers, heavy_buyer_count = materialize_counted(
        product_counts.filter(F.col("owns") > MAX_OWNED_IN_ONE_ROW)
    )
    if heavy_buyer_count:
        heavy_purchases = materialize(
            lookup(
                purchased,
                heavy_buyers,
                _PERSON_KEY,
                "owns",
                how="inner",
                spread_by="place",
            )
        )
        other_purchases = lookup(
            purchased, heavy_buyers, _PERSON_KEY, how="left_anti", spread_by="place"
        )
        ranked = union_by_name(
            [
                _merge_candidates_as_arrays(other_purchases, candidate_lists, top_k),
                _merge_candidates_as_rows(heavy_purchases, candidate_lists, top_k),
            ]
        )
    else:
        ranked = _merge_candidates_as_arrays(purchased, candidate_lists, top_k)
    recommendations = lookup(
        materialize(ranked),
        products,
        "place",
        "product_id",
        how="inner",
        spread_by=_PERSON_KEY,
    )
    return recommendations.select(_PERSON_KEY, "rank", "product_id")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new products to each customer who bought before the cutoff, using only pre-cutoff purchases."""
    tables = open_tables(spark, data_dir)
    fact = tables.item_fact(
        "order_id", "product_id", _CATEGORY_COLUMN, "customer_id", "purchase_date"
    )
    before_cutoff = materialize(fact.filter(F.col("purchase_date") < cutoff))
    item_key = F.struct("order_id", "product_id")
    with_customers = lookup(
        before_cutoff,
        tables["silver_customers"],
        "customer_id",
        _PERSON_KEY,
        spread_by=item_key,
    )
    purchases = with_customers.dropna(subset=[_PERSON_KEY, "product_id"]).select(
        _PERSON_KEY, "order_id", "product_id", _CATEGORY_COLUMN
    )
    return recommend(materialize(purchases))


def _merge_candidates_as_arrays(
    purchased: DataFrame, candidate_lists: DataFrame, top_k: int
) -> DataFrame:
    """Return the ``rank`` and ``place`` of each customer's top candidates, shuffling each list slice as one array."""
    # Pack each entry into one long that sorts by score descending, then by popularity rank.
    packed_entry = F.col("place") - F.shiftleft("score", _POPULARITY_RANK_BITS)
    top_entries = candidate_lists.filter(
        F.col("position") <= MAX_OWNED_IN_ONE_ROW + top_k
    ).groupBy("list")
    top_entries = materialize(
        top_entries.agg(F.sort_array(F.collect_list(packed_entry)).alias("entries"))
    )
    history_aggs = (
        F.collect_list("place").alias("places"),
        F.collect_set(_CATEGORY_COLUMN).alias("categories"),
    )
    customers = materialize(
        repartition_for_fanout(purchased, _PERSON_KEY)
        .groupBy(_PERSON_KEY)
        .agg(*history_aggs)
    )
    list_ids = F.concat(
        F.transform("places", lambda place: _candidate_list_id(place=place)),
        F.transform(
            "categories", lambda category: _candidate_list_id(category=category)
        ),
        F.array(_candidate_list_id()),
    )
    customer_lists = customers.select(
        _PERSON_KEY,
        (F.size("places") + top_k).alias("depth"),
        F.explode(list_ids).alias("list"),
    )
    with_entries = lookup(
        customer_lists,
        top_entries,
        "list",
        "entries",
        how="inner",
        spread_by=_PERSON_KEY,
    )
    candidates = with_entries.select(
        _PERSON_KEY, F.slice("entries", 1, F.col("depth")).alias("entries")
    )

    merge_aggs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("entries", "places")
    )
    merged = (
        repartition_for_fanout(
            union_by_name([candidates, customers.drop("categories")]), _PERSON_KEY
        )
        .groupBy(_PERSON_KEY)
        .agg(*merge_aggs)
    )
    by_score = F.transform(
        F.sort_array("entries"),
        lambda entry: entry.bitwiseAND((1 << _POPULARITY_RANK_BITS) - 1),
    )
    # array_except also deduplicates, keeping the first (highest-scoring) entry of a product found in several lists.
    top_candidates = F.slice(F.array_except(by_score, "places"), 1, top_k)
    exploded = merged.select(
        _PERSON_KEY, F.posexplode(top_candidates).alias("index", "place")
    )
    return exploded.select(_PERSON_KEY, (F.col("index") + 1).alias("rank"), "place")


def _merge_candidates_as_rows(
    purchased: DataFrame, candidate_lists: DataFrame, top_k: int
) -> DataFrame:
    """Like :func:`_merge_candidates_as_arrays`, but with one row per entry to spread a heavy buyer across tasks."""
    list_lengths = candidate_lists.groupBy("list").agg(F.count("*").alias("length"))
    list_ids = F.array(
        _candidate_list_id(place=F.col("place")),
        _candidate_list_id(category=F.col(_CATEGORY_COLUMN)),
        _candidate_list_id(),
    )
    customer_lists = materialize(
        purchased.select(
            _PERSON_KEY, "owns", F.explode(list_ids).alias("list")
        ).distinct()
    )
    with_lengths = lookup(
        customer_lists,
        list_lengths,
        "list",
        "length",
        how="inner",
        spread_by=_PERSON_KEY,
    )
    positions = F.explode(
        F.sequence(F.lit(1), F.least("length", F.col("owns") + top_k))
    )
    entry_key = F.struct("list", "position").alias("entry")
    candidate_keys = with_lengths.withColumn("position", positions).select(
        _PERSON_KEY, entry_key
    )
    candidates = lookup(
        candidate_keys,
        candidate_lists.withColumn("entry", entry_key),
        "entry",
        "place",
        "score",
        how="inner",
        spread_by=_PERSON_KEY,
    )

    eligible = (
        union_by_name(
            [
                candidates.drop("entry"),
                purchased.select(_PERSON_KEY, "place", F.lit(True).alias("is_owned")),
            ]
        )
        .groupBy(_PERSON_KEY, "place")
        .agg(*(F.max(name).alias(name) for name in ("score", "is_owned")))
        .filter(F.isnull("is_owned"))
    )
    rank = F.row_number().over(
        Window.partitionBy(_PERSON_KEY).orderBy(F.desc("score"), "place")
    )
    return eligible.select(_PERSON_KEY, rank.alias("rank"), "place").filter(
        F.col("rank") <= top_k
    )


def _build_candidate_lists(
    purchases: DataFrame, products: DataFrame, purchase_count: int
) -> DataFrame:
    """Build every candidate ``list``, with the ``position``, ``place`` and ``score`` of each of its products."""
    category_totals = products.groupBy(_CATEGORY_COLUMN).agg(
        F.sum("buyers").alias("category_buyers")
    )
    scored = lookup(
        products,
        category_totals,
        _CATEGORY_COLUMN,
        "category_buyers",
        spread_by="place",
    ).withColumns(
        {
            "overall": _share_to_score(
                _PRIOR_PURCHASES * F.col("buyers") / purchase_count
            ),
            "in_category": _share_to_score(F.col("buyers") / F.col("category_buyers")),
        }
    )
    scored = materialize(scored)
    source_products = products.select(
        "product_id", "buyers", "place", _CATEGORY_COLUMN
    ).toDF("source", "owners", "owned", "owned_in")
    edges = materialize(
        symmetrize_edges(build_copurchase_edges(purchases)).withColumnRenamed(
            "target", "product_id"
        )
    )
    copurchases = lookup(
        edges,
        source_products,
        "source",
        "owners",
        "owned",
        "owned_in",
        how="inner",
        spread_by="product_id",
    )
    candidate_cols = ("place", _CATEGORY_COLUMN, "overall", "in_category")
    copurchases = lookup(
        copurchases,
        scored,
        "product_id",
        *candidate_cols,
        how="inner",
        spread_by="source",
        keys_from=edges
    )
    copurchase_score = _share_to_score(
        F.col("weight") / (F.col("owners") + _PRIOR_BUYERS)
    )
    category_score = F.when(
        F.col(_CATEGORY_COLUMN) == F.col("owned_in"), F.col("in_category")
    ).otherwise(0)

    def to_entries(df: DataFrame, list_id: Column, score: Column) -> DataFrame:
        return df.select(
            list_id.alias("list"), "place", (F.col("overall") + score).alias("score")
        )

    unranked = union_by_name(
        [
            to_entries(
                copurchases,
                _candidate_list_id(place=F.col("owned")),
                copurchase_score + category_score,
            ),
            to_entries(
                scored.dropna(subset=_CATEGORY_COLUMN),
                _candidate_list_id(category=F.col(_CATEGORY_COLUMN)),
                F.col("in_category"),
            ),
            to_entries(scored, _candidate_list_id(), F.lit(0)),
        ]
    )
    by_score = build_ordered_groups(unranked, ["list"], [F.negative("score"), "place"])
    return by_score.with_running_sum("position", F.lit(1)).to_frame()


def _candidate_list_id(
    place: Column | None = None, category: Column | None = None
) -> Column:
    """Return the ID of a product's co-purchase list, a category's list, or the global list if neither is given."""
    if place is not None:
        return F.concat(F.lit("product "), place.cast("string"))
    return F.lit("all") if category is None else F.concat(F.lit("category "), category)


def _share_to_score(share: Column) -> Column:
    return F.ceil(1e6 * share)
