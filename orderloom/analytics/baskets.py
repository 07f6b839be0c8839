"""Market basket analysis: product pairs, the co-purchase graph and frequent category itemsets."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.frames import get_shuffle_partitions
from orderloom.operators.graph import connected_components, page_rank
from orderloom.operators.joins import lookup
from orderloom.operators.pairs import count_repeated_pairs
from orderloom.plans.silver import UNKNOWN_CATEGORY
from orderloom.plans.tables import open_tables
from orderloom.sources.scratch import materialize, materialize_counted

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85

# A frequent itemset must meet both an absolute minimum basket count and a relative minimum of one in N baskets.
MIN_SET_ORDERS = 5
ORDERS_PER_REQUIRED_OCCURRENCE = 2000


def build_basket_items(items: DataFrame) -> DataFrame:
    """Materialize the distinct order-product pairs as ``basket`` and ``item``."""
    return materialize(
        items.select("order_id", "product_id")
        .toDF("basket", "item")
        .dropna()
        .distinct()
    )


def compute_product_pairs(items: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence and lift."""
    basket_items = build_basket_items(items)
    item_counts = basket_items.groupBy("item").count()
    pairs = count_repeated_pairs(basket_items).toDF(
        "product_a", "product_b", "orders_both"
    )
    for product_col, count_col in (
        ("product_a", "orders_a"),
        ("product_b", "orders_b"),
    ):
        pairs = lookup(
            pairs, item_counts.toDF(product_col, count_col), product_col, count_col
        )
    confidence = F.col("orders_both") / F.col("orders_a")
    basket_count = basket_items.agg(F.count_distinct("basket")).scalar()
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * basket_count / F.col("orders_b"),
        }
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-purchased product pairs for bundling and cross-selling."""
    return compute_product_pairs(open_tables(spark, data_dir)["silver_order_items"])


def build_copurchase_edges(items: DataFrame) -> DataFrame:
    """Build the co-purchase graph: one edge per product pair, weighted by the number of orders containing both."""
    return count_repeated_pairs(build_basket_items(items)).toDF(
        "source", "target", "weight"
    )


def assign_product_families(items: DataFrame) -> DataFrame:
    """Label each sold product with the smallest id in its connected component, or its own id if it has no edges."""
    components = materialize(
        connected_components(build_copurchase_edges(items)).withColumnRenamed(
            "vertex", "product_id"
        )
    )
    families = components.groupBy("component").agg(
        F.min("product_id").alias("family_id"), F.count("*").alias("family_size")
    )
    linked_products = lookup(
        components, families, "component", "family_id", "family_size"
    )
    sold_products = items.select("product_id").dropna().distinct()
    return sold_products.join(linked_products, "product_id", "left").select(
        "product_id",
        F.coalesce("family_id", "product_id").alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected, directly or transitively, by repeated co-purchases."""
    return assign_product_families(open_tables(spark, data_dir)["silver_order_items"])


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank for each product in the co-purchase graph to identify anchor products."""
    edges = build_copurchase_edges(open_tables(spark, data_dir)["silver_order_items"])
    return page_rank(edges, PAGE_RANK_ITERATIONS, PAGE_RANK_DAMPING).toDF(
        "product_id", "link_count", "score"
    )


def find_frequent_itemsets(fact: DataFrame) -> DataFrame:
    """Return all frequent itemsets of two or more known categories, with order count and support."""
    categorized = fact.dropna(subset=["order_id", "category_english"]).filter(
        F.col("category_english") != UNKNOWN_CATEGORY
    )
    # Basket size is bounded by the category translation table, regardless of how many items an order has.
    baskets, basket_count = materialize_counted(
        categorized.groupBy("order_id")
        .agg(F.collect_set("category_english").alias("items"))
        .drop("order_id")
    )
    min_orders = max(
        MIN_SET_ORDERS, math.ceil(basket_count / ORDERS_PER_REQUIRED_OCCURRENCE)
    )
    # Single-category baskets count towards the threshold but cannot contain a reported itemset.
    mixed_baskets = baskets.filter(F.size("items") > 1)
    mixed_count = mixed_baskets.count()
    if mixed_count < min_orders:
        itemsets = fact.sparkSession.createDataFrame(
            [], "items array<string>, freq bigint"
        )
    else:
        # FPGrowth takes a fraction and rounds it up to a count. Subtracting 0.5 makes that exactly min_orders.
        min_support = (min_orders - 0.5) / mixed_count
        itemsets = (
            FPGrowth(
                minSupport=min_support,
                numPartitions=get_shuffle_partitions(fact.sparkSession),
            )
            .fit(mixed_baskets)
            .freqItemsets
        )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), "|").alias("categories"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / basket_count).alias("support"),
    )


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sets of categories that frequently appear in the same order."""
    return find_frequent_itemsets(
        open_tables(spark, data_dir).item_fact("order_id", "category_english")
    )
