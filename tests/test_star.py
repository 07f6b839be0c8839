"""Compare the star join with plain joins and check its scans, shuffles and broadcasts for large dimensions."""

import re
from collections import Counter
from functools import reduce

import pytest
from pyspark.sql import functions as F

from orderloom.operators.frames import is_broadcastable
from orderloom.operators.star import Dimension, star_join
from orderloom.plans.gold import item_fact
from orderloom.sources.layout import Layout
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    recorded_scans,
    get_shuffle_write_metric,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_OR_BROADCAST_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture(scope="module")
def silver(spark):
    """Stored tables with skewed join keys. One order, product and seller each account for a third of the items, as
    does one customer across many small orders. Some keys are null or unmatched, and one hot key needs escaping.
    """
    warehouse = Warehouse.temporary(spark)
    hot_product = F.lit("p'\\")
    items_df = spark.range(6000, numPartitions=6).select(
        F.expr(
            "CASE WHEN id % 3 = 0 THEN 'o1' WHEN id % 50 > 0 THEN concat('o', id DIV 3) END AS order_id"
        ),
        F.col("id").cast("int").alias("order_item_id"),
        F.when(F.col("id") % 3 == 1, hot_product)
        .otherwise(F.expr("concat('p', id % 700)"))
        .alias("product_id"),
        F.expr(
            "CASE WHEN id % 3 = 2 THEN 'gone' WHEN id % 2 = 0 THEN concat('s', id % 90) END AS seller_id"
        ),
        F.expr("double(id) AS price"),
        F.lit(1.0).alias("freight_value"),
    )
    warehouse.replace("items", items_df)
    dimensions = {
        "orders": spark.range(1900).selectExpr(
            "concat('o', id) AS order_id",
            "date_from_unix_date(int(id)) AS purchase_date",
            "concat('c', if(id % 2 = 0, 0, id)) AS customer_id",
        ),
        "products": spark.range(600).select(
            F.when(F.col("id") == 0, hot_product)
            .otherwise(F.expr("concat('p', id)"))
            .alias("product_id"),
            F.expr("nullif(string(id % 7), '3') AS category_english"),
        ),
        "customers": spark.range(1800).selectExpr(
            "concat('c', id) AS customer_id", "string(id) AS customer_state"
        ),
        "sellers": spark.range(80).selectExpr(
            "nullif(concat('s', id), 's1') AS seller_id", "'XA' AS seller_state"
        ),
    }
    for name, dim_df in dimensions.items():
        warehouse.replace(name, dim_df, Layout.bucketed(spark, dim_df.columns[0]))
    return {name: warehouse.table(name) for name in ("items", *dimensions)}


def build_reference_join(silver):
    items_df, *dim_dfs = silver.values()
    return reduce(
        lambda fact_df, dim_df: fact_df.join(dim_df, dim_df.columns[0], "left"),
        dim_dfs,
        items_df,
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF, NO_AQE_OR_BROADCAST_CONF])
def test_item_fact_matches_reference_join(configured, silver, settings):
    with configured(settings):
        fact_df = item_fact(**silver)
        assert_same_rows(fact_df, build_reference_join(silver).select(fact_df.columns))


def test_small_dimensions_need_no_extra_scan_or_shuffle(spark, silver):
    with recorded_scans(spark) as scans:
        fact_df = item_fact(**silver)
    assert not scans and not re.search(r"\) Exchange", get_physical_plan(fact_df))


def test_each_input_is_scanned_at_most_twice(spark, configured, silver):
    with configured(NO_BROADCAST_CONF), recorded_scans(spark) as scans:
        item_fact(**silver).write.save(format="noop", mode="append")
    scan_counts = Counter(scan.table for scan in scans if scan.table)
    assert scan_counts.keys() == silver.keys() and max(scan_counts.values()) == 2


@pytest.mark.parametrize(
    "join, hashed_bytes", [("ShuffledHashJoin", 1 << 20), ("SortMergeJoin", 1)]
)
def test_shuffles_only_fact_and_broadcasts_only_hot_key_rows(
    configured, silver, monkeypatch, join, hashed_bytes
):
    monkeypatch.setattr("orderloom.operators.star._MAX_HASHED_BYTES", hashed_bytes)
    with configured(NO_BROADCAST_CONF):
        plan = get_physical_plan(item_fact(**silver))
    assert (
        len(re.findall(rf"\) {join}", plan))
        == len(re.findall(r"\) BroadcastHashJoin", plan))
        == 4
    )
    assert (
        plan.count("SelectedBucketsCount: 4 out of 4") == 4
        and "hashpartitioning(_cold" not in plan
    )


@pytest.mark.parametrize("kind", ["int", "string"])
@pytest.mark.parametrize("hot", [7, None])
def test_hot_key_with_identical_rows_is_spread_across_partitions(
    spark, configured, hot, kind
):
    join_key = (
        F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id")).cast(kind).alias("key")
    )
    fact_df = spark.range(30_000, numPartitions=40).select(join_key)
    dim_df = spark.range(20_000).select(
        F.col("id").cast(kind).alias("key"), (F.col("id") * 2).alias("double")
    )
    with configured(NO_AQE_OR_BROADCAST_CONF):
        joined_df = star_join(fact_df, [Dimension(dim_df, "key")])
        assert_same_rows(joined_df, fact_df.join(dim_df, "key", "left"))
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 30_000 / 8
        )


def test_uses_plain_join_without_hot_keys(spark, configured):
    fact_df = spark.range(5000).toDF("key")
    dim_df = spark.range(100).selectExpr("id AS key", "-id AS minus")
    with configured(NO_BROADCAST_CONF):
        assert "Broadcast" not in get_physical_plan(
            star_join(fact_df, [Dimension(dim_df, "key")])
        )
        assert star_join(fact_df.limit(0), [Dimension(dim_df, "key")]).count() == 0


def test_is_broadcastable_requires_known_small_size(spark):
    assert is_broadcastable(materialize(spark.range(10)))
    assert not is_broadcastable(spark.range(10**9)) and not is_broadcastable(
        spark.range(10).rdd.toDF()
    )


def test_packing_hex_digests_reduces_shuffle_bytes(spark, configured):
    digest_exprs = (f"md5(concat('{name}', id)) AS {name}" for name in "abc")
    fact_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS key", *digest_exprs
    )
    dim_df = spark.range(100).selectExpr("id AS key", "-id AS minus")
    with configured(NO_BROADCAST_CONF):
        assert get_shuffle_write_metric(
            star_join(fact_df, [Dimension(dim_df, "key")])
        ) < 0.7 * get_shuffle_write_metric(fact_df.join(dim_df, "key", "left"))


def test_digest_like_strings_are_preserved(spark, configured):
    values = [
        None,
        "",
        "0",
        "00",
        "0a",
        "0A",
        "a",
        "abc",
        "0abc",
        " 0a",
        "0a ",
        "zz",
        "é1",
        "ａｂ",
        "00" * 40,
    ]
    fact_df = spark.createDataFrame(
        [(a, b, a) for a in values for b in values], "a string, b string, note string"
    )
    lookup_df = spark.createDataFrame(
        list(zip(values, range(len(values)))), "key string, number int"
    )
    dim_a_df = lookup_df.toDF("a", "of_a")
    dim_b_df = lookup_df.toDF("b", "of_b")
    with configured(NO_BROADCAST_CONF):
        joined_df = star_join(
            fact_df, [Dimension(dim_a_df, "a"), Dimension(dim_b_df, "b")]
        )
        assert_same_rows(
            joined_df,
            fact_df.join(dim_a_df, "a", "left")
            .join(dim_b_df, "b", "left")
            .select(joined_df.columns),
        )
