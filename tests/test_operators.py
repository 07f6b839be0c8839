"""Test generic operators against brute-force results, using settings that force large-data paths on small inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.functions.geo import EARTH_RADIUS_KM
from orderloom.operators.dedupe import deduplicate_by_max, deduplicate_by_min
from orderloom.operators.graph import connected_components, page_rank
from orderloom.operators.joins import lookup
from orderloom.operators.nearby import summarize_nearby_sites
from orderloom.operators.ordered import MIN_SLICE_ROWS_SETTING, build_ordered_groups
from orderloom.operators.pairs import count_repeated_pairs
from orderloom.operators.periods import collapse_into_periods
from orderloom.operators.quantiles import exact_quantiles
from orderloom.operators.series import fill_gaps
from orderloom.operators.timeline import with_point_in_time_sums
from tests.comparing import assert_same_rows, get_physical_plan

FORCE_SLICING_CONF = {MIN_SLICE_ROWS_SETTING: "1"}


def make_skewed_rows(count=600):
    """Return (key, step, value) rows where one hot key and the null key each account for about a third of the rows."""
    rng = random.Random(1)
    keys = [rng.choice(["hot", None, f"k{rng.randrange(40)}"]) for _ in range(count)]
    return [
        (key, step, rng.randrange(3))
        for key, step in zip(keys, rng.sample(range(count), count))
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *rest in sorted(rows, key=lambda row: row[1]):
        groups[key].append(rest)
    return groups


def test_deduplicate_keeps_one_whole_row_per_key_with_nulls_last(spark):
    rows = [
        ("a", None, 1),
        ("a", "x", 9),
        ("a", "y", 0),
        ("a", "x", None),
        (None, None, None),
        (None, None, 2),
    ]
    df = spark.createDataFrame(rows, "key string, name string, size int")
    assert_same_rows(deduplicate_by_min(df, "key"), [("a", "x", 9), (None, None, 2)])
    assert_same_rows(deduplicate_by_max(df, "key"), [("a", "y", 0), (None, None, 2)])
    assert_same_rows(
        deduplicate_by_min(df, "key", by=["size"]), [("a", "y", 0), (None, None, 2)]
    )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configured):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    df = spark.range(90_000, numPartitions=6).select(
        key.alias("key"), F.expr("sha1(string(id)) AS text")
    )
    lookup_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5000).alias("key"))
        .agg(F.count("*").alias("copies"))
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with configured(skew_join_conf):
        totals = (
            lookup(df, lookup_df, "key", "copies")
            .groupBy("key")
            .agg(F.sum("copies"), F.max("text"))
        )
        assert sum(row[1] for row in totals.collect()) == 180_000
        assert "skew=true" in get_physical_plan(totals)


@pytest.mark.parametrize("hot", [0, None])
def test_lookup_salts_hot_key_without_adaptive_execution(spark, configured, hot):
    df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, hot).otherwise(F.col("id")).alias("key"), "id"
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        result = lookup(df, lookup_df, "key", "double", spread_by="id")
        assert_same_rows(result, df.join(lookup_df, "key", "left"))
        partition_counts = (
            result.filter(F.col("key").eqNullSafe(hot) | (F.rand() < 0))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < 0.8 * 10_000


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("settings", [{}, FORCE_SLICING_CONF])
def test_running_sums_totals_and_previous_values(spark, configured, keys, settings):
    rows = make_skewed_rows()
    expected = []
    for group in group_by_key(
        rows if keys else [(None, *row[1:]) for row in rows]
    ).values():
        steps, values = zip(*group)
        expected += zip(
            steps,
            itertools.accumulate(values),
            itertools.repeat(sum(values)),
            (None, *values),
        )
    with configured(settings):
        groups = build_ordered_groups(
            spark.createDataFrame(rows, "key string, step int, value int"),
            keys,
            ["step"],
        )
        assert groups.is_sliced == bool(settings)
        value = F.col("value")
        result = (
            groups.with_running_sum("so_far", value)
            .with_total("total", value)
            .with_previous("before", value)
        )
        assert_same_rows(result.to_frame().drop("key", "value"), expected)


@pytest.mark.parametrize("settings", [{}, FORCE_SLICING_CONF])
def test_point_in_time_sums_and_running_max_match_brute_force(
    spark, configured, settings
):
    events = [
        (key, step // 9 or None, value or None)
        for key, step, value in make_skewed_rows()
    ]
    queries = [(key, time) for key, time, _ in events[::2]] + [("other", 5)]
    expected = [
        (
            key,
            time,
            sum(
                value or 0
                for event_key, ts, value in events
                if event_key == key and time and ts and ts < time
            ),
        )
        for key, time in queries
    ]
    with configured(settings):
        events_df = spark.createDataFrame(events, "key string, time int, value int")
        queries_df = spark.createDataFrame(queries, "key string, time int")
        assert_same_rows(
            with_point_in_time_sums(queries_df, events_df, "key", "time"), expected
        )
        groups = build_ordered_groups(spark.range(500), [], ["id"]).with_running_max(
            "most", F.col("id") * 7 % 311
        )
        expected_maxima = itertools.accumulate((i * 7 % 311 for i in range(500)), max)
        assert_same_rows(groups.to_frame(), list(enumerate(expected_maxima)))


@pytest.mark.parametrize("spread_by", [None, "key"])
def test_lookup_preserves_columns_that_collide_with_internal_names(
    spark, configured, spread_by
):
    df = spark.range(3).selectExpr(
        "id AS key", "'a' AS _found_key", "'b' AS _FOUND_SALT"
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = lookup(
            df,
            spark.range(1).selectExpr("id AS key", "9 AS value"),
            "key",
            "value",
            spread_by=spread_by,
        )
        assert_same_rows(
            result, [(0, "a", "b", 9), (1, "a", "b", None), (2, "a", "b", None)]
        )


def test_skewed_group_is_split_into_small_slices(spark, configured):
    df = spark.range(40_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), "id"
    )
    with configured(FORCE_SLICING_CONF):
        slice_counts = (
            build_ordered_groups(df, ["key"], ["id"])
            .rows.groupBy("key", "_slice")
            .count()
        )
        assert slice_counts.agg(F.max("count")).first()[0] < 40_000 / 10


@pytest.mark.parametrize("settings", [{}, FORCE_SLICING_CONF])
def test_quantiles_match_numpy(spark, configured, settings):
    rows = [
        (key, step, None if step % 7 == 0 else step // 2 * 0.37)
        for key, step, _ in make_skewed_rows()
    ]
    groups = {
        key: [value for _, value in group if value is not None]
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (
            key,
            len(values),
            float(np.mean(values)),
            *np.quantile(values, [0, 0.5, 0.95, 1]).tolist(),
        )
        for key, values in groups.items()
        if values
    ]
    with configured(settings):
        df = spark.createDataFrame(rows, "key string, step int, value double")
        assert_same_rows(
            exact_quantiles(
                df, ["key"], "value", {"a": 0, "b": 0.5, "c": 0.95, "d": 1}
            ),
            expected,
        )


@pytest.mark.parametrize("settings", [{}, FORCE_SLICING_CONF])
def test_periods_merge_consecutive_equal_values_including_nulls(
    spark, configured, settings
):
    rows = [(key, step, value or None) for key, step, value in make_skewed_rows()]
    expected = []
    for key, group in group_by_key(rows).items():
        runs = [
            (value, [step // 5 for step, _ in run])
            for value, run in itertools.groupby(group, lambda row: row[1])
        ]
        end_times = [times[0] for _, times in runs[1:]] + [None]
        expected += [
            (key, n + 1, value, times[0], end_times[n], len(times))
            for n, (value, times) in enumerate(runs)
        ]
    with configured(settings):
        df = spark.createDataFrame(rows, "key string, step int, value int").withColumn(
            "time", F.expr("step div 5")
        )
        assert_same_rows(
            collapse_into_periods(df, "key", "value", "time", "step"), expected
        )


def test_fill_gaps_uses_per_key_range_or_explicit_bounds(spark):
    df = spark.createDataFrame(
        [("a", 2, 1.0), ("a", 4, 2.0), (None, 5, 3.0)],
        "key string, day int, value double",
    )
    expected = [("a", 2, 1.0), ("a", 3, None), ("a", 4, 2.0), (None, 5, 3.0)]
    assert_same_rows(fill_gaps(df, ["key"], "day"), expected)
    padding_rows = [("a", 5, None), (None, 2, None), (None, 3, None), (None, 4, None)]
    assert_same_rows(
        fill_gaps(df, ["key"], "day", F.lit(2), F.lit(5)), expected + padding_rows
    )


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_repeated_pairs_match_brute_force_across_block_sizes(spark, block_size):
    rng = random.Random(block_size)
    baskets = [
        sorted(rng.sample(range(60), size))
        for size in [45, 20, 20, 12, 9, *[1, 2, 3, 4, 5] * 8]
    ]
    baskets.append(baskets[1])
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    basket_items = [
        (f"b{i}", item) for i, basket in enumerate(baskets) for item in basket
    ]
    result = count_repeated_pairs(
        spark.createDataFrame(basket_items, "basket string, item int"), block_size
    )
    assert_same_rows(
        result, [(*pair, count) for pair, count in pair_counts.items() if count >= 2]
    )


def test_basket_containing_all_items_does_not_cause_pair_explosion(spark):
    """Check that the largest basket is not expanded: its five billion pairs would take too long to count."""
    items = spark.range(100_000).withColumnRenamed("id", "item")
    basket_items = items.withColumn("basket", F.lit(-1)).union(
        items.withColumn("basket", F.expr("item div 2"))
    )
    assert count_repeated_pairs(basket_items).groupBy("baskets").count().collect() == [
        (2, 50_000)
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(1).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2300)),
        (5000, 5001),
    ]
    components = defaultdict(set)
    for vertex, component in connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect():
        components[component].add(vertex)
    assert sorted(components.values(), key=min) == [
        set(range(1000)),
        set(range(2000, 2300)),
        {5000, 5001},
    ]


def test_page_rank_matches_power_iteration(spark):
    rng = random.Random(1)
    pairs = itertools.combinations(range(12), 2)
    edges = [
        (a, b, rng.randint(2, 9)) for a, b in pairs if a == 0 or rng.random() < 0.2
    ]
    weights = np.zeros((12, 12))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(12, 1 / 12)
    for _ in range(7):
        scores = 0.15 / 12 + 0.85 * (scores / weights.sum(axis=1)) @ weights
    result = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long"), 7, 0.85
    )
    assert_same_rows(
        result,
        list(zip(range(12), (weights > 0).sum(axis=1).tolist(), scores.tolist())),
    )


def test_nearby_sites_match_brute_force_in_city_at_poles_and_across_antimeridian(spark):
    rng = random.Random(1)

    def generate_points(count):
        centers = [(-23.5, -46.6, 0.6)] * 3 + [
            (-23.5, -46.6, 0.005),
            (89.7, 0, 0.3),
            (0, 179.9, 0.5),
            (10, 10, 60),
        ]
        for lat, lng, jitter in rng.choices(centers, k=count):
            yield lat + rng.uniform(-jitter, jitter), (
                lng + rng.uniform(-jitter, jitter) + 180
            ) % 360 - 180

    def haversine_km(a, b):
        (lat_a, lng_a), (lat_b, lng_b) = map(math.radians, a), map(math.radians, b)
        lng_term = (
            math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
        )
        return (
            2
            * EARTH_RADIUS_KM
            * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lng_term))
        )

    sites = [
        (*point, rng.randint(1, 5))
        for point in [*generate_points(400), (0.0, 0.0), (0.0, 0.0)]
    ]
    query_points = [
        *generate_points(150),
        sites[0][:2],
        (-90.0, 0.0),
        (90.0, 45.0),
        (0.0, 0.0),
        (0.0, -180.0),
    ]
    expected = []
    for i, point in enumerate(query_points):
        site_distances = [(haversine_km(point, site[:2]), site[2]) for site in sites]
        expected.append(
            (
                i,
                sum(weight for distance, weight in site_distances if distance <= 50),
                min(site_distances)[0],
            )
        )
    result = summarize_nearby_sites(
        spark.createDataFrame(
            [(i, *point) for i, point in enumerate(query_points)],
            ["place", "lat", "lng"],
        ),
        spark.createDataFrame(sites, "lat double, lng double, weight long"),
        radius_km=50,
    )
    assert_same_rows(result, expected)
