"""Tests for sketch error bounds and stratified sampling guarantees."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderloom.analytics import sketches
from orderloom.analytics.sampling import sample_orders_by_stratum, order_sample_extract
from orderloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from orderloom.sources.raw import read_raw
from tests.comparing import assert_same_rows, fetch_rows


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir
):
    exact = fetch_rows(
        data_dir,
        """
        SELECT ['month_category', 'month', 'category', 'total'][grouping(year_month, category_english) + 1],
               year_month, category_english, count(*), count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM (SELECT *, strftime(purchase_date, '%Y-%m') AS year_month FROM gold_fact_order_items)
        LEFT JOIN silver_customers USING (customer_id)
        GROUP BY CUBE (year_month, category_english) HAVING count(*) > 0
        """,
    )
    estimates = {
        row[:4]: row[4:]
        for row in sketches.approx_distinct_rollup(spark, data_dir).collect()
    }
    assert estimates.keys() == {row[:4] for row in exact}
    for row in exact:
        assert estimates[row[:4]] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list, {("all", None): []})
    for state, minutes in fetch_rows(
        data_dir,
        """
        SELECT customer_state, floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 60) AS minutes
        FROM silver_orders LEFT JOIN silver_customers USING (customer_id) WHERE minutes IS NOT NULL ORDER BY minutes
        """,
    ):
        groups["state", state].append(minutes)
        groups["all", None].append(minutes)
    actual = sketches.approx_delivery_percentiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in actual:
        values = groups[row[:2]]
        for q, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in (values or [None])
            assert bisect_left(values, estimate) <= (q + 0.005) * len(values)
            assert bisect_right(values, estimate) >= (q - 0.005) * len(values)


def assert_heavy_hitters(actual, ids):
    counts = Counter(value for value in ids if value is not None)
    total = counts.total()
    assert {value for value, count in counts.items() if count >= 0.002 * total} <= {
        row.id for row in actual
    }
    for row in actual:
        assert row.total_rows == total and counts[row.id] >= 0.001 * total
        assert abs(row.estimated_rows - counts[row.id]) <= 0.001 * total


def test_finds_seller_and_product_heavy_hitters(spark, data_dir):
    actual = sketches.approx_heavy_hitters(spark, data_dir).collect()
    for column in ("seller_id", "product_id"):
        ids = [
            value
            for (value,) in fetch_rows(
                data_dir, f"SELECT {column} FROM raw_order_items"
            )
        ]
        assert_heavy_hitters([row for row in actual if row.column_name == column], ids)


def test_early_heavy_hitters_are_retained_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    row_id = F.col("id")
    key = (
        F.when(row_id < 1300, row_id % 2 - 2)
        .when(row_id < 30_000, F.floor(F.sqrt(row_id * 8)))
        .otherwise(row_id)
    )
    df = spark.range(300_000, numPartitions=3).select(key.cast("string").alias("key"))
    actual = sketches.find_heavy_hitters(df, "key").collect()
    assert {row.id for row in actual} == {"-1", "-2"}
    assert_heavy_hitters(actual, [row.key for row in df.collect()])


def test_sample_includes_ten_percent_of_orders_per_state_and_all_child_rows(
    spark, warehouse, data_dir
):
    sample = order_sample_extract(spark, data_dir, warehouse).collect()
    population = fetch_rows(
        data_dir,
        "SELECT order_id, customer_state, purchase_date FROM silver_orders "
        "LEFT JOIN silver_customers USING (customer_id) WHERE order_id IS NOT NULL",
    )
    assert {row[:3] for row in sample} <= set(population)
    expected_counts = {
        state: math.ceil(size / 10)
        for state, size in Counter(row[1] for row in population).items()
    }
    assert Counter(row.customer_state for row in sample) == expected_counts
    month_counts, sample_month_counts = (
        Counter(str(row[2])[:7] for row in rows) for rows in (population, sample)
    )
    assert all(
        0.05 <= sample_month_counts[month] / size <= 0.15
        for month, size in month_counts.items()
        if size >= 1000
    )

    ids = {row.order_id for row in sample}
    for source, count_col in (
        ("order_items", "item_rows"),
        ("payments", "payment_rows"),
        ("reviews", "review_rows"),
    ):
        expected = [
            row
            for row in read_raw(spark, data_dir, f"raw_{source}").collect()
            if row.order_id in ids
        ]
        assert_same_rows(warehouse.table(f"sample_{source}"), expected)
        assert Counter({row.order_id: row[count_col] for row in sample}) == Counter(
            row.order_id for row in expected
        )


def test_sample_depends_only_on_seed(spark, configured):
    orders_df = spark.range(500).selectExpr(
        "string(id) AS order_id", "id % 3 = 0 AS state"
    )
    baseline = set(sample_orders_by_stratum(orders_df, "state", 10, seed=1).collect())
    with configured({MIN_SLICE_ROWS_SETTING: "1"}):
        assert (
            set(
                sample_orders_by_stratum(
                    orders_df.repartition(7), "state", 10, seed=1
                ).collect()
            )
            == baseline
        )
    assert (
        set(sample_orders_by_stratum(orders_df, "state", 10, seed=2).collect())
        != baseline
    )
