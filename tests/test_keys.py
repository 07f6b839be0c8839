"""Verify that lookups with too many keys for an IN list match a join and skip most data when keys are clustered."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.operators.keys import MAX_LISTED_KEYS, compute_key_cover, filter_by_keys
from orderloom.sources.layout import Layout
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, recorded_scans, get_shuffle_write_metric

HISTORY_ROW_COUNT = 400_000
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "'",
    "a\\b",
    "a`b",
    "é",
    "￿",
    "😀",
    "x" * 70,
    "x" * 70 + "y",
]
# Disable codegen fallback so that a filter too large to compile raises an error.
LARGE_TABLES_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.fallback": "false",
}


def make_order_ids(numbers):
    return [f"order-{number:012}" for number in numbers]


def make_keys_df(spark, keys):
    return spark.createDataFrame(pa.table({"order_id": pa.array(keys, pa.string())}))


@pytest.fixture(scope="module")
def history(spark):
    warehouse = Warehouse.temporary(spark)
    orders_df = spark.range(HISTORY_ROW_COUNT).select(
        F.format_string("order-%012d", "id").alias("order_id")
    )
    warehouse.replace(
        "orders",
        orders_df.union(make_keys_df(spark, EDGE_CASE_KEYS * 2)),
        Layout.sorted("order_id", 100_000),
    )
    return warehouse.table("orders")


def test_large_batch_of_new_and_existing_keys_avoids_full_table_scan(
    spark, history, configured
):
    scattered_numbers = random.Random(1).sample(range(HISTORY_ROW_COUNT), 100)
    existing_keys = make_order_ids(
        {
            *range(HISTORY_ROW_COUNT - 25_000, HISTORY_ROW_COUNT),
            *range(70_000, 75_000),
            *scattered_numbers,
        }
    )
    keys_df = make_keys_df(
        spark,
        [
            *existing_keys,
            *existing_keys[:50],
            *make_order_ids(range(HISTORY_ROW_COUNT, HISTORY_ROW_COUNT + 20_000)),
            *EDGE_CASE_KEYS,
        ],
    )
    with configured(LARGE_TABLES_CONF), recorded_scans(spark) as scans:
        actual = filter_by_keys(history, keys_df).collect()
    assert_same_rows(actual, [(key,) for key in existing_keys + EDGE_CASE_KEYS * 2])
    [rows_read] = [scan.rows for scan in scans if scan.table == "orders"]
    assert rows_read < len(existing_keys) + 256 * (
        len(scattered_numbers) + len(EDGE_CASE_KEYS) + 4
    )


def test_filter_by_keys_matches_all_scattered_keys(spark, history, configured):
    keys = make_order_ids(
        random.Random(2).sample(range(HISTORY_ROW_COUNT), MAX_LISTED_KEYS + 1)
    )
    with configured(LARGE_TABLES_CONF):
        assert_same_rows(
            filter_by_keys(history, make_keys_df(spark, keys)), [(key,) for key in keys]
        )


def test_scattered_keys_avoid_full_table_shuffle(spark, configured):
    orders_df = spark.range(HISTORY_ROW_COUNT).selectExpr(
        "id", "md5(string(id)) AS order_id"
    )
    keys_df = (
        orders_df.filter("id % 32 = 0")
        .select("order_id")
        .union(make_keys_df(spark, EDGE_CASE_KEYS))
    )
    with configured(LARGE_TABLES_CONF):
        actual_df = filter_by_keys(
            orders_df.select("order_id").union(make_keys_df(spark, EDGE_CASE_KEYS)),
            keys_df,
        )
        assert get_shuffle_write_metric(actual_df, "Records") < HISTORY_ROW_COUNT / 4
        assert_same_rows(actual_df, keys_df)


@pytest.mark.parametrize(
    "max_values, max_ranges", [(2, 1), (20, 3), (300, 8), (1000, 1000)]
)
def test_key_cover_includes_all_keys_and_respects_size_limits(
    spark, max_values, max_ranges
):
    rng = random.Random(3)
    keys = EDGE_CASE_KEYS + [
        "".join(rng.choices("ab￿😀", k=rng.randrange(9))) for _ in range(800)
    ]
    values, ranges = compute_key_cover(
        make_keys_df(spark, keys), max_values, max_ranges
    )
    assert len(values) <= max_values and len(ranges) <= max_ranges
    bounds = [bound for key_range in ranges for bound in key_range]
    assert bounds == sorted(set(bounds)) and {*values, *bounds} <= set(keys)
    assert all(
        key in values or any(low <= key <= high for low, high in ranges) for key in keys
    )


@pytest.mark.parametrize("keys", [[], [None]])
def test_key_cover_has_no_ranges_for_empty_or_null_only_keys(spark, keys):
    assert compute_key_cover(make_keys_df(spark, keys)) == (keys, [])
