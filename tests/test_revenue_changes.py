"""Tests that incremental updates to the revenue mart match a full recomputation."""

import math
import random
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

from orderloom.plans.revenue_changes import compute_revenue_change
from tests.comparing import assert_same_rows

ITEM_SCHEMA = {
    "order_id": "string",
    "year_month": "string",
    "category_english": "string",
    "price": "double",
}
MART_SCHEMA = {
    "year_month": "string",
    "category_english": "string",
    "revenue": "double",
    "orders": "int64",
    "items": "int64",
}


def make_df(spark, rows, schema):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(schema, row)) for row in rows], pa.schema(schema)
        )
    )


def compute_expected_mart(items):
    groups = defaultdict(list)
    for order_id, month, category, price in items:
        groups[month, category].append((order_id, price))
    for key, sales in groups.items():
        prices = [price for _, price in sales if price is not None]
        yield *key, math.fsum(prices) if prices else None, len(
            {order_id for order_id, _ in sales} - {None}
        ), len(sales)


def replace_order_items(spark, mart, items, order_ids, new_items, may_read_fact=True):
    """Replace the given orders' items with `new_items` and return the updated mart and items."""
    updated_items = [item for item in items if item[0] not in order_ids] + new_items
    inputs = (
        [item for item in items if item[0] in order_ids],
        new_items,
        updated_items,
    )
    *change_dfs, fact_df = (
        make_df(spark, rows, ITEM_SCHEMA).withColumn("freight_value", F.lit(1.0))
        for rows in inputs
    )
    groups_df, updates_df = compute_revenue_change(
        make_df(spark, mart, MART_SCHEMA),
        *change_dfs,
        fact_df if may_read_fact else None,
    )
    affected_keys = set(map(tuple, groups_df.collect()))
    return [row for row in mart if row[:2] not in affected_keys] + list(
        map(tuple, updates_df.collect())
    ), updated_items


def test_typical_changes_do_not_read_fact_table(spark):
    items = [(f"o{n % 20}", "2024-03", "books", 10.1 + n) for n in range(50)] + [
        ("late", None, "toys", 5.0)
    ]
    new_items = [
        ("o1", "2024-04", "books", 7.0),
        ("late", "2024-04", "toys", 5.0),
        ("new", "2024-03", None, None),
    ]
    mart, items = replace_order_items(
        spark,
        list(compute_expected_mart(items)),
        items,
        {"o1", "o2", "late", "new"},
        new_items,
        may_read_fact=False,
    )
    assert_same_rows(mart, list(compute_expected_mart(items)))


def test_groups_are_recomputed_when_subtraction_is_unreliable(spark):
    # Maps each category to (retained price, removed price).
    prices = {
        "unpriced": (None, 5.0),
        "free": (0.0, 5.0),
        "unpriced and free": (None, 0.0),
        "tiny": (1e-7, 1000.0),
        "dwarfed": (12.34, 1e30),
        "infinite": (12.34, math.inf),
    }
    items = [
        (order_id, None, name, price)
        for name, pair in prices.items()
        for order_id, price in zip(("in", "out"), pair)
    ]
    mart, items = replace_order_items(
        spark, list(compute_expected_mart(items)), items, {"out"}, []
    )
    assert set(mart) == set(compute_expected_mart(items))


def test_mart_does_not_drift_across_random_change_batches(spark):
    rng = random.Random(1)
    order_ids = [None, *(f"o{i}" for i in range(25))]

    def generate_items(order_id):
        month = rng.choice([None, "2024-03", "2024-04"])
        prices = [None, None, 0.0, 0.1, -0.1, 1.005, 19.99, 1e9]
        return [
            (order_id, month, rng.choice([None, "a", "b"]), rng.choice(prices))
            for _ in range(rng.randrange(4))
        ]

    mart, items = [], []
    for batch_size in (26, 8, 0, 15, 8):
        changed_ids = rng.sample(order_ids, batch_size)
        mart, items = replace_order_items(
            spark,
            mart,
            items,
            changed_ids,
            [item for order_id in changed_ids for item in generate_items(order_id)],
        )
        assert_same_rows(mart, list(compute_expected_mart(items)))
