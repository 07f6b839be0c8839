"""Test the physical plan properties that determine whether a job scales to large data."""

import re

import pytest

from orderloom.jobs import BATCH_JOBS
from orderloom.plans.tables import TABLE_BUILDERS, open_tables
from tests.comparing import get_physical_plan
from tests.made_up import write_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Jobs that run as a single query plan, without materializing intermediate results.
SINGLE_PLAN_JOBS = [
    "top_categories",
    "delivery_kpis",
    "csv_infer_schema",
    "duplicate_key_audit",
    "orphan_key_audit",
    "fact_reconciliation",
    "payment_reconciliation",
    "order_snapshot_diff",
    "monthly_sales_kpis",
    "daily_revenue_trend",
    "revenue_cube",
    "top_products_per_category",
    "seller_scorecard",
    "cohort_retention",
    "delivery_by_route",
    "open_order_backlog",
]


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def assert_scalable(df):
    """Assert that the plan has no Cartesian, nested loop or Python operators and broadcasts only hot-key rows."""
    assert not [
        name for name in operators(df) if re.search("Cartesian|NestedLoop|Python", name)
    ]
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", get_physical_plan(df)
    )
    assert all(name.startswith("_hot_") for name in broadcast_columns)


@pytest.mark.parametrize("name", TABLE_BUILDERS)
def test_model_tables_do_not_require_broadcast_or_window(
    spark, configured, sample_dir, name
):
    with configured(NO_BROADCAST_CONF):
        table = open_tables(spark, sample_dir)[name]
        assert_scalable(table)
        assert "Window" not in operators(table)


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_reports_do_not_require_broadcast(spark, configured, sample_dir, name):
    with configured(NO_BROADCAST_CONF):
        assert_scalable(BATCH_JOBS[name](spark, sample_dir))


def test_top_categories_prunes_inputs_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(BATCH_JOBS["top_categories"](spark, sample_dir))
    assert set(re.findall(r"raw_(\w+)\.parquet", plan)) == {
        "order_items",
        "products",
        "category_translation",
    }
    assert "ReadSchema: struct<order_id:string,product_id:string,price:string>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_order_fact_joins_per_order_inputs_without_reshuffling(
    spark, configured, sample_dir
):
    with configured(NO_BROADCAST_CONF):
        fact = open_tables(spark, sample_dir).order_fact(
            "delivery_days", "order_revenue", "review_score"
        )
        assert operators(fact).count("Exchange") == 3


def test_top_products_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert (
        operators(BATCH_JOBS["top_products_per_category"](spark, sample_dir)).count(
            "WindowGroupLimit"
        )
        == 2
    )


def test_item_fact_handles_skewed_keys_in_every_join(spark, configured, tmp_path):
    keys = ["hot" if i % 3 == 0 else str(i) for i in range(300)]
    tables = {
        "raw_order_items": [
            dict.fromkeys(("order_id", "product_id", "seller_id"), key) for key in keys
        ],
        "raw_orders": [
            {"order_id": str(i), "customer_id": key} for i, key in enumerate(keys)
        ],
    }
    with configured(NO_BROADCAST_CONF):
        plan = get_physical_plan(
            open_tables(spark, write_tables(tmp_path, tables))["gold_fact_order_items"]
        )
    skew_join_keys = re.findall(
        r"Right keys \[1\]: \[_cold_(\w+)#.*\n.*\nJoin condition: isnull\(_star_aside",
        plan,
    )
    assert sorted(skew_join_keys) == [
        "customer_id",
        "order_id",
        "product_id",
        "seller_id",
    ]
