"""Verify that every exact job matches its SQL definition on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.definitions import get_definition_sql
from orderloom.jobs import BATCH_JOBS
from orderloom.operators.ordered import MIN_SLICE_ROWS_SETTING
from tests.comparing import assert_matches_sql

# Jobs whose SQL definition is named after its output. All other definitions use the job name.
DEFINITION_NAMES = {
    "table_overwrite": "payments_by_type",
    "sql_over_gold": "sales_by_quarter_and_route",
    "gold_csv_export": "gold_column_figures",
    "csv_scan_multiline": "landed_reviews",
    "csv_infer_schema": "landed_column_types",
    "landing_file_check": "landed_file_verdicts",
    "unreadable_value_quarantine": "unreadable_values",
    "source_column_profile": "column_profile",
    "duplicate_key_audit": "repeated_keys",
    "orphan_key_audit": "link_integrity",
    "payment_reconciliation": "mispaid_orders",
    "order_timeline_check": "broken_timeline_rules",
    "silver_orders_upsert": "current_orders",
    "category_month_incremental": "current_revenue_by_category_month",
    "order_snapshot_diff": "order_differences",
}

# These jobs are tested against error bounds and accuracy thresholds instead.
INEXACT_JOBS = {
    "approx_distinct_rollup",
    "approx_delivery_percentiles",
    "approx_heavy_hitters",
    "order_sample_extract",
    "late_delivery_risk",
    "delivery_days_estimate",
    "review_text_low_score",
    "customer_segments",
    "product_recommendations",
    "category_demand_forecast",
    "review_complaint_topics",
}

EXACT_JOBS = [name for name in BATCH_JOBS if name not in INEXACT_JOBS]

ORDERED_GROUP_JOBS = [
    "order_status_history",
    "customer_state_history",
    "price_outliers",
    "seller_revenue_concentration",
    "seller_payment_split",
    "customer_rfm",
    "fulfilment_stage_times",
    "zip_centroids",
    "point_in_time_features",
]


def assert_as_defined(spark, name, data_dir):
    assert_matches_sql(
        BATCH_JOBS[name](spark, data_dir),
        data_dir,
        get_definition_sql(DEFINITION_NAMES.get(name, name)),
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request):
    """Run the comparisons for all selected jobs concurrently, since small jobs spend most of their time waiting."""
    data_dir = request.getfixturevalue(request.param)
    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_as_defined, spark, name, data_dir)
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", ORDERED_GROUP_JOBS)
def test_job_matches_sql_definition_with_sliced_groups_and_broadcast_disabled(
    spark, configured, awkward_dir, name
):
    with configured(
        {MIN_SLICE_ROWS_SETTING: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_as_defined(spark, name, awkward_dir)
