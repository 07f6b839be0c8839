"""Verify that drill-down queries return the same results for any table layout and prune month-partitioned facts."""

import pytest

from orderloom.definitions import get_definition_sql, with_definitions
from orderloom.operators.frames import labels
from orderloom.plans.drilldown import month_close, get_order_details
from orderloom.plans.refresh import refresh
from orderloom.plans.tables import FACT_SOURCES, open_tables
from orderloom.sources.csv_files import write_csv
from orderloom.sources.raw import EXPORT_SOURCES, read_raw
from orderloom.sources.warehouse import Warehouse
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    recorded_scans,
    fetch_rows,
)
from tests.made_up import write_tables

ITEM_FACT = "gold_fact_order_items"


@pytest.fixture(scope="module")
def by_month(spark, sample_dir, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse = Warehouse.temporary(spark)
    for source in EXPORT_SOURCES:
        write_csv(
            read_raw(spark, sample_dir, f"raw_{source}"), f"{landing_dir}/{source}.csv"
        )
    refresh(warehouse, str(landing_dir), rows_per_file=200)
    return warehouse


def test_initial_refresh_can_partition_facts_by_month(by_month):
    for name in FACT_SOURCES:
        grouped = (
            by_month.table(name)
            .selectExpr("input_file_name() AS file", "year_month")
            .groupBy("file", "year_month")
        )
        counts = grouped.count().collect()
        assert by_month.entry(name).number == 1
        assert (
            len({row.file for row in counts}) == len(counts)
            and max(row["count"] for row in counts) <= 200
        )


def test_refresh_rejects_zero_rows_per_file_before_writing(warehouse, tmp_path):
    with pytest.raises(ValueError, match="at least one row"):
        refresh(warehouse, str(tmp_path), rows_per_file=0)
    assert warehouse.table_names() == []


def test_month_close_scans_only_three_month_partitions(spark, by_month, sample_dir):
    with recorded_scans(spark) as scans:
        assert_matches_sql(
            month_close(spark, by_month.location),
            sample_dir,
            get_definition_sql("month_close"),
        )
    files = by_month.table(ITEM_FACT).inputFiles()
    expected_files = [
        file
        for file in files
        if any(f"={month}/" in file for month in ("2024-10", "2024-09", "2023-10"))
    ]
    assert {scan.table for scan in scans} == {"gold_dim_date", ITEM_FACT}
    assert (
        sum(scan.files for scan in scans if scan.table == ITEM_FACT)
        == len(expected_files)
        < len(files) / 4
    )


def test_month_close_compares_january_across_year_boundary(spark, tmp_path):
    sales = [
        ("2024-01-31", "a", "30"),
        ("2023-12-01", "a", "20"),
        ("2023-01-15", "a", "-5"),
        ("2024-02-01", "a", "99"),
    ]
    sales += [("2023-12-31", "missing", "7")]
    tables = {
        "raw_orders": [
            {"order_id": day, "order_purchase_timestamp": day} for day, _, _ in sales
        ],
        "raw_order_items": [
            {"order_id": day, "product_id": product, "price": price}
            for day, product, price in sales
        ],
        "raw_products": [{"product_id": "a"}],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_same_rows(
        month_close(spark, data_dir, "2024-01"),
        [
            ("2024-01", "unknown", 30.0, 1, 1, 20.0, -5.0, 0.5, None),
            ("2024-01", None, None, 0, 0, 7.0, None, None, None),
        ],
    )
    with pytest.raises(ValueError):
        month_close(spark, data_dir, "January")


def test_order_details_returns_all_items_and_prunes_files(
    spark, by_month, configured, sample_dir
):
    join_clause = "gold_orders_enriched AS o FULL JOIN gold_fact_order_items AS i USING (order_id)"
    [ids] = fetch_rows(
        sample_dir,
        "SELECT arg_max(order_id, item_count), min(order_id) FILTER (i.order_id IS NULL), "
        f"min(order_id) FILTER (o.order_id IS NULL) FROM {join_clause}",
    )
    expected_sql = with_definitions(
        "SELECT o.* REPLACE (coalesce(o.order_id, i.order_id) AS order_id), order_item_id, product_id, "
        f"category_english, seller_id, seller_state, price, freight_value FROM {join_clause} WHERE order_id IN {ids}"
    )
    keys_df = labels(
        spark,
        [{"order_id": order_id} for order_id in (*ids, ids[0], "no such order", None)],
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "20k"}), recorded_scans(
        spark
    ) as scans:
        assert_matches_sql(
            get_order_details(open_tables(spark, by_month.location), keys_df),
            sample_dir,
            expected_sql,
        )
    [orders_scan], [items_scan] = (
        [scan for scan in scans if scan.table == name]
        for name in reversed(FACT_SOURCES)
    )
    assert orders_scan.rows < by_month.table(orders_scan.table).count() / 4
    assert items_scan.files < len(by_month.table(ITEM_FACT).inputFiles()) / 4


def test_order_details_is_empty_for_empty_tables(spark, empty_dir):
    assert get_order_details(
        open_tables(spark, empty_dir), labels(spark, [{"order_id": "o1"}])
    ).isEmpty()
