"""Verify that incrementally loading files that arrive after an export matches a full refresh of all rows."""

import csv
import io
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.plans.compaction import compact_facts, sort_by_lookup_keys
from orderloom.plans.incremental import (
    REJECTED_FILES_TABLE,
    SEEN_FILES_TABLE,
    load_files,
    load_in_batches,
)
from orderloom.plans.migration import migrate
from orderloom.plans.refresh import refresh
from orderloom.plans.tables import (
    FACT_SOURCES,
    GOLD_BUILDERS,
    TABLE_BUILDERS,
    Tables,
    open_tables,
)
from orderloom.quality.invariants import check_warehouse_invariants
from orderloom.sources.csv_files import write_csv
from orderloom.sources.increments import Batch
from orderloom.sources.raw import (
    EXPORT_SOURCES,
    SOURCE_COLUMNS,
    read_raw,
    get_schema_ddl,
)
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, get_physical_plan, recorded_scans
from tests.made_up import generate_edge_case_tables, write_tables
from tests.test_refresh import write_landing_files, drop_lineage_columns

# Synthetic late-arriving rows for the test_refresh export, where o9 has an item and a payment but no order row.
LATE_ORDER = {
    "order_id": "o9",
    "customer_id": "c2",
    "order_purchase_timestamp": "2020-04-03 10:00:00",
}
LATE_PAYMENT = {"order_id": "o2", "payment_type": "voucher", "payment_value": "4.00"}


def make_csv_text(source, rows):
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, SOURCE_COLUMNS[source][::-1], quoting=csv.QUOTE_NOTNULL
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_landing_files_df(spark, *files):
    rows = [
        (name, source, datetime(2024, 11, day, 12), content)
        for name, source, day, content in files
    ]
    return spark.createDataFrame(rows, get_schema_ddl("landing_files"))


def get_payment_value(warehouse, order_id):
    return (
        warehouse.table("gold_orders_enriched")
        .filter(F.col("order_id") == order_id)
        .first()
        .payment_value
    )


def get_base_file_mtimes(warehouse):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(urlparse(warehouse.location).path).glob("*/*/*.parquet")
    }


@pytest.fixture
def refreshed(warehouse, tmp_path):
    refresh(warehouse, write_landing_files(tmp_path))
    return warehouse


def test_incremental_load_of_all_sources_matches_full_refresh(
    spark, warehouse, tmp_path
):
    def normalize_csv_value(value):
        return value.replace("\r", "") or None if isinstance(value, str) else value

    tables = {
        source: [
            {name: normalize_csv_value(value) for name, value in row.items()}
            for row in rows
        ]
        for source, rows in (
            (source, generate_edge_case_tables(seed=2)[f"raw_{source}"])
            for source in EXPORT_SOURCES
        )
    }
    refresh(
        warehouse,
        write_landing_files(
            tmp_path,
            **{
                source: make_csv_text(source, rows[::2])
                for source, rows in tables.items()
            },
        ),
    )
    # Items, payments and reviews arrive before their orders, and dimension updates arrive last.
    arrival_days = {
        source: 1 if source in ("order_items", "payments", "reviews") else 2
        for source in tables
    }
    arrival_days |= dict.fromkeys(
        ("customers", "products", "sellers", "category_translation"), 3
    )
    files = (
        (source, source, arrival_days[source], make_csv_text(source, rows[1::2]))
        for source, rows in tables.items()
    )
    load_in_batches(warehouse, make_landing_files_df(spark, *files), batch_count=3)

    expected_tables = open_tables(
        spark,
        write_tables(
            tmp_path / "raw", {f"raw_{name}": rows for name, rows in tables.items()}
        ),
    )

    def assert_table_matches(name):
        actual_df = drop_lineage_columns(warehouse.table(name))
        assert sorted(actual_df.dtypes) == sorted(expected_tables[name].dtypes)
        assert_same_rows(actual_df, expected_tables[name].select(actual_df.columns))

    run_concurrently(spark, TABLE_BUILDERS, assert_table_matches)
    assert all(row.holds for row in check_warehouse_invariants(warehouse).collect())


def test_batch_writes_only_affected_rows_and_loads_each_file_once(spark, refreshed):
    original_mtimes = get_base_file_mtimes(refreshed)
    payment_csv = make_csv_text("payments", [LATE_PAYMENT])
    first_batch_df = make_landing_files_df(
        spark,
        ("a.csv", "payments", 1, payment_csv),
        ("cut.csv", "payments", 1, payment_csv[:-8]),
        ("bare.csv", "payments", 1, make_csv_text("payments", [])),
        ("narrow.csv", "payments", 1, "order_id\no2\n"),
        ("other.csv", "refunds", 1, payment_csv),
    )
    assert set(load_files(refreshed, first_batch_df)) == {
        *("bronze_payments", "silver_payments", "gold_orders_enriched"),
        *(SEEN_FILES_TABLE, REJECTED_FILES_TABLE),
    }
    assert (
        spark.read.parquet(
            f"{refreshed.files('gold_orders_enriched')}/_increments/rows"
        ).count()
        == 1
    )
    assert original_mtimes.items() <= get_base_file_mtimes(refreshed).items()

    assert load_files(refreshed, first_batch_df) == []
    load_files(
        refreshed,
        first_batch_df.union(
            make_landing_files_df(spark, ("again.csv", "payments", 2, payment_csv))
        ),
    )
    assert get_payment_value(refreshed, "o2") == 70
    [loaded] = (
        refreshed.table("bronze_payments")
        .filter("_source_file != 'payments.csv'")
        .collect()
    )
    assert (loaded["_source_file"], loaded["payment_value"]) == (
        "a.csv",
        "4.00",
    ) and loaded["_ingest_timestamp"]
    assert_same_rows(
        refreshed.table(REJECTED_FILES_TABLE).select("file_name", "reason", "copy_of"),
        [
            ("cut.csv", "broken", None),
            ("bare.csv", "empty", None),
            ("narrow.csv", "missing_columns", None),
            ("other.csv", "unknown_source", None),
            ("again.csv", "resent", "a.csv"),
        ],
    )

    migrate(refreshed, "orc")
    assert refreshed.entry("bronze_payments").view is None
    load_files(
        refreshed,
        make_landing_files_df(
            spark,
            ("b.csv", "payments", 3, make_csv_text("payments", [LATE_PAYMENT] * 2)),
        ),
    )
    assert get_payment_value(refreshed, "o2") == 78


@pytest.mark.parametrize(
    "step", [(Batch, "commit"), (Warehouse, "publish_view")], ids=["before", "during"]
)
def test_interrupted_commit_recovers_without_data_loss_or_duplicates(
    spark, refreshed, monkeypatch, step
):
    def interrupt(*args, **kwargs):
        raise InterruptedError

    payment_file = ("p.csv", "payments", 1, make_csv_text("payments", [LATE_PAYMENT]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(*step, interrupt)
        load_files(refreshed, make_landing_files_df(spark, payment_file))
    assert get_payment_value(refreshed, "o2") == 66

    restarted = Warehouse.at(spark, refreshed.location)
    load_files(
        restarted,
        make_landing_files_df(
            spark,
            payment_file,
            ("o.csv", "orders", 2, make_csv_text("orders", [LATE_ORDER])),
        ),
    )
    restarted.attach_stored()
    assert (get_payment_value(restarted, "o2"), get_payment_value(restarted, "o9")) == (
        70,
        16.5,
    )
    assert restarted.table("gold_dim_date").count() == 96
    revenue_df = restarted.table("gold_revenue_by_category_month").filter(
        "year_month IS NULL OR year_month = '2020-04'"
    )
    assert_same_rows(revenue_df, [("2020-04", "books", 15.0, 1, 1)])


@pytest.fixture(scope="module")
def sorted_history(spark, sample_dir, tmp_path_factory):
    """Return a sample warehouse with its layout optimized for incremental loads, and its initial table row counts."""
    warehouse = Warehouse.temporary(spark)
    tmp_path = tmp_path_factory.mktemp("history")
    for source in EXPORT_SOURCES:
        write_csv(
            read_raw(spark, sample_dir, f"raw_{source}"), f"{tmp_path}/{source}.csv"
        )
    # The refresh preserves the existing layout of the fact tables.
    warehouse.replace_all(
        open_tables(spark, write_tables(tmp_path / "none", {})).recipes(FACT_SOURCES)
    )
    compact_facts(warehouse, rows_per_file=200)
    row_counts = refresh(warehouse, str(tmp_path))
    sort_by_lookup_keys(warehouse)
    return warehouse, row_counts


def test_single_order_batch_skips_most_data_in_sorted_tables(
    spark, sorted_history, configured
):
    warehouse, row_counts = sorted_history
    fact_file_count = len(warehouse.table("gold_fact_order_items").inputFiles())

    # Correct an order's purchase date from March to April, and add an item, a payment and a review.
    item = (
        warehouse.table("gold_fact_order_items")
        .filter("year_month = '2024-03'")
        .dropna()
        .first()
    )
    order_key = {"order_id": item.order_id}
    updated_order = {
        "customer_id": item.customer_id,
        "order_status": " ",
        "order_purchase_timestamp": "2024-04-02",
    }
    new_item = {
        "product_id": item.product_id,
        "seller_id": item.seller_id,
        "price": "5",
    }
    rows = {
        "orders": updated_order,
        "order_items": new_item,
        "payments": LATE_PAYMENT,
        "reviews": {"review_score": "1"},
    }
    landing_df = make_landing_files_df(
        spark,
        *(
            (source, source, 1, make_csv_text(source, [row | order_key]))
            for source, row in rows.items()
        ),
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "20k"}), recorded_scans(
        spark
    ) as scans:
        load_files(warehouse, landing_df)
    large_table_scans = [scan for scan in scans if row_counts.get(scan.table, 0) > 2000]
    assert len({scan.table for scan in large_table_scans}) > 7 and all(
        scan.rows < row_counts[scan.table] / 4 for scan in large_table_scans
    )
    assert (
        max(
            scan.files
            for scan in large_table_scans
            if scan.table == "gold_fact_order_items"
        )
        < fact_file_count / 5
    )

    stored_tables = Tables(warehouse.table)
    run_concurrently(
        spark,
        GOLD_BUILDERS,
        lambda name: assert_same_rows(
            Tables(warehouse.table, GOLD_BUILDERS)[name], stored_tables[name]
        ),
    )


def test_large_batch_avoids_full_table_scans(spark, sorted_history, configured):
    warehouse, row_counts = sorted_history
    item = warehouse.table("gold_fact_order_items").dropna().first()
    # Use sequential IDs: random IDs would each read a page, and these tables have far fewer pages than the batch has IDs.
    order_keys = [{"order_id": f"8{i:031x}"} for i in range(5000)]
    new_order = {
        "customer_id": item.customer_id,
        "order_purchase_timestamp": "2024-11-02",
    }
    new_item = {
        "product_id": item.product_id,
        "seller_id": item.seller_id,
        "price": "5",
    }
    rows = {
        "orders": new_order,
        "order_items": new_item,
        "payments": LATE_PAYMENT,
        "reviews": {"review_score": "4"},
    }
    csv_by_source = {
        source: make_csv_text(source, [row | key for key in order_keys])
        for source, row in rows.items()
    }
    landing_df = make_landing_files_df(
        spark,
        *(
            (f"many_{source}", source, 2, text)
            for source, text in csv_by_source.items()
        ),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "20k",
        # Disable codegen fallback so that a filter too large to compile raises an error.
        "spark.sql.codegen.fallback": "false",
        # Keep scans that return no rows in the plan so that they are counted.
        "spark.sql.adaptive.optimizer.excludedRules": (
            "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
        ),
    }
    with configured(settings), recorded_scans(spark) as scans:
        load_files(warehouse, landing_df)
    large_table_scans = [scan for scan in scans if row_counts.get(scan.table, 0) > 2000]
    assert len({scan.table for scan in large_table_scans}) > 7
    assert [
        scan for scan in large_table_scans if scan.rows >= row_counts[scan.table] / 4
    ] == []

    assert (
        warehouse.table("gold_orders_enriched").filter("year_month = '2024-11'").count()
        == 5000
    )
    stored_tables = Tables(warehouse.table)
    run_concurrently(
        spark,
        GOLD_BUILDERS,
        lambda name: assert_same_rows(
            Tables(warehouse.table, GOLD_BUILDERS)[name], stored_tables[name]
        ),
    )


def test_increment_compaction_keeps_read_cost_bounded(spark, warehouse):
    warehouse.replace(
        "numbers", spark.range(50, numPartitions=1).withColumn("batch", F.lit(0))
    )
    read_costs = []
    for batch_id in range(1, 21):
        batch = Batch(warehouse)
        keys_df = spark.range(batch_id, batch_id + 2, numPartitions=1)
        batch.replace("numbers", keys_df, keys_df.withColumn("batch", F.lit(batch_id)))
        if batch_id != 3:
            batch.commit()
        df = warehouse.table("numbers")
        read_costs.append((get_physical_plan(df).count("\n("), len(df.inputFiles())))
    assert (
        max(node_count for node_count, _ in read_costs) == read_costs[1][0]
        and max(file_count for _, file_count in read_costs) < 20
    )
    assert_same_rows(
        df,
        [
            (key, min(key, 20) if key < 22 and key != 3 else 2 * (key == 3))
            for key in range(50)
        ],
    )
