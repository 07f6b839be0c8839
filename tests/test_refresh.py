"""End-to-end tests from CSV files to reports, using an export small enough to verify by hand."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom import cli
from orderloom.analytics.sales import monthly_sales_kpis, revenue_cube
from orderloom.changes.erasure import erase_inactive_customers
from orderloom.definitions import get_definition_sql
from orderloom.plans import bronze, publish, reports
from orderloom.plans.migration import migrate, get_stored_metrics
from orderloom.plans.refresh import build_table_inventory, monthly_coverage, refresh
from orderloom.plans.tables import (
    BRONZE_TABLES,
    TABLE_BUILDERS,
    SILVER_BUILDERS,
    Tables,
    open_tables,
)
from orderloom.quality.invariants import check_warehouse_invariants
from orderloom.quality.keys import duplicate_key_audit
from orderloom.sources.csv_files import write_csv
from orderloom.sources.raw import EXPORT_SOURCES, read_raw
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan

# Synthetic export covering these edge cases:
# - o1 is duplicated and is delivered two minutes after purchase, across midnight.
# - o2 is delivered on the estimated date but after the estimated timestamp.
# - o3 is in transit.
# - o4 is canceled, has no estimated delivery date and references an unknown customer.
# - o5 is delivered exactly at the estimated timestamp.
# - o6 is delivered before its purchase date and has no items.
# - o9 is an orphan key with no row in orders.
EXPORT_CSVS = {
    "orders": """\
order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,order_estimated_delivery_date
o1,c1,delivered,2019-12-30 23:59:00,2019-12-31 00:01:00,2020-01-05 00:00:00
o1,c1,delivered,2019-12-30 23:59:00,2019-12-31 00:01:00,2020-01-05 00:00:00
o2,c2,delivered,2020-01-10 08:00:00,2020-01-20 09:00:00,2020-01-20 00:00:00
o3,c1,shipped,2020-01-15 12:00:00,,2020-01-25 00:00:00
o4,c9,canceled,2020-02-27 10:00:00,2020-03-02 10:00:00,
o5,c2,delivered,2020-01-31 10:00:00,2020-02-06 00:00:00,2020-02-06 00:00:00
o6,c2,delivered,2020-04-01 10:00:00,2020-03-30 10:00:00,2020-04-10 00:00:00
""",
    "order_items": """\
order_id,order_item_id,product_id,seller_id,price,freight_value
o1,1,p1,s1,100.00,10.00
o1,2,p1,s1,100.00,10.00
o1,3,p2,s2,50.00,5.00
o2,1,p3,s2,30.00,3.00
o2,1,p3,s2,30.00,3.00
o3,1,p1,s1,120.00,12.00
o4,1,p9,s9,40.00,4.00
o5,1,p1,s1,,7.00
o9,1,p1,s2,15.00,1.50
""",
    "payments": """\
order_id,payment_type,payment_value
o1,credit_card,200.00
o1,voucher,50.00
o1,voucher,25.00
o2,bank_slip,66.00
o3,,132.00
o9,bank_slip,16.50
""",
    "reviews": '''\
order_id,review_score,review_creation_date,review.text
o1,5,2020-01-01 00:00:00,"first line, with a comma
second line says ""great"""
o1,2,2020-01-03 00:00:00,broke after two days
o2,2,2020-01-21 00:00:00,
o2,4,2020-01-21 00:00:00,
o3,1,2020-01-30 00:00:00,não chegou
o4,5,2020-03-03 00:00:00,
o4,,2020-03-04 00:00:00,
o5,5,,
o5,4,2020-02-07 00:00:00,
''',
    "customers": """\
customer_id,customer_unique_id,customer_city,customer_state
c1,u1,são paulo,SP
c1,u1,são paulo,SP
c2,u1,curitiba,PR
""",
    "products": "product_id,product_category_name,product_weight_g\np1,livros,500\np1,livros,500\np2,outra,200\np3,,\n",
    "sellers": "seller_id,seller_city,seller_state\ns1,campinas,SP\ns1,campinas,SP\ns2,niterói,RJ\n",
    "geolocation": """\
geolocation_zip_code_prefix,geolocation_lat,geolocation_lng
01310,-23.56,-46.65
01310,-23.56,-46
""",
    "category_translation": "product_category_name,product_category_name_english\nlivros,books\nbrinquedos,toys\n",
}

ROW_COUNTS = dict(zip(BRONZE_TABLES, (7, 9, 6, 9, 3, 4, 3, 2, 2))) | {
    "silver_orders": 6,
    "silver_order_items": 9,
    "silver_products": 3,
    "silver_customers": 2,
    "silver_sellers": 2,
    "silver_payments": 4,
    "silver_reviews": 5,
    "gold_dim_date": 94,
    "gold_dim_product": 3,
    "gold_dim_customer": 2,
    "gold_dim_seller": 2,
    "gold_fact_order_items": 9,
    "gold_orders_enriched": 6,
    "gold_revenue_by_category_month": 6,
    "gold_seller_performance": 3,
}


def write_landing_files(landing_dir, **overrides):
    for source, text in (EXPORT_CSVS | overrides).items():
        (landing_dir / f"{source}.csv").write_text(text, encoding="utf-8")
    return str(landing_dir)


def drop_lineage_columns(df):
    return df.drop("_ingest_timestamp", "_source_file")


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    warehouse = Warehouse.temporary(spark)
    assert (
        refresh(warehouse, write_landing_files(tmp_path_factory.mktemp("landing")))
        == ROW_COUNTS
    )
    return warehouse


def test_inventory_lists_all_tables_and_shows_orphan_revenue(spark, refreshed):
    spark.range(1).createOrReplaceTempView("not_a_table")
    inventory = build_table_inventory(refreshed).collect()
    assert {row.table_name: row.row_count for row in inventory} == ROW_COUNTS
    assert {row.table_name: row.revenue for row in inventory if row.revenue} == {
        "silver_order_items": 485,
        "gold_fact_order_items": 485,
        "gold_orders_enriched": 470,
        "gold_revenue_by_category_month": 485,
        "gold_seller_performance": 485,
    }


def test_order_fact(refreshed):
    assert_same_rows(
        refreshed.table("gold_orders_enriched"),
        [
            (
                "c1",
                "o1",
                date(2019, 12, 30),
                "delivered",
                1,
                1,
                250.0,
                25.0,
                3,
                275.0,
                2,
                2,
                "SP",
            ),
            (
                "c2",
                "o2",
                date(2020, 1, 10),
                "delivered",
                10,
                0,
                60.0,
                6.0,
                2,
                66.0,
                1,
                4,
                "PR",
            ),
            (
                "c1",
                "o3",
                date(2020, 1, 15),
                "shipped",
                None,
                None,
                120.0,
                12.0,
                1,
                132.0,
                0,
                1,
                "SP",
            ),
            (
                "c9",
                "o4",
                date(2020, 2, 27),
                "canceled",
                4,
                0,
                40.0,
                4.0,
                1,
                None,
                None,
                None,
                None,
            ),
            (
                "c2",
                "o5",
                date(2020, 1, 31),
                "delivered",
                6,
                1,
                None,
                7.0,
                1,
                None,
                None,
                4,
                "PR",
            ),
            (
                "c2",
                "o6",
                date(2020, 4, 1),
                "delivered",
                -2,
                1,
                None,
                None,
                None,
                None,
                None,
                None,
                "PR",
            ),
        ],
    )


def test_marts_distinguish_missing_from_untranslated_products(refreshed):
    assert_same_rows(
        refreshed.table("gold_revenue_by_category_month"),
        [
            ("2019-12", "books", 200.0, 1, 2),
            ("2019-12", "unknown", 50.0, 1, 1),
            ("2020-01", "books", 120.0, 2, 2),
            ("2020-01", "unknown", 60.0, 1, 2),
            ("2020-02", None, 40.0, 1, 1),
            (None, "books", 15.0, 1, 1),
        ],
    )
    assert_same_rows(
        refreshed.table("gold_seller_performance"),
        [
            ("s1", "SP", 320.0, 3, 320 / 3),
            ("s2", "RJ", 125.0, 3, 31.25),
            ("s9", None, 40.0, 1, 40.0),
        ],
    )


def test_reports_read_stored_tables(spark, refreshed):
    top_categories_df = reports.top_categories(spark, refreshed.location)
    assert top_categories_df.collect() == [
        ("books", 335.0, 4),
        ("unknown", 110.0, 2),
        (None, 40.0, 1),
    ]
    assert all(
        "/gold_fact_order_items/" in path for path in top_categories_df.inputFiles()
    )
    assert reports.delivery_kpis(spark, refreshed.location).collect() == [
        (3.8, 60.0, 3.33)
    ]


def test_bronze_applies_schema_preserves_values_and_adds_lineage(refreshed):
    reviews_df = refreshed.table("bronze_reviews")
    assert reviews_df.dtypes == [
        ("order_id", "string"),
        ("review_score", "int"),
        ("review_creation_date", "timestamp_ntz"),
        ("review.text", "string"),
        ("_ingest_timestamp", "timestamp"),
        ("_source_file", "string"),
    ]
    assert 'first line, with a comma\nsecond line says "great"' in [
        row["review.text"] for row in reviews_df.collect()
    ]
    assert (
        reviews_df.select("_ingest_timestamp", "_source_file").distinct().count() == 1
    )
    assert drop_lineage_columns(refreshed.table("bronze_geolocation")).first() == (
        "01310",
        -23.56,
        -46.65,
    )
    assert refreshed.table("silver_orders").first()["_source_file"] == "orders.csv"
    assert (
        refreshed.table("silver_order_items").first()["_source_file"]
        == "order_items.csv"
    )
    profile_df = bronze.describe_tables(refreshed, ["bronze_payments"]).filter(
        "column_name = 'payment_type'"
    )
    assert profile_df.collect() == [
        ("bronze_payments", "payment_type", 2, "payments.csv", 6, 5)
    ]


def test_sql_resolves_unqualified_table_names_and_preserves_current_database(
    spark, refreshed
):
    dates_df = refreshed.sql("SELECT * FROM gold_dim_date ORDER BY Date")
    assert spark.catalog.currentDatabase() == "default"
    assert dates_df.first() == (date(2019, 12, 30), 2019, 12, "Dec", "2019-12", "Q4")


def test_seller_mart_is_sorted_by_revenue_desc_nulls_last(spark, awkward_dir):
    revenues = [
        row.revenue
        for row in publish.gold_seller_performance(spark, awkward_dir).collect()
    ]
    non_null_revenues = [revenue for revenue in revenues if revenue is not None]
    assert revenues[: len(non_null_revenues)] == sorted(non_null_revenues, reverse=True)


def assert_same_tables(warehouse, expected):
    for name in ROW_COUNTS:
        assert_same_rows(
            drop_lineage_columns(warehouse.table(name)),
            drop_lineage_columns(expected.table(name)),
        )


def test_failed_refresh_resumes_in_new_catalog_without_stale_data(
    spark, refreshed, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    landing_dir.mkdir()
    old_orders_csv = (
        EXPORT_CSVS["orders"].splitlines()[0]
        + ",retired.column\no7,c1,delivered,2015-05-05,,,yes\n"
    )
    initial_warehouse = Warehouse(spark, "before_failure", str(warehouse_dir))
    refresh(
        initial_warehouse,
        write_landing_files(landing_dir, orders=old_orders_csv),
        load_id="monday",
    )

    def build_failing_table(tables):
        return spark.range(1).select(
            F.raise_error("made-up failure").cast("int").alias("never")
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setitem(TABLE_BUILDERS, "silver_reviews", build_failing_table)
        refresh(
            initial_warehouse, write_landing_files(landing_dir), load_id="tuesday/1"
        )
    mtimes_before_resume = get_file_mtimes(warehouse_dir / "silver_orders")
    violations_df = check_warehouse_invariants(initial_warehouse).filter("NOT holds")
    assert {row.figure for row in violations_df.collect()} == {
        "gold_dim_date.rows",
        "gold_orders_enriched.rows",
    }
    assert (
        initial_warehouse.table("silver_reviews").count()
        == ROW_COUNTS["silver_reviews"]
    )

    resumed_warehouse = Warehouse(spark, "after_failure", str(warehouse_dir))
    assert (
        refresh(resumed_warehouse, str(landing_dir), load_id="tuesday/1") == ROW_COUNTS
    )
    assert get_file_mtimes(warehouse_dir / "silver_orders") == mtimes_before_resume
    assert_same_tables(resumed_warehouse, refreshed)
    assert_same_rows(monthly_coverage(resumed_warehouse), monthly_coverage(refreshed))
    assert all(
        row.holds for row in check_warehouse_invariants(resumed_warehouse).collect()
    )


def test_corrected_file_is_reloaded_with_same_load_id(warehouse, refreshed, tmp_path):
    with pytest.raises(Exception, match="seller_city"):
        refresh(
            warehouse,
            write_landing_files(tmp_path, sellers="seller_id\ns1\n"),
            load_id="monday",
        )
    (tmp_path / "sellers.csv").write_text(EXPORT_CSVS["sellers"], encoding="utf-8")
    refresh(warehouse, str(tmp_path), load_id="monday")
    assert_same_tables(warehouse, refreshed)


def test_edge_case_rows_survive_csv_round_trip(spark, warehouse, awkward_dir, tmp_path):
    for source in EXPORT_SOURCES:
        write_csv(
            read_raw(spark, awkward_dir, f"raw_{source}").repartition(3),
            f"{tmp_path}/{source}.csv",
        )
    refresh(warehouse, str(tmp_path))
    dim_sources = {
        f"gold_dim_{entity}": f"silver_{entity}s"
        for entity in ("product", "customer", "seller")
    }
    for name in TABLE_BUILDERS:
        assert_matches_sql(
            drop_lineage_columns(warehouse.table(name)),
            awkward_dir,
            get_definition_sql(dim_sources.get(name, name)),
        )
    for job in (monthly_sales_kpis, revenue_cube):
        assert_same_rows(job(spark, warehouse.location), job(spark, awkward_dir))
    assert (
        duplicate_key_audit(spark, warehouse.location).count()
        == duplicate_key_audit(spark, awkward_dir).count()
    )


def test_large_order_tables_join_without_shuffle(
    refreshed, warehouse, configured, monkeypatch, tmp_path
):
    monkeypatch.setattr("orderloom.plans.refresh.MIN_ROWS_PER_BUCKET", 1)
    refresh(warehouse, write_landing_files(tmp_path))
    assert_same_rows(
        warehouse.table("gold_orders_enriched"), refreshed.table("gold_orders_enriched")
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        reopened_tables = open_tables(
            warehouse.spark, warehouse.location, ignoring=["gold_orders_enriched"]
        )
        for tables in (
            Tables(warehouse.table, stored=SILVER_BUILDERS),
            reopened_tables,
        ):
            joined_df = tables.order_fact("payment_value", "review_score")
            assert "SortMergeJoin" in get_physical_plan(
                joined_df
            ) and "Exchange" not in get_physical_plan(joined_df)


def test_invariant_checks_fail_without_gold_tables(warehouse, tmp_path):
    bronze.ingest(warehouse, write_landing_files(tmp_path))
    passed_checks = {
        row.figure
        for row in check_warehouse_invariants(warehouse).filter("holds").collect()
    }
    assert passed_checks == {f"{name}.stored" for name in BRONZE_TABLES}


def test_orc_warehouse_produces_same_reports_and_migrates_to_parquet(
    spark, refreshed, configured, tmp_path
):
    warehouse = Warehouse(spark, "in_orc", str(tmp_path / "stored"))
    with configured({"spark.sql.sources.default": "orc"}):
        refresh(warehouse, write_landing_files(tmp_path))
    assert not get_file_mtimes(tmp_path / "stored")
    for report in (reports.top_categories, reports.delivery_kpis):
        assert_same_rows(
            report(spark, warehouse.location), report(spark, refreshed.location)
        )
    rows_with_lineage = warehouse.table("bronze_reviews").collect()

    assert sorted(migrate(warehouse, "parquet")) == sorted(ROW_COUNTS)
    assert migrate(warehouse, "parquet") == []
    assert not list((tmp_path / "stored").rglob("*.orc"))
    assert_same_rows(warehouse.table("bronze_reviews"), rows_with_lineage)
    assert_same_rows(get_stored_metrics(warehouse), get_stored_metrics(refreshed))
    assert_same_rows(
        *(reports.top_categories(spark, wh.location) for wh in (warehouse, refreshed))
    )


def test_lossy_format_migration_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(
        "numbers", spark.range(3).select(F.format_string(" %d ", "id").alias("padded"))
    )
    with pytest.raises(RuntimeError, match="read back"):
        migrate(warehouse, "csv")
    assert (
        warehouse.entry("numbers").table_format == "parquet"
        and warehouse.table("numbers").count() == 3
    )


def test_interrupted_erasure_resumes_and_purges_all_copies(
    spark, refreshed, tmp_path, monkeypatch
):
    reviews_csv = EXPORT_CSVS["reviews"].replace(
        "review.text", "review_comment_message"
    )
    customers_csv = EXPORT_CSVS["customers"].replace("c2,u1", "c2,u2")
    warehouse = Warehouse(spark, "erasing", str(tmp_path / "stored"))
    refresh(
        warehouse,
        write_landing_files(tmp_path, reviews=reviews_csv, customers=customers_csv),
    )
    cutoff = date(2020, 2, 1)
    original_write = warehouse._write

    def fail_on_customers_write(name, df, *args):
        failing_df = df.withColumn(
            "customer_state", F.raise_error("made-up failure").cast("string")
        )
        original_write(name, failing_df if "customers" in name else df, *args)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(warehouse, "_write", fail_on_customers_write)
        erase_inactive_customers(warehouse, cutoff)
    changed_counts = erase_inactive_customers(warehouse, cutoff)
    assert changed_counts == {
        "bronze_reviews": 0,
        "bronze_customers": 2,
        "gold_dim_customer": 0,
        "silver_customers": 1,
    }
    assert not any(erase_inactive_customers(warehouse, cutoff).values())

    assert_same_rows(
        warehouse.table("gold_dim_customer"),
        [("c1", None, None, "SP"), ("c2", "u2", "curitiba", "PR")],
    )
    assert_same_rows(
        warehouse.table("gold_orders_enriched"), refreshed.table("gold_orders_enriched")
    )
    assert all(row.holds for row in check_warehouse_invariants(warehouse).collect())
    stored_data = str(
        [
            pq.read_table(path).to_pylist()
            for path in get_file_mtimes(tmp_path / "stored")
        ]
    )
    assert "curitiba" in stored_data and not any(
        value in stored_data for value in ("paulo", "'u1'", "broke after")
    )


def test_cli_refreshes_from_manifest_and_runs_subcommands(spark, tmp_path, capsys):
    for source, text in EXPORT_CSVS.items():
        (tmp_path / f"shop_{source}.csv").write_text(text, encoding="utf-8")
    manifest = tmp_path / "manifest.json"
    manifest.write_text(
        json.dumps({f"shop_{source}.csv": f"bronze_{source}" for source in EXPORT_CSVS})
    )
    common_args = ["--warehouse", f"{tmp_path}/stored"]

    cli.main(
        [
            "refresh",
            str(tmp_path),
            "--manifest",
            str(manifest),
            "--namespace",
            "loading",
            *common_args,
        ]
    )
    assert "gold_seller_performance" in capsys.readouterr().out
    cli.main(
        [
            "sql",
            "SELECT sum(price) AS total FROM gold_fact_order_items",
            "--namespace",
            "asking",
            *common_args,
        ]
    )
    assert "485.0" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "gold_dim_date",
            f"{tmp_path}/stored",
            "--output",
            f"{tmp_path}/days",
            *common_args,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/days").count() == 94
    cli.main(["export", f"{tmp_path}/stored", f"{tmp_path}/exports"])
    assert len(list((tmp_path / "exports").glob("export_gold_*"))) == 8
    cli.main(["compact", "--rows-per-file", "2", *common_args])
    cli.main(["run", "top_categories", f"{tmp_path}/stored", "--month", "2019-12"])
    assert "books|  200.0" in capsys.readouterr().out
    cli.main(
        [
            "refresh",
            str(tmp_path),
            "--manifest",
            str(manifest),
            "--for-loads",
            "--rows-per-file",
            "3",
            *common_args,
        ]
    )
    warehouse = Warehouse.at(spark, f"{tmp_path}/stored")
    assert {
        warehouse.entry(name).layout.rows_per_file
        for name in ("silver_orders", "gold_orders_enriched")
    } == {3}
    cli.main(["orders", f"{tmp_path}/stored", "o9", "--output", f"{tmp_path}/found"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/found").select("order_id", "price"),
        [("o9", 15.0)],
    )
    cli.main(["star", f"{tmp_path}/stored", *common_args])
    assert "is_placeholder" in capsys.readouterr().out
    cli.main(["check", *common_args])
    with pytest.raises(SystemExit, match="bronze_orders.stored"):
        cli.main(
            ["check", "--warehouse", f"{tmp_path}/nothing", "--namespace", "nothing"]
        )
    cli.main(["jobs"])
    assert "stream overdue_orders" in capsys.readouterr().out
