"""Verify that erased values remain in no warehouse file. All customers and review comments here are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.analytics.sampling import order_sample_extract
from orderloom.changes.erasure import IncompleteErasureError, erase_inactive_customers
from orderloom.changes.history import customer_state_history
from orderloom.operators.joins import lookup
from orderloom.plans.export import gold_csv_export
from orderloom.plans.incremental import REJECTED_FILES_TABLE, load_files
from orderloom.plans.refresh import refresh
from orderloom.quality.landing import check_files
from orderloom.sources import warehouse as warehouses
from orderloom.sources.raw import get_schema_ddl
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.bronze import BronzeIngest
from tests.comparing import assert_same_rows
from tests.made_up import write_rows
from tests.test_incremental import make_csv_text
from tests.test_refresh import write_landing_files

CUTOFF = date(2020, 2, 1)
# Customer c1 (orders o1 and o3) last purchased before the cutoff; c2 (order o2) purchased after it.
CUSTOMERS_CSV = """\
customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,erased-person,erased-zip,erased-city,SP
c2,kept-person,kept-zip,kept-city,PR
"""


def make_reviews_csv(label):
    rows = [("o1", f"erased-{label},\nin two lines"), ("o2", f"kept-{label}")]
    return make_csv_text(
        "reviews",
        [
            {"order_id": order_id, "review_comment_message": text}
            for order_id, text in rows
        ],
    )


def read_all_file_contents(directory):
    """Return the concatenated contents of all files under the directory as text, decoding Parquet files."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return "".join(
        str(
            pq.ParquetFile(path).read().to_pylist()
            if path.suffix == ".parquet"
            else path.read_bytes()
        )
        for path in files
    )


def test_erasure_covers_loads_streams_extracts_and_exports(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, "erasing_everywhere", str(tmp_path / "stored"))
    old_version_df = spark.createDataFrame(
        [("c1", "erased-former-city")], "customer_id string, customer_city string"
    )
    warehouse.replace("bronze_customers", old_version_df)
    items, payments = (
        make_csv_text(source, [{"order_id": "o1"}])
        for source in ("order_items", "payments")
    )
    csv_by_source = {
        "customers": CUSTOMERS_CSV,
        "reviews": make_reviews_csv("export"),
        "order_items": items,
        "payments": payments,
    }
    refresh(warehouse, write_landing_files(tmp_path, **csv_by_source))
    contents = [
        ("reviews", make_reviews_csv("sent")),
        ("reviews", make_reviews_csv("sent")),
        (
            "reviews",
            make_reviews_csv("renamed")
            .replace("order_id", "pedido")
            .replace("review_comment_message", "texto"),
        ),
        ("reviews", make_reviews_csv("broken").replace("kept-", "") + '"'),
        (
            "complaints",
            "who,text\nerased-person,erased-letter\nkept-person,kept-letter\n",
        ),
        ("payments", "order_id,note\no1,kept-note\n"),
    ]
    files = [
        {
            "file_name": f"{index}.csv",
            "source_name": source,
            "landed_at": datetime(2024, 11, 1),
            "content": content,
        }
        for index, (source, content) in enumerate(contents)
    ]
    landing_df = spark.createDataFrame(files, get_schema_ddl("landing_files"))
    load_files(warehouse, landing_df)
    check_files(landing_df, warehouse)
    write_rows(
        tmp_path / "inbox" / "landing_files" / "1.parquet", "landing_files", files
    )
    BronzeIngest(warehouse, str(tmp_path / "inbox")).catch_up()
    customer_state_history(spark, warehouse.location, warehouse)
    order_sample_extract(spark, warehouse.location, warehouse, one_in=1)
    gold_csv_export(spark, warehouse.location, warehouse)
    facts_before = warehouse.table("gold_orders_enriched").collect()

    # Simulate a separate run, which does not own these files and so is not allowed to delete them.
    monkeypatch.setattr(warehouses, "_OWN_WRITES", set())
    changed_counts = erase_inactive_customers(warehouse, CUTOFF)
    stored_text = read_all_file_contents(tmp_path / "stored")
    assert "erased-" not in stored_text
    assert all(
        f"kept-{label}" in stored_text
        for label in ("person", "zip", "export", "sent", "renamed", "letter", "note")
    )
    assert (
        changed_counts["exports/export_gold_dim_customer"]
        == changed_counts["customer_state_history"]
        == 1
    )
    assert (
        changed_counts["bronze_reviews"],
        changed_counts["bronze_landed_reviews"],
        changed_counts[REJECTED_FILES_TABLE],
    ) == (2, 3, 4)
    assert (
        "kept-sent"
        in warehouse.table(REJECTED_FILES_TABLE)
        .filter("reason = 'resent'")
        .first()
        .content
    )
    assert_same_rows(warehouse.table("gold_orders_enriched"), facts_before)
    assert not any(erase_inactive_customers(warehouse, CUTOFF).values())


def test_incomplete_erasure_reports_failed_outputs_and_retains_customers_for_retry(
    spark, warehouse
):
    customer_df = spark.createDataFrame(
        [("c1", "u1")], "customer_id string, customer_unique_id string"
    )
    warehouse.replace("silver_customers", customer_df)
    order_exprs = (
        "'o1' AS order_id",
        "customer_id",
        "DATE '2019-01-01' AS purchase_date",
    )
    warehouse.replace("silver_orders", customer_df.selectExpr(*order_exprs))
    warehouse.replace(
        "cities", customer_df.select(F.lit("lima").alias("customer_city"))
    )
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "half",
            customer_df.withColumn(
                "never", F.raise_error("made-up failure").cast("int")
            ),
        )
    with pytest.raises(
        IncompleteErasureError,
        match="half was left unfinished.*cities has customer_city",
    ):
        erase_inactive_customers(warehouse, CUTOFF)

    warehouse.replace("half", customer_df)
    warehouse.replace("cities", customer_df.withColumn("customer_city", F.lit("lima")))
    assert erase_inactive_customers(warehouse, CUTOFF) == {
        "half": 1,
        "cities": 1,
        "silver_customers": 1,
    }


def test_erasure_joins_only_potentially_expired_rows(
    spark, warehouse, configured, monkeypatch
):
    customers_df = spark.range(2000).selectExpr(
        "concat('c', id) AS customer_id", "concat('u', id) AS customer_unique_id"
    )
    date_expr = "if(customer_id LIKE '%7', DATE '2019-01-01', DATE '2021-01-01') AS purchase_date"
    mismatched_rows = [(None, "u7"), ("c8", "u17"), ("c27", "u8"), (None, None)]
    warehouse.replace("silver_customers", customers_df)
    warehouse.replace(
        "silver_orders",
        customers_df.selectExpr(
            "concat('o', customer_id) AS order_id", "customer_id", date_expr
        ),
    )
    warehouse.replace(
        "bronze_customers",
        customers_df.union(
            spark.createDataFrame(mismatched_rows, customers_df.columns)
        ),
    )
    join_row_counts = []

    def counting_lookup(df, lookup_df, key, *columns, **kwargs):
        if f"_expired_{key}" in columns:
            join_row_counts.append(df.count())
        return lookup(df, lookup_df, key, *columns, **kwargs)

    monkeypatch.setattr("orderloom.changes.erasure.lookup", counting_lookup)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        changed_counts = erase_inactive_customers(warehouse, CUTOFF)
    assert changed_counts == {"bronze_customers": 203, "silver_customers": 200}
    expected = [(f"c{i}", None if i % 10 == 7 else f"u{i}") for i in range(2000)]
    assert_same_rows(
        warehouse.table("bronze_customers"),
        expected + [(customer_id, None) for customer_id, _ in mismatched_rows],
    )
    assert len(join_row_counts) == 4 and max(join_row_counts) < 500
