"""Feed each stream edge-case rows in several deliveries, deleting the last commit after each to force a replay."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom.definitions import get_definition_sql
from orderloom.plans.tables import open_tables
from orderloom.sources.layout import Layout
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.bronze import QUARANTINE_TABLE, BronzeIngest
from orderloom.streaming.orders import OverdueOrders
from orderloom.streaming.payments import OrderPaymentMatch
from orderloom.streaming.revenue import CategoryMonthRevenue
from tests.comparing import assert_matches_sql, assert_same_rows, recorded_scans
from tests.made_up import generate_edge_case_tables, write_rows

NUM_DELIVERIES = 3
TABLES = generate_edge_case_tables(seed=1)


class StreamHarness:
    """Run a streaming job against an inbox directory and a warehouse.

    Each run recreates the job in an empty namespace to simulate a process restart.
    """

    def __init__(self, spark, base_dir: Path, kind, *args):
        self.spark = spark
        self.folder = base_dir
        self.kind = kind
        self.arguments = args
        self.runs = 0

    def run(self, **rows_by_table):
        self.runs += 1
        for table, rows in rows_by_table.items():
            write_rows(
                self.folder / "inbox" / table / f"{self.runs}.parquet", table, rows
            )
        warehouse = Warehouse(
            self.spark,
            f"{self.folder.name}_{self.runs}",
            str(self.folder / "warehouse"),
        )
        job = self.kind(warehouse, str(self.folder / "inbox"), *self.arguments)
        job.catch_up()
        if self.kind is not BronzeIngest:
            reader = Warehouse(
                self.spark, f"{self.folder.name}_reader", warehouse.location
            )
            reader.attach_stored()
            catalog_df = reader.sql(f"SELECT * FROM {job.name}")
            assert catalog_df.columns == job.read().columns
            assert_same_rows(catalog_df, job.read())
        return job

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a failure right after the batch was written."""
        commits_dir = (
            self.folder / "warehouse" / "checkpoints" / self.kind.name / "commits"
        )
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def run_all(self, *tables):
        for delivery_index in range(NUM_DELIVERIES):
            self.run(
                **{
                    table: TABLES[table][delivery_index::NUM_DELIVERIES]
                    for table in tables
                }
            )
            self.forget_last_commit()
        return self.run()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda kind, *args: StreamHarness(spark, tmp_path, kind, *args)


def test_streaming_mart_matches_batch_mart(spark, feed, awkward_dir):
    job = feed(CategoryMonthRevenue, open_tables(spark, awkward_dir)).run_all(
        "raw_order_items"
    )
    assert_matches_sql(
        job.read(), awkward_dir, get_definition_sql("gold_revenue_by_category_month")
    )


def test_orders_match_payments_regardless_of_arrival_order(feed):
    harness = feed(OrderPaymentMatch)
    order = {"order_id": "a", "order_status": "shipped"}
    payment = {"order_id": "b", "payment_value": "5"}
    assert_same_rows(
        harness.run(
            raw_orders=[order, order, {}],
            raw_payments=[payment, {"payment_value": "1"}],
        ).read(),
        [
            ("a", "awaiting_payment", "shipped", None, 0, None),
            ("b", "awaiting_order", None, None, 1, 5.0),
        ],
    )
    harness.forget_last_commit()
    later_orders = [order | {"order_status": "approved"}, {"order_id": "b"}]
    assert_same_rows(
        harness.run(
            raw_orders=later_orders,
            raw_payments=[payment, {"order_id": "a", "payment_value": "n/d"}],
        ).read(),
        [
            ("a", "matched", "approved", None, 1, None),
            ("b", "matched", None, None, 2, 10.0),
        ],
    )


def test_alerts_fire_as_time_advances_and_late_update_does_not_revert_delivery(feed):
    harness = feed(OverdueOrders)
    template = TABLES["raw_order_updates"][0]

    def apply_update(day, order_id, **overrides):
        ts = template["changed_at"].replace(day=day)
        update = {
            "update_id": day,
            "changed_at": ts,
            "received_at": ts,
            "is_deleted": False,
            "order_id": order_id,
        }
        job = harness.run(
            raw_order_updates=[
                update | {"order_estimated_delivery_date": "2024-10-05"} | overrides
            ]
        )
        harness.forget_last_commit()
        return {row.order_id: row.overdue_days for row in job.read().collect()}

    assert apply_update(1, "a") == {}
    assert apply_update(8, None) == {"a": 3}
    assert apply_update(9, "a", order_delivered_customer_date="2024-10-09") == {}
    assert apply_update(2, "a", order_status="shipped") == {}
    assert apply_update(3, "b") == {"b": 4}


def test_files_are_ingested_exactly_once_with_all_fields_preserved(feed, awkward_dir):
    harness = feed(BronzeIngest)
    harness.run_all("landing_files")
    job = harness.run(landing_files=TABLES["landing_files"])
    assert_matches_sql(job.read(), awkward_dir, get_definition_sql("loaded_files"))

    drifted_row = (
        job.tables()["bronze_landed_reviews"].filter(F.col("review_id") == "r8").first()
    )
    assert (drifted_row.order_id, drifted_row["_other_fields"]) == (
        None,
        [("Order ID", "o5"), ("channel", "app")],
    )
    job.warehouse.attach(QUARANTINE_TABLE)
    assert job.warehouse.table(QUARANTINE_TABLE).count() == 3


def test_each_source_is_ingested_into_separate_table(feed):
    sources = ["refunds", "carriers", "Refunds", "../re funds"]
    template = TABLES["landing_files"][0] | {"content": "order_id\no1\n"}
    files = [template | {"file_name": name, "source_name": name} for name in sources]
    tables = feed(BronzeIngest).run(landing_files=files).tables()
    table_sources = {
        name: [row["_source_name"] for row in df.collect()]
        for name, df in tables.items()
        if df.count()
    }
    assert sorted(table_sources.values()) == sorted([name] for name in sources)
    assert table_sources["bronze_landed_refunds"] == ["refunds"]


def test_micro_batch_skips_processed_items_and_avoids_full_orders_scan(
    spark, feed, warehouse, configured
):
    orders_df = spark.range(200_000).selectExpr(
        "string(id) AS order_id", "DATE '2024-02-29' AS purchase_date"
    )
    warehouse.replace("silver_orders", orders_df, Layout.sorted("order_id", 50_000))
    warehouse.replace(
        "silver_products",
        spark.range(1).selectExpr("'p' AS product_id", "'books' AS category_english"),
    )
    harness = feed(CategoryMonthRevenue, open_tables(spark, warehouse.location))
    items = [
        {"order_id": str(i), "product_id": "p", "price": "2"}
        for i in range(0, 200_000, 10)
    ]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        harness.run(raw_order_items=items)
        with recorded_scans(spark) as scans:
            job = harness.run(
                raw_order_items=[*items[::2000], items[0] | {"order_id": "7"}]
            )
    assert_same_rows(job.read(), [("2024-02", "books", 40_022.0, 20_001, 20_011)])
    assert 0 < sum(scan.rows for scan in scans) < 4000
