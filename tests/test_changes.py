"""Test incremental table updates with out-of-order batches, replays and failures."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from orderloom.changes import mart
from orderloom.changes.orders import (
    CurrentOrdersTable,
    split_by_arrival_time,
    silver_orders_upsert,
    get_latest_updates,
)
from orderloom.definitions import get_definition_sql
from orderloom.plans.tables import open_tables
from orderloom.sources.merged import MergedTable
from orderloom.sources.raw import read_raw
from orderloom.sources.scratch import get_checkpoint_directory, working_space
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import write_tables


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_unit_amounts_df(spark, num_rows):
    return spark.range(num_rows).select(
        F.col("id").alias("key"), F.lit(1).alias("amount")
    )


def list_data_files(directory):
    return set(Path(urlparse(str(directory)).path).rglob("*.parquet"))


def test_compacts_small_batches_without_rewriting_initial_load(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up)
    table.merge(make_unit_amounts_df(spark, 1000), 0)
    initial_files = list_data_files(tmp_path)
    for batch_id in range(1, 13):
        table.merge(make_unit_amounts_df(spark, 5), batch_id)
        table.merge(make_unit_amounts_df(spark, 5), batch_id)
    assert_same_rows(table.read(), [(key, 13 if key < 5 else 1) for key in range(1000)])
    assert initial_files <= list_data_files(tmp_path)
    assert table.read_unfolded().count() <= 1000 + 3 * 5


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up)
    with pytest.raises(FileNotFoundError):
        table.read()
    for write_batch, batch_id in (
        (table.merge, 0),
        (table.rewrite, 1),
        (table.merge, 2),
    ):
        with pytest.raises(Exception, match="lost"):
            write_batch(
                make_unit_amounts_df(spark, 2).withColumn(
                    "amount", F.raise_error("lost").cast("int")
                ),
                batch_id,
            )
        write_batch(make_unit_amounts_df(spark, 2), batch_id)
        write_batch(make_unit_amounts_df(spark, 2), batch_id)
        assert_same_rows(table.read(), [(0, batch_id + 1), (1, batch_id + 1)])


def test_orders_merge_is_idempotent_and_independent_of_batch_order(
    spark, warehouse, awkward_dir
):
    updates_df = read_raw(spark, awkward_dir, "raw_order_updates")
    batches = split_by_arrival_time(updates_df, 5)
    assert sum(batch_df.count() for batch_df in batches) == updates_df.count()
    orders_table = CurrentOrdersTable(warehouse)
    export_df = open_tables(spark, awkward_dir)["silver_orders"]
    orders_table.load(
        export_df.withColumn(
            "order_id", F.concat(F.lit("of an older export "), "order_id")
        )
    )
    orders_table.load(export_df)
    for batch_df in [*reversed(batches), batches[2]]:
        orders_table.merge(batch_df)
    assert_matches_sql(
        orders_table.read(), awkward_dir, get_definition_sql("current_orders")
    )


def test_rewrites_only_month_partitions_that_gain_or_lose_items(
    spark, warehouse, tmp_path
):
    purchase_dates = {
        "moved": "2024-01-05",
        "edited": "2024-02-05",
        "stays": "2024-03-05",
        "deleted": "2024-04-05",
    }
    changes = [
        ("moved", "2024-03-09", False),
        ("edited", "2024-02-20", False),
        ("deleted", "2024-04-05", True),
    ]
    changes += [
        ("inserted", "2024-06-01", False),
        ("without_items", "2024-02-01", False),
    ]
    now = datetime(2024, 10, 1)
    data_dir = write_tables(
        tmp_path,
        {
            "raw_orders": [
                {"order_id": order_id, "order_purchase_timestamp": day}
                for order_id, day in purchase_dates.items()
            ],
            "raw_order_items": [
                {"order_id": order_id, "price": "10"}
                for order_id in [*purchase_dates, "inserted", "moved"]
            ],
            "raw_order_updates": [
                {
                    "update_id": update_id,
                    "changed_at": now,
                    "received_at": now,
                    "is_deleted": is_deleted,
                }
                | {"order_id": order_id, "order_purchase_timestamp": day}
                for update_id, (order_id, day, is_deleted) in enumerate(changes)
            ],
        },
    )
    mart.store_mart(warehouse, open_tables(spark, data_dir).order_lines())
    february_files = list_data_files(
        f"{warehouse.files(mart.MONTHS_TABLE)}/year_month=2024-02"
    )
    updates_df = get_latest_updates(read_raw(spark, data_dir, "raw_order_updates"))

    assert mart.apply_order_changes(warehouse, updates_df) == {
        "2024-01",
        "2024-03",
        "2024-04",
        "2024-06",
        None,
    }
    assert mart.apply_order_changes(warehouse, updates_df) == set()
    assert february_files and february_files <= list_data_files(
        warehouse.files(mart.MONTHS_TABLE)
    )
    assert_same_rows(
        warehouse.table(mart.MART_TABLE).select(
            "year_month", "revenue", "orders", "items"
        ),
        [
            ("2024-02", 10.0, 1, 1),
            ("2024-03", 30.0, 2, 3),
            ("2024-06", 10.0, 1, 1),
            (None, 10.0, 1, 1),
        ],
    )


def test_silver_orders_upsert_is_visible_to_sql_and_other_jobs(
    spark, warehouse, awkward_dir
):
    warehouse.replace("silver_orders", open_tables(spark, awkward_dir)["silver_orders"])
    silver_orders_upsert(spark, awkward_dir, warehouse)
    reopened_warehouse = Warehouse(spark, "after_upsert", warehouse.location)
    assert reopened_warehouse.attach_stored() == ["silver_orders"]
    query_dfs = [
        wh.sql("SELECT * FROM silver_orders") for wh in (warehouse, reopened_warehouse)
    ]
    for orders_df in [
        *query_dfs,
        open_tables(spark, warehouse.location)["silver_orders"],
    ]:
        assert_matches_sql(orders_df, awkward_dir, get_definition_sql("current_orders"))
    warehouse.replace("silver_orders", spark.range(3))
    assert reopened_warehouse.attach("silver_orders").count() == 3


def test_snapshot_is_isolated_from_later_batches(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up)
    table.rewrite(make_unit_amounts_df(spark, 2), 0)
    snapshot_df = table.read()
    for batch_id in (1, 2, 3):
        table.rewrite(make_unit_amounts_df(spark, 2), batch_id)
    assert_same_rows(snapshot_df, [(0, 1), (1, 1)])


def test_rerun_completes_failed_partition_swap_and_preserves_mart_schema(
    spark, warehouse, awkward_dir, monkeypatch
):
    mart.store_mart(warehouse, open_tables(spark, awkward_dir).order_lines())
    updates_df = get_latest_updates(read_raw(spark, awkward_dir, "raw_order_updates"))
    original_replace = warehouse.replace_partitions

    def fail_after_partial_write(name, rows, *args):
        original_replace(
            name, rows.limit(1) if name == mart.LINES_TABLE else rows, *args
        )
        if name == mart.LINES_TABLE:
            raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up failure"
    ):
        patch.setattr(warehouse, "replace_partitions", fail_after_partial_write)
        mart.apply_order_changes(warehouse, updates_df)
    reopened_warehouse = Warehouse(spark, "after_broken_swap", warehouse.location)
    assert mart.apply_order_changes(reopened_warehouse, updates_df) == set()
    item_count = (
        reopened_warehouse.table(mart.LINES_TABLE).agg(F.sum("items")).first()[0]
    )
    assert item_count == read_raw(spark, awkward_dir, "raw_order_items").count()
    for mart_df in (
        reopened_warehouse.table(mart.MART_TABLE),
        open_tables(spark, warehouse.location)[mart.MART_TABLE],
    ):
        assert_matches_sql(
            mart_df,
            awkward_dir,
            get_definition_sql("current_revenue_by_category_month"),
        )


def test_working_space_is_cleaned_up_on_exit(spark):
    with working_space(spark) as materialize:
        [file_uri, *_] = materialize(spark.range(3)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()


def test_intermediate_results_use_configured_checkpoint_directory(spark, warehouse):
    assert get_checkpoint_directory(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_directory(spark) in warehouse.location
