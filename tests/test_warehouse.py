"""Tests that tables stay queryable by name during replacement and that their layouts enable data skipping."""

import itertools
import math
import threading
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderloom.operators.keys import filter_by_keys
from orderloom.plans import reports
from orderloom.plans.compaction import compact_facts, describe_fact_files
from orderloom.plans.migration import migrate
from orderloom.plans.tables import FACT_SOURCES, open_tables
from orderloom.sources import warehouse as warehouses
from orderloom.sources.layout import Layout
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse
from tests.comparing import assert_same_rows, recorded_scans


def to_local_path(path):
    return Path(urlparse(path).path)


def make_failing_df(spark):
    """Return a four-partition DataFrame whose last partition raises an error when evaluated."""
    return spark.range(400, numPartitions=4).selectExpr(
        "if(id < 390, id, raise_error('made-up failure')) AS id"
    )


def test_failed_write_preserves_old_rows_in_current_and_new_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    for _ in range(2):
        with pytest.raises(Exception, match="made-up failure"):
            warehouse.replace("numbers", make_failing_df(spark))
        assert_same_rows(warehouse.table("numbers"), spark.range(3))
    assert_same_rows(
        Warehouse.at(spark, warehouse.location).attach("numbers"), spark.range(3)
    )
    assert (
        warehouse.replace("numbers", spark.range(5))
        == warehouse.table("numbers").count()
        == 5
    )
    assert warehouse.table_names() == ["numbers"]


def test_rows_are_published_only_after_validation(spark, warehouse):
    def fail_validation(staged_df):
        assert (staged_df.count(), warehouse.table("numbers").count()) == (9, 3)
        raise InterruptedError

    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(InterruptedError):
        warehouse.replace("numbers", spark.range(9), check=fail_validation)
    assert warehouse.table("numbers").count() == 3


def test_replace_is_atomic_for_readers_across_schema_layout_and_format_changes(
    spark, warehouse
):
    def make_version_df(version, *columns):
        return spark.range(1000).selectExpr(
            f"{version} AS version", "string(id % 5) AS part", *columns
        )

    results = []
    stop_event = threading.Event()
    read_event = threading.Event()

    def poll_table_rows():
        while not stop_event.is_set():
            results.append(
                spark.sql(
                    f"SELECT version, count(*) FROM {warehouse.namespace}.table GROUP BY ALL"
                ).collect()
            )
            read_event.set()

    def poll_table_exists():
        while not stop_event.is_set():
            assert spark.catalog.tableExists(f"{warehouse.namespace}.table")

    orc_warehouse = Warehouse(spark, warehouse.namespace, warehouse.location, "orc")
    changes = [
        (warehouse, make_version_df(1), Layout()),
        (warehouse, make_version_df(2, "id AS added"), Layout("part")),
        (
            orc_warehouse,
            make_version_df(3, "string(id) AS added"),
            Layout.bucketed(spark, "added"),
        ),
        (warehouse, make_version_df(4), Layout()),
    ]
    warehouse.replace("table", make_version_df(0))
    with ThreadPoolExecutor() as pool:
        readers = pool.submit(poll_table_rows), pool.submit(poll_table_exists)
        try:
            for writer, df, layout in changes:
                # Wait for a read to finish: an in-flight query can survive one replacement, but not two.
                read_event.clear()
                assert read_event.wait(60)
                writer.replace("table", df, layout)
        finally:
            stop_event.set()
    assert not any(reader.exception() for reader in readers)
    assert all(
        len(rows) == 1 and rows[0][1] == 1000 for rows in results
    ) and results == sorted(results)


def test_query_started_before_replace_reads_previous_snapshot(spark, warehouse):
    snapshot_df = warehouse.publish("numbers", spark.range(3))
    warehouse.replace("numbers", snapshot_df.selectExpr("id + 10 AS id"))
    assert_same_rows(snapshot_df, spark.range(3))
    assert_same_rows(warehouse.table("numbers"), spark.range(10, 13))


def test_crash_between_entry_write_and_catalog_update_does_not_expose_next_write(
    spark, warehouse, monkeypatch
):
    def simulate_crash(*args):
        raise InterruptedError

    warehouse.replace("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "_turn", simulate_crash)
        warehouse.replace("numbers", spark.range(4))
    assert warehouse.table("numbers").count() == 3
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace("numbers", make_failing_df(spark))
    assert warehouse.table("numbers").count() == 4


def test_truncated_metadata_entry_is_ignored(spark, warehouse, monkeypatch):
    original_write_text = warehouses.filesystem.write_text

    def write_truncated(session, path, text):
        original_write_text(session, path, text[:40])
        raise InterruptedError

    warehouse.replace("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouses.filesystem, "write_text", write_truncated)
        warehouse.replace("numbers", spark.range(4))
    assert Warehouse.at(spark, warehouse.location).attach("numbers").count() == 3


def test_rewrite_deletes_superseded_files_only_from_current_run(
    spark, warehouse, monkeypatch
):
    warehouse.replace("numbers", spark.range(3))
    first_version_dir = to_local_path(warehouse.files("numbers"))
    warehouse.rewrite("numbers", warehouse.table("numbers"))
    second_version_dir = to_local_path(warehouse.files("numbers"))
    assert not first_version_dir.exists()
    monkeypatch.setattr(warehouses, "_OWN_WRITES", set())
    warehouse.rewrite("numbers", warehouse.table("numbers"))
    assert (
        list(second_version_dir.glob("*.parquet"))
        and warehouse.table("numbers").count() == 3
    )


def test_stored_format_is_read_from_catalog(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    backing_table = f"{warehouse.namespace}_copies.numbers_blue"
    spark.range(3).write.saveAsTable(
        backing_table, "orc", "overwrite", path=warehouse.files("numbers")
    )
    assert (
        warehouse.entry("numbers").table_format,
        warehouse.stored_format("numbers"),
    ) == ("parquet", "orc")


@pytest.fixture(scope="module")
def compacted(spark, sample_dir):
    """Return a warehouse with both fact tables compacted to at most 100 rows per file, and their original rows.

    The input is skewed: a third of all items are duplicates of a single row.
    """
    warehouse = Warehouse.temporary(spark)
    tables = open_tables(spark, sample_dir)
    items_df, orders_df = (tables[name] for name in FACT_SOURCES)
    duplicates_df = spark.range(3000, numPartitions=8).selectExpr(
        "'é' AS order_id", "DATE '2023-05-05' AS purchase_date"
    )
    edge_cases_df = spark.range(3).selectExpr(
        "DATE '2023-05-31' AS purchase_date",
        "nullif(char(id * 50), char(0)) AS order_id",
    )
    for name, df in zip(
        FACT_SOURCES, (items_df.unionByName(duplicates_df, True), orders_df)
    ):
        warehouse.replace(name, df.unionByName(edge_cases_df, True).repartition(12))
    original_rows = {name: warehouse.table(name).collect() for name in FACT_SOURCES}
    compact_facts(warehouse, rows_per_file=100)
    return warehouse, original_rows


def test_compaction_preserves_rows_in_sorted_monthly_files_and_deletes_old_files(
    compacted,
):
    warehouse, original_rows = compacted
    file_stats = {
        (row.table_name, row.year_month): row
        for row in describe_fact_files(warehouse).collect()
    }
    for name in FACT_SOURCES:
        assert_same_rows(warehouse.table(name).drop("year_month"), original_rows[name])
        file_keys_by_month = defaultdict(list)
        for path in to_local_path(warehouse.path(name)).rglob("*.parquet"):
            rows = pq.ParquetFile(path).read().to_pylist()
            [month] = {
                row["purchase_date"] and f"{row['purchase_date']:%Y-%m}" for row in rows
            }
            file_keys_by_month[month].append(
                [(row["order_id"] is not None, row["order_id"] or "") for row in rows]
            )
        for month, file_keys in file_keys_by_month.items():
            sizes = list(map(len, file_keys))
            all_keys = list(
                itertools.chain(
                    *sorted(file_keys, key=lambda keys: (keys[0], keys[-1]))
                )
            )
            assert all_keys == sorted(all_keys)
            assert max(sizes) <= 100 and len(sizes) <= 2 * math.ceil(sum(sizes) / 100)
            row = file_stats[name, month]
            assert (row.row_count, row.file_count, row.largest_file_rows) == (
                sum(sizes),
                len(sizes),
                max(sizes),
            )


@pytest.mark.parametrize("report", [reports.top_categories, reports.delivery_kpis])
def test_single_month_report_prunes_other_partitions(
    spark, compacted, sample_dir, report
):
    warehouse, _ = compacted
    with recorded_scans(spark) as scans:
        rows = report(spark, warehouse.location, month="2024-03").collect()
    [scan] = scans
    table_dir = to_local_path(warehouse.files(scan.table))
    assert (
        scan.files
        == len(list(table_dir.glob("year_month=2024-03/*.parquet")))
        < len(list(table_dir.glob("*/part*"))) / 10
    )
    assert_same_rows(rows, report(spark, sample_dir, month="2024-03"))


def test_single_order_lookup_reads_one_file(spark, compacted, configured):
    warehouse, original_rows = compacted
    order_id = min(
        row.order_id
        for row in original_rows["gold_orders_enriched"]
        if row.order_id and row.order_id > "8"
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": "1000"}), recorded_scans(
        spark
    ) as scans:
        keys_df = spark.range(1).select(F.lit(order_id).alias("order_id"))
        assert (
            filter_by_keys(warehouse.table("gold_orders_enriched"), keys_df).count()
            == 1
        )
    assert sum(scan.rows for scan in scans) <= 2 * 100


def test_recompaction_and_migration_preserve_rows_and_layout(
    spark, warehouse, awkward_dir
):
    tables = open_tables(spark, awkward_dir)
    warehouse.replace_all(tables.recipes(FACT_SOURCES))
    compact_facts(warehouse, rows_per_file=1000)
    file_stats = describe_fact_files(warehouse).collect()
    compact_facts(warehouse, rows_per_file=1000)
    migrate(warehouse, "orc")
    assert_same_rows(describe_fact_files(warehouse), file_stats)
    for name in FACT_SOURCES:
        assert_same_rows(open_tables(spark, warehouse.location)[name], tables[name])


def test_bulk_order_lookup_avoids_full_table_scan(spark, warehouse):
    history_df = spark.range(4_000_000).select(
        F.hex(F.xxhash64("id")).alias("order_id"), "id"
    )
    warehouse.replace(
        "history",
        history_df,
        Layout.sorted("order_id", 250_000).sized_for(spark, 4_000_000),
    )
    with recorded_scans(spark) as scans:
        matches = filter_by_keys(
            warehouse.table("history"),
            history_df.filter("id < 5000").select("order_id"),
        ).collect()
    assert sorted(row.id for row in matches) == list(range(5000))
    assert sum(scan.rows for scan in scans) <= 5000 * 256


@pytest.mark.parametrize(
    "keys", [[], [None], ["it's", "\\", "é", "", "${x}", None, "missing"]]
)
@pytest.mark.parametrize("listed", [10_000, 1])
def test_filter_by_keys_handles_edge_case_keys_via_in_list_or_join(
    spark, configured, monkeypatch, keys, listed
):
    monkeypatch.setattr("orderloom.operators.keys.MAX_LISTED_KEYS", listed)
    rows = [(key,) for key in ("it's", "\\", "é", "", "${x}", None, None, "other")]
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df, keys_df = (
            spark.createDataFrame(data, "key string")
            for data in (rows, [(key,) for key in keys])
        )
        assert_same_rows(
            filter_by_keys(df, keys_df), [row for row in rows if row[0] in keys]
        )


@pytest.mark.parametrize(
    "settings, codec",
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_parquet_codec_defaults_to_zstd_unless_set_in_session(
    spark, configured, settings, codec
):
    warehouse = Warehouse.temporary(spark)
    with configured({"spark.sql.sources.default": "orc"}):
        warehouse.replace("orders", spark.range(100, numPartitions=1))
    with configured(settings):
        migrate(warehouse, "parquet")
        files = (
            warehouse.table("orders").inputFiles()
            + materialize(warehouse.table("orders")).inputFiles()
        )
    assert {
        pq.read_metadata(urlparse(file).path).row_group(0).column(0).compression
        for file in files
    } == {codec}
