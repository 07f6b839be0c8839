"""Command-line interface. See ``python -m orderloom --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from orderloom.changes.erasure import erase_inactive_customers
from orderloom.jobs import BATCH_JOBS, STREAMS
from orderloom.operators.frames import labels
from orderloom.plans.bronze import DECLARED_MANIFEST, DEFAULT_MANIFEST, Manifest, Source
from orderloom.plans.compaction import (
    ROWS_PER_FILE,
    compact_facts,
    describe_fact_files,
    sort_by_lookup_keys,
)
from orderloom.plans.drilldown import get_order_details
from orderloom.plans.export import export_gold
from orderloom.plans.incremental import load_in_batches
from orderloom.plans.keyed_star import DIMENSION_ATTRIBUTES, load_star, get_member_sales
from orderloom.plans.migration import migrate, get_stored_metrics
from orderloom.plans.refresh import build_table_inventory, refresh
from orderloom.plans.tables import open_tables
from orderloom.quality.invariants import check_warehouse_invariants
from orderloom.session import start_session
from orderloom.sources.raw import read_raw
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.revenue import CategoryMonthRevenue

MAX_DISPLAY_ROWS = 30


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show the first rows of its result or write the full result to Parquet."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in (
            BATCH_JOBS | {f"stream {name}": stream for name, stream in STREAMS.items()}
        ).items():
            print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    result = options.action(start_session(options.master), options)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    builtin_manifest = DECLARED_MANIFEST if options.declared else DEFAULT_MANIFEST
    manifest = (
        _read_manifest(options.manifest) if options.manifest else builtin_manifest
    )
    rows_per_file = (
        options.rows_per_file if options.by_month or options.for_loads else None
    )
    refresh(
        warehouse,
        options.landing_dir,
        manifest,
        options.load_id,
        rows_per_file=rows_per_file,
    )
    if options.for_loads:
        sort_by_lookup_keys(warehouse, rows_per_file)
    return build_table_inventory(warehouse)


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    load_in_batches(
        warehouse, read_raw(spark, options.data_dir, "landing_files"), options.batches
    )
    warehouse.attach_stored()
    return build_table_inventory(warehouse)


def _read_manifest(path: Path) -> Manifest:
    entries = json.loads(path.read_text(encoding="utf-8"))
    return {
        name: entry if isinstance(entry, str) else Source(**entry)
        for name, entry in entries.items()
    }


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    invariants = check_warehouse_invariants(_warehouse(spark, options))
    if violations := [row.figure for row in invariants.filter("NOT holds").collect()]:
        raise SystemExit(f"Broken invariants: {', '.join(violations)}")
    return invariants


def _cmd_migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    migrate(warehouse, options.target_format)
    return get_stored_metrics(warehouse)


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    compact_facts(warehouse, options.rows_per_file)
    if options.for_loads:
        sort_by_lookup_keys(warehouse, options.rows_per_file)
    return describe_fact_files(warehouse)


def _cmd_orders(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    order_ids = labels(
        spark, [{"order_id": order_id} for order_id in options.order_ids]
    )
    return get_order_details(open_tables(spark, options.data_dir), order_ids).orderBy(
        "order_id", "order_item_id"
    )


def _cmd_star(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    tables = open_tables(spark, options.data_dir)
    load_star(
        warehouse,
        tables["gold_fact_order_items"],
        {name: tables[f"gold_dim_{name}"] for name in DIMENSION_ATTRIBUTES},
    )
    return get_member_sales(warehouse)


def _cmd_erase(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    changed_counts = erase_inactive_customers(
        _warehouse(spark, options), options.cutoff
    )
    return spark.createDataFrame(
        list(changed_counts.items()), "table_name string, rows_changed bigint"
    )


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = BATCH_JOBS[options.job]
    parameters = inspect.signature(job).parameters
    if options.month:
        if "month" not in parameters:
            raise SystemExit(f"{options.job} cannot be limited to a month.")
        return job(spark, options.data_dir, month=options.month)
    if options.warehouse and "warehouse" in parameters:
        return job(spark, options.data_dir, warehouse=_warehouse(spark, options))
    return job(spark, options.data_dir)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    warehouse.attach_stored()
    return warehouse.sql(options.text)


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return export_gold(spark, open_tables(spark, options.data_dir), options.out_dir)


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = _warehouse(spark, options)
    stream_cls = STREAMS[options.stream]
    lookups = (
        [open_tables(spark, options.lookups or warehouse.location)]
        if stream_cls is CategoryMonthRevenue
        else []
    )
    job = stream_cls(warehouse, options.inbox, *lookups)
    job.start(options.interval, options.partitions).awaitTermination()
    return job.read()


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.namespace, options.warehouse, options.format)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics for an online marketplace."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the batch jobs and the streams")

    def add_command(
        name: str, action, description: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--namespace",
            default="marketplace",
            help="their namespace (default: %(default)s)",
        )
        subparser.add_argument(
            "--format", help="format of new tables (default: the session's)"
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
        return subparser

    refresh_parser = add_command(
        "refresh",
        _cmd_refresh,
        "rebuild all 24 tables from the CSV files of a full export",
    )
    refresh_parser.add_argument("landing_dir")
    manifest_group = refresh_parser.add_mutually_exclusive_group()
    manifest_group.add_argument(
        "--declared",
        action="store_true",
        help="take the agreed columns and types, refuse others",
    )
    manifest_group.add_argument(
        "--manifest",
        type=Path,
        help="JSON object of file names and their tables or sources",
    )
    refresh_parser.add_argument(
        "--load-id",
        help="a name for this export; a rerun with it keeps the finished tables",
    )
    refresh_parser.add_argument(
        "--by-month",
        action="store_true",
        help="write both facts as compact would leave them",
    )

    load_parser = add_command(
        "load",
        _cmd_load,
        "carry files that landed since the export through all three layers",
    )
    load_parser.add_argument("data_dir", help="folder with landing_files.parquet")
    load_parser.add_argument(
        "--batches",
        type=int,
        default=1,
        help="work them off in this many spans of time",
    )

    add_command(
        "check",
        _check,
        "fail if a table is missing, half-written or at odds with the layer before",
    )
    add_command(
        "migrate", _cmd_migrate, "convert the stored tables to another format"
    ).add_argument("target_format")
    compact_parser = add_command(
        "compact",
        _cmd_compact,
        "store both facts as few sorted files per purchase month",
    )
    for command_parser in (refresh_parser, compact_parser):
        command_parser.add_argument(
            "--rows-per-file",
            type=int,
            default=ROWS_PER_FILE,
            help="at most (default: %(default)s)",
        )
        command_parser.add_argument(
            "--for-loads",
            action="store_true",
            help="also sort the tables that loads look keys up in",
        )
    orders_parser = add_command(
        "orders",
        _cmd_orders,
        "show some orders with all their items",
        needs_warehouse=False,
    )
    orders_parser.add_argument(
        "data_dir", help="folder of raw Parquet tables, or a refreshed warehouse"
    )
    orders_parser.add_argument("order_ids", nargs="+", metavar="order_id")
    star_parser = add_command(
        "star",
        _cmd_star,
        "load the star schema whose integer keys last from load to load",
    )
    star_parser.add_argument(
        "data_dir", help="folder of raw Parquet tables, or a refreshed warehouse"
    )
    erase_parser = add_command(
        "erase",
        _cmd_erase,
        "erase the details of people whose last purchase is before a day",
    )
    erase_parser.add_argument("cutoff", type=date.fromisoformat)

    run_parser = add_command(
        "run", _cmd_run, "run one batch job", needs_warehouse=False
    )
    run_parser.add_argument("job", choices=BATCH_JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="folder of raw Parquet tables, or a refreshed warehouse"
    )
    run_parser.add_argument(
        "--month", help="limit a report to the purchases of one yyyy-MM"
    )

    add_command("sql", _sql, "answer SQL over the stored tables").add_argument("text")

    export_parser = add_command(
        "export", _cmd_export, "write the gold tables as CSV", needs_warehouse=False
    )
    export_parser.add_argument(
        "data_dir", help="folder of raw Parquet tables, or a refreshed warehouse"
    )
    export_parser.add_argument("out_dir")

    stream_parser = add_command(
        "stream", _cmd_stream, "keep a table current as raw Parquet files arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("inbox", help="folder with one subfolder per raw table")
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--partitions",
        type=int,
        help="shuffle partitions of the stream, fixed at its first start",
    )
    stream_parser.add_argument(
        "--lookups",
        help="data folder with orders and products (default: the warehouse)",
    )
    return parser
