"""Incrementally load CSV files that land between exports into bronze, silver and gold, without rebuilding any table.

Each table uses the same logic as the full refresh, with its inputs filtered to the keys that the files affect.
The result therefore matches a full refresh, regardless of arrival order or the number of batches.

Large tables are filtered by key list or key range, and the marts are updated with the deltas from the changed orders.
With the layouts from :mod:`~orderloom.plans.compaction`, loading orders, items, payments and reviews therefore scans
little historical data.
"""

import sys
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from orderloom.concurrency import run_concurrently
from orderloom.functions.money import zero_if_null, total
from orderloom.functions.parsing import parse_as
from orderloom.operators.frames import split_by_time_range, union_by_name
from orderloom.operators.joins import lookup
from orderloom.operators.keys import isin_null_safe, build_key_filter, filter_by_keys
from orderloom.plans import gold, silver
from orderloom.plans.bronze import with_lineage
from orderloom.plans.revenue_changes import compute_revenue_change
from orderloom.plans.tables import (
    FACT_SOURCES,
    MART_BUILDERS,
    TABLE_BUILDERS,
    SILVER_BUILDERS,
    STAR_SCHEMA_BUILDERS,
    Tables,
)
from orderloom.quality.landing import content_digest, inspect_files
from orderloom.session import IN_FILTER_PUSHDOWN_DEFAULTS, changed_settings
from orderloom.sources.increments import Batch
from orderloom.sources.landed import split_records, with_normalized_text
from orderloom.sources.raw import COLUMNS, EXPORT_SOURCES
from orderloom.sources.scratch import Materializer, working_space
from orderloom.sources.warehouse import Warehouse

SEEN_FILES_TABLE = "landed_files_seen"
REJECTED_FILES_TABLE = "quarantine_rejected_files"
LOADABLE_STATUSES = ("ok", "ragged")

# For each table: the key it is recomputed by, and the column through which each input's changes propagate to it.
_CHANGE_PROPAGATION_KEYS = {
    "silver_orders": ("order_id", {"bronze_orders": "order_id"}),
    "silver_payments": ("order_id", {"bronze_payments": "order_id"}),
    "silver_reviews": ("order_id", {"bronze_reviews": "order_id"}),
    "silver_customers": ("customer_id", {"bronze_customers": "customer_id"}),
    "silver_sellers": ("seller_id", {"bronze_sellers": "seller_id"}),
    "silver_products": (
        "product_id",
        {
            "bronze_products": "product_id",
            "bronze_category_translation": "product_category_name",
        },
    ),
    "gold_dim_product": ("product_id", {"silver_products": "product_id"}),
    "gold_dim_customer": ("customer_id", {"silver_customers": "customer_id"}),
    "gold_dim_seller": ("seller_id", {"silver_sellers": "seller_id"}),
    "gold_fact_order_items": (
        "order_id",
        {
            "silver_orders": "order_id",
            "silver_order_items": "order_id",
            "silver_products": "product_id",
            "silver_sellers": "seller_id",
            "silver_customers": "customer_id",
        },
    ),
    "gold_orders_enriched": (
        "order_id",
        {
            "silver_orders": "order_id",
            "silver_order_items": "order_id",
            "silver_payments": "order_id",
            "silver_reviews": "order_id",
            "silver_customers": "customer_id",
        },
    ),
}

# For each dimension: the table whose foreign keys determine which dimension rows a set of orders needs.
_REFERENCING_TABLES = {
    "silver_customers": "silver_orders",
    "silver_products": "silver_order_items",
    "silver_sellers": "silver_order_items",
}


def load_files(warehouse: Warehouse, files: DataFrame) -> list[str]:
    """Load rows of ``landing_files`` into a refreshed warehouse as one batch, and return the tables that changed.

    Previously seen file names are skipped, so a failed load can be retried with the same files. Files that are
    malformed, empty, missing a column, from an unknown source or duplicates are quarantined with a ``reason``.
    Fields are mapped to columns by header; missing fields become null and extra fields are dropped.
    """
    spark, batch = warehouse.spark, Batch(warehouse)
    with working_space(spark) as store, changed_settings(
        spark, IN_FILTER_PUSHDOWN_DEFAULTS
    ):
        validated_df = _validate_new_files(
            files,
            (
                batch.before(SEEN_FILES_TABLE)
                if warehouse.entry(SEEN_FILES_TABLE)
                else None
            ),
            store,
        )
        is_accepted = F.col("reason").isNull()
        sources = {
            row[0]
            for row in validated_df.select(F.when(is_accepted, F.col("source_name")))
            .distinct()
            .collect()
        }
        if not sources:
            return []
        appends = {
            f"bronze_{name}": _to_bronze_rows(
                batch, validated_df.filter(is_accepted), name
            )
            for name in sources - {None}
        }
        appends[SEEN_FILES_TABLE] = validated_df.drop("content")
        appends[REJECTED_FILES_TABLE] = validated_df.filter(~is_accepted).drop("digest")
        run_concurrently(spark, appends, lambda name: batch.append(name, appends[name]))
        for stage in (SILVER_BUILDERS, STAR_SCHEMA_BUILDERS, MART_BUILDERS):
            run_concurrently(spark, stage, partial(_update_table, batch, store))
        batch.commit()
    return sorted(batch.changed)


def load_in_batches(
    warehouse: Warehouse, files: DataFrame, batch_count: int = 2
) -> None:
    """Load a backlog of files in batches by landing time, leaving all tables up to date after each batch."""
    for batch in split_by_time_range(files, "landed_at", batch_count):
        load_files(warehouse, batch)


def get_published_metrics(warehouse: Warehouse) -> DataFrame:
    """Union the order fact table and both marts, labeling each row with its ``table_name``."""
    order_columns = (
        "purchase_date",
        "delivery_days",
        "on_time_flag",
        "customer_state",
        "item_count",
        "payment_value",
    )
    projections = {
        "gold_orders_enriched": (
            "order_id AS member_id",
            *order_columns,
            "review_score",
            "order_revenue AS revenue",
        ),
        "gold_revenue_by_category_month": (
            "year_month",
            "category_english",
            "revenue",
            "orders",
            "items",
        ),
        "gold_seller_performance": ("seller_id AS member_id", "revenue", "orders"),
    }
    df = union_by_name(
        warehouse.table(name).selectExpr(f"'{name}' AS table_name", *exprs)
        for name, exprs in projections.items()
    )
    keys = ("table_name", "member_id", "year_month", "category_english")
    return df.select(
        *keys, *order_columns, "review_score", "revenue", "orders", "items"
    )


def _validate_new_files(
    files: DataFrame, seen_files: DataFrame | None, store: Materializer
) -> DataFrame:
    """Return the new files, each with its rejection ``reason`` and the file it duplicates, if any."""
    metadata_columns = ("file_name", "source_name", "landed_at")
    new_files = (
        files
        if seen_files is None
        else files.join(seen_files, "file_name", "left_anti")
    )
    inspected_df = inspect_files(
        new_files.select(*metadata_columns, "content").dropDuplicates(["file_name"])
    )
    inspected_df = store(
        inspected_df.select(
            *metadata_columns, "content", "status", content_digest().alias("digest")
        )
    )

    candidates = (
        [inspected_df]
        if seen_files is None
        else [seen_files.join(inspected_df, "digest", "left_semi"), inspected_df]
    )
    ranked_df = union_by_name(
        df.select("digest", *metadata_columns, F.lit(rank).alias("age"))
        for rank, df in enumerate(candidates)
    )
    original_file = F.min(F.struct("age", "landed_at", "file_name")).file_name.alias(
        "original"
    )
    copy_of = F.nullif("original", "file_name")
    reason = (
        F.when(~F.col("status").isin(*LOADABLE_STATUSES), F.col("status"))
        .when(~F.col("source_name").isin(*EXPORT_SOURCES), "unknown_source")
        .when(copy_of.isNotNull(), "resent")
    )
    joined_df = lookup(
        inspected_df,
        store(ranked_df.groupBy("digest").agg(original_file)),
        "digest",
        "original",
    )
    return joined_df.withColumns({"copy_of": copy_of, "reason": reason}).drop(
        "original"
    )


def _to_bronze_rows(batch: Batch, files: DataFrame, source: str) -> DataFrame:
    """Parse a source's files into rows that match its bronze table schema."""
    declared_types = COLUMNS[f"raw_{source}"]

    def parse_field(field: StructField) -> Column:
        if field.name not in declared_types:
            return F.lit(None).cast(field.dataType)
        raw_value = F.get(
            "fields", F.array_position("header", field.name).cast("int") - 1
        )
        parsed = parse_as(raw_value, declared_types[field.name])
        # A type that was only inferred from the export may be too narrow for later values, so fall back to string.
        return (
            parsed
            if field.dataType.simpleString() == declared_types[field.name]
            else parsed.cast("string")
        )

    records = split_records(
        with_normalized_text(files.filter(F.col("source_name") == source))
    ).filter(F.col("record_number") > 0)
    columns = (
        parse_field(field).alias(field.name)
        for field in batch.before(f"bronze_{source}").schema
    )
    return with_lineage(
        records.select(*columns, F.col("file_name").alias("_file")), F.col("_file")
    ).drop("_file")


def _update_table(batch: Batch, store: Materializer, name: str) -> None:
    """Update a table if any of its upstream tables has changed."""
    if name in _CHANGE_PROPAGATION_KEYS:
        _recompute_keys(batch, store, name)
    elif name == "silver_order_items" and "bronze_order_items" in batch.changed:
        batch.append(name, silver.clean_items(batch.changed["bronze_order_items"]))
    elif name == "gold_dim_date" and "silver_orders" in batch.changed:
        _update_date_dimension(batch, store, name)
    elif (
        name == "gold_revenue_by_category_month"
        and "gold_fact_order_items" in batch.changed
    ):
        _update_revenue_mart(batch, store, name)
    elif name == "gold_seller_performance" and batch.changed.keys() & {
        "silver_order_items",
        "silver_sellers",
    }:
        _update_seller_performance(batch, store, name)


def _recompute_keys(batch: Batch, store: Materializer, name: str) -> None:
    key, input_keys = _CHANGE_PROPAGATION_KEYS[name]
    changes = [
        batch.changed[table].select(join_key)
        for table, join_key in input_keys.items()
        if table in batch.changed
    ]
    if not changes:
        return
    propagated_keys = (
        (
            ids
            if ids.columns == [key]
            else filter_by_keys(batch.before(name), ids).select(key)
        )
        for ids in changes
    )
    affected_keys = store(union_by_name(propagated_keys).distinct())
    key_filter = build_key_filter(affected_keys)

    @cache
    def get_affected_rows(table: str) -> DataFrame:
        df = batch.after(table)
        if key in df.columns:
            df = key_filter(df)
        elif table in _REFERENCING_TABLES:
            df = filter_by_keys(
                df,
                get_affected_rows(_REFERENCING_TABLES[table]).select(input_keys[table]),
            )
        # Materialize a fact table's join inputs first, so that Spark plans the joins based on the batch size.
        return store(df) if name in FACT_SOURCES else df

    recomputed_df = TABLE_BUILDERS[name](
        Tables(get_affected_rows, stored=SILVER_BUILDERS)
    )
    is_partitioned_by_month = (
        name in FACT_SOURCES and "year_month" in batch.before(name).columns
    )
    batch.replace(
        name,
        affected_keys,
        gold.with_month(recomputed_df) if is_partitioned_by_month else recomputed_df,
    )


def _update_date_dimension(batch: Batch, store: Materializer, name: str) -> None:
    """Extend the date range to cover new dates. Rescan all orders only if one moved off the first or last date."""
    old_df = batch.before(name)
    order_columns = ("order_id", "purchase_date")
    bounds = old_df.agg(F.array(F.min("Date"), F.max("Date")).alias("ends")).select(
        F.explode("ends").alias("purchase_date")
    )
    upserted_orders = batch.written["silver_orders"].select(*order_columns)
    superseded_dates = (
        filter_by_keys(batch.before("silver_orders"), batch.changed["silver_orders"])
        .select(*order_columns)
        .subtract(upserted_orders)
    )
    bounds_valid = superseded_dates.join(bounds, "purchase_date", "left_semi").isEmpty()
    new_df = store(
        gold.build_date_dimension(
            union_by_name([bounds, upserted_orders])
            if bounds_valid
            else batch.after("silver_orders")
        )
    )
    batch.replace(
        name,
        union_by_name([old_df.subtract(new_df), new_df.subtract(old_df)]).select(
            "Date"
        ),
        new_df.subtract(old_df),
    )


def _update_revenue_mart(batch: Batch, store: Materializer, name: str) -> None:
    """Update the aggregates by subtracting each changed order's old values and adding its new ones."""
    fact_table = "gold_fact_order_items"
    order_ids = batch.changed[fact_table]
    old_fact = batch.before(fact_table)
    removed_df = filter_by_keys(old_fact, order_ids)
    if "year_month" in old_fact.columns:
        # Items that arrived before their order are in the null month partition.
        existing_orders = filter_by_keys(batch.before("silver_orders"), order_ids)
        removed_df = removed_df.filter(
            isin_null_safe(
                "year_month", _collect_months(gold.with_month(existing_orders)) | {None}
            )
        )
    batch.replace(
        name,
        *compute_revenue_change(
            batch.before(name),
            removed_df,
            batch.written[fact_table],
            batch.after(fact_table),
            store,
        ),
    )


def _update_seller_performance(batch: Batch, store: Materializer, name: str) -> None:
    """Update seller metrics from their previous values and the new items' orders. Relies on items being append-only."""
    items = batch.before("silver_order_items")
    seller_order_key = ("seller_id", "order_id")
    new_items = batch.written.get("silver_order_items", items.limit(0))
    changes = (new_items, batch.changed.get("silver_sellers", new_items))
    seller_ids = store(
        union_by_name(df.select("seller_id") for df in changes).distinct()
    )
    # Derive the priced item count from revenue and mean price. If that fails (e.g. zero revenue), recount the items.
    is_count_derivable = F.abs("avg_item_price").between(
        sys.float_info.min, sys.float_info.max
    )
    priced_count = F.when(F.isnull("revenue"), 0).when(
        is_count_derivable, F.round(F.col("revenue") / F.col("avg_item_price"))
    )
    old_totals = store(
        filter_by_keys(batch.before(name), seller_ids).select(
            "seller_id", "revenue", "orders", priced_count.alias("priced")
        )
    )
    items_to_recount = filter_by_keys(
        items, old_totals.filter(F.isnull("priced")).select("seller_id")
    )

    existing_seller_orders = (
        filter_by_keys(items, new_items.select("order_id"))
        .select(*seller_order_key)
        .distinct()
    )
    new_seller_orders = (
        new_items.select(*seller_order_key)
        .dropna(subset="order_id")
        .distinct()
        .subtract(existing_seller_orders)
    )
    has_price = F.isnotnull("price").cast("int").alias("priced")
    contributions = (
        old_totals,
        items_to_recount.select("seller_id", has_price),
        new_items.select("seller_id", F.col("price").alias("revenue"), has_price),
        new_seller_orders.select("seller_id", F.lit(1).alias("orders")),
    )
    mean_price = F.try_divide(total("revenue"), F.sum("priced")).alias("avg_item_price")
    aggregates = (
        total("revenue").alias("revenue"),
        zero_if_null(F.sum("orders")).alias("orders"),
        mean_price,
    )
    totals = union_by_name(contributions).groupBy("seller_id").agg(*aggregates)
    sellers = filter_by_keys(batch.after("silver_sellers"), seller_ids)
    batch.replace(
        name,
        seller_ids,
        totals.join(sellers, "seller_id", "left").select(*batch.before(name).columns),
    )


def _collect_months(df: DataFrame) -> set[str | None]:
    return {row[0] for row in df.select("year_month").distinct().collect()}
