"""Erase the PII of inactive customers from every output the library writes, without deleting table rows.

PII is detected by column name rather than by table, so extracts, history tables, streaming loads and exports are
covered along with bronze, silver and gold. Facts and marts have no PII columns and are unchanged. These customers'
records are removed from quarantined files.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions import csv_text
from orderloom.functions.money import zero_if_null
from orderloom.operators.frames import column, is_broadcastable, union_by_name
from orderloom.operators.joins import lookup
from orderloom.operators.sieve import bloom_filter_contains
from orderloom.plans.export import EXPORTS_DIR
from orderloom.sources import filesystem
from orderloom.sources.csv_files import read_csv_text, write_csv
from orderloom.sources.increments import INCREMENTS_DIR
from orderloom.sources.raw import SOURCE_COLUMNS
from orderloom.sources.scratch import Materializer, working_space
from orderloom.sources.warehouse import TABLE_SLOTS, Warehouse, list_stored_tables

log = logging.getLogger(__name__)

_PERSON_ID_COLUMN = "customer_unique_id"
_CUSTOMER_PII_COLUMNS = (_PERSON_ID_COLUMN, "customer_city", "customer_zip_code_prefix")
_COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")

# Maps each group of PII columns to the join keys that link a row to an expired customer.
_PII_LOOKUP_KEYS = {
    _CUSTOMER_PII_COLUMNS: (_PERSON_ID_COLUMN, "customer_id"),
    _COMMENT_COLUMNS: ("order_id",),
}
# Files from any other source, including unknown sources, may contain PII under any header.
_NON_PII_SOURCES = [
    name
    for name, columns in SOURCE_COLUMNS.items()
    if {*_CUSTOMER_PII_COLUMNS, *_COMMENT_COLUMNS}.isdisjoint(columns)
]
# Expired IDs are derived from this table, so it is erased last to let a retry find the same customers.
_CUSTOMER_TABLE = "silver_customers"
_CHANGED_FLAG = "_is_changed"

# Expired IDs, keyed by column name.
ExpiredIds = dict[str, DataFrame]


class IncompleteErasureError(RuntimeError):
    """Raised when outputs that may contain PII could not be cleaned."""


def erase_inactive_customers(warehouse: Warehouse, cutoff: date) -> dict[str, int]:
    """Erase the PII of customers who last purchased before ``cutoff``, and return changed row counts per output.

    Customers without a dated purchase are retained. Both copies of a table are rewritten, so no erased value remains
    in its files. If an output cannot be cleaned, the others are still processed and :class:`IncompleteErasureError`
    reports the failed one. Rerun after fixing the cause, as with any other failure.
    """
    spark = warehouse.spark
    customers = warehouse.attach(_CUSTOMER_TABLE)
    orders = warehouse.attach("silver_orders")
    tables = list_stored_tables(spark, warehouse.location)
    exports = [
        f"{EXPORTS_DIR}/{name}"
        for name in filesystem.glob_paths(spark, warehouse.path(EXPORTS_DIR), "*")
    ]
    table_dirs = {
        path.partition("/")[0]
        for path in filesystem.glob_paths(
            spark, warehouse.location, f"*/{_build_brace_glob(TABLE_SLOTS)}"
        )
    }
    errors = [
        f"{name} was left unfinished; write it again"
        for name in sorted(table_dirs.difference(tables))
    ]
    with working_space(spark) as store:
        purchases = lookup(
            orders, customers, "customer_id", _PERSON_ID_COLUMN, how="inner"
        ).dropna(subset=_PERSON_ID_COLUMN)
        last_purchases = purchases.groupBy(_PERSON_ID_COLUMN).agg(
            F.max("purchase_date").alias("latest")
        )
        expired = {
            _PERSON_ID_COLUMN: store(
                last_purchases.filter(F.col("latest") < cutoff).select(
                    _PERSON_ID_COLUMN
                )
            )
        }
        for df, join_key, key in (
            (customers, _PERSON_ID_COLUMN, "customer_id"),
            (orders, "customer_id", "order_id"),
        ):
            candidates = df.filter(_may_have_expired([join_key], expired))
            expired[key] = store(
                lookup(candidates, expired[join_key], join_key, how="left_semi").select(
                    key
                )
            )

        def erase_output(name: str) -> int | None:
            try:
                changed_count = (_erase_export if name in exports else _erase_table)(
                    warehouse, name, expired, store
                )
            except IncompleteErasureError as error:
                errors.append(f"{name} {error}")
                return None
            if changed_count is not None:
                log.info("%s: erased in %d rows", name, changed_count)
            return changed_count

        changed_counts = run_concurrently(
            spark,
            [name for name in tables + exports if name != _CUSTOMER_TABLE],
            erase_output,
        )
        if not errors:
            changed_counts[_CUSTOMER_TABLE] = erase_output(_CUSTOMER_TABLE)
    if errors:
        raise IncompleteErasureError("; ".join(errors))
    return {name: count for name, count in changed_counts.items() if count is not None}


def audit_remaining_pii(warehouse: Warehouse) -> DataFrame:
    """Return the customer dimension with counts of the PII values and commented reviews remaining in bronze."""
    non_null_count = sum(F.count(name) for name in _CUSTOMER_PII_COLUMNS).alias(
        "bronze_values"
    )
    pii_counts = (
        warehouse.table("bronze_customers").groupBy("customer_id").agg(non_null_count)
    )
    commented_reviews = warehouse.table("bronze_reviews").dropna(
        "all", subset=list(_COMMENT_COLUMNS)
    )
    customer_reviews = lookup(
        commented_reviews.select("order_id"),
        warehouse.table("silver_orders"),
        "order_id",
        "customer_id",
    )
    review_counts = customer_reviews.groupBy("customer_id").agg(
        F.count("*").alias("commented_reviews")
    )
    customers = warehouse.table("gold_dim_customer")
    count_columns = (
        zero_if_null(name).alias(name)
        for name in ("bronze_values", "commented_reviews")
    )
    joined_df = customers.join(pii_counts, "customer_id", "left").join(
        review_counts, "customer_id", "left"
    )
    return joined_df.select(*customers.columns, *count_columns)


def _erase_table(
    warehouse: Warehouse, name: str, expired: ExpiredIds, store: Materializer
) -> int | None:
    erased_df = _apply_erasure(warehouse.attach(name), expired, store)
    if erased_df is None:
        return None
    entry = warehouse.entry(name)
    if not entry.table_format:
        if entry.reads:
            return None
        raise IncompleteErasureError("is a view over files that belong to no table")
    # Materialize once; otherwise the count and the rewrite would each shuffle the whole table.
    erased_df = store(erased_df)
    if changed_count := erased_df.filter(_CHANGED_FLAG).count():
        warehouse.rewrite(name, erased_df.drop(_CHANGED_FLAG))
    # The inactive copy and superseded or uncommitted rows can still contain PII that is invisible to readers.
    for _ in TABLE_SLOTS:
        copies = filesystem.glob_paths(
            warehouse.spark, warehouse.path(name), _build_brace_glob(TABLE_SLOTS)
        )
        if len(copies) > 1 or filesystem.exists(
            warehouse.spark, f"{warehouse.files(name)}/{INCREMENTS_DIR}"
        ):
            warehouse.rewrite(name, warehouse.table(name))
    return changed_count


def _erase_export(
    warehouse: Warehouse, name: str, expired: ExpiredIds, store: Materializer
) -> int | None:
    if not filesystem.exists(warehouse.spark, f"{warehouse.path(name)}/_SUCCESS"):
        raise IncompleteErasureError("was left unfinished; export it again")
    erased_df = _apply_erasure(
        read_csv_text(warehouse.spark, warehouse.path(name)), expired, store
    )
    if erased_df is None:
        return None
    erased_df = store(erased_df)
    if changed_count := erased_df.filter(_CHANGED_FLAG).count():
        write_csv(erased_df.drop(_CHANGED_FLAG), warehouse.path(name))
    return changed_count


def _apply_erasure(
    df: DataFrame, expired: ExpiredIds, store: Materializer
) -> DataFrame | None:
    """Erase expired PII and flag the changed rows, or return None if the schema cannot contain PII."""
    flagged_df, replacements = df, {}
    for pii_columns, keys in _PII_LOOKUP_KEYS.items():
        if present_columns := [name for name in pii_columns if name in df.columns]:
            if not (
                flags := {f"_expired_{key}": key for key in keys if key in df.columns}
            ):
                raise IncompleteErasureError(
                    f"has {present_columns[0]} but no {keys[-1]} to tell whose it is"
                )
            is_candidate = _may_have_expired(flags.values(), expired)
            candidates = flagged_df.filter(is_candidate)
            for flag, key in flags.items():
                candidates = lookup(
                    candidates, expired[key].withColumn(flag, F.lit(True)), key, flag
                )
            flagged_df = union_by_name([candidates, flagged_df.filter(~is_candidate)])
            replacements |= {
                name: F.when(F.isnull(F.coalesce(*flags)), F.col(name))
                for name in present_columns
            }

    ids = union_by_name(ids_df.toDF("id") for ids_df in expired.values())
    if {"source_name", "content"} <= set(df.columns):
        text = csv_text.normalize_csv_text(F.col("content"))
        flagged_df = _with_expired_id_mentions(
            flagged_df, "source_name", "content", _split_csv_tokens(text), ids, store
        )
        retained_records = F.filter(
            csv_text.records(text),
            lambda record: ~F.arrays_overlap(_split_csv_tokens(record), "_mentions"),
        )
        # Record boundaries are unreliable in a malformed file, so its entire content is set to null.
        redacted_content = F.when(
            csv_text.is_well_formed(text),
            F.concat(F.array_join(retained_records, "\n"), F.lit("\n")),
        )
        replacements["content"] = F.when(
            F.isnull("_mentions"), F.col("content")
        ).otherwise(redacted_content)
    elif {"_source_name", "_other_fields"} <= set(df.columns):
        # If a header was renamed, these fields may contain the ID as well as the PII values.
        other_fields, keys = F.col("_other_fields"), [
            key for key in expired if key in df.columns
        ]
        flagged_df = flagged_df.withColumn(
            "_values",
            F.concat(other_fields["value"], F.array(*keys).cast("array<string>")),
        )
        flagged_df = _with_expired_id_mentions(
            flagged_df, "_source_name", "_values", F.col("_values"), ids, store
        )
        is_retained = F.isnull("_mentions")
        redacted_fields = F.transform(
            other_fields,
            lambda field: field.withField("value", F.lit(None).cast("string")),
        )
        replacements = {
            name: F.when(is_retained, expr) for name, expr in replacements.items()
        }
        replacements["_other_fields"] = F.when(is_retained, other_fields).otherwise(
            redacted_fields
        )
    if not replacements:
        return None
    is_unchanged = F.struct(
        *(expr.alias(name) for name, expr in replacements.items())
    ).eqNullSafe(F.struct(*replacements))
    columns = (replacements.get(name, column(name)).alias(name) for name in df.columns)
    return flagged_df.select(*columns, (~is_unchanged).alias(_CHANGED_FLAG))


def _may_have_expired(keys: Collection[str], expired: ExpiredIds) -> Column:
    """Build a join pre-filter. If the IDs are too large to broadcast, Bloom filters avoid shuffling every row."""
    if all(is_broadcastable(expired[key]) for key in keys):
        return F.lit(True)
    return reduce(or_, (bloom_filter_contains(key, expired[key]) for key in keys))


def _with_expired_id_mentions(
    df: DataFrame,
    source_col: str,
    text_col: str,
    tokens: Column,
    ids: DataFrame,
    store: Materializer,
) -> DataFrame:
    """Add ``_mentions``: the expired IDs found in ``tokens``, or null if there are none or the source has no PII."""
    hashed_df = df.withColumn(
        "_digest",
        F.when(~F.col(source_col).isin(*_NON_PII_SOURCES), F.xxhash64(text_col)),
    )
    tokens_df = hashed_df.dropna(subset="_digest").select(
        "_digest", F.explode(F.array_distinct(tokens)).alias("id")
    )
    matches = (
        lookup(tokens_df, ids, "id", how="left_semi")
        .groupBy("_digest")
        .agg(F.collect_set("id").alias("_mentions"))
    )
    return lookup(hashed_df, store(matches), "_digest", "_mentions")


def _split_csv_tokens(text: Column) -> Column:
    """Split CSV text on commas, quotes and line breaks, even if it is malformed."""
    return F.split(text, r'[",\r\n]+')


def _build_brace_glob(names: Sequence[str]) -> str:
    return f"{{{','.join(names)}}}"
