"""Quarantine rows with unparseable values that the silver layer would otherwise convert to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.functions.parsing import is_unparseable
from orderloom.operators.frames import union_by_name
from orderloom.plans.tables import open_tables
from orderloom.sources.raw import PARSED_COLUMNS
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse


class RowCountMismatchError(RuntimeError):
    """Raised when a source's accepted and quarantined row counts do not sum to its input row count."""


def quarantine_unreadable_rows(
    df: DataFrame, source: str, warehouse: Warehouse
) -> DataFrame:
    """Split a source's rows into ``accepted_<source>`` and ``quarantine_<source>``, and return the quarantine table.

    Quarantined rows keep all their columns. An added ``unreadable`` column lists each unparseable column and its raw value.
    """
    parse_errors = [
        F.when(
            is_unparseable(F.col(col_name), data_type),
            F.struct(
                F.lit(col_name).alias("column_name"), F.col(col_name).alias("raw_value")
            ),
        )
        for col_name, data_type in PARSED_COLUMNS[source].items()
    ]
    is_valid = F.isnull(F.coalesce(*parse_errors))
    accepted_count = warehouse.replace(f"accepted_{source}", df.filter(is_valid))
    invalid_df = df.filter(~is_valid).withColumn(
        "unreadable", F.array_compact(F.array(*parse_errors))
    )
    quarantined_count = warehouse.replace(f"quarantine_{source}", invalid_df)
    input_count = df.count()
    if accepted_count + quarantined_count != input_count:
        raise RowCountMismatchError(
            f"{source}: {accepted_count} accepted and {quarantined_count} quarantined of {input_count} rows"
        )
    return warehouse.table(f"quarantine_{source}")


def unreadable_value_quarantine(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Quarantine invalid rows in the five sources with parsed columns, and count parse errors by record and column."""
    tables, warehouse = open_tables(spark, data_dir), get_or_create_warehouse(
        spark, warehouse
    )

    def quarantine_source(source: str) -> DataFrame:
        record_id = F.col("product_id" if source == "products" else "order_id")
        return quarantine_unreadable_rows(tables.raw(source), source, warehouse).select(
            F.lit(f"raw_{source}").alias("source_table"),
            record_id.alias("record_id"),
            F.inline("unreadable"),
        )

    return (
        union_by_name(
            run_concurrently(spark, PARSED_COLUMNS, quarantine_source).values()
        )
        .groupBy("source_table", "column_name", "record_id", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )
