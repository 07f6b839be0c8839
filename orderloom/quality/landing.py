"""Parsing, schema inference and pre-load validation for the CSV files that land between exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import csv_text
from orderloom.functions.parsing import TIMESTAMP_TYPE, infer_narrowest_type
from orderloom.operators.joins import lookup
from orderloom.sources.landed import split_records, with_normalized_text
from orderloom.sources.raw import SOURCE_COLUMNS, read_raw
from orderloom.sources.scratch import materialize
from orderloom.sources.warehouse import Warehouse, get_or_create_warehouse

QUARANTINE_TABLE = "quarantine_landing_files"
INVALID_STATUSES = ("broken", "missing_columns", "ragged")


def scan_source(files: DataFrame, source: str) -> DataFrame:
    """Parse a source's files into string columns, mapping fields by position, not by header. Skip broken files."""
    records = split_records(
        with_normalized_text(files.filter(F.col("source_name") == source))
    )
    return records.filter(F.col("record_number") > 0).select(
        "file_name",
        *(
            F.get("fields", index).alias(name)
            for index, name in enumerate(SOURCE_COLUMNS[source])
        ),
    )


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read reviews from the landing files, handling commas, quotes and line breaks in their comments."""
    return scan_source(read_raw(spark, data_dir, "landing_files"), "reviews")


def infer_columns(files: DataFrame) -> DataFrame:
    """Infer the narrowest type for each source and header column across all files, and count its non-null values."""
    cells = split_records(with_normalized_text(files)).select(
        "*", F.posexplode("header").alias("index", "column_name")
    )
    # Treat the header as an all-null record so that columns of header-only files are listed too.
    values = cells.withColumn(
        "value", F.when(F.col("record_number") > 0, F.get("fields", "index"))
    )
    inferred_type = F.replace(
        infer_narrowest_type(F.col("value")), F.lit(TIMESTAMP_TYPE), F.lit("timestamp")
    )
    return (
        values.dropna(subset="column_name")
        .groupBy("source_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"), F.count("value").alias("value_count")
        )
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source's column types from all of its landing files."""
    return infer_columns(read_raw(spark, data_dir, "landing_files"))


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its record counts, and the expected columns missing from its header."""
    text = F.when(~F.col("is_broken"), F.col("text"))
    parsed = with_normalized_text(files).select(
        *files.columns,
        "is_broken",
        F.coalesce(csv_text.fields(csv_text.extract_header(text)), F.array()).alias(
            "header"
        ),
        F.transform(csv_text.records(text), csv_text.field_count).alias("widths"),
    )
    header_width = F.size("header")
    missing_columns = F.array_join(
        F.array_except(_expected_columns(F.col("source_name")), "header"), ","
    )
    counts = {
        "record_count": F.greatest(F.size("widths") - 1, F.lit(0)),
        "short_records": F.size(F.filter("widths", lambda width: width < header_width)),
        "long_records": F.size(F.filter("widths", lambda width: width > header_width)),
    }
    file_stats = parsed.withColumns(
        {
            name: F.when(~F.col("is_broken"), count).cast("bigint")
            for name, count in counts.items()
        }
        | {
            "missing_columns": F.when(
                ~F.col("is_broken") & (missing_columns != ""), missing_columns
            )
        }
    )
    status = (
        F.when(F.col("is_broken"), "broken")
        .when(F.col("missing_columns").isNotNull(), "missing_columns")
        .when(F.col("short_records") + F.col("long_records") > 0, "ragged")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("ok")
    )
    return file_stats.select(
        *files.columns, status.alias("status"), *counts, "missing_columns"
    )


def content_digest() -> Column:
    """Return a digest that is equal for files with the same source and identical content."""
    return F.concat(F.sha2("content", 256), "source_name")


def check_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each file's validation result, naming the original of any duplicate, and quarantine invalid files."""
    is_invalid = F.col("status").isin(*INVALID_STATUSES)
    # Materialize so that files are parsed once. Later steps use the digest; only invalid files keep their content.
    results = materialize(
        inspect_files(files).withColumns(
            {
                "digest": content_digest(),
                "content": F.when(is_invalid, F.col("content")),
            }
        )
    )
    warehouse.replace(
        QUARANTINE_TABLE, results.filter(is_invalid).select(*files.columns, "status")
    )

    originals = results.groupBy("digest").agg(
        F.min(F.struct("landed_at", "file_name")).file_name.alias("original")
    )
    return (
        lookup(results, originals, "digest", "original")
        .withColumn("copy_of", F.nullif("original", "file_name"))
        .drop("landed_at", "content", "digest", "original")
    )


def landing_file_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate all landing files and quarantine those that are broken, missing columns or ragged, with the reason."""
    return check_files(
        read_raw(spark, data_dir, "landing_files"),
        get_or_create_warehouse(spark, warehouse),
    )


def _expected_columns(source: Column) -> Column:
    """Return the source's column names in schema order, or null for an unknown source."""
    columns_by_source = F.create_map(
        *(F.lit(part) for entry in SOURCE_COLUMNS.items() for part in entry)
    )
    return F.try_element_at(columns_by_source, source)
