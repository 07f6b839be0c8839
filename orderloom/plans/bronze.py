"""The bronze layer: raw CSV sources with inferred or declared types and two lineage columns."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.parsing import is_blank, parse_as
from orderloom.operators.frames import column, union_by_name
from orderloom.session import changed_settings
from orderloom.sources.csv_files import (
    CASE_SENSITIVE_SETTINGS,
    infer_types,
    read_csv_text,
)
from orderloom.sources.raw import COLUMNS, EXPORT_SOURCES
from orderloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Source:
    """The target table, schema and read options for a CSV file or directory.

    Setting ``types`` skips schema inference, which saves a pass: the listed columns are parsed as ``int``, ``bigint``,
    ``double`` or ``timestamp_ntz``, with null for unparseable values, and all other columns remain strings.

    A ``strict`` source must have exactly the columns of ``types``, in that order. A header mismatch, or a value that
    does not fit its declared type, fails the load and leaves the existing table unchanged.
    """

    table: str
    types: Mapping[str, str] | None = None
    one_record_per_line: bool = False
    strict: bool = False

    def __post_init__(self) -> None:
        if self.strict and not self.types:
            raise ValueError(
                f"{self.table} is strict, so its columns and their types must be given."
            )


# Maps each file name in the landing directory to a Source or a target table name.
Manifest = Mapping[str, Source | str]

DEFAULT_MANIFEST = {f"{source}.csv": f"bronze_{source}" for source in EXPORT_SOURCES}

# The data contract for the marketplace export. Each file is read once, and all but the reviews are split across tasks.
DECLARED_MANIFEST = {
    f"{source}.csv": Source(
        f"bronze_{source}", COLUMNS[f"raw_{source}"], source != "reviews", strict=True
    )
    for source in EXPORT_SOURCES
}

LINEAGE_COLUMNS = ("_ingest_timestamp", "_source_file")

# Restrict type inference for these columns: a numeric id or zip prefix would lose its leading
# zeros, and a single score of 4.5 would turn every 5 into 5.0, which is not a valid integer.
_ALLOWED_TYPE_BY_COLUMN = {
    "order_id": "string",
    "customer_id": "string",
    "customer_unique_id": "string",
    "product_id": "string",
    "seller_id": "string",
    "review_id": "string",
    "customer_zip_code_prefix": "string",
    "seller_zip_code_prefix": "string",
    "geolocation_zip_code_prefix": "string",
    "review_score": "int",
}


def with_lineage(df: DataFrame, source_file: Column) -> DataFrame:
    """Add the ingestion timestamp, which is constant for the whole write, and the source file name."""
    return df.withColumns(
        dict(zip(LINEAGE_COLUMNS, (F.current_timestamp(), source_file)))
    )


def read_source(
    spark: SparkSession, landing_dir: str, file_name: str, source: Source
) -> DataFrame:
    """Read a CSV file or directory of part files in full, apply column types and add the lineage columns."""
    header = list(source.types) if source.strict else None
    raw_df = read_csv_text(
        spark, f"{landing_dir}/{file_name}", source.one_record_per_line, header
    )
    if source.types is None:
        typed_df = infer_types(raw_df, _ALLOWED_TYPE_BY_COLUMN)
    elif source.strict:
        typed_df = raw_df.select(
            *(_cast_lossless(file_name, *field) for field in source.types.items())
        )
    else:
        typed_cols = (
            parse_as(column(name), source.types.get(name, "string")).alias(name)
            for name in raw_df.columns
        )
        typed_df = raw_df.select(*typed_cols)
    return with_lineage(typed_df, F.lit(file_name))


def ingest(
    warehouse: Warehouse,
    landing_dir: str,
    manifest: Manifest = DEFAULT_MANIFEST,
    load_id: str | None = None,
    check: Callable[[str, DataFrame], None] | None = None,
) -> dict[str, int]:
    """Overwrite the bronze table for every file in the manifest, and return the row counts."""
    sources = {
        name: Source(source) if isinstance(source, str) else source
        for name, source in manifest.items()
    }
    read = partial(read_source, warehouse.spark, landing_dir)
    readers = {
        source.table: partial(read, name, source) for name, source in sources.items()
    }
    with changed_settings(
        warehouse.spark,
        (
            CASE_SENSITIVE_SETTINGS
            if any(source.strict for source in sources.values())
            else {}
        ),
    ):
        return warehouse.replace_all(readers, load_id, None, check)


def fingerprint_files(spark: SparkSession, landing_dir: str, manifest: Manifest) -> str:
    """Hash the path, size and modification time of the manifest's files to detect changes without reading them."""
    files_df = spark.read.load(
        [f"{landing_dir}/{name}" for name in manifest], format="binaryFile"
    )
    return files_df.agg(
        F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    ).first()[0]


def describe_tables(
    warehouse: Warehouse, tables: Collection[str] = DEFAULT_MANIFEST.values()
) -> DataFrame:
    """Return the position, source file, row count and non-null count for each column of the stored bronze tables."""
    return union_by_name(
        _describe_table(name, warehouse.table(name)) for name in tables
    )


def describe_values(
    warehouse: Warehouse, tables: Collection[str] = DEFAULT_MANIFEST.values()
) -> DataFrame:
    """Return the type and control totals of each non-lineage bronze column, for reconciliation with the source."""
    return union_by_name(
        _describe_table_values(name, warehouse.table(name).drop(*LINEAGE_COLUMNS))
        for name in tables
    )


def _cast_lossless(file_name: str, col_name: str, data_type: str) -> Column:
    raw = column(col_name)
    if data_type == "string":
        return raw
    value = raw.try_cast(data_type)
    # A value such as NaN does not parse as a number, but the cast is lossless if it round-trips to the same string.
    is_lossless = (
        raw.isNull()
        | parse_as(raw, data_type).isNotNull()
        | is_blank(raw)
        | (value.cast("string") == raw)
    )
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{file_name}: {col_name} is declared as {data_type} but holds "), raw
        )
    )
    return F.when(is_lossless, value).otherwise(cast_error).alias(col_name)


def _describe_table_values(table_name: str, df: DataFrame) -> DataFrame:
    def profile_column(name: str, data_type: str) -> Column:
        char_count = (
            F.coalesce(F.sum(F.length(column(name))), F.lit(0))
            if data_type == "string"
            else F.lit(None)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column(name)).alias("filled_count"),
            F.count_distinct(column(name)).alias("distinct_count"),
            char_count.cast("bigint").alias("char_count"),
        )

    return df.agg(
        F.array(*(profile_column(*field) for field in df.dtypes)).alias("columns")
    ).select(F.inline("columns"))


def _describe_table(table_name: str, df: DataFrame) -> DataFrame:
    totals_df = df.agg(
        F.max("_source_file").alias("source_file"),
        F.count("*").alias("row_count"),
        F.array(*(F.count(column(name)) for name in df.columns)).alias("filled"),
    )
    return totals_df.select(
        "*", F.posexplode(F.lit(df.columns)).alias("index", "column_name")
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        (F.col("index") + 1).alias("position"),
        "source_file",
        "row_count",
        F.get("filled", "index").alias("filled_count"),
    )
