"""Exact column statistics of the raw sources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.money import zero_if_null
from orderloom.functions.parsing import is_blank
from orderloom.operators.frames import labels, union_by_name
from orderloom.plans.tables import open_tables
from orderloom.sources.raw import EXPORT_SOURCES


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, distinct and blank counts, top value frequency and maximum length per table and column.

    Each table is scanned once, and all columns share two aggregations: by value, then by column. Unpivoted values
    identify their column by an integer index, which reduces the size of the first shuffle.
    """
    columns = [
        (table, name, data_type)
        for table, df in tables.items()
        for name, data_type in df.dtypes
    ]

    def unpivot_table(table: str) -> DataFrame:
        indexed_values = (
            F.struct(
                F.lit(index).alias("number"),
                _to_canonical_string(name, data_type).alias("value"),
            )
            for index, (source_table, name, data_type) in enumerate(columns)
            if source_table == table
        )
        return tables[table].select(F.inline(F.array(*indexed_values)))

    value, frequency = F.col("value"), F.col("copies")
    column_stats = (
        union_by_name(map(unpivot_table, tables))
        .groupBy("number", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("number")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_count"),
            F.sum(F.when(is_blank(value), frequency)).alias("blank_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    column_metadata = labels(
        column_stats.sparkSession,
        [
            {
                "number": index,
                "source_table": table,
                "column_name": name,
                "is_text": data_type == "string",
            }
            for index, (table, name, data_type) in enumerate(columns)
        ],
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "source_table",
        "column_name",
        *(
            zero_if_null(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        F.when(F.col("is_text"), zero_if_null("blank_count")).alias("blank_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the nine sources for nulls, blanks, cardinality, skew and length."""
    tables = open_tables(spark, data_dir)
    return profile_columns(
        {f"raw_{source}": tables.raw(source) for source in EXPORT_SOURCES}
    )


def _to_canonical_string(name: str, data_type: str) -> Column:
    """Cast a column to string so that equal values give equal strings. Adding zero normalizes -0.0 to 0.0."""
    return (F.col(name) + 0.0 if data_type == "double" else F.col(name)).cast("string")
