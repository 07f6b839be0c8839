"""Ingest landed CSV files into bronze tables, exactly once per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.concurrency import run_concurrently
from orderloom.operators.frames import union_by_name
from orderloom.plans.bronze import with_lineage
from orderloom.sources.landed import split_records, with_normalized_text
from orderloom.sources.raw import SOURCE_COLUMNS
from orderloom.sources.scratch import cached
from orderloom.sources.warehouse import list_stored_tables
from orderloom.streaming.job import StreamJob

TABLE_PREFIX = "bronze_landed_"
QUARANTINE_TABLE = "quarantine_broken_files"

# Always created by the first batch, so there is a table to read even before any valid file arrives.
_FIRST_TABLE = TABLE_PREFIX + "orders"


class BronzeIngest(StreamJob):
    """Appends each file's records as strings to ``bronze_landed_<source>`` and quarantines corrupt files.

    Fields are mapped to the source's columns by header name. Unmatched fields, caused by added or renamed columns
    or by records with extra fields, are preserved in ``_other_fields``, as are all fields of an undeclared source.
    Files are deduplicated by name.
    """

    name = "bronze_ingest"

    def changes(self) -> DataFrame:
        return self.arriving("landing_files").dropDuplicates(["file_name"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        target = F.when(F.col("is_broken"), QUARANTINE_TABLE).otherwise(
            _build_table_name(F.col("source_name"))
        )
        with cached(
            with_normalized_text(batch_df).withColumn("target", target)
        ) as files_df:

            def append_to_table(table: str) -> None:
                table_files_df = files_df.filter(F.col("target") == table)
                if table == QUARANTINE_TABLE:
                    df = table_files_df.select(*batch_df.columns)
                else:
                    df = _build_bronze_rows(
                        table_files_df,
                        SOURCE_COLUMNS.get(table.removeprefix(TABLE_PREFIX), []),
                    )
                self.warehouse.append_batch(table, df, batch_id)

            target_tables = {
                row.target for row in files_df.select("target").distinct().collect()
            }
            if batch_id == 0:
                target_tables.add(_FIRST_TABLE)
            run_concurrently(self.warehouse.spark, target_tables, append_to_table)

    def read(self) -> DataFrame:
        """Return the row count and distinct order count for each ingested file."""
        records_df = union_by_name(
            df.select(
                "_source_name", "_source_file", _get_field_by_header(df, "order_id")
            )
            for df in self.tables().values()
        )
        return records_df.groupBy(
            F.col("_source_name").alias("source_name"),
            F.col("_source_file").alias("source_file"),
        ).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("order_count"),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the bronze tables written so far, keyed by name."""
        names = list_stored_tables(self.warehouse.spark, self.warehouse.location)
        return {
            name: self.warehouse.attach(name)
            for name in names
            if name.startswith(TABLE_PREFIX)
        }


def _build_table_name(source: Column) -> Column:
    """Build the source's table name. Names changed by sanitization get a hash suffix to avoid collisions."""
    sanitized = F.left(F.regexp_replace(F.lower(source), "[^a-z0-9]+", "_"), F.lit(64))
    unique_name = F.concat(sanitized, F.lit("_"), F.left(F.sha2(source, 256), F.lit(8)))
    return F.concat(
        F.lit(TABLE_PREFIX), F.when(source == sanitized, source).otherwise(unique_name)
    )


def _build_bronze_rows(files_df: DataFrame, columns: list[str]) -> DataFrame:
    records_df = split_records(files_df).filter(F.col("record_number") > 0)
    # Positions are 1-based, with 0 for a column missing from the header. Duplicate names resolve to the first match.
    positions = [F.array_position("header", name).cast("int") for name in columns]
    named_fields = F.transform(
        "fields",
        lambda x, i: F.struct(F.get("header", i).alias("name"), x.alias("value")),
    )
    bronze_df = records_df.select(
        *(
            F.get("fields", position - 1).alias(name)
            for name, position in zip(columns, positions)
        ),
        F.filter(named_fields, lambda _, i: ~(i + 1).isin(*positions)).alias(
            "_other_fields"
        ),
        F.col("source_name").alias("_source_name"),
        "file_name",
    )
    return with_lineage(bronze_df, F.col("file_name")).drop("file_name")


def _get_field_by_header(df: DataFrame, name: str) -> Column:
    """Return the named column, falling back to the first matching field in ``_other_fields``."""
    if name in df.columns:
        return F.col(name)
    return F.get(F.filter("_other_fields", lambda field: field["name"] == name), 0)[
        "value"
    ].alias(name)
