"""Parse CSV files that landed after the export. Each row of ``landing_files`` holds the full content of one file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import csv_text


def with_normalized_text(files: DataFrame) -> DataFrame:
    """Add each file's normalized ``text`` and an ``is_broken`` flag for files with a misplaced or unclosed quote."""
    normalized = files.withColumn("text", csv_text.normalize_csv_text(F.col("content")))
    return normalized.withColumn("is_broken", ~csv_text.is_well_formed(F.col("text")))


def split_records(files: DataFrame) -> DataFrame:
    """Explode the well-formed files from :func:`with_normalized_text` into one row per CSV record.

    The header is ``record_number`` 0. ``header`` and ``fields`` are string arrays and may differ in length.
    """
    text = F.col("text")
    valid_files = files.filter(~F.col("is_broken")).withColumn(
        "header", csv_text.fields(csv_text.extract_header(text))
    )
    records = valid_files.select(
        "file_name",
        "source_name",
        "header",
        F.posexplode(csv_text.records(text)).alias("record_number", "record"),
    )
    return records.withColumn("fields", csv_text.fields(F.col("record"))).drop("record")
