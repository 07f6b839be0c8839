"""Read and write CSV files: UTF-8 with a header, quotes escaped by doubling, and nulls as empty fields."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.parsing import infer_narrowest_type
from orderloom.operators.frames import column, estimate_input_bytes, quoted
from orderloom.sources import filesystem

# By default Spark escapes with a backslash and trims whitespace on write, both of which would alter the values.
_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark compares headers the same way as column names, so header validation is case-sensitive only with these settings.
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite the directory at ``path`` with one CSV file per partition, each with a header.

    If ``compressed`` is set, files are gzipped. They are read the same way but cannot be split across tasks.
    """
    _cast_columns(df, {}).write.mode("overwrite").options(
        **_DIALECT, **(_GZIP_OPTIONS if compressed else {})
    ).csv(path)


def read_csv_text(
    spark: SparkSession,
    path: str,
    one_record_per_line: bool = False,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory with all columns as strings. Part files with mismatched headers are rejected.

    Fields may contain line breaks, so by default each file is read by a single task regardless of size. Set
    ``one_record_per_line`` to let Spark split files across tasks. Passing ``header`` avoids reading the header
    up front; a file with a different header then fails only when its rows are read.
    """
    reader = spark.read.options(**_DIALECT, multiLine=not one_record_per_line)
    if header is None:
        return reader.csv(path, enforceSchema=not filesystem.is_folder(spark, path))
    df = reader.csv(
        path,
        ", ".join(f"{quoted(name)} string" for name in header),
        enforceSchema=False,
    )
    if estimate_input_bytes(df) == 0:
        raise ValueError(f"{path} has no header.")
    return df


def infer_types(
    df: DataFrame, allowed_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values, inferred in a single pass.

    A column in ``allowed_types`` is cast only if its inferred type matches the given one, and otherwise stays a string.
    Inference uses the silver layer's parsing rules. Spark's ``inferSchema`` would parse timestamps in the session time
    zone and accept ``NaN`` or ``2024-1-5``, so a malformed value would be coerced or lost depending on the other rows.
    """
    allowed_types = allowed_types or {}
    col_names = [name for name in df.columns if allowed_types.get(name) != "string"]
    if not col_names:
        return df
    inferred_types = zip(
        col_names,
        df.agg(*(infer_narrowest_type(column(name)) for name in col_names)).first(),
    )
    types = {
        name: data_type
        for name, data_type in inferred_types
        if allowed_types.get(name, data_type) == data_type
    }
    return _cast_columns(df, types)


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column to its type in ``types``, defaulting to string."""
    cast_exprs = (
        f"CAST({quoted(name)} AS {types.get(name, 'string')}) AS {quoted(name)}"
        for name in df.columns
    )
    return df.selectExpr(*cast_exprs)
