"""Strict parsing and type inference for timestamps and numbers in the source export.

Spark's built-in casts are too lenient: they accept ``2024-1-5``, ``NaN`` and ``12d``, and whether they raise
depends on the session config. Here a value must match the pattern for its type, or it is parsed as null.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIMESTAMP_TYPE = "timestamp_ntz"

# Accepted formats for each type. Leading and trailing spaces are allowed.
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = r"\A *+\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)? *+\z"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    TIMESTAMP_TYPE: _TIMESTAMP_PATTERN,
}

# One bit flag per type, so a bitwise OR records which types occur in a column.
_INT = 1
_BIGINT = 2
_DOUBLE = 4
_TIMESTAMP = 8
_TEXT = 16


def parse_as(value: Column, data_type: str) -> Column:
    """Parse ``value`` as string, int, bigint, double or timestamp_ntz, returning null for invalid values."""
    text = value.cast("string")
    if data_type == "string":
        return text
    return F.when(text.rlike(_PATTERNS_BY_TYPE[data_type]), text.try_cast(data_type))


def parse_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Apply :func:`parse_as` to the columns in ``types``, skipping any that are missing or already of that type."""
    cols_to_parse = [
        name for name, dtype in df.dtypes if types.get(name, dtype) != dtype
    ]
    return (
        df.withColumns(
            {name: parse_as(F.col(name), types[name]) for name in cols_to_parse}
        )
        if cols_to_parse
        else df
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only spaces; null if the input is null."""
    return F.trim(text) == ""


def is_unparseable(text: Column, data_type: str) -> Column:
    """Return whether the text is a non-null, non-blank value that :func:`parse_as` cannot parse."""
    return text.isNotNull() & ~is_blank(text) & parse_as(text, data_type).isNull()


def infer_narrowest_type(text: Column) -> Column:
    """Aggregate to the first of int, bigint, double, timestamp_ntz and string that fits every non-null value."""
    integer_flag = (
        F.when(text.try_cast("int").isNotNull(), _INT)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT)
        .otherwise(_DOUBLE)
    )
    # Regex matching dominates the cost, so cheap checks run first to skip patterns that cannot match.
    type_mask = F.bit_or(
        F.when(text.isNull(), None)
        .when(
            (F.instr(text, "-") > 1) & parse_as(text, TIMESTAMP_TYPE).isNotNull(),
            _TIMESTAMP,
        )
        .when(~text.contains(".") & text.rlike(_INTEGER_PATTERN), integer_flag)
        .when(text.rlike(_NUMBER_PATTERN), _DOUBLE)
        .otherwise(_TEXT)
    )
    return (
        F.when(type_mask < _BIGINT, "int")
        .when(type_mask < _DOUBLE, "bigint")
        .when(type_mask < _TIMESTAMP, "double")
        .when(type_mask == _TIMESTAMP, TIMESTAMP_TYPE)
        .otherwise("string")
    )
