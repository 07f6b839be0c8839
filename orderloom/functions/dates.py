"""Calendar arithmetic on dates and wall-clock timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date_col: str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``, aliased to ``year_month``."""
    return F.substring(F.col(date_col).cast("date").cast("string"), 1, 7).alias(
        "year_month"
    )


def month_number(date_col: str) -> Column:
    """Return the date's month as a sequential index that continues across years."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def day_number(date_col: str) -> Column:
    """Convert a date or timestamp to days since 1970-01-01. Use ``date_from_unix_date`` to convert back."""
    return F.unix_date(F.col(date_col).cast("date"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return fractional wall-clock seconds from ``start_col`` to ``end_col``, treating every day as 24 hours."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18, 6)")
