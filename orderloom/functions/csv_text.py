"""A strict CSV parser for file contents stored in a string column.

Commas separate fields and LF or CRLF ends a record. A double-quoted field may contain commas, line breaks and
doubled quotes; a backslash is not an escape character. A byte-order mark and empty lines are ignored.

Spark's CSV reader silently repairs stray quotes and does not report per-record field counts, so it hides the
errors this module needs to detect. Every repetition in the patterns is possessive, which avoids backtracking
and stack overflows regardless of file or field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_FILE_PATTERN = rf"\A{_FIELD_PATTERN}(?:[,\n]{_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'


def normalize_csv_text(content: Column) -> Column:
    """Strip the byte-order mark and convert CRLF to LF. The other functions in this module expect normalized text."""
    body = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    return F.replace(body, F.lit("\r\n"), F.lit("\n"))


def is_well_formed(text: Column) -> Column:
    """Return whether the file is free of stray and unclosed quotes."""
    return text.rlike(_FILE_PATTERN)


def extract_header(text: Column) -> Column:
    """Return the header record of a well-formed file, or null if the file has no records."""
    return F.nullif(F.regexp_extract(text, _RECORD_PATTERN, 0), F.lit(""))


def records(text: Column) -> Column:
    """Split a well-formed file into records, including the header."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def field_count(record: Column) -> Column:
    """Return the number of fields in a record."""
    return F.size(_split_raw_fields(record))


def fields(record: Column) -> Column:
    """Split a record into unquoted values. Empty fields become null, whether quoted or not."""
    return F.transform(_split_raw_fields(record), _unquote_field)


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
