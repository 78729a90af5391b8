"""Parse CSV file contents stored in a string column.

Spark's CSV reader needs files on disk and a fixed number of columns, whereas uploads are rows of a
table and each has its own header. Fields are comma-delimited, records end with LF or CRLF, and quoted
fields may contain commas, line breaks and doubled quotes. A byte-order mark and empty lines are ignored.
The regexes use possessive quantifiers, so they run in linear time and constant stack space on any input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_PATTERN = r'(?!\A\x{FEFF})(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_FIELD_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'


def is_cut_off(text: Column) -> Column:
    """Check whether the CSV text is truncated inside a quoted field."""
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    return quote_count % 2 == 1


def split_csv_records(text: Column) -> Column:
    """Split CSV text into an array of records, including the header."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def extract_header_record(text: Column) -> Column:
    """Return the header record without parsing the rest, or null if the file has no records."""
    return F.regexp_substr(text, F.lit(_RECORD_PATTERN))


def _unquote(field: Column) -> Column:
    inner_text = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields. Values are not trimmed or cast."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )
