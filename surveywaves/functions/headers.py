"""Parse a header into its question code and question text.

The `tuple` style looks like `('P1_b ', 'Genero')`; every other style looks like `1.b_genero`.
If a header does not match its style, the whole header is used as both the code and the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TUPLE_STYLE = "tuple"

# Matches ('CODE', 'TEXT'). Both capture groups exclude leading and trailing Unicode whitespace.
_TUPLE_HEADER_PATTERN = (
    r"(?sU)\A\('\s*+((?:[^']*[^'\s])?)\s*+',\s*+'\s*+((?:.*\S)?)\s*+'\)\z"
)


def header_fits(header: Column, style: Column) -> Column:
    return F.when(style == TUPLE_STYLE, header.rlike(_TUPLE_HEADER_PATTERN)).otherwise(
        header.contains("_")
    )


def header_code(header: Column, style: Column) -> Column:
    before_underscore = F.substring_index(header, "_", 1)
    return F.when(
        style == TUPLE_STYLE, F.regexp_replace(header, _TUPLE_HEADER_PATTERN, "$1")
    ).otherwise(before_underscore)


def header_text(header: Column, style: Column) -> Column:
    after_underscore = F.substr(header, F.instr(header, "_") + 1)
    return F.when(
        style == TUPLE_STYLE, F.regexp_replace(header, _TUPLE_HEADER_PATTERN, "$2")
    ).otherwise(after_underscore)


def parent_code(code: Column) -> Column:
    """Return the code of an option's parent question: `2.b` for `2.b.1`, null for `id`."""
    return F.when(code.rlike("[._]"), F.regexp_extract(code, r"(?s)\A(.*)[._]", 1))


def bronze_column_name(column_index: Column) -> Column:
    """Return the positional Bronze column name: `c0`, `c1` and so on."""
    return F.concat(F.lit("c"), column_index.cast("string"))
