"""Normalise text into keys so that spelling variants match."""

from __future__ import annotations

import re
import unicodedata
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, with_column_evaluated_once

# No character beyond the first two Unicode planes decomposes into ASCII.
_FOLDABLE_CODE_POINTS = range(0x20000)


class _AsciiFoldingTable(NamedTuple):
    """One-to-one character mappings, plus multi-character expansions encoded as `;<source><target>` entries."""

    sources: str
    targets: str
    expansions: str


@cache
def _build_folding_table(spared: str) -> _AsciiFoldingTable:
    replacements = {}
    for character in map(chr, _FOLDABLE_CODE_POINTS):
        ascii_chars = "".join(
            filter(str.isascii, unicodedata.normalize("NFKD", character.lower()))
        )
        if ascii_chars and character not in spared:
            replacements[character] = re.sub("[^a-z0-9]+", " ", ascii_chars)
    one_to_one = {
        source: target
        for source, target in replacements.items()
        if len(target) == 1 and source != target
    }
    expansions = "".join(
        f";{source}{target}"
        for source, target in replacements.items()
        if len(target) > 1
    )
    return _AsciiFoldingTable(
        "".join(one_to_one), "".join(one_to_one.values()), expansions
    )


def with_text_key(
    df: DataFrame, input_col: str, output_col: str, spared: str = ""
) -> DataFrame:
    """Add a normalised key: lowercase, decompose (NFKD), drop non-ASCII and keep single-spaced alphanumeric words.

    Spark has no Unicode normalisation, but each step works per character, so a translation table
    derived from the Unicode database applies them all inside the JVM. Only values that still contain
    a non-ASCII character, such as a ligature or a dash, fall back to a slower per-character lookup.
    ASCII punctuation listed in `spared` is preserved.
    """
    folding_table = _build_folding_table(spared)
    folded = column(output_col)

    def expand_non_ascii(segment: Column) -> Column:
        expansion_suffix = F.call_function(
            "substring_index", F.lit(folding_table.expansions), segment, F.lit(-1)
        )
        return F.when(F.ascii(segment) < 128, segment).otherwise(
            F.substring_index(expansion_suffix, ";", 1)
        )

    segments = F.regexp_extract_all(folded, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    is_ascii = F.octet_length(folded) == F.length(folded)
    ascii_text = F.when(is_ascii, folded).otherwise(
        F.array_join(F.transform(segments, expand_non_ascii), "")
    )
    translated_df = df.withColumn(
        output_col,
        F.translate(column(input_col), folding_table.sources, folding_table.targets),
    )
    return with_column_evaluated_once(
        translated_df, output_col, F.trim(F.regexp_replace(ascii_text, "  +", " "))
    )


def distinct_words(key: Column) -> Column:
    """Return the distinct words in a key."""
    return F.array_remove(F.array_distinct(F.split(key, " ")), "")


def character_ngrams(key: Column, size: int) -> Column:
    """Return the distinct character n-grams of length `size`, after padding the key with a space at each end."""
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))"), 1)
    )


def jaccard(intersection_size: Column, left_size: Column, right_size: Column) -> Column:
    """Compute Jaccard similarity from the set and intersection sizes. Return null if both sets are empty."""
    return F.try_divide(intersection_size, left_size + right_size - intersection_size)


def listed(values: Column) -> Column:
    """Sort an array in ascending order and format it as a comma-separated string."""
    return F.array_join(F.sort_array(values).cast("array<string>"), ",")
