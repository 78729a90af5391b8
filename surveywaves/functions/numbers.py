"""Parse numbers, flags and bands from text answers, and convert counts to percentages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveywaves.functions.columns import typed_literal
from surveywaves.spec import Band

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def as_number(answer: Column) -> Column:
    """Parse a numeric string such as ` 1`, `0.0` or `4e1` as a double. `True`, `1,0` and `NaN` return null.

    Most values are common 0/1 flags or text that sorts after the digits, so both cases skip the regex.
    """
    return (
        F.when(answer.isin("0", "0.0"), 0.0)
        .when(answer.isin("1", "1.0"), 1.0)
        .when((answer < ":") & answer.rlike(_NUMBER_PATTERN), answer.try_cast("double"))
    )


def as_flag(answer: Column) -> Column:
    """Parse an answer as a boolean: true for numeric 1, false for numeric 0 and null otherwise."""
    return F.try_element_at(F.expr("map(0D, false, 1D, true)"), as_number(answer))


def band_value(answer: Column, bands: Sequence[Band]) -> Column:
    """Return the estimated value of the band whose label exactly matches the answer, or null if none does."""
    return F.try_element_at(
        typed_literal({band.label: band.value for band in bands}, "map<string,int>"),
        answer,
    )


def exact_percent(part: Column, whole: Column) -> Column:
    """Return a percentage rounded half up to one decimal place, using exact integer arithmetic: 23 of 80 is 28.8."""
    return (
        F.call_function("div", 2000 * part + whole, 2 * F.nullif(whole, F.lit(0)))
        / 10.0
    )


def rate_percent(total: Column, answers: Column) -> Column:
    """Return a mean as a percentage rounded to one decimal place, using floating-point division: 23 of 80 is 28.7."""
    return F.round(F.try_divide(total, answers) * 100, 1)
