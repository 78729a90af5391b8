"""Evaluate licence expressions such as `(MIT OR GPL-2.0 WITH Classpath-exception-2.0) AND Apache-2.0`."""

from __future__ import annotations

import re
from typing import NamedTuple

UNKNOWN = "unknown"

# Restriction score for each license family, from 0 (unrestricted reuse) to 1 (no rights granted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "cc0": 0.0,
    "unlicense": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    UNKNOWN: 0.9,
    "proprietary": 1.0,
}
# A WITH exception grants additional rights, so the license's score is multiplied by this factor.
WITH_EXCEPTION_FACTOR = 0.75

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class LicenseTerms(NamedTuple):
    """The license families and restriction score of an identifier or expression."""

    labels: frozenset[str]
    restriction: float


def lookup_license_terms(identifier: str) -> LicenseTerms:
    """Look up the terms of a lowercase identifier such as `gpl-3.0-or-later` by its longest matching family prefix."""
    families = [
        label
        for label in RESTRICTION_SCORES
        if re.match(f"{label}(?![a-z])|{label}v[0-9]", identifier)
    ]
    label = max(families, key=len, default=UNKNOWN)
    return LicenseTerms(frozenset([label]), RESTRICTION_SCORES[label])


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert tokens to postfix with the shunting-yard algorithm. Raise ValueError for a malformed expression."""
    output, operators, expects_operand = [], [], True
    for token in ["(", *tokens, ")"]:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"unexpected {token!r}")
        expects_operand = token == "(" or token in _PRECEDENCE
        if token == "(":
            operators.append(token)
        elif token == ")" or token in _PRECEDENCE:
            while (
                operators
                and operators[-1] != "("
                and _PRECEDENCE[operators[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operators.pop())
            if not operators:
                raise ValueError("a bracket closes that was never opened")
            if token == ")":
                operators.pop()
            else:
                operators.append(token)
        else:
            output.append(token)
    if operators:
        raise ValueError("a bracket stays open")
    return output


def evaluate(expression: str) -> LicenseTerms:
    """Evaluate a license expression, treating a malformed one as an unknown license.

    OR takes the lower restriction score and AND the higher. WITH has the highest precedence.
    """
    try:
        tokens = _to_postfix(re.findall(r"[()]|[^\s()]+", expression.lower()))
    except ValueError:
        return lookup_license_terms(UNKNOWN)
    stack: list[LicenseTerms] = []
    for token in tokens:
        if token not in _PRECEDENCE:
            stack.append(lookup_license_terms(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(
                LicenseTerms(left.labels, left.restriction * WITH_EXCEPTION_FACTOR)
            )
        else:
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack.pop()
