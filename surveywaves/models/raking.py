"""Weight responses to known population shares by iterative proportional fitting."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveywaves.functions.columns import column, typed_literal, label_to_index
from surveywaves.names import RESPONSE_ID, WAVE
from surveywaves.operators.counts import answered, counts
from surveywaves.operators.survey import Survey
from surveywaves.session import collect_bounded, materialize

TOLERANCE = 1e-9
MAX_ITERATIONS = 100
MAX_CELLS = 2_000_000


def _fit_raking_factors(
    cells: np.ndarray, cell_counts: np.ndarray, shares: Sequence[np.ndarray]
) -> list[list[float]]:
    """Fit one raking factor per question and label for a wave. Each row of `cells` holds a label index per question."""
    weighted_counts = cell_counts.astype(float)

    def compute_marginal(question: int) -> np.ndarray:
        return np.bincount(cells[:, question], weighted_counts, len(shares[question]))

    masked_shares = [
        share * (compute_marginal(question) > 0)
        for question, share in enumerate(shares)
    ]
    targets = [cell_counts.sum() * share / share.sum() for share in masked_shares]
    factors = [np.ones(len(share)) for share in shares]
    for _ in range(MAX_ITERATIONS):
        for question, target in enumerate(targets):
            adjustment = np.divide(
                target,
                compute_marginal(question),
                out=np.ones(len(target)),
                where=target > 0,
            )
            factors[question] *= adjustment
            weighted_counts *= adjustment[cells[:, question]]
        if all(
            np.allclose(compute_marginal(i), target, rtol=TOLERANCE, atol=0)
            for i, target in enumerate(targets)
        ):
            break
    return [factor.tolist() for factor in factors]


def rake(
    survey: Survey, targets: Mapping[str, Mapping[str, float]], keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each current response a `weight` so that every wave matches `targets` (question -> label -> share).

    Weights average 1 in each wave and are null for responses with an answer not in `targets`; the questions in
    `keep` are passed through. The fit needs only the count of each combination of target labels, so the size
    of the collected table is bounded by `targets` rather than by the number of responses.
    """
    questions = sorted(targets)
    label_cols = [f"_label_{i}" for i in range(len(questions))]
    labels = [
        label_to_index(survey.answer(question), list(targets[question]))
        for question in questions
    ]
    passthrough = [survey.answer(question).alias(question) for question in keep]
    responses = materialize(
        survey.current_values(
            *[label.alias(name) for label, name in zip(labels, label_cols)],
            *passthrough,
        )
    )

    cells_by_wave: dict[str, list] = {}
    cell_counts = counts(answered(responses, WAVE, *label_cols), [WAVE, *label_cols])
    for wave, *cell in sorted(
        collect_bounded(cell_counts, MAX_CELLS, "combinations of weighting labels")
    ):
        cells_by_wave.setdefault(wave, []).append(cell)
    shares = [np.array(list(targets[question].values())) for question in questions]
    tables = {wave: np.array(rows) for wave, rows in cells_by_wave.items()}
    factors = {
        wave: _fit_raking_factors(table[:, :-1], table[:, -1], shares)
        for wave, table in tables.items()
    }

    wave_factors = F.try_element_at(
        typed_literal(factors, "map<string,array<array<double>>>"), F.col(WAVE)
    )
    weight = math.prod(
        (F.get(wave_factors[i], name) for i, name in enumerate(label_cols)),
        start=F.lit(1.0),
    )
    return responses.select(
        RESPONSE_ID, WAVE, *map(column, keep), weight.alias("weight")
    )
