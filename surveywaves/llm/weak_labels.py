"""Estimate the accuracy of heuristic labelling functions from their agreement alone, and combine their votes.

See Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM Algorithm" (1979).
Votes are arrays with one row per text and one column per labelling function.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1

# Prior pseudocounts for each labelling function, so a tiny or junk-free corpus still gives a sensible model.
_RIGHT_ON_GOOD, _WRONG_ON_GOOD = 19.9, 0.1
_RIGHT_ON_JUNK, _WRONG_ON_JUNK = 1.0, 2.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LabelModel(NamedTuple):
    """The prior probability of a good text, and each labelling function's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def chance_of_good(self, votes: np.ndarray) -> np.ndarray:
        good_vote_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_vote_weights = np.log((1 - self.accuracy_on_good) / self.accuracy_on_junk)
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_vote_weights
            + (votes == JUNK) @ junk_vote_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_steps: int = 200, tolerance: float = 1e-6
) -> LabelModel:
    """Run expectation-maximisation over distinct rows of votes, weighted by the number of texts in `counts`."""
    voted_good = votes == GOOD
    voted_junk = votes == JUNK
    voted = votes != ABSTAIN
    posteriors = 1.0 - voted_junk.any(axis=1)
    for _ in range(max_steps):
        good_counts = counts * posteriors
        junk_counts = counts * (1 - posteriors)
        model = LabelModel(
            (good_counts.sum() + 1) / (counts.sum() + 2),
            (good_counts @ voted_good + _RIGHT_ON_GOOD)
            / (good_counts @ voted + _RIGHT_ON_GOOD + _WRONG_ON_GOOD),
            (junk_counts @ voted_junk + _RIGHT_ON_JUNK)
            / (junk_counts @ voted + _RIGHT_ON_JUNK + _WRONG_ON_JUNK),
        )
        previous_posteriors = posteriors
        posteriors = model.chance_of_good(votes)
        if np.abs(posteriors - previous_posteriors).max(initial=0) < tolerance:
            break
    return model
