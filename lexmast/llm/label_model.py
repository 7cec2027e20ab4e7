"""Weak supervision: estimate the accuracy of labelling rules from their agreement, without labels.

Each row has a latent class, good or bad. Each rule abstains or votes, and a vote is correct with a
probability that depends only on the rule and on the row's class. Expectation-maximisation estimates
those accuracies (Dawid and Skene, 1979). Abstentions are assumed to be independent of the class.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
# With three outcomes per rule, this bounds the distinct vote patterns at about half a million.
MAX_RULES = 12

# Priors for class balance and rule accuracy, and their strength as a pseudo-count of rows.
_PRIOR_GOOD = 0.7
_PRIOR_ACCURACY = 0.8
_PRIOR_ROWS = 10.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good rows and each rule's per-class accuracy."""

    share_good: float
    accuracy_on_good: dict[str, float]
    accuracy_on_bad: dict[str, float]

    def probability_good(self, votes: Mapping[str, Column]) -> Column:
        """Return the posterior probability that a row is good, given the rules' votes."""
        log_odds = F.lit(math.log(self.share_good / (1 - self.share_good)))
        for name, vote in votes.items():
            acc_good = self.accuracy_on_good[name]
            acc_bad = self.accuracy_on_bad[name]
            log_odds += (
                F.when(vote == GOOD, math.log(acc_good / (1 - acc_bad)))
                .when(vote == BAD, math.log((1 - acc_good) / acc_bad))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def vote(is_good: Column, is_bad: Column) -> Column:
    """Return a rule's vote: BAD if ``is_bad``, else GOOD if ``is_good``, else ABSTAIN."""
    return F.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def fit_label_model(df: DataFrame, votes: Mapping[str, Column]) -> LabelModel:
    """Fit the label model on all rows, collecting only the row count per vote pattern."""
    if not 0 < len(votes) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    counts = df.groupBy(F.array(*votes.values()).alias("votes")).count().toArrow()
    patterns = (
        counts["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(votes))
    )
    order = np.lexsort(patterns.T)
    p_good, acc_good, acc_bad = _maximise(
        patterns[order], counts["count"].to_numpy()[order]
    )
    return LabelModel(
        p_good, dict(zip(votes, acc_good.tolist())), dict(zip(votes, acc_bad.tolist()))
    )


def _maximise(
    patterns: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    voted_good = (patterns == GOOD).astype(float)
    voted_bad = (patterns == BAD).astype(float)
    voted = voted_good + voted_bad
    p_good = _PRIOR_GOOD
    posterior = np.zeros(len(counts))
    acc_good = acc_bad = np.full(patterns.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        log_odds = voted_good @ np.log(acc_good / (1 - acc_bad))
        log_odds += voted_bad @ np.log((1 - acc_good) / acc_bad) + math.log(
            p_good / (1 - p_good)
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
        n_good = counts * posterior
        n_bad = counts * (1 - posterior)
        p_good = float(_smoothed(n_good.sum(), counts.sum(), _PRIOR_GOOD))
        acc_good = _smoothed(n_good @ voted_good, n_good @ voted, _PRIOR_ACCURACY)
        # Clamp so that a rule can be uninformative but never counts towards the opposite class.
        acc_bad = np.maximum(
            _smoothed(n_bad @ voted_bad, n_bad @ voted, _PRIOR_ACCURACY), 1 - acc_good
        )
    return p_good, acc_good, acc_bad


def _smoothed(successes, trials, prior: float):
    return (successes + _PRIOR_ROWS * prior) / (trials + _PRIOR_ROWS)
