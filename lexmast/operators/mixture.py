"""Gaussian mixture fitting for overlapping clusters, where k-means overestimates the separation."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.kernels.arrays import to_matrix
from lexmast.kernels.center_search import CenterSearch, squared_distances
from lexmast.kernels.kdtree import chunks
from lexmast.operators.grid_summary import (
    GridSummary,
    count_distinct_positions,
    build_grid_summary,
)
from lexmast.operators.kmeans import LloydRunner, require_positive
from lexmast.operators.learning import fit_every_k
from lexmast.operators.point_cache import PointCache
from lexmast.session import create_small_df

_NUM_STARTS = 5
_SUMMARY_STEPS = 150
_NUM_STATISTICS = 5
_MIXTURE_SCHEMA = (
    "component int, weight double, mean_x double, mean_y double, "
    "deviation double, log_likelihood double"
)


class GaussianMixture(NamedTuple):
    """A mixture of isotropic Gaussians with a shared variance; ``means`` has shape (2, k)."""

    weights: np.ndarray
    means: np.ndarray
    variance: float

    def expect(
        self, points: np.ndarray, counts: ArrayLike = 1.0, scatter: ArrayLike = 0.0
    ) -> np.ndarray:
        """E-step: compute the sufficient statistics for each component.

        These are the responsibility-weighted sums of count, x and y offset, squared distance and
        log density. An input point may summarize ``counts`` points with variance ``scatter``.
        """
        dx, dy = points[:, None] - self.means[:, :, None]
        sq_distances = dx * dx + dy * dy + scatter
        with np.errstate(divide="ignore"):
            log_scales = np.log(self.weights / (2 * math.pi * self.variance))
        log_probs = log_scales[:, None] - sq_distances / (2 * self.variance)
        log_max = log_probs.max(axis=0)
        resp = np.exp(log_probs - log_max)
        density = resp.sum(axis=0)
        resp *= counts / density
        return np.array(
            [
                (resp * value).sum(axis=1)
                for value in (1, dx, dy, sq_distances, log_max + np.log(density))
            ]
        )

    def maximise(self, stats: np.ndarray) -> GaussianMixture:
        """M-step: return the maximum-likelihood mixture for the statistics from ``expect``."""
        mass = stats[0]
        offsets = stats[1:3]
        sq_distances = stats[3]
        shifts = offsets / np.where(mass > 0, mass, 1)
        variance = (sq_distances.sum() - (shifts * offsets).sum()) / (2 * mass.sum())
        return GaussianMixture(
            mass / mass.sum(), self.means + shifts, max(variance, 1e-12 * self.variance)
        )


def fit_blob_mixture(
    points: DataFrame, k: int, max_steps: int = 50, seed: int = 0
) -> DataFrame:
    """Fit ``k`` Gaussians with a shared standard deviation by expectation-maximisation (EM).

    Runs EM from several initializations on a grid summary, then refines the highest-likelihood
    result on all points, with one pass per iteration. The result is empty unless there are more
    than ``k`` distinct positions.

    Returns:
        One row per ``component`` with its ``weight`` and mean, the shared ``deviation``, and the
        mean ``log_likelihood`` of the points under the returned mixture.
    """
    require_positive(k=k, max_steps=max_steps)
    summary = build_grid_summary(points, seed)
    if count_distinct_positions(points, summary, k + 1) <= k:
        return create_small_df(points.sparkSession, [], _MIXTURE_SCHEMA)

    with PointCache(points) as cache:

        def run_full_e_step(mixture: GaussianMixture) -> np.ndarray:
            def accumulate(block, stats):
                for chunk in chunks(len(block.keys)):
                    stats += mixture.expect(block.coords[:, chunk])

            return cache.total(accumulate, (_NUM_STATISTICS, k))

        trials = [
            _run_em(
                initial, lambda mixture: mixture.expect(*summary), _SUMMARY_STEPS, 1e-6
            )
            for initial in _initialize_mixtures(cache, summary, k, seed)
        ]
        best, _ = max(trials, key=lambda trial: trial[1])
        mixture, log_likelihood = _run_em(best, run_full_e_step, max_steps, 1e-5)
    rows = [
        (component_id, *component, math.sqrt(mixture.variance), log_likelihood)
        for component_id, component in enumerate(
            zip(mixture.weights, *mixture.means), 1
        )
    ]
    return create_small_df(points.sparkSession, rows, _MIXTURE_SCHEMA)


def _initialize_mixtures(
    cache: PointCache, summary: GridSummary, k: int, seed: int
) -> list[GaussianMixture]:
    """Initialize from k-means centres, and from random cells to reach optima k-means misses."""
    search = CenterSearch(summary.means, summary.counts, seed)
    candidates = (
        search.grow(search.mean(), range(1, k + 1)) for _ in range(_NUM_STARTS)
    )
    solutions = [
        search.improve(candidate, swaps) for swaps, candidate in enumerate(candidates)
    ]
    centers = [solution.centers for solution in solutions if len(solution.ids) == k]
    if centers:
        probs = summary.counts / summary.counts.sum()
        samples = (
            search.random.choice(len(probs), k, False, probs)
            for _ in range(_NUM_STARTS)
        )
        centers += [summary.means[:, cells] for cells in samples]
    else:
        centers = [
            to_matrix(
                fit_every_k(LloydRunner(cache), summary, k, seed)[-1].previous,
                PLANAR_COLUMNS,
            )
        ]
    errors = (
        squared_distances(summary.means, means).min(axis=0) + summary.variances
        for means in centers
    )
    variances = (np.average(error, weights=summary.counts) / 2 for error in errors)
    return [
        GaussianMixture(np.full(k, 1 / k), means, variance)
        for means, variance in zip(centers, variances)
    ]


def _run_em(
    mixture: GaussianMixture,
    e_step: Callable[[GaussianMixture], np.ndarray],
    max_steps: int,
    tolerance: float,
) -> tuple[GaussianMixture, float]:
    """Run EM until convergence or ``max_steps``; return the mixture and its mean log-likelihood."""
    stats = e_step(mixture)
    log_likelihood = stats[4].sum() / stats[0].sum()
    for _ in range(max_steps):
        mixture = mixture.maximise(stats)
        stats = e_step(mixture)
        previous = log_likelihood
        log_likelihood = stats[4].sum() / stats[0].sum()
        if log_likelihood - previous < tolerance:
            break
    return mixture, float(log_likelihood)
