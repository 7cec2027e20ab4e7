"""Local search for k-means centres on a small weighted summary of the points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

_CANDIDATES = 6


class CandidateSolution(NamedTuple):
    """Centres of shape (axes, k), their ids, and their weighted squared error on the summary."""

    ids: np.ndarray
    centers: np.ndarray
    cost: float = np.inf


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances, with shape (centres, points)."""
    return sum(
        np.square(point_axis - center_axis[:, None])
        for point_axis, center_axis in zip(points, centers)
    )


class CenterSearch:
    """Lloyd's algorithm, k-means++ and swap-based search on weighted points of shape (axes, n)."""

    def __init__(self, points: np.ndarray, weights: np.ndarray, seed: int):
        self.points = points
        self.weights = weights
        self.random = np.random.default_rng(seed)

    def mean(self) -> CandidateSolution:
        """Return the optimal single centre (the weighted mean), with id 1."""
        return self.settle(CandidateSolution(np.array([1]), self.points[:, :1]), 2)

    def settle(
        self, solution: CandidateSolution, max_iterations: int, min_gain: float = 1e-4
    ) -> CandidateSolution:
        """Run Lloyd's algorithm, merging centres that share an id and dropping empty clusters."""
        ids, centers, cost = solution.ids, solution.centers, np.inf
        for _ in range(max_iterations):
            distances = squared_distances(self.points, centers)
            previous_cost = cost
            cost = np.sum(self.weights * distances.min(axis=0))
            ids, cluster_idx = np.unique(ids, return_inverse=True)
            labels = cluster_idx[distances.argmin(axis=0)]
            weight_sums, *coord_sums = (
                np.bincount(labels, self.weights * v, len(ids))
                for v in (1, *self.points)
            )
            ids, centers = (
                ids[weight_sums > 0],
                np.array(coord_sums)[:, weight_sums > 0] / weight_sums[weight_sums > 0],
            )
            if cost >= previous_cost * (1 - min_gain):
                break
        return CandidateSolution(ids, centers, cost)

    def grow(self, solution: CandidateSolution, ids: ArrayLike) -> CandidateSolution:
        """Add a centre for each missing id and refit. Centres left without points are dropped."""
        for new_id in np.setdiff1d(ids, solution.ids):
            solution = self._with_center(solution, new_id)
        return self.settle(solution, 30)

    def improve(self, solution: CandidateSolution, n_trials: int) -> CandidateSolution:
        """Escape local optima by relocating low-value centres when that reduces the cost."""
        for _ in range(n_trials if len(solution.ids) > 1 else 0):
            distances = squared_distances(self.points, solution.centers)
            nearest, second_nearest = np.partition(distances, 1, axis=0)[:2]
            removal_costs = np.bincount(
                distances.argmin(axis=0),
                self.weights * (second_nearest - nearest),
                len(solution.ids),
            )
            swap_idx = np.argmin(
                removal_costs * self.random.exponential(size=len(removal_costs))
            )
            remaining = CandidateSolution(
                np.delete(solution.ids, swap_idx),
                np.delete(solution.centers, swap_idx, axis=1),
            )
            trial = self.settle(
                self._with_center(remaining, solution.ids[swap_idx]), 15
            )
            if trial.cost < solution.cost * (1 - 1e-6) and len(trial.ids) == len(
                solution.ids
            ):
                solution = trial
        return solution

    def _with_center(
        self, solution: CandidateSolution, new_id: int
    ) -> CandidateSolution:
        """Sample candidates in proportion to weighted error and add the best (greedy k-means++)."""
        errors = squared_distances(self.points, solution.centers).min(axis=0)
        cumulative_errors = np.cumsum(self.weights * errors)
        candidates = self.points[
            :,
            np.searchsorted(
                cumulative_errors,
                self.random.random(_CANDIDATES) * cumulative_errors[-1],
            ),
        ]
        costs = np.sum(
            np.minimum(errors, squared_distances(self.points, candidates))
            * self.weights,
            1,
        )
        return CandidateSolution(
            np.append(solution.ids, new_id),
            np.column_stack([solution.centers, candidates[:, costs.argmin()]]),
        )
