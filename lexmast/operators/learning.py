"""K-means with automatic initialization, and approximate k-means from given seeds.

The centroid search and its many restarts run on a fixed-size grid summary. Only the best
candidates are refined on the full dataset. Results are deterministic for the same points and
``seed``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.kernels.arrays import to_matrix
from lexmast.kernels.center_search import CenterSearch
from lexmast.operators.grid_summary import (
    GridSummary,
    count_distinct_positions,
    build_grid_summary,
)
from lexmast.operators.kmeans import (
    DEFAULT_ITERATIONS,
    LloydRunner,
    KMeansModel,
    require_positive,
)
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.point_cache import PointCache
from lexmast.operators.summary_search import search_centroids
from lexmast.session import create_small_df

# The grid summary has too few cells to resolve more clusters than this.
MAX_LEARNED_K = 1000

_NUM_SWAPS = 8
_MIN_GAIN = 1e-3
_SCORED_FITS_SCHEMA = (
    "k int, cluster_no int, x double, y double, n_points long, sse double, "
    "score double, chosen boolean"
)


def approx_kmeans(
    points: DataFrame, seeds: DataFrame, iterations: int, seed: int = 0
) -> DataFrame:
    """Approximate the given number of k-means iterations in five passes over the points.

    The first iteration and the last two are exact. The rest run on a summary of the points
    around each centroid, regardless of the number of points or seeds.

    Returns:
        The centroids, with the exact ``n_points`` and ``sse`` of the points nearest to each.
    """
    require_positive(iterations=iterations)
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        initial_model = runner.start(
            search_centroids(cache.rows, seeds, iterations, seed)
        )
        [model] = runner.advance([initial_model], 3)
    return runner.labelling(model).where(F.col("n_points") > 0).drop("weight")


def learn_centroids(
    points: DataFrame,
    k: int,
    iterations: int = DEFAULT_ITERATIONS,
    seed: int = 0,
    rival_seeds: DataFrame | None = None,
) -> DataFrame:
    """Fit at most ``k`` centroids (id, x, y) using automatic initialization.

    If ``rival_seeds`` is given, a baseline model is fitted from them in the same passes and used
    if its SSE is lower, so the result is never worse than that baseline.
    """
    _validate_k(k)
    summary = build_grid_summary(points, seed)
    if not len(summary.counts):
        return create_small_df(points.sparkSession, [], "id int, x double, y double")
    search = CenterSearch(summary.means, summary.counts, seed)
    candidate = search.improve(
        search.grow(search.mean(), range(1, k + 1)), 3 * _NUM_SWAPS
    )
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        baselines = [] if rival_seeds is None else [runner.start(rival_seeds)]
        models = runner.advance(
            [_model_from_centers(candidate.centers), *baselines], iterations + 1
        )
    return runner.frame(min(models, key=lambda model: model.sse).previous).select(
        "id", *PLANAR_COLUMNS
    )


def choose_cluster_count(points: DataFrame, max_k: int, seed: int = 0) -> DataFrame:
    """Fit and score every k from 2 to ``max_k`` that is below the number of distinct positions.

    Returns:
        One row per ``k`` and ``cluster_no``, with its centre, ``n_points`` and ``sse``; the model's
        Calinski-Harabasz ``score``; and a ``chosen`` flag marking the highest-scoring model.
    """
    _validate_k(max_k)
    summary = build_grid_summary(points, seed)
    max_k = count_distinct_positions(points, summary, max_k + 1) - 1
    if max_k < 2:
        return create_small_df(points.sparkSession, [], _SCORED_FITS_SCHEMA)
    with PointCache(points) as cache:
        baseline, *models = fit_every_k(LloydRunner(cache), summary, max_k, seed)

    n, rows = summary.counts.sum(), []
    scores = {
        k: (baseline.sse / model.sse - 1) * (n - k) / (k - 1)
        for k, model in enumerate(models, 2)
    }
    best_k = max(scores, key=scores.get)
    for k, model in enumerate(models, 2):
        centers = model.previous.select(["id", *PLANAR_COLUMNS]).to_pydict().values()
        metrics = model.centroids.select(["n_points", "sse"]).to_pydict().values()
        rows += [
            (k, *cluster, scores[k], k == best_k) for cluster in zip(*centers, *metrics)
        ]
    return create_small_df(points.sparkSession, rows, _SCORED_FITS_SCHEMA)


def fit_every_k(
    runner: LloydRunner, summary: GridSummary, max_k: int, seed: int
) -> list[KMeansModel]:
    """Fit a nearly converged model for each k from 1 to ``max_k``.

    ``max_k`` must be below the number of distinct positions. Each model's centres are its
    ``previous`` centroids, numbered from 1. No cluster is empty, and SSE strictly decreases with k.
    """
    search = CenterSearch(summary.means, summary.counts, seed)
    candidates = [search.mean()]
    for k in range(2, max_k + 1):
        candidates.append(
            search.improve(search.grow(candidates[-1], range(1, k + 1)), _NUM_SWAPS)
        )
    models = _refine_models(
        runner, [_model_from_centers(candidate.centers) for candidate in candidates]
    )
    for k in range(2, max_k + 1):
        model = models[k - 1]
        smaller_model = models[k - 2]
        # The summary can be too coarse to place the additional centre.
        if model.n_clusters < k or model.sse >= smaller_model.sse:
            model = smaller_model
            while model.n_clusters < k:
                [model] = _refine_models(
                    runner, [_add_farthest_centroid(runner, model)]
                )
            models[k - 1] = model
    return models


def _refine_models(
    runner: LloydRunner, initial_models: Sequence[KMeansModel]
) -> list[KMeansModel]:
    """Iterate each model while the next step's relative SSE reduction exceeds ``_MIN_GAIN``."""
    models = runner.step(initial_models)
    active_indices = list(range(len(models)))
    while active_indices:
        updated = dict(
            zip(active_indices, runner.step([models[i] for i in active_indices]))
        )
        active_indices = [
            i
            for i in active_indices
            if updated[i].sse < (1 - _MIN_GAIN) * models[i].sse
        ]
        for i in active_indices:
            models[i] = updated[i]
    return models


def _add_farthest_centroid(runner: LloydRunner, model: KMeansModel) -> KMeansModel:
    labelled = assign_nearest(runner.points.rows, runner.frame(model.centroids))
    _, *farthest = labelled.agg(F.max(F.struct("distance", *PLANAR_COLUMNS))).collect()[
        0
    ][0]
    return _model_from_centers(
        np.column_stack([to_matrix(model.centroids, PLANAR_COLUMNS), farthest])
    )


def _model_from_centers(centers: np.ndarray) -> KMeansModel:
    ids = np.arange(1, centers.shape[1] + 1, dtype=np.int32)
    return KMeansModel(
        pa.table([ids, *np.ascontiguousarray(centers)], ["id", *PLANAR_COLUMNS])
    )


def _validate_k(k: int) -> None:
    if not 1 <= k <= MAX_LEARNED_K:
        raise ValueError(
            f"k must be from 1 to {MAX_LEARNED_K}; run kmeans from seeds for more"
        )
