"""Seed selection by farthest-first traversal, covering the full extent of the data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite
from lexmast.kernels.arrays import column, to_matrix
from lexmast.operators.ordered import top_n_per_group
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import create_small_df

MAX_SEEDS = 1000

_CANDIDATES_PER_PREFIX = 8
_GRID_CELLS = 200


def farthest_first(candidates: DataFrame, key_col: str, k: int) -> DataFrame:
    """Select up to ``k`` rows (x, y), each as far as possible from those already selected.

    The first seed has the lowest ``key_col``, a unique integer column that also breaks ties.
    Selection stops early once every candidate coincides with a seed.

    To avoid one pass per seed, the whole sequence is computed from a small candidate pool. A single
    pass then finds the true farthest candidates at each step and adds them to the pool. This repeats
    until a pass finds no better candidate for any step, at which point the result is exact.

    Returns:
        The selected rows, with a 1-based ``seed_no`` and the distance (``gap``) to the nearest
        earlier seed.
    """
    if not 1 <= k <= MAX_SEEDS:
        raise ValueError(f"k must be from 1 to {MAX_SEEDS}, not {k}")
    candidates = candidates.where(all_finite(*PLANAR_COLUMNS))
    points = repartition_if_small(
        candidates.select(F.col(key_col).cast("long").alias("key"), *PLANAR_COLUMNS)
    ).persist()
    try:
        pool = {row.key: (row.x, row.y) for row in _build_initial_pool(points)}
        selected = _traverse_farthest_first(pool, k)
        while pool:
            farthest_rows = _find_farthest_candidates(
                points, [pool[seed_key] for seed_key, _ in selected[: k - 1]]
            )
            if all(row.key in pool for row in farthest_rows if row.place == 1):
                break
            pool.update({row.key: (row.x, row.y) for row in farthest_rows})
            selected = _traverse_farthest_first(pool, k)
    finally:
        points.unpersist()
    seed_rows = [
        (seed_no, seed_key, gap) for seed_no, (seed_key, gap) in enumerate(selected, 1)
    ]
    seeds = create_small_df(
        points.sparkSession, seed_rows, f"seed_no int, {key_col} long, gap double"
    )
    return candidates.join(F.broadcast(seeds), key_col)


def _build_initial_pool(points: DataFrame) -> list[Row]:
    """Collect the point with the lowest key, plus one arbitrary point per bounding-box grid cell."""
    bounds = points.agg(
        *(agg_fn(axis) for axis in PLANAR_COLUMNS for agg_fn in (F.min, F.max))
    ).collect()[0]
    if bounds[0] is None:
        return []
    min_x, max_x, min_y, max_y = map(F.lit, bounds)
    cell_cols = {
        "cell_x": F.width_bucket("x", min_x, max_x, _GRID_CELLS),
        "cell_y": F.width_bucket("y", min_y, max_y, _GRID_CELLS),
    }
    grid_sample = points.withColumns(cell_cols).dropDuplicates(list(cell_cols))
    return points.orderBy("key").take(1) + grid_sample.collect()


def _traverse_farthest_first(
    pool: dict[int, tuple[float, float]], k: int
) -> list[tuple[int, float | None]]:
    """Run farthest-first traversal on the pool and return (key, gap) pairs in selection order."""
    keys = sorted(pool)
    positions = np.array([pool[key] for key in keys]).T
    min_distances = np.full(len(keys), np.inf)
    selected = []
    while len(selected) < k and min_distances.any():
        farthest_idx = min_distances.argmax()
        selected.append(
            (
                keys[farthest_idx],
                float(min_distances[farthest_idx]) if selected else None,
            )
        )
        min_distances = np.minimum(
            min_distances, _distances(positions, positions[:, farthest_idx])
        )
    return selected


def _find_farthest_candidates(
    points: DataFrame, seeds: list[tuple[float, float]]
) -> list[Row]:
    """Collect the top few farthest candidates for each prefix of ``seeds``, ranked by ``place``."""

    def find_farthest_per_step(batches):
        for batch in batches:
            batch = batch.sort_by("key")
            positions = to_matrix(batch, PLANAR_COLUMNS)
            min_distances = np.full(batch.num_rows, np.inf)
            indices = []
            max_gaps = []
            for seed in seeds:
                np.minimum(
                    min_distances, _distances(positions, seed), out=min_distances
                )
                indices.append(min_distances.argmax())
                max_gaps.append(min_distances[indices[-1]])
            keys, (x, y) = column(batch, "key", np.int64)[indices], positions.take(
                indices, axis=1
            )
            yield pa.record_batch(
                {
                    "step": np.arange(len(indices)),
                    "gap": np.array(max_gaps),
                    "key": keys,
                    "x": x,
                    "y": y,
                }
            )

    candidates = points.mapInArrow(
        find_farthest_per_step, "step long, gap double, key long, x double, y double"
    )
    return top_n_per_group(
        candidates, ["step"], [F.desc("gap"), "key"], _CANDIDATES_PER_PREFIX, "place"
    ).collect()


def _distances(positions: np.ndarray, target) -> np.ndarray:
    return np.sqrt(
        np.square(positions[0] - target[0]) + np.square(positions[1] - target[1])
    )
