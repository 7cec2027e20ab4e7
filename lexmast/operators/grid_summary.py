"""A fixed-size grid summary of the points, used to evaluate initial centroids cheaply."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.draws import uniform
from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite
from lexmast.kernels.arrays import column, to_matrix

_SAMPLE_SIZE = 2000
_NUM_GRID_LINES = 32


class GridSummary(NamedTuple):
    """Statistics of the non-empty grid cells: means of shape (2, cells), counts and variances."""

    means: np.ndarray
    counts: np.ndarray
    variances: np.ndarray


def build_grid_summary(points: DataFrame, seed: int = 0) -> GridSummary:
    """Aggregate all finite points (x, y) on a grid of at most 129 by 129 cells.

    Grid lines are derived from a sample. They combine quantiles, for resolution in dense regions;
    evenly spaced lines; and increasingly distant outer lines, so that outliers get their own cells.
    """
    points = points.where(all_finite(*PLANAR_COLUMNS))
    sample = (
        points.orderBy(uniform(seed, "grid", *points.columns))
        .limit(_SAMPLE_SIZE)
        .toArrow()
    )
    bucketizer = Bucketizer(
        splitsArray=[
            _compute_grid_lines(values) for values in to_matrix(sample, PLANAR_COLUMNS)
        ],
        inputCols=list(PLANAR_COLUMNS),
        outputCols=["cell_x", "cell_y"],
    )
    cells = (
        bucketizer.transform(
            points.select(*((F.col(axis) + 0.0).alias(axis) for axis in PLANAR_COLUMNS))
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            *(F.avg(axis).alias(axis) for axis in PLANAR_COLUMNS),
            F.count("*").alias("count"),
            (F.var_pop("x") + F.var_pop("y")).alias("variance"),
        )
        .toArrow()
        .sort_by([("cell_x", "ascending"), ("cell_y", "ascending")])
    )
    return GridSummary(
        to_matrix(cells, PLANAR_COLUMNS),
        column(cells, "count"),
        column(cells, "variance"),
    )


def count_distinct_positions(
    points: DataFrame, summary: GridSummary, limit: int
) -> int:
    """Return the number of distinct finite positions, capped at ``limit``."""
    if len(summary.counts) >= limit:
        return limit
    return (
        points.where(all_finite(*PLANAR_COLUMNS))
        .select(*PLANAR_COLUMNS)
        .distinct()
        .limit(limit)
        .count()
    )


def _compute_grid_lines(values: np.ndarray) -> list[float]:
    quantiles = np.quantile(
        values if len(values) else [0.0], np.linspace(0.005, 0.995, _NUM_GRID_LINES)
    )
    low, high = quantiles[0], quantiles[-1]
    tail_offsets = (
        ((high - low) or 1.0)
        / _NUM_GRID_LINES
        * np.exp(np.arange(_NUM_GRID_LINES) ** 1.5 / 5)
    )
    lines = [
        [-np.inf, np.inf],
        quantiles,
        np.linspace(low, high, _NUM_GRID_LINES),
        low - tail_offsets,
        high + tail_offsets,
    ]
    return np.unique(np.concatenate(lines) + 0.0).tolist()
