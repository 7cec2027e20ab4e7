"""Approximate many k-means iterations on a summary that scales with k, not the number of points.

Centroids are partitioned into neighbourhoods of bounded size, and the points in each are aggregated
into a bounded number of weighted grid cells. One task per neighbourhood then iterates on the cells.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import floor_div
from lexmast.kernels.arrays import column, to_matrix
from lexmast.kernels.center_search import CenterSearch, CandidateSolution
from lexmast.kernels.worker import warm_up
from lexmast.operators.joins import Lookup
from lexmast.operators.kmeans import update_centroids
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.ordered import add_running_totals
from lexmast.operators.sizes import materialize_with_size
from lexmast.operators.tiles import TILE_FIELD, group_by_tile
from lexmast.session import materialize

_CENTROIDS_PER_TASK = 128
_CELLS_PER_TASK = 8192
_NUM_SWAPS = 8


def search_centroids(
    points: DataFrame, seeds: DataFrame, iterations: int, random_seed: int
) -> DataFrame:
    """Fit centroids (id, x, y) with one exact iteration, then iterations and swaps on the summary.

    The first iteration is exact because it determines which seeds are retained. The swaps relocate
    the least useful centroids, in case the summary led to a worse local optimum than the full data.
    """
    radius = F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("radius")
    initial_centroids, size = materialize_with_size(
        update_centroids(assign_nearest(points, seeds), radius)
    )
    k = max(size.rows, 1)
    centroid_lookup = Lookup(_assign_neighbourhoods(initial_centroids, k))

    assigned_points = assign_nearest(points, initial_centroids).select(
        F.col("centroid").alias("id"),
        *(F.col(axis).alias(f"at_{axis}") for axis in PLANAR_COLUMNS),
    )
    cells_per_axis = math.sqrt(_CELLS_PER_TASK / min(k, _CENTROIDS_PER_TASK))
    cells = (
        centroid_lookup.join(assigned_points, ["id"])
        .groupBy(
            TILE_FIELD.name,
            "id",
            *(
                _cell_index(axis, cells_per_axis).alias(f"cell_{axis}")
                for axis in PLANAR_COLUMNS
            ),
        )
        .agg(
            *(F.avg(f"at_{axis}").alias(axis) for axis in PLANAR_COLUMNS),
            F.count("*").alias("count"),
        )
    )

    def refine_centroids(summary: pa.Table, centroids: pa.Table) -> pa.Table:
        warm_up()
        centroids = centroids.select(["id", *PLANAR_COLUMNS]).sort_by("id")
        if not summary.num_rows:
            return centroids.slice(0, 0)
        summary = summary.sort_by(
            [(name, "ascending") for name in ("id", "cell_x", "cell_y")]
        )
        ids = column(centroids, "id", np.int64)
        optimizer = CenterSearch(
            to_matrix(summary, PLANAR_COLUMNS), column(summary, "count"), random_seed
        )
        solution = optimizer.settle(
            CandidateSolution(ids, to_matrix(centroids, PLANAR_COLUMNS)),
            iterations,
            min_gain=0,
        )
        solution = optimizer.improve(optimizer.grow(solution, ids), _NUM_SWAPS)
        return pa.table([solution.ids, *solution.centers], schema=centroids.schema)

    n_cells = k * _CELLS_PER_TASK // _CENTROIDS_PER_TASK
    grouped_cells, grouped_centroids = (
        group_by_tile(df, n_cells) for df in (cells, centroid_lookup.table)
    )
    return materialize(
        grouped_cells.cogroup(grouped_centroids).applyInArrow(
            refine_centroids, initial_centroids.drop("radius").schema
        )
    )


def _assign_neighbourhoods(centroids: DataFrame, k: int) -> DataFrame:
    """Assign centroids to compact tiles of similar size: strips along x, each split along y."""
    target_tiles = math.ceil(k / _CENTROIDS_PER_TASK)
    n_strips = math.ceil(math.sqrt(target_tiles))
    tiles_per_strip = math.ceil(target_tiles / n_strips)
    ranked_df = add_running_totals(centroids, ["x", "id"], rank=F.lit(1))
    strip = floor_div((F.col("rank") - 1) * n_strips, k)
    tile_in_strip = F.ntile(tiles_per_strip).over(
        Window.partitionBy(strip).orderBy("y", "id")
    )
    return ranked_df.withColumn(
        TILE_FIELD.name, strip * tiles_per_strip + tile_in_strip
    ).drop("rank")


def _cell_index(axis: str, cells_per_axis: float) -> Column:
    """Bin a cluster's core into about ``cells_per_axis`` cells, with a few widening tail cells."""
    scaled_offset = (F.col(f"at_{axis}") - F.col(axis)) / F.greatest(
        "radius", F.lit(1e-300)
    )
    compressed_offset = F.least(
        F.greatest(F.asinh(F.asinh(scaled_offset)), F.lit(-3.0)), F.lit(3.0)
    )
    return F.rint(compressed_offset * cells_per_axis / 2)
