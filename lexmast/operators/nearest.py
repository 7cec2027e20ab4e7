"""Exact nearest-neighbour join that scales to any number of sites.

If the site index fits within the broadcast limit, it is sent to every task and the points are
never shuffled. Otherwise, both sides are partitioned into spatial tiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite
from lexmast.kernels.arrays import group_keys, to_matrix, nearest_lists, build_site_tree
from lexmast.kernels.kdtree import TREE_EXPANSION, Search
from lexmast.kernels.tally import NO_CLUSTER
from lexmast.kernels.worker import warm_up
from lexmast.operators.sizes import measure
from lexmast.operators.tiled_search import NEAREST_FIELD, TiledSearch


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    search: Search = Search(),
    *,
    coords: Sequence[str] = PLANAR_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``nearest``: each point's nearest sites as an array of (id, distance), nearest first.

    The array is shorter than ``search.k`` where there are too few sites at a finite distance. Both
    inputs may be read more than once, so materialize any that is expensive to compute.

    Args:
        sites: Rows with an integer ``id``, which need not be unique. Rows without finite
            coordinates are ignored.
        coords: The coordinate columns of both sides.
        by: Integer grouping columns of both sides; a point matches only sites in the same group.
    """
    sites = sites.select("id", *coords, *by).where(all_finite(*coords))
    size = measure(sites, TREE_EXPANSION)
    if not size.fits_broadcast:
        # Split the tolerance evenly across tile selection, site replication and the final search.
        search = replace(search, tolerance=(1 + search.tolerance) ** (1 / 3) - 1)
        return TiledSearch(points, coords, by).join(points, sites, size.rows, search)

    tree = build_site_tree(sites.toArrow(), coords, by, search)

    def add_nearest(batches):
        warm_up()
        for batch in batches:
            neighbours = nearest_lists(
                tree, to_matrix(batch, coords), group_keys(batch, by)
            )
            yield batch.append_column(NEAREST_FIELD.name, neighbours)

    return points.mapInArrow(add_nearest, StructType([*points.schema, NEAREST_FIELD]))


def nth_neighbour(index: int = 0) -> Column:
    """Return the entry of ``nearest`` at the zero-based ``index``, or null if there is none."""
    return F.get(NEAREST_FIELD.name, index)


def nearest_label(centroids: DataFrame) -> Column:
    """Return the nearest site's id, cast to the centroid id type, or -1 if there is none."""
    return F.coalesce(nth_neighbour()["id"], F.lit(NO_CLUSTER)).cast(
        centroids.schema["id"].dataType
    )


def assign_nearest(
    points: DataFrame,
    centroids: DataFrame,
    *,
    coords: Sequence[str] = PLANAR_COLUMNS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``centroid``, the id of the nearest centroid, and ``distance`` to every point.

    Ties go to the lowest id. A point without any finite distance gets -1 and a null distance.
    """
    return (
        find_nearest_sites(points, centroids, coords=coords, by=by)
        .withColumns(
            {
                "centroid": nearest_label(centroids),
                "distance": nth_neighbour()["distance"],
            }
        )
        .drop(NEAREST_FIELD.name)
    )
