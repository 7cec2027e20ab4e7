"""Exact density-based clustering (DBSCAN) that avoids enumerating point pairs in dense areas.

The plane is divided into square grid cells small enough that all points in a cell are neighbours.
A cell with enough points is dense: its points are all core points of one cluster and are collapsed
into a single node. Only points in sparse cells (``is_loose``), which are few in any one area, are
compared with their neighbours individually.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions.geo import (
    PLANAR_COLUMNS,
    grid_cell,
    explode_grid_offsets,
    planar_distance,
)
from lexmast.functions.numbers import all_finite
from lexmast.kernels.kdtree import Search
from lexmast.operators.components import label_components
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.nearest import find_nearest_sites, nth_neighbour
from lexmast.session import materialize

_SQUARE_KEYS = ["square_x", "square_y"]
_BLOCK_KEYS = ["block_x", "block_y"]
# Cell side as a fraction of the radius. The diagonal is shorter than the radius, and neighbours
# are at most two cells apart.
_SQUARE_SIDE_RATIO = 0.7
_FORWARD_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]


def density_clusters(
    points: DataFrame, key: str, radius: float, min_points: int
) -> DataFrame:
    """Cluster points (x, y) with DBSCAN.

    A point with at least ``min_points`` points within ``radius``, including itself, is "core". Core
    points connected by hops of at most ``radius`` form a cluster, identified by their minimum
    ``key``. Any other point within ``radius`` of a core point is "border" and takes the lowest
    such cluster id. All remaining points are "noise".

    Returns:
        ``key``, ``role`` and ``cluster_id`` for every point with finite coordinates.
    """
    if radius <= 0:
        raise ValueError(f"radius must be positive, not {radius}")
    cell_columns = {
        name: grid_cell(axis, _SQUARE_SIDE_RATIO * radius)
        for name, axis in zip(_SQUARE_KEYS, PLANAR_COLUMNS)
    }
    points = (
        points.where(all_finite(*PLANAR_COLUMNS))
        .select(key, *PLANAR_COLUMNS)
        .withColumns(cell_columns)
    )
    bounds = {
        "west": F.min("x"),
        "east": F.max("x"),
        "south": F.min("y"),
        "north": F.max("y"),
    }
    dense_cells = materialize(
        points.groupBy(_SQUARE_KEYS)
        .agg(
            F.count("*").alias("count"),
            F.min(key).alias("node"),
            F.struct(*(bound.alias(name) for name, bound in bounds.items())).alias(
                "box"
            ),
        )
        .where(F.col("count") >= min_points)
        .drop("count")
    )
    node_lookup = Lookup(dense_cells.drop("box"), stored=True)
    points = node_lookup.join(points, _SQUARE_KEYS, "left").withColumns(
        {"is_loose": F.isnull("node"), "node": F.coalesce("node", key)}
    )

    is_core = F.sum("count").over(Window.partitionBy("a")) >= min_points
    neighbour_counts = materialize(
        _count_sparse_neighbours(points, radius).withColumn("is_core", is_core)
    )
    core_pairs = neighbour_counts.where("is_core")
    non_core_pairs = neighbour_counts.where("not is_core")
    # Every sparse point is its own neighbour, so "a = b" selects one row per point.
    core_nodes = dense_cells.select("node").union(core_pairs.where("a = b").select("a"))
    non_core_nodes = Lookup(non_core_pairs.where("a = b").select("b"), stored=True)
    core_edges = non_core_nodes.join(core_pairs.select("a", "b"), ["b"], "anti")
    clusters = _assign_core_clusters(
        points,
        core_nodes,
        core_edges,
        _find_candidate_square_pairs(dense_cells, radius),
        radius,
    )

    border_nodes = (
        lookup_join(non_core_pairs, clusters.withColumnRenamed("node", "b"), ["b"])
        .groupBy(F.col("a").alias("node"))
        .agg(F.min("cluster_id").alias("cluster_id"), F.lit("border").alias("role"))
    )
    members = border_nodes.unionByName(clusters.withColumn("role", F.lit("core")))
    return lookup_join(points, members, ["node"], "left").select(
        key, F.coalesce("role", F.lit("noise")).alias("role"), "cluster_id"
    )


def _count_sparse_neighbours(points: DataFrame, radius: float) -> DataFrame:
    """Return the ``count`` of neighbours in node ``b`` for each point ``a`` in a sparse cell.

    Each 4x4 block of cells is joined to the sparse points of 64 cells, so every point is compared
    with fewer than ``64 * min_points`` others, regardless of local density.
    """
    sparse_points = points.where("is_loose")
    for block_key, cell_key in zip(_BLOCK_KEYS, _SQUARE_KEYS):
        first_block = F.shiftright(F.col(cell_key) - 2, 2)
        sparse_points = sparse_points.withColumn(
            block_key, F.explode(F.array(first_block, first_block + 1))
        )
    sparse_points = sparse_points.select(
        *_BLOCK_KEYS, F.col("node").alias("a"), F.struct(*PLANAR_COLUMNS).alias("at")
    )
    block_columns = {
        block_key: F.shiftright(cell_key, 2)
        for block_key, cell_key in zip(_BLOCK_KEYS, _SQUARE_KEYS)
    }
    within_radius = planar_distance("x", "y", "at.x", "at.y") <= radius
    pairs = lookup_join(
        points.withColumns(block_columns),
        sparse_points,
        _BLOCK_KEYS,
        condition=within_radius,
    )
    return pairs.groupBy("a", F.col("node").alias("b")).count()


def _find_candidate_square_pairs(dense_cells: DataFrame, radius: float) -> DataFrame:
    """Find pairs of dense cells (a, b) that may be connected.

    ``is_sure`` marks pairs whose bounding boxes alone prove the connection. Every side of a
    bounding box has a point on it, so two cells are connected if their facing sides are within
    ``radius`` along their whole length.
    """
    shifted_keys = {
        name: F.col(name) + F.col(offset)
        for name, offset in zip(_SQUARE_KEYS, ("dx", "dy"))
    }
    pairs = (
        dense_cells.select(
            *_SQUARE_KEYS, F.col("node").alias("a"), F.col("box").alias("one")
        )
        .select("*", explode_grid_offsets(_FORWARD_OFFSETS))
        .withColumns(shifted_keys)
        .join(
            dense_cells.select(
                *_SQUARE_KEYS, F.col("node").alias("b"), F.col("box").alias("two")
            ),
            _SQUARE_KEYS,
        )
    )
    box_a, box_b = F.col("one"), F.col("two")
    sides = [("west", "east"), ("south", "north")]
    gap_x, gap_y = (
        F.greatest(box_a[low] - box_b[high], box_b[low] - box_a[high])
        for low, high in sides
    )
    span_x, span_y = (
        F.greatest(box_a[high] - box_b[low], box_b[high] - box_a[low])
        for low, high in sides
    )
    lower_bound = F.hypot(F.greatest(gap_x, F.lit(0.0)), F.greatest(gap_y, F.lit(0.0)))
    upper_bound = F.least(F.hypot(gap_x, span_y), F.hypot(span_x, gap_y))
    is_confirmed = (upper_bound < 0.999 * radius).alias("is_sure")
    return materialize(
        pairs.where(lower_bound < 1.001 * radius).select("a", "b", is_confirmed)
    )


def _assign_core_clusters(
    points: DataFrame,
    core_nodes: DataFrame,
    core_edges: DataFrame,
    candidate_pairs: DataFrame,
    radius: float,
) -> DataFrame:
    """Assign a ``cluster_id`` to every core ``node``.

    Confirmed edges resolve nearly all connectivity. A nearest-neighbour search between two cells
    runs only for unconfirmed pairs that would merge different components.
    """
    confirmed_edges = core_edges.union(
        candidate_pairs.where("is_sure").select("a", "b")
    )
    components = materialize(
        label_components(core_nodes, "node", confirmed_edges).toDF("node", "part")
    )
    # A cell has at most 24 neighbouring cells, so these joins have no hot keys.
    unresolved_pairs = Lookup(
        candidate_pairs.where("not is_sure")
        .join(components.toDF("a", "part_a"), "a")
        .join(components.toDF("b", "part_b"), "b")
        .where("part_a != part_b")
        .select("a", "b", "part_a", "part_b")
    )
    if not unresolved_pairs.size.rows:
        return components.toDF("node", "cluster_id")
    query_points = unresolved_pairs.join(
        points.select(*PLANAR_COLUMNS, F.col("node").alias("a")), ["a"]
    )
    sites = unresolved_pairs.join(
        points.select(*PLANAR_COLUMNS, F.col("node").alias("b")), ["b"], "semi"
    )
    sites = materialize(sites.withColumn("id", F.lit(0)))
    component_edges = find_nearest_sites(
        query_points, sites, Search(within=radius), by=["b"]
    )
    component_edges = (
        component_edges.where(nth_neighbour().isNotNull())
        .select("part_a", "part_b")
        .toDF("a", "b")
    )
    clusters = label_components(components, "part", component_edges)
    return materialize(clusters.select("node", F.col("component").alias("cluster_id")))
