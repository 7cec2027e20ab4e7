"""Voronoi service areas, assuming every location is served by its nearest site."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.kernels.arrays import group_keys, to_matrix
from lexmast.kernels.kdtree import KdTree, Search
from lexmast.kernels.voronoi import VoronoiCells, Rectangle
from lexmast.kernels.worker import warm_up
from lexmast.operators.tiles import TILE_FIELD, Tiling, group_by_tile
from lexmast.operators.towers import (
    as_lon_lat,
    lte_towers,
    filter_towers_on_map,
    towers_to_points,
)
from lexmast.session import materialize

WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)

_INITIAL_NEIGHBOUR_SEARCH = Search(k=8)
_AREA_FIELD = StructField("area", DoubleType())
_VISITS_FIELD = StructField("_visits", ArrayType(LongType()))


def lte_service_areas(towers: DataFrame) -> DataFrame:
    """Return ``n_towers`` and the service area in square degrees for each distinct LTE position."""
    positions = towers_to_points(lte_towers(filter_towers_on_map(towers)))
    sites = positions.groupBy(*PLANAR_COLUMNS).agg(F.count("*").alias("n_towers"))
    return as_lon_lat(voronoi_areas(sites, WORLD_BOUNDS)).withColumnRenamed(
        "area", "area_sq_deg"
    )


def voronoi_areas(sites: DataFrame, bounds: Rectangle) -> DataFrame:
    """Add each site's exact Voronoi cell ``area``. Sites (x, y) must be distinct and in ``bounds``.

    The first pass builds cells within each tile, resolving those that no other tile can affect.
    Each unresolved site is replicated to the tiles that could affect it. The neighbours found there
    are shuffled back to the site's own tile, where its cell is rebuilt.
    """
    sites = materialize(sites)
    n_sites = sites.count()
    tiling = Tiling.of(
        sites.withColumn("id", F.lit(0)),
        n_sites,
        PLANAR_COLUMNS,
        (),
        _INITIAL_NEIGHBOUR_SEARCH,
    )
    tasks = _TileTasks(tiling, bounds)
    first_pass_df = materialize(
        group_by_tile(tiling.label(sites), n_sites).applyInArrow(
            lambda tile_sites: tasks.build_at_home(tile_sites),
            StructType([*sites.schema, TILE_FIELD, _AREA_FIELD, _VISITS_FIELD]),
        )
    )
    is_resolved = F.array_size(_VISITS_FIELD.name) == 0

    source_tile = F.col(TILE_FIELD.name).alias("_home")
    target_tile = F.explode(_VISITS_FIELD.name).alias(TILE_FIELD.name)
    neighbours_df = (
        group_by_tile(
            first_pass_df.select(*PLANAR_COLUMNS, source_tile, target_tile), n_sites
        )
        .cogroup(
            group_by_tile(
                first_pass_df.select(*PLANAR_COLUMNS, TILE_FIELD.name), n_sites
            )
        )
        .applyInArrow(
            lambda query_sites, tile_sites: tasks.find_neighbours(
                query_sites, tile_sites
            ),
            f"{TILE_FIELD.name} long, x double, y double",
        )
    )
    rebuilt_df = (
        group_by_tile(
            first_pass_df.where(~is_resolved).select(*sites.columns, TILE_FIELD.name),
            n_sites,
        )
        .cogroup(group_by_tile(neighbours_df, n_sites))
        .applyInArrow(
            lambda unresolved, neighbours: tasks.build_again(unresolved, neighbours),
            StructType([*sites.schema, _AREA_FIELD]),
        )
    )
    return first_pass_df.where(is_resolved).select(rebuilt_df.columns).union(rebuilt_df)


@dataclass(frozen=True)
class _TileTasks:
    """Per-tile Voronoi steps that run on executors."""

    tiling: Tiling
    rectangle: Rectangle

    def build_at_home(self, tile_sites: pa.Table) -> pa.Table:
        """Add each site's tile-local area and, if it is unresolved, the tiles to search."""
        tree = _build_kd_tree(tile_sites)
        cells = self._cells(tile_sites, tree)
        unresolved_idx = np.flatnonzero(np.bincount(self._tiles_in_reach(cells)[0]) > 1)
        # Boundary cells extend to the bounding box, so clip them against the sampled sites.
        clipped_cells = self._cells(tile_sites.take(unresolved_idx), tree).cut_by(
            self.tiling.sample
        )
        cell_idx, tile_ids = self._tiles_in_reach(clipped_cells)
        offsets = np.searchsorted(
            unresolved_idx[cell_idx], np.arange(tile_sites.num_rows + 1)
        ).astype(np.int32)
        tile_sites = tile_sites.append_column(_AREA_FIELD.name, pa.array(cells.areas()))
        return tile_sites.append_column(
            _VISITS_FIELD.name, pa.ListArray.from_arrays(offsets, tile_ids)
        )

    def find_neighbours(self, query_sites: pa.Table, tile_sites: pa.Table) -> pa.Table:
        """Return this tile's Voronoi neighbours of each query site, keyed by its source tile."""
        cells = self._cells(query_sites, _build_kd_tree(tile_sites))
        cells = cells.corners_where(~np.isnan(cells.across[0]))
        neighbours = pa.table(
            [query_sites["_home"].take(cells.owner), *cells.across],
            [TILE_FIELD.name, *PLANAR_COLUMNS],
        )
        return neighbours.group_by(
            neighbours.column_names, use_threads=False
        ).aggregate([])

    def build_again(self, unresolved: pa.Table, neighbours: pa.Table) -> pa.Table:
        """Recompute each unresolved site's area using its neighbours from all tiles."""
        areas = self._cells(unresolved, _build_kd_tree(neighbours)).areas()
        return unresolved.drop_columns(TILE_FIELD.name).append_column(
            _AREA_FIELD.name, pa.array(areas)
        )

    def _cells(self, sites: pa.Table, tree: KdTree) -> VoronoiCells:
        warm_up()
        return VoronoiCells.whole(
            to_matrix(sites, PLANAR_COLUMNS), self.rectangle
        ).cut_by(tree)

    def _tiles_in_reach(self, cells: VoronoiCells) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (site, tile) pairs for tiles that could clip a cell, including its own."""
        centres, radii = cells.circles()
        vertex_idx, tile_ids = self.tiling.within(
            centres, np.zeros(len(radii), np.int8), radii
        )
        n_tiles = self.tiling.size
        return np.divmod(
            np.unique(cells.owner[vertex_idx] * n_tiles + tile_ids), n_tiles
        )


def _build_kd_tree(sites: pa.Table) -> KdTree:
    return KdTree(
        np.arange(sites.num_rows),
        to_matrix(sites, PLANAR_COLUMNS),
        group_keys(sites, ()),
        _INITIAL_NEIGHBOUR_SEARCH,
    )
