"""Nearest-neighbour join for a sites table that is too large to broadcast.

Points and sites are partitioned by tile, and each tile is searched independently. Beforehand, the
few points near a tile boundary query the neighbouring tiles, and their nearest sites there are
replicated to the points' own tile. Each point thus gets one exact result, from a single partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from lexmast.kernels.arrays import (
    ArrowRows,
    column,
    group_keys,
    to_matrix,
    nearest_lists,
    build_site_tree,
)
from lexmast.kernels.kdtree import NO_SITE, KdTree, Search
from lexmast.kernels.worker import warm_up
from lexmast.operators.joins import salt_column
from lexmast.operators.ordered import top_n_per_group
from lexmast.operators.tiles import TILE_FIELD, Tiling, bounded_sample, group_by_tile
from lexmast.session import rows_per_task

NEAREST_FIELD = StructField(
    "nearest",
    ArrayType(
        StructType().add("rank", "double").add("id", "long").add("distance", "double")
    ),
)

SLICE_FIELD = StructField("_slice", LongType())
_HOME_FIELD = StructField("_home", LongType())
# Identifies a site replicated from another tile, to distinguish duplicate replicas from separate
# sites with identical values.
_COPY_FIELD = StructField("_copy", LongType())
PARTITION_KEYS = [TILE_FIELD.name, SLICE_FIELD.name]
_SAMPLES_PER_SLICE = 32


class TiledSearch:
    """Tiled nearest-neighbour search that samples the points once for reuse across joins."""

    def __init__(self, points: DataFrame, coords: Sequence[str], by: Sequence[str]):
        self.coords, self.by = coords, by
        self.count = points.count()
        self.tasks = self.count / rows_per_task(points.sparkSession)
        sample_size = int(_SAMPLES_PER_SLICE * (self.tasks + 1))
        self.sample = bounded_sample(
            points.select(*coords, *by), self.count, sample_size
        )

    def join(
        self, points: DataFrame, sites: DataFrame, n_sites: int, search: Search
    ) -> DataFrame:
        """Add a ``nearest`` column listing each point's nearest sites."""
        position_cols = [*self.by, *self.coords]
        sites = sites.select("id", *position_cols)
        tiling = Tiling.of(sites, n_sites, self.coords, self.by, search)
        if tiling.largest_crowd > rows_per_task(sites.sparkSession) / 10:
            # Among co-located sites, only the k lowest ids can appear in a result.
            sites = top_n_per_group(
                sites, position_cols, ["id"], search.k, "_place"
            ).drop("_place")
        tasks = TileTasks(tiling, self.slices_per_tile(tiling))

        site_schema = StructType([*sites.schema, _COPY_FIELD, TILE_FIELD, SLICE_FIELD])
        sites = sites.withColumn(_COPY_FIELD.name, F.lit(None).cast("long"))

        def salt_and_route(
            df: DataFrame, func: Callable, *extra_fields: StructField
        ) -> DataFrame:
            schema = StructType([*df.schema, *extra_fields, TILE_FIELD, SLICE_FIELD])
            return df.withColumn("_salt", salt_column(df)).mapInArrow(func, schema)

        def apply_cogrouped(
            dfs: list[DataFrame], func: Callable, schema: StructType
        ) -> DataFrame:
            left, right = (
                group_by_tile(df, self.count + n_sites, SLICE_FIELD.name) for df in dfs
            )
            # Wrap in a lambda: Spark inspects the function's arity and would count ``self``.
            return left.cogroup(right).applyInArrow(
                lambda lhs, rhs: func(lhs, rhs), schema
            )

        local_sites = sites.mapInArrow(tasks.send_sites, site_schema)
        queries = salt_and_route(
            points.select(position_cols), tasks.send_questions, _HOME_FIELD
        )
        replicas = apply_cogrouped(
            [queries, local_sites], tasks.lend_sites, site_schema
        )
        inputs = [
            salt_and_route(points, tasks.send_points),
            local_sites.union(replicas),
        ]
        return apply_cogrouped(
            inputs, tasks.answer, StructType([*points.schema, NEAREST_FIELD])
        )

    def slices_per_tile(self, tiling: Tiling) -> np.ndarray:
        """Estimate the slices (salt buckets) per tile needed to split skewed tiles across tasks."""
        _, _, target_tiles = _questions(tiling, self.sample)
        tiles = np.concatenate([tiling.of_rows(self.sample), target_tiles])
        fractions = np.bincount(tiles, minlength=tiling.size) / max(
            self.sample.num_rows, 1
        )
        return np.maximum(np.ceil(fractions * self.tasks), 1).astype(np.int64)


@dataclass(frozen=True)
class TileTasks:
    """Executor-side steps of the join.

    Each point is routed to one slice (salt bucket) of a tile; sites are replicated to every slice.
    """

    tiling: Tiling
    slices: np.ndarray

    def send_points(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield self.to_one_slice(batch, self.tiling.of_rows(batch))

    def send_sites(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from self._to_all_slices(batch, self.tiling.of_rows(batch))

    def send_questions(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        warm_up()
        for batch in batches:
            row_idx, home_tiles, target_tiles = _questions(self.tiling, batch)
            queries = batch.take(row_idx).append_column(
                _HOME_FIELD.name, pa.array(home_tiles)
            )
            yield self.to_one_slice(queries, target_tiles)

    def lend_sites(self, queries: pa.Table, sites: pa.Table) -> pa.Table:
        """Replicate each query point's nearest sites to that point's home tile."""
        if not queries.num_rows or not sites.num_rows:
            return sites.slice(0, 0)
        tree = self.tree(sites)
        nearest, _ = tree.nearest(*self.arrays(queries))
        packed = (column(queries, _HOME_FIELD.name, np.int64) << 32 | nearest)[
            nearest != NO_SITE
        ]
        home_tiles, site_idx = np.divmod(np.unique(packed), 1 << 32)
        copy_ids = pa.array(sites[TILE_FIELD.name][0].as_py() << 32 | site_idx)
        replicas = sites.take(tree.rows[site_idx]).drop_columns(
            [_COPY_FIELD.name, *PARTITION_KEYS]
        )
        routed = self._to_all_slices(
            replicas.append_column(_COPY_FIELD.name, copy_ids), home_tiles
        )
        return pa.concat_tables(routed)

    def answer(self, points: pa.Table, sites: pa.Table) -> pa.Table:
        """Find each point's nearest sites among the local sites and deduplicated replicas."""
        copy_ids = sites[_COPY_FIELD.name].fill_null(-1).to_numpy()
        keep_mask = copy_ids < 0
        keep_mask[np.unique(copy_ids, return_index=True)[1]] = True
        nearest = nearest_lists(
            self.tree(sites.filter(keep_mask)), *self.arrays(points)
        )
        return points.drop_columns(PARTITION_KEYS).append_column(
            NEAREST_FIELD.name, nearest
        )

    def tree(self, sites: pa.Table) -> KdTree:
        warm_up()
        return build_site_tree(
            sites, self.tiling.coords, self.tiling.by, self.tiling.sample.search
        )

    def arrays(self, rows: ArrowRows) -> tuple[np.ndarray, np.ndarray]:
        return to_matrix(rows, self.tiling.coords), group_keys(rows, self.tiling.by)

    def to_one_slice(self, rows: ArrowRows, tiles: np.ndarray) -> ArrowRows:
        slices = column(rows, "_salt", np.int64) % self.slices[tiles]
        return _add_partition_keys(rows.drop_columns("_salt"), tiles, slices)

    def _to_all_slices(self, rows: ArrowRows, tiles: np.ndarray) -> Iterator[ArrowRows]:
        for slice_id in range(self.slices[tiles].max(initial=1)):
            idx = np.flatnonzero(self.slices[tiles] > slice_id)
            yield _add_partition_keys(
                rows.take(idx), tiles[idx], np.full(len(idx), slice_id)
            )


def _add_partition_keys(
    rows: ArrowRows, tiles: np.ndarray, slices: np.ndarray
) -> ArrowRows:
    rows = rows.append_column(TILE_FIELD.name, pa.array(tiles))
    return rows.append_column(SLICE_FIELD.name, pa.array(slices))


def _questions(
    tiling: Tiling, rows: ArrowRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return cross-tile queries as parallel arrays of row index, home tile and target tile.

    A target is another tile that may contain one of the row's nearest sites. The sample is a subset
    of the sites, so the distance to the k-th nearest sampled site bounds the search radius.
    """
    points = to_matrix(rows, tiling.coords)
    keys = group_keys(rows, tiling.by)
    search = tiling.sample.search
    nearest, distances = tiling.sample.nearest(points, keys)
    radius = np.where(np.isfinite(points).all(axis=0), search.widen(distances[-1]), -1)
    row_idx, tiles = tiling.within(points, keys, radius / (1 + search.tolerance))
    home_tiles = tiles[: len(keys)]
    if search.tolerance:
        # The reduced radius may contain no sites; the sampled site is then within tolerance.
        matched = np.flatnonzero(nearest[0] != NO_SITE)
        fallback = tiling.holding(
            tiling.sample.coords[:, nearest[0, matched]], keys[matched]
        )
        row_idx = np.concatenate([row_idx, matched])
        tiles = np.concatenate([tiles, fallback])
    is_remote = tiles != home_tiles[row_idx]
    row_idx, tiles = np.divmod(
        np.unique(row_idx[is_remote] * tiling.size + tiles[is_remote]), tiling.size
    )
    return row_idx, home_tiles[row_idx], tiles
