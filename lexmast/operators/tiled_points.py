"""Points partitioned by tile, for k-means with too many centroids to broadcast.

The points are shuffled once. Each iteration shuffles the centroids to their tiles, where every point
closer to a centroid than to the tile boundary is aggregated locally. Only the few remaining points
are shuffled again, to each tile that may contain their nearest centroid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.kernels.arrays import column, build_site_tree
from lexmast.kernels.kdtree import NO_SITE, KdTree, Search
from lexmast.kernels.tally import NO_CLUSTER
from lexmast.operators.point_cache import PointCache
from lexmast.operators.tiled_search import (
    PARTITION_KEYS,
    SLICE_FIELD,
    TiledSearch,
    TileTasks,
)
from lexmast.operators.tiles import (
    TILE_FIELD,
    Tiling,
    bounded_sample,
    repartition_by_tile,
)
from lexmast.session import materialize

SUM_COLUMNS = ["n_points", "weight", "sse", "n_changed"]

_CENTROID_SAMPLES_PER_TILE = 64


class TiledPoints:
    """Distinct point positions, cached and partitioned by a tiling derived from the seeds."""

    def __init__(self, points: PointCache, seeds: DataFrame, n_seeds: int):
        self.coords, self.by = points.coords, points.by
        weight = F.col(points.weight).cast("double") if points.weight else F.lit(1.0)
        positions = materialize(
            points.rows.withColumns(
                {axis: F.col(axis).cast("double") for axis in self.coords}
            )
            .groupBy(*self.by, *self.coords)
            .agg(F.count("*").alias("n_points"), F.sum(weight).alias("weight"))
            .withColumn("_salt", F.xxhash64(*self.coords))
        )
        search = TiledSearch(positions, self.coords, self.by)
        tiling = Tiling.of(seeds, n_seeds, self.coords, self.by, Search())
        self._tasks = TileTasks(tiling.outline(), search.slices_per_tile(tiling))
        self._count = search.count + n_seeds
        schema = StructType([*positions.drop("_salt").schema, TILE_FIELD, SLICE_FIELD])
        routed_points = positions.mapInArrow(self._tasks.send_points, schema)
        self._points = points.keep(self._housed(routed_points))
        # Populate the cache; until then Spark does not know that it is partitioned by tile.
        self._points.count()

    @contextmanager
    def sums(self, versions: Sequence[DataFrame], n_sites: int) -> Iterator[DataFrame]:
        """Yield the weighted coordinate sums and ``SUM_COLUMNS`` per centroid in ``versions[0]``.

        Args:
            versions: The current centroids, optionally followed by the previous ones to count
                label changes.
            n_sites: Approximate number of centroids.
        """
        position_cols = [*self.by, *self.coords]
        versioned_dfs = (
            df.select(
                F.col("id").cast("long"),
                *position_cols,
                F.lit(version).alias("version"),
            )
            for version, df in enumerate(versions)
        )
        sites = reduce(DataFrame.union, versioned_dfs)
        sample = bounded_sample(
            sites, n_sites, _CENTROID_SAMPLES_PER_TILE * self._tasks.tiling.size
        )
        sample_trees = [
            build_site_tree(
                sample.filter(pc.field("version") == version),
                self.coords,
                self.by,
                Search(),
            )
            for version in range(len(versions))
        ]
        iteration = _TileIteration(self._tasks, sample_trees)

        site_schema = StructType([*sites.schema, TILE_FIELD, SLICE_FIELD])
        routed_sites = sites.mapInArrow(self._tasks.send_sites, site_schema)
        partitioned_sites = self._housed(routed_sites).persist()

        def cogroup_with_sites(df: DataFrame, func, *extra_fields: str) -> DataFrame:
            schema = StructType(
                [*self._points.schema, *StructType.fromDDL(", ".join(extra_fields))]
            )
            grouped_sites = partitioned_sites.toDF(*partitioned_sites.columns).groupBy(
                PARTITION_KEYS
            )
            cogrouped = df.groupBy(PARTITION_KEYS).cogroup(grouped_sites)
            return cogrouped.applyInArrow(
                lambda points, centroids: func(points, centroids), schema
            )

        first_pass_df = cogroup_with_sites(
            self._points, iteration.visit, "id long, sse double, n_changed long"
        ).persist()
        unresolved_df = self._housed(
            first_pass_df.where(F.isnull("id")).select(self._points.columns)
        )
        fields = (
            f"nearest_{version} struct<distance: double, id: long>"
            for version in range(len(versions))
        )
        cross_tile_df = self._best_answers(
            cogroup_with_sites(unresolved_df, iteration.answer, *fields), len(versions)
        )
        try:
            yield (
                cross_tile_df.unionByName(
                    first_pass_df.where(~F.isnull("id")).drop(*PARTITION_KEYS)
                )
                .groupBy(*self.by, "id")
                .agg(
                    *(F.sum(name).alias(name) for name in (*self.coords, *SUM_COLUMNS))
                )
            )
        finally:
            first_pass_df.unpersist()
            partitioned_sites.unpersist()

    def _housed(self, df: DataFrame) -> DataFrame:
        return repartition_by_tile(
            df, self._count, SLICE_FIELD.name
        ).sortWithinPartitions(PARTITION_KEYS)

    def _best_answers(self, candidates: DataFrame, n_versions: int) -> DataFrame:
        """Return each cross-tile position's contribution to the sums of its nearest centroid."""
        nearest_cols = [f"nearest_{version}" for version in range(n_versions)]
        nearest_df = candidates.groupBy(
            *self.by, *self.coords, "n_points", "weight"
        ).agg(*(F.min(name).alias(name) for name in nearest_cols))
        current = F.col(nearest_cols[0])
        previous = F.col(nearest_cols[-1])
        weight = F.col("weight")
        is_matched = current["distance"] < float("inf")
        return nearest_df.where(is_matched | F.lit(not self.by)).select(
            *self.by,
            current["id"].alias("id"),
            *((F.col(axis) * weight).alias(axis) for axis in self.coords),
            "n_points",
            "weight",
            F.when(
                is_matched, weight * current["distance"] * current["distance"]
            ).alias("sse"),
            (F.col("n_points") * (current["id"] != previous["id"]).cast("int")).alias(
                "n_changed"
            ),
        )


@dataclass(frozen=True)
class _TileIteration:
    """Per-tile steps of one iteration. ``guides`` has a k-d tree of sampled centroids per version."""

    tasks: TileTasks
    guides: list[KdTree]

    def visit(self, points: pa.Table, sites: pa.Table) -> pa.Table:
        """Return partial sums for locally resolved positions, and unresolved ones with a null id."""
        matches = self._search(points, sites)
        query_idx, tile_ids = self._questions(
            points, [distances for distances, _ in matches]
        )
        is_resolved = np.ones(points.num_rows, bool)
        is_resolved[query_idx] = False
        queries = points.take(query_idx).drop_columns(PARTITION_KEYS)
        queries = queries.append_column("_salt", pa.array(query_idx))
        tables = [
            self._sum_up(points, matches, is_resolved),
            self.tasks.to_one_slice(queries, tile_ids),
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        return combined.select([*points.column_names, "id", "sse", "n_changed"])

    def answer(self, points: pa.Table, sites: pa.Table) -> pa.Table:
        for version, nearest in enumerate(self._search(points, sites)):
            nearest_struct = pa.StructArray.from_arrays(nearest, ["distance", "id"])
            points = points.append_column(f"nearest_{version}", nearest_struct)
        return points

    def _search(
        self, points: pa.Table, sites: pa.Table
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the distance and id of each point's nearest site, for each centroid version."""
        matches = []
        for version in range(len(self.guides)):
            tree = self.tasks.tree(sites.filter(pc.equal(sites["version"], version)))
            (site_idx,), (distances,) = tree.nearest(*self.tasks.arrays(points))
            ids = np.full(len(site_idx), NO_CLUSTER)
            ids[site_idx != NO_SITE] = tree.ids[site_idx[site_idx != NO_SITE]]
            matches.append((distances, ids))
        return matches

    def _questions(
        self, points: pa.Table, local_distances: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Return (row, tile) pairs for rows needing a cross-tile search, including their own tile."""
        tiling, (coords, keys) = self.tasks.tiling, self.tasks.arrays(points)
        boundary_idx = np.flatnonzero(
            tiling.clearance(coords, keys) <= np.max(local_distances, axis=0)
        )
        coords, keys = coords[:, boundary_idx], keys[boundary_idx]
        # The samples are real centroids, so they bound the search radius even if this tile has none.
        search_radii = [
            np.minimum(distances[boundary_idx], sample_tree.nearest(coords, keys)[1][0])
            for distances, sample_tree in zip(local_distances, self.guides)
        ]
        query_idx, tile_ids = tiling.within(coords, keys, np.max(search_radii, axis=0))
        is_cross_tile = np.bincount(query_idx)[query_idx] > 1
        return boundary_idx[query_idx[is_cross_tile]], tile_ids[is_cross_tile]

    def _sum_up(
        self, points: pa.Table, matches: list, is_resolved: np.ndarray
    ) -> pa.Table:
        by = self.tasks.tiling.by
        axes = self.tasks.tiling.coords
        (distances, ids), (_, previous_ids) = matches[0], matches[-1]
        weight = column(points, "weight")
        is_matched = np.isfinite(distances)
        contributions = {
            **{axis: column(points, axis) * weight for axis in axes},
            **{name: points[name] for name in ("n_points", "weight")},
            "sse": pa.array(weight * distances**2, mask=~is_matched),
            "n_changed": column(points, "n_points", np.int64) * (ids != previous_ids),
        }
        key_cols = {
            "id": ids,
            **{name: points[name] for name in (*by, *PARTITION_KEYS)},
        }
        resolved = pa.table({**key_cols, **contributions}).filter(
            is_resolved & (is_matched | (not by))
        )
        grouped = resolved.group_by(list(key_cols), use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in contributions])
        return sums.rename_columns({f"{name}_sum": name for name in contributions})
