"""Spatial partitioning into tiles with similar site counts, so dense areas get smaller tiles."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.types import LongType, StructField, StructType

from lexmast.kernels.arrays import (
    ArrowRows,
    column,
    group_keys,
    to_matrix,
    build_site_tree,
)
from lexmast.kernels.kdtree import KdTree, Search
from lexmast.session import rows_per_task

TILE_FIELD = StructField("_tile", LongType())

_SAMPLES_PER_TILE = 256
_MAX_SAMPLES = 1 << 20
_MAX_TILES = 1 << 18
# Boundary overhead dominates smaller tiles, and a larger tile's index exceeds the CPU cache.
_SMALL_TILE, _GOOD_TILE = 4096, 65536


def bounded_sample(df: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample about ``sample_size`` of the ``n_rows`` rows, capped at roughly one million."""
    return df.sample(
        min(1.0, min(sample_size, _MAX_SAMPLES) / max(n_rows, 1)), seed=0
    ).toArrow()


def repartition_by_tile(df: DataFrame, n_rows: int, *slice_cols: str) -> DataFrame:
    """Repartition by tile, with enough partitions to handle ``n_rows`` rows and use every core.

    By default Spark sizes partitions by bytes, which underestimates this CPU-bound workload.
    """
    spark = df.sparkSession
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / rows_per_task(spark)),
    )
    # toDF assigns new attribute ids, so two DataFrames with the same source can be cogrouped.
    return df.toDF(*df.columns).repartition(
        min(n_partitions, _MAX_TILES), TILE_FIELD.name, *slice_cols
    )


def group_by_tile(df: DataFrame, n_rows: int, *slice_cols: str) -> GroupedData:
    """Apply ``repartition_by_tile`` and group by the same keys."""
    return repartition_by_tile(df, n_rows, *slice_cols).groupBy(
        TILE_FIELD.name, *slice_cols
    )


@dataclass(frozen=True)
class Tiling:
    """Spatial partitioner whose tiles are the regions at one depth of a k-d tree of sampled sites.

    As in range partitioning, the sample only affects how work is distributed across tasks.

    Attributes:
        largest_crowd: Estimated maximum number of sites sharing one position, and hence one tile.
    """

    sample: KdTree
    depth: int
    coords: Sequence[str]
    by: Sequence[str]
    largest_crowd: float

    @classmethod
    def of(
        cls,
        sites: DataFrame,
        n_sites: int,
        coords: Sequence[str],
        by: Sequence[str],
        search: Search,
    ) -> Tiling:
        """Build a tiling, targeting several tiles per core and at most ``rows_per_task`` sites each."""
        spark = sites.sparkSession
        n_tiles = max(
            min(n_sites / _SMALL_TILE, 8 * spark.sparkContext.defaultParallelism),
            min(n_sites / _GOOD_TILE, _MAX_SAMPLES / _SAMPLES_PER_TILE),
            min(n_sites / rows_per_task(spark), _MAX_TILES),
            1,
        )
        depth = math.ceil(math.log2(n_tiles))
        sample = bounded_sample(
            sites.select("id", *coords, *by), n_sites, _SAMPLES_PER_TILE << depth
        )
        position_counts = sample.group_by([*by, *coords]).aggregate([([], "count_all")])
        max_duplicates = column(position_counts, "count_all").max(initial=1) - 1
        tree = build_site_tree(sample, coords, by, search)
        max_colocated = max_duplicates * n_sites / max(sample.num_rows, 1)
        return cls(tree, min(depth, tree.depth), coords, by, max_colocated)

    @property
    def size(self) -> int:
        return 1 << self.depth

    def outline(self) -> Tiling:
        """Return a copy without the sampled sites, which is much cheaper to send to each task."""
        return replace(self, sample=self.sample.top(self.depth))

    def clearance(self, points: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the distance from each point to the boundary of its tile."""
        return self.sample.clearance(points, keys, self.depth)

    def within(
        self, points: np.ndarray, keys: np.ndarray, radius
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with every tile that may contain sites of its group within its radius.

        The first pairs match each point with its own tile, in input order.
        """
        return self.sample.regions_within(points, keys, radius, self.depth)

    def holding(self, points: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Return the tile containing each point."""
        return self.sample.node_of(points, keys, self.depth)

    def of_rows(self, rows: ArrowRows) -> np.ndarray:
        """Return the tile containing each row."""
        return self.holding(to_matrix(rows, self.coords), group_keys(rows, self.by))

    def label(self, sites: DataFrame) -> DataFrame:
        """Add a column with each row's tile id."""

        def add_tile(batches):
            for batch in batches:
                yield batch.append_column(
                    TILE_FIELD.name, pa.array(self.of_rows(batch))
                )

        return sites.mapInArrow(add_tile, StructType([*sites.schema, TILE_FIELD]))
