"""Partial aggregation and centroid updates for one k-means iteration."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lexmast.kernels.anchors import ANCHOR_SEARCH
from lexmast.kernels.arrays import column, to_matrix, build_site_tree
from lexmast.kernels.blocks import Block
from lexmast.kernels.kdtree import NO_SITE, KdTree

NO_CLUSTER = -1

_STAT_COLUMNS = ["n_points", "weight", "sse", "n_changed"]


class ClusterAggregator:
    """Aggregates points by nearest centroid. Partial sums from any blocks can be added together.

    Args:
        previous_centroids: Centroids of the previous iteration. Pass these to count label changes.
    """

    def __init__(
        self,
        centroids: pa.Table,
        coords: Sequence[str],
        by: Sequence[str],
        previous_centroids: pa.Table | None = None,
    ):
        self.coords = list(coords)
        self.tree = build_site_tree(centroids, coords, by, ANCHOR_SEARCH)
        self.earlier = (
            None
            if previous_centroids is None
            else build_site_tree(previous_centroids, coords, by, ANCHOR_SEARCH)
        )
        # One slot per site, plus a final slot for unmatched points, reported only when ungrouped.
        self.shape = (len(_STAT_COLUMNS) + len(coords), len(self.tree.ids) + 1)
        self.labels = centroids.select([*by, "id"]).take(self.tree.rows)
        if not by:
            unmatched = pa.table([[NO_CLUSTER]], schema=self.labels.schema)
            self.labels = pa.concat_tables([self.labels, unmatched])

    def add(self, block: Block, sums: np.ndarray) -> None:
        """Accumulate a block's points in place into ``sums``, an array of shape ``self.shape``."""
        sites, distances = block.nearest(self.tree)
        n_points, weight, sse, n_changed, *coord_sums = sums
        np.add.at(n_points, sites, 1.0)
        np.add.at(weight, sites, block.weights)
        np.add.at(
            sse, sites, block.weights * np.where(sites == NO_SITE, 0, distances) ** 2
        )
        for coord_sum, values in zip(coord_sums, block.coords):
            np.add.at(coord_sum, sites, block.weights * values)
        if self.earlier is not None:
            previous_sites, _ = block.nearest(self.earlier)
            changed = _ids(self.tree, sites) != _ids(self.earlier, previous_sites)
            np.add.at(n_changed, sites[changed], 1.0)

    def clusters(self, sums: np.ndarray, on_globe: bool = False) -> pa.Table:
        """Return the updated centroid and statistics of each non-empty cluster, sorted by label.

        Sites that share an id are merged. With ``on_globe``, a zero vector sum gives a NaN centroid.
        """
        key_cols = self.labels.column_names
        sums_by_col = dict(
            zip(_STAT_COLUMNS + self.coords, sums[:, : self.labels.num_rows])
        )
        merged = (
            pa.table({**dict(zip(key_cols, self.labels.columns)), **sums_by_col})
            .filter(pa.array(sums_by_col["n_points"] > 0))
            .group_by(key_cols, use_threads=False)
            .aggregate([(name, "sum") for name in sums_by_col])
            .sort_by([(name, "ascending") for name in key_cols])
        )
        coord_sums = to_matrix(merged, [f"{axis}_sum" for axis in self.coords])
        scale = (
            np.linalg.norm(coord_sums, axis=0)
            if on_globe
            else column(merged, "weight_sum")
        )
        return pa.table(
            {
                **{name: merged[name] for name in key_cols},
                **dict(
                    zip(self.coords, coord_sums / np.where(scale > 0, scale, np.nan))
                ),
                "n_points": column(merged, "n_points_sum", np.int64),
                "weight": merged["weight_sum"],
                "sse": merged["sse_sum"],
                "n_changed": column(merged, "n_changed_sum", np.int64),
            }
        )


def _ids(tree: KdTree, sites: np.ndarray) -> np.ndarray:
    ids = np.full(len(sites), NO_CLUSTER)
    ids[sites != NO_SITE] = tree.ids[sites[sites != NO_SITE]]
    return ids
