"""A k-d tree for vectorized nearest-neighbour queries on batches of points.

Coordinates are arrays of shape (axes, rows). Each row also has a group key, and rows of different
groups never match. Nodes are numbered as in a heap: node ``n`` has children ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass, replace

import numpy as np

EARTH_RADIUS_M = 6_371_000.0
NO_SITE = -1
# Upper bound on a tree's size in bytes, as a multiple of its sites' ids, coordinates and keys.
TREE_EXPANSION = 5

_MAX_DISTANCE = np.finfo(np.float64).max
# Sorting two values packed into one integer is several times faster than an argsort.
_LOW_32_MASK = (1 << 32) - 1
_POINTS_PER_CHUNK = 16384
_MAX_OPEN_NODES = 1 << 19


@dataclass(frozen=True)
class Search:
    """Parameters of a nearest-neighbour query.

    Attributes:
        k: Number of sites to find per point. Ties are broken by site id.
        within: Sites beyond this Euclidean distance are ignored.
        tolerance: Accept a site that is farther than the nearest one by up to this fraction.
        on_globe: Whether coordinates are unit vectors. If so, great-circle distances are reported
            in metres and compared after rounding to millimetres.
    """

    k: int = 1
    within: float = math.inf
    tolerance: float = 0.0
    on_globe: bool = False

    def __post_init__(self):
        if self.k < 1 or self.tolerance < 0 or (self.tolerance and self.k > 1):
            raise ValueError(
                "k must be at least 1; a tolerance must be positive and needs k = 1"
            )

    def widen(self, radius: np.ndarray) -> np.ndarray:
        """Pad ``radius`` to include every site that ties with one at that distance."""
        return radius + 0.002 / EARTH_RADIUS_M if self.on_globe else radius

    def measure(self, distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert Euclidean distances to ranking keys and reported distances."""
        if not self.on_globe:
            return distances, distances
        metres = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(distances / 2, 1))
        return np.floor(metres * 1000 + 0.5), metres


class KdTree:
    """A balanced k-d tree over sites, split first by group and then by position."""

    def __init__(
        self, ids: np.ndarray, coords: np.ndarray, keys: np.ndarray, search: Search
    ):
        self.search = search
        self.keys = np.unique(keys)
        groups = self.groups_of(keys)
        self.rows = _lowest_ids_per_position(ids, coords, groups, search.k)
        self.ids, self.coords, groups = (
            ids[self.rows],
            coords.take(self.rows, 1),
            groups[self.rows],
        )
        min_leaves = len(self.rows) / max(8, 2 * search.k)
        self.depth = math.ceil(math.log2(max(min_leaves, 1)))
        if len(self.rows):
            self._fill_leaves(self._split(groups), groups)

    def nearest_only(self) -> KdTree:
        """Return a shallow copy of the tree that searches with k = 1."""
        tree = copy.copy(self)
        tree.search = replace(self.search, k=1)
        return tree

    def top(self, depth: int) -> KdTree:
        """Return a copy truncated at ``depth``, which maps points to regions but cannot search."""
        truncated = object.__new__(KdTree)
        truncated.search, truncated.keys, truncated.depth = (
            self.search,
            self.keys,
            depth,
        )
        for name in ("axis", "split_value", "split_group") if depth else ():
            setattr(truncated, name, getattr(self, name)[: 1 << depth])
        return truncated

    def groups_of(self, keys: np.ndarray) -> np.ndarray:
        """Encode keys as order-preserving integers: odd if the key has sites, even otherwise."""
        key_idx = np.searchsorted(self.keys, keys)
        if not len(self.keys):
            return key_idx
        return 2 * key_idx + (self.keys.take(key_idx, mode="clip") == keys)

    def nearest(
        self, points: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's k nearest sites, nearest first, and their Euclidean distances.

        Both results have shape (k, points). Sites are indices into ``ids`` and ``coords``. If fewer
        than k are at a finite distance, the results are padded with ``NO_SITE`` and infinity.
        """
        points = np.ascontiguousarray(points)
        groups = self.groups_of(keys)
        sites = np.full((self.search.k, len(keys)), NO_SITE)
        distances = np.full(sites.shape, np.inf)
        rows = np.flatnonzero(
            (groups & 1).astype(bool) & np.isfinite(points).all(axis=0)
        )
        pending = [rows[chunk] for chunk in chunks(len(rows))]
        with np.errstate(over="ignore", invalid="ignore"):
            while pending:
                rows = pending.pop()
                candidates = self._candidates(points.take(rows, axis=1), groups[rows])
                if candidates is None:
                    pending += np.array_split(rows, 2)
                else:
                    sites[:, rows], distances[:, rows] = self._choose(
                        len(rows), *candidates
                    )
        return sites, distances

    def node_of(self, points: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
        """Return the node containing each point, as a zero-based index within level ``depth``."""
        nodes = np.ones(len(keys), np.int64)
        with np.errstate(over="ignore", invalid="ignore"):
            for chunk in chunks(len(keys)):
                chunk_points, groups, chunk_nodes = (
                    points[:, chunk].copy(),
                    self.groups_of(keys[chunk]),
                    nodes[chunk],
                )
                for _ in range(depth):
                    chunk_nodes += chunk_nodes + (
                        self._gap(chunk_nodes, chunk_points, groups) >= 0
                    )
        return nodes - (1 << depth)

    def clearance(self, points: np.ndarray, keys: np.ndarray, depth: int) -> np.ndarray:
        """Return each point's distance to the nearest splitting plane on its path to ``depth``."""
        groups = self.groups_of(keys)
        nodes = np.ones(len(keys), np.int64)
        min_distance = np.full(len(keys), np.inf)
        with np.errstate(over="ignore", invalid="ignore"):
            for _ in range(depth):
                split_offset = self._gap(nodes, points, groups)
                min_distance, nodes = np.minimum(
                    min_distance, euclidean_norm([split_offset])
                ), 2 * nodes + (split_offset >= 0)
        return min_distance

    def regions_within(
        self, points, keys, radius, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, node) index pairs for the regions within each point's radius.

        Nodes are zero-based within level ``depth``. The result starts with every point, in input
        order, paired with the region that contains it.
        """
        groups = self.groups_of(keys)
        rows = np.arange(len(keys))
        nodes = np.ones(len(keys), np.int64)
        radius = np.broadcast_to(np.minimum(radius, _MAX_DISTANCE), len(keys))
        offsets = np.zeros_like(points)
        with np.errstate(over="ignore", invalid="ignore"):
            for _ in range(depth):
                split_offset = self._gap(nodes, points.take(rows, axis=1), groups[rows])
                far_offsets = offsets.copy()
                far_offsets[self.axis[nodes], np.arange(len(rows))] = split_offset
                crosses_split = euclidean_norm(far_offsets) <= radius[rows]
                nodes = 2 * nodes + (split_offset >= 0)
                nodes = np.concatenate([nodes, nodes[crosses_split] ^ 1])
                rows = np.concatenate([rows, rows[crosses_split]])
                offsets = np.hstack([offsets, far_offsets[:, crosses_split]])
        return rows, nodes - (1 << depth)

    def _split(self, groups: np.ndarray) -> np.ndarray:
        """Split each node at the median of its widest axis and return the sites in leaf order."""
        n_sites = len(groups)
        order = np.arange(n_sites)
        sorted_idx = np.argsort(self.coords, axis=1)
        if len(self.keys) > 1:
            sorted_idx = np.take_along_axis(
                sorted_idx, np.sort(groups[sorted_idx] << 32 | order) & _LOW_32_MASK, 1
            )
        ranks = np.empty_like(sorted_idx)
        np.put_along_axis(ranks, sorted_idx, order, axis=1)
        self.axis = np.zeros(1 << self.depth, np.int64)
        median_idx = np.zeros(1 << self.depth, np.int64)
        for level in range(self.depth):
            n_nodes = 1 << level
            child_bounds = np.arange(2 * n_nodes + 1) * n_sites // (2 * n_nodes)
            scaled_coords = self.coords.take(order, axis=1) / 2
            starts = child_bounds[:-1:2]
            extent = np.maximum.reduceat(
                scaled_coords, starts, 1
            ) - np.minimum.reduceat(scaled_coords, starts, 1)
            axis = self.axis[n_nodes : 2 * n_nodes] = extent.argmax(axis=0)
            node_idx = np.repeat(np.arange(n_nodes), np.diff(child_bounds[::2]))
            axis_offset = axis[node_idx] * n_sites
            order = sorted_idx.take(
                axis_offset
                + (
                    np.sort(node_idx << 32 | ranks.take(axis_offset + order))
                    & _LOW_32_MASK
                )
            )
            median_idx[n_nodes : 2 * n_nodes] = order[child_bounds[1::2]]
        self.split_value, self.split_group = (
            self.coords[self.axis, median_idx],
            groups[median_idx],
        )
        return order

    def _fill_leaves(self, order: np.ndarray, groups: np.ndarray) -> None:
        """Store leaves as padded columns and compute each node's bounding box and group range."""
        leaf_bounds = np.arange((1 << self.depth) + 1) * len(order) >> self.depth
        indices = leaf_bounds[:-1] + np.arange(np.diff(leaf_bounds).max())[:, None]
        self.leaf_sites = order[np.minimum(indices, leaf_bounds[1:] - 1)]
        self.leaf_groups = groups[self.leaf_sites]
        values = np.vstack([self.coords, groups])[:, self.leaf_sites]
        self.leaf_coords = np.ascontiguousarray(
            np.where(indices < leaf_bounds[1:], values[:-1], np.inf)
        )
        lows = [values.min(axis=1)]
        highs = [values.max(axis=1)]
        for _ in range(self.depth):
            lows.insert(0, np.minimum(lows[0][:, ::2], lows[0][:, 1::2]))
            highs.insert(0, np.maximum(highs[0][:, ::2], highs[0][:, 1::2]))
        self.low = np.ascontiguousarray(np.hstack([lows[0], *lows]))
        self.high = np.ascontiguousarray(np.hstack([highs[0], *highs]))

    def _gap(self, nodes, points, groups) -> np.ndarray:
        """Return each point's signed distance to its node's splitting plane.

        The distance is positive on the right side, and infinite if the groups differ.
        """
        flat_idx = self.axis[nodes] * len(nodes) + np.arange(len(nodes))
        split_offset = points.take(flat_idx) - self.split_value[nodes]
        group_diff = groups - self.split_group[nodes]
        return (
            np.where(group_diff == 0, split_offset, group_diff * np.inf)
            if group_diff.any()
            else split_offset
        )

    def _leaf_distances(self, leaves, points, groups) -> np.ndarray:
        offsets = (
            site_axis.take(leaves, axis=1) - point_axis
            for site_axis, point_axis in zip(self.leaf_coords, points)
        )
        distances = euclidean_norm(offsets)
        if len(self.keys) > 1:
            distances[self.leaf_groups.take(leaves, axis=1) != groups] = np.inf
        return distances

    def _candidates(self, points, groups):
        """Return a superset of the nearest neighbours as (point, site, distance) arrays.

        Return None if the batch opens too many nodes and must be split.
        """
        search, first_leaf = self.search, 1 << self.depth
        # The leaf containing each point gives an initial upper bound on its distances.
        own_nodes = np.ones(len(groups), np.int64)
        path = []
        for _ in range(self.depth):
            split_offset = self._gap(own_nodes, points, groups)
            own_nodes = 2 * own_nodes + (split_offset >= 0)
            path.append((own_nodes, np.abs(split_offset)))
        own_leaf_distances = self._leaf_distances(
            own_nodes - first_leaf, points, groups
        )
        bound = np.minimum(
            _kth_smallest(own_leaf_distances, search.k),
            min(search.within, _MAX_DISTANCE),
        )
        radius = search.widen(bound) / (1 + search.tolerance)

        # Traverse again, visiting the far child of every split that lies within the bound.
        rows = nodes = np.empty(0, np.int64)
        for near_nodes, split_offset in path:
            crossing_rows = np.flatnonzero(split_offset <= radius)
            rows = np.concatenate([rows, rows, crossing_rows])
            nodes = np.concatenate(
                [2 * nodes, 2 * nodes + 1, near_nodes[crossing_rows] ^ 1]
            )
            if len(rows) > _MAX_OPEN_NODES and len(groups) > 1:
                return None
            rows, nodes = self._prune(rows, nodes, points, groups, radius)
        other_leaf_distances = self._leaf_distances(
            nodes - first_leaf, points.take(rows, axis=1), groups[rows]
        )
        np.minimum.at(bound, rows, _kth_smallest(other_leaf_distances, search.k))

        rows = np.concatenate([np.arange(len(groups)), rows])
        leaves = np.concatenate([own_nodes, nodes]) - first_leaf
        distances = np.hstack([own_leaf_distances, other_leaf_distances])
        candidate_idx = np.flatnonzero(distances <= search.widen(bound)[rows])
        slot, pair_idx = np.divmod(candidate_idx, len(rows))
        return (
            rows[pair_idx],
            self.leaf_sites[slot, leaves[pair_idx]],
            distances.take(candidate_idx),
        )

    def _prune(self, rows, nodes, points, groups, radius):
        """Tighten ``radius`` in place using boxes known to hold k sites; prune nodes beyond it."""
        query_points = points.take(rows, axis=1)
        query_groups = groups[rows]
        low = self.low.take(nodes, axis=1)
        high = self.high.take(nodes, axis=1)
        low_offsets = low[:-1] - query_points
        high_offsets = query_points - high[:-1]
        has_group = (low[-1] <= query_groups) & (query_groups <= high[-1])
        max_distance = self.search.widen(
            euclidean_norm(np.minimum(low_offsets, high_offsets))
        )
        np.minimum.at(
            radius,
            rows,
            np.where(has_group & (low[-1] == high[-1]), max_distance, np.inf),
        )
        min_distance = euclidean_norm(
            np.maximum(np.maximum(low_offsets, high_offsets), 0)
        )
        keep_idx = np.flatnonzero(has_group & (min_distance <= radius[rows]))
        return rows[keep_idx], nodes[keep_idx]

    def _choose(
        self, n_points: int, rows, sites, distances
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select each point's top k candidates by rank, breaking ties by site index (id order)."""
        top_sites = np.full((self.search.k, n_points), len(self.ids))
        top_distances = np.full(top_sites.shape, np.inf)
        ranks = self.search.measure(distances)[0].copy()
        for best_site, best_distance in zip(top_sites, top_distances):
            min_rank = np.full(n_points, _MAX_DISTANCE)
            np.minimum.at(min_rank, rows, ranks)
            np.minimum.at(
                best_site, rows, np.where(ranks == min_rank[rows], sites, len(self.ids))
            )
            best_idx = np.flatnonzero(sites == best_site[rows])
            best_distance[rows[best_idx]], ranks[best_idx] = distances[best_idx], np.inf
        return np.where(top_sites < len(self.ids), top_sites, NO_SITE), top_distances


def chunks(n_points: int) -> list[slice]:
    """Return slices of points small enough for their temporary arrays to fit in the CPU cache."""
    return [
        slice(start, start + _POINTS_PER_CHUNK)
        for start in range(0, n_points, _POINTS_PER_CHUNK)
    ]


def euclidean_norm(offsets) -> np.ndarray:
    """Compute the Euclidean norm, summing in axis order so bounds and distances compare exactly."""
    axes = iter(offsets)
    with np.errstate(over="ignore"):
        total = np.square(next(axes))
        for offset in axes:
            total += np.square(offset)
    return np.sqrt(total, out=total)


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if k > len(distances):
        return np.full(distances.shape[1], np.inf)
    return (
        distances.min(axis=0)
        if k == 1
        else np.partition(distances, k - 1, axis=0)[k - 1]
    )


def _lowest_ids_per_position(ids, coords, groups, k: int) -> np.ndarray:
    """Return the row indices of the k lowest ids per group and position, ordered by id.

    Ties are broken by id, so no other row can appear in a query result.
    """
    order = np.lexsort((ids, *coords, groups))
    sorted_values = np.vstack([coords, groups])[:, order]
    keep_mask = np.ones(len(order), bool)
    keep_mask[k:] = (sorted_values[:, k:] != sorted_values[:, :-k]).any(axis=0)
    return order[keep_mask][np.argsort(ids[order[keep_mask]], kind="stable")]
