"""Anchor index that speeds up repeated nearest-site searches for the same points.

Nearby points share an anchor. The few sites nearest to each anchor are the candidates for all of
its points. If the triangle inequality cannot rule out a closer site, the point falls back to a
full tree search. Results are identical to a tree search, in about a quarter of the time.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from lexmast.kernels.kdtree import NO_SITE, KdTree, Search, chunks, euclidean_norm

ANCHOR_SEARCH = Search(k=4)

_SAMPLE_EVERY = 20


class Anchors(NamedTuple):
    """Anchor coordinates and group keys, and the anchor index of each point."""

    coords: np.ndarray
    keys: np.ndarray
    of_point: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, keys: np.ndarray) -> Anchors:
        """Build a k-d tree on a sample of the points and create one anchor per leaf."""
        sample = points[:, ::_SAMPLE_EVERY]
        sample_keys = keys[::_SAMPLE_EVERY]
        tree = KdTree(np.arange(len(sample_keys)), sample, sample_keys, Search())
        coords = np.median(tree.coords[:, tree.leaf_sites], axis=1)
        anchor_keys = sample_keys[tree.rows[tree.leaf_sites[0]]]
        anchor_idx = tree.node_of(points, keys, tree.depth)
        return cls(
            coords, anchor_keys, anchor_idx.astype(np.min_scalar_type(len(anchor_keys)))
        )

    def nearest(
        self, tree: KdTree, points: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest site and distance. ``tree`` must use ``ANCHOR_SEARCH``."""
        sites = np.full(len(keys), NO_SITE)
        distances = np.full(len(keys), np.inf)
        needs_fallback = np.ones(len(keys), bool)
        # When sites far outnumber anchors, the candidate hit rate is too low to be worthwhile.
        if 0 < len(tree.ids) <= 2 * len(self.keys):
            anchor_sites, anchor_distances = tree.nearest(self.coords, self.keys)
            candidates = np.sort(anchor_sites[:-1], axis=0)
            safe_radius = anchor_distances[-1] * (1 - 1e-12)
            candidate_coords = np.where(
                candidates == NO_SITE, np.inf, tree.coords.take(candidates, axis=1)
            )
            for chunk in chunks(len(keys)):
                anchor_idx = self.of_point[chunk].astype(np.intp)
                chunk_points = points[:, chunk]
                best_idx, distances[chunk] = _nearest_in_shortlist(
                    candidate_coords, anchor_idx, chunk_points
                )
                sites[chunk] = candidates[best_idx, anchor_idx]
                required_radius = distances[chunk] + euclidean_norm(
                    chunk_points - self.coords.take(anchor_idx, axis=1)
                )
                key_mismatch = keys[chunk] != self.keys[anchor_idx]
                needs_fallback[chunk] = key_mismatch | (
                    required_radius >= safe_radius[anchor_idx]
                )
        fallback_result = tree.nearest_only().nearest(
            points[:, needs_fallback], keys[needs_fallback]
        )
        (sites[needs_fallback],), (distances[needs_fallback],) = fallback_result
        return sites, distances


def _nearest_in_shortlist(
    candidate_coords, anchor_idx, points
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each point's nearest candidate, taking the first on ties."""
    best_idx = np.zeros(len(anchor_idx), np.int8)
    min_distance = np.full(len(anchor_idx), np.inf)
    for i, sites in enumerate(candidate_coords.swapaxes(0, 1)):
        distance = euclidean_norm(
            site_axis.take(anchor_idx) - point_axis
            for site_axis, point_axis in zip(sites, points)
        )
        np.maximum(best_idx, (distance < min_distance) * np.int8(i), out=best_idx)
        np.minimum(min_distance, distance, out=min_distance)
    return best_idx, min_distance
