"""Voronoi cells for a batch of sites, built by clipping a rectangle against a k-d tree's sites."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from lexmast.kernels.kdtree import NO_SITE, KdTree

Rectangle = tuple[float, float, float, float]


@dataclass(frozen=True)
class VoronoiCells:
    """One convex polygon per site, stored as a single array of counter-clockwise vertices.

    Attributes:
        sites: Site coordinates, with shape (2, sites).
        slack: Rounding tolerance for how far a vertex may lie beyond a bisector.
        owner: Site index of each vertex. The vertices of a site are contiguous.
        corners: Vertex coordinates relative to their site, with shape (2, vertices).
        across: The neighbouring site across the edge that starts at each vertex, or NaN for edges
            on the bounding rectangle.
        checked: Whether each vertex has been verified to have no site nearer than its own.
    """

    sites: np.ndarray
    slack: float
    owner: np.ndarray
    corners: np.ndarray
    across: np.ndarray
    checked: np.ndarray

    @classmethod
    def whole(cls, sites: np.ndarray, bounds: Rectangle) -> VoronoiCells:
        """Initialize every site's cell to the bounding rectangle (west, south, east, north)."""
        west, south, east, north = bounds
        site_idx = np.repeat(np.arange(sites.shape[1]), 4)
        vertices = np.tile(
            [[west, east, east, west], [south, south, north, north]], sites.shape[1]
        )
        tolerance = 4e-15 * np.hypot(east - west, north - south)
        neighbours = np.full(vertices.shape, np.nan)
        return cls(
            sites,
            tolerance,
            site_idx,
            vertices - sites[:, site_idx],
            neighbours,
            np.zeros(len(site_idx), bool),
        )

    def cut_by(self, tree: KdTree) -> VoronoiCells:
        """Clip each cell to exclude any area that is nearer to a site in ``tree``.

        Clipping against a site's k nearest neighbours does most of the work. The cell is then
        repeatedly clipped against a vertex's nearest site until every vertex is nearest to the
        cell's own site. By convexity, the same then holds for the whole cell.
        """
        if not len(tree.ids) or not len(self.owner):
            return self
        cells = replace(self, checked=np.zeros_like(self.checked))
        for neighbour_idx in tree.nearest(self.sites, _single_group_keys(self.sites))[
            0
        ]:
            cells = cells._cut(
                np.where(
                    neighbour_idx == NO_SITE, self.sites, tree.coords[:, neighbour_idx]
                )
            )

        tree, finished = tree.nearest_only(), []
        while len(cells.owner):
            unchecked_idx = np.flatnonzero(~cells.checked)
            site_idx = cells.owner[unchecked_idx]
            vertices = cells.corners[:, unchecked_idx]
            own_sites = self.sites[:, site_idx]
            nearest_sites = tree.coords[
                :,
                tree.nearest(own_sites + vertices, _single_group_keys(own_sites))[0][0],
            ]
            is_outside = (
                _distance_past_bisector(vertices, nearest_sites - own_sites)
                > self.slack
            )
            cells.checked[unchecked_idx[~is_outside]] = True
            clip_sites = self.sites.copy()
            pending_idx, first_idx = np.unique(site_idx[is_outside], return_index=True)
            clip_sites[:, pending_idx] = nearest_sites[:, is_outside][:, first_idx]
            is_pending = np.isin(cells.owner, pending_idx)
            finished.append(cells.corners_where(~is_pending))
            cells = cells.corners_where(is_pending)._cut(clip_sites)
        return replace(
            self,
            **{
                name: np.hstack([getattr(batch, name) for batch in finished])
                for name in _PER_CORNER
            },
        )

    def corners_where(self, mask: np.ndarray) -> VoronoiCells:
        """Return the cells made of the vertices selected by a boolean mask or index array."""
        return replace(
            self, **{name: getattr(self, name)[..., mask] for name in _PER_CORNER}
        )

    def areas(self) -> np.ndarray:
        """Compute the area of each site's cell using the shoelace formula."""
        (x, y), (next_x, next_y) = self.corners, self.corners[:, self._following()]
        return np.bincount(
            self.owner, (x * (next_y - y) - y * (next_x - x)) / 2, self.sites.shape[1]
        )

    def circles(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a centre and radius per vertex. Only sites in these circles can clip the cell."""
        return (
            self.sites[:, self.owner] + self.corners,
            np.hypot(*self.corners) + 2 * self.slack,
        )

    def _following(self) -> np.ndarray:
        next_idx = np.arange(1, len(self.owner) + 1)
        starts = np.flatnonzero(np.diff(self.owner, prepend=-1))
        next_idx[np.flatnonzero(np.diff(self.owner, append=-1))] = starts
        return next_idx

    def _cut(self, clip_sites: np.ndarray) -> VoronoiCells:
        """Clip each cell at the bisector of its site and the matching entry in ``clip_sites``."""
        clip_coords = clip_sites[:, self.owner]
        next_idx = self._following()
        signed_distance = _distance_past_bisector(
            self.corners, clip_coords - self.sites[:, self.owner]
        )
        is_inside = signed_distance <= self.slack
        crosses_bisector = is_inside != is_inside[next_idx]
        start = np.flatnonzero(crosses_bisector)
        end = next_idx[crosses_bisector]
        edge_fraction = np.clip(
            signed_distance[start] / (signed_distance[start] - signed_distance[end]),
            0,
            1,
        )

        repeats = is_inside.astype(np.int64) + crosses_bisector
        cells = self.corners_where(np.repeat(np.arange(len(repeats)), repeats))
        new_idx = repeats.cumsum()[start] - 1
        cells.corners[:, new_idx] += edge_fraction * (
            self.corners[:, end] - self.corners[:, start]
        )
        cells.across[:, new_idx] = np.where(
            is_inside[start], clip_coords[:, start], self.across[:, start]
        )
        cells.checked[new_idx] = False
        return cells


_PER_CORNER = ("owner", "corners", "across", "checked")


def _distance_past_bisector(
    vertices: np.ndarray, other_sites: np.ndarray
) -> np.ndarray:
    """Return each vertex's signed distance past the bisector of the origin and another site."""
    site_distance = np.hypot(*other_sites)
    return (vertices * other_sites).sum(axis=0) / np.where(
        site_distance > 0, site_distance, 1
    ) - site_distance / 2


def _single_group_keys(points: np.ndarray) -> np.ndarray:
    return np.zeros(points.shape[1], np.int8)
