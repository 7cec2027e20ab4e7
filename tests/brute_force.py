"""Brute-force reference implementations that share no code with the library."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class Iteration(NamedTuple):
    """Labels, distances and updated centroids from one k-means iteration."""

    labels: np.ndarray
    distances: np.ndarray
    ids: np.ndarray
    centers: np.ndarray


def words(text: str | None) -> list[str]:
    tokens = re.split("[ \t\n\v\f\r]", text or "")
    return [word for token in tokens if (word := re.sub("[^a-z]", "", token.lower()))]


def distances(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return pairwise Euclidean distances between rows of (x, y)."""
    dx = points[:, :1] - sites[:, 0]
    dy = points[:, 1:] - sites[:, 1]
    return np.sqrt(dx * dx + dy * dy)


def metres(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return pairwise haversine distances in metres between rows of (lon, lat)."""
    a, b = np.radians(points), np.radians(sites)
    lon_term = (
        np.cos(a[:, 1:]) * np.cos(b[:, 1]) * np.sin((a[:, :1] - b[:, 0]) / 2) ** 2
    )
    haversine = np.sin((a[:, 1:] - b[:, 1]) / 2) ** 2 + lon_term
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def plain_mean(points: np.ndarray) -> np.ndarray:
    return points.sum(axis=0) / len(points)


def mean_direction(points: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(points).T
    x = sum(np.cos(lat) * np.cos(lon))
    y = sum(np.cos(lat) * np.sin(lon))
    z = sum(np.sin(lat))
    return np.degrees([np.arctan2(y, x), np.arctan2(z, np.hypot(x, y))])


def lloyd(
    points, ids, centers, measure=distances, mean=plain_mean
) -> Iterator[Iteration]:
    """Yield iterations of Lloyd's k-means algorithm indefinitely."""
    order = np.argsort(ids, kind="stable")
    ids, centers = np.asarray(ids)[order], np.asarray(centers)[order]
    while True:
        distance_matrix = measure(points, centers)
        labels = ids[distance_matrix.argmin(axis=1)]
        ids = np.unique(labels)
        centers = np.array([mean(points[labels == label]) for label in ids])
        yield Iteration(labels, distance_matrix.min(axis=1), ids, centers)


def sum_squared_errors(points: np.ndarray, centers: np.ndarray) -> float:
    return float((distances(points, centers).min(axis=1) ** 2).sum())


def components(edges) -> dict[int, int]:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a != b and labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def dbscan(points: np.ndarray, radius: float, min_points: int) -> list[tuple]:
    within_radius = distances(points, points) <= radius
    is_core = within_radius.sum(axis=1) >= min_points
    labels = components(
        np.argwhere(within_radius & is_core & is_core[:, None]).tolist()
    )
    rows = []
    for point_id, core_neighbours in enumerate(within_radius & is_core):
        clusters = [
            labels.get(core_id, core_id)
            for core_id in np.flatnonzero(core_neighbours).tolist()
        ]
        role = "core" if is_core[point_id] else "border" if clusters else "noise"
        rows.append((point_id, role, min(clusters, default=None)))
    return rows


def voronoi_area(site, sites, bbox) -> float:
    """Return the Voronoi cell area by clipping ``bbox`` against each other site, in exact arithmetic."""
    west, south, east, north = map(Fraction, bbox)
    polygon = [(west, south), (east, south), (east, north), (west, north)]
    sx, sy = map(Fraction, site)
    for other in sorted(sites, key=lambda s: abs(s[0] - site[0]) + abs(s[1] - site[1]))[
        1:
    ]:
        ox, oy = map(Fraction, other)
        sq_dist_diffs = [
            (x - sx) ** 2 + (y - sy) ** 2 - (x - ox) ** 2 - (y - oy) ** 2
            for x, y in polygon
        ]
        clipped = []
        for i, (x, y) in enumerate(polygon):
            (prev_x, prev_y), prev_diff, diff = (
                polygon[i - 1],
                sq_dist_diffs[i - 1],
                sq_dist_diffs[i],
            )
            if prev_diff * diff < 0:
                ratio = prev_diff / (prev_diff - diff)
                clipped.append(
                    (prev_x + ratio * (x - prev_x), prev_y + ratio * (y - prev_y))
                )
            if diff <= 0:
                clipped.append((x, y))
        polygon = clipped
    return float(
        sum(
            cross_product((0, 0), polygon[i - 1], polygon[i])
            for i in range(len(polygon))
        )
        / 2
    )


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def convex_hull(points) -> list[tuple[float, float]]:
    """Compute the convex hull with the gift wrapping algorithm, in exact arithmetic."""
    exact_points = sorted({(Fraction(x), Fraction(y)) for x, y in points})
    vertices = [exact_points[0]]
    while True:
        current = best = vertices[-1]
        for point in exact_points:
            distance, best_distance = (
                abs(p[0] - current[0]) + abs(p[1] - current[1]) for p in (point, best)
            )
            if (cross_product(current, best, point), best_distance) < (0, distance):
                best = point
        if best == vertices[0]:
            return [(float(x), float(y)) for x, y in vertices]
        vertices.append(best)


def farthest_first(points: np.ndarray, k: int) -> list[tuple[int, float | None]]:
    selected = [(0, None)]
    while len(selected) < k:
        min_distances = distances(points, points[[index for index, _ in selected]]).min(
            axis=1
        )
        if not min_distances.any():
            break
        selected.append((int(min_distances.argmax()), float(min_distances.max())))
    return selected


def mixture_densities(points, weights, means, stddev) -> np.ndarray:
    variance = stddev**2
    kernels = np.exp(-(distances(points, means) ** 2) / (2 * variance))
    return weights * kernels / (2 * np.pi * variance)


def mixture_log_likelihood(
    points: np.ndarray, means: np.ndarray, stddev: float, steps: int
) -> float:
    """Return the mean log-likelihood after ``steps`` EM iterations, starting from equal weights."""
    weights = np.full(len(means), 1 / len(means))
    for _ in range(steps):
        posteriors = mixture_densities(points, weights, means, stddev)
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        weights = posteriors.mean(axis=0)
        means = posteriors.T @ points / posteriors.sum(axis=0)[:, None]
        stddev = np.sqrt(
            (posteriors * distances(points, means) ** 2).sum() / (2 * len(points))
        )
    return float(
        np.log(mixture_densities(points, weights, means, stddev).sum(axis=1)).mean()
    )


def generate_clustered_points(seed: int, size: int) -> np.ndarray:
    """Generate float32-precision points in clusters of widely varying spread.

    A third of the points are duplicates of one position, and a few are outliers.
    """
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(6, size=size)
    centers = rng.uniform(-60, 60, (6, 2))[cluster_ids]
    positions = (
        centers + rng.normal(size=(size, 2)) * (3.0 ** (cluster_ids - 4))[:, None]
    )
    positions[::3] = positions[1]
    positions[2::50] = rng.uniform(-89, 89, positions[2::50].shape)
    return positions.astype(np.float32).astype(np.float64)
