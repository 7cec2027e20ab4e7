"""Exact convex hulls of many clusters at once, using Andrew's monotone chain algorithm."""

from __future__ import annotations

from fractions import Fraction

import numpy as np


def convex_hull_vertices(
    clusters: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Return the row indices of each cluster's hull vertices, counter-clockwise from its first row.

    Rows must be sorted by cluster number, x and y. Duplicate and collinear points are excluded.
    """
    is_distinct = np.ones(len(x), bool)
    is_distinct[1:] = (
        (clusters[1:] != clusters[:-1]) | (x[1:] != x[:-1]) | (y[1:] != y[:-1])
    )
    rows = np.flatnonzero(is_distinct)
    lower = _monotone_chain(rows, clusters, x, y)
    upper = _monotone_chain(rows[::-1], clusters, x, y)
    vertices = np.concatenate([lower, upper[~np.isin(upper, lower)]])
    return vertices[np.argsort(clusters[vertices], kind="stable")]


def _monotone_chain(
    rows: np.ndarray, clusters: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Build a half hull for each cluster by dropping rows until only left turns remain."""
    # Drop non-left turns in vectorized passes until a pass removes too few, then scan exactly.
    while len(rows) > 2:
        a, b, c = rows[:-2], rows[1:-1], rows[2:]
        triples = np.array([x[a], y[a], x[b], y[b], x[c], y[c]])
        with np.errstate(over="ignore", invalid="ignore"):
            cross_product, error_bound = _orientation(*triples)
            is_non_left, is_ambiguous = (
                cross_product < -error_bound,
                np.abs(cross_product) <= error_bound,
            )
            is_non_left[is_ambiguous] = _is_exact_non_left_turn(
                *triples[:, is_ambiguous]
            )
        non_left_idx = np.flatnonzero((clusters[a] == clusters[c]) & is_non_left)
        rows = np.delete(rows, non_left_idx + 1)
        if 32 * len(non_left_idx) < len(rows):
            break
    stack = []
    for point in zip(
        rows.tolist(), clusters[rows].tolist(), x[rows].tolist(), y[rows].tolist()
    ):
        while (
            len(stack) > 1
            and stack[-2][1] == point[1]
            and not _turns_left(*stack[-2:], point)
        ):
            stack.pop()
        stack.append(point)
    return np.array([row for row, *_ in stack], np.int64)


def _orientation(ax, ay, bx, by, cx, cy):
    """Return the cross product (positive for a left turn) and a bound on its rounding error."""
    left = (bx - ax) * (cy - ay)
    right = (by - ay) * (cx - ax)
    return left - right, 1e-15 * (abs(left) + abs(right)) + 1e-300


def _is_exact_non_left_turn(ax, ay, bx, by, cx, cy) -> np.ndarray:
    """Return True where error-free arithmetic proves a right turn or collinearity."""
    ends = np.array([bx, cy, by, cx])
    starts = np.array([ax, ay, ay, ax])
    deltas = ends - starts
    is_exact = (deltas + starts == ends) & (ends - deltas == starts)
    is_exact &= (deltas == 0) | (np.abs(deltas) > 1e-100) & (np.abs(deltas) < 1e100)
    (left, left_error), (right, right_error) = _two_product(*deltas[:2]), _two_product(
        *deltas[2:]
    )
    return is_exact.all(axis=0) & np.where(
        left == right, left_error <= right_error, left < right
    )


def _two_product(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the rounded product and its exact rounding error, using Dekker's splitting."""
    a_high, b_high = ((scaled := v * (2**27 + 1)) - (scaled - v) for v in (a, b))
    a_low = a - a_high
    b_low = b - b_high
    product = a * b
    return product, a_low * b_low - (
        product - a_high * b_high - a_low * b_high - a_high * b_low
    )


def _turns_left(a: tuple, b: tuple, c: tuple) -> bool:
    coords = (*a[2:], *b[2:], *c[2:])
    cross_product, error_bound = _orientation(*coords)
    if abs(cross_product) > error_bound:
        return cross_product > 0
    ax, ay, bx, by, cx, cy = map(Fraction, coords)
    return (bx - ax) * (cy - ay) > (by - ay) * (cx - ax)
