"""Test the NumPy kernels against brute force on ties, duplicates and extreme values."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmast.kernels import hull
from lexmast.kernels.anchors import ANCHOR_SEARCH, Anchors
from lexmast.kernels.hull import convex_hull_vertices
from lexmast.kernels.kdtree import NO_SITE, KdTree, Search
from lexmast.kernels.voronoi import VoronoiCells
from tests import brute_force

GRID_COORDINATES = st.integers(-4, 4).map(float)
ANY_COORDINATES = st.one_of(
    GRID_COORDINATES, st.floats(-200, 200, width=32), st.sampled_from([1e38, -1e200])
)
GROUP_IDS = st.integers(0, 2)
PROPERTY_SETTINGS = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


@PROPERTY_SETTINGS
@given(
    sites=st.lists(
        st.tuples(st.integers(-3, 30), GROUP_IDS, ANY_COORDINATES, ANY_COORDINATES),
        max_size=120,
    ),
    points=st.lists(
        st.tuples(GROUP_IDS, ANY_COORDINATES | st.just(np.nan), ANY_COORDINATES),
        max_size=30,
    ),
    k=st.integers(1, 6),
    within=st.sampled_from([np.inf, 2.0]),
)
def test_kdtree_finds_nearest_sites_within_group(sites, points, k, within):
    sites = np.array(sites).reshape(-1, 4)
    points = np.array(points).reshape(-1, 3)
    ids = sites[:, 0].astype(int)
    tree = KdTree(ids, sites[:, 2:].T, sites[:, 1], Search(k, within))
    indices, distances = tree.nearest(points[:, 1:].T, points[:, 0])
    with np.errstate(over="ignore"):
        distance_matrix = brute_force.distances(points[:, 1:], sites[:, 2:])
    for point, all_distances, knn_indices, knn_distances in zip(
        points, distance_matrix, indices.T, distances.T
    ):
        is_candidate = (
            (sites[:, 1] == point[0])
            & np.isfinite(all_distances)
            & (all_distances <= within)
        )
        actual = [
            (d, tree.ids[index])
            for d, index in zip(knn_distances, knn_indices)
            if index != NO_SITE
        ]
        assert actual == sorted(zip(all_distances[is_candidate], ids[is_candidate]))[:k]


@pytest.mark.parametrize("n_sites", [1, 3, 40, 1500])
@pytest.mark.parametrize("n_groups", [1, 4])
def test_anchor_search_returns_exact_nearest_site(n_sites, n_groups):
    rng = np.random.default_rng(n_sites)
    points, sites = (rng.integers(0, 40, (size, 2)) / 2 for size in (6000, n_sites))
    point_keys, site_keys = (
        rng.integers(n_groups, size=size) for size in (6000, n_sites)
    )
    tree = KdTree(np.arange(n_sites), sites.T, site_keys, ANCHOR_SEARCH)
    indices, distances = Anchors.of(points.T, point_keys).nearest(
        tree, points.T, point_keys
    )
    distance_matrix = np.where(
        point_keys[:, None] == site_keys, brute_force.distances(points, sites), np.inf
    )
    assert np.array_equal(distances, distance_matrix.min(axis=1))
    assert np.array_equal(indices == NO_SITE, np.isinf(distances))
    assert np.array_equal(
        tree.ids[indices[indices != NO_SITE]],
        distance_matrix.argmin(axis=1)[indices != NO_SITE],
    )


def test_kdtree_returns_lowest_id_when_all_sites_are_equidistant():
    sites = np.random.default_rng(0).normal(size=(2, 4000))
    tree = KdTree(np.arange(4000), sites, np.zeros(4000), Search())
    indices, _ = tree.nearest(np.full((2, 1500), 1e30), np.zeros(1500))
    assert not tree.ids[indices].any()


def test_search_rejects_tolerance_with_multiple_neighbours():
    with pytest.raises(ValueError):
        Search(k=2, tolerance=0.1)


@PROPERTY_SETTINGS
@given(
    st.lists(
        st.tuples(GROUP_IDS, ANY_COORDINATES, ANY_COORDINATES), min_size=1, max_size=60
    )
)
def test_hull_vertices_match_gift_wrapping(rows):
    clusters, x, y = np.array(sorted(rows)).T
    vertices = convex_hull_vertices(clusters, x, y)
    for cluster in set(clusters):
        expected = brute_force.convex_hull(
            [row[1:] for row in rows if row[0] == cluster]
        )
        assert [(x[i], y[i]) for i in vertices if clusters[i] == cluster] == expected


def test_hull_detects_nearly_collinear_vertex():
    x = np.array([0.5, 12.0, 24.0])
    y = np.array([np.nextafter(0.5, 1), 12.0, 24.0])
    assert len(convex_hull_vertices(np.zeros(3), x, y)) == 3
    assert len(convex_hull_vertices(np.zeros(3), x, x)) == 2


@settings(PROPERTY_SETTINGS, max_examples=60)
@given(
    st.sets(
        st.tuples(
            *[GRID_COORDINATES | st.integers(-4000, 4000).map(lambda v: v / 1000)] * 2
        ),
        min_size=1,
    )
)
def test_voronoi_areas_match_exact_clipping(positions):
    positions, bbox = sorted(positions), (-4.0, -4.0, 4.0, 4.0)
    sites = np.array(positions).T
    tree = KdTree(
        np.arange(len(positions)), sites, np.zeros(len(positions), np.int8), Search(3)
    )
    expected = [brute_force.voronoi_area(site, positions, bbox) for site in positions]
    assert VoronoiCells.whole(sites, bbox).cut_by(tree).areas() == pytest.approx(
        expected, rel=1e-8
    )


@pytest.mark.parametrize("slope", [0.0, 2.0, 1 / 3])
def test_hull_prunes_collinear_points_in_bulk(slope, monkeypatch):
    scalar_calls = []
    original_turns_left = hull._turns_left
    monkeypatch.setattr(
        hull,
        "_turns_left",
        lambda *args: scalar_calls.append(1) or original_turns_left(*args),
    )
    x = 13 + np.arange(20_000) / 1000
    y = x * slope
    vertices = convex_hull_vertices(np.zeros(len(x), int), x, y)
    assert len(scalar_calls) < 2000 and {0, len(x) - 1} <= set(vertices.tolist())
    subset = np.column_stack([x, y])[:300]
    subset_vertices = convex_hull_vertices(np.zeros(len(subset), int), *subset.T)
    assert list(map(tuple, subset[subset_vertices])) == list(
        map(tuple, brute_force.convex_hull(subset))
    )
