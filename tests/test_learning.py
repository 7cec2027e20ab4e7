"""Test models that select their own initial centroids against simple baselines."""

import math
from itertools import islice, pairwise

import numpy as np
import pytest

from lexmast.operators import learning
from lexmast.operators.hierarchy import cluster_hierarchy
from lexmast.operators.kmeans import LloydRunner
from lexmast.operators.mixture import fit_blob_mixture
from lexmast.operators.seeding import farthest_first
from lexmast.plans import learning as plans
from lexmast.plans.towers_sql import IS_POINT, IS_SEED, ON_MAP, SEED_ID, X_Y
from lexmast.session import settings
from tests import brute_force
from tests.support import (
    SMALL_LIMITS,
    assert_same_rows,
    get_physical_plan,
    create_point_df,
    collect_sorted_rows,
    run_sql,
    create_centroid_df,
)

FINITE_XY = "isfinite(x) AND isfinite(y)"


def query_as_array(query, data_dir):
    return np.column_stack(run_sql(query, data_dir).columns)


@pytest.fixture(scope="module")
def blobs(data_dir):
    return query_as_array(
        f"SELECT x, y FROM blob_points WHERE {FINITE_XY} ORDER BY point_id", data_dir
    )


def compute_baseline_sse(points, seeds, iterations):
    steps = brute_force.lloyd(points, seeds[:, 0], seeds[:, 1:])
    return (next(islice(steps, iterations, None)).distances ** 2).sum()


def assert_cluster_metrics_match(clusters, points):
    """Assert that ``n_points`` and ``sse`` match a brute-force nearest-centroid assignment."""
    distance_matrix = brute_force.distances(points, clusters[["x", "y"]].to_numpy())
    labels = distance_matrix.argmin(axis=1)
    assert clusters["n_points"].min() > 0
    assert clusters["n_points"].tolist() == np.bincount(labels).tolist()
    assert clusters["sse"].tolist() == pytest.approx(
        np.bincount(labels, distance_matrix.min(axis=1) ** 2)
    )


def scatter(points):
    return ((points - points.mean(axis=0)) ** 2).sum() if len(points) else 0.0


def compute_within_cluster_scatter(points, centers):
    labels = brute_force.distances(points, centers).argmin(axis=1)
    return sum(scatter(points[labels == label]) for label in range(len(centers)))


def test_approx_kmeans_sse_is_close_to_fifty_iteration_baseline(spark, data_dir, blobs):
    seeds = query_as_array(
        f"SELECT center_id, x, y FROM start_centers WHERE {FINITE_XY}", data_dir
    )
    clusters = plans.approx_kmeans(spark, data_dir).orderBy("id").toPandas()
    assert_cluster_metrics_match(clusters, blobs)
    assert clusters["id"].is_unique and set(clusters["id"]) <= set(seeds[:, 0])
    assert clusters["sse"].sum() <= 1.05 * compute_baseline_sse(blobs, seeds, 50)


def test_approx_kmeans_keeps_seed_with_single_assigned_point(spark):
    points = create_point_df(spark, [(i / 1000, 0.0) for i in range(3001)])
    seeds = create_centroid_df(spark, [(1, 0, 0), (2, 5.999, 0), (3, 900, 0)])
    clusters = learning.approx_kmeans(points, seeds, 50).select("id", "x")
    assert collect_sorted_rows(clusters) == [
        pytest.approx(row, abs=0.1) for row in [(1, 0.75), (2, 2.25)]
    ]


def test_approx_kmeans_result_is_independent_of_size_limits(spark, tiny_data_dir):
    expected = collect_sorted_rows(plans.approx_kmeans(spark, tiny_data_dir))
    with settings(spark, SMALL_LIMITS):
        assert_same_rows(plans.approx_kmeans(spark, tiny_data_dir), expected)


def test_approx_kmeans_needs_few_passes_for_many_seeds(spark, blobs, monkeypatch):
    step_calls, original_step = [], LloydRunner.step
    monkeypatch.setattr(
        LloydRunner, "step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    seeds = np.column_stack([np.arange(1100), blobs[:1100]])
    input_dfs = create_point_df(spark, blobs), create_centroid_df(
        spark, [(int(seed_id), x, y) for seed_id, x, y in seeds]
    )
    clusters = learning.approx_kmeans(*input_dfs, 50).orderBy("id").toPandas()
    assert_cluster_metrics_match(clusters, blobs)
    assert (
        clusters["sse"].sum() <= 1.05 * compute_baseline_sse(blobs, seeds, 50)
        and len(step_calls) == 3
    )


def test_approx_kmeans_without_points_or_seeds(spark):
    points = create_point_df(spark, [(0, 0), (2, 0)])
    seeds = create_centroid_df(spark, [(1, 0, 0)])
    assert collect_sorted_rows(learning.approx_kmeans(points.limit(0), seeds, 50)) == []
    assert collect_sorted_rows(learning.approx_kmeans(points, seeds.limit(0), 50)) == [
        (-1, 1.0, 0.0, 2, 2.0)
    ]


def assert_fits_are_valid(fits, points, max_k):
    sse_values = []
    for k in range(2, max_k + 1):
        fit = fits[fits["k"] == k].sort_values("cluster_no")
        assert fit["cluster_no"].tolist() == list(range(1, k + 1))
        assert_cluster_metrics_match(fit, points)
        sse_values.append(sse := fit["sse"].sum())
        score = (scatter(points) - sse) * (len(points) - k) / (sse * (k - 1))
        assert fit["score"].tolist() == pytest.approx([score] * k)
        assert (
            compute_within_cluster_scatter(points, fit[["x", "y"]].to_numpy())
            > 0.995 * sse
        )
    assert fits["k"].max() == max_k and all(
        prev > curr for prev, curr in pairwise(sse_values)
    )
    assert (fits["chosen"] == (fits["score"] == fits["score"].max())).all()


def test_every_cluster_count_is_fitted_and_scored(spark, data_dir, blobs):
    assert_fits_are_valid(
        plans.choose_cluster_count(spark, data_dir).toPandas(), blobs, 12
    )


def test_cluster_count_is_less_than_distinct_point_count(spark):
    # The outliers are too few and too close together to fall into separate grid cells.
    points = np.array([(0.0, 0.0)] * 3000 + [(1e6 + i**2, 0.0) for i in range(4)])
    assert_fits_are_valid(
        learning.choose_cluster_count(create_point_df(spark, points), 12).toPandas(),
        points,
        4,
    )
    assert (
        collect_sorted_rows(
            learning.choose_cluster_count(create_point_df(spark, points[:3001]), 12)
        )
        == []
    )


def test_selects_three_well_separated_clusters_regardless_of_partitioning(spark):
    noise = np.random.default_rng(0).normal(size=(900, 2))
    points = create_point_df(
        spark, np.repeat([(0, 0), (30, 0), (0, 30)], 300, axis=0) + noise
    )
    fits = learning.choose_cluster_count(points, 5)
    assert {row.k for row in fits.where("chosen").collect()} == {3}
    assert_same_rows(fits, learning.choose_cluster_count(points.repartition(7), 5))


def test_mixture_log_likelihood_reaches_twenty_step_em_baseline(spark, data_dir, blobs):
    fit = plans.learn_blob_mixture(spark, data_dir).toPandas()
    means = fit[["mean_x", "mean_y"]].to_numpy()
    [stddev], [log_likelihood] = set(fit["deviation"]), set(fit["log_likelihood"])
    densities = brute_force.mixture_densities(
        blobs, fit["weight"].to_numpy(), means, stddev
    )
    assert sorted(fit["component"]) == list(range(1, 9)) and fit[
        "weight"
    ].sum() == pytest.approx(1)
    assert log_likelihood == pytest.approx(np.log(densities.sum(axis=1)).mean())
    assert (
        log_likelihood
        >= brute_force.mixture_log_likelihood(blobs, blobs[:8], 8.0, steps=20) - 0.005
    )


def test_mixture_recovers_overlapping_components(spark):
    true_means = np.repeat([(0.0, 0.0), (5.0, 0.0)], [6000, 2000], axis=0)
    points = create_point_df(
        spark,
        [
            *(true_means + np.random.default_rng(0).normal(0, 2, true_means.shape)),
            (math.nan, 0),
        ],
    )
    fit = (
        fit_blob_mixture(points, 2)
        .orderBy("mean_x")
        .select("weight", "mean_x", "mean_y", "deviation")
    )
    assert np.array(fit.collect()) == pytest.approx(
        np.array([(0.75, 0, 0, 2), (0.25, 5, 0, 2)]), abs=0.15
    )


def test_mixture_requires_more_distinct_points_than_components(spark):
    assert (
        collect_sorted_rows(
            fit_blob_mixture(create_point_df(spark, [(0, 0), (1, 1)] * 5), 2)
        )
        == []
    )
    skewed_points = create_point_df(
        spark, [(0.0, 0.0)] * 3000 + [(1e6 + i**2, 0.0) for i in range(3)]
    )
    assert all(
        row.deviation > 0 for row in fit_blob_mixture(skewed_points, 3).collect()
    )


def test_learned_tower_clusters_have_lower_sse_than_lte_seeded_baseline(
    spark, data_dir
):
    points = query_as_array(
        f"SELECT {X_Y} FROM towers WHERE {IS_POINT} ORDER BY row_id", data_dir
    )
    seeds = query_as_array(
        f"SELECT {SEED_ID}, {X_Y} FROM towers WHERE {IS_SEED} ORDER BY row_id LIMIT 50",
        data_dir,
    )
    assignments = (
        plans.learn_tower_clusters(spark, data_dir).orderBy("row_id").toPandas()
    )
    assigned_centers = assignments[["center_lon", "center_lat"]].to_numpy()
    centers = np.unique(assigned_centers, axis=0)
    assert len(centers) == assignments["cluster_no"].nunique() <= 50
    assert ((points - assigned_centers) ** 2).sum() == pytest.approx(
        brute_force.sum_squared_errors(points, centers)
    )
    assert brute_force.sum_squared_errors(points, centers) < compute_baseline_sse(
        points, seeds, 10
    )


def test_hierarchy_splits_are_nearly_converged(spark, data_dir):
    points = query_as_array(
        f"SELECT {X_Y} FROM towers WHERE {IS_POINT} AND {ON_MAP} ORDER BY row_id",
        data_dir,
    )
    paths = (
        plans.tower_cluster_hierarchy(spark, data_dir)
        .orderBy("row_id")
        .toPandas()["cluster_path"]
    )
    for leaf in set(paths):
        assert len(leaf) == 6 or len(np.unique(points[paths == leaf], axis=0)) == 1
    for parent in {path[:depth] for path in set(paths) for depth in range(len(path))}:
        children = [points[paths.str.startswith(parent + digit)] for digit in "01"]
        assert min(map(len, children)) > 0 and parent not in set(paths)
        means = np.array([child.mean(axis=0) for child in children])
        assert compute_within_cluster_scatter(np.vstack(children), means) >= 0.98 * sum(
            map(scatter, children)
        )


def test_filtering_by_cluster_path_keeps_physical_plan_small(spark):
    paths = cluster_hierarchy(create_point_df(spark, [(x, 0) for x in range(32)]), 5)
    subtree = paths.where("cluster_path LIKE '01%'")
    assert get_physical_plan(subtree).count("_cut") < 100
    assert sorted(row.x for row in subtree.collect()) == list(range(8, 16))


def test_hierarchy_splits_points_one_ulp_apart_but_not_duplicates(spark):
    positions = [(0.1, 0.1)] * 500 + [(0.1, math.nextafter(0.1, 0)), (None, 0)]
    leaf_counts = (
        cluster_hierarchy(create_point_df(spark, positions), 3)
        .groupBy("cluster_path")
        .count()
    )
    assert collect_sorted_rows(leaf_counts) == [("0", 1), ("1", 500)]
    assert collect_sorted_rows(
        cluster_hierarchy(create_point_df(spark, [(1, 1)]), 3)
    ) == [(0, 1.0, 1.0, "")]


def test_farthest_first_seeds_match_brute_force(spark, data_dir):
    candidates = query_as_array(
        f"SELECT row_id, {X_Y} FROM towers WHERE {IS_SEED} AND {ON_MAP} ORDER BY 1",
        data_dir,
    )
    reference_seeds = enumerate(brute_force.farthest_first(candidates[:, 1:], 50), 1)
    expected = [
        (seed_no, int(candidates[index, 0]), gap)
        for seed_no, (index, gap) in reference_seeds
    ]
    assert_same_rows(
        plans.farthest_first_seeds(spark, data_dir).select("seed_no", "row_id", "gap"),
        expected,
    )


@pytest.mark.parametrize("k", [1, 30])
def test_farthest_first_breaks_ties_by_key_and_stops_at_distinct_point_count(spark, k):
    points = np.array(
        [(x, y) for x in range(4) for y in range(4)] * 2 + [(1e6, 0)], float
    )
    seeds = (
        farthest_first(create_point_df(spark, points), "row_id", k)
        .orderBy("seed_no")
        .select("row_id", "gap")
    )
    assert [tuple(row) for row in seeds.collect()] == brute_force.farthest_first(
        points, k
    )
    assert (
        collect_sorted_rows(farthest_first(create_point_df(spark, []), "row_id", k))
        == []
    )
