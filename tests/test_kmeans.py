import math
import pickle
from collections import Counter
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lexmast.functions.geo import UNIT_VECTOR_COLUMNS, vector_to_lon_lat, unit_vector
from lexmast.kernels.kdtree import TREE_EXPANSION
from lexmast.kernels.tally import ClusterAggregator
from lexmast.operators import diagnostics
from lexmast.operators.grouped_kmeans import kmeans_by_group
from lexmast.operators.kmeans import LloydRunner, kmeans, weighted_kmeans
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.point_cache import PointCache
from lexmast.plans import clustering
from lexmast.plans.towers_sql import IS_POINT, IS_SEED, ON_MAP, SEED_ID, X_Y
from lexmast.session import MAX_BROADCAST_BYTES, settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_point_df,
    collect_sorted_rows,
    run_sql,
    create_centroid_df,
)

# Each case: point x values, seeds (id, x), iterations, expected centroids and expected labels.
COLLINEAR_CASES = {
    "basic": (
        [0, 2, 10, 12],
        [(1, 0), (2, 10)],
        1,
        [(1, 1.0), (2, 11.0)],
        [1, 1, 2, 2],
    ),
    "empty cluster vanishes": ([0, 2], [(1, 0), (2, 100)], 1, [(1, 1.0)], [1, 1]),
    "shared id merges": (
        [0, 10, 7],
        [(7, 0), (7, 10), (8, 7)],
        1,
        [(7, 5.0), (8, 7.0)],
        [7, 8, 8],
    ),
    "tie goes to lowest id": ([0], [(5, -1), (3, 1)], 1, [(3, 0.0)], [3]),
    "no seeds": ([0, 2], [], 1, [(-1, 1.0)], [-1, -1]),
    "no points": ([], [(1, 0)], 1, [], []),
    "last pass relabels": (
        [0, 2, 10],
        [(1, 0), (2, 3)],
        1,
        [(1, 0.0), (2, 6.0)],
        [1, 1, 2],
    ),
    "second iteration": (
        [0, 2, 10],
        [(1, 0), (2, 3)],
        2,
        [(1, 1.0), (2, 10.0)],
        [1, 1, 2],
    ),
    "odd rows": (
        [4, None, math.nan, math.inf],
        [(1, 0), (2, None)],
        1,
        [(1, 4.0)],
        [1, -1, -1, -1],
    ),
}


@pytest.mark.parametrize("case", COLLINEAR_CASES)
def test_kmeans_on_collinear_points(spark, either_path, case):
    xs, seeds, iterations, expected_centroids, expected_labels = COLLINEAR_CASES[case]
    points = create_point_df(spark, [(x, 0) for x in xs])
    centroids = kmeans(
        points, create_centroid_df(spark, [(*seed, 0) for seed in seeds]), iterations
    )
    assert_same_rows(centroids.select("id", "x"), expected_centroids)
    assert_same_rows(
        assign_nearest(points, centroids).select("row_id", "centroid"),
        list(enumerate(expected_labels)),
    )


def test_iterations_must_be_positive(spark):
    with pytest.raises(ValueError, match="iterations"):
        kmeans(create_point_df(spark, []), create_centroid_df(spark, []), 0)


def build_clustered_case(spark, n_seeds=60):
    """Return points, seeds with some duplicate IDs, and their brute-force Lloyd iterations."""
    points = brute_force.generate_clustered_points(5, 600)
    ids = np.arange(n_seeds) % 50
    seeds = create_centroid_df(spark, [(int(i), *p) for i, p in zip(ids, points)])
    return (
        create_point_df(spark, points),
        seeds,
        brute_force.lloyd(points, ids, points[:n_seeds]),
    )


def build_centroid_rows(iteration, labels=None):
    cluster_sizes = Counter((iteration.labels if labels is None else labels).tolist())
    return [
        (i, *center, cluster_sizes[i])
        for i, center in zip(iteration.ids.tolist(), iteration.centers.tolist())
    ]


def test_switches_to_broadcast_when_centroids_fit_threshold(spark):
    points, seeds, reference_steps = build_clustered_case(spark)
    with settings(spark, {MAX_BROADCAST_BYTES: str(24 * 55 * TREE_EXPANSION)}):
        centroids = kmeans(points, seeds, 3)
    assert_same_rows(
        centroids.drop("weight"),
        build_centroid_rows(next(islice(reference_steps, 2, None))),
    )


@pytest.mark.parametrize("k", [4096, 4097, 6000])
def test_serialized_index_fits_broadcast_size_estimate(k):
    centroids = pa.table(
        [np.arange(k), *np.random.default_rng(0).random((2, k))], ["id", "x", "y"]
    )
    assert (
        len(pickle.dumps(ClusterAggregator(centroids, ["x", "y"], [])))
        <= TREE_EXPANSION * centroids.nbytes
    )


def test_evicted_cache_blocks_are_recomputed(spark, either_path):
    points, seeds, reference_steps = build_clustered_case(spark)
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        models = runner.step([runner.start(seeds)])
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        [model] = runner.step(models)
    centroids = runner.frame(model.centroids).drop("weight", "sse")
    assert_same_rows(
        centroids, build_centroid_rows(next(islice(reference_steps, 1, None)))
    )


def test_task_retries_do_not_affect_results(spark, either_path):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
            raise OSError("executor lost")

    points, seeds, reference_steps = build_clustered_case(spark)
    points = points.mapInArrow(fail_first_attempt, points.schema)
    assignments = assign_nearest(points, kmeans(points, seeds, 1)).select(
        "row_id", "centroid"
    )
    assert_same_rows(
        assignments,
        list(enumerate(next(islice(reference_steps, 1, None)).labels.tolist())),
    )


def test_partial_sums_can_be_aggregated_on_executors(spark):
    points, seeds, reference_steps = build_clustered_case(spark)
    with settings(spark, {MAX_BROADCAST_BYTES: str(2000 * TREE_EXPANSION)}):
        centroids = kmeans(points.repartition(7), seeds, 2)
    assert_same_rows(
        centroids.drop("weight"),
        build_centroid_rows(next(islice(reference_steps, 1, None))),
    )


def test_early_stopping_matches_full_run_and_unpersists_cache(spark):
    points = create_point_df(spark, [(0, 0), (2, 0), (10, 0)])
    seeds = create_centroid_df(spark, [(1, 0, 0), (2, 3, 0)])
    n_cached_rdds = len(spark.sparkContext._jsc.getPersistentRDDs())
    full_run = kmeans(points, seeds, 6, skip_settled=False)
    assert collect_sorted_rows(kmeans(points, seeds, 100_000)) == collect_sorted_rows(
        full_run
    )
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == n_cached_rdds


def test_early_stopping_with_distributed_centroids(spark, beyond_limits):
    points = create_point_df(spark, [(0, 0), (2, 0)])
    seeds = create_centroid_df(spark, [(1, 1, 0)])
    assert collect_sorted_rows(kmeans(points, seeds, 100_000)) == [
        (1, 1.0, 0.0, 2, 2.0)
    ]


def test_centroids_are_weighted_means(spark, either_path):
    points = create_point_df(spark, [(0, 0), (8, 4), (50, 50)]).withColumn(
        "w", F.col("row_id") * 2 + 1
    )
    centroids = kmeans(
        points,
        create_centroid_df(spark, [(1, 0, 0), (2, 40, 40)]),
        1,
        weight="w",
        relabel=True,
    )
    assert_same_rows(centroids, [(1, 6.0, 3.0, 2, 4.0), (2, 50.0, 50.0, 1, 5.0)])


def test_integer_weights_are_summed_without_precision_loss(spark):
    points = create_point_df(spark, [(0, 0), (0, 0)]).withColumn(
        "w", F.col("row_id") * (2**53 - 1) + 1
    )
    centroids = weighted_kmeans(points, create_centroid_df(spark, [(1, 0, 0)]), "w", 1)
    assert collect_sorted_rows(centroids) == [(1, 0.0, 0.0, 2, 2**53 + 1)]


def test_groups_are_clustered_independently(spark, either_path):
    points = create_point_df(spark, [(x, 0) for x in (0, 1, 2, 4, 5, 8)])
    points = points.withColumn("g", F.col("row_id") % 3)
    seeds = create_centroid_df(spark, [(9, 0, 0), (9, 1, 0)]).withColumn(
        "g", F.col("x").cast("long")
    )
    assert_same_rows(
        kmeans(points, seeds, 2, by=["g"]).select("g", "id", "x"),
        [(0, 9, 2.0), (1, 9, 3.0)],
    )


def test_kmeans_by_group_matches_distributed_kmeans_on_skewed_groups(spark):
    points, seeds, _ = build_clustered_case(spark)
    # Group 0 is a hot key with a third of the rows. Some groups have only points or only seeds.
    points = points.withColumn(
        "g", F.expr("if(row_id % 3 = 0, 0, nullif(row_id % 40, 7))")
    )
    seeds = seeds.withColumn(
        "g", F.expr("bigint(if(id % 3 = 0, 0, nullif(id div 2 * 3 + 1, 7)))")
    )
    assert_same_rows(
        kmeans_by_group(points, seeds, 3, ["g"]), kmeans(points, seeds, 3, by=["g"])
    )


def test_spherical_kmeans_clusters_across_antimeridian(spark, either_path):
    points = create_point_df(spark, [(179, 0), (-177, 0), (100, 0)]).withColumns(
        unit_vector("x", "y")
    )
    seeds = create_centroid_df(spark, [(1, 170, 0), (2, 90, 0)]).withColumns(
        unit_vector("x", "y")
    )
    centroids = kmeans(
        points, seeds, 2, coords=UNIT_VECTOR_COLUMNS, on_globe=True
    ).withColumns(vector_to_lon_lat())
    assert_same_rows(
        centroids.select("id", "lon", "n_points"), [(1, -179.0, 2), (2, 100.0, 1)]
    )


def build_trace_rows(iterations):
    label_changes = [None] + [
        int((prev.labels != curr.labels).sum()) for prev, curr in pairwise(iterations)
    ]
    return [
        (iteration_no, len(step.ids), float((step.distances**2).sum()), n_changed)
        for iteration_no, (step, n_changed) in enumerate(
            zip(iterations, label_changes), 1
        )
    ]


def test_convergence_trace_counts_label_changes(spark, either_path):
    points, seeds, reference_steps = build_clustered_case(spark)
    assert_same_rows(
        diagnostics.convergence_trace(points, seeds, 3),
        build_trace_rows(list(islice(reference_steps, 3))),
    )


def test_stops_at_convergence_or_max_iterations(spark, either_path):
    points = create_point_df(spark, [(0, 0), (2, 0), (10, 0)])
    seeds = create_centroid_df(spark, [(1, 0, 0), (2, 3, 0)])
    for max_iterations, expected in ((9, (3, True)), (2, (2, False))):
        result = diagnostics.kmeans_until_stable(points, seeds, max_iterations)
        assert_same_rows(
            result, [(1, 1.0, 0.0, 2, *expected), (2, 10.0, 0.0, 1, *expected)]
        )


def test_diagnostics_without_points_or_seeds(spark):
    empty_points = create_point_df(spark, [])
    single_point = create_point_df(spark, [(1, 1)])
    seeds = create_centroid_df(spark, [(1, 0, 0)]).withColumn("seed_no", F.lit(1))
    assert (
        collect_sorted_rows(diagnostics.convergence_trace(empty_points, seeds, 3)) == []
    )
    assert collect_sorted_rows(
        diagnostics.sweep_settings(empty_points, seeds, [(5, 2)])
    ) == [(5, 2, 0, 0, 0.0)]
    assert diagnostics.run_seed_trials(empty_points, seeds, 1, 2).best_centroids is None
    drift = diagnostics.seed_drift(empty_points, seeds)
    assert collect_sorted_rows(drift.drop("x", "y", "seed_no")) == [(1, None, 0, 1)]
    unseeded_trace = diagnostics.convergence_trace(single_point, seeds.limit(0), 2)
    assert collect_sorted_rows(unseeded_trace) == [(1, 1, None, None), (2, 1, 0.0, 0)]


def run_reference_tower_kmeans(data_dir, k, predicate="true", **metric_kwargs):
    """Run brute-force k-means on the towers until no label changes and return every iteration."""
    points = run_sql(
        f"SELECT {X_Y} FROM towers WHERE {IS_POINT} AND {predicate}", data_dir
    )
    seed_query = f"""
    SELECT {SEED_ID}, {X_Y} FROM towers WHERE {IS_SEED} AND {predicate} ORDER BY row_id LIMIT {k}
    """
    ids, *seed_coords = run_sql(seed_query, data_dir).columns
    steps = []
    for step in brute_force.lloyd(
        np.column_stack(points.columns),
        ids.to_numpy(),
        np.column_stack(seed_coords),
        **metric_kwargs,
    ):
        steps.append(step)
        if len(steps) > 1 and np.array_equal(step.labels, steps[-2].labels):
            return steps


def first(steps, count):
    return (steps + steps[-1:] * count)[:count]


def test_tower_trace_and_sweep_match_brute_force(spark, data_dir):
    steps_by_k = {k: run_reference_tower_kmeans(data_dir, k) for k in (50, 250, 500)}
    assert_same_rows(
        clustering.kmeans_convergence_trace(spark, data_dir),
        build_trace_rows(first(steps_by_k[500], 50)),
    )
    expected = []
    for k, iterations in clustering.SWEEP_SETTINGS:
        final_step = first(steps_by_k[k], iterations + 1)[-1]
        max_cluster_size = max(Counter(final_step.labels.tolist()).values())
        expected.append(
            (
                k,
                iterations,
                len(final_step.ids),
                max_cluster_size,
                float((final_step.distances**2).sum()),
            )
        )
    assert_same_rows(clustering.kmeans_settings_sweep(spark, data_dir), expected)


def test_converged_tower_kmeans_matches_brute_force(spark, data_dir):
    steps = run_reference_tower_kmeans(data_dir, 250)
    expected = [(*row, len(steps), True) for row in build_centroid_rows(steps[-1])]
    assert_same_rows(clustering.kmeans_until_stable(spark, data_dir), expected)


def test_great_circle_tower_kmeans_matches_haversine_brute_force(spark, data_dir):
    steps = run_reference_tower_kmeans(
        data_dir,
        50,
        ON_MAP,
        measure=brute_force.metres,
        mean=brute_force.mean_direction,
    )
    *_, last_training_step, relabel_step = first(steps, 11)
    assert_same_rows(
        clustering.kmeans_great_circle(spark, data_dir),
        build_centroid_rows(last_training_step, relabel_step.labels),
    )


def test_seed_sensitivity_saves_lowest_sse_trial(spark, tiny_data_dir, tmp_path):
    scores = clustering.kmeans_seed_sensitivity(
        spark, tiny_data_dir, str(tmp_path / "best")
    ).collect()
    [best_trial] = [row for row in scores if row.is_best]
    saved_centroids = spark.read.parquet(str(tmp_path / "best"))
    assert best_trial.sse == min(row.sse for row in scores)
    assert saved_centroids.agg(F.sum("sse")).first()[0] == pytest.approx(best_trial.sse)
