"""K-means diagnostics: convergence tracking, parameter sweeps and seed sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import planar_distance
from lexmast.operators.joins import lookup_join
from lexmast.operators.kmeans import (
    DEFAULT_ITERATIONS,
    LloydRunner,
    KMeansModel,
    require_positive,
)
from lexmast.operators.point_cache import PointCache
from lexmast.session import create_small_df


def convergence_trace(
    points: DataFrame, seeds: DataFrame, iterations: int
) -> DataFrame:
    """Return the cluster count, SSE and number of reassigned points for each iteration."""
    require_positive(iterations=iterations)
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        rows = [
            (model.iteration, model.n_clusters, model.sse, model.n_changed)
            for model in runner.history(
                runner.start(seeds), iterations, count_changes=True
            )
            if model.n_clusters
        ]
    return create_small_df(
        cache.spark, rows, "round_no int, n_clusters long, sse double, n_changed long"
    )


def kmeans_until_stable(
    points: DataFrame, seeds: DataFrame, max_iterations: int
) -> DataFrame:
    """Run k-means until no point changes label or ``max_iterations`` is reached.

    Returns:
        The centroids with their ``n_points``, the number of iterations run (``rounds_run``), and
        whether the run converged (``stable``).
    """
    require_positive(max_iterations=max_iterations)
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        [model] = runner.step([runner.start(seeds)])
        while model.n_changed != 0 and model.iteration < max_iterations:
            [next_model] = runner.step([model])
            # Comparing labels needs a second search, so defer it until cluster sizes stop changing.
            if next_model.n_changed is None and _sizes_unchanged(runner, next_model):
                [next_model] = runner.step([model], count_changes=True)
            model = next_model
    return runner.frame(model.centroids).select(
        "id",
        *cache.coords,
        "n_points",
        F.lit(model.iteration).alias("rounds_run"),
        F.lit(model.n_changed == 0).alias("stable"),
    )


def _sizes_unchanged(runner: LloydRunner, model: KMeansModel) -> bool:
    new, old = (
        table.select(["id", "n_points"]) for table in (model.centroids, model.previous)
    )
    if isinstance(new, pa.Table) and isinstance(old, pa.Table):
        return new.equals(old)
    return runner.frame(new).exceptAll(runner.frame(old)).isEmpty()


def sweep_settings(
    points: DataFrame, seeds: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Score the final cluster assignment for each (k, iterations) setting.

    Each setting starts from the seeds whose ``seed_no`` is at most k. All settings share the same
    passes over the points, and settings with the same k also share their iterations.
    """
    for k, iterations in settings:
        require_positive(k=k, iterations=iterations)
    k_values = sorted({k for k, _ in settings})
    seeds_by_k = seeds.withColumn("k", F.explode(F.lit(k_values))).where(
        F.col("seed_no") <= F.col("k")
    )
    pending, rows = set(settings), []
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        models = dict(zip(k_values, runner.start_variants(seeds_by_k, "k", k_values)))
        while pending:
            active_ks = sorted({k for k, _ in pending})
            models = dict(zip(active_ks, runner.step([models[k] for k in active_ks])))
            for k, model in models.items():
                if (setting := (k, model.iteration - 1)) in pending:
                    pending.remove(setting)
                    rows.append(
                        (*setting, model.n_clusters, model.largest, model.sse or 0.0)
                    )
    schema = "k int, iterations int, n_clusters long, largest_cluster long, sse double"
    return create_small_df(cache.spark, rows, schema)


class SeedTrialResults(NamedTuple):
    scores: DataFrame
    best_centroids: DataFrame | None


def run_seed_trials(
    points: DataFrame,
    seeds: DataFrame,
    k: int,
    trials: int,
    iterations: int = DEFAULT_ITERATIONS,
) -> SeedTrialResults:
    """Run k-means from several seed sets in shared passes and select the lowest-SSE trial.

    Trial 1 uses the seeds with ``seed_no`` 1 to ``k``, trial 2 the next ``k``, and so on. Trials
    without seeds or points are not scored.
    """
    require_positive(k=k, trials=trials, iterations=iterations)
    n_seeds = seeds.count()
    trial_ids = [trial for trial in range(1, trials + 1) if (trial - 1) * k < n_seeds]
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        initial_models = runner.start_variants(
            seeds.withColumn("trial", F.ceil(F.col("seed_no") / k)), "trial", trial_ids
        )
        final_models = dict(
            zip(trial_ids, runner.advance(initial_models, iterations + 1))
        )
    scored = {
        trial: model for trial, model in final_models.items() if model.sse is not None
    }
    best = min(scored, key=lambda trial: scored[trial].sse, default=None)
    rows = [
        (trial, model.n_clusters, model.sse, trial == best)
        for trial, model in scored.items()
    ]
    return SeedTrialResults(
        create_small_df(
            cache.spark, rows, "trial int, n_clusters long, sse double, is_best boolean"
        ),
        runner.labelling(scored[best]) if scored else None,
    )


def seed_drift(
    points: DataFrame, seeds: DataFrame, iterations: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Annotate each seed with the drift and final size of its cluster.

    Adds ``drift``, the distance to the final centroid with the same id; ``n_points``, the final
    cluster size; and ``lost_in_round``, the first iteration in which the cluster was empty, if any.
    """
    require_positive(iterations=iterations)
    with PointCache(points) as cache:
        runner = LloydRunner(cache)
        *models, relabelled = runner.history(runner.start(seeds), iterations + 1)
    active_ids = reduce(
        DataFrame.union,
        (runner.frame(model.centroids.select(["id"])) for model in models),
    )
    final = runner.labelling(relabelled).select(
        "id", F.struct("x", "y").alias("_final"), "n_points"
    )
    cluster_stats = (
        active_ids.groupBy("id")
        .agg(F.count("*").alias("_lived"))
        .join(final, "id", "left")
    )
    active_iterations = F.coalesce("_lived", F.lit(0)).cast("int")
    return lookup_join(seeds, cluster_stats, ["id"], "left").select(
        *seeds.columns,
        planar_distance("x", "y", "_final.x", "_final.y").alias("drift"),
        F.coalesce("n_points", F.lit(0)).alias("n_points"),
        F.when(active_iterations < iterations, active_iterations + 1).alias(
            "lost_in_round"
        ),
    )
