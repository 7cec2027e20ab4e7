"""K-means analyses and diagnostics for the ``towers`` and ``blob_points`` tables.

Unless documented otherwise, tower clustering selects seeds in export order and runs for ten
iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.functions.geo import (
    UNIT_VECTOR_COLUMNS,
    vector_to_lon_lat,
    region_indices,
    unit_vector,
)
from lexmast.jobs.cluster_towers import (
    ResumableClustering,
    cluster_tower_table,
    refresh_centroids,
)
from lexmast.operators import diagnostics, kmeans, nearest, reports, towers
from lexmast.operators.regions import REGION
from lexmast.operators.towers import (
    NETWORK_KEY,
    as_lon_lat,
    filter_towers_on_map,
    points_to_cluster,
)
from lexmast.plans.inputs import (
    EXPORT_ORDER,
    read_blob_points,
    first_seeds,
    read_start_centers,
    read_tower_table,
)
from lexmast.session import materialize, new_scratch_path
from lexmast.sources import writers
from lexmast.sources.tables import read_table, save_table

# (k, iterations) pairs: three iteration counts at a fixed k, plus two smaller values of k.
SWEEP_SETTINGS = ((500, 10), (500, 50), (500, 250), (50, 10), (250, 10))


def assign_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest initial centroid, without training."""
    labelled = nearest.assign_nearest(
        read_blob_points(spark, data_dir), read_start_centers(spark, data_dir)
    )
    return labelled.select("point_id", "centroid", "distance")


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute centroids from the labels of each archived run in ``plot_points``."""
    labelled = reports.filter_labelled_points(
        read_table(spark, data_dir, "plot_points")
    )
    return kmeans.update_centroids(
        labelled, coords=reports.POSITION_COLUMNS, by=["run_id"]
    )


def kmeans_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means from the initial centroids and return the final centroids with cluster sizes."""
    points = read_blob_points(spark, data_dir)
    seeds = read_start_centers(spark, data_dir)
    return kmeans.kmeans(points, seeds, relabel=True).drop("weight")


def tower_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train tower centroids from 500 seeds."""
    centroids = towers.train_tower_centroids(
        read_tower_table(spark, data_dir), 500, order_by=EXPORT_ORDER
    )
    return centroids.select("id", "x", "y")


def cluster_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each non-LTE tower to a cluster, using 500 seeds."""
    return towers.cluster_towers(
        read_tower_table(spark, data_dir), 500, order_by=EXPORT_ORDER
    )


def write_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster non-LTE towers from 50 seeds, write the assignments to CSV and read them back."""
    labelled = towers.cluster_towers(
        read_tower_table(spark, data_dir), 50, order_by=EXPORT_ORDER
    )
    return writers.write_assignments(labelled, new_scratch_path(spark, "clusters"))


def cluster_towers_default_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tower job with its defaults: every LTE tower is a seed, so k grows with the data."""
    return cluster_tower_table(
        read_tower_table(spark, data_dir), new_scratch_path(spark, "clusters")
    )


def cluster_network_towers(
    spark: SparkSession, data_dir: str, mnc: str = "12,77"
) -> DataFrame:
    """Run the tower job on the networks selected by ``mnc``, with 250 seeds from those networks."""
    output_path = new_scratch_path(spark, "clusters")
    return cluster_tower_table(
        read_tower_table(spark, data_dir),
        output_path,
        mnc=mnc,
        k=250,
        order_by=EXPORT_ORDER,
    )


def cluster_towers_resumed(
    spark: SparkSession, data_dir: str, stop_after: int = 3
) -> DataFrame:
    """Train centroids from 500 seeds for 50 iterations, stopping and resuming from a checkpoint."""
    job = ResumableClustering(k=500, iterations=50, order_by=EXPORT_ORDER)
    paths = new_scratch_path(spark, "saves"), new_scratch_path(spark, "clusters")
    job.run(read_tower_table(spark, data_dir), *paths, stop_after=stop_after)
    return job.run(read_tower_table(spark, data_dir), *paths)


def cluster_towers_per_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each network independently from its first 50 seeds, sharing passes over the data."""
    towers_df = read_tower_table(spark, data_dir).dropna(subset=list(NETWORK_KEY))
    labelled = towers.cluster_towers(
        towers_df, 50, order_by=EXPORT_ORDER, by=NETWORK_KEY, keep=["row_id"]
    )
    return labelled.drop("lon", "lat")


def cluster_towers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each one-degree region independently, using all of its LTE towers as seeds."""
    towers_df = filter_towers_on_map(read_tower_table(spark, data_dir)).withColumns(
        region_indices(1)
    )
    return towers.cluster_towers(towers_df, by=REGION, keep=["row_id"]).drop(
        "lon", "lat"
    )


def kmeans_weighted_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train centroids from 500 seeds, weighting each tower by its measurement count."""
    towers_df = read_tower_table(spark, data_dir)
    points = points_to_cluster(
        towers_df, [F.greatest("samples", F.lit(1)).alias("samples")]
    )
    return as_lon_lat(
        kmeans.weighted_kmeans(points, first_seeds(towers_df, 500), "samples")
    )


def kmeans_great_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train centroids from 50 seeds by great-circle distance, so clusters can span the date line."""
    towers_df = filter_towers_on_map(read_tower_table(spark, data_dir))
    vector_cols = unit_vector("x", "y")
    points, seeds = (
        df.withColumns(vector_cols)
        for df in (points_to_cluster(towers_df), first_seeds(towers_df, 50))
    )
    centroids = kmeans.kmeans(
        points, seeds, coords=UNIT_VECTOR_COLUMNS, on_globe=True, relabel=True
    )
    return as_lon_lat(centroids.withColumns(vector_to_lon_lat())).select(
        "centroid", "lon", "lat", "n_points"
    )


def recluster_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the tower centroids, then refresh them for five iterations on the updated towers."""
    model_path = new_scratch_path(spark, "centroids")
    output_path = new_scratch_path(spark, "refreshed")
    save_table(tower_centroids(spark, data_dir), model_path)
    updates = read_table(spark, data_dir, "tower_updates")
    refreshed = refresh_centroids(
        read_tower_table(spark, data_dir), updates, model_path, output_path, 5
    )
    return as_lon_lat(refreshed).drop("weight")


def cluster_border_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towers whose second-nearest centroid is almost as close as the nearest (500 seeds)."""
    points = points_to_cluster(read_tower_table(spark, data_dir), ["row_id"])
    centroids = tower_centroids(spark, data_dir)
    return reports.border_points(points, centroids, ratio=1.25).drop("x", "y")


def cluster_radio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize radio types, networks and measurements per cluster, using 500 seeds."""
    keep = ["radio", *NETWORK_KEY, "samples"]
    return reports.radio_mix(
        towers.cluster_towers(
            read_tower_table(spark, data_dir), 500, order_by=EXPORT_ORDER, keep=keep
        )
    )


def seed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each of 500 seeds is from its final centroid, or when its cluster emptied."""
    towers_df = read_tower_table(spark, data_dir)
    drift_df = diagnostics.seed_drift(
        points_to_cluster(towers_df), first_seeds(towers_df, 500).drop("seed_no")
    )
    return as_lon_lat(drift_df.drop("x", "y"))


def kmeans_convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error and label changes for each of 50 iterations, using 500 seeds."""
    towers_df = read_tower_table(spark, data_dir)
    return diagnostics.convergence_trace(
        points_to_cluster(towers_df), first_seeds(towers_df, 500), 50
    )


def kmeans_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train centroids from 250 seeds until the labels converge, for at most 250 iterations."""
    towers_df = read_tower_table(spark, data_dir)
    return as_lon_lat(
        diagnostics.kmeans_until_stable(
            points_to_cluster(towers_df), first_seeds(towers_df, 250), 250
        )
    )


def kmeans_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate tower clustering quality for each hyperparameter pair in ``SWEEP_SETTINGS``."""
    towers_df = read_tower_table(spark, data_dir)
    seeds = first_seeds(towers_df, max(k for k, _ in SWEEP_SETTINGS))
    return diagnostics.sweep_settings(
        points_to_cluster(towers_df), seeds, SWEEP_SETTINGS
    )


def kmeans_seed_sensitivity(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score eight k-means runs with different sets of 50 seeds, and save the best centroids."""
    towers_df = read_tower_table(spark, data_dir)
    k = 50
    n_trials = 8
    seeds = materialize(first_seeds(towers_df, k * n_trials))
    scores, best_centroids = diagnostics.run_seed_trials(
        points_to_cluster(towers_df), seeds, k, n_trials
    )
    if best_centroids is not None:
        save_table(best_centroids, model_path or new_scratch_path(spark, "centroids"))
    return scores
