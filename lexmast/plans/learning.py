"""Clustering models for ``towers`` and ``blob_points`` with automatic initialization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmast.operators import learning
from lexmast.operators.hierarchy import cluster_hierarchy
from lexmast.operators.joins import lookup_join
from lexmast.operators.mixture import fit_blob_mixture
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.seeding import farthest_first
from lexmast.operators.towers import (
    filter_towers_on_map,
    points_to_cluster,
    seed_towers,
    towers_to_centroids,
)
from lexmast.plans.inputs import (
    read_blob_points,
    first_seeds,
    read_start_centers,
    read_tower_table,
)


def approx_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50 k-means iterations from the initial centroids in a few passes."""
    return learning.approx_kmeans(
        read_blob_points(spark, data_dir),
        read_start_centers(spark, data_dir),
        iterations=50,
    )


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and score models with 2 to 12 clusters to select the best k."""
    return learning.choose_cluster_count(read_blob_points(spark, data_dir), max_k=12)


def learn_blob_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an eight-component Gaussian mixture and return its means, weights and spread."""
    return fit_blob_mixture(read_blob_points(spark, data_dir), k=8)


def learn_tower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign non-LTE towers to 50 learned centroids that fit no worse than LTE-seeded ones."""
    towers_df = read_tower_table(spark, data_dir)
    points_df = points_to_cluster(towers_df, ["row_id"])
    centroids_df = learning.learn_centroids(
        points_df, 50, rival_seeds=first_seeds(towers_df, 50)
    )
    assignments_df = (
        assign_nearest(points_df, centroids_df)
        .select("row_id", "centroid")
        .toDF("row_id", "cluster_no")
    )
    return lookup_join(
        assignments_df,
        centroids_df.toDF("cluster_no", "center_lon", "center_lat"),
        ["cluster_no"],
    )


def tower_cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-LTE tower's path through a six-level hierarchy of 2 to 64 clusters."""
    points_df = points_to_cluster(
        filter_towers_on_map(read_tower_table(spark, data_dir)), ["row_id"]
    )
    return cluster_hierarchy(points_df, depth=6).drop("x", "y")


def farthest_first_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 50 LTE seeds spread across the map using farthest-first traversal."""
    candidates_df = towers_to_centroids(
        seed_towers(filter_towers_on_map(read_tower_table(spark, data_dir))), ["row_id"]
    )
    return farthest_first(candidates_df, "row_id", 50).select(
        "seed_no", "row_id", "id", "x", "y", "gap"
    )
