"""File-based jobs over a data directory's raw file archives, or generated data of matching size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.jobs import cluster_towers, exports, plots, points
from lexmast.plans.inputs import read_blob_points
from lexmast.session import new_scratch_path
from lexmast.sources.readers import read_centroids, read_points
from lexmast.sources.tables import table_path
from lexmast.sources.writers import CENTERS_FOLDER, POINTS_FOLDER

_NUM_BLOBS = 8


def cluster_tower_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tower job end to end: parse raw exports, cluster from 500 seeds and write CSV."""
    path = table_path(data_dir, "tower_csv_lines")
    return cluster_towers.cluster_tower_files(
        spark, path, new_scratch_path(spark, "clusters"), k=500
    )


def validate_tower_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which raw exports would fail strict parsing, and on which line."""
    return exports.validate_tower_exports(
        spark, table_path(data_dir, "tower_csv_lines")
    )


def load_tower_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records from the raw exports into a typed table and return it."""
    path = table_path(data_dir, "tower_csv_lines")
    return exports.load_tower_exports(
        spark, path, new_scratch_path(spark, "loaded-towers")
    ).good


def cluster_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point in the raw point files to a cluster, seeding from the raw centres file."""
    input_paths = (
        table_path(data_dir, name) for name in ("point_lines", "center_lines")
    )
    return points.cluster_point_files(
        spark, *input_paths, new_scratch_path(spark, "clusters")
    )


def plot_cluster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a coloured plot grid for each raw cluster file."""
    return plots.plot_cluster_files(
        spark, table_path(data_dir, "plot_csv_lines"), new_scratch_path(spark, "grids")
    )


def generate_point_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an eight-blob dataset the size of ``blob_points`` and return its records."""
    files = _generate_blob_files(spark, data_dir)
    return _union_file_lines(
        files.points.toDF("seq", "x", "y"), files.centers.toDF("seq", "x", "y")
    )


def generate_and_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and cluster blob files, returning labelled points and the seeds with their ids."""
    files = _generate_blob_files(spark, data_dir)
    parsed = read_points(spark, files.points_path)
    seeds = read_centroids(spark, files.centers_path)
    labelled_df = points.cluster_point_records(
        parsed, seeds, new_scratch_path(spark, "clusters")
    )
    return _union_file_lines(
        labelled_df.select("x", "y", "centroid"), seeds.good.select("x", "y", "id")
    )


def _generate_blob_files(spark: SparkSession, data_dir: str) -> points.PointFiles:
    return points.generate_point_files(
        spark, read_blob_points(spark, data_dir).count(), _NUM_BLOBS
    )


def _union_file_lines(points_df: DataFrame, centers_df: DataFrame) -> DataFrame:
    tagged_points_df = points_df.select(F.lit(POINTS_FOLDER).alias("file_name"), "*")
    return tagged_points_df.union(centers_df.select(F.lit(CENTERS_FOLDER), "*"))
