"""Summaries, metrics and plots of the archived clustering runs in ``plot_points``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmast.jobs import plots
from lexmast.operators import map_colors, outlines, plotting, reports
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import new_scratch_path
from lexmast.sources.tables import read_table

_RUN_KEY = ["run_id"]


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's size, centroid and bounding box."""
    return reports.cluster_summary(_read_runs(spark, data_dir), _RUN_KEY)


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely coordinate errors: towers more than three RMS radii from their centroid."""
    return reports.cluster_outliers(_read_runs(spark, data_dir), _RUN_KEY, radii=3)


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii containing 50%, 90% and 99% of each cluster's points."""
    return reports.cluster_radii(
        _read_runs(spark, data_dir), _RUN_KEY, percents=(50, 90, 99)
    )


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's centroid-based silhouette score within its run."""
    return reports.cluster_silhouette(_read_runs(spark, data_dir), _RUN_KEY)


def compare_cluster_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index between consecutive runs over their shared towers."""
    return reports.compare_consecutive_runs(_read_runs(spark, data_dir))


def cluster_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of each cluster's convex hull."""
    return outlines.cluster_outlines(
        repartition_if_small(_read_runs(spark, data_dir)), _RUN_KEY
    )


def cluster_plot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count towers per cluster and 1/64-degree grid cell, assigning colours in cluster id order."""
    return plotting.cluster_plot_grid(_read_runs(spark, data_dir), 1 / 64, _RUN_KEY)


def color_touching_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cluster the colour least used by its adjacent clusters."""
    return map_colors.color_touching_clusters(
        _read_runs(spark, data_dir), _RUN_KEY, "line_no"
    )


def plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 towers per cluster so small clusters stay visible in a scatter plot."""
    return plotting.sample_clusters(
        _read_runs(spark, data_dir), "line_no", _RUN_KEY, size=100
    )


def plot_zoom_levels(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write and return the tiles of a zoomable cluster map for each run."""
    return plots.write_zoom_tiles(
        _read_runs(spark, data_dir),
        output_path or new_scratch_path(spark, "tiles"),
        _RUN_KEY,
    )


def render_cluster_map(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Render each run as a PNG and list the files with their bounding boxes."""
    output_path = output_path or new_scratch_path(spark, "pictures")
    return plots.render_images(
        _read_runs(spark, data_dir), "run_id", output_path, color_order="line_no"
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plot_points")
