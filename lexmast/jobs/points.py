"""Generate point files, and cluster point files using a file of initial centroids."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import format_two_decimals
from lexmast.operators.generate import BlobGenerator
from lexmast.operators.kmeans import DEFAULT_ITERATIONS, kmeans, require_positive
from lexmast.operators.nearest import assign_nearest
from lexmast.session import new_scratch_path
from lexmast.sources.readers import ParsedRecords, read_centroids, read_points
from lexmast.sources.storage import validate_output_path
from lexmast.sources.writers import (
    CENTERS_FOLDER,
    POINTS_FOLDER,
    write_csv,
    write_generated,
    write_rejects,
)


class PointFiles(NamedTuple):
    """Paths and rows of a generated dataset, rounded to two decimals to match the written files."""

    points_path: str
    centers_path: str
    points: DataFrame
    centers: DataFrame


def generate_point_files(
    spark: SparkSession,
    points: int,
    k: int,
    output_path: str | None = None,
    *,
    stddev: float = BlobGenerator.stddev,
    value_range: float = BlobGenerator.value_range,
    seed: int = BlobGenerator.seed,
) -> PointFiles:
    """Write ``points`` points in ``k`` blobs and ``k`` initial centroids, overwriting prior output.

    The output path defaults to a new scratch directory under the shared directory.
    """
    if points < 0:
        raise ValueError(f"cannot generate {points} points")
    generator = BlobGenerator(k, stddev, value_range, seed)
    output_dir = output_path or new_scratch_path(spark, "generated")
    tables = generator.points(spark, points), generator.centers(spark)
    write_generated(*tables, output_dir)
    rounded_cols = {
        axis: format_two_decimals(axis).cast("double") for axis in PLANAR_COLUMNS
    }
    rounded_tables = (df.withColumns(rounded_cols) for df in tables)
    return PointFiles(
        f"{output_dir}/{POINTS_FOLDER}",
        f"{output_dir}/{CENTERS_FOLDER}",
        *rounded_tables,
    )


def cluster_point_files(
    spark: SparkSession,
    points_path: str,
    centroids_path: str,
    output_path: str,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster "x y" files from the seeds in "id x y" files, and write "centroid,x,y" as CSV.

    Bad lines of either input are set aside in the output's ``_rejects`` folder.
    """
    require_positive(iterations=iterations)
    validate_output_path(spark, output_path, points_path, centroids_path)
    points = read_points(spark, points_path)
    seeds = read_centroids(spark, centroids_path)
    return cluster_point_records(points, seeds, output_path, iterations)


def cluster_point_records(
    points: ParsedRecords,
    seeds: ParsedRecords,
    output_path: str,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster parsed points from the given seeds, and write the assignments and rejected lines."""
    coordinates = points.good.select(*PLANAR_COLUMNS)
    assignments = assign_nearest(
        coordinates, kmeans(coordinates, seeds.good, iterations)
    )
    output_df = write_csv(assignments.select("centroid", *PLANAR_COLUMNS), output_path)
    write_rejects(output_path, points=points.rejects, centroids=seeds.rejects)
    return output_df
