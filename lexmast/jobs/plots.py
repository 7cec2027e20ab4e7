"""Build plot grids, map tiles and images from clustering output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.operators.plotting import (
    Viewport,
    cluster_plot_grid,
    render_pictures,
    zoom_tiles,
)
from lexmast.operators.reports import filter_labelled_points
from lexmast.session import create_small_df
from lexmast.sources.readers import read_assignments
from lexmast.sources.storage import StoragePath, validate_output_path
from lexmast.sources.tables import save_table
from lexmast.sources.writers import write_files, write_rejects


def plot_cluster_files(
    spark: SparkSession, input_path: str, output_path: str, cell_size: float = 1 / 64
) -> DataFrame:
    """Save a plot grid for each "centroid,lon,lat" file, coloured in order of first appearance.

    Bad lines, and those off the map, are set aside in the output's ``_rejects`` folder.
    """
    validate_output_path(spark, output_path, input_path)
    records = read_assignments(spark, input_path, on_map_only=True)
    cells = cluster_plot_grid(records.good, cell_size, ["file_id"], "line_no")
    int_cells = cells.withColumns(
        {axis: F.col(axis).cast("int") for axis in ("gx", "gy")}
    )
    grid = save_table(int_cells, output_path)
    write_rejects(output_path, lines=records.rejects)
    return grid


def render_cluster_files(
    spark: SparkSession, input_path: str, output_path: str, crop: Viewport | None = None
) -> DataFrame:
    """Draw all part files of one clustering output as a single picture, "clusters.png"."""
    validate_output_path(spark, output_path, input_path)
    records = read_assignments(spark, input_path)
    points = records.good.withColumn("picture", F.lit("clusters"))
    manifest = render_images(points, "picture", output_path, crop=crop)
    write_rejects(output_path, lines=records.rejects)
    return manifest


def render_images(
    points: DataFrame,
    image_col: str,
    output_path: str,
    color_order: str = "centroid",
    crop: Viewport | None = None,
) -> DataFrame:
    """Write one PNG file per value of ``image_col`` and return a manifest of the images.

    Existing images with the same names are overwritten. Any other PNG in the directory fails the
    job before writing: it could be mistaken for this run's output, and this job must not delete it.
    """
    spark = points.sparkSession
    file_name = F.concat(F.url_encode(F.col(image_col).cast("string")), F.lit(".png"))
    if existing_files := [
        (name,)
        for name in StoragePath(spark, output_path).names()
        if name[-4:] == ".png"
    ]:
        expected_files = (
            filter_labelled_points(points).select(file_name.alias("name")).distinct()
        )
        for (stale_file,) in (
            create_small_df(spark, existing_files, "name string")
            .subtract(expected_files)
            .take(1)
        ):
            raise ValueError(
                f"{output_path} holds {stale_file} of an earlier run; name another folder"
            )
    images = render_pictures(points, image_col, color_order, crop=crop).withColumns(
        {"file_name": file_name, "n_bytes": F.octet_length("png")}
    )
    return write_files(images, output_path, "file_name", "png")


def write_zoom_tiles(
    points: DataFrame, output_path: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write map tiles partitioned by zoom level."""
    return save_table(zoom_tiles(points, group_cols), output_path, "zoom")
