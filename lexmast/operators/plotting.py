"""Boils labelled points (centroid, lon, lat) down to what a picture can show.

``by`` names the columns that tell separate pictures apart.
"""

from __future__ import annotations

from collections.abc import Sequence
from colorsys import hsv_to_rgb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.functions.draws import uniform
from lexmast.functions.geo import has_valid_coordinates
from lexmast.kernels.arrays import column
from lexmast.kernels.png import encode_png
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.ordered import Ordering, top_n_per_group
from lexmast.operators.reports import POSITION_COLUMNS, filter_labelled_points
from lexmast.session import materialize

# Cluster colour cycle of sixteen hues. For contrast, adjacent entries are far apart in hue and
# alternate between bright and dark.
PALETTE = tuple(
    "#" + bytes(round(255 * channel) for channel in rgb).hex().upper()
    for rgb in (hsv_to_rgb(n * 7 % 16 / 16, 0.85, (0.9, 0.6)[n % 2]) for n in range(16))
)
BACKGROUND_COLOR = "#FFFFFF"

_DOT_PIXELS = 3
_MAX_PIXELS = 1 << 24


class Viewport(NamedTuple):
    """The bounding box shown in a plot."""

    west: float
    east: float
    south: float
    north: float


def cluster_plot_grid(
    points: DataFrame,
    cell_size: float = 1 / 64,
    by: Sequence[str] = (),
    color_order: str = "centroid",
) -> DataFrame:
    """Count each cluster's points per grid cell (gx, gy) and add its ``color_index``.

    Includes every labelled point with finite coordinates, even outside the valid lon/lat range.

    Args:
        color_order: An integer column. Colours are assigned in order of each cluster's minimum
            value, which must be unique among the clusters of a plot.
    """
    gx, gy = (F.floor(F.col(axis) / cell_size) for axis in POSITION_COLUMNS)
    cells = materialize(
        filter_labelled_points(points)
        .groupBy(*by, "centroid", gx.alias("gx"), gy.alias("gy"))
        .agg(F.count("*").alias("n_points"), F.min(color_order).alias("_order"))
    )
    return lookup_join(
        cells, number_clusters(cells, by, "_order"), [*by, "centroid"]
    ).select(
        *by,
        "centroid",
        "gx",
        "gy",
        _color_index("layer").alias("color_index"),
        "n_points",
    )


def zoom_tiles(
    points: DataFrame, by: Sequence[str] = (), max_zoom: int = 8
) -> DataFrame:
    """Return the point count, cluster count and largest cluster for each zoom level and tile.

    Tiles are 1 / 2^zoom degrees wide. Points are counted once at the finest level, and those
    counts are rolled up to the coarser levels.
    """
    tile_cols = ["tile_x", "tile_y"]
    finest_tile = (
        F.floor(F.col(axis) * (1 << max_zoom)).cast("int").alias(name)
        for axis, name in zip(POSITION_COLUMNS, tile_cols)
    )
    tile_at_zoom = (
        F.call_function("shiftright", F.col(name), max_zoom - F.col("zoom")).alias(name)
        for name in tile_cols
    )
    return (
        filter_labelled_points(points)
        .where(has_valid_coordinates())
        .groupBy(*by, "centroid", *finest_tile)
        .count()
        .withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
        .groupBy(*by, "zoom", *tile_at_zoom, "centroid")
        .agg(F.sum("count").alias("count"))
        .groupBy(*by, "zoom", *tile_cols)
        .agg(
            F.sum("count").alias("n_points"),
            F.count("*").alias("n_clusters"),
            F.min(F.struct(-F.col("count"), "centroid"))["centroid"].alias(
                "top_centroid"
            ),
        )
    )


def sample_clusters(
    points: DataFrame, key: str, by: Sequence[str] = (), size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` points per cluster; ``weight`` is the number of points each represents.

    Sampling is uniform and depends only on the seed and ``key``, which must be unique within a plot.
    """
    points = filter_labelled_points(points)
    cluster_cols = [*by, "centroid"]
    weights = points.groupBy(cluster_cols).agg(
        F.greatest(F.count("*") / size, F.lit(1.0)).alias("weight")
    )
    randomized = points.withColumn("_ticket", uniform(seed, "sample", *by, key))
    sampled = top_n_per_group(
        randomized, cluster_cols, ["_ticket", key], size, "_place"
    )
    return sampled.join(weights, cluster_cols).select(*points.columns, "weight")


def render_pictures(
    points: DataFrame,
    plot_col: str,
    color_order: str = "centroid",
    width: int = 800,
    height: int = 600,
    crop: Viewport | None = None,
) -> DataFrame:
    """Render one scatter plot for each value of ``plot_col``.

    Spark aggregates the points by pixel, so the task that renders a plot gets at most ``width``
    times ``height`` rows. Later clusters are drawn over earlier ones. The viewport defaults to the
    bounding box of the plot's points, so none are clipped.

    Args:
        crop: Use this viewport instead. Points outside it are not drawn.

    Returns:
        One row per plot with its viewport, ``n_points``, ``n_outside`` (how many of those points
        are outside the viewport), and the ``png`` image.
    """
    if min(width, height) < _DOT_PIXELS or width * height > _MAX_PIXELS:
        raise ValueError(f"cannot draw {width} by {height} pixels")
    points = filter_labelled_points(points)
    extent = [
        agg_func(axis) for axis in POSITION_COLUMNS for agg_func in (F.min, F.max)
    ]
    bounds = extent if crop is None else [F.lit(float(bound)) for bound in crop]
    viewports = Lookup(
        points.groupBy(plot_col).agg(*bounds).toDF(plot_col, *Viewport._fields)
    )
    layers = number_clusters(points, [plot_col], color_order)
    layered_points = lookup_join(points, layers, [plot_col, "centroid"])
    in_viewport = F.expr("lon BETWEEN west AND east AND lat BETWEEN south AND north")
    pixels = (
        viewports.join(layered_points, [plot_col])
        .groupBy(
            plot_col,
            _pixel_index("lon", "west", "east", width).alias("px"),
            _pixel_index("lat", "north", "south", height).alias("py"),
        )
        .agg(
            F.max(F.when(in_viewport, F.col("layer")).otherwise(-1)).alias("layer"),
            F.count("*").alias("n_points"),
            F.count_if(~in_viewport).alias("n_outside"),
        )
    )

    def render_plot(table: pa.Table) -> pa.Table:
        px, py, layer, n_points, n_outside = (
            column(table, name, np.int64) for name in table.column_names[1:]
        )
        top_layer = np.full((height, width), -1)
        for dy, dx in np.ndindex(_DOT_PIXELS, _DOT_PIXELS):
            np.maximum.at(top_layer, (py + dy, px + dx), layer)
        png = encode_png(
            np.where(top_layer < 0, len(PALETTE), top_layer % len(PALETTE)),
            [*PALETTE, BACKGROUND_COLOR],
        )
        return pa.table(
            {
                plot_col: table[plot_col][:1],
                "n_points": [n_points.sum()],
                "n_outside": [n_outside.sum()],
                "png": [png],
            }
        )

    schema = (
        StructType([points.schema[plot_col]])
        .add("n_points", "long")
        .add("n_outside", "long")
        .add("png", "binary")
    )
    return viewports.table.join(
        pixels.groupBy(plot_col).applyInArrow(render_plot, schema), plot_col
    )


def number_clusters(df: DataFrame, by: Sequence[str], order_col: str) -> DataFrame:
    """Assign each plot's clusters a zero-based ``layer``, ordered by their minimum ``order_col``."""
    clusters = materialize(
        df.groupBy(*by, "centroid").agg(F.min(order_col).alias("_first"))
    )
    return (
        Ordering.of(clusters, by, "_first")
        .sum_before(clusters, F.lit(1), "layer")
        .drop("_first")
    )


def _color_index(layer_col: str) -> Column:
    return (F.col(layer_col) % len(PALETTE)).cast("int")


def _pixel_index(axis: str, start_col: str, end_col: str, num_pixels: int) -> Column:
    """Map a coordinate to a pixel index, halving values first so differences cannot overflow."""
    coord, start, end = (F.col(name) / 2 for name in (axis, start_col, end_col))
    fraction = F.coalesce(F.try_divide(coord - start, end - start), F.lit(0.5))
    clamped = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.rint(clamped * (num_pixels - _DOT_PIXELS)).cast("int")
