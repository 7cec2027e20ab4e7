"""Greedy graph colouring that makes adjacent clusters distinguishable on a map."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import grid_cell, explode_grid_offsets
from lexmast.kernels.arrays import column
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.plotting import PALETTE, number_clusters
from lexmast.operators.reports import filter_labelled_points
from lexmast.session import materialize, rows_per_task

# The cell itself and half of its neighbours. The other half are covered by symmetry.
_FORWARD_OFFSETS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]


def color_touching_clusters(
    points: DataFrame, by: Sequence[str], order_col: str, cell_size: float = 1 / 64
) -> DataFrame:
    """Assign each cluster a ``color_index``, avoiding its neighbours' colours where possible.

    Two clusters in the same plot are neighbours if they have points in the same or adjacent grid
    cells. Clusters are coloured in order of their minimum ``order_col`` value. Each gets the colour
    least used by its earlier neighbours, with ties broken cyclically from its default colour.

    Returns:
        One row per cluster, with its ``color_index``, its number of neighbours (``n_touching``),
        and the number of those with the same colour (``n_clashes``).
    """
    gx = grid_cell("lon", cell_size).alias("gx")
    gy = grid_cell("lat", cell_size).alias("gy")
    cells = materialize(
        filter_labelled_points(points)
        .groupBy(*by, "centroid", gx, gy)
        .agg(F.min(order_col).alias("first"))
    )
    clusters = Lookup(number_clusters(cells, by, "first"))
    edges = materialize(
        _find_adjacent_layers(clusters.join(cells, [*by, "centroid"]), by)
    )
    colors = _assign_colors(clusters.table.drop("centroid"), edges, by)

    reversed_edges = edges.select(
        *by, F.col("earlier").alias("layer"), F.col("layer").alias("earlier")
    )
    neighbour_counts = _count_neighbour_colors(
        edges.unionByName(reversed_edges), colors, by
    )
    is_conflict = F.col("color") == F.col("color_index")
    return (
        clusters.table.join(
            colors.withColumnRenamed("color", "color_index"), [*by, "layer"]
        )
        .join(neighbour_counts, [*by, "layer"], "left")
        .groupBy(*by, "centroid", "color_index")
        .agg(
            F.sum(F.coalesce("count", F.lit(0))).alias("n_touching"),
            F.sum(F.when(is_conflict, F.col("count")).otherwise(0)).alias("n_clashes"),
        )
    )


def _find_adjacent_layers(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the distinct pairs of adjacent layers, with ``earlier`` less than ``layer``."""
    probes = cells.select("*", explode_grid_offsets(_FORWARD_OFFSETS)).select(
        *by,
        (F.col("gx") + F.col("dx")).alias("gx"),
        (F.col("gy") + F.col("dy")).alias("gy"),
        F.col("layer").alias("other"),
    )
    matches = probes.join(cells, [*by, "gx", "gy"]).where(
        F.col("layer") != F.col("other")
    )
    later = F.greatest("layer", "other")
    earlier = F.least("layer", "other")
    return matches.select(
        *by, later.alias("layer"), earlier.alias("earlier")
    ).distinct()


def _count_neighbour_colors(
    edges: DataFrame, colors: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count each layer's neighbours by ``color``."""
    neighbour_colors = colors.withColumnRenamed("layer", "earlier")
    return (
        lookup_join(edges, neighbour_colors, [*by, "earlier"])
        .groupBy(*by, "layer", "color")
        .count()
    )


def _assign_colors(layers: DataFrame, edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Greedily assign a ``color`` to every layer.

    Each choice depends on the earlier ones, so all plots are processed together in sequential
    blocks of layers whose edges fit in one task. Only per-colour counts are needed from previous
    blocks.
    """
    block_size = max(int(rows_per_task(layers.sparkSession) ** 0.5), 1)
    max_layer = layers.agg(F.coalesce(F.max("layer"), F.lit(0))).collect()[0][0]
    colors = layers.limit(0).withColumn("color", F.lit(0))

    def color_block(rows: pa.Table) -> pa.Table:
        def filter_not_null(col_name: str) -> pa.Table:
            return rows.filter(rows[col_name].is_valid())

        def to_offsets(table: pa.Table, col_name: str) -> np.ndarray:
            return column(table, col_name, np.int64) % block_size

        block_layers = filter_not_null("is_member").sort_by("layer")
        local_edges = filter_not_null("earlier")
        prior_counts = filter_not_null("color")
        color_counts = np.zeros((block_layers.num_rows, len(PALETTE)), np.int64)
        color_counts[
            to_offsets(prior_counts, "layer"), column(prior_counts, "color", np.int64)
        ] = column(prior_counts, "count")
        adjacency = np.zeros((block_layers.num_rows, block_layers.num_rows), bool)
        adjacency[
            to_offsets(local_edges, "earlier"), to_offsets(local_edges, "layer")
        ] = True
        layer_colors = np.empty(block_layers.num_rows, np.int32)
        for i, layer in enumerate(block_layers["layer"].to_pylist()):
            layer_colors[i] = (layer + np.roll(color_counts[i], -layer).argmin()) % len(
                PALETTE
            )
            color_counts[adjacency[i], layer_colors[i]] += 1
        return block_layers.select([*by, "layer"]).append_column(
            "color", pa.array(layer_colors)
        )

    for start in range(0, max_layer + 1, block_size):
        in_block = F.col("layer").between(start, start + block_size - 1)
        block_df = layers.where(in_block).withColumn("is_member", F.lit(True))
        block_edges = edges.where(in_block & (F.col("earlier") >= start))
        for df in (
            block_edges,
            _count_neighbour_colors(edges.where(in_block), colors, by),
        ):
            block_df = block_df.unionByName(df, allowMissingColumns=True)
        block_colors = block_df.groupBy(*by).applyInArrow(color_block, colors.schema)
        colors = colors.unionByName(materialize(block_colors))
    return colors
