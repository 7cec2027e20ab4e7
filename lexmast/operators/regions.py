"""Partitions the map into regions for independent clustering runs, and merges their results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions.geo import (
    PLANAR_COLUMNS,
    explode_grid_offsets,
    has_valid_coordinates,
    planar_coordinates,
)
from lexmast.functions.numbers import sum_or_zero
from lexmast.kernels.tally import NO_CLUSTER
from lexmast.operators.components import label_components
from lexmast.operators.joins import Lookup
from lexmast.operators.kmeans import update_centroids
from lexmast.operators.nearest import assign_nearest, find_nearest_sites, nth_neighbour
from lexmast.session import materialize

REGION = ("region_x", "region_y")

_COARSE_DEPTH = 8
_NEIGHBOUR_OFFSETS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy]
# Centroid distance divided by the sum of radii is 0.68 for halves of a Gaussian cluster and 0.94
# for its quarters, but 1.22 for two adjacent uniform squares, which should not be merged.
_MERGE_DISTANCE_FACTOR = 1.15


def split_map_regions(
    towers: DataFrame, parts: int = 200, max_depth: int = 16
) -> DataFrame:
    """Partition the map into quadtree boxes that each hold at most 1 / ``parts`` of the towers.

    Splitting stops at ``max_depth``. Uses two counting passes rather than one per level: a coarse
    grid over the whole map, then the finest grid inside the coarse boxes that exceed capacity, of
    which there are fewer than ``parts``.

    Returns:
        The non-empty leaf boxes. Each digit of ``box_path`` is a quadrant: 0 south-west,
        1 south-east, 2 north-west, 3 north-east. A tower on a midline is assigned east or north.
    """
    coarse_depth = min(_COARSE_DEPTH, max_depth)
    indexed_towers = towers.where(has_valid_coordinates()).select(
        _box_index("lon", 360, coarse_depth).alias("coarse_x"),
        _box_index("lat", 180, coarse_depth).alias("coarse_y"),
        _box_index("lon", 360, max_depth).alias("x"),
        _box_index("lat", 180, max_depth).alias("y"),
    )
    coarse_counts = materialize(indexed_towers.groupBy("coarse_x", "coarse_y").count())
    capacity = coarse_counts.agg(sum_or_zero("count")).collect()[0][0] // parts
    over_capacity = Lookup(coarse_counts.where(F.col("count") > capacity), stored=True)
    fine_counts = (
        over_capacity.join(indexed_towers, ["coarse_x", "coarse_y"], "semi")
        .groupBy("x", "y")
        .count()
    )
    boxes = _roll_up_box_counts(
        coarse_counts.toDF("x", "y", "count"), range(coarse_depth + 1)
    ).union(_roll_up_box_counts(fine_counts, range(coarse_depth + 1, max_depth + 1)))

    depth = F.col("depth")
    n_towers = F.col("n_towers")
    siblings = Window.partitionBy(depth, F.shiftright("x", 1), F.shiftright("y", 1))
    digits = F.transform(
        F.sequence(depth - 1, F.lit(0)),
        lambda bit: F.getbit("x", bit) + 2 * F.getbit("y", bit),
    )
    width = 360 / F.pow(2, depth)
    height = 180 / F.pow(2, depth)
    return (
        boxes.withColumn(
            "was_made", (depth == 0) | (F.sum(n_towers).over(siblings) > capacity)
        )
        .where(F.col("was_made") & ((n_towers <= capacity) | (depth == max_depth)))
        .select(
            F.concat_ws("", F.when(depth > 0, digits.cast("array<string>"))).alias(
                "box_path"
            ),
            (F.col("x") * width - 180).alias("west"),
            ((F.col("x") + 1) * width - 180).alias("east"),
            (F.col("y") * height - 90).alias("south"),
            ((F.col("y") + 1) * height - 90).alias("north"),
            n_towers,
        )
    )


def _box_index(axis: str, extent: int, depth: int) -> Column:
    """Return the box index along ``axis`` at the given depth.

    Computed in half boxes from the map's centre, since adding 180 first would lose precision.
    """
    num_boxes = 1 << depth
    half_box_index = (
        F.floor(F.col(axis).cast("double") / (extent / 2 / num_boxes)) + num_boxes
    )
    return F.least(F.shiftright(half_box_index, 1), F.lit(num_boxes - 1))


def _roll_up_box_counts(counts: DataFrame, depths: range) -> DataFrame:
    """Roll up box counts from the deepest level in ``depths`` to every level in that range."""
    shift = depths.stop - 1 - F.col("depth")
    return (
        counts.withColumn("depth", F.explode(F.lit(list(depths)).cast("array<int>")))
        .groupBy(
            "depth",
            *(
                F.call_function("shiftright", F.col(axis), shift).alias(axis)
                for axis in PLANAR_COLUMNS
            ),
        )
        .agg(F.sum("count").alias("n_towers"))
    )


def stitch_region_clusters(labelled: DataFrame, degrees: float = 1) -> DataFrame:
    """Merge the clusterings of separate square regions into one global clustering.

    Every tower is first reassigned to the nearest regional centroid in any region. This corrects
    towers assigned to a distant seed because of a border, and those in regions without seeds (label
    -1, meaning no cluster). Two resulting clusters are fragments of the same cluster if both reach
    their shared border, they are mutual nearest neighbours across it, and their centroids are closer
    than expected for distinct clusters of their size. Fragments are merged by connected components,
    and every tower is then assigned to the nearest merged centroid.

    Args:
        labelled: Towers with ``row_id``, their region, its ``centroid`` label, ``lon`` and ``lat``.

    Returns:
        One row per tower with its ``region_centroid``, its global ``cluster_id``, that cluster's
        centroid, and the number of regional fragments merged into it. If no region has a cluster,
        all ids are -1 and the other cluster columns are null.
    """
    points = materialize(
        labelled.withColumns(planar_coordinates()).select(
            "row_id",
            *REGION,
            F.col("centroid").alias("region_centroid"),
            *PLANAR_COLUMNS,
        )
    )
    regional_centroids = materialize(
        points.where(F.col("region_centroid") != NO_CLUSTER)
        .groupBy(*REGION, "region_centroid")
        .agg(
            F.min("row_id").alias("id"),
            *(F.avg(axis).alias(axis) for axis in PLANAR_COLUMNS),
        )
    )
    radius = F.sqrt(F.var_pop("x") + F.var_pop("y")).alias("radius")
    size = F.count("*").alias("n_towers")
    updated_centroids = update_centroids(
        assign_nearest(points, regional_centroids), size, radius
    )
    fragments = materialize(
        updated_centroids.join(regional_centroids.select("id", *REGION), "id")
    )
    components = label_components(
        fragments, "id", _find_cross_border_pairs(fragments, degrees)
    )
    components = components.withColumnRenamed("component", "centroid")
    merged_centroids = Lookup(
        update_centroids(
            components, F.count("*").alias("n_pieces"), weight="n_towers"
        ).toDF("cluster_id", "center_lon", "center_lat", "n_pieces")
    )
    relabelled = assign_nearest(
        points, merged_centroids.table.toDF("id", *PLANAR_COLUMNS, "n_pieces")
    ).select(
        "row_id", *REGION, "region_centroid", F.col("centroid").alias("cluster_id")
    )
    return merged_centroids.join(relabelled, ["cluster_id"], "left")


def _find_cross_border_pairs(fragments: DataFrame, degrees: float) -> DataFrame:
    """Return the pairs (a, b) of fragments that belong to one cluster split by a region border."""
    adjacent_region = {
        f"region_{axis}": F.col(f"region_{axis}") + F.col(f"d{axis}")
        for axis in PLANAR_COLUMNS
    }
    offsets = (
        F.abs(F.col(axis) - (F.col(f"region_{axis}") + 0.5) * degrees)
        for axis in PLANAR_COLUMNS
    )
    distance_to_region = F.hypot(
        *(F.greatest(offset - degrees / 2, F.lit(0.0)) for offset in offsets)
    )
    probes = (
        fragments.select("*", explode_grid_offsets(_NEIGHBOUR_OFFSETS))
        .withColumns(adjacent_region)
        .where(distance_to_region <= 2 * F.col("radius"))
    )
    neighbour_id = nth_neighbour()["id"]
    return (
        find_nearest_sites(probes, fragments, by=REGION)
        .where(neighbour_id.isNotNull())
        .groupBy(
            F.least("id", neighbour_id).alias("a"),
            F.greatest("id", neighbour_id).alias("b"),
        )
        .agg(
            (F.count("*") == 2).alias("is_mutual"),
            (
                F.max(nth_neighbour()["distance"])
                <= _MERGE_DISTANCE_FACTOR * F.sum("radius")
            ).alias("is_close"),
        )
        .where("is_mutual and is_close")
    )
