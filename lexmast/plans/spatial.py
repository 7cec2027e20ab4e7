"""Nearest-neighbour, coverage and region analyses of ``towers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmast.functions.geo import region_indices
from lexmast.operators import coverage, regions, service_areas
from lexmast.operators.density import density_clusters
from lexmast.operators.sketches import cells_per_region
from lexmast.operators.towers import (
    cluster_towers,
    filter_towers_on_map,
    towers_to_points,
)
from lexmast.plans.inputs import read_tower_table
from lexmast.sources.tables import read_table


def nearest_lte_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each non-LTE tower's nearest LTE tower, with no distance limit."""
    return coverage.nearest_lte_tower(read_tower_table(spark, data_dir))


def approx_nearest_lte_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-LTE tower to an LTE tower at most 10% farther away than the nearest."""
    return coverage.nearest_lte_tower(read_tower_table(spark, data_dir), tolerance=0.1)


def nearest_lte_in_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each non-LTE tower's three nearest same-network LTE towers, with distances in metres."""
    return coverage.nearest_lte_in_network(read_tower_table(spark, data_dir), k=3)


def lte_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each non-LTE tower is out of range of every LTE tower in its network."""
    return coverage.lte_coverage_gaps(read_tower_table(spark, data_dir))


def lte_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Voronoi cell of each LTE site."""
    return service_areas.lte_service_areas(read_tower_table(spark, data_dir))


def tower_density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN (at least five towers within 0.005 degrees), marking isolated towers as noise."""
    points_df = towers_to_points(read_tower_table(spark, data_dir), ["row_id"])
    clustered_df = density_clusters(points_df, "row_id", radius=0.005, min_points=5)
    return clustered_df.withColumnRenamed("role", "tower_role")


def approx_cells_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cells per ten-degree region across the export and its change feed."""
    updates_df = read_table(spark, data_dir, "tower_updates")
    return cells_per_region(
        read_tower_table(spark, data_dir).unionByName(
            updates_df, allowMissingColumns=True
        )
    )


def split_map_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build quadtree partitions for regional runs, targeting at most 1/200 of the towers each."""
    return regions.split_map_regions(
        read_tower_table(spark, data_dir), parts=200, max_depth=16
    )


def stitch_region_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each one-degree region from all its LTE seeds and merge clusters split by borders."""
    towers_df = filter_towers_on_map(read_tower_table(spark, data_dir)).withColumns(
        region_indices(1)
    )
    clustered_df = cluster_towers(towers_df, by=regions.REGION, keep=["row_id"])
    return regions.stitch_region_clusters(clustered_df, degrees=1)
