"""Filters, data quality checks and storage jobs for ``towers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.jobs import tower_store
from lexmast.operators import tower_checks, towers
from lexmast.plans.inputs import first_seeds, read_tower_table
from lexmast.session import new_scratch_path
from lexmast.sources.tables import read_table


def filter_networks(
    spark: SparkSession, data_dir: str, mnc: str = "12,77,410"
) -> DataFrame:
    """Return towers whose network code is a substring of ``mnc``, flagging exact matches."""
    is_exact_match = F.col("net").isin(towers.parse_network_codes(mnc, "exact"))
    return towers.filter_networks(read_tower_table(spark, data_dir), mnc).select(
        "row_id",
        "radio",
        "mcc",
        "net",
        "cell",
        "lon",
        "lat",
        is_exact_match.alias("exact_match"),
    )


def lte_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows whose radio type is LTE."""
    return towers.lte_towers(read_tower_table(spark, data_dir))


def non_lte_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows with a radio type other than LTE."""
    return towers.non_lte_towers(read_tower_table(spark, data_dir))


def towers_to_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all candidate seed towers to centroids."""
    return towers.towers_to_centroids(
        towers.seed_towers(read_tower_table(spark, data_dir))
    )


def towers_to_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all towers eligible for clustering to points."""
    return towers.points_to_cluster(read_tower_table(spark, data_dir))


def first_k_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 500 seeds by cell number and position so the result is independent of row order."""
    return first_seeds(read_tower_table(spark, data_dir), 500, towers.SEED_ORDER).drop(
        "row_id"
    )


def count_seed_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clustering seeds and points per network code, with a grand total."""
    return tower_checks.count_seed_towers(read_tower_table(spark, data_dir))


def seed_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report centroid ids shared by multiple seeds, with the coordinate span of those seeds."""
    return tower_checks.seed_id_collisions(read_tower_table(spark, data_dir))


def audit_towers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid coordinates, unknown radio types and duplicate cells per network."""
    return tower_checks.audit_towers(read_tower_table(spark, data_dir))


def upsert_tower_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``tower_updates`` into the current-towers table in daily batches and read it back."""
    store = tower_store.CurrentTowers(spark, new_scratch_path(spark, "current-towers"))
    store.merge("export", read_tower_table(spark, data_dir))
    store.merge_days(read_table(spark, data_dir, "tower_updates"))
    store.table.compact()
    return store.read()


def write_towers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the towers partitioned by ten-degree region and return a summary of each partition."""
    path = new_scratch_path(spark, "towers-by-region")
    return tower_store.describe_regions(
        tower_store.write_towers_by_region(read_tower_table(spark, data_dir), path)
    )
