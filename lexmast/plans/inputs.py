"""Shared helpers that read and prepare input tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmast.operators.sizes import repartition_if_small
from lexmast.operators.towers import first_k_seeds, towers_to_centroids
from lexmast.sources.tables import read_table

EXPORT_ORDER = ("row_id",)


def read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all book lines, repartitioning small inputs because tokenization is expensive."""
    return repartition_if_small(read_table(spark, data_dir, "book_lines"))


def read_tower_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed tower export."""
    return read_table(spark, data_dir, "towers")


def read_blob_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2D blob points."""
    return read_table(spark, data_dir, "blob_points")


def read_start_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the initial centroids for the blob points as (id, x, y)."""
    return read_table(spark, data_dir, "start_centers").withColumnRenamed(
        "center_id", "id"
    )


def first_seeds(
    towers_df: DataFrame, k: int, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the first ``k`` seed towers as centroids with a 1-based ``seed_no`` and ``row_id``."""
    # The unpartitioned window is safe: it only processes the k rows left after the limit.
    seed_no = F.row_number().over(Window.orderBy(*order_by)).alias("seed_no")
    return towers_to_centroids(
        first_k_seeds(towers_df, k, order_by), [seed_no, "row_id"]
    )
