"""Reproducible synthetic data for testing clustering at any scale."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.functions.draws import gaussian, uniform
from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.operators.kmeans import require_positive
from lexmast.session import rows_per_task


@dataclass(frozen=True)
class BlobGenerator:
    """Generates ``k`` Gaussian blobs with random means in a square centred on (0, 0).

    ``value_range`` is the square's side length and ``stddev`` is a fraction of it. The same
    settings produce the same rows regardless of partitioning.
    """

    k: int
    stddev: float = 0.08
    value_range: float = 100.0
    seed: int = 4650285087650871364

    def __post_init__(self):
        require_positive(k=self.k)

    def points(self, spark: SparkSession, n: int) -> DataFrame:
        """Generate ``n`` points (point_id, x, y) with ids from 0, assigned to blobs round-robin."""
        point_id = F.col("id")
        coord_cols = (
            self._anywhere(f"mean {axis}", point_id % self.k)
            + gaussian(self.seed, f"noise {axis}", point_id)
            * (self.stddev * self.value_range)
            for axis in PLANAR_COLUMNS
        )
        return (
            _partitioned_range(spark, 0, n)
            .select(point_id, *coord_cols)
            .toDF("point_id", *PLANAR_COLUMNS)
        )

    def centers(self, spark: SparkSession) -> DataFrame:
        """Generate initial centres (id, x, y) with ids 1 to ``k``, independent of blob means."""
        center_id = F.col("id")
        coord_cols = (
            self._anywhere(f"center {axis}", center_id).alias(axis)
            for axis in PLANAR_COLUMNS
        )
        return _partitioned_range(spark, 1, self.k).select(
            center_id.cast("int"), *coord_cols
        )

    def _anywhere(self, stream: str, key: Column) -> Column:
        return (uniform(self.seed, stream, key) - 0.5) * self.value_range


def _partitioned_range(spark: SparkSession, start: int, count: int) -> DataFrame:
    n_partitions = max(
        spark.sparkContext.defaultParallelism, count // (10 * rows_per_task(spark))
    )
    return spark.range(
        start, start + count, numPartitions=max(1, min(n_partitions, count))
    )
