"""Persisted tower tables: one with the latest row per cell, and one partitioned by map region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast import schemas
from lexmast.functions.geo import has_valid_coordinates, region_indices
from lexmast.functions.times import utc_day
from lexmast.jobs.days import split_by_day
from lexmast.operators.regions import REGION
from lexmast.operators.tower_versions import (
    to_tower_versions,
    has_cell_key,
    latest_versions,
)
from lexmast.operators.towers import CELL_KEY, is_lte
from lexmast.sources.batches import BatchLog, MergedTable
from lexmast.sources.tables import save_table

_VERSION_SCHEMA = (
    StructType([*schemas.TOWER]).add("update_id", "long").add("row_id", "long")
)


class CurrentTowers:
    """A table of the latest row per cell, maintained from an export and its change feed.

    The latest version of each cell is kept regardless of arrival order, so out-of-order batches
    and redeliveries do not affect the result. Rows with an incomplete cell key are quarantined.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(
            spark, f"{path}/cells", _VERSION_SCHEMA, CELL_KEY, latest_versions
        )
        self._rejects = BatchLog(spark, f"{path}/rejects")

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Upsert an export or a batch of updates. ``batch_name`` is a label and may be reused."""
        self._set_aside(df)
        self._store(batch_name, df)

    def merge_days(self, updates: DataFrame) -> None:
        """Upsert updates in one batch per UTC day of ``arrived_at``. Partial days are supported."""
        self._set_aside(updates)
        for batch_name, batch_df in split_by_day(
            updates.withColumn("day", utc_day("arrived_at"))
        ):
            self._store(batch_name, batch_df)

    def read(self) -> DataFrame:
        """Return each cell's tower columns and the ``update_id`` that last changed it, if any."""
        return self.table.read().drop("row_id")

    def rejects(self) -> DataFrame:
        """Return the quarantined rows, deduplicated across all batches."""
        return self._rejects.read("rows", _VERSION_SCHEMA).distinct()

    def _store(self, batch_name: str, df: DataFrame) -> None:
        self.table.merge(
            f"{batch_name}.{len(self.table.names()) + 1}", to_tower_versions(df)
        )

    def _set_aside(self, df: DataFrame) -> None:
        rejected_df = to_tower_versions(df).where(~has_cell_key())
        self._rejects.append(
            f"offer-{len(self._rejects.batches) + 1}", rows=rejected_df
        )


def write_towers_by_region(
    towers: DataFrame, path: str, degrees: float = 10
) -> DataFrame:
    """Write all towers partitioned by region, with a separate partition for invalid coordinates."""
    return save_table(towers.withColumns(region_indices(degrees)), path, *REGION)


def read_region(
    spark: SparkSession, path: str, region_x: int, region_y: int
) -> DataFrame:
    """Read a single region's partition without listing the other partitions."""
    return spark.read.option("basePath", path).parquet(
        f"{path}/region_x={region_x}/region_y={region_y}"
    )


def describe_regions(towers: DataFrame) -> DataFrame:
    """Return the tower count, LTE tower count and bounding box of each stored region."""
    bounds = (
        agg_func(F.when(has_valid_coordinates(), F.col(axis).cast("double"))).alias(
            f"{agg_func.__name__}_{axis}"
        )
        for axis in ("lon", "lat")
        for agg_func in (F.min, F.max)
    )
    return towers.groupBy(*REGION).agg(
        F.count("*").alias("n_towers"), F.count_if(is_lte()).alias("n_lte"), *bounds
    )
