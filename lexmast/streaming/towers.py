"""Streaming jobs that consume the tower change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast import schemas
from lexmast.functions.geo import has_valid_coordinates, region_indices
from lexmast.functions.numbers import all_finite
from lexmast.functions.times import plus_hours, utc_day
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.regions import REGION
from lexmast.operators.tower_versions import has_cell_key
from lexmast.operators.towers import CELL_KEY, is_lte, points_to_cluster
from lexmast.sources.batches import BatchLog
from lexmast.streaming.job import FeedJob

# 2100-01-01 00:00:00 UTC, in Unix epoch seconds.
LATEST_EVENT_TIME = 4_102_444_800
LATE_AFTER_HOURS = 24


class TowerState(FeedJob):
    """Track each cell's latest position, report count and longitude/latitude span.

    Reports without a complete cell key, an event time or finite coordinates are quarantined.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.cells = self.table(
            "cells",
            "radio string, mcc long, net long, area long, cell long, "
            "latest struct<updated: long, update_id: long, lon: float, lat: float>, "
            "n_reports long, west float, east float, south float, north float",
            CELL_KEY,
            lambda df: df.groupBy(*CELL_KEY).agg(
                F.max("latest").alias("latest"),
                F.sum("n_reports").alias("n_reports"),
                F.min("west").alias("west"),
                F.max("east").alias("east"),
                F.min("south").alias("south"),
                F.max("north").alias("north"),
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_complete = (
            has_cell_key() & F.col("updated").isNotNull() & all_finite("lon", "lat")
        )
        reports_df = self.screen(batch_df, batch_id, is_complete).select(
            *CELL_KEY,
            F.struct("updated", "update_id", "lon", "lat").alias("latest"),
            F.lit(1).alias("n_reports"),
            *(F.col("lon").alias(bound) for bound in ("west", "east")),
            *(F.col("lat").alias(bound) for bound in ("south", "north")),
        )
        self.cells.merge(str(batch_id), reports_df)

    def result(self) -> DataFrame:
        return self.cells.read().select(
            *CELL_KEY,
            *(f"latest.{name}" for name in ("update_id", "updated", "lon", "lat")),
            "n_reports",
            (F.col("east").cast("double") - F.col("west")).alias("lon_span"),
            (F.col("north").cast("double") - F.col("south")).alias("lat_span"),
        )


class RegionActivity(FeedJob):
    """Count total, LTE and late-arriving reports per event day and region.

    Reports without an in-range event time or valid coordinates are quarantined.
    """

    def __init__(self, spark: SparkSession, job_dir: str, degrees: float = 10):
        super().__init__(spark, job_dir)
        self.degrees = degrees
        self.counts = self.table(
            "counts",
            "event_day date, region_x int, region_y int, n_reports long, n_lte long, n_late long",
            ["event_day", *REGION],
            lambda df: df.groupBy("event_day", *REGION).agg(
                *(F.sum(name).alias(name) for name in ("n_reports", "n_lte", "n_late"))
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self.screen(
            batch_df,
            batch_id,
            F.col("updated").between(0, LATEST_EVENT_TIME) & has_valid_coordinates(),
        )
        event_time = F.timestamp_seconds("updated")
        is_late = F.col("arrived_at") > plus_hours(event_time, LATE_AFTER_HOURS)
        reports_df = valid_df.withColumns(region_indices(self.degrees)).select(
            utc_day(event_time).alias("event_day"),
            *REGION,
            F.lit(1).alias("n_reports"),
            is_lte().eqNullSafe(True).cast("int").alias("n_lte"),
            is_late.cast("int").alias("n_late"),
        )
        self.counts.merge(str(batch_id), reports_df)

    def result(self) -> DataFrame:
        return self.counts.read()


class TowerLabeller(FeedJob):
    """Label each new non-LTE report with the nearest centroid from the model at ``model_path``."""

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str):
        super().__init__(spark, job_dir)
        self.centroids = spark.read.schema(schemas.CENTROID).parquet(model_path)
        self.labels = BatchLog(spark, f"{job_dir}/labels")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        labelled_df = assign_nearest(
            points_to_cluster(batch_df, ["update_id"]), self.centroids
        )
        self.labels.append(
            str(batch_id), rows=labelled_df.select("update_id", "centroid", "distance")
        )

    def result(self) -> DataFrame:
        return self.labels.read("rows", "update_id long, centroid int, distance double")
