"""Incrementally update centroids from each day's tower reports, without retraining."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.times import utc_day
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.towers import as_lon_lat, points_to_cluster
from lexmast.sources.batches import Batch, BatchLog
from lexmast.streaming.job import FeedJob

_MODEL_SCHEMA = (
    "feed_day date, id int, x double, y double, "
    "n_new long, n_total long, sum_x double, sum_y double"
)


class DailyKMeans(FeedJob):
    """Assigns each UTC day's reports to the start-of-day centroids, then updates the centroids.

    A centroid is the running mean of all points assigned to its ID. An ID with no points keeps its
    seed positions. A micro-batch may span several days, and a day may span several micro-batches.
    Assignments are final, so late reports are rejected once processing has reached a later day.
    """

    def __init__(self, spark: SparkSession, state_dir: str, seeds: DataFrame):
        super().__init__(spark, state_dir)
        self.saves = BatchLog(spark, f"{state_dir}/centroids")
        # The first commit stores the seeds. Later commits are named "<day>.<batch_id>".
        self.saves.append(
            "seeds", model=seeds.select(F.col("id").cast("int"), *PLANAR_COLUMNS)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        arrival_day = utc_day("arrived_at")
        prior_commits = (
            commit
            for commit in self.saves.batches[1:]
            if not commit.name.endswith(f".{batch_id}")
        )
        latest_day = max(map(self._day, prior_commits), default=datetime.date.min)
        points_df = points_to_cluster(batch_df, [arrival_day.alias("feed_day")])
        batch_days = {
            feed_day
            for (feed_day,) in points_df.select("feed_day").distinct().collect()
        }
        if min(batch_days, default=latest_day) < latest_day:
            self.screen(batch_df, batch_id, arrival_day >= latest_day)
        for feed_day in sorted(
            feed_day for feed_day in batch_days if feed_day >= latest_day
        ):
            if (commit_name := f"{feed_day}.{batch_id}") not in self.saves:
                day_points_df = points_df.where(F.col("feed_day") == feed_day)
                self.saves.append(
                    commit_name, model=self._learn(day_points_df, feed_day)
                )

    def centroids(self) -> DataFrame:
        """Return the current centroids (id, x, y)."""
        return self._model(self.saves.batches[-1]).select("id", *PLANAR_COLUMNS)

    def result(self) -> DataFrame:
        """Return each day's updated centroids with final position and new and total point counts."""
        last_commit_by_day = {
            self._day(commit): commit for commit in self.saves.batches[1:]
        }
        updated_df = self._model(*last_commit_by_day.values()).where(F.col("n_new") > 0)
        return as_lon_lat(
            updated_df.select("feed_day", "id", "n_new", "n_total", *PLANAR_COLUMNS)
        )

    def _learn(self, points_df: DataFrame, day: datetime.date) -> DataFrame:
        """Return the latest committed model updated with new points from ``day``."""
        seed_commit, *commits = self.saves.batches
        day_start_commit = next(
            (commit for commit in reversed(commits) if self._day(commit) < day),
            seed_commit,
        )
        increments_df = assign_nearest(points_df, self._model(day_start_commit)).select(
            "feed_day",
            F.col("centroid").alias("id"),
            *(F.lit(1).alias(name) for name in ("n_new", "n_total")),
            *(F.col(axis).alias(f"sum_{axis}") for axis in PLANAR_COLUMNS),
        )
        mean = F.struct(
            *(
                (F.col(f"sum_{axis}") / F.col("n_total")).alias(axis)
                for axis in PLANAR_COLUMNS
            )
        )
        positions = F.when(F.isnull("n_total"), F.col("seeds")).otherwise(F.array(mean))
        return (
            increments_df.unionByName(
                self._model(self.saves.batches[-1]), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(
                F.sum(F.when(F.col("feed_day") == day, F.col("n_new"))).alias("n_new"),
                *(F.sum(name).alias(name) for name in ("n_total", "sum_x", "sum_y")),
                F.collect_set(
                    F.when(F.isnull("n_total"), F.struct(*PLANAR_COLUMNS))
                ).alias("seeds"),
            )
            .select("*", F.inline(positions))
            .drop("seeds")
            .withColumn("feed_day", F.lit(day))
        )

    def _model(self, *commits: Batch) -> DataFrame:
        return self.saves.read("model", _MODEL_SCHEMA, commits)

    @staticmethod
    def _day(commit: Batch) -> datetime.date:
        return datetime.date.fromisoformat(commit.name.partition(".")[0])
