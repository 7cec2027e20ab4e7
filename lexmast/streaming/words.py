"""Streaming word counts over book lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast import schemas
from lexmast.functions.numbers import floor_div
from lexmast.functions.times import MICROS_PER_HOUR, plus_hours, slot_start
from lexmast.operators.ordered import top_n_per_group
from lexmast.operators.vocabulary import frequency_order
from lexmast.operators.words import COUNT_COLUMN, split_words
from lexmast.sources.batches import PartitionedTable
from lexmast.streaming.job import StreamJob

_WINDOW_COUNTS_SCHEMA = f"window_start timestamp, word string, {COUNT_COLUMN} long"


class RunningWordCount(StreamJob):
    """Track each word's running count and its earliest and latest ``sent_at``."""

    schema = schemas.BOOK_LINE

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.counts = self.table(
            "counts",
            f"word string, {COUNT_COLUMN} long, first_sent_at timestamp, last_sent_at timestamp",
            ["word"],
            lambda df: df.groupBy("word").agg(
                F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
                F.min("first_sent_at").alias("first_sent_at"),
                F.max("last_sent_at").alias("last_sent_at"),
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        timestamp_cols = [
            F.col("sent_at").alias(name) for name in ("first_sent_at", "last_sent_at")
        ]
        self.counts.merge(
            str(batch_id),
            split_words(batch_df, [F.lit(1).alias(COUNT_COLUMN), *timestamp_cols]),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class WindowedWordCount(StreamJob):
    """Count words in tumbling event-time windows of ``hours`` hours.

    Late-arriving lines update their original window. Lines with a null ``sent_at`` are quarantined.
    """

    schema = schemas.BOOK_LINE

    def __init__(self, spark: SparkSession, job_dir: str, hours: int = 1):
        super().__init__(spark, job_dir)
        self.hours = hours
        # Sort files by time so that queries for a few windows can skip the other Parquet pages.
        self.counts = self.table(
            "counts",
            _WINDOW_COUNTS_SCHEMA,
            ["window_start", "word"],
            lambda df: _sum_window_counts(df).sortWithinPartitions("window_start"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self.screen(batch_df, batch_id, F.col("sent_at").isNotNull())
        windowed_df = valid_df.withColumn(
            "window_start", slot_start("sent_at", self.hours)
        )
        self.counts.merge(
            str(batch_id),
            split_words(windowed_df, ["window_start", F.lit(1).alias(COUNT_COLUMN)]),
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class TopWords(StreamJob):
    """Track the ``n`` most frequent words per sliding window of ``slides`` steps of ``hours`` each.

    Each occurrence is counted once, in a table partitioned by step. A batch reads only the
    partitions of the windows it affects, even if they are far apart, and re-ranks those windows.
    Lines with a null ``sent_at`` are quarantined.
    """

    schema = schemas.BOOK_LINE

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        n: int = 20,
        hours: int = 6,
        slides: int = 4,
    ):
        super().__init__(spark, job_dir)
        self.n, self.hours, self.slides = n, hours, slides
        self._step = floor_div(F.unix_micros("window_start"), hours * MICROS_PER_HOUR)
        self.counts = PartitionedTable(
            spark,
            f"{job_dir}/counts",
            _WINDOW_COUNTS_SCHEMA,
            self._step,
            _sum_window_counts,
        )
        # Counts only increase, so a top-n list never shrinks and each rank can be upserted separately.
        self.lists = self.table(
            "lists",
            f"window_start timestamp, word_rank int, batch long, word string, {COUNT_COLUMN} long",
            ["window_start", "word_rank"],
            lambda df: df.groupBy("window_start", "word_rank")
            .agg(F.max(F.struct("batch", "word", COUNT_COLUMN)).alias("latest"))
            .select("window_start", "word_rank", "latest.*"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = self.screen(batch_df, batch_id, F.col("sent_at").isNotNull())
        lines_df = valid_df.withColumn(
            "window_start", slot_start("sent_at", self.hours)
        )
        steps = [step for (step,) in lines_df.select(self._step).distinct().collect()]
        if not steps:
            return
        words_df = split_words(lines_df, ["window_start", F.lit(1).alias(COUNT_COLUMN)])
        self.counts.merge(str(batch_id), words_df, steps)

        affected_windows = {
            step - offset for step in steps for offset in range(self.slides)
        }
        required_steps = {
            window + offset
            for window in affected_windows
            for offset in range(self.slides)
        }
        window_starts = (
            plus_hours("window_start", -offset * self.hours)
            for offset in range(self.slides)
        )
        totals_df = _sum_window_counts(
            self.counts.read(required_steps)
            .withColumn("window_start", F.explode(F.array(*window_starts)))
            .where(self._step.isin(*affected_windows))
        )
        ranked_df = top_n_per_group(
            totals_df, ["window_start"], frequency_order(), self.n, "word_rank"
        )
        self.lists.merge(
            str(batch_id), ranked_df.withColumn("batch", F.lit(batch_id).cast("long"))
        )

    def result(self) -> DataFrame:
        return self.lists.read().drop("batch")


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "word").agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
    )
