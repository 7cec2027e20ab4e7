"""Approximate aggregates from mergeable sketches, for when exact sets are too large or costly."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions import text
from lexmast.functions.geo import has_valid_coordinates, region_indices
from lexmast.functions.numbers import sum_or_zero
from lexmast.functions.times import utc_day
from lexmast.operators.towers import CELL_KEY
from lexmast.operators.words import split_words
from lexmast.session import materialize

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_BITS = 14


def daily_vocabulary_sketches(lines: DataFrame) -> DataFrame:
    """Return exact ``n_words`` and an HLL ``sketch`` of the words per UTC day of ``sent_at``."""
    dated_lines = lines.where(F.col("sent_at").isNotNull())
    return (
        split_words(dated_lines, [utc_day("sent_at").alias("sent_day")])
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("n_words"),
            F.hll_sketch_agg("word", _SKETCH_BITS).alias("sketch"),
        )
    )


def vocabulary_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct word counts from one sketch per day."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("sent_day"))
    return sketches.select(
        "sent_day",
        "n_words",
        F.hll_sketch_estimate("sketch").alias("distinct_on_day"),
        F.hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def vocabulary_between(
    sketches: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> int:
    """Estimate the distinct word count over an inclusive date range."""
    in_range_df = sketches.where(F.col("sent_day").between(start_date, end_date))
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).collect()[
        0
    ][0]


def frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Find all words with a relative frequency of at least ``share``, in one pass and fixed memory.

    Each task keeps a Misra-Gries summary of 4 / ``share`` counters. An ``estimate`` never overcounts
    and undercounts by at most a quarter of the threshold, regardless of partitioning. Words below
    three quarters of the threshold are never reported.
    """
    max_counters = math.ceil(4 / share)

    def summarize_partition(batches):
        heavy_hitters = pa.schema(
            {"word": pa.string(), "estimate": pa.int64()}
        ).empty_table()
        n_words = 0
        for batch in batches:
            words = batch.column("words").flatten()
            n_words += len(words)
            batch_counts = pa.table(
                pc.value_counts(words).flatten(), schema=heavy_hitters.schema
            )
            heavy_hitters = _prune_to_heavy_hitters(
                pa.concat_tables([heavy_hitters, batch_counts]), max_counters
            )
        yield from heavy_hitters.to_batches()
        yield pa.record_batch([[""], [n_words]], schema=heavy_hitters.schema)

    # The empty string is a sentinel key for the exact total word count.
    summary_df = materialize(
        lines.select(text.words("text").alias("words"))
        .mapInArrow(summarize_partition, "word string, estimate long")
        .groupBy("word")
        .agg(F.sum("estimate").alias("estimate"))
    )
    total_words = (
        summary_df.where(F.col("word") == "").agg(sum_or_zero("estimate")).scalar()
    )
    return summary_df.withColumn("total_words", total_words).where(
        (F.col("word") != "")
        & (F.col("estimate") >= 0.75 * share * F.col("total_words"))
    )


def _prune_to_heavy_hitters(counts: pa.Table, max_counters: int) -> pa.Table:
    """Sum counts by word, then decrement them all until at most ``max_counters`` stay positive."""
    merged = counts.group_by("word", use_threads=False).aggregate([("estimate", "sum")])
    estimates = merged["estimate_sum"].to_numpy()
    if len(estimates) > max_counters:
        estimates = (
            estimates - np.partition(estimates, -max_counters - 1)[-max_counters - 1]
        )
    decremented = pa.table([merged["word"], estimates], schema=counts.schema)
    return decremented.filter(pa.array(estimates > 0))


def cells_per_region(towers: DataFrame, degrees: float = 10) -> DataFrame:
    """Count rows and estimate distinct cells per region, plus a grand total keyed (null, null)."""
    regions_df = materialize(
        towers.where(has_valid_coordinates())
        .dropna(subset=list(CELL_KEY))
        .withColumns(region_indices(degrees))
        .groupBy("region_x", "region_y")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(*CELL_KEY), _SKETCH_BITS).alias("sketch"),
        )
    )
    total_df = regions_df.agg(
        sum_or_zero("n_rows").alias("n_rows"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        regions_df.unionByName(total_df, allowMissingColumns=True)
        .withColumn("n_cells", F.hll_sketch_estimate("sketch"))
        .drop("sketch")
    )
