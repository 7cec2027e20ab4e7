"""Word count jobs: a batch count from text files to CSV, and incremental daily aggregates."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast import schemas
from lexmast.functions.times import utc_day
from lexmast.jobs.days import day_batch_name
from lexmast.operators.sizes import repartition_if_small
from lexmast.operators.sketches import daily_vocabulary_sketches
from lexmast.operators.words import COUNT_COLUMN, word_count
from lexmast.sources.batches import MergedTable
from lexmast.sources.readers import read_lines
from lexmast.sources.storage import StoragePath, validate_output_path
from lexmast.sources.tables import read_folders
from lexmast.sources.writers import write_word_counts

_WORD_COUNTS_SCHEMA = (
    f"word string, {COUNT_COLUMN} long, n_days long, first_day date, last_day date"
)
# Schema of one day's partition of a delivery. Each row holds either a line digest or a word count.
_DELIVERY_SCHEMA = (
    f"day string, line binary, word string, {COUNT_COLUMN} long, n_days long"
)
_SKETCHES_SCHEMA = "sent_day date, n_words long, sketch binary"


def count_text_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the words in text files, write the counts as CSV, and return them as written."""
    validate_output_path(spark, output_path, input_path)
    return write_word_counts(
        word_count(repartition_if_small(read_lines(spark, input_path))), output_path
    )


def stored_word_counts(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of each word's count, number of distinct days, and first and last day."""
    return MergedTable(
        spark,
        path,
        _WORD_COUNTS_SCHEMA,
        ["word"],
        lambda df: df.groupBy("word").agg(
            F.sum(COUNT_COLUMN).alias(COUNT_COLUMN),
            F.sum("n_days").alias("n_days"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        ),
    )


def merge_word_counts(lines_df: DataFrame, path: str) -> MergedTable:
    """Merge a delivery of lines into the stored counts, one UTC day of ``sent_at`` at a time.

    A delivery may duplicate or overlap previous ones, or contain late-arriving lines for any day.
    Each batch stores its line digests, so only lines that were not already merged are counted.
    Deduplication reads only the batches for days present in the delivery. Lines with a null
    timestamp are not attributed to any day.
    """
    spark = lines_df.sparkSession
    delivery_id = uuid.uuid4().hex
    table = stored_word_counts(spark, path)

    def read_batches(*batch_names: str) -> DataFrame:
        name_parts = (name.split(".") for name in batch_names)
        partition_paths = [
            f"{path}/deliveries/{source_id}/part={day}" for day, source_id in name_parts
        ]
        return read_folders(spark, _DELIVERY_SCHEMA, partition_paths)

    dated_df = lines_df.select(
        day_batch_name(utc_day("sent_at")).alias("day"), _line_digest(lines_df), "text"
    )
    days = (
        {row.day for row in dated_df.select("day").distinct().collect()}
        if table.names()
        else ()
    )
    new_df = _new_lines_and_counts(
        dated_df,
        read_batches(*(name for name in table.names() if name.split(".")[0] in days)),
    )
    delivery_path = f"{path}/deliveries/{delivery_id}"
    new_df.withColumn("part", F.col("day")).hint("rebalance", "part").write.parquet(
        delivery_path, partitionBy="part"
    )
    for partition in StoragePath(spark, delivery_path).names():
        if partition.startswith("part="):
            batch_name, date_col = (
                f"{partition.removeprefix('part=')}.{delivery_id}",
                F.col("day").try_cast("date"),
            )
            counts_df = read_batches(batch_name).where(F.col("word").isNotNull())
            date_range_cols = (
                date_col.alias(name) for name in ("first_day", "last_day")
            )
            table.merge(
                batch_name,
                counts_df.select("word", COUNT_COLUMN, "n_days", *date_range_cols),
            )
    return table


def stored_vocabulary_sketches(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of daily HLL sketches, used to estimate distinct words in any date range."""
    return MergedTable(
        spark,
        path,
        _SKETCHES_SCHEMA,
        ["sent_day"],
        lambda df: df.groupBy("sent_day").agg(
            F.sum("n_words").alias("n_words"), F.hll_union_agg("sketch").alias("sketch")
        ),
    )


def merge_vocabulary_sketches(
    lines_df: DataFrame, path: str, delivery_id: str
) -> MergedTable:
    """Merge a named delivery of lines, which may span any days, into the stored sketches."""
    table = stored_vocabulary_sketches(lines_df.sparkSession, path)
    table.merge(delivery_id, daily_vocabulary_sketches(lines_df))
    return table


def _line_digest(lines_df: DataFrame) -> Column:
    """Hash a line's book, number, text and timestamp into a deduplication key."""
    overrides = {"sent_at": F.unix_micros("sent_at").alias("sent_at")}
    fields = [
        overrides.get(name, name)
        for name in schemas.BOOK_LINE.names
        if name in lines_df.columns
    ]
    return F.unhex(F.md5(F.to_json(F.struct(*fields)))).alias("line")


def _new_lines_and_counts(lines_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return digests and word counts of lines not in ``existing_df``, in ``_DELIVERY_SCHEMA``."""
    new_lines_df = lines_df.join(existing_df.select("line").dropna(), "line", "anti")
    seen_words_df = existing_df.where(F.col("n_days") > 0).select(
        "day", "word", F.lit(0).alias("repeat")
    )
    has_date = F.col("day").try_cast("date").isNotNull()
    counts_df = (
        word_count(new_lines_df, ["day"])
        .join(seen_words_df, ["day", "word"], "left")
        .select(
            "day",
            "word",
            COUNT_COLUMN,
            F.coalesce("repeat", has_date.cast("long")).alias("n_days"),
        )
    )
    return counts_df.unionByName(
        new_lines_df.select("day", "line"), allowMissingColumns=True
    )
