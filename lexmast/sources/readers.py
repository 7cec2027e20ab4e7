"""Read plain text, and parse delimited files into typed records with source file and line number.

Delimited input is either text files or an archive of them: a Parquet table whose path ends in
".parquet", with the columns ``file_id``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmast.operators.joins import lookup_join
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import materialize_as_parquet, create_small_df
from lexmast.sources.layouts import ASSIGNMENTS, CENTROIDS, POINTS, TOWERS, Layout

LINE_ORDER = ("file_id", "line_no")


class BadLineError(ValueError):
    """Raised when a strict read encounters an invalid line."""


class ParsedRecords(NamedTuple):
    """Valid records as typed rows, and rejected records with their raw ``line`` and ``reason``.

    Both include ``file_id`` and ``line_no``. For text files, ``file_id`` is the file URI.
    """

    good: DataFrame
    rejects: DataFrame

    @classmethod
    def of(cls, parsed_df: DataFrame, layout: Layout) -> ParsedRecords:
        """Split parsed lines into valid and rejected records, dropping headers."""
        records_df = parsed_df.where(layout.is_record())
        is_valid = F.isnull("reason")
        fields = [name for name in layout.record.names if name in parsed_df.columns]
        return cls(
            records_df.where(is_valid).select(*LINE_ORDER, *fields),
            records_df.where(~is_valid).select(*LINE_ORDER, "line", "reason"),
        )

    def strict(self) -> DataFrame:
        """Return the valid records, or raise ``BadLineError`` if any line was rejected."""
        for reject in self.rejects.orderBy(*LINE_ORDER).take(1):
            raise BadLineError(
                f"line {reject.line_no} of file {reject.file_id}: {reject.reason}"
            )
        return self.good


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files into a ``text`` column, one row per line."""
    return spark.read.text(path).toDF("text")


def read_towers(
    spark: SparkSession, path: str, keep: Sequence[str] | None = None
) -> ParsedRecords:
    """Read tower exports (14-field CSV with a header), optionally selecting the ``keep`` fields."""
    return ParsedRecords.of(read_parsed(spark, path, TOWERS, keep), TOWERS)


def read_points(spark: SparkSession, path: str) -> ParsedRecords:
    """Read points from files of "x y" lines."""
    return ParsedRecords.of(read_parsed(spark, path, POINTS), POINTS)


def read_centroids(spark: SparkSession, path: str) -> ParsedRecords:
    """Read centroids from files of "id x y" lines."""
    return ParsedRecords.of(read_parsed(spark, path, CENTROIDS), CENTROIDS)


def read_assignments(
    spark: SparkSession, path: str, on_map_only: bool = False
) -> ParsedRecords:
    """Clustering outputs: a header line, then "centroid,lon,lat" lines.

    Args:
        on_map_only: Also reject the well-formed lines whose position is no place on Earth.
    """
    layout = replace(ASSIGNMENTS, on_map_only=on_map_only)
    return ParsedRecords.of(read_parsed(spark, path, layout), layout)


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def text_file_ids(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_id`` of every text file at ``path``, including empty files."""
    uris = spark.read.text(path).inputFiles()
    return create_small_df(
        spark, [(uri.replace(":///", ":/", 1),) for uri in uris], "file_id string"
    )


def read_parsed(
    spark: SparkSession,
    path: str,
    layout: Layout,
    keep: Sequence[str] | None = None,
    *,
    with_hash: bool = False,
    store: bool = True,
) -> DataFrame:
    """Parse all lines, including headers, and materialize them in the shared scratch directory.

    Large text files are read in multiple splits. Lines are numbered within each split and offset
    by the line counts of the preceding splits, so no file has to be processed by a single task.

    Args:
        keep: Fields to retain (all by default). Dropped fields are still validated.
        with_hash: Add ``line_hash``, a hash of the raw line.
        store: If False, a Parquet archive is reparsed on every use. Text input is always
            materialized to keep its line numbers stable.
    """
    drop_cols = [] if keep is None else set(layout.record.names) - set(keep)

    def parse(lines_df: DataFrame) -> DataFrame:
        hashed_df = (
            lines_df.withColumn("line_hash", F.xxhash64("line"))
            if with_hash
            else lines_df
        )
        return layout.parse(hashed_df).drop(*drop_cols)

    if is_parquet_path(path):
        lines_df = spark.read.parquet(path)
        if "file_id" not in lines_df.columns:
            lines_df = lines_df.withColumn("file_id", F.lit(1).cast("long"))
        parsed_df = parse(repartition_if_small(lines_df.select(*LINE_ORDER, "line")))
        return materialize_as_parquet(parsed_df) if store else parsed_df

    lines_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    parsed_df = materialize_as_parquet(parse(lines_df))
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    offsets_df = parsed_df.groupBy("file_id", "split").agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.max("serial")).alias("shift")
    )
    return (
        lookup_join(parsed_df, offsets_df, ["file_id", "split"])
        .withColumn("line_no", F.col("serial") + F.col("shift"))
        .drop("split", "serial", "shift")
    )
