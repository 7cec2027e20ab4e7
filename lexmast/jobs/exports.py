"""Validate raw tower exports and load them into a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmast.operators.joins import lookup_join
from lexmast.schemas import TOWER_HEADER
from lexmast.sources.batches import BatchLog
from lexmast.sources.layouts import TOWERS, WRONG_FIELD_COUNT
from lexmast.sources.readers import (
    ParsedRecords,
    is_parquet_path,
    read_parsed,
    text_file_ids,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def validate_tower_exports(spark: SparkSession, input_path: str) -> DataFrame:
    """Report each file's header status, invalid line counts and whether it passes a strict read."""
    is_record = TOWERS.is_record()
    reason = F.col("reason")
    is_header = ~is_record & F.col("line").isin(
        TOWER_HEADER, BYTE_ORDER_MARK + TOWER_HEADER
    )
    lines = read_parsed(spark, input_path, TOWERS, keep=(), store=False)
    if not is_parquet_path(input_path):
        lines = lines.unionByName(
            text_file_ids(spark, input_path), allowMissingColumns=True
        )
    return (
        lines.groupBy("file_id")
        .agg(
            (F.count_if(is_header) > 0).alias("has_header"),
            F.count_if(is_record).alias("n_records"),
            F.count_if(is_record & (reason == WRONG_FIELD_COUNT)).alias(
                "n_wrong_width"
            ),
            F.count_if(is_record & (reason != WRONG_FIELD_COUNT)).alias("n_bad_values"),
            F.min(F.when(is_record & reason.isNotNull(), F.col("line_no"))).alias(
                "first_bad_line"
            ),
        )
        .withColumn("accepted", F.isnull("first_bad_line"))
    )


def load_tower_exports(
    spark: SparkSession, input_path: str, table_path: str
) -> ParsedRecords:
    """Append valid export lines to a table and quarantine invalid ones.

    A digest of each file's loaded content is committed together with the rows. Reloading the same
    files is therefore idempotent, and a file that was appended to adds only its new lines. A file
    whose content was replaced is loaded in full, and the rows from its previous version are kept.

    Returns:
        All stored and quarantined rows, including those from earlier loads.
    """
    load_log = BatchLog(spark, table_path)
    new_lines = parsed = read_parsed(
        spark, input_path, TOWERS, with_hash=True, store=False
    )
    versions = _file_versions(parsed).withColumn(
        "load", F.lit(len(load_log.batches) + 1)
    )
    if load_log.batches:
        loaded_offsets = _last_loaded_lines(
            parsed, load_log.read("files", versions.schema)
        )
        new_lines = lookup_join(
            parsed, loaded_offsets, ["file_id"], "anti", _is_already_loaded()
        )

    kind = F.when(F.isnull("reason"), "towers").otherwise("quarantine")
    records = new_lines.where(TOWERS.is_record()).drop("line_hash")
    if not records.isEmpty():
        load_log.append(
            f"load-{len(load_log.batches) + 1}",
            partition_by={"lines": "kind"},
            lines=records.withColumn("kind", kind),
            files=versions,
        )
    towers, quarantine = (
        ParsedRecords.of(load_log.read(f"lines/kind={name}", records.schema), TOWERS)
        for name in ("towers", "quarantine")
    )
    return ParsedRecords(towers.good, quarantine.rejects)


def _file_versions(lines: DataFrame) -> DataFrame:
    """Return each file's ``last_line`` and a ``digest`` of its line numbers and contents."""
    digest = F.bit_xor(F.xxhash64("line_no", "line_hash"))
    return lines.groupBy("file_id").agg(
        F.max("line_no").alias("last_line"), digest.alias("digest")
    )


def _last_loaded_lines(lines: DataFrame, loaded_versions: DataFrame) -> DataFrame:
    """Return the ``last_line`` already loaded for each file.

    Only files that match a loaded version or extend the latest one are included.
    """
    latest_offsets = loaded_versions.groupBy("file_id").agg(
        F.max_by("last_line", "load").alias("last_line")
    )
    prefix_lines = lookup_join(
        lines, latest_offsets, ["file_id"], "semi", _is_already_loaded()
    )
    return (
        _file_versions(lines)
        .union(_file_versions(prefix_lines))
        .join(loaded_versions, ["file_id", "last_line", "digest"], "semi")
        .groupBy("file_id")
        .agg(F.max("last_line").alias("last_line"))
    )


def _is_already_loaded() -> Column:
    return F.col("line_no") <= F.col("last_line")
