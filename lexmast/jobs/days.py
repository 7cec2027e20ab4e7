"""Split a backlog into daily batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.session import materialize_as_parquet


def day_batch_name(day: Column) -> Column:
    """Return the batch name for a day, or "undated" if the day is null."""
    return F.coalesce(day.cast("string"), F.lit("undated"))


def split_by_day(df: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield the batch name and rows for each distinct ``day``, in order.

    The input is written once, partitioned by day, so each batch reads only its own partition.
    """
    partitioned_df = materialize_as_parquet(df.hint("rebalance", "day"), "day")
    days = (
        partitioned_df.select("day", day_batch_name(F.col("day"))).distinct().collect()
    )
    for day, batch_name in sorted(days, key=lambda row: row[1]):
        yield batch_name, partitioned_df.where(F.col("day").eqNullSafe(day))
