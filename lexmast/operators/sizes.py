"""Table sizing: verified sizes for broadcast decisions, optimizer estimates for repartitioning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from lexmast.session import materialize_with_aggregates, max_broadcast_bytes

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


class TableSize(NamedTuple):
    """A table's row count and broadcast eligibility. If eligible, ``rows`` may be an upper bound."""

    rows: int
    fits_broadcast: bool


def measure(
    df: DataFrame, expansion_factor: float = 1.0, max_rows: int | None = None
) -> TableSize:
    """Check a DataFrame's size in bytes against the broadcast threshold.

    Requires a full scan unless the query plan proves it is small enough, e.g. through a ``limit``.

    Args:
        expansion_factor: Ratio of the broadcast size to the raw column size.
        max_rows: Upper bound on the row count, if known. Skips the scan for fixed-width schemas.
    """
    max_bytes = max_broadcast_bytes(df.sparkSession) / expansion_factor
    row_bytes = _row_width(df)
    if isinstance(row_bytes, int):
        if max_rows is not None:
            return TableSize(max_rows, max_rows * row_bytes <= max_bytes)
        plan_max_rows = _get_optimized_plan(df).maxRows()
        if plan_max_rows.isDefined() and plan_max_rows.get() * row_bytes <= max_bytes:
            return TableSize(plan_max_rows.get(), True)
    n_rows, total_bytes = df.agg(F.count("*"), F.sum(F.lit(row_bytes))).collect()[0]
    return TableSize(n_rows, (total_bytes or 0) <= max_bytes)


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, TableSize]:
    """Materialize a DataFrame and measure its size in the same pass."""
    size_aggs = F.count("*"), F.sum(F.lit(_row_width(df)))
    materialized_df, (n_rows, total_bytes) = materialize_with_aggregates(df, *size_aggs)
    return materialized_df, TableSize(
        n_rows, (total_bytes or 0) <= max_broadcast_bytes(df.sparkSession)
    )


def estimate_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Joins greatly inflate it."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input is too small for one split per core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if estimate_bytes(df) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _row_width(df: DataFrame) -> Column | int:
    return sum(_value_width(df[field.name], field.dataType) for field in df.schema)


def _value_width(value: Column, data_type: DataType) -> Column | int:
    zero = F.lit(0).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), zero)
    if isinstance(data_type, StructType):
        return sum(
            _value_width(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _value_width(x, data_type.elementType)
        )
        return 8 + F.coalesce(element_bytes, zero)
    return 8
