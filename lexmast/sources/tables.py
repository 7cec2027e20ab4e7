"""Parquet table I/O for the built-in analyses' inputs and for saved results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexmast.sources.storage import StoragePath


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Iterable[str]
) -> DataFrame:
    """Read Parquet directories that share a schema into one DataFrame, skipping missing paths."""
    paths = [path for path in paths if StoragePath(spark, path).exists()]
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def save_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    With ``partition_by``, each partition gets its own directory and can be read independently.
    Rebalancing writes one file per small partition and splits skewed partitions across tasks.
    """
    rebalanced_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
