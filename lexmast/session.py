"""Spark session setup, size limits, and materialization in the shared scratch directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lexmast.sources.storage import StoragePath

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = "spark.lexmast.maxBroadcastBytes"
ROWS_PER_TASK = "spark.lexmast.rowsPerTask"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows iterative jobs down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Lowercased words are pure ASCII, so skip the ICU case mappings, which cost seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Keep per-region and per-day sketches from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    options = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName("lexmast").config(map=options).getOrCreate()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration within a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum raw data size, in bytes, that an operator may broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 << 20)))


def rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per task for operators that partition their own work."""
    return int(spark.conf.get(ROWS_PER_TASK, "1000000"))


def shared_root(spark: SparkSession) -> str:
    """Return the scratch directory, which is shared by all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary
    directory when it is not configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="lexmast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, tuple]:
    """Materialize a DataFrame and return it with numeric aggregates computed in the same pass."""
    # Observe by name: in Spark 4.1 an Observation object makes the session unserializable, so
    # MLlib models fitted in that session can no longer be applied.
    observed_df = df.observe("totals", *agg_exprs)
    materialized_df = materialize(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get("totals")
    if metrics.isEmpty():
        return materialized_df, tuple(materialized_df.agg(*agg_exprs).first())
    return materialized_df, tuple(map(metrics.get().get, range(len(agg_exprs))))


def materialize_as_parquet(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet to allow column and partition pruning.

    Each call writes to a new scratch directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.partitionBy(*partition_by).parquet(path)
    StoragePath(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so Spark can estimate its size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )
