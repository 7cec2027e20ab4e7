"""Tables backed by plain Parquet, with exactly-once commits of named batches.

Each batch is written to its own directory and committed by creating a marker file. Uncommitted
data from an interrupted run is ignored. Storage is append-only, so readers always see a
consistent state. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.operators.joins import Lookup
from lexmast.sources.storage import StoragePath
from lexmast.sources.tables import read_folders

_COMMIT_MARKERS_FOLDER = "_committed"
_MAX_PENDING_BATCHES = 64

Combine = Callable[[DataFrame], DataFrame]


class Batch(NamedTuple):
    """A committed batch. A snapshot supersedes all earlier batches."""

    name: str
    folder: str
    is_snapshot: bool


class BatchLog:
    """An ordered commit log of named batches. Each batch commits one or more tables atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.batches = [
            self._batch(marker)
            for marker in StoragePath(spark, f"{path}/{_COMMIT_MARKERS_FOLDER}").names()
        ]

    def __contains__(self, name: str) -> bool:
        return any(batch.name == name for batch in self.batches)

    def append(
        self,
        name: str,
        *,
        is_snapshot: bool = False,
        note: str = "",
        partition_by: Mapping[str, str] | None = None,
        **tables: DataFrame,
    ) -> bool:
        """Commit a batch and return True, or return False if ``name`` is already committed.

        Args:
            partition_by: Optional partition column for each table. To read a single partition,
                use the table name "<table>/<column>=<value>".
        """
        if name in self:
            return False
        batch_type = "snapshot" if is_snapshot else "batch"
        marker = f"{len(self.batches):010d}_{batch_type}_{uuid.uuid4().hex[:8]}_{quote(name, safe='')}"
        batch = self._batch(marker)
        for table, df in tables.items():
            partition_col = (partition_by or {}).get(table)
            df.write.parquet(f"{batch.folder}/{table}", partitionBy=partition_col)
        if note:
            StoragePath(self.spark, f"{batch.folder}/note").create(note)
        StoragePath(
            self.spark, f"{self.path}/{_COMMIT_MARKERS_FOLDER}/{marker}"
        ).create()
        self.batches.append(batch)
        return True

    def read(
        self,
        table: str,
        schema: StructType | str,
        batches: Sequence[Batch] | None = None,
    ) -> DataFrame:
        """Read a table from the given batches, or from all batches by default."""
        selected = self.batches if batches is None else batches
        return read_folders(
            self.spark, schema, (f"{batch.folder}/{table}" for batch in selected)
        )

    def note(self, batch: Batch) -> str:
        """Return the metadata note committed with a batch."""
        return StoragePath(self.spark, f"{batch.folder}/note").read()

    def _batch(self, marker: str) -> Batch:
        _, batch_type, _, name = marker.split("_", 3)
        return Batch(unquote(name), f"{self.path}/{marker}", batch_type == "snapshot")


class MergedTable:
    """A merge-on-read table with one row per key.

    To avoid rewriting a large table for every small batch, batches are stored as deltas alongside
    the latest snapshot and merged at read time. The table is compacted once the pending batches
    reach the snapshot's size in bytes, or their count reaches ``_MAX_PENDING_BATCHES``.

    Args:
        combine: Reduces rows of ``schema`` to one per key. Must be commutative and associative,
            because rows may be combined in any order and in multiple steps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        combine: Combine,
    ):
        self.log = BatchLog(spark, path)
        self.schema = schema
        self.key = key
        self.combine = combine
        self._sizes: dict[Batch, int] = {}

    def names(self) -> list[str]:
        """Return the names of all committed batches."""
        return [batch.name for batch in self.log.batches]

    def merge(self, name: str, df: DataFrame) -> bool:
        """Merge a batch and return True, or return False if ``name`` is already committed."""
        if name in self.log:
            return False
        active_batches = self._live()
        snapshot = active_batches[:1]
        pending = active_batches[1:]
        should_compact = len(pending) >= _MAX_PENDING_BATCHES or self._bytes(
            pending
        ) >= self._bytes(snapshot)
        if should_compact and active_batches:
            df = df.unionByName(self.log.read("rows", self.schema, active_batches))
        return self.log.append(name, is_snapshot=should_compact, rows=self.combine(df))

    def read(self) -> DataFrame:
        """Read the latest snapshot merged with all pending batches.

        If the pending keys are small enough to broadcast, only rows with those keys are shuffled.
        """
        active_batches = self._live()
        snapshot_df = self.log.read("rows", self.schema, active_batches[:1])
        if len(active_batches) <= 1:
            return snapshot_df
        pending_df = self.log.read("rows", self.schema, active_batches[1:])
        key_hash = F.xxhash64(*self.key)
        pending_keys = Lookup(pending_df.select(key_hash.alias("_key")), stored=True)
        if not pending_keys.size.fits_broadcast:
            return self.combine(snapshot_df.union(pending_df))
        unchanged_df, changed_df = (
            pending_keys.join(
                snapshot_df.withColumn("_key", key_hash), ["_key"], how
            ).drop("_key")
            for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(self.combine(changed_df.union(pending_df)))

    def compact(self) -> None:
        """Compact pending batches into a new snapshot so that reads are a plain scan."""
        if len(self._live()) > 1:
            self.log.append(
                f"compaction-{len(self.log.batches)}",
                is_snapshot=True,
                rows=self.read(),
            )

    def superseded_folders(self) -> list[str]:
        """Return directories that new readers no longer need, for a retention policy to delete."""
        return [batch.folder for batch in self.log.batches[: -len(self._live())]]

    def _live(self) -> list[Batch]:
        snapshot_indices = [
            i for i, batch in enumerate(self.log.batches) if batch.is_snapshot
        ]
        return self.log.batches[max(snapshot_indices, default=0) :]

    def _bytes(self, batches: Sequence[Batch]) -> int:
        for batch in set(batches) - self._sizes.keys():
            self._sizes[batch] = StoragePath(self.log.spark, batch.folder).size()
        return sum(self._sizes[batch] for batch in batches)


class PartitionedTable:
    """A table with one row per key, whose numbered partitions are read and rewritten independently.

    A batch rewrites only the affected partitions. Its note is a manifest that maps each partition
    to the batch containing its current data.

    Args:
        part: Partition ID expression. All rows with the same key must map to the same partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        part: Column,
        combine: Combine,
    ):
        self.log = BatchLog(spark, path)
        self.schema = schema
        self.part = part
        self.combine = combine
        manifest = (
            json.loads(self.log.note(self.log.batches[-1])) if self.log.batches else []
        )
        self._holders: dict[int, int] = dict(manifest)

    def merge(self, name: str, df: DataFrame, partition_ids: Sequence[int]) -> None:
        """Merge a batch unless already committed. All its rows must belong to ``partition_ids``."""
        if name in self.log:
            return
        merged_df = self.combine(df.unionByName(self.read(partition_ids))).withColumn(
            "part", self.part
        )
        manifest = self._holders | dict.fromkeys(partition_ids, len(self.log.batches))
        self.log.append(
            name,
            note=json.dumps(sorted(manifest.items())),
            partition_by={"rows": "part"},
            rows=merged_df.hint("rebalance", "part"),
        )
        self._holders = manifest

    def read(self, partition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected = (
            self._holders.keys()
            if partition_ids is None
            else self._holders.keys() & partition_ids
        )
        paths = (
            f"{self.log.batches[self._holders[n]].folder}/rows/part={n}"
            for n in selected
        )
        return read_folders(self.log.spark, self.schema, paths)
