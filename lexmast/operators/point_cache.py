"""Caches points on the executors for iterative algorithms."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite
from lexmast.kernels.arrays import column
from lexmast.kernels.blocks import Block
from lexmast.kernels.worker import warm_up
from lexmast.operators.sizes import repartition_if_small
from lexmast.session import max_broadcast_bytes

_COORDINATES_PER_BLOCK = 1 << 20


class PointCache:
    """Context manager that caches points with finite coordinates as packed arrays.

    Each task reads whole arrays, which avoids per-row conversion. The cache preserves lineage, so
    blocks are recomputed if an executor is lost.

    Args:
        by: Integer columns that divide the points into independent groups.
        weight: A column of positive weights. If omitted, every point has weight 1.
    """

    def __init__(
        self,
        points: DataFrame,
        coords: Sequence[str] = PLANAR_COLUMNS,
        by: Sequence[str] = (),
        weight: str | None = None,
    ):
        self.spark = points.sparkSession
        self.coords = list(coords)
        self.by = list(by)
        self.weight = weight
        weight_cols = [weight] if weight else []
        self.rows = points.where(all_finite(*coords)).select(*by, *coords, *weight_cols)
        self._kept: list[DataFrame] = []

    def __enter__(self) -> PointCache:
        return self

    def __exit__(self, *_) -> None:
        for df in self._kept:
            df.unpersist()

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the ``with`` block exits."""
        self._kept.append(df.persist())
        return df

    def total(
        self, accumulate: Callable[[Block, np.ndarray], None], shape: tuple[int, int]
    ) -> np.ndarray:
        """Sum statistics per slot in one pass, returning an array of shape (statistics, slots).

        ``accumulate`` adds one block's contribution to such an array in place. If the combined size
        of the partial sums could exceed the broadcast limit, Spark aggregates them before they are
        collected to the driver.
        """
        sum_cols = [f"sum_{i}" for i in range(shape[0])]

        def sum_partition(batches):
            warm_up()
            sums = np.zeros(shape)
            for batch in batches:
                for packed in batch["block"]:
                    accumulate(Block.unpack(packed.as_buffer()), sums)
            nonzero_slots = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_slots, *sums[:, nonzero_slots]], ["slot", *sum_cols]
            )

        schema = ", ".join(["slot long", *(f"{name} double" for name in sum_cols)])
        partial_sums = self._blocks.mapInArrow(sum_partition, schema)
        if self._partitions * shape[0] * shape[1] * 8 > max_broadcast_bytes(self.spark):
            partial_sums = partial_sums.groupBy("slot").agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
        collected = partial_sums.toArrow()
        slots = column(collected, "slot", np.int64)
        sums = [
            np.bincount(slots, column(collected, name), shape[1]) for name in sum_cols
        ]
        return np.array(sums, np.float64)

    @cached_property
    def _blocks(self) -> DataFrame:
        coords = self.coords
        by = self.by
        weight = self.weight

        def pack_blocks(batches):
            warm_up()
            for table in _rebatch(batches, _COORDINATES_PER_BLOCK // len(coords)):
                yield pa.record_batch(
                    {"block": [Block.of(table, coords, by, weight).pack()]}
                )

        return self.keep(
            repartition_if_small(self.rows).mapInArrow(pack_blocks, "block binary")
        )

    @cached_property
    def _partitions(self) -> int:
        return self._blocks.rdd.getNumPartitions()


def _rebatch(batches: Iterator[pa.RecordBatch], target_rows: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
