"""Computes the convex hull of each cluster."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexmast.kernels.arrays import group_keys, to_matrix
from lexmast.kernels.hull import convex_hull_vertices
from lexmast.operators.reports import POSITION_COLUMNS, filter_labelled_points
from lexmast.operators.sizes import estimate_bytes
from lexmast.session import rows_per_task

_MAX_DIRECT_MERGES = 16
_MAX_SALTS = 4096


def cluster_outlines(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's convex hull vertices, numbered counter-clockwise from the westernmost.

    Merging partial hulls gives the full hull, so hulls are first computed per partition and only
    their vertices are shuffled. Large inputs are merged in two stages, the first on a salted key.
    """
    cluster_cols = [*by, "centroid"]
    # Adding zero normalizes -0.0 to 0.0.
    df = filter_labelled_points(points).select(
        *cluster_cols, *((F.col(axis) + 0.0).alias(axis) for axis in POSITION_COLUMNS)
    )
    num_tasks = estimate_bytes(df) // (
        8 * len(df.columns) * rows_per_task(df.sparkSession)
    )
    vertices = _compute_partition_hulls(df, cluster_cols)
    if num_tasks > _MAX_DIRECT_MERGES:
        salt = F.pmod(
            F.xxhash64(*POSITION_COLUMNS), min(math.isqrt(num_tasks), _MAX_SALTS)
        )
        vertices = _compute_partition_hulls(
            vertices.repartition(*cluster_cols, salt), cluster_cols
        )
    hulls = _compute_partition_hulls(vertices.repartition(*cluster_cols), cluster_cols)
    return hulls.select(*cluster_cols, "corner_no", *POSITION_COLUMNS)


def _compute_partition_hulls(df: DataFrame, cluster_cols: list[str]) -> DataFrame:
    """Compute cluster hulls per partition, keeping one batch and one partial hull in memory."""

    def number_vertices(
        table: pa.Table, group_ids: np.ndarray, vertices: np.ndarray
    ) -> list[pa.RecordBatch]:
        vertex_groups = group_ids[vertices]
        ranks = np.arange(1, len(vertices) + 1) - np.searchsorted(
            vertex_groups, vertex_groups
        )
        return (
            table.take(vertices)
            .append_column("corner_no", pa.array(ranks, pa.int32()))
            .to_batches()
        )

    def compute_hulls(batches):
        carryover, last_hull = [], []
        for batch in batches:
            table = pa.Table.from_batches([*carryover, batch])
            keys = group_keys(table, cluster_cols)
            group_ids = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
            vertices = convex_hull_vertices(
                group_ids, *to_matrix(table, POSITION_COLUMNS)
            )
            in_last_group = group_ids[vertices] == group_ids[-1]
            yield from number_vertices(table, group_ids, vertices[~in_last_group])
            carryover = table.take(np.sort(vertices[in_last_group])).to_batches()
            last_hull = number_vertices(table, group_ids, vertices[in_last_group])
        yield from last_hull

    df = df.select(*cluster_cols, *POSITION_COLUMNS).sortWithinPartitions(
        *cluster_cols, *POSITION_COLUMNS
    )
    return df.mapInArrow(
        compute_hulls, StructType([*df.schema]).add("corner_no", "integer")
    )
