"""Conversions between Arrow columns and the NumPy array shapes that the other kernels expect."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from lexmast.kernels.kdtree import NO_SITE, KdTree, Search

ArrowRows = pa.Table | pa.RecordBatch


def column(batch: ArrowRows, name: str, dtype=np.float64) -> np.ndarray:
    """Convert a column to a NumPy array. Numeric nulls become NaN."""
    return batch.column(name).to_numpy(zero_copy_only=False).astype(dtype, copy=False)


def to_matrix(batch: ArrowRows, names: Sequence[str]) -> np.ndarray:
    """Stack columns into a float64 array of shape (columns, rows)."""
    return np.stack([column(batch, name) for name in names])


def group_keys(batch: ArrowRows, by: Sequence[str]) -> np.ndarray:
    """Encode the integer ``by`` columns as one sortable composite key per row.

    Keys are equal exactly when all ``by`` columns match under null-safe equality.
    """
    if not by:
        return np.zeros(batch.num_rows, np.int8)
    key_cols = [batch.column(name) for name in by]
    fields = [np.asarray(col.fill_null(0), np.int64) for col in key_cols]
    fields += [np.asarray(col.is_valid()) for col in key_cols]
    records = np.rec.fromarrays(fields)
    return np.asarray(records).view(f"S{records.itemsize}")


def build_site_tree(
    sites: ArrowRows, coords: Sequence[str], by: Sequence[str], search: Search
) -> KdTree:
    """Build a k-d tree over ``sites``, which must have an ``id`` column."""
    return KdTree(
        column(sites, "id", np.int64),
        to_matrix(sites, coords),
        group_keys(sites, by),
        search,
    )


def nearest_lists(tree: KdTree, points: np.ndarray, keys: np.ndarray) -> pa.ListArray:
    """Return each point's nearest sites as (rank, id, distance) structs that sort nearest first."""
    sites, euclidean_distances = (result.T for result in tree.nearest(points, keys))
    is_match = sites != NO_SITE
    rank, distance = tree.search.measure(euclidean_distances[is_match])
    entries = pa.StructArray.from_arrays(
        [rank, tree.ids[sites[is_match]], distance], ["rank", "id", "distance"]
    )
    offsets = np.concatenate([[0], is_match.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, entries)
