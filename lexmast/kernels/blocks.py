"""Batches of points as NumPy arrays, with compact serialization for caching."""

from __future__ import annotations

import pickle
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lexmast.kernels.anchors import Anchors
from lexmast.kernels.arrays import ArrowRows, column, group_keys, to_matrix
from lexmast.kernels.kdtree import KdTree


class Block(NamedTuple):
    """A batch of points: coordinates of shape (axes, points), weights, group keys and anchors."""

    coords: np.ndarray
    weights: np.ndarray | float
    keys: np.ndarray
    anchors: Anchors

    @classmethod
    def of(
        cls,
        batch: ArrowRows,
        coords: Sequence[str],
        by: Sequence[str],
        weight_col: str | None = None,
    ) -> Block:
        """Build a block from a non-empty Arrow table or record batch."""
        points = to_matrix(batch, coords)
        keys = group_keys(batch, by)
        return cls(
            points,
            column(batch, weight_col) if weight_col else 1.0,
            keys,
            Anchors.of(points, keys),
        )

    def nearest(self, tree: KdTree) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest site and its distance."""
        return self.anchors.nearest(tree, self.coords, self.keys)

    def pack(self) -> bytes:
        """Serialize the block losslessly, using 11 bytes per point for float32 coordinates."""
        with np.errstate(over="ignore"):
            downcast = self.coords.astype(np.float32)
        points = downcast if np.array_equal(downcast, self.coords) else self.coords
        unique_keys, key_idx = np.unique(self.keys, return_inverse=True)
        key_idx = key_idx.astype(np.min_scalar_type(len(unique_keys)))
        return pickle.dumps(
            (points, self.weights, unique_keys, key_idx, *self.anchors), protocol=5
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Block:
        """Deserialize a block from the output of ``pack``."""
        points, weights, unique_keys, key_idx, *anchor_fields = pickle.loads(packed)
        return cls(
            points.astype(np.float64),
            weights,
            unique_keys[key_idx],
            Anchors(*anchor_fields),
        )
