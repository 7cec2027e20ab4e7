"""Deterministic random numbers derived from a seed and a row key.

Unlike ``rand`` and ``randn``, the values are stable across repartitioning and task retries.
Streams with different names are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, stream: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    key_hash = F.xxhash64(F.lit(seed).cast("long"), F.lit(stream), *key_cols)
    return (F.shiftrightunsigned(key_hash, 12) + 0.5) / float(1 << 52)


def gaussian(seed: int, stream: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log(uniform(seed, f"{stream} radius", *key_cols)))
    return radius * F.cos(2 * math.pi * uniform(seed, f"{stream} angle", *key_cols))
