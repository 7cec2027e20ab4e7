"""Hierarchical clustering by bisecting k-means, splitting all groups of a level in shared passes.

Group ids follow binary heap indexing: the root is group 1, and the children of ``g`` are ``2g``
and ``2g + 1``.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lexmast.functions.geo import PLANAR_COLUMNS
from lexmast.functions.numbers import all_finite

MAX_DEPTH = 14

_MIN_GAIN = 0.015
_GROUP_STATS_EXPRS = (
    "avg(x) AS x",
    "avg(y) AS y",
    "struct(min(x) AS x, min(y) AS y) AS low",
    "struct(max(x) AS x, max(y) AS y) AS high",
    "(var_pop(x) + var_pop(y)) * count(*) AS sse",
    "var_pop(x) >= var_pop(y) AS is_wide",
)


class _SplitLine(NamedTuple):
    """A line through (x, y) whose normal (dx, dy) points towards the right child."""

    x: float
    y: float
    dx: float
    dy: float


def cluster_hierarchy(points: DataFrame, depth: int = 6) -> DataFrame:
    """Add ``cluster_path`` to every finite point (x, y), with one binary digit per level.

    Each path prefix identifies an ancestor cluster. A group is split unless all its points
    coincide. Each split is refined until another 2-means iteration would reduce SSE by under 1.5%.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}, not {depth}")
    labelled = points.where(all_finite(*PLANAR_COLUMNS)).withColumn("_group", F.lit(1))
    # Cache each level so that its passes do not recompute the splits of all previous levels.
    levels = [labelled.select(*PLANAR_COLUMNS, "_group").persist()]
    try:
        group_stats = _collect_group_stats(levels[0])
        for _ in range(depth):
            splits, group_stats = _split_level(levels[-1], group_stats)
            if not splits:
                break
            if len(levels) > 1:
                levels.pop(0).unpersist()
            levels.append(_apply_splits(levels[-1], splits).persist())
            labelled = _apply_splits(labelled, splits)
    finally:
        for level in levels:
            level.unpersist()
    return labelled.select(
        *points.columns, F.substr(F.bin("_group"), F.lit(2)).alias("cluster_path")
    )


def _split_level(
    points: DataFrame, group_stats: dict[int, Row]
) -> tuple[dict[int, _SplitLine], dict[int, Row]]:
    """Return the split line of each divisible group and the statistics of its children."""
    splits, child_stats, best_sse = {}, {}, {}
    pending = {
        group_id: _choose_initial_split(stats)
        for group_id, stats in group_stats.items()
        if stats.low != stats.high
    }
    while pending:
        candidate_stats = _collect_group_stats(_apply_splits(points, pending))
        candidates, pending = pending, {}
        for group_id, split in candidates.items():
            left = candidate_stats.get(2 * group_id)
            right = candidate_stats.get(2 * group_id + 1)
            sse = left.sse + right.sse if left and right else math.inf
            # If the improvement is below the threshold, keep the previous split as converged.
            if sse < (1 - _MIN_GAIN) * best_sse.get(group_id, math.inf):
                splits[group_id], best_sse[group_id] = split, sse
                child_stats.update({2 * group_id: left, 2 * group_id + 1: right})
                pending[group_id] = _SplitLine(
                    x=(left.x + right.x) / 2,
                    y=(left.y + right.y) / 2,
                    dx=right.x - left.x,
                    dy=right.y - left.y,
                )
    return splits, child_stats


def _choose_initial_split(stats: Row) -> _SplitLine:
    """Split on the axis with the higher variance, ensuring that neither side is empty."""
    x, y = (
        min(
            max(stats[axis], stats.low[axis]),
            math.nextafter(stats.high[axis], -math.inf),
        )
        for axis in PLANAR_COLUMNS
    )
    split_on_x = stats.low.y == stats.high.y or (
        stats.low.x < stats.high.x and stats.is_wide
    )
    return _SplitLine(x, y, 1.0, 0.0) if split_on_x else _SplitLine(x, y, 0.0, 1.0)


def _apply_splits(points: DataFrame, splits: dict[int, _SplitLine]) -> DataFrame:
    """Assign each point to a child of its ``_group``, leaving groups without a split unchanged."""
    # Use one folded constant instead of a literal per value, so Spark reuses its generated code.
    splits_json = json.dumps(
        [splits.get(group_id) for group_id in range(max(splits) + 1)]
    )
    split = F.get(F.from_json(F.lit(splits_json), "array<array<double>>"), "_group")
    is_beyond = "(x - _cut[0]) * _cut[2] + (y - _cut[1]) * _cut[3] > 0"
    child_id = F.expr(f"coalesce(2 * _group + int({is_beyond}), _group)")
    # explode() stops Spark from inlining the column, which would multiply the plan size per level.
    with_split = points.withColumn("_cut", F.explode(F.array(split)))
    return with_split.withColumn("_group", child_id).drop("_cut")


def _collect_group_stats(points: DataFrame) -> dict[int, Row]:
    """Collect one row of statistics per group to the driver (at most 2^depth rows)."""
    stats_df = points.groupBy("_group").agg(*map(F.expr, _GROUP_STATS_EXPRS))
    return {row["_group"]: row for row in stats_df.collect()}
