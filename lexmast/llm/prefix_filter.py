"""Generate candidate pairs for a Jaccard similarity join without an all-pairs comparison.

Each set's tokens are sorted by ascending frequency. The overlap of two sets is bounded by the
shorter of their suffixes starting at the first shared token, so similar sets must share a token in
their prefixes (the prefix and positional filters of Xiao et al., 2008). Sets that share only a
frequent passage are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.operators.joins import Lookup, lookup_join
from lexmast.session import materialize

_TILE_ROWS = 256


def meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    """Return whether the Jaccard similarity for this overlap is at least ``threshold``."""
    return overlap / (size + other_size - overlap) >= threshold


def find_candidate_pairs(token_sets: DataFrame, threshold: float) -> DataFrame:
    """Return candidate node pairs (a, b), a superset of the similar pairs across components.

    Args:
        token_sets: Rows of ``node``, ``component`` and an array of distinct ``tokens``.
    """
    size, suffix_length = F.col("size"), F.col("rest")
    postings = token_sets.select(
        "node",
        "component",
        F.size("tokens").alias("size"),
        F.explode("tokens").alias("token"),
    )
    shared_tokens = postings.groupBy("token").count().where(F.col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("token")
    )
    prefix_postings = materialize(
        lookup_join(postings, shared_tokens, ["token"])
        .withColumn("rest", F.row_number().over(frequency_window))
        .where(meets_threshold(suffix_length, size, suffix_length, threshold))
        .drop("count")
    )

    # The smaller set in a pair needs a suffix long enough to match a set of the same size.
    can_be_smaller = meets_threshold(suffix_length, size, size, threshold)
    token_stats = (
        prefix_postings.where(can_be_smaller)
        .groupBy("token")
        .agg(
            F.min("size").alias("least_size"),
            F.min_by("component", F.xxhash64("token", "node")).alias("usual_component"),
        )
    )
    candidate_postings = materialize(
        lookup_join(prefix_postings, token_stats, ["token"])
        .where(
            (size >= F.col("least_size"))
            & meets_threshold(suffix_length, size, F.col("least_size"), threshold)
        )
        .withColumn("is_usual", F.col("component") == F.col("usual_component"))
    )

    # A very large component is sampled as usual_component for most of its tokens, which avoids
    # joining it with itself.
    posting = F.struct("node", "component", "size", "rest")
    join_flags = F.when(F.col("is_usual"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    smaller = candidate_postings.where(can_be_smaller).select(
        "token", "is_usual", posting.alias("a")
    )
    larger = candidate_postings.select(
        "token", F.explode(join_flags).alias("is_usual"), posting.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return (
        _tiled_join(smaller, larger, ["token", "is_usual"])
        .where((a["component"] != b["component"]) & (_rank(a) < _rank(b)))
        .where(
            meets_threshold(
                F.least(a["rest"], b["rest"]), a["size"], b["size"], threshold
            )
        )
        .select(a["node"].alias("a"), b["node"].alias("b"))
        .distinct()
    )


def _rank(posting: Column) -> Column:
    return F.struct(posting["size"].alias("size"), posting["node"].alias("node"))


def _tiled_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Equi-join with salting, spreading keys that are skewed on both sides over a grid of tasks."""
    tagged_keys = left.select(*join_keys, F.lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*join_keys, F.lit(False)))
    grid_sizes = Lookup(
        tagged_keys.groupBy(*join_keys)
        .agg(
            F.ceil(F.count_if(F.col("is_left")) / _TILE_ROWS).alias("n_rows"),
            F.ceil(F.count_if(~F.col("is_left")) / _TILE_ROWS).alias("n_columns"),
        )
        .where(F.col("n_rows") * F.col("n_columns") > 0)
    )

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return grid_sizes.join(df, join_keys).select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), F.col(f"n_{salt_col}s")).alias(salt_col),
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)).alias(
                replica_col
            ),
        )

    salted_keys = [*join_keys, "row", "column"]
    return add_salt(left, "row", "column").join(
        add_salt(right, "column", "row"), salted_keys
    )
