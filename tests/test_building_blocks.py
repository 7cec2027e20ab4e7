"""Tests for the skew-resistant join, running totals and connected components."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.operators.components import connected_components
from lexmast.operators.joins import lookup_join
from lexmast.operators.ordered import (
    Ordering,
    explode_range,
    top_n_per_group,
    add_running_totals,
)
from lexmast.operators.sizes import measure
from lexmast.session import MAX_BROADCAST_BYTES, settings, create_small_df
from tests import brute_force
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_builtin_join(spark, either_path, how):
    df = create_small_df(
        spark,
        [(7, 0)] * 200 + [(n % 9, n) for n in range(90)] + [(None, 1)],
        "key int, v long",
    )
    lookup_df = create_small_df(
        spark,
        [(7, "a"), (7, "b"), (2, "c"), (None, "d"), (99, "e")],
        "key long, w string",
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_lookup_join_spreads_hot_key_across_partitions(spark, beyond_limits):
    df = spark.range(4000).select(F.lit(7).alias("key"), "id")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(
            df, create_small_df(spark, [(7, "a")], "key int, w string"), ["key"]
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_broadcast_size_check_includes_string_and_array_bytes(spark):
    small_df = create_small_df(
        spark, [("a", [1]), (None, None)], "word string, ids array<long>"
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "100"}):
        assert measure(small_df) == (2, True)
        assert not measure(
            small_df.withColumn("word", F.repeat("word", 100))
        ).fits_broadcast
        assert not measure(
            small_df.withColumn("ids", F.sequence(F.lit(1), F.lit(9)))
        ).fits_broadcast


@pytest.mark.parametrize("stride", [1, 5000, 2**56])
def test_prefix_scans_carry_across_blocks_for_any_stride(spark, stride):
    values = [None if n % 7 in (0, 3, 4, 5) else n for n in range(60)]
    rows = [
        (group, (n - 30) * stride, value)
        for group in (1, 2)
        for n, value in enumerate(values)
    ]
    df = create_small_df(spark, rows, "book long, place long, value long")
    ordering = Ordering.of(df, ["book"], "place")
    prefix_sums = [0, *accumulate(value or 0 for value in values[:-1])]
    last_non_nulls = [None, *accumulate(values[:-1], lambda last, value: value or last)]
    for scan, expected in (
        (ordering.sum_before, prefix_sums),
        (ordering.last_before, last_non_nulls),
    ):
        result = scan(df, "value", "before").select("book", "place", "value", "before")
        assert_same_rows(
            result, [(*row, before) for row, before in zip(rows, expected * 2)]
        )


def test_running_totals_carry_across_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        ranked_df = add_running_totals(
            spark.range(100), [F.desc("id")], rank=F.lit(1), total=F.col("id")
        )
        assert_same_rows(
            ranked_df, [(n, 100 - n, sum(range(n, 100))) for n in range(100)]
        )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_n_per_group(df, ["group"], ["id"], 2, "rank")
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(0, 0, 1), (2, 0, 2), (1, 1, 1), (3, 1, 2)])


def test_explode_range_covers_long_ranges_without_gaps(spark):
    exploded_df = explode_range(spark.range(1), F.lit(5), F.lit(40_000), "n")
    assert sorted(row.n for row in exploded_df.collect()) == list(range(5, 40_001))


def test_connected_components_handles_chains_stars_and_self_loops(spark, either_path):
    shuffled_nodes = (1000 + np.random.default_rng(0).permutation(60)).tolist()
    edges = [(n, n + 1) for n in range(-40, 40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(5000, n) for n in range(2000, 2030)] + [(7000, 7000), (3, 2), (3, 2)]
    actual = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert_same_rows(actual, list(brute_force.components(edges).items()))


def test_top_n_per_group_avoids_window_for_large_n(spark):
    df = spark.range(6000).select("id", F.nullif(F.col("id") % 2, F.lit(1)).alias("g"))
    top_df = top_n_per_group(df, ["g"], [F.desc("id")], 1200, "place")
    expected = [
        (n, None if n % 2 else 0, (5999 - n) // 2 + 1) for n in range(3600, 6000)
    ]
    assert_same_rows(top_df, expected)
    assert "Window" not in get_physical_plan(top_df)
