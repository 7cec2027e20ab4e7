import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.kernels.kdtree import Search
from lexmast.operators.nearest import assign_nearest, find_nearest_sites
from lexmast.session import ROWS_PER_TASK, settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    create_point_df,
    create_centroid_df,
)


def create_site_df(spark, positions):
    return create_point_df(spark, positions).withColumnRenamed("row_id", "id")


def collect_nearest_ids(df):
    return [[site.id for site in row.nearest] for row in df.orderBy("row_id").collect()]


@pytest.mark.parametrize("k", [1, 3])
def test_nearest_sites_match_brute_force_on_skewed_data(spark, either_path, k):
    points, sites = np.split(brute_force.generate_clustered_points(1, 1400), 2)
    result = find_nearest_sites(
        create_point_df(spark, points), create_site_df(spark, sites), Search(k)
    )
    expected = np.argsort(brute_force.distances(points, sites), axis=1, kind="stable")[
        :, :k
    ]
    assert collect_nearest_ids(result) == expected.tolist()


@pytest.mark.parametrize(
    "search", [Search(k=2), Search(tolerance=0.1)], ids=["exact", "tolerant"]
)
def test_finds_nearest_sites_with_tiles_built_from_sparse_sample(
    spark, beyond_limits, search
):
    points = np.vstack(
        [
            brute_force.generate_clustered_points(2, 600),
            brute_force.generate_clustered_points(3, 600),
        ]
    )
    sites = brute_force.generate_clustered_points(2, 20_000)
    with settings(spark, {ROWS_PER_TASK: "2500"}):
        nearest_ids = collect_nearest_ids(
            find_nearest_sites(
                create_point_df(spark, points), create_site_df(spark, sites), search
            )
        )
    distance_matrix = brute_force.distances(points, sites)
    min_distances = np.partition(distance_matrix, [0, 1], axis=1)[:, : search.k]
    assert (
        np.take_along_axis(distance_matrix, np.array(nearest_ids), 1)
        <= (1 + search.tolerance) * min_distances
    ).all()
    assert all(len(set(ids)) == search.k for ids in nearest_ids)


def test_points_match_only_sites_with_same_group_key(spark, either_path):
    points, sites = np.split(brute_force.generate_clustered_points(4, 600), 2)
    # Group 0 is a hot key, group 1 has two sites, group 2 has none, and null is a separate group.
    point_groups = [(0, 1, 2, None)[i % 4] for i in range(300)]
    site_groups = [1, 1] + [None] * 10 + [0] * 288
    input_dfs = [
        df.withColumn("group", F.lit(groups)[F.col(df.columns[0]).cast("int")])
        for df, groups in (
            (create_point_df(spark, points), point_groups),
            (create_site_df(spark, sites), site_groups),
        )
    ]
    ranked_site_ids = np.argsort(
        brute_force.distances(points, sites), axis=1, kind="stable"
    ).tolist()
    expected = [
        [site_id for site_id in ids if site_groups[site_id] == group][:3]
        for ids, group in zip(ranked_site_ids, point_groups)
    ]
    assert (
        collect_nearest_ids(find_nearest_sites(*input_dfs, Search(3), by=["group"]))
        == expected
    )


def test_handles_ties_duplicates_and_invalid_coordinates(spark, either_path):
    positions = [
        (0, 0),
        (0, 0),
        (None, 0),
        (math.nan, 0),
        (math.inf, 0),
        (1e200, 0),
        (-0.0, 9),
    ]
    seeds = create_centroid_df(
        spark, [(5, -1, 0), (3, 1, 0), (1, None, 0), (2, 0, math.nan), (5, 0, 9)]
    )
    assignments = assign_nearest(
        create_point_df(spark, positions).drop("row_id"), seeds
    )
    assert_same_rows(
        assignments.select("centroid", "distance"),
        [(3, 1.0)] * 2 + [(-1, None)] * 4 + [(5, 0.0)],
    )


def test_points_are_unassigned_without_sites(spark):
    assignments = assign_nearest(
        create_point_df(spark, [(1, 2)]), create_centroid_df(spark, [])
    )
    assert_same_rows(assignments, [(0, 1.0, 2.0, -1, None)])


def test_small_site_table_avoids_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        assign_nearest(
            create_point_df(spark, [(1, 2)]), create_centroid_df(spark, [(1, 0, 0)])
        )
    )


def test_large_site_table_uses_cogroup_instead_of_broadcast(spark, beyond_limits):
    plan = get_physical_plan(
        assign_nearest(
            create_point_df(spark, [(1, 2)]), create_centroid_df(spark, [(1, 0, 0)])
        )
    )
    assert "CoGroups" in plan and "Broadcast" not in plan
