import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.functions.geo import region_indices
from lexmast.operators import coverage, regions, service_areas
from lexmast.operators.density import density_clusters
from lexmast.operators.sketches import cells_per_region
from lexmast.operators.towers import as_lon_lat
from lexmast.plans import clustering, spatial, spatial_sql
from lexmast.plans.towers_sql import HAS_CELL_KEY, IS_POINT, ON_MAP, X_Y
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_point_df,
    collect_sorted_rows,
    run_sql,
    create_tower_df,
)


def make_tower(radio, lon, lat, **extra_fields):
    return {"radio": radio, "lon": lon, "lat": lat, **extra_fields}


def test_finds_neighbours_across_antimeridian_and_pole(spark, either_path):
    rows = [
        make_tower("GSM", 179.5, 0),
        make_tower("LTE", -179.5, 0),
        make_tower("LTE", 178.5, 0),
        make_tower("LTE", 170, 0),
        make_tower("LTE", 179.5, 0, net=2),
        make_tower("GSM", 0, 90, net=3),
        make_tower("LTE", 120, 90, net=3),
        make_tower("GSM", 0, 0, net=4),
        make_tower("GSM", 0, 0, net=None),
    ]
    metres_per_degree = math.radians(6_371_000)
    expected = [
        (1, 1, 2, metres_per_degree),
        (1, 2, 3, metres_per_degree),
        (6, 1, 7, 0.0),
    ]
    assert_same_rows(
        coverage.nearest_lte_in_network(create_tower_df(spark, rows), k=2), expected
    )


def test_nearest_tower_is_null_without_lte_towers(spark):
    gsm_only = create_tower_df(spark, [make_tower("GSM", 1, 1)])
    assert collect_sorted_rows(coverage.nearest_lte_tower(gsm_only)) == [
        (1, None, None)
    ]


def test_approx_nearest_neighbour_distance_is_within_ten_percent(spark, data_dir):
    exact = {
        row_id: distance
        for row_id, _, distance in collect_sorted_rows(
            run_sql(spatial_sql.NEAREST_LTE, data_dir)
        )
    }
    actual = spatial.approx_nearest_lte_tower(spark, data_dir).collect()
    assert len(actual) == len(exact)
    assert all(
        exact[row.row_id] <= row.distance <= 1.1 * exact[row.row_id] for row in actual
    )


def test_coverage_gaps_match_brute_force_from_one_metre_to_global_range(
    spark, either_path
):
    rng = np.random.default_rng(0)
    positions = brute_force.generate_clustered_points(6, 500)
    positions[:, 0] = np.float32((positions[:, 0] - positions[4, 0]) % 360 - 180)
    nets = rng.integers(4, size=500)
    ranges = (10 ** rng.uniform(0, 5.5, 500)).astype(int)
    is_lte = (np.arange(500) % 3 == 1) & (nets < 3)
    ranges[::7], ranges[np.flatnonzero(is_lte & (nets == 2))[0]] = -1, 2**62
    rows = [
        make_tower("LTE" if lte else "GSM", *position, net=net, range_m=range_m)
        for lte, position, net, range_m in zip(is_lte, positions, nets, ranges)
    ]
    covers = (
        (brute_force.metres(positions, positions) <= ranges)
        & is_lte
        & (nets == nets[:, None])
    )
    expected = [
        (int(row) + 1, not covers[row].any()) for row in np.flatnonzero(~is_lte)
    ]
    assert_same_rows(
        coverage.lte_coverage_gaps(create_tower_df(spark, rows)).select(
            "row_id", "in_gap"
        ),
        expected,
    )


def test_service_areas_match_exact_clipping(spark, either_path):
    positions = {
        tuple(position)
        for position in brute_force.generate_clustered_points(7, 200).tolist()
    }
    positions |= {(-180.0, -90.0), (180.0, 3.0)} | {
        (100.0 + x, 1.0 * y) for x in range(5) for y in range(5)
    }
    areas = service_areas.voronoi_areas(
        create_point_df(spark, positions).drop("row_id"), service_areas.WORLD_BOUNDS
    )
    expected = [
        (*site, brute_force.voronoi_area(site, positions, service_areas.WORLD_BOUNDS))
        for site in positions
    ]
    assert_same_rows(areas, expected)


def test_service_areas_handle_single_site_and_empty_input(spark):
    towers = create_tower_df(
        spark,
        [
            make_tower("LTE", 0.0, 5),
            make_tower("LTE", -0.0, 5),
            make_tower("LTE", 181, 0),
        ],
    )
    assert_same_rows(service_areas.lte_service_areas(towers), [(0.0, 5.0, 2, 64800.0)])
    assert collect_sorted_rows(service_areas.lte_service_areas(towers.limit(0))) == []


def test_service_areas_sum_to_total_map_area(spark, data_dir, either_path):
    areas = [
        row.area_sq_deg for row in spatial.lte_service_areas(spark, data_dir).collect()
    ]
    assert min(areas) > 0 and math.fsum(areas) == pytest.approx(64800, rel=1e-12)


@pytest.mark.parametrize("min_points", [2, 5])
def test_density_clusters_match_brute_force(spark, either_path, min_points):
    rng = np.random.default_rng(min_points)
    blobs = np.repeat(rng.uniform(-7, 7, (90, 2)), 6, axis=0) + rng.normal(
        0, 0.08, (540, 2)
    )
    eps_spaced_points = [(20.0 + step, 0.0) for step in range(4) for _ in range(5)]
    distant_points = [(1e30, 0.0)] * 5 + [(2e30, 0.0)] * 5 + [(3e30, 0.0)]
    points = np.vstack(
        [
            blobs,
            rng.uniform(-9, 9, (150, 2)),
            [blobs[0]] * 300,
            eps_spaced_points,
            distant_points,
        ]
    )
    actual = density_clusters(
        create_point_df(spark, [*points, (math.nan, 0)]), "row_id", 1.0, min_points
    )
    assert_same_rows(actual, brute_force.dbscan(points, 1.0, min_points))


def test_quadtree_splits_at_midlines_and_stops_at_max_depth(spark):
    rows = [make_tower("GSM", 0, 0)] * 3 + [
        make_tower(None, -1e-30, 0),
        make_tower("", 180, -90),
        make_tower("GSM", 181, 0),
    ]
    expected = [
        ("1", 0.0, 180.0, -90.0, 0.0, 1),
        ("2", -180.0, 0.0, 0.0, 90.0, 1),
        ("300", 0.0, 45.0, 0.0, 22.5, 3),
    ]
    assert_same_rows(
        regions.split_map_regions(create_tower_df(spark, rows), parts=4, max_depth=3),
        expected,
    )


def test_stitching_merges_cluster_on_region_corner_but_not_its_neighbours(spark):
    rng = np.random.default_rng(0)
    centers = np.repeat(
        [(1.0, 1.0), (0.5, 0.5), (1.5, 0.5), (5.8, 5.5), (6.2, 5.5)], 100, axis=0
    )
    towers = as_lon_lat(
        create_point_df(spark, centers + rng.normal(0, 0.02, centers.shape))
    )
    labelled = towers.withColumns(
        {**region_indices(1), "centroid": F.floor(F.col("row_id") / 100)}
    )
    stitched = regions.stitch_region_clusters(labelled).select(
        "row_id", "cluster_id", "n_pieces"
    )
    assert_same_rows(
        stitched,
        [
            (row_id, row_id // 100 * 100, 4 if row_id < 100 else 1)
            for row_id in range(500)
        ],
    )


def test_stitching_merges_cross_region_clusters_and_keeps_neighbours_separate(
    spark, tmp_path
):
    # The first blob has seeds on both sides of a region boundary. The second has one seed and
    # extends into a region whose only seed is in the third blob. The last extends into a region
    # with no seeds.
    blob_centers = [
        (1.0, 0.5),
        (3.0, 0.5),
        (3.5, 0.5),
        (0.7, 0.5),
        (1.3, 0.5),
        (8.0, 0.5),
    ]
    seeds = [(0.99, 0.5), (1.01, 0.5), (2.99, 0.5), *blob_centers[2:5], (7.99, 0.5)]
    positions = np.repeat(blob_centers, 100, axis=0) + np.random.default_rng(0).normal(
        0, 0.02, (600, 2)
    )
    rows = [make_tower("GSM", *position) for position in positions]
    rows += [
        make_tower("LTE", *position, cell=cell) for cell, position in enumerate(seeds)
    ]
    create_tower_df(spark, rows).write.parquet(str(tmp_path / "towers.parquet"))
    stitched = (
        spatial.stitch_region_clusters(spark, str(tmp_path))
        .orderBy("row_id")
        .toPandas()
    )
    by_blob = stitched.groupby((stitched["row_id"] - 1) // 100)
    assert by_blob["region_centroid"].nunique().tolist() == [2, 2, 1, 1, 1, 2]
    assert (
        by_blob["cluster_id"].nunique().max() == 1
        and stitched["cluster_id"].nunique() == 6
    )
    assert by_blob["n_pieces"].max().tolist() == [2, 1, 1, 1, 1, 1]


def test_stitched_towers_are_assigned_to_nearest_center(spark, data_dir):
    points = run_sql(
        f"SELECT {X_Y} FROM towers WHERE {IS_POINT} AND {ON_MAP} ORDER BY row_id",
        data_dir,
    )
    points = np.column_stack(points.columns)
    stitched = (
        spatial.stitch_region_clusters(spark, data_dir).orderBy("row_id").toPandas()
    )
    centers = stitched[["center_lon", "center_lat"]].to_numpy()
    min_distances = brute_force.distances(points, np.unique(centers, axis=0)).min(
        axis=1
    )
    assert np.hypot(*(points - centers).T) == pytest.approx(min_distances)
    assert stitched["n_pieces"].max() > 1
    regional = (
        clustering.cluster_towers_per_region(spark, data_dir)
        .orderBy("row_id")
        .toPandas()
    )
    assert stitched["region_centroid"].tolist() == regional["centroid"].tolist()


def test_approx_distinct_cell_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT floor(lon::DOUBLE / 10)::INT AS x, floor(lat::DOUBLE / 10)::INT AS y, count(*),
            count(DISTINCT (radio, mcc, net, area, cell))
        FROM (FROM towers UNION ALL BY NAME FROM tower_updates)
        WHERE {ON_MAP} AND {HAS_CELL_KEY} GROUP BY GROUPING SETS ((x, y), ())""",
        data_dir,
    )
    for actual, expected in zip(
        collect_sorted_rows(spatial.approx_cells_per_region(spark, data_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3] == pytest.approx(
            expected[3], rel=0.05
        )
    assert collect_sorted_rows(cells_per_region(create_tower_df(spark, []))) == [
        (None, None, 0, 0)
    ]
