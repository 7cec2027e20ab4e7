import math

import pytest

from lexmast.operators import tower_checks, towers
from lexmast.plans import towers as plans
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    create_tower_df,
)

SAMPLE_TOWERS = [
    dict(zip(("radio", "net", "cell", "lon", "lat"), row))
    for row in [
        ("LTE", 1, 101, 13.0, 52.0),
        ("LTE", 2, 102, 14.0, 52.0),
        ("LTE", 12, 103, 20.0, 60.0),
        ("GSM", 1, 201, 13.0, 52.25),
        ("UMTS", 2, 202, 13.25, 52.25),
        ("GSM", 12, 203, 14.0, 52.5),
        ("CDMA", 3, 204, 14.25, 52.5),
        ("lte", 1, 205, 13.125, 52.25),
    ]
]
INVALID_TOWERS = [
    {"radio": ""},
    {"radio": None},
    {"radio": "GSM", "lon": math.nan},
    {"radio": "LTE", "cell": None},
]


@pytest.mark.parametrize(
    ("arguments", "clusters"),
    [
        ({}, {101: [201, 202, 205], 102: [203, 204]}),
        ({"k": 1}, {101: [201, 202, 203, 204, 205]}),
        ({"mnc": "12"}, {101: [201, 202, 205], 102: [203]}),
        ({"mnc": "12", "match": "exact"}, {103: [203]}),
        ({"mnc": "3", "k": 9}, {-1: [204]}),
    ],
)
def test_cluster_towers(spark, arguments, clusters):
    labelled = towers.cluster_towers(
        create_tower_df(spark, INVALID_TOWERS + SAMPLE_TOWERS),
        keep=["cell"],
        **arguments
    )
    expected = [
        (cell, centroid) for centroid, cells in clusters.items() for cell in cells
    ]
    assert_same_rows(labelled.select("cell", "centroid"), expected)


@pytest.mark.parametrize(
    "arguments",
    [{"mnc": "3"}, {"k": 0}, {"iterations": 0}, {"mnc": "1", "match": "fuzzy"}],
)
def test_cluster_towers_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        towers.cluster_towers(create_tower_df(spark, SAMPLE_TOWERS), **arguments)


@pytest.mark.parametrize("flag", ["12,77,410", "007", "3-4", "", "abc", "1 2"])
def test_parse_network_codes_matches_substrings_of_flag(flag):
    assert towers.parse_network_codes(flag) == [
        code for code in range(-999, 1000) if str(code) in flag
    ]


def test_network_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "PushedFilters: [In(net" in get_physical_plan(
        plans.filter_networks(spark, data_dir)
    )


def test_centroid_ids_wrap_to_int32_and_positions_round_to_float32(spark):
    rows = [
        {"radio": "LTE", "cell": cell, "lon": 13.405, "lat": 52.52}
        for cell in (4294967297, 2147483648)
    ]
    position = (13.404999732971191, 52.52000045776367)
    centroids = towers.towers_to_centroids(create_tower_df(spark, rows))
    assert collect_sorted_rows(centroids) == [(-(2**31), *position), (1, *position)]


def test_first_k_seeds_are_independent_of_execution_path(spark, either_path):
    towers_df = create_tower_df(
        spark, [{"radio": "LTE", "cell": cell * 37 % 101} for cell in range(101)]
    )
    assert_same_rows(
        towers.first_k_seeds(towers_df, 60).select("cell"),
        [(cell,) for cell in range(60)],
    )


def test_find_excluded_towers_returns_exclusion_reasons(spark):
    towers_df = create_tower_df(
        spark,
        [
            *INVALID_TOWERS,
            {"radio": "GSM", "net": None},
            {"radio": "", "net": 5},
            *SAMPLE_TOWERS,
        ],
    )
    reasons = [
        (1, "no radio"),
        (2, "no radio"),
        (3, "no position"),
        (4, "LTE without cell"),
    ]
    assert_same_rows(
        towers.find_excluded_towers(towers_df).select("row_id", "reason"),
        [*reasons, (6, "no radio")],
    )
    assert_same_rows(
        towers.find_excluded_towers(towers_df, "1").select("row_id", "reason"),
        [*reasons, (5, "no network")],
    )


def test_count_seed_towers_returns_total_row_for_empty_input(spark):
    counts = tower_checks.count_seed_towers(create_tower_df(spark, []))
    assert collect_sorted_rows(counts) == [(True, None, 0, 0, 0)]
