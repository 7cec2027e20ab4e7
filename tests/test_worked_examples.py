"""Test the built-in analyses on small tables with hand-computed expected results."""

import math
from datetime import datetime, timezone

import pytest

from lexmast import schemas
from lexmast.plans import clustering, reports, towers, words
from lexmast.session import create_small_df
from tests.support import assert_same_rows, create_df_with_defaults, create_tower_df

# Seed 1 converges to longitude 2 and seed 2 to 9. No points are assigned to seed 3.
COLLINEAR_TOWERS = [
    *(
        {"radio": "LTE", "cell": cell, "lon": lon}
        for cell, lon in ((1, 0), (2, 10), (3, 50))
    ),
    {"radio": "GSM", "cell": 4, "lon": 0, "samples": 10},
    {"radio": "GSM", "cell": 5, "lon": 1, "samples": None, "net": None},
    {"radio": "lte", "cell": 6, "lon": 5, "samples": 7},
    {"radio": "GSM", "cell": 7, "lon": 9},
    {"radio": "GSM", "cell": 8, "lon": math.nan},
]
BOOK_LINES = [
    (1, "The the THE, sea"),
    (1, "the sea's end"),
    (2, "The end. End"),
    (3, "42"),
    (3, None),
]
RUN_ASSIGNMENTS = [
    *[
        (1, 2, 7, 184.0, 1.0),
        (1, 3, 7, 184.0, 1.0),
        (1, 4, 7, 178.0, -2.0),
        (1, 5, -1, -0.01, 0.0),
    ],
    *[(1, 6, None, 0.0, 0.0), (1, 7, 7, math.inf, 0.0), (2, 2, 7, 1e9, 0.5)],
]


@pytest.fixture
def folder(tmp_path):
    """Provide a function that writes named tables as Parquet and returns the data directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_tables


@pytest.fixture
def street(spark, folder):
    return folder(towers=create_tower_df(spark, COLLINEAR_TOWERS))


@pytest.fixture
def runs(spark, folder):
    schema = "run_id long, line_no long, centroid long, lon double, lat double"
    return folder(plot_points=create_small_df(spark, RUN_ASSIGNMENTS, schema))


def create_book_df(spark, lines):
    rows = [
        (book_id, line_no, text, None) for line_no, (book_id, text) in enumerate(lines)
    ]
    return create_small_df(spark, rows, schemas.BOOK_LINE.simpleString())


@pytest.fixture
def books(spark, folder):
    return folder(book_lines=create_book_df(spark, BOOK_LINES))


def test_cluster_summary(spark, runs):
    expected = [
        (1, 7, 3, 182.0, 0.0, 178.0, 184.0, -2.0, 1.0),
        (1, -1, 1, -0.01, 0.0, -0.01, -0.01, 0.0, 0.0),
        (2, 7, 1, 1e9, 0.5, 1e9, 1e9, 0.5, 0.5),
    ]
    assert_same_rows(reports.cluster_summary(spark, runs), expected)


def test_cluster_plot_grid_includes_out_of_range_coordinates(spark, runs):
    expected = [
        (1, 7, 184 * 64, 64, 1, 2),
        (1, 7, 178 * 64, -128, 1, 1),
        (1, -1, -1, 0, 0, 1),
    ]
    expected.append((2, 7, 64 * 10**9, 32, 0, 1))
    assert_same_rows(reports.cluster_plot_grid(spark, runs), expected)


def test_cluster_plot_grid_totals_match_cluster_summary(spark, data_dir):
    grid_totals_df = (
        reports.cluster_plot_grid(spark, data_dir)
        .groupBy("run_id", "centroid")
        .sum("n_points")
    )
    summary_df = reports.cluster_summary(spark, data_dir).select(
        "run_id", "centroid", "n_points"
    )
    assert_same_rows(grid_totals_df, summary_df)


def test_audit_towers(spark, folder):
    rows = [
        {"radio": "GSM", "cell": None, "lon": 0, "lat": -0.0},
        {"radio": "GSM", "cell": None, "lon": 180, "lat": 90.5},
        {"radio": "LTE ", "lon": math.inf},
        {"radio": None, "net": None, "lat": None},
    ]
    audit_df = towers.audit_towers(spark, folder(towers=create_tower_df(spark, rows)))
    assert_same_rows(audit_df, [(1, 1, 3, 1, 1, 1, 1, 1), (1, None, 1, 1, 0, 0, 1, 0)])


def test_seed_id_collisions(spark, folder):
    rows = [
        {"radio": "LTE", "cell": -1, "lon": 179},
        {"radio": "LTE", "cell": 2**32 - 1, "lon": -179, "net": None},
        {"radio": "LTE", "cell": -1, "lat": 3},
        *[{"radio": "LTE", "cell": 5}, {"radio": "lte", "cell": 5}],
        {"radio": "LTE", "cell": 5, "lon": None},
    ]
    collisions_df = towers.seed_id_collisions(
        spark, folder(towers=create_tower_df(spark, rows))
    )
    assert_same_rows(collisions_df, [(-1, 3, 2, 2, 358.0, 2.0)])


def test_cluster_radio_mix(spark, street):
    expected = [
        (1, "GSM", 2, 2, 10, 2 / 3),
        (1, "lte", 1, 1, 7, 1 / 3),
        (2, "GSM", 1, 1, 1, 1.0),
    ]
    assert_same_rows(clustering.cluster_radio_mix(spark, street), expected)


def test_seed_drift(spark, street):
    expected = [(1, 1, 2.0, 3, None), (2, 2, 1.0, 1, None), (3, 3, None, 0, 1)]
    assert_same_rows(clustering.seed_drift(spark, street), expected)


@pytest.mark.parametrize(
    ("far_end", "expected"), [(9, []), (8.75, [(6, 1, 3.0, 2, 3.75)])]
)
def test_border_towers_are_nearly_equidistant_from_two_centroids(
    spark, folder, far_end, expected
):
    rows = [
        {**row, "lon": far_end} if row["cell"] == 7 else row for row in COLLINEAR_TOWERS
    ]
    result_df = clustering.cluster_border_towers(
        spark, folder(towers=create_tower_df(spark, rows))
    )
    assert_same_rows(result_df, expected)


def test_recluster_after_updates(spark, street, folder):
    arrival = {"arrived_at": datetime(2024, 3, 1, tzinfo=timezone.utc)}
    updates = [
        {"update_id": 1, "radio": "lte", "cell": 6, "lon": 12, **arrival},
        {"update_id": 2, "radio": "GSM", "cell": 4, "lon": 99, "updated": 0, **arrival},
        {"update_id": 3, "radio": "NR", "cell": 9, "lon": 15, **arrival},
    ]
    folder(tower_updates=create_df_with_defaults(spark, updates, schemas.TOWER_UPDATE))
    # Cell 6 moves and cell 9 is new. The update for cell 4 is stale, and cell 5 has a null network.
    expected = [(1, 0.0, 1.0, 1), (2, 12.0, 1.0, 3)]
    assert_same_rows(clustering.recluster_after_updates(spark, street), expected)


def test_word_spellings(spark, books):
    expected = [("the", 5, 3, "The", 2), ("end", 3, 3, "End", 1)]
    expected += [("sea", 1, 1, "sea", 1), ("seas", 1, 1, "sea's", 1)]
    assert_same_rows(words.word_spellings(spark, books), expected)


def test_word_rank_coverage(spark, books):
    expected = [
        ("the", 5, 1, 0.5),
        ("end", 3, 2, 0.8),
        ("sea", 1, 3, 0.9),
        ("seas", 1, 4, 1.0),
    ]
    assert_same_rows(words.word_rank_coverage(spark, books), expected)


def test_top_words_per_book(spark, books):
    expected = [
        (1, rank, word, 1, 1 / 7) for rank, word in enumerate(["end", "sea", "seas"], 2)
    ]
    expected += [
        (1, 1, "the", 4, 4 / 7),
        (2, 1, "end", 2, 2 / 3),
        (2, 2, "the", 1, 1 / 3),
    ]
    assert_same_rows(words.top_words_per_book(spark, books), expected)


def test_distinctive_words(spark, books):
    expected = [(1, 1, "sea", 1, 1, math.log(2)), (1, 2, "seas", 1, 1, math.log(2))]
    expected += [(1, 3, "end", 1, 2, 0.0), (1, 4, "the", 4, 2, 0.0)]
    expected += [(2, 1, "end", 2, 2, 0.0), (2, 2, "the", 1, 2, 0.0)]
    assert_same_rows(words.distinctive_words(spark, books), expected)


def test_cluster_books_by_words(spark, folder):
    # Books 1 to 8 are the seeds. Ties between identical seeds go to the lowest ID.
    lines = [(book_id, "a a a b") for book_id in range(1, 8)]
    lines += [(8, "b b"), (9, "a b b b b"), (10, "a"), (0, "?")]
    result_df = words.cluster_books_by_words(
        spark, folder(book_lines=create_book_df(spark, lines))
    )
    expected = [(book_id, 4, 1) for book_id in range(1, 8)] + [
        (8, 2, 8),
        (9, 5, 8),
        (10, 1, 1),
    ]
    assert_same_rows(result_df, expected)


def test_word_count_by_language(spark, folder):
    rows = [
        ("en", "Go\ngo"),
        ("en", "go\xa0on"),
        ("en", "go"),
        (None, "go"),
        ("EN", None),
    ]
    documents_df = create_small_df(spark, rows, "lang string, text string")
    result_df = words.word_count_by_language(spark, folder(documents=documents_df))
    assert_same_rows(
        result_df, [("en", "go", 3, 2), ("en", "goon", 1, 1), (None, "go", 1, 1)]
    )
