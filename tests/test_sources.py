import gzip

import pytest
from pyspark.sql import functions as F

from lexmast.schemas import TOWER_HEADER
from lexmast.session import settings, create_small_df
from lexmast.sources import layouts, readers, writers
from lexmast.sources.batches import BatchLog, MergedTable
from lexmast.sources.layouts import WRONG_FIELD_COUNT
from tests.support import (
    assert_same_rows,
    read_output_lines,
    create_point_df,
    collect_sorted_rows,
    create_centroid_df,
)

TRAILING_FIELDS = "1,2,3,4,5,6"

# Synthetic lines, most deliberately malformed, mapped to their reject reason (None if valid).
REJECT_REASON_CASES = {
    "TOWERS": {
        f"LTE,262,01,3,4,,13.5,-5E1,{TRAILING_FIELDS}": None,
        f'"LTE" ,,,,,,0,0,{TRAILING_FIELDS}': None,
        "": WRONG_FIELD_COUNT,
        f"LTE,1,2,3,4,5,13,5,52,5,{TRAILING_FIELDS}": WRONG_FIELD_COUNT,
        f",1,2,3,4,5,6,7,{TRAILING_FIELDS}": "bad radio",
        f"LTE, 1,2,3,4,5,6,7,{TRAILING_FIELDS}": "bad mcc",
        f"LTE,1,+2,3,4,5,6,7,{TRAILING_FIELDS}": "bad net",
        f"LTE,1,2,3,9223372036854775808,5,6,7,{TRAILING_FIELDS}": "bad cell",
        f"LTE,1,2,3,4,5,,7,{TRAILING_FIELDS}": "bad lon",
        f"LTE,1,2,3,4,5,1e39,7,{TRAILING_FIELDS}": "bad lon",
        f"LTE,1,2,3,4,5,6,NaN,{TRAILING_FIELDS}": "bad lat",
        f"LTE,1,2,3,4,5,6,7,{TRAILING_FIELDS}\r": "bad average_signal",
        TOWER_HEADER: "bad mcc",
    },
    "POINTS": {
        "-0.00 1e2": None,
        "1  2": WRONG_FIELD_COUNT,
        "1\t2": WRONG_FIELD_COUNT,
        ".5 2": "bad x",
        "1 2d": "bad y",
    },
    "CENTROIDS": {
        "-7 1 2": None,
        "2147483648 1 2": "bad id",
        "1.0 1 2": "bad id",
        "1 1 1e999": "bad y",
    },
    "ASSIGNMENTS": {
        " -1 ,\t2,3 ,note": None,
        "1,2": WRONG_FIELD_COUNT,
        "1,184,91": None,
        "x,2,3": "bad centroid",
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("layout", REJECT_REASON_CASES)
def test_parse_assigns_reject_reasons_to_malformed_lines(spark, layout, ansi):
    lines = create_small_df(
        spark,
        [(line, line) for line in REJECT_REASON_CASES[layout]],
        "written string, line string",
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = getattr(layouts, layout).parse(lines)
        assert_same_rows(
            parsed.select("written", "reason"),
            list(REJECT_REASON_CASES[layout].items()),
        )


def test_line_numbers_are_preserved_across_splits_and_files(
    spark, either_path, tmp_path
):
    text = "".join(
        "\r\n" if line_no % 50 == 0 else f"{line_no} 0\r\n" for line_no in range(1, 401)
    )
    (tmp_path / "plain").write_text(text, newline="")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(text.encode()))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        records = readers.read_points(spark, str(tmp_path))
    assert_same_rows(
        records.good.select("line_no", "x"),
        [(n, float(n)) for n in range(1, 401) if n % 50] * 2,
    )
    assert_same_rows(
        records.rejects.select("line_no"), [(n,) for n in range(50, 401, 50)] * 2
    )
    with pytest.raises(readers.BadLineError, match="line 50 of file .*packed.gz"):
        records.strict()


def test_read_towers_always_skips_first_line_as_header(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        f"GSM,1,2,3,4,5,6,7,{TRAILING_FIELDS}\n"
        f'"LTE",262,007,,4,-1,13.405,52.5,{TRAILING_FIELDS}\n'
    )
    towers = readers.read_towers(spark, str(tmp_path)).strict().drop("file_id")
    assert collect_sorted_rows(towers) == [
        (2, '"LTE"', 262, 7, None, 4, -1, 13.404999732971191, 52.5, 1, 2, 3, 4, 5, 6)
    ]


def test_numbers_are_written_with_two_decimals(spark, tmp_path):
    points = create_point_df(spark, [(0.125, 2.675), (-0.001, 1234.5)])
    writers.write_generated(
        points, create_centroid_df(spark, [(3, 1, -2)]), str(tmp_path)
    )
    assert read_output_lines(tmp_path / "points") == ["0.12 2.67", "-0.00 1234.50"]
    assert read_output_lines(tmp_path / "centers") == ["3 1.00 -2.00"]


def test_assignments_round_trip_losslessly(spark, tmp_path):
    rows = [(-1, 13.404999732971191, 1e-7), (2**31 - 1, -180.0, 90.0)]
    writers.write_assignments(
        create_small_df(spark, rows, "centroid int, lon double, lat double"),
        str(tmp_path / "out"),
    )
    actual = readers.read_assignments(spark, str(tmp_path / "out")).strict()
    assert collect_sorted_rows(actual.drop(*readers.LINE_ORDER)) == rows


def create_totals_table(spark, path):
    return MergedTable(
        spark,
        str(path),
        "id long, n long",
        ["id"],
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )


def create_ones_df(spark, n_rows):
    return spark.range(n_rows).withColumn("n", F.lit(1))


def test_merge_is_idempotent_after_reopening_table(spark, tmp_path):
    assert collect_sorted_rows(create_totals_table(spark, tmp_path).read()) == []
    was_merged = [
        create_totals_table(spark, tmp_path).merge(batch_name, create_ones_df(spark, 2))
        for batch_name in ("a", "b_c/d: é", "a", "e", "b_c/d: é")
    ]
    assert was_merged == [True, True, False, True, False]
    assert collect_sorted_rows(create_totals_table(spark, tmp_path).read()) == [
        (0, 3),
        (1, 3),
    ]


def test_failed_merge_preserves_last_committed_state(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    table.merge("first", create_ones_df(spark, 1))
    with pytest.raises(Exception, match="power cut"):
        table.merge(
            "second",
            create_ones_df(spark, 1).withColumn(
                "n", F.raise_error("power cut").cast("long")
            ),
        )
    assert collect_sorted_rows(create_totals_table(spark, tmp_path).read()) == [(0, 1)]
    assert table.merge("second", create_ones_df(spark, 1)) and collect_sorted_rows(
        table.read()
    ) == [(0, 2)]


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    for batch_name, n_rows in (("export", 50_000), ("monday", 1), ("tuesday", 1)):
        table.merge(batch_name, create_ones_df(spark, n_rows))
    assert table.superseded_folders() == []
    table.compact()
    assert len(table.superseded_folders()) == 3
    assert collect_sorted_rows(table.read().where("id < 2")) == [(0, 3), (1, 1)]


def test_read_combines_only_keys_in_pending_batches(spark, tmp_path):
    table = create_totals_table(spark, tmp_path)
    table.merge("export", create_ones_df(spark, 5000))
    table.merge("monday", create_ones_df(spark, 2))
    input_counts, original_combine = [], table.combine
    table.combine = lambda df: input_counts.append(df.count()) or original_combine(df)
    assert_same_rows(table.read(), [(n, 2 if n < 2 else 1) for n in range(5000)])
    assert input_counts == [4]


def test_batch_without_commit_marker_is_ignored(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    log.append("done", note="settings", rows=spark.range(2))
    spark.range(9).write.parquet(
        str(tmp_path / "0000000001_batch_0badc0de_stopped" / "rows")
    )
    reopened = BatchLog(spark, str(tmp_path))
    assert reopened.read("rows", "id long").count() == 2
    assert [reopened.note(batch) for batch in reopened.batches] == ["settings"]
