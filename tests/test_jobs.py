"""End-to-end tests for the batch jobs using real files, mostly run through the CLI."""

import re
from dataclasses import replace
from datetime import date, datetime, timezone

import numpy as np
import pytest

from lexmast import schemas
from lexmast.cli import main
from lexmast.jobs import exports, tower_store, words
from lexmast.jobs.cluster_towers import ResumableClustering
from lexmast.jobs.points import generate_point_files
from lexmast.operators.generate import BlobGenerator
from lexmast.operators.kmeans import LloydRunner
from lexmast.plans import files
from lexmast.plans.inputs import read_blob_points
from lexmast.schemas import TOWER_HEADER
from lexmast.session import ROWS_PER_TASK, settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    create_df_with_defaults,
    read_output_lines,
    collect_sorted_rows,
    create_tower_df,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command, *flags, **options):
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    return main([command, *flags, *option_args])


def make_tower_line(radio, cell, lon, net=1):
    return f"{radio},262,{net},1,{cell},0,{lon},52.5,1,1,1,1,1,0"


def read_output_records(output_dir, header):
    assert all(
        part.read_text().startswith(header + "\n") for part in output_dir.glob("part-*")
    )
    return sorted(line for line in read_output_lines(output_dir) if line != header)


def make_timestamp(day):
    return datetime(2024, 3, day, 1, tzinfo=timezone.utc)


@pytest.fixture
def export_folder(tmp_path):
    # Synthetic exports with one intentionally malformed line.
    folder = tmp_path / "exports"
    folder.mkdir()
    file_a_lines = [
        "\N{ZERO WIDTH NO-BREAK SPACE}" + TOWER_HEADER,
        make_tower_line("LTE", 9, 13),
        make_tower_line("GSM", 1, 13.25),
    ]
    file_b_lines = [
        "no header",
        make_tower_line("LTE", 2, 20),
        "cut off,262",
        make_tower_line("UMTS", 3, 21, net=7),
        make_tower_line("LTE", "", 5),
    ]
    (folder / "a.csv").write_text("\n".join(file_a_lines) + "\n", encoding="utf-8")
    (folder / "b.csv").write_text("\n".join(file_b_lines) + "\n")
    return folder


def test_word_count_overwrites_existing_output(tmp_path):
    (tmp_path / "book.txt").write_text("Test test\ntest, test null word\n")
    (tmp_path / "counts").mkdir()
    (tmp_path / "counts" / "part-of-a-stopped-run").write_text("stale,1\n")
    run("word-count", input=tmp_path / "book.txt", output=tmp_path / "counts")
    assert read_output_records(tmp_path / "counts", "word,occurences") == [
        "null,1",
        "test,4",
        "word,1",
    ]


def test_rejects_output_path_that_would_overwrite_input(tmp_path, capsys):
    (tmp_path / "book.txt").write_text("keep me")
    with pytest.raises(SystemExit):
        run("word-count", input=tmp_path / "book.txt", output=tmp_path)
    assert (
        "would replace" in capsys.readouterr().err and (tmp_path / "book.txt").exists()
    )


def test_clusters_and_plots_towers(spark, export_folder, tmp_path):
    output = tmp_path / "clusters"
    run("cluster-towers", input=export_folder, output=output)
    assert read_output_records(output, "centroid,lon,lat") == [
        "2,21.0,52.5",
        "9,13.25,52.5",
    ]
    [rejected_line] = spark.read.parquet(str(output / "_rejects" / "lines")).collect()
    assert rejected_line.file_id.endswith("b.csv") and (
        rejected_line.line_no,
        rejected_line.line,
    ) == (3, "cut off,262")
    [rejected_tower] = spark.read.parquet(str(output / "_rejects" / "towers")).collect()
    assert (rejected_tower.line_no, rejected_tower.reason) == (5, "LTE without cell")

    run("plot", input=output, output=tmp_path / "picture")
    assert (tmp_path / "picture" / "clusters.png").read_bytes().startswith(b"\x89PNG")
    run("plot-grid", input=output, output=tmp_path / "grid")
    grid = spark.read.parquet(str(tmp_path / "grid")).select(
        "centroid", "gx", "n_points"
    )
    assert collect_sorted_rows(grid) == [(2, 21 * 64, 1), (9, 848, 1)]


def test_selects_seeds_in_file_order_and_prints_rows_without_output_path(
    export_folder, capsys
):
    run("cluster-towers", input=export_folder, k=1, iterations=1)
    assert re.findall(r"^\|(\d+) ", capsys.readouterr().out, re.MULTILINE) == ["9", "9"]


def test_strict_mode_fails_on_first_malformed_line(export_folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run(
            "cluster-towers",
            "--strict",
            input=export_folder,
            output=tmp_path / "clusters",
        )
    assert (
        "line 3 of" in capsys.readouterr().err and not (tmp_path / "clusters").exists()
    )


def test_validation_reports_results_per_file(spark, export_folder):
    (export_folder / "c has no bytes.csv").touch()
    (export_folder / "d has a header.csv").write_text(TOWER_HEADER)
    report = (
        exports.validate_tower_exports(spark, str(export_folder))
        .orderBy("file_id")
        .drop("file_id")
    )
    assert [tuple(row) for row in report.collect()] == [
        (True, 2, 0, 0, None, True),
        (False, 4, 1, 0, 3, False),
        (False, 0, 0, 0, None, True),
        (True, 0, 0, 0, None, True),
    ]
    assert run("validate-towers", input=export_folder) == 1


def test_incremental_load_appends_only_new_lines(spark, export_folder, tmp_path):
    run("load-towers", input=export_folder, table=tmp_path / "table")
    reloaded = exports.load_tower_exports(
        spark, str(export_folder), str(tmp_path / "table")
    )
    assert (reloaded.good.count(), reloaded.rejects.count()) == (5, 1)
    with (export_folder / "a.csv").open("a") as appended:
        appended.write(make_tower_line("NR", 77, 1) + "\n")
    appended = exports.load_tower_exports(
        spark, str(export_folder), str(tmp_path / "table")
    )
    assert (appended.good.count(), appended.rejects.count()) == (6, 1)


def test_overwritten_export_is_fully_loaded_exactly_once(spark, tmp_path):
    def load_export(*cells):
        lines = [TOWER_HEADER, *(make_tower_line("GSM", cell, 1) for cell in cells)]
        (tmp_path / "export.csv").write_text("\n".join(lines))
        paths = (str(tmp_path / name) for name in ("export.csv", "table"))
        loaded = exports.load_tower_exports(spark, *paths)
        return sorted(row.cell for row in loaded.good.collect())

    load_export(1, 2, 3)
    assert (
        load_export(11, 12, 13, 14) == load_export(1, 2, 3) == [1, 2, 3, 11, 12, 13, 14]
    )


def test_plot_accepts_out_of_range_longitudes(tmp_path, capsys):
    (tmp_path / "run.csv").write_text("centroid,lon,lat\n1,179,0\n2,184,1\n")
    run("plot", input=tmp_path / "run.csv", output=tmp_path / "picture")
    assert re.search(r"\|179.0 *\|184.0 *\|0.0 *\|1.0 *\|2 ", capsys.readouterr().out)
    with pytest.raises(SystemExit):
        run("plot", input=tmp_path / "run.csv", output=tmp_path)


def test_generator_result_matches_written_files(spark, tmp_path):
    generated = generate_point_files(spark, 500, 3, str(tmp_path))
    dfs_by_name = {
        "points": generated.points.select("x", "y"),
        "centers": generated.centers,
    }
    for name, df in dfs_by_name.items():
        written_rows = (
            tuple(map(float, line.split()))
            for line in read_output_lines(tmp_path / name)
        )
        assert sorted(written_rows) == sorted(map(tuple, df.collect()))


def test_generated_files_can_be_clustered(tmp_path):
    for n_points in (500, 90):
        run(
            "generate",
            points=n_points,
            k=3,
            output=tmp_path / "set",
            stddev=0.001,
            range=10,
            seed=1,
        )
    points = read_output_lines(tmp_path / "set" / "points")
    centers = read_output_lines(tmp_path / "set" / "centers")
    assert len(points) == 90 and all(
        re.fullmatch(r"-?\d\.\d\d -?\d\.\d\d", line) for line in points
    )
    assert [line.split()[0] for line in centers] == ["1", "2", "3"]
    run(
        "cluster-points",
        points=tmp_path / "set" / "points",
        centroids=tmp_path / "set" / "centers",
        output=tmp_path / "out",
    )
    assert len(read_output_records(tmp_path / "out", "centroid,x,y")) == 90


def test_generated_blobs_are_independent_gaussians(spark, data_dir):
    generated = files.generate_point_files(spark, data_dir).toPandas()
    points, centers = (
        generated[generated["file_name"] == name] for name in ("points", "centers")
    )
    assert sorted(points["seq"]) == list(
        range(read_blob_points(spark, data_dir).count())
    )
    assert sorted(centers["seq"]) == list(range(1, 9))
    assert centers[["x", "y"]].abs().max().max() <= 50
    assert generated["x"].equals(generated["x"].round(2))
    for _, blob in points.groupby(points["seq"] % 8):
        std_error = 1 / np.sqrt(len(blob))
        assert blob[["x", "y"]].std().tolist() == pytest.approx(
            [8, 8], abs=24 * std_error
        )
        assert (
            abs(blob["x"].corr(blob["y"])) < 4 * std_error
            and abs(blob["x"].kurt()) < 20 * std_error
        )
        assert (
            np.hypot(
                centers["x"] - blob["x"].mean(), centers["y"] - blob["y"].mean()
            ).min()
            > 1
        )


def test_generated_centers_are_uniformly_distributed(spark):
    centers = BlobGenerator(4500).centers(spark).toPandas()
    counts, *_ = np.histogram2d(
        centers["x"], centers["y"], bins=3, range=[(-50, 50)] * 2
    )
    assert counts.sum() == len(centers) and counts.std() < 0.1 * counts.mean()


def test_generated_rows_depend_on_seed_but_not_partitioning(spark):
    baseline = collect_sorted_rows(BlobGenerator(3).points(spark, 300))
    with settings(spark, {ROWS_PER_TASK: "2"}):
        assert (
            collect_sorted_rows(BlobGenerator(3).points(spark, 300))
            == baseline
            != collect_sorted_rows(BlobGenerator(3, seed=1).points(spark, 300))
        )


def test_generated_labels_match_brute_force_on_returned_points_and_seeds(
    spark, tiny_data_dir
):
    generated = files.generate_and_cluster(spark, tiny_data_dir).toPandas()
    points, seeds = (
        generated[generated["file_name"] == name] for name in ("points", "centers")
    )
    steps = brute_force.lloyd(
        points[["x", "y"]].to_numpy(), seeds["centroid"], seeds[["x", "y"]]
    )
    assert (
        points["centroid"].tolist()
        == [next(steps) for _ in range(11)][-1].labels.tolist()
    )


def test_clustering_resumes_from_last_checkpoint_after_failure(
    spark, tmp_path, monkeypatch
):
    rows = [
        {"radio": "LTE" if cell < 12 else "GSM", "cell": cell, "lon": lon, "lat": lat}
        for cell, (lon, lat) in enumerate(
            np.random.default_rng(0).normal(size=(400, 2))
        )
    ]
    towers = create_tower_df(spark, rows)
    job = ResumableClustering(k=12, iterations=6)
    expected = job.run(
        towers, str(tmp_path / "other-saves"), str(tmp_path / "unbroken")
    )
    paths = (str(tmp_path / "saves"), str(tmp_path / "resumed"))
    original_step = LloydRunner.step
    attempted_iterations = []

    def fail_once(runner, models):
        attempted_iterations.append(models[0].iteration)
        if attempted_iterations == [0, 1, 2, 3]:
            raise OSError("power cut")
        return original_step(runner, models)

    monkeypatch.setattr(LloydRunner, "step", fail_once)
    with pytest.raises(OSError, match="power cut"):
        job.run(towers, *paths, save_every=2)
    for other_job, other_towers in (
        (replace(job, k=11), towers),
        (job, towers.where("cell != 99")),
    ):
        with pytest.raises(ValueError, match="was saved with"):
            other_job.run(other_towers, *paths)
    assert_same_rows(job.run(towers, *paths), expected)
    assert attempted_iterations == [0, 1, 2, 3, 2, 3, 4, 5, 6]
    assert sorted(read_output_lines(tmp_path / "resumed")) == sorted(
        read_output_lines(tmp_path / "unbroken")
    )


def test_clustering_can_be_stopped_and_resumed(spark, tmp_path):
    rows = [{"radio": "LTE", "cell": 7}, {"radio": "GSM", "lon": 3}]
    create_tower_df(spark, rows).write.parquet(str(tmp_path / "input"))
    paths = {name: tmp_path / name for name in ("input", "state", "output")}
    run("cluster-resumably", stop_after=1, **paths)
    assert not paths["output"].exists()
    run("cluster-resumably", **paths)
    assert read_output_records(paths["output"], "centroid,lon,lat") == ["7,3.0,1.0"]


def test_word_count_merge_is_order_independent_and_idempotent(spark, tmp_path):
    records = [("a b", make_timestamp(2)), ("a a", make_timestamp(1)), ("a c", None)]
    lines = create_df_with_defaults(
        spark,
        [{"text": text, "sent_at": sent_at} for text, sent_at in records],
        schemas.BOOK_LINE,
    )
    words.merge_word_counts(lines.where("text != 'a a'"), str(tmp_path / "table"))
    lines.write.parquet(str(tmp_path / "lines"))
    run("merge-words", input=tmp_path / "lines", table=tmp_path / "table")
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    expected = [
        ("a", 4, 2, day1, day2),
        ("b", 1, 1, day2, day2),
        ("c", 1, 0, None, None),
    ]
    assert (
        collect_sorted_rows(
            words.stored_word_counts(spark, str(tmp_path / "table")).read()
        )
        == expected
    )


def test_late_lines_and_overlapping_batches_are_counted_exactly_once(spark, tmp_path):
    def merge_batch(*lines):
        rows = [dict(zip(("line_no", "text", "sent_at"), line)) for line in lines]
        return words.merge_word_counts(
            create_df_with_defaults(spark, rows, schemas.BOOK_LINE), str(tmp_path)
        )

    initial_line = (1, "a b", make_timestamp(1))
    undated_line = (2, "a", None)
    late_lines = [
        (3, "a b", make_timestamp(1)),
        (4, "c", make_timestamp(1)),
        (5, "a", None),
        (6, "a", make_timestamp(2)),
    ]
    merge_batch(initial_line, undated_line)
    batch_names = merge_batch(initial_line, *late_lines).names()
    replayed = merge_batch(undated_line, *late_lines)
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    expected = [
        ("a", 5, 2, day1, day2),
        ("b", 2, 1, day1, day1),
        ("c", 1, 1, day1, day1),
    ]
    assert (
        collect_sorted_rows(replayed.read()) == expected
        and replayed.names() == batch_names
    )


def test_upsert_merges_new_export_and_late_same_day_updates(spark, tmp_path):
    common_fields = {"arrived_at": make_timestamp(1), "radio": "GSM"}
    updates = [{"update_id": cell, "cell": cell, **common_fields} for cell in (8, 9)]
    for run_name, cell, n_updates in (
        ("morning", 1, 1),
        ("evening", 2, 2),
        ("replay", 2, 2),
    ):
        paths = {
            source: tmp_path / run_name / source for source in ("export", "updates")
        }
        create_tower_df(spark, [{"radio": "GSM", "cell": cell}]).write.parquet(
            str(paths["export"])
        )
        change_feed = create_df_with_defaults(
            spark, updates[:n_updates], schemas.TOWER_UPDATE
        )
        change_feed.write.parquet(str(paths["updates"]))
        run("upsert-towers", table=tmp_path / "table", **paths)
    current_towers = tower_store.CurrentTowers(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(current_towers.read().select("cell")) == [
        (1,),
        (2,),
        (8,),
        (9,),
    ]


def test_upsert_keeps_latest_record_per_cell_regardless_of_merge_order(spark, tmp_path):
    export_rows = [
        {"cell": 1, "updated": 50},
        {"cell": 1, "updated": 40},
        {"cell": 2, "updated": 50},
        {"cell": None},
    ]
    updates = [
        {
            "update_id": 1,
            "arrived_at": make_timestamp(1),
            "cell": 2,
            "updated": 50,
            "lon": None,
        },
        {"update_id": 2, "arrived_at": make_timestamp(1), "cell": 3, "updated": None},
        {"update_id": 3, "arrived_at": make_timestamp(2), "cell": 1, "updated": 45},
        {"update_id": 4, "arrived_at": make_timestamp(2), "cell": 3, "updated": None},
        {"update_id": 5, "arrived_at": make_timestamp(2), "area": None},
    ]
    change_feed = create_df_with_defaults(
        spark, [{"radio": "GSM", **row} for row in updates], schemas.TOWER_UPDATE
    )
    change_feed.write.parquet(str(tmp_path / "feed"))
    towers = create_tower_df(spark, [{"radio": "GSM", **row} for row in export_rows])
    towers.write.parquet(str(tmp_path / "export"))
    day2_updates = change_feed.where("update_id > 2")
    tower_store.CurrentTowers(spark, str(tmp_path / "table")).merge_days(day2_updates)
    run(
        "upsert-towers",
        export=tmp_path / "export",
        updates=tmp_path / "feed",
        table=tmp_path / "table",
    )
    current_towers = tower_store.CurrentTowers(spark, str(tmp_path / "table"))
    expected = [(1, 50, 1.0, None), (2, 50, None, 1), (3, None, 1.0, 4)]
    assert_same_rows(
        current_towers.read().select("cell", "updated", "lon", "update_id"), expected
    )
    assert current_towers.rejects().count() == 2


def test_region_read_prunes_partitions_and_rerun_overwrites_table(spark, tmp_path):
    path = str(tmp_path / "regions")
    tower_store.write_towers_by_region(
        create_tower_df(spark, [{"radio": "GSM", "lon": 55}]), path
    )
    rows = [{"radio": "GSM", "lon": lon} for lon in (-0.5, 9.5, 200, None)]
    create_tower_df(spark, rows).write.parquet(str(tmp_path / "export"))
    run("store-by-region", input=tmp_path / "export", output=path)
    assert_same_rows(
        spark.read.parquet(path).select("region_x"), [(-1,), (0,), (None,), (None,)]
    )
    west_region = tower_store.read_region(spark, path, -1, 0)
    assert (
        collect_sorted_rows(west_region.select("lon", "region_x")) == [(-0.5, -1)]
        and len(west_region.inputFiles()) == 1
    )


def test_analyses_are_listed_and_run_by_name(spark, tiny_data_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("analyse", "--help")
    assert "top-words-per-book" in capsys.readouterr().out
    run("analyse", "count-seed-towers", data=tiny_data_dir, output=tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).where("is_total").count() == 1
