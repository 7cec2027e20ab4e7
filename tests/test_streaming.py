"""Test the streaming jobs on real file streams, restarting the job between input batches."""

import math
import re
from datetime import date, datetime, timedelta, timezone
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lexmast import schemas
from lexmast.cli import main
from lexmast.sources.batches import PartitionedTable
from lexmast.streaming.adaptive_kmeans import AdaptiveKMeans
from lexmast.streaming.daily_kmeans import DailyKMeans
from lexmast.streaming.towers import RegionActivity, TowerLabeller, TowerState
from lexmast.streaming.words import RunningWordCount, TopWords, WindowedWordCount
from tests.support import (
    assert_same_rows,
    create_df_with_defaults,
    collect_sorted_rows,
    create_centroid_df,
)


def make_timestamp(hours):
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def line(text, hours):
    return {"text": text, "sent_at": None if hours is None else make_timestamp(hours)}


def make_report(update_id, hours=0, **overrides):
    return {
        "update_id": update_id,
        "arrived_at": make_timestamp(hours),
        "radio": "GSM",
        "lat": 0,
        **overrides,
    }


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a runner that feeds each batch of rows to a new job and returns the last job.

    The final batch is applied, fails before Spark can commit it, and is then replayed.
    """
    input_dir = str(tmp_path / "inbox")
    state_dir = str(tmp_path / "job")

    def run_batches(make_job, *batches):
        for rows in batches:
            job = make_job(spark, state_dir)
            create_df_with_defaults(spark, rows, job.schema).coalesce(1).write.parquet(
                input_dir, mode="append"
            )
            if rows is batches[-1]:
                crash_before_commit(make_job(spark, state_dir))
                job = make_job(spark, state_dir)
            job.watch(input_dir, available_now=True).awaitTermination()
        return job

    def crash_before_commit(job):
        def apply_and_fail(batch_df, batch_id, original_apply=job.apply):
            original_apply(batch_df, batch_id)
            raise OSError("power cut")

        job.apply = apply_and_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.watch(input_dir, available_now=True).awaitTermination()

    return run_batches


def test_running_word_counts_accumulate_across_batches(follow):
    job = follow(
        RunningWordCount,
        [line("a b", 5), line(None, 1)],
        [line("A", 2), line("a c", None)],
    )
    assert collect_sorted_rows(job.result()) == [
        ("a", 3, make_timestamp(2), make_timestamp(5)),
        ("b", 1, make_timestamp(5), make_timestamp(5)),
        ("c", 1, None, None),
    ]


def test_very_late_line_updates_its_hourly_window(follow):
    job = follow(
        WindowedWordCount,
        [line("a", 0), line("a", 1), line("a", 9000)],
        [line("a", 0.99), line("b", None)],
    )
    assert collect_sorted_rows(job.result()) == [
        (make_timestamp(0), "a", 2),
        (make_timestamp(1), "a", 1),
        (make_timestamp(9000), "a", 1),
    ]
    assert collect_sorted_rows(job.rejects().select("text")) == [("b",)]


def test_late_line_reranks_only_affected_windows(follow):
    job = follow(partial(TopWords, n=1), [line("b b a", 0)], [line("a", 17)])
    expected = [(make_timestamp(hours), 1, "b", 2) for hours in (-18, -12)]
    expected += [(make_timestamp(hours), 1, "a", 2) for hours in (-6, 0)]
    assert_same_rows(
        job.result(),
        expected + [(make_timestamp(hours), 1, "a", 1) for hours in (6, 12)],
    )


def test_late_and_duplicate_reports_do_not_change_cell_position(follow):
    latest_report = make_report(2, updated=9, lon=5)
    first_batch = [
        make_report(1, updated=9, lon=4),
        latest_report,
        make_report(3, lon=math.nan),
        make_report(4, updated=None),
    ]
    job = follow(
        TowerState, first_batch, [latest_report, make_report(5, updated=3, lon=1.5)]
    )
    state = job.result().drop("radio", "mcc", "net", "area", "cell")
    assert collect_sorted_rows(state) == [(2, 9, 5.0, 0.0, 3, 3.5, 0.0)]
    assert collect_sorted_rows(job.rejects().select("update_id")) == [(3,), (4,)]


def test_catch_up_compacts_to_one_row_per_cell_and_stores_dedup_state_on_disk(
    spark, follow, tmp_path
):
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    job = follow(
        TowerState,
        [make_report(n, cell=n) for n in range(300)],
        [make_report(300, cell=0)],
    )
    last_batch = job.cells.log.batches[-1]
    assert (
        last_batch.is_snapshot
        and spark.read.parquet(f"{last_batch.folder}/rows").count() == 300
    )
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))


def test_year_late_line_reads_only_partitions_of_affected_windows(follow, monkeypatch):
    partitions_read = set()
    original_read = PartitionedTable.read

    def spy_read(table, parts=None):
        df = original_read(table, parts)
        if table.log.batches[1:]:
            partitions_read.update(
                int(re.search(r"part=(\d+)", f)[1]) for f in df.inputFiles()
            )
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    year_hours = 365 * 24
    history = [
        line("a", hours)
        for hours in (0, 18, 24, 500, 4000, year_hours - 24, year_hours)
    ]
    job = follow(
        partial(TopWords, n=1), history, [line("b b", 1), line("c", year_hours)]
    )
    first_partition = make_timestamp(0).timestamp() // (6 * 3600)
    assert {6 * (partition - first_partition) for partition in partitions_read} == {
        0,
        18,
        year_hours,
    }
    assert collect_sorted_rows(
        job.result().where("word = 'b'").select("window_start")
    ) == [(make_timestamp(hours),) for hours in (-18, -12, -6)]


def test_region_activity_counts_late_reports_by_event_date(follow):
    event_time = int(make_timestamp(0).timestamp())
    on_time = make_report(1, 24, updated=event_time, radio="LTE", lon=-0.5)
    late = make_report(2, 24.01, updated=event_time, radio=None, lon=-10)
    job = follow(
        RegionActivity,
        [on_time, make_report(3, updated=2**62)],
        [on_time, late, make_report(4, lon=181)],
    )
    assert collect_sorted_rows(job.result()) == [(date(2024, 3, 1), -1, 0, 2, 1, 1)]
    assert job.rejects().count() == 2


def test_each_report_is_labelled_exactly_once(spark, follow, tmp_path):
    create_centroid_df(spark, [(7, 0, 0), (8, 10, 0)]).write.parquet(
        str(tmp_path / "model")
    )
    make_job = partial(TowerLabeller, model_path=str(tmp_path / "model"))
    job = follow(
        make_job,
        [make_report(1, lon=5), make_report(2, radio="LTE")],
        [make_report(1, lon=5), make_report(3, lon=9)],
    )
    assert collect_sorted_rows(job.result()) == [(1, 7, 5.0), (3, 8, 1.0)]


def test_daily_kmeans_uses_start_of_day_centroids_regardless_of_batching(spark, follow):
    make_job = partial(
        DailyKMeans,
        seeds=create_centroid_df(
            spark, [(1, 0, 0), (2, 10, 0), (3, 50, 0), (3, 90, 0)]
        ),
    )
    # If centroids were updated after report 1, report 2 would be assigned to centroid 1.
    second_batch = [
        make_report(2, 2, lon=6),
        make_report(3, 25, lon=5.5),
        make_report(4, 26, lon=88),
        make_report(5, 27, lon=48),
    ]
    job = follow(make_job, [make_report(1, 1, lon=4)], second_batch)
    friday = date(2024, 3, 1)
    saturday = date(2024, 3, 2)
    expected = [
        (friday, 1, 1, 1, 4.0),
        (friday, 2, 1, 1, 6.0),
        (saturday, 2, 1, 2, 5.75),
        (saturday, 3, 2, 2, 68.0),
    ]
    assert collect_sorted_rows(job.result().drop("lat")) == expected
    assert collect_sorted_rows(job.centroids().drop("y")) == [
        (1, 4.0),
        (2, 5.75),
        (3, 68.0),
    ]


def test_daily_kmeans_rejects_report_for_closed_day(spark, follow):
    make_job = partial(DailyKMeans, seeds=create_centroid_df(spark, [(1, 0, 0)]))
    job = follow(
        make_job,
        [make_report(1, 25, lon=4)],
        [make_report(2, 1, lon=9), make_report(3, 26, lon=6)],
    )
    assert collect_sorted_rows(job.result()) == [(date(2024, 3, 2), 1, 2, 2, 5.0, 0.0)]
    assert collect_sorted_rows(job.rejects().select("update_id")) == [(2,)]


def test_adaptive_kmeans_without_seeds_initializes_cluster_from_first_batch(
    spark, follow
):
    make_job = partial(AdaptiveKMeans, seeds=create_centroid_df(spark, []))
    job = follow(make_job, [make_report(1, lon=40), make_report(2, lon=60)])
    assert collect_sorted_rows(job.result().select("centroid", "lon", "n_new")) == [
        (1, 50.0, 2)
    ]
    assert job.saves.read("model", "id int", job.saves.batches[:1]).isEmpty()


def test_adaptive_kmeans_replaces_inactive_cluster_by_splitting_largest(spark, follow):
    make_job = partial(
        AdaptiveKMeans,
        seeds=create_centroid_df(spark, [(1, -100, 0), (2, 50, 0)]),
        half_life_days=1,
    )
    job = follow(
        make_job,
        [make_report(1, 0, lon=-100), make_report(2, 0, lon=50)],
        [make_report(3, 240, lon=40), make_report(4, 240, lon=60)],
        [make_report(5, 480, lon=40), make_report(6, 480, lon=60)],
    )
    assert collect_sorted_rows(
        job.result().where("dropped").select("as_of", "centroid")
    ) == [(make_timestamp(240), 1)]
    active_clusters = job.result().where("not dropped")
    history = collect_sorted_rows(
        active_clusters.select("as_of", "centroid", "split_from", "lon", "weight")
    )
    assert [row[1:3] for row in history] == [
        (1, None),
        (2, None),
        (2, None),
        (3, 2),
        (2, None),
        (3, None),
    ]
    assert [row[3:] for row in history[-2:]] == [
        pytest.approx((40, 1), rel=1e-2),
        pytest.approx((60, 1), rel=1e-2),
    ]


def test_cli_catch_up_processes_available_input(spark, tmp_path, capsys):
    lines = create_df_with_defaults(spark, [line("tower", 0)], schemas.BOOK_LINE)
    lines.write.parquet(str(tmp_path / "inbox"))
    main(
        [
            "stream",
            "word-count",
            f"--input={tmp_path / 'inbox'}",
            f"--state={tmp_path / 'job'}",
            "--catch-up",
        ]
    )
    assert "|tower|1" in capsys.readouterr().out
