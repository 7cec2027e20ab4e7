"""Command-line interface. Run with ``python -m lexmast <command>`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lexmast.jobs import cluster_towers, exports, plots, points, tower_store, words
from lexmast.operators.generate import BlobGenerator
from lexmast.operators.kmeans import DEFAULT_ITERATIONS
from lexmast.operators.plotting import Viewport
from lexmast.plans.catalog import discover_analyses
from lexmast.session import build_session
from lexmast.sources.storage import validate_output_path
from lexmast.sources.tables import save_table
from lexmast.streaming.adaptive_kmeans import AdaptiveKMeans
from lexmast.streaming.daily_kmeans import DailyKMeans
from lexmast.streaming.towers import RegionActivity, TowerLabeller, TowerState
from lexmast.streaming.words import RunningWordCount, TopWords, WindowedWordCount

Arguments = argparse.Namespace

_PLAIN_STREAMS = {
    "word-count": RunningWordCount,
    "word-windows": WindowedWordCount,
    "top-words": TopWords,
    "tower-state": TowerState,
    "region-activity": RegionActivity,
}
_SEEDED_STREAMS = {"kmeans-daily": DailyKMeans, "kmeans-adaptive": AdaptiveKMeans}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("lexmast").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def word_count(spark: SparkSession, args: Arguments) -> None:
    """Count the words of text files, and write them as CSV."""
    words.count_text_files(spark, args.input, args.output)


def merge_words(spark: SparkSession, args: Arguments) -> None:
    """Merge the new lines of a Parquet table into stored word counts."""
    words.merge_word_counts(spark.read.parquet(args.input), args.table)


def cluster_tower_files(spark: SparkSession, args: Arguments) -> None:
    """Cluster the non-LTE towers of CSV exports around LTE towers."""
    settings = {
        name: getattr(args, name)
        for name in ("mnc", "k", "iterations", "match", "strict")
    }
    assignments = cluster_towers.cluster_tower_files(
        spark, args.input, args.output, **settings
    )
    if not args.output:
        assignments.show(args.show, truncate=False)


def cluster_resumably(spark: SparkSession, args: Arguments) -> None:
    """Cluster a Parquet table of towers, resuming from the latest checkpoint if there is one."""
    job = cluster_towers.ResumableClustering(
        args.k, args.iterations, args.mnc, args.match
    )
    towers = spark.read.parquet(args.input)
    job.run(towers, args.state, args.output, args.save_every, args.stop_after)


def cluster_points(spark: SparkSession, args: Arguments) -> None:
    """Cluster "x y" files using the initial centroids in "id x y" files."""
    points.cluster_point_files(
        spark, args.points, args.centroids, args.output, args.iterations
    )


def generate(spark: SparkSession, args: Arguments) -> None:
    """Generate Gaussian blobs of points and random initial centroids."""
    blob_params = {"stddev": args.stddev, "value_range": args.range, "seed": args.seed}
    files = points.generate_point_files(
        spark, args.points, args.k, args.output, **blob_params
    )
    print(files.points_path, files.centers_path, sep="\n")


def plot(spark: SparkSession, args: Arguments) -> None:
    """Render tower clustering output as a PNG image."""
    crop = Viewport(*args.crop) if args.crop else None
    plots.render_cluster_files(spark, args.input, args.output, crop).show(
        truncate=False
    )


def plot_grid(spark: SparkSession, args: Arguments) -> None:
    """Aggregate each cluster CSV file into point counts per cluster and grid cell."""
    plots.plot_cluster_files(spark, args.input, args.output)


def validate_towers(spark: SparkSession, args: Arguments) -> int:
    """Validate tower exports. The exit status is 1 if a strict read would fail."""
    invalid_files = exports.validate_tower_exports(spark, args.input).where(
        "not accepted"
    )
    if invalid_files.isEmpty():
        return 0
    invalid_files.show(args.show, truncate=False)
    return 1


def load_towers(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load tower exports into a typed table and quarantine invalid lines."""
    exports.load_tower_exports(spark, args.input, args.table)


def upsert_towers(spark: SparkSession, args: Arguments) -> None:
    """Upsert a Parquet export and its updates into a table of current cells."""
    current_towers = tower_store.CurrentTowers(spark, args.table)
    current_towers.merge("export", spark.read.parquet(args.export))
    current_towers.merge_days(spark.read.parquet(args.updates))


def store_by_region(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a Parquet table of towers, partitioned by map region."""
    validate_output_path(spark, args.output, args.input)
    tower_store.write_towers_by_region(spark.read.parquet(args.input), args.output)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on a directory of incoming Parquet files."""
    if args.job in _PLAIN_STREAMS:
        job = _PLAIN_STREAMS[args.job](spark, args.state)
    elif not args.centroids:
        raise ValueError(f"{args.job} needs --centroids")
    elif args.job in _SEEDED_STREAMS:
        job = _SEEDED_STREAMS[args.job](
            spark, args.state, spark.read.parquet(args.centroids)
        )
    else:
        job = TowerLabeller(spark, args.state, args.centroids)
    job.watch(args.input, available_now=args.catch_up).awaitTermination()
    job.result().show(args.show, truncate=False)


def analyse(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in analysis on a directory of Parquet tables."""
    validate_output_path(spark, args.output, args.data)
    result = args.analysis(spark, args.data)
    if args.output:
        save_table(result, args.output)
    else:
        result.show(args.show, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lexmast", description="Word counts and tower clustering."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str, parents=()
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command_parser.set_defaults(run=handler)
        for path_arg in path_args:
            command_parser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return command_parser

    show_parser = argparse.ArgumentParser(add_help=False)
    show_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    iterations_parser = argparse.ArgumentParser(add_help=False)
    iterations_parser.add_argument("--iterations", type=int, default=DEFAULT_ITERATIONS)
    seed_parser = argparse.ArgumentParser(add_help=False, parents=[iterations_parser])
    seed_parser.add_argument(
        "--k", type=int, help="number of seeds; by default all LTE towers"
    )
    seed_parser.add_argument(
        "--mnc", help="network codes such as 12,77; by default all networks"
    )
    seed_parser.add_argument(
        "--match", choices=["substring", "exact"], default="substring"
    )

    add_command("word-count", word_count, "input", "output")
    add_command("merge-words", merge_words, "input", "table")

    subparser = add_command(
        "cluster-towers",
        cluster_tower_files,
        "input",
        parents=[seed_parser, show_parser],
    )
    subparser.add_argument(
        "--output", metavar="PATH", help="without it, rows are only printed"
    )
    subparser.add_argument("--strict", action="store_true", help="fail on any bad line")

    path_args = ("input", "state", "output")
    subparser = add_command(
        "cluster-resumably", cluster_resumably, *path_args, parents=[seed_parser]
    )
    subparser.add_argument(
        "--save-every", type=int, default=cluster_towers.CHECKPOINT_INTERVAL
    )
    subparser.add_argument("--stop-after", type=int, metavar="ITERATION")

    add_command(
        "cluster-points",
        cluster_points,
        "points",
        "centroids",
        "output",
        parents=[iterations_parser],
    )

    subparser = add_command("generate", generate)
    subparser.add_argument("--points", type=int, required=True)
    subparser.add_argument("--k", type=int, required=True)
    subparser.add_argument(
        "--output", metavar="PATH", help="by default a new scratch folder"
    )
    subparser.add_argument(
        "--stddev", type=float, default=BlobGenerator.stddev, help="share of the range"
    )
    subparser.add_argument("--range", type=float, default=BlobGenerator.value_range)
    subparser.add_argument("--seed", type=int, default=BlobGenerator.seed)

    subparser = add_command("plot", plot, "input", "output")
    crop_metavars = tuple(map(str.upper, Viewport._fields))
    subparser.add_argument(
        "--crop", nargs=4, type=float, metavar=crop_metavars, help="show only this part"
    )

    add_command("plot-grid", plot_grid, "input", "output")
    add_command("validate-towers", validate_towers, "input", parents=[show_parser])
    add_command("load-towers", load_towers, "input", "table")
    add_command("upsert-towers", upsert_towers, "export", "updates", "table")
    add_command("store-by-region", store_by_region, "input", "output")

    subparser = add_command("stream", stream, "input", "state", parents=[show_parser])
    subparser.add_argument(
        "job", choices=[*_PLAIN_STREAMS, "label-towers", *_SEEDED_STREAMS]
    )
    subparser.add_argument(
        "--centroids", metavar="PATH", help="a Parquet table of id, x and y"
    )
    subparser.add_argument(
        "--catch-up", action="store_true", help="stop when no file is left"
    )

    analysis_subparsers = add_command("analyse", analyse).add_subparsers(
        required=True, metavar="analysis"
    )
    for name, analysis in discover_analyses().items():
        help_text = analysis.__doc__.replace("%", "%%")
        subparser = analysis_subparsers.add_parser(
            name, help=help_text, parents=[show_parser]
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of tables"
        )
        subparser.add_argument(
            "--output", metavar="PATH", help="where to save the result as Parquet"
        )
        subparser.set_defaults(analysis=analysis)
    return parser
