import math
import struct
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmast.jobs.plots import render_images
from lexmast.operators import plotting, reports
from lexmast.operators.map_colors import color_touching_clusters
from lexmast.operators.outlines import cluster_outlines
from lexmast.plans import reports as plans
from lexmast.plans.towers_sql import FINITE
from lexmast.session import settings, create_small_df
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

CLUSTER_KEY = ["run_id", "centroid"]


def create_labelled_df(spark, rows):
    return create_small_df(
        spark, rows, "run_id long, centroid long, lon double, lat double"
    )


@pytest.fixture(scope="module")
def archive(data_dir):
    statement = f"FROM plot_points WHERE centroid IS NOT NULL AND {FINITE}"
    return run_sql(statement, data_dir).to_pandas()


def test_silhouette_handles_single_and_coincident_clusters(spark, either_path):
    rows = [(1, -1, 0, 0), (1, -1, 2, 0), (1, None, 5, 5)]
    rows += [(2, 1, 0.1, 0.1)] * 3 + [(2, 2, 0.1, 0.1)]
    rows += [(3, 1, 0, 0), (3, 1, 8, 0), (3, 2, 10, 0), (3, 2, math.nan, 0)]
    expected = [
        (1, -1, 2, None, 0),
        (2, 1, 3, 0.0, 0),
        (2, 2, 1, 0.0, 0),
        (3, 1, 2, 0.05, 1),
        (3, 2, 1, 1.0, 0),
    ]
    assert_same_rows(
        reports.cluster_silhouette(create_labelled_df(spark, rows), ["run_id"]),
        expected,
    )


def test_outlier_detection_requires_more_than_ten_points(spark, either_path):
    rows = [(1, size, 0.1, 0.1) for size in (9, 10) for _ in range(size)]
    rows += [(1, 9, 5, 5), (1, 10, 5, 5)]
    outliers = reports.cluster_outliers(create_labelled_df(spark, rows), ["run_id"])
    assert collect_sorted_rows(outliers.select("centroid", "lon")) == [(10, 5.0)]


def test_run_agreement_is_independent_of_id_values(spark):
    labels_by_run = {
        1: [1, 1, 2, 2],
        90_000: [7, 7, -1, -1],
        90_001: [1, 2, 1, 2],
        90_002: [1],
        90_003: [1, 1],
        90_004: [5, 5],
    }
    rows = [
        (run_id, label, lon, -0.0 * (run_id % 2 - 0.5))
        for run_id, labels in labels_by_run.items()
        for lon, label in enumerate(labels)
    ]
    expected = [
        (1, 90_000, 4, 2, 2, 1.0),
        (90_000, 90_001, 4, 2, 2, -0.5),
        (90_003, 90_004, 2, 1, 1, 1.0),
    ]
    assert_same_rows(
        reports.compare_consecutive_runs(create_labelled_df(spark, rows)), expected
    )


def build_hull_rows(clusters):
    return [
        (*cluster, vertex_no, *vertex)
        for cluster, points in clusters.items()
        for vertex_no, vertex in enumerate(brute_force.convex_hull(points), 1)
    ]


def test_archive_outlines_match_brute_force_convex_hull(spark, data_dir, archive):
    clusters = {
        tuple(map(int, key)): rows[["lon", "lat"]].to_numpy()
        for key, rows in archive.groupby(CLUSTER_KEY)
    }
    assert_same_rows(plans.cluster_outlines(spark, data_dir), build_hull_rows(clusters))


def test_outlines_merge_across_batches_and_many_partitions(spark, either_path):
    clusters = {
        (1, 1): np.random.default_rng(0)
        .integers(-9, 10, (1500, 2))
        .astype(float)
        .tolist(),
        (1, 2): [(0.0, 0.0), (-0.0, 0.0)],
        (2, 2): [(step, 2.0 * step) for step in range(40)],
    }
    points = create_labelled_df(
        spark,
        [(*cluster, *point) for cluster, rows in clusters.items() for point in rows],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            cluster_outlines(points.repartition(70), ["run_id"]),
            build_hull_rows(clusters),
        )


def test_approx_radii_are_within_rank_error_tolerance(spark, data_dir, archive):
    radii_by_cluster = {
        (row.run_id, row.centroid): row
        for row in plans.approx_cluster_radius(spark, data_dir).collect()
    }
    for cluster, rows in archive.groupby(CLUSTER_KEY):
        row, n = radii_by_cluster.pop(cluster), len(rows)
        distances = np.sort(
            np.hypot(rows["lon"] - rows["lon"].mean(), rows["lat"] - rows["lat"].mean())
        )
        assert row.n_points == n
        for quantile, radius in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                distances[min_rank - 1] - 1e-9
                <= radius
                <= distances[max_rank - 1] + 1e-9
            )
    assert not radii_by_cluster


def test_sample_keeps_small_clusters_and_weights_downsampled_clusters(
    spark, data_dir, archive
):
    sample = plans.plot_sample(spark, data_dir).toPandas()
    sizes = archive.groupby(CLUSTER_KEY).size()
    by_cluster = sample.groupby(CLUSTER_KEY)
    assert len(sample.drop_duplicates().merge(archive)) == len(sample)
    assert by_cluster.size().tolist() == sizes.clip(upper=100).tolist()
    assert by_cluster["weight"].sum().tolist() == pytest.approx(sizes.tolist())


def test_sample_is_uniform_and_independent_of_partitioning(spark):
    points = spark.range(40_000).select(
        "id",
        (F.col("id") % 20).alias("centroid"),
        F.lit(0.0).alias("lon"),
        F.lit(0.0).alias("lat"),
    )
    sample = plotting.sample_clusters(points, "id")
    assert_same_rows(sample, plotting.sample_clusters(points.repartition(7), "id"))
    assert sample.where("id < 20000").count() == pytest.approx(1000, abs=90)
    assert collect_sorted_rows(sample) != collect_sorted_rows(
        plotting.sample_clusters(points, "id", seed=1)
    )


def test_zoom_partition_can_be_read_directly(spark, tiny_data_dir, tmp_path):
    tiles = plans.plot_zoom_levels(spark, tiny_data_dir, str(tmp_path / "tiles"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tiles" / "zoom=3")),
        tiles.where("zoom = 3").drop("zoom"),
    )


def decode_png(data):
    """Decode an unfiltered, indexed-colour PNG into a 2D array of "#RRGGBB" strings."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        end = offset + 8 + int.from_bytes(data[offset : offset + 4], "big")
        assert zlib.crc32(data[offset + 4 : end]) == int.from_bytes(
            data[end : end + 4], "big"
        )
        chunks[data[offset + 4 : offset + 8]], offset = data[offset + 8 : end], end + 4
    width, height = struct.unpack(">2I", chunks[b"IHDR"][:8])
    palette = np.array(
        [
            f"#{bytes(rgb).hex().upper()}"
            for rgb in np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)
        ]
    )
    return palette[
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
            height, width + 1
        )[:, 1:]
    ]


def test_image_is_north_up_with_later_clusters_on_top(spark):
    points = create_labelled_df(
        spark, [(1, 5, 0, 0), (1, 5, 4, 2), (1, 8, 4, 2), (2, 1, 7, 7)]
    )
    images = (
        plotting.render_pictures(points, "run_id", width=21, height=11)
        .orderBy("run_id")
        .collect()
    )
    multi_point, single_point = (decode_png(bytes(image.png)) for image in images)
    assert (multi_point[-1, 0], multi_point[0, -1]) == plotting.PALETTE[:2]
    assert multi_point[0, 0] == plotting.BACKGROUND_COLOR
    assert single_point.shape == (11, 21) and single_point[5, 10] == plotting.PALETTE[0]


def test_renders_one_image_file_per_run(spark, data_dir, archive, tmp_path):
    output_dir = tmp_path / "my pictures"
    images = (
        plans.render_cluster_map(spark, data_dir, str(output_dir))
        .orderBy("run_id")
        .collect()
    )
    assert [row.n_points for row in images] == archive.groupby("run_id").size().tolist()
    assert sorted(path.name for path in output_dir.iterdir()) == sorted(
        row.file_name for row in images
    )
    assert all(
        len(np.unique(decode_png((output_dir / row.file_name).read_bytes()))) > 1
        for row in images
    )


def test_distant_cluster_is_rendered_at_true_position_unless_cropped(spark):
    nearby_rows = [(1, 1, step / 100, step / 100) for step in range(92)]
    points = create_labelled_df(
        spark, [*nearby_rows, *[(1, 2, 50, 25)] * 7, (1, 2, 100, 100)]
    )
    [uncropped] = plotting.render_pictures(
        points, "run_id", width=103, height=103
    ).collect()
    assert (
        decode_png(bytes(uncropped.png))[76, 51] == plotting.PALETTE[1]
        and uncropped.n_outside == 0
    )
    [cropped] = plotting.render_pictures(
        points, "run_id", crop=plotting.Viewport(0, 1, 0, 1)
    ).collect()
    assert plotting.PALETTE[1] not in decode_png(bytes(cropped.png))
    assert (cropped.n_points, cropped.n_outside) == (100, 8)


def test_render_fails_when_output_dir_has_stale_images(spark, tmp_path):
    points = create_labelled_df(spark, [(1, 5, 0, 0), (2, 5, 0, 0)])
    for _ in range(2):
        assert render_images(points, "run_id", str(tmp_path)).count() == 2
    with pytest.raises(ValueError, match="2.png of an earlier run"):
        render_images(points.where("run_id = 1"), "run_id", str(tmp_path))


def assign_colors_greedily(rows):
    """Rows of (run_id, centroid, lon, lat), in the order in which clusters are coloured."""
    cells = defaultdict(set)
    for run_id, centroid, lon, lat in rows:
        cells[run_id, centroid].add(
            (run_id, math.floor(64 * lon), math.floor(64 * lat))
        )
    adjacency, colors, n_colored = {}, {}, Counter()
    for cluster, cluster_cells in cells.items():
        offsets = list(product((-1, 0, 1), repeat=2))
        nearby_cells = {
            (run_id, x + dx, y + dy)
            for run_id, x, y in cluster_cells
            for dx, dy in offsets
        }
        adjacency[cluster] = [
            other for other in cells if other != cluster and nearby_cells & cells[other]
        ]
        color_counts, start_color = (
            Counter(map(colors.get, adjacency[cluster])),
            n_colored[cluster[0]],
        )
        colors[cluster] = min(
            ((start_color + step) % 16 for step in range(16)),
            key=color_counts.__getitem__,
        )
        n_colored[cluster[0]] += 1
    return [
        (
            *cluster,
            colors[cluster],
            len(neighbours),
            [colors[n] for n in neighbours].count(colors[cluster]),
        )
        for cluster, neighbours in adjacency.items()
    ]


def test_archive_colors_match_greedy_coloring(spark, data_dir, archive):
    rows = archive.sort_values("line_no")[[*CLUSTER_KEY, "lon", "lat"]].itertuples(
        index=False
    )
    assert_same_rows(
        plans.color_touching_clusters(spark, data_dir), assign_colors_greedily(rows)
    )


def test_colors_conflict_only_when_palette_is_exhausted_for_any_block_size(
    spark, either_path
):
    rows = [(1, -n, 0.0, 0.0) for n in range(19)]
    rows += [
        (2, 7, 184.0, 0.0),
        (2, 3, 184 + 1 / 64, -0.001),
        (2, 5, 184 + 3 / 64, 0.0),
    ]
    indexed_rows = [(*row, index) for index, row in enumerate([(1, None, 0, 0), *rows])]
    schema = "run_id long, centroid long, lon double, lat double, n int"
    points = create_small_df(spark, indexed_rows, schema)
    assert_same_rows(
        color_touching_clusters(points, ["run_id"], "n"), assign_colors_greedily(rows)
    )
    assert color_touching_clusters(points.limit(0), ["run_id"], "n").count() == 0
