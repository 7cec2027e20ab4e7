"""Summary statistics and quality metrics for clustering results.

The functions take labelled points (centroid, lon, lat). ``by`` names the integer columns that
identify a run; the same label in different runs refers to different clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmast.functions.geo import planar_distance
from lexmast.functions.numbers import all_finite, sum_or_zero
from lexmast.kernels.kdtree import Search
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.nearest import find_nearest_sites, nth_neighbour
from lexmast.operators.ordered import Ordering
from lexmast.operators.towers import NETWORK_KEY
from lexmast.session import materialize

POSITION_COLUMNS = ("lon", "lat")

_QUANTILE_ACCURACY = 1000
_DISTANCE_TOLERANCE = 1e-9
_ROUNDING_TOLERANCE = 5e-10


def filter_labelled_points(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null label and finite coordinates. -1 is treated as a regular label."""
    return df.where(F.col("centroid").isNotNull() & all_finite(*POSITION_COLUMNS))


def cluster_summary(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each cluster's point count, mean position and bounding box."""
    return (
        filter_labelled_points(points)
        .groupBy(*by, "centroid")
        .agg(
            F.count("*").alias("n_points"),
            *_clamped_means(),
            *(
                agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
                for axis in POSITION_COLUMNS
                for agg_fn in (F.min, F.max)
            ),
        )
    )


def cluster_outliers(
    points: DataFrame, by: Sequence[str] = (), radii: float = 3
) -> DataFrame:
    """Return points whose ``distance`` to the cluster mean exceeds ``radii`` times its ``radius``.

    The radius is the cluster's root mean square distance to its mean. Points that exceed the
    threshold only because of rounding error are not reported.
    """
    radius = F.sqrt(F.var_pop("lon") + F.var_pop("lat")).alias("radius")
    distances_df = _with_distance(points, _build_centre_lookup(points, by, radius), by)
    is_outlier = F.col("distance") > radii * F.col("radius") * (1 + _ROUNDING_TOLERANCE)
    return distances_df.where(is_outlier).select(*points.columns, "distance", "radius")


def cluster_radii(
    points: DataFrame, by: Sequence[str] = (), percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the distance to the mean for each cluster.

    Uses a mergeable sketch to avoid a sort. The rank error is at most 0.1% of the cluster size.
    """
    radii = F.percentile_approx(
        "distance", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        _with_distance(points, _build_centre_lookup(points, by), by)
        .groupBy(*by, "centroid")
        .agg(
            F.count("*").alias("n_points"),
            *(
                radii[i].alias(f"radius_{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def cluster_silhouette(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each cluster's simplified silhouette score, from -1 to 1.

    Compares each point's distance to its own mean and to the nearest other mean, so no pairwise
    distances are needed. The score is null for a single-cluster run. ``n_misplaced`` counts the
    points that are closer to another cluster's mean.
    """
    centres = _build_centre_lookup(points, by)
    sites = centres.table.toDF(*by, "id", *POSITION_COLUMNS)
    distances_df = _with_distance(points, centres, by).select(
        *by, "centroid", *POSITION_COLUMNS, "distance"
    )
    own_dist = F.col("distance")
    own_is_nearest = nth_neighbour(0)["id"] == F.col("centroid")
    other_dist = F.when(own_is_nearest, nth_neighbour(1)).otherwise(nth_neighbour(0))[
        "distance"
    ]
    score = F.when(other_dist == own_dist, 0.0).otherwise(
        F.try_divide(other_dist - own_dist, F.greatest(own_dist, other_dist))
    )
    neighbours_df = find_nearest_sites(
        distances_df, sites, Search(k=2), coords=POSITION_COLUMNS, by=by
    )
    return neighbours_df.groupBy(*by, "centroid").agg(
        F.count("*").alias("n_points"),
        F.avg(score).alias("silhouette"),
        F.count_if(own_dist - other_dist > _DISTANCE_TOLERANCE).alias("n_misplaced"),
    )


def compare_consecutive_runs(points: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index between consecutive ``run_id`` values on shared positions.

    Positions are deduplicated within each run, keeping the lowest label. The index is computed
    from the label contingency table, which avoids generating pairs of points.
    """
    points = filter_labelled_points(points)
    runs = materialize(points.select("run_id").distinct())
    run_pairs = Ordering.of(runs, [], "run_id").last_before(
        runs, "run_id", "earlier_run"
    )
    positions = points.groupBy("run_id", *POSITION_COLUMNS).agg(
        F.min("centroid").alias("label")
    )
    next_positions = lookup_join(positions, run_pairs, ["run_id"]).withColumnsRenamed(
        {"run_id": "next_run_id", "label": "next_label", "earlier_run": "run_id"}
    )
    pair_keys = ["run_id", "next_run_id"]
    contingency_df = (
        positions.join(next_positions, ["run_id", *POSITION_COLUMNS])
        .groupBy(*pair_keys, "label", "next_label")
        .count()
    )
    joint_keys = [*pair_keys, "label", "next_label"]
    first_keys = [*pair_keys, "label"]
    second_keys = [*pair_keys, "next_label"]
    total_keys = pair_keys
    marginals_df = contingency_df.groupingSets(
        [joint_keys, first_keys, second_keys, total_keys], *joint_keys
    ).agg(F.grouping_id().alias("margin"), F.sum("count").alias("n"))

    # Count ordered position pairs: same label in both runs, in the first, in the second, and total.
    n = F.col("n").cast("decimal(18,0)")
    pairs_both, pairs_first, pairs_second, pairs_total = (
        F.sum(F.when(F.col("margin") == grouping_id, n * (n - 1)))
        for grouping_id in range(4)
    )
    true_pos, false_neg, false_pos, true_neg = (
        count.cast("double")
        for count in (
            pairs_both,
            pairs_first - pairs_both,
            pairs_second - pairs_both,
            pairs_total - pairs_first - pairs_second + pairs_both,
        )
    )
    adjusted_rand = F.try_divide(
        2 * (true_pos * true_neg - false_neg * false_pos),
        (true_pos + false_neg) * (false_neg + true_neg)
        + (true_pos + false_pos) * (false_pos + true_neg),
    )
    return (
        marginals_df.groupBy(pair_keys)
        .agg(
            F.max("n").alias("n_shared"),
            F.count_if(F.col("margin") == 1).alias("n_clusters"),
            F.count_if(F.col("margin") == 2).alias("next_n_clusters"),
            F.round(F.coalesce(adjusted_rand, F.lit(1.0)), 9).alias("adjusted_rand"),
        )
        .where(F.col("n_shared") > 1)
    )


def border_points(
    points: DataFrame, centroids: DataFrame, ratio: float = 1.25
) -> DataFrame:
    """Return points (x, y) with a second centroid at most ``ratio`` times as far as the nearest."""
    id_type = centroids.schema["id"].dataType
    return (
        find_nearest_sites(points, centroids, Search(k=2))
        .select(
            *points.columns,
            nth_neighbour(0)["id"].cast(id_type).alias("centroid"),
            nth_neighbour(0)["distance"].alias("distance"),
            nth_neighbour(1)["id"].cast(id_type).alias("other_centroid"),
            nth_neighbour(1)["distance"].alias("other_distance"),
        )
        .where(F.col("other_distance") <= ratio * F.col("distance"))
    )


def radio_mix(towers: DataFrame) -> DataFrame:
    """Return tower, network and sample counts and the tower share per cluster and radio type."""
    return (
        towers.groupBy("centroid", "radio", *NETWORK_KEY)
        .agg(F.count("*").alias("n_towers"), F.sum("samples").alias("samples"))
        .groupBy("centroid", "radio")
        .agg(
            F.sum("n_towers").alias("n_towers"),
            F.count("*").alias("n_networks"),
            sum_or_zero("samples").alias("total_samples"),
        )
        .withColumn(
            "tower_share",
            F.col("n_towers") / F.sum("n_towers").over(Window.partitionBy("centroid")),
        )
    )


def _clamped_means() -> list[Column]:
    """Return means clamped to [min, max], so a cluster of identical points has an exact mean."""
    return [
        F.greatest(F.min(axis), F.least(F.avg(axis), F.max(axis))).alias(f"mean_{axis}")
        for axis in POSITION_COLUMNS
    ]


def _build_centre_lookup(
    points: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> Lookup:
    return Lookup(
        filter_labelled_points(points)
        .groupBy(*by, "centroid")
        .agg(*_clamped_means(), *extra_aggs)
    )


def _with_distance(points: DataFrame, centres: Lookup, by: Sequence[str]) -> DataFrame:
    joined_df = centres.join(filter_labelled_points(points), [*by, "centroid"])
    return joined_df.withColumn(
        "distance", planar_distance(*POSITION_COLUMNS, "mean_lon", "mean_lat")
    )
