"""Filters towers by network and radio type, and clusters non-LTE towers from LTE seeds."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import has_valid_coordinates, planar_coordinates
from lexmast.functions.numbers import all_finite, low_32_bits
from lexmast.operators.grouped_kmeans import kmeans_by_group
from lexmast.operators.kmeans import DEFAULT_ITERATIONS, kmeans, require_positive
from lexmast.operators.nearest import assign_nearest
from lexmast.operators.ordered import top_n_per_group, add_running_totals
from lexmast.session import rows_per_task

LTE = "LTE"
NETWORK_KEY = ("mcc", "net")
CELL_KEY = ("radio", "mcc", "net", "area", "cell")
# Sort key that makes seed selection independent of the export's row order.
SEED_ORDER = ("cell", "lon", "lat")

_PLAIN_INTEGER = re.compile("0|-?[1-9][0-9]*")


def is_lte() -> Column:
    """True if the radio type is exactly "LTE"; "lte" and "LTE " do not match."""
    return F.col("radio") == LTE


def filter_usable_towers(towers: DataFrame) -> DataFrame:
    """Keep towers with a non-empty radio type and finite coordinates, even if out of range."""
    return towers.where((F.col("radio") != "") & all_finite("lon", "lat"))


def filter_towers_on_map(towers: DataFrame) -> DataFrame:
    """Keep towers with a non-empty radio type and coordinates in the valid range."""
    return towers.where((F.col("radio") != "") & has_valid_coordinates())


def lte_towers(towers: DataFrame) -> DataFrame:
    """Keep towers whose radio type is LTE."""
    return towers.where(is_lte())


def non_lte_towers(towers: DataFrame) -> DataFrame:
    """Keep towers with a radio type other than LTE."""
    return towers.where(~is_lte())


def parse_network_codes(mnc: str, match: str = "substring") -> list[int]:
    """Parse a filter string such as "12,77" into sorted network codes.

    "exact" mode splits the string on commas. "substring" mode returns every code that occurs as a
    substring, so "12" also selects networks 1 and 2.
    """
    if match == "exact":
        codes = {int(code) for code in mnc.split(",") if code.strip()}
    elif match == "substring":
        substrings = {
            mnc[start : start + size]
            for start in range(len(mnc))
            for size in range(1, 21)
        }
        codes = {
            int(substring)
            for substring in substrings
            if _PLAIN_INTEGER.fullmatch(substring)
        }
    else:
        raise ValueError(f"match must be 'substring' or 'exact', not {match!r}")
    return sorted(code for code in codes if -(1 << 63) <= code < 1 << 63)


def filter_networks(
    towers: DataFrame, mnc: str | None, match: str = "substring"
) -> DataFrame:
    """Keep towers in the networks selected by ``mnc``, or all towers if it is None.

    ``mnc`` is parsed into an IN list, which can be pushed down to the scan, unlike a substring match.
    """
    return (
        towers
        if mnc is None
        else towers.where(F.col("net").isin(parse_network_codes(mnc, match)))
    )


def find_excluded_towers(
    towers: DataFrame, mnc: str | None = None, match: str = "substring"
) -> DataFrame:
    """Return the rows excluded when clustering the selected networks, each with a ``reason``."""
    missing_network = F.col("net").isNull() & F.lit(mnc is not None)
    reason = (
        F.when(missing_network, "no network")
        .when(F.coalesce("radio", F.lit("")) == "", "no radio")
        .when(~all_finite("lon", "lat"), "no position")
        .when(is_lte() & F.col("cell").isNull(), "LTE without cell")
    )
    if mnc is not None:
        towers = towers.where(
            missing_network | F.col("net").isin(parse_network_codes(mnc, match))
        )
    return towers.withColumn("reason", reason).where(F.col("reason").isNotNull())


def seed_towers(towers: DataFrame) -> DataFrame:
    """Return the seed candidates: LTE towers with a cell number and finite coordinates."""
    return lte_towers(filter_usable_towers(towers)).where(F.col("cell").isNotNull())


def first_k_seeds(
    towers: DataFrame,
    k: int | None,
    order_by: Sequence[str] = SEED_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the first ``k`` seed towers, overall or per group, or all of them if ``k`` is None."""
    require_positive(k=k)
    seeds = seed_towers(towers)
    if k is None:
        return seeds
    if by:
        return top_n_per_group(seeds, by, order_by, k, "_place").drop("_place")
    if k <= rows_per_task(towers.sparkSession):
        return seeds.orderBy(*order_by).limit(k)
    return (
        add_running_totals(seeds, order_by, _place=F.lit(1))
        .where(F.col("_place") <= k)
        .drop("_place")
    )


def towers_to_centroids(
    towers: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Convert towers to centroids (id, x, y). Ids are the low 32 bits of ``cell`` and may collide."""
    return towers.withColumns(planar_coordinates()).select(
        *keep, low_32_bits("cell").alias("id"), "x", "y"
    )


def towers_to_points(towers: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Convert towers to points (x, y). Co-located towers are not deduplicated."""
    return towers.withColumns(planar_coordinates()).select(*keep, "x", "y")


def points_to_cluster(
    towers: DataFrame, keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the usable non-LTE towers as input points for clustering."""
    return towers_to_points(non_lte_towers(filter_usable_towers(towers)), keep)


def as_lon_lat(df: DataFrame) -> DataFrame:
    """Rename point or centroid columns to match the tower output schema."""
    return df.withColumnsRenamed({"id": "centroid", "x": "lon", "y": "lat"})


def seed_centroids(
    towers: DataFrame,
    k: int | None,
    order_by: Sequence[str] = SEED_ORDER,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the initial centroids for tower clustering.

    Raises:
        ValueError: If ``k`` is less than 1, or is None for an ungrouped input with no seed towers.
    """
    seeds = towers_to_centroids(first_k_seeds(towers, k, order_by, by), by)
    if k is None and not by and seeds.isEmpty():
        raise ValueError(
            "k must be at least 1, but there is no LTE tower to take it from"
        )
    return seeds


def train_tower_centroids(
    towers: DataFrame,
    k: int | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    order_by: Sequence[str] = SEED_ORDER,
    by: Sequence[str] = (),
    skip_settled: bool = True,
) -> DataFrame:
    """Train centroids on non-LTE towers, seeded with the first ``k`` LTE towers (all if None)."""
    points = points_to_cluster(towers, by)
    seeds = seed_centroids(towers, k, order_by, by)
    if k is None and by:
        return kmeans_by_group(points, seeds, iterations, by)
    return kmeans(points, seeds, iterations, by=by, skip_settled=skip_settled)


def cluster_towers(
    towers: DataFrame,
    k: int | None = None,
    iterations: int = DEFAULT_ITERATIONS,
    *,
    mnc: str | None = None,
    match: str = "substring",
    order_by: Sequence[str] = SEED_ORDER,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    skip_settled: bool = True,
) -> DataFrame:
    """Cluster non-LTE towers from LTE seeds. The seeds are not included in the output.

    Args:
        mnc: Network filter passed to ``filter_networks``. Applies to both seeds and points.
        order_by: Sort columns that determine which LTE towers become seeds.
        by: Integer grouping columns. Each group is clustered separately with its own ``k`` seeds.
        keep: Tower columns to pass through.

    Returns:
        One row per point: the ``keep`` and ``by`` columns, ``centroid``, ``lon`` and ``lat``.
    """
    towers = filter_networks(towers, mnc, match)
    centroids = train_tower_centroids(
        towers, k, iterations, order_by=order_by, by=by, skip_settled=skip_settled
    )
    labelled = assign_nearest(points_to_cluster(towers, [*keep, *by]), centroids, by=by)
    return as_lon_lat(labelled.select(*keep, *by, "centroid", "x", "y"))
