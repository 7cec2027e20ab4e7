"""LTE coverage analysis for non-LTE towers. Towers are identified by ``row_id``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import UNIT_VECTOR_COLUMNS, unit_vector
from lexmast.kernels.kdtree import EARTH_RADIUS_M, Search
from lexmast.operators.joins import Lookup, lookup_join
from lexmast.operators.nearest import find_nearest_sites, nth_neighbour
from lexmast.operators.sizes import repartition_if_small
from lexmast.operators.towers import (
    NETWORK_KEY,
    lte_towers,
    filter_towers_on_map,
    non_lte_towers,
    points_to_cluster,
    towers_to_points,
    filter_usable_towers,
)
from lexmast.session import materialize

# Upper bounds on the length of a unit-sphere chord and on its rounding error.
_MAX_CHORD_LENGTH = 2.5
_MARGIN = 1e-12
# Patches (sub-cells) per cube side. A patch is no wider than its grid's smallest coverage radius.
_PATCHES = 8


def nearest_lte_tower(towers: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Find each non-LTE tower's nearest LTE tower in any network, by planar distance in degrees.

    With a ``tolerance`` of 0.1, the match is at most 10% farther away than the true nearest tower.
    In return, fewer points need to search a second tile or a second leaf of its index.
    """
    sites = towers_to_points(
        lte_towers(filter_usable_towers(towers)), [F.col("row_id").alias("id")]
    )
    points = repartition_if_small(points_to_cluster(towers, ["row_id"]))
    return find_nearest_sites(points, sites, Search(tolerance=tolerance)).select(
        "row_id",
        nth_neighbour()["id"].alias("lte_row_id"),
        nth_neighbour()["distance"].alias("distance"),
    )


def nearest_lte_in_network(towers: DataFrame, k: int = 3) -> DataFrame:
    """Find each non-LTE tower's ``k`` nearest same-network LTE towers, in great-circle metres."""
    tower_vectors = _filter_towers_with_network(towers).withColumns(unit_vector())
    sites = lte_towers(tower_vectors).withColumnRenamed("row_id", "id")
    points = repartition_if_small(
        non_lte_towers(tower_vectors).select(
            "row_id", *NETWORK_KEY, *UNIT_VECTOR_COLUMNS
        )
    )
    neighbours = find_nearest_sites(
        points,
        sites,
        Search(k, on_globe=True),
        coords=UNIT_VECTOR_COLUMNS,
        by=NETWORK_KEY,
    )
    return neighbours.select(
        "row_id", F.posexplode("nearest").alias("place", "site")
    ).select(
        "row_id",
        (F.col("place") + 1).alias("neighbour_no"),
        F.col("site.id").alias("lte_row_id"),
        F.col("site.distance").alias("distance_m"),
    )


def lte_coverage_gaps(towers: DataFrame) -> DataFrame:
    """Flag non-LTE towers outside the ``range_m`` of every LTE tower in their network.

    Ranges differ by orders of magnitude, so there is one 3D grid level per power of four. Each LTE
    tower is indexed at the level whose cubes are just wider than its coverage, in the at most eight
    cubes it overlaps. Any tower in a point's cube is therefore likely to cover the point, and the
    semi join stops at the first match. A 3D grid needs no special cases for the date line or poles.

    Urban cubes contain far more towers than are needed to cover them. Points are therefore first
    joined to one tower per patch at their network's most populated level, and only those still
    uncovered are joined to all towers.
    """
    towers = _filter_towers_with_network(towers)
    coverage_radii = materialize(_compute_coverage_radii(towers))
    levels = Lookup(
        coverage_radii.groupBy(*NETWORK_KEY, "level")
        .count()
        .groupBy(*NETWORK_KEY)
        .agg(
            F.max_by("level", "count").alias("main"),
            F.collect_list("level").alias("levels"),
        )
    )
    points = (
        non_lte_towers(towers)
        .withColumns(unit_vector())
        .select("row_id", *NETWORK_KEY, *UNIT_VECTOR_COLUMNS)
    )

    main_grid_towers = levels.join(
        coverage_radii, NETWORK_KEY, "semi", F.col("level") == F.col("main")
    )
    patch_key = F.xxhash64(
        *(_grid_index(F.col(f"lte_{axis}") * _PATCHES) for axis in UNIT_VECTOR_COLUMNS)
    )
    sampled_towers = main_grid_towers.withColumn("patch", patch_key).dropDuplicates(
        [*NETWORK_KEY, "patch"]
    )
    main_grid_points = levels.join(points, NETWORK_KEY, "left").withColumnRenamed(
        "main", "level"
    )
    unmatched = materialize(
        _join_covering_towers(main_grid_points, sampled_towers.drop("patch"), "anti")
    )
    covered = _join_covering_towers(
        unmatched.withColumn("level", F.explode("levels")).drop("levels"),
        coverage_radii,
        "semi",
    )
    gaps = unmatched.join(covered, "row_id", "anti")
    return (
        points.select("row_id", *NETWORK_KEY)
        .join(gaps.select("row_id", F.lit(True).alias("in_gap")), "row_id", "left")
        .fillna(False, ["in_gap"])
    )


def _compute_coverage_radii(towers: DataFrame) -> DataFrame:
    """Compute each LTE position's maximum range as a unit-sphere chord, and its grid level."""
    half_angle = F.max("range_m") / (2 * EARTH_RADIUS_M)
    chord = F.when(half_angle < math.pi / 2, 2 * F.sin(half_angle)).otherwise(
        _MAX_CHORD_LENGTH
    )
    level = F.ceil(F.log(4.0, 2 * (F.col("reach") + _MARGIN))).alias("level")
    position = (value.alias(f"lte_{axis}") for axis, value in unit_vector().items())
    return (
        lte_towers(towers)
        .where(F.col("range_m") > 0)
        .groupBy(*NETWORK_KEY, "lon", "lat")
        .agg(chord.alias("reach"))
        .select(*NETWORK_KEY, level, "reach", *position)
    )


def _join_covering_towers(
    points: DataFrame, coverage_radii: DataFrame, how: str
) -> DataFrame:
    """Join points to the towers that cover them at the same grid ``level``."""
    radius = F.col("reach") + _MARGIN
    for axis in UNIT_VECTOR_COLUMNS:
        centre = F.col(f"lte_{axis}")
        cube_indices = F.sequence(
            _grid_index(centre - radius), _grid_index(centre + radius)
        )
        coverage_radii = coverage_radii.withColumn(
            f"cube_{axis}", F.explode(cube_indices)
        )
    cube_columns = {
        f"cube_{axis}": _grid_index(F.col(axis)) for axis in UNIT_VECTOR_COLUMNS
    }
    offsets = (F.col(axis) - F.col(f"lte_{axis}") for axis in UNIT_VECTOR_COLUMNS)
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    join_keys = [*NETWORK_KEY, "level", *cube_columns]
    return lookup_join(
        points.withColumns(cube_columns),
        coverage_radii,
        join_keys,
        how,
        chord <= F.col("reach"),
    )


def _grid_index(coordinate: Column) -> Column:
    return F.floor(coordinate / F.pow(4.0, "level"))


def _filter_towers_with_network(towers: DataFrame) -> DataFrame:
    return filter_towers_on_map(towers).where(
        F.col("mcc").isNotNull() & F.col("net").isNotNull()
    )
