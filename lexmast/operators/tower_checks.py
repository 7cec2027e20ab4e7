"""Data quality and sizing checks to run on towers before clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmast.functions.geo import has_valid_coordinates
from lexmast.functions.numbers import all_finite, low_32_bits, sum_or_zero
from lexmast.operators.towers import (
    CELL_KEY,
    NETWORK_KEY,
    is_lte,
    seed_towers,
    towers_to_centroids,
    filter_usable_towers,
)

KNOWN_RADIOS = ("GSM", "UMTS", "LTE", "CDMA", "NR")


def audit_towers(towers: DataFrame) -> DataFrame:
    """Count rows, data quality violations and duplicate cell rows per network."""
    has_position = all_finite("lon", "lat")
    checks = {
        "n_rows": F.lit(True),
        "n_no_position": ~has_position,
        "n_off_map": has_position & ~has_valid_coordinates(),
        "n_at_origin": (F.col("lon") == 0) & (F.col("lat") == 0),
        "n_odd_radio": F.col("radio").isNull() | ~F.col("radio").isin(*KNOWN_RADIOS),
    }
    cell_counts = towers.groupBy(*CELL_KEY).agg(
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    return cell_counts.groupBy(*NETWORK_KEY).agg(
        *(F.sum(name).alias(name) for name in checks),
        F.sum(F.col("n_rows") - 1).alias("n_repeats"),
    )


def count_seed_towers(towers: DataFrame) -> DataFrame:
    """Count seeds (the default ``k``), points and distinct seed ids, per network code and overall."""
    seed_id = F.when(is_lte(), low_32_bits("cell"))
    per_id = (
        filter_usable_towers(towers)
        .groupBy("net", seed_id.alias("id"))
        .agg(F.count(seed_id).alias("k"), F.count_if(~is_lte()).alias("n_points"))
    )
    sums = [sum_or_zero(name).alias(name) for name in ("k", "n_points")]
    grouped_by_net = per_id.groupBy(F.lit(False).alias("is_total"), "net")
    per_net = grouped_by_net.agg(*sums, F.count("id").alias("n_ids"))
    total = per_id.agg(
        F.lit(True).alias("is_total"), *sums, F.count_distinct("id").alias("n_ids")
    )
    return per_net.unionByName(total, allowMissingColumns=True)


def seed_id_collisions(towers: DataFrame) -> DataFrame:
    """Find ids shared by multiple seeds, whose clusters merge regardless of distance."""
    return (
        towers_to_centroids(seed_towers(towers), [*NETWORK_KEY, "cell"])
        .groupBy("id")
        .agg(
            F.count("*").alias("n_seeds"),
            F.count_distinct("cell").alias("n_cell_numbers"),
            F.count_distinct(F.struct(*NETWORK_KEY)).alias("n_networks"),
            (F.max("x") - F.min("x")).alias("lon_span"),
            (F.max("y") - F.min("y")).alias("lat_span"),
        )
        .where(F.col("n_seeds") > 1)
    )
