"""Column expressions for geographic, planar and unit-vector coordinates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmast.functions.numbers import as_column

PLANAR_COLUMNS = ("x", "y")
UNIT_VECTOR_COLUMNS = ("ux", "uy", "uz")


def has_valid_coordinates() -> Column:
    """Return true if ``lon`` and ``lat`` are non-null and in range, otherwise false."""
    lon, lat = F.col("lon"), F.col("lat")
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(-180, 180)
        & lat.between(-90, 90)
    )


def planar_coordinates() -> dict[str, Column]:
    """Return ``lon`` and ``lat`` cast to double, keyed by ``PLANAR_COLUMNS``."""
    return {"x": F.col("lon").cast("double"), "y": F.col("lat").cast("double")}


def region_indices(degrees: float) -> dict[str, Column]:
    """Return the grid indices of a row's square map region, or nulls for invalid coordinates."""
    return {
        f"region_{axis}": F.when(
            has_valid_coordinates(), F.floor(value / degrees).cast("int")
        )
        for axis, value in planar_coordinates().items()
    }


def grid_cell(axis: str, cell_size: float) -> Column:
    """Return the grid cell index along an axis.

    Falls back to a hash of the coordinate if the index would overflow. At that magnitude, only
    equal coordinates can be neighbours.
    """
    scaled = F.col(axis) / cell_size
    coordinate_hash = F.shiftright(F.xxhash64(axis), 1)
    return F.when(F.abs(scaled) < 2.0**60, F.floor(scaled)).otherwise(coordinate_hash)


def explode_grid_offsets(offsets: Iterable[tuple[int, int]]) -> Column:
    """Explode each row into one row per grid offset, with columns ``dx`` and ``dy``."""
    structs_sql = ", ".join(
        f"named_struct('dx', {dx}, 'dy', {dy})" for dx, dy in offsets
    )
    return F.inline(F.expr(f"array({structs_sql})"))


def planar_distance(
    x: Column | str, y: Column | str, to_x: Column | str, to_y: Column | str
) -> Column:
    """Compute the Euclidean distance, without wrapping at the antimeridian."""
    dx = as_column(x) - as_column(to_x)
    dy = as_column(y) - as_column(to_y)
    return F.sqrt(dx * dx + dy * dy)


def unit_vector(lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
    """Convert longitude and latitude to a unit vector, keyed by ``UNIT_VECTOR_COLUMNS``.

    Equivalent coordinates at a pole or on the antimeridian map to the same vector.
    """
    lon_rad = F.radians(
        F.when(F.col(lon) == -180, 180.0).otherwise(F.col(lon).cast("double"))
    )
    lat_rad = F.radians(F.col(lat).cast("double"))
    cos_lat = F.when(F.abs(lat) == 90, 0.0).otherwise(F.cos(lat_rad))
    return {
        "ux": cos_lat * F.cos(lon_rad),
        "uy": cos_lat * F.sin(lon_rad),
        "uz": F.sin(lat_rad),
    }


def vector_to_lon_lat() -> dict[str, Column]:
    """Convert the vector in ``UNIT_VECTOR_COLUMNS`` to ``lon`` in (-180, 180] and ``lat``."""
    lon = F.degrees(F.atan2("uy", "ux"))
    return {
        "lon": F.when(lon <= -180, 180.0).otherwise(lon),
        "lat": F.degrees(F.atan2(F.col("uz"), F.hypot("ux", "uy"))),
    }
