"""Represent locations as points on the unit sphere to avoid special cases at the antimeridian and the poles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, cos, floor, lit, pmod, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_Z_ORDER_BITS = 20


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range. Null and NaN are not valid."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def unit_vector() -> dict[str, Column]:
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude),
        "y": cos(latitude) * sin(longitude),
        "z": sin(latitude),
    }


def z_order_index(cell_size: float) -> Column:
    """Compute a point's Z-order index within its cubic grid cell.

    Parsing binary digits as octal spaces them three bits apart, so the axes can be interleaved.
    """
    quantized_coords = (
        pmod(floor(col(axis) / cell_size * 2**_Z_ORDER_BITS), lit(2**_Z_ORDER_BITS))
        for axis in AXES
    )
    return sum(
        conv(F.bin(coord), 8, 10).cast("bigint") * 2**shift
        for shift, coord in enumerate(quantized_coords)
    )


def vector_length(components: Iterable[Column]) -> Column:
    return sqrt(sum(component * component for component in components))
