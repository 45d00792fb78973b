"""Geographic column expressions: great-circle distance and geohash cells.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Standard geohash base-32 alphabet, in index order.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding overshoot; unlike least(), this keeps a null input null.
    clamped = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(clamped))


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    """Index of the interval of ``value`` after ``bits`` halvings of [low, high].

    Halving with "upper half when value >= midpoint" puts the value in the
    cell k with b(k) <= value < b(k + 1), where b(k) = low + k * width and
    width = (high - low) / 2**bits.  Every b(k) is a dyadic number the
    double type holds exactly, so after a floating-point first guess the
    index is corrected with exact comparisons; the top edge falls in the
    last cell.
    """
    n = 1 << bits
    width = (high - low) / n
    guess = F.floor((value - F.lit(low)) / F.lit(width)).cast("long")

    def edge(k):
        return F.lit(low) + k.cast("double") * F.lit(width)

    fixed = (F.when(value < edge(guess), guess - 1)
             .when(value >= edge(guess + 1), guess + 1)
             .otherwise(guess))
    return F.least(F.greatest(fixed, F.lit(0).cast("long")), F.lit(n - 1).cast("long"))


def geohash(lat: Column, lon: Column, precision: int = 7) -> Column:
    """Base-32 geohash of (lat, lon) with ``precision`` characters.

    Bits alternate starting with longitude; each bit halves the current
    interval and takes the upper half when the value is at or above the
    midpoint.  The longitude and latitude cell indexes are computed in
    closed form (see ``_cell_index``) and interleaved with bit arithmetic,
    all as code-generated expressions.
    """
    n_bits = 5 * precision
    lon_bits, lat_bits = (n_bits + 1) // 2, n_bits // 2
    lon_ix = _cell_index(lon, -180.0, 180.0, lon_bits)
    lat_ix = _cell_index(lat, -90.0, 90.0, lat_bits)
    chars = []
    for c in range(precision):
        code = F.lit(0).cast("long")
        for j in range(5):
            i = 5 * c + j
            src, nbits, pos = (lon_ix, lon_bits, i // 2) if i % 2 == 0 else (lat_ix, lat_bits, i // 2)
            bit = F.shiftright(src, nbits - 1 - pos).bitwiseAND(1)
            code = code + F.shiftleft(bit, 4 - j)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (code + 1).cast("int"), F.lit(1)))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat(*chars))


def unit_vector_cell(lat: Column, lon: Column, cell_km: float,
                     radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Integer cube cell of the point on the sphere, with edge ``cell_km``.

    Two points within ``cell_km`` along the surface are within ``cell_km`` in
    straight-line distance too, so they fall in the same or adjacent cells.
    """
    phi, lam = F.radians(lat), F.radians(lon)
    x = F.lit(radius_km) * F.cos(phi) * F.cos(lam)
    y = F.lit(radius_km) * F.cos(phi) * F.sin(lam)
    z = F.lit(radius_km) * F.sin(phi)
    return F.struct(F.floor(x / cell_km).alias("cx"), F.floor(y / cell_km).alias("cy"),
                    F.floor(z / cell_km).alias("cz"))


def meets_surface(cell: Column, cell_km: float, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Whether the surface of the sphere passes through a cube cell; no point lies in any other."""
    axes = [cell["cx"], cell["cy"], cell["cz"]]
    nearest = sum(F.when(c >= 0, c * c).otherwise((c + 1) * (c + 1)) for c in axes)
    farthest = sum(F.when(c >= 0, (c + 1) * (c + 1)).otherwise(c * c) for c in axes)
    radius = (radius_km / cell_km) ** 2
    slack = 1e-9 * radius  # for rounding
    return (nearest <= radius + slack) & (farthest >= radius - slack)
