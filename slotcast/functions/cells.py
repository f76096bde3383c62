"""Geohash cells: normalisation, validation, parent areas and decoding to coordinates.

Decoding is a native expression: each character is looked up once and adds its longitude
and latitude bits to one long. The generated code stays short enough to be compiled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet (digits, then letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
CELL_LENGTH = 6
_CELL_PATTERN = r"^[0-9b-hjkmnp-z]{%d}\z"


def normalized_geohash(col: Column | str) -> Column:
    """Trim surrounding white space and lower-case the cell text."""
    return F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\x0b\f\r")))


def is_valid_geohash(norm: Column, length: int = CELL_LENGTH) -> Column:
    """True when an already normalised cell is ``length`` characters of the alphabet."""
    return F.coalesce(norm.rlike(_CELL_PATTERN % length), F.lit(False))


def clean_geohash(col: Column | str, length: int = CELL_LENGTH) -> Column:
    """Normalised cell, or NULL when the text is not a valid cell."""
    norm = normalized_geohash(col)
    return F.when(is_valid_geohash(norm, length), norm)


def prefix(col: Column | str, n: int) -> Column:
    """Parent area: the first ``n`` characters of a cell."""
    return F.substring(F.col(col) if isinstance(col, str) else col, 1, n)


def _places(index: int, length: int) -> list[int]:
    """What each letter of the alphabet adds at ``index``: longitude bits in the upper half of a long, latitude bits in the lower."""
    added = []
    for digit in range(len(GEOHASH_ALPHABET)):
        both = [0, 0]
        for bit in range(5):
            place = 5 * index + bit  # even places hold longitude, odd ones latitude
            both[place % 2] |= (digit >> (4 - bit) & 1) << ((5 * length - place % 2 + 1) // 2 - 1 - place // 2)
        added.append(both[0] << 32 | both[1])
    return added


def decode_geohash(cell: Column, length: int = CELL_LENGTH) -> Column:
    """Struct(lat, lon, lat_err, lon_err) of a valid normalised cell of ``length`` chars.

    Bits alternate longitude, latitude, longitude first; each bit halves the interval and
    1 keeps the upper half, so the centre is ``lo + (x + 0.5) * span / 2**bits``.
    """
    letter = lambda i: F.instr(F.lit(GEOHASH_ALPHABET), F.substring(cell, i + 1, 1)) - 1
    both = sum((F.get(F.lit(_places(i, length)).cast("array<bigint>"), letter(i)) for i in range(1, length)),
               F.get(F.lit(_places(0, length)).cast("array<bigint>"), letter(0)))
    x, y = F.shiftright(both, 32), both.bitwiseAND(F.lit(2**32 - 1))
    lon_cells, lat_cells = float(2 ** ((5 * length + 1) // 2)), float(2 ** (5 * length // 2))
    return F.struct(
        (F.lit(-90.0) + (y + F.lit(0.5)) * F.lit(180.0 / lat_cells)).alias("lat"),
        (F.lit(-180.0) + (x + F.lit(0.5)) * F.lit(360.0 / lon_cells)).alias("lon"),
        F.lit(90.0 / lat_cells).alias("lat_err"),
        F.lit(180.0 / lon_cells).alias("lon_err"),
    )


def haversine(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in radians between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))
