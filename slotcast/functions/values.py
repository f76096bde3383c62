"""Numeric value helpers: NaN as NULL, valid targets, clipping and fixed bins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed demand bin edges that keep the extreme tail in its own bin.
DEMAND_BIN_EDGES = (0.05, 0.15, 0.35, 0.65, 0.90)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; other values unchanged."""
    return F.when(~F.isnan(col), col)


def is_valid_target(col: Column) -> Column:
    """True for a number within [0, 1]; NULL and NaN are not."""
    return F.coalesce(col.isNotNull() & ~F.isnan(col) & (col >= 0.0) & (col <= 1.0), F.lit(False))


def positive_zero(col: Column) -> Column:
    """Store -0.0 as 0.0."""
    return F.when(col == 0.0, F.lit(0.0)).otherwise(col)


def plain_text(name: str) -> Column:
    """Text without surrounding white space, in lower case; NULL if nothing is left."""
    return F.nullif(F.lower(F.btrim(F.col(name), F.lit(" \t\n\x0b\f\r"))), F.lit(""))


def clip01(col: Column) -> Column:
    """Clamp to [0, 1]; NULL and NaN stay missing (NULL), never 0."""
    clean = nan_to_null(col)
    return F.when(clean < 0.0, F.lit(0.0)).when(clean > 1.0, F.lit(1.0)).otherwise(clean)


def demand_bin(col: Column, edges: tuple[float, ...] = DEMAND_BIN_EDGES) -> Column:
    """Number of edges at or below the value: 0 .. len(edges)."""
    out = F.lit(0)
    for edge in edges:
        out = out + F.when(col >= F.lit(edge), 1).otherwise(0)
    return out.cast("int")


def tail_weight(y: Column, high: float = 0.85, extreme: float = 0.98,
                high_boost: float = 2.5, extreme_boost: float = 5.0) -> Column:
    """1, times ``high_boost`` at ``y >= high``, times ``extreme_boost`` more at ``y >= extreme``."""
    w = F.lit(1.0)
    w = w * F.when(y >= high, F.lit(high_boost)).otherwise(F.lit(1.0))
    w = w * F.when(y >= extreme, F.lit(extreme_boost)).otherwise(F.lit(1.0))
    return w


def asymmetric_weight(y: Column, p: Column, alpha: float = 3.0, high_y: float = 0.80) -> Column:
    """``alpha`` where demand is high and the forecast falls short of it, else 1."""
    return F.when((y >= high_y) & ((p - y) < 0), F.lit(alpha)).otherwise(F.lit(1.0))
