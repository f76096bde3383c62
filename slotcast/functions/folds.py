"""Seeded fold numbers that depend on the row id alone, not on order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_hash(id_col: Column | str, seed: int) -> Column:
    """First 15 hex digits of ``md5('{seed}|{id}')`` read as a non-negative long."""
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}|"), ident.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hashed_fold(id_col: Column | str, seed: int, n_folds: int = 5) -> Column:
    """Fold ``h mod n_folds`` with ``h`` from :func:`id_hash`."""
    return F.pmod(id_hash(id_col, seed), F.lit(n_folds)).cast("int")
