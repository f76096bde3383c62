"""Sketched-quantile jobs against exact results, within their stated rank error."""

from __future__ import annotations

import numpy as np

from slotcast.operators import forecasts as fx
from slotcast.operators import tail
from slotcast.sources import readers

from .conftest import scale_dir

BASE = "sf0.01"


def _peak(spark):
    return tail.usable_values(readers.read_forecasts(spark, scale_dir(BASE)), fx.PEAK).toPandas()


def test_top_quantile_approx_threshold_rank(spark):
    vals = np.sort(_peak(spark)["demand"].to_numpy())
    n = len(vals)
    got = tail.run_top_quantile_approx(spark, scale_dir(BASE)).toPandas()
    t = got["threshold"].iloc[0]
    ranks = np.nonzero(vals == t)[0]
    assert any(abs(r - 0.996 * (n - 1)) <= 0.001 * n for r in ranks)
    assert len(got) == int((vals >= t).sum())


def test_max_jump_quantile_approx_differs_only_near_threshold(spark):
    base = scale_dir(BASE)
    exact = tail.run_max_jump_quantile(spark, base).toPandas().set_index("Index")["demand"]
    approx = tail.run_max_jump_quantile_approx(spark, base).toPandas().set_index("Index")["demand"]
    pairs = fx.usable_pairs(readers.read_forecasts(spark, base)).toPandas().set_index("Index")
    lo, hi = np.quantile(pairs["peak"], [0.995, 0.997])
    differ = (exact - approx.loc[exact.index]).abs() > 1e-12
    near = pairs.loc[exact.index, "peak"].between(lo, hi)
    assert not (differ & ~near).any()
    assert (approx.loc[exact.index] >= pairs.loc[exact.index, "stack"].clip(0, 1) - 1e-12).all()


def test_tail_boost_approx_differs_only_near_thresholds(spark):
    base = scale_dir(BASE)
    exact = tail.run_tail_boost(spark, base).toPandas().set_index("Index")["demand"]
    approx = tail.run_tail_boost_approx(spark, base).toPandas().set_index("Index")["demand"]
    p = tail.usable_values(readers.read_forecasts(spark, base), fx.ANCHOR).toPandas().set_index("Index")["demand"]
    q964, q966, q979, q981 = np.quantile(p, [0.964, 0.966, 0.979, 0.981])
    once = p.where(p <= np.quantile(p, 0.965), p * 1.075)
    near = p.between(q964, q966) | once.between(q979, q981)
    differ = (exact - approx.loc[exact.index]).abs() > 1e-12
    assert not (differ & ~near.loc[exact.index]).any()
