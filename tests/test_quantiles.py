"""Quantiles by counting: exact on columns with ties, extreme scales and few values."""

from __future__ import annotations

import numpy as np
import pytest

from slotcast.operators import ordering

PROBS = [0.0, 0.25, 0.5, 0.965, 0.996, 1.0]
DRAW = np.random.default_rng(8)
COLUMNS = {
    "half equal": np.where(DRAW.random(6000) < 0.5, 0.25, DRAW.random(6000)),
    "all scales": 10.0 ** DRAW.uniform(-300, 300, 6000) * DRAW.choice([-1, 1], 6000),
    "two values": DRAW.choice([0.0, 1.0], 6000, p=[0.04, 0.96]),
    "one row": np.array([3.5]),
}


@pytest.mark.parametrize("name", COLUMNS)
def test_equal_to_numpy(spark, monkeypatch, name):
    monkeypatch.setattr(ordering, "SKETCH_ACCURACY", 100)
    monkeypatch.setattr(ordering, "LISTED_VALUES", 20)
    df = spark.createDataFrame([(float(v),) for v in COLUMNS[name]] + [(None,)], "x double")
    assert np.allclose(ordering.exact_quantiles(df, "x", PROBS), np.quantile(COLUMNS[name], PROBS), rtol=1e-12, atol=0)


def test_no_values(spark):
    assert ordering.exact_quantiles(spark.createDataFrame([(None,)], "x double"), "x", [0.5]) == [None]
