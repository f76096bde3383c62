"""Forecast jobs that mix models: weights, candidates and what they report."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from slotcast.operators import forecasts as fx


@pytest.mark.parametrize("truth,weight", [([0.25, 0.5, 0.5], 0.5), ([0.0, 0.2, 0.4], 1.0), ([0.9, 0.9, 0.9], 0.0)])
def test_best_weight_has_the_smallest_error(spark, truth, weight):
    a, b = [0.0, 0.25, 0.5], [0.5, 0.75, 0.5]
    rows = spark.createDataFrame(list(zip(a, b, truth)), "a double, b double, y double")
    error = lambda w: sum((w * p + (1 - w) * q - y) ** 2 for p, q, y in zip(a, b, truth))
    found = fx.best_weight(rows, "a", "b", "y")
    assert found == pytest.approx(weight) and all(error(found) <= error(k / 100) + 1e-12 for k in range(101))
    assert fx.best_weight(rows, "a", "a", "y") == 1.0
