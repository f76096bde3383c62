"""Constant columns, strict text parsing, and the size of the fold plan."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from slotcast.functions import cells, clock
from slotcast.operators import forecasts, metrics


@pytest.mark.parametrize("rows", [49, 107])
def test_r2_of_equal_truth_is_zero_or_one(spark, rows):
    base = spark.range(0, 4 * rows, 1, 4).withColumn("g", F.lit(1)).withColumn("y", F.lit(0.1) * 3)
    exact = metrics.r2_table(base.withColumn("p", F.col("y")), ["g"]).first()
    off = metrics.r2_table(base.withColumn("p", F.lit(0.2)), ["g"]).first()
    assert (exact["r2"], off["r2"]) == (1.0, 0.0)


def test_constant_forecast_has_no_correlation(spark):
    pairs = spark.range(0, 300, 1, 3).select((F.col("id") / 300).alias("stack"), F.lit(0.3).alias("peak"))
    assert forecasts.prediction_drift(pairs).first()["corr"] is None
    rising = pairs.withColumn("peak", F.col("stack") / 2)
    assert forecasts.prediction_drift(rising).first()["corr"] == pytest.approx(1.0)


def test_text_with_line_breaks(spark):
    rows = spark.createDataFrame([("7:15\n", "\ttq4m2h\n"), ("7:15", "tq4m 2h")], "t string, c string")
    got = rows.select(clock.parse_clock("t")["slot"].alias("slot"), cells.clean_geohash("c").alias("cell")).collect()
    assert [tuple(r) for r in got] == [(None, "tq4m2h"), (29, None)]
