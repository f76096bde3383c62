"""Work that grows with the input is done once: tables are parsed once, rows joined once for each key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotcast.functions import cells
from slotcast.operators import reference

from .conftest import scale_dir


def test_decoding_looks_each_letter_up_at_most_twice(spark):
    decoded = spark.range(1).select(cells.decode_geohash(F.lit("u4pruy")).alias("at"))
    assert decoded._jdf.queryExecution().analyzed().toString().count("instr") <= 2 * cells.CELL_LENGTH
    at = decoded.first()["at"]
    assert abs(at["lat"] - 57.648) < 0.005 and abs(at["lon"] - 10.408) < 0.006


@pytest.mark.parametrize("job", [reference.run_offsets, reference.run_prior_day_features])
def test_source_tables_are_not_parsed_again(spark, job):
    assert not [f for f in job(spark, scale_dir("sf0.001")).inputFiles() if "demand_obs" in f]
