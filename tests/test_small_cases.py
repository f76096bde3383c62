"""Hand-worked cases for column functions and operators, on small rows built here."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from slotcast.functions import cells, clock, values
from slotcast.operators import forecasts as fx
from slotcast.operators import metrics as mx
from slotcast.operators import ordering
from slotcast.operators import reference as rf
from slotcast.operators import tail
from slotcast.plans import submission


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_parse_clock_examples(spark):
    texts = ["0:0", "2:15", "07:05", "13:45", "23:59", "24:15", "7:60", "", " 9:30", "7.30", "n/a", None, "7:22"]
    df = rows(spark, [(t,) for t in texts], "t string").select("t", clock.parse_clock("t").alias("c"))
    got = {r["t"]: r["c"]["slot"] for r in df.collect()}
    assert got == {"0:0": 0, "2:15": 9, "07:05": 28, "13:45": 55, "23:59": 95, "24:15": None, "7:60": None,
                   "": None, " 9:30": None, "7.30": None, "n/a": None, None: None, "7:22": 29}


def test_geohash_decoding_known_points(spark):
    df = rows(spark, [("ezs42",), ("qp02z1",)], "g string")
    five = df.filter("length(g) = 5").select(cells.decode_geohash(F.col("g"), 5).alias("d")).first()["d"]
    assert five["lat"] == 42.60498046875 and five["lon"] == -5.60302734375
    assert five["lat_err"] == 0.02197265625 and five["lon_err"] == 0.02197265625
    six = df.filter("length(g) = 6").select(cells.decode_geohash(F.col("g")).alias("d")).first()["d"]
    assert six["lat"] == -5.48492431640625 and six["lon"] == 90.6646728515625
    assert six["lat_err"] == 0.00274658203125 and six["lon_err"] == 0.0054931640625


def test_geohash_validation(spark):
    # made-up cell texts, including malformed ones
    df = rows(spark, [("TQ4M2H",), (" tq4m2h",), ("tq4m2h ",), ("tq4moh",), ("tq4m2",), ("tq4m2hh",), (None,)], "g string")
    got = [r[0] for r in df.select(cells.clean_geohash("g")).collect()]
    assert got == ["tq4m2h", "tq4m2h", "tq4m2h", None, None, None, None]


def test_clip_bins_and_weights(spark):
    df = rows(spark, [(-0.1,), (0.5,), (1.2,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(values.clip01(F.col("x"))).collect()] == [0.0, 0.5, 1.0, None, None]
    b = rows(spark, [(v,) for v in (-1.0, 0.0, 0.05, 0.15, 0.35, 0.65, 0.90, 1.0)], "y double")
    assert [r[0] for r in b.select(values.demand_bin(F.col("y"))).collect()] == [0, 0, 1, 2, 3, 4, 5, 5]
    w = rows(spark, [(0.84,), (0.85,), (0.98,), (1.0,)], "y double")
    assert [r[0] for r in w.select(values.tail_weight(F.col("y"))).collect()] == [1.0, 2.5, 12.5, 12.5]


def test_asymmetric_terms_and_loss(spark):
    df = rows(spark, [(1, 0.9, 0.7), (2, 0.9, 1.0), (3, 0.5, 0.3)], "Index long, y double, p double")
    t = {r["Index"]: r for r in mx.asymmetric_terms(df).collect()}
    assert math.isclose(t[1]["gradient"], -1.2) and t[1]["hessian"] == 6.0
    assert math.isclose(t[2]["gradient"], 0.2) and t[2]["hessian"] == 2.0
    assert math.isclose(t[3]["gradient"], -0.4) and t[3]["hessian"] == 2.0
    loss = mx.asymmetric_mse(df).first()
    assert loss["n_rows"] == 3 and math.isclose(loss["loss"], 0.17 / 3)


def test_r2_is_not_squared_correlation(spark):
    df = rows(spark, [(0.1, 0.2), (0.2, 0.4), (0.3, 0.6)], "y double, p double")
    assert math.isclose(mx.r2_table(df, []).first()["r2"], -6.0)
    const = rows(spark, [(0.5, 0.5), (0.5, 0.5)], "y double, p double")
    assert mx.r2_table(const, []).first()["r2"] == 1.0
    off = rows(spark, [(0.5, 0.4), (0.5, 0.5)], "y double, p double")
    assert mx.r2_table(off, []).first()["r2"] == 0.0


def test_quantile_lifts_hand_cases(spark):
    peak = rows(spark, [(i, v) for i, v in enumerate([0.1, 0.2, 0.4, 0.9])], "Index long, demand double")
    top = tail.top_quantile(peak).collect()
    assert len(top) == 1 and math.isclose(top[0]["threshold"], 0.894)
    pairs = rows(spark, [(i, 0.5, v) for i, v in enumerate([0.1, 0.2, 0.4, 0.9])], "Index long, stack double, peak double")
    got = sorted((r["Index"], r["demand"]) for r in tail.max_jump(pairs).collect())
    assert [round(d, 12) for _, d in got] == [0.5, 0.5, 0.5, 0.873]
    gap = rows(spark, [(1, 0.5, 0.8), (2, 0.95, 0.99)], "Index long, stack double, peak double")
    g = {r["Index"]: r["demand"] for r in tail.max_jump(gap, gap_min=0.2).collect()}
    assert math.isclose(g[1], 0.776) and g[2] == 0.95
    s = {r["Index"]: r["demand"] for r in tail.max_jump(gap, gap_min=0.2, clip_one=0.99).collect()}
    assert s[2] == 1.0


def test_tail_boost_hand_case(spark):
    vals = rows(spark, [(i, i / 200) for i in range(101)], "Index long, demand double")
    assert [round(v, 12) for v in ordering.exact_quantiles(vals, "demand", [0.965, 0.98])] == [0.4825, 0.49]
    out = {r["Index"]: r["demand"] for r in tail.tail_boost(vals).collect()}
    assert math.isclose(out[97], 0.539623125)


def test_exact_quantiles_match_numpy_on_odd_rows(spark):
    rnd = random.Random(5)
    data = [rnd.choice([0.1, 0.1, 0.5, rnd.random(), None]) for _ in range(997)]
    df = rows(spark, [(x,) for x in data], "v double").repartition(7)
    clean = pd.Series([x for x in data if x is not None])
    for q in (0.0, 0.5, 0.965, 0.996, 1.0):
        (got,) = ordering.exact_quantiles(df, "v", [q])
        assert math.isclose(got, clean.quantile(q), rel_tol=1e-12, abs_tol=1e-15)


def test_global_positions_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 13).alias("g"), F.col("id").alias("Index"))
    a = ordering.with_global_position(base.repartition(3), [F.col("g"), F.col("Index")], "pos", 5)
    b = ordering.with_global_position(base.repartition(11), [F.col("g"), F.col("Index")], "pos", 2)
    pa = a.toPandas().sort_values(["g", "Index"])
    pb = b.toPandas().sort_values(["g", "Index"])
    assert pa["pos"].tolist() == list(range(5000)) == pb["pos"].tolist()


def test_offsets_hand_case(spark):
    ref = rows(spark, [("a", 48, 10, 0.2), ("a", 48, 12, 0.6)], "geohash string, day int, slot int, demand double")
    row = rows(spark, [(1, "a", 11)], "Index long, geohash string, slot int")
    got = rf.attach_offsets(row, ref).first()
    assert got["d48_slot_m1"] == 0.2 and got["d48_slot_p1"] == 0.6
    assert all(got[rf.offset_name(o)] is None for o in (-4, -2, 2, 4, 8))


def test_check_alignment_cases(spark):
    fc = rows(spark, [("stack", 1, 0.1), ("stack", 1, 0.1), ("stack", 9, 0.2), ("peak", 1, 0.3), ("peak", 2, 0.4)],
              "model string, Index long, demand double")
    test = rows(spark, [(1,), (2,)], "Index long")
    got = sorted(tuple(r) for r in fx.check_alignment(fc, test).collect())
    assert got == [("stack", 1, "duplicate", 2), ("stack", 2, "missing", 0), ("stack", 9, "extra", 1)]


def test_empty_forecasts_give_empty_blends(spark):
    empty = rows(spark, [], "model string, Index long, demand double")
    assert fx.blend_sweep(fx.usable_pairs(empty)).count() == 0
    assert tail.max_jump(fx.usable_pairs(empty)).count() == 0


@pytest.mark.parametrize("n_part", [1, 5])
def test_reference_stats_do_not_depend_on_partitioning(spark, n_part):
    data = [(i, "hub" if i % 3 else f"c{i % 7}", 48, i % 96, (i % 11) / 11) for i in range(300)]
    df = rows(spark, data, "Index long, geohash string, day int, slot int, demand double").repartition(n_part)
    got = rf.cell_stats(df).toPandas().sort_values("geohash").reset_index(drop=True)
    want = pd.DataFrame(data, columns=["Index", "geohash", "day", "slot", "demand"]).groupby("geohash")["demand"]
    assert got["n"].tolist() == want.count().sort_index().tolist()
    assert all(math.isclose(a, b) for a, b in zip(got["d48_gh_mean"], want.mean().sort_index()))


def test_partial_saved_base_keeps_every_id(spark):
    fc = spark.createDataFrame([(m, i, v) for i in (1, 2, 3) for m, v in (("stack", 0.2), ("peak", 0.1 * i))],
                               "model string, Index long, demand double")
    saved = spark.createDataFrame([(1, 0.5), (2, float("nan")), (9, 0.7)], "Index long, demand double")
    got = {r["Index"]: r["demand"] for r in submission.final_forecast(fc, fc.select("Index"), saved).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1] == 0.5
    assert abs(got[2] - (0.983 * 0.2 + 0.017 * 0.2)) < 1e-12
