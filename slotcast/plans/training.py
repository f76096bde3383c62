"""Training jobs: cross-validated boosted trees, blends and candidate forecasts.

Each job builds its feature frame once, materializes it in the checkpoint folder, and
fits one distributed MLlib model per fold. Fold loops iterate over folds on the Spark
driver; rows never leave the executors.
"""

from __future__ import annotations

import json
from dataclasses import replace
from functools import cache, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions import values
from slotcast.functions.folds import hashed_fold
from slotcast.operators import folds as fo
from slotcast.operators import forecasts as fx
from slotcast.operators import learning as lt
from slotcast.operators import metrics as mx
from slotcast.operators import models as md
from slotcast.operators import panel as pn
from slotcast.operators import profile as pr
from slotcast.operators import tail
from slotcast.operators.encoding import ordinal_codes
from slotcast.session import scratch_dir, store_rows
from slotcast.sources import readers, writers

BASELINE_A = md.TreeSettings(max_iter=20, max_depth=5, step_size=0.2, seed=2026)
BASELINE_B = md.TreeSettings(max_iter=20, max_depth=4, step_size=0.2, subsampling_rate=0.85,
                             feature_subset="0.8", seed=4051)
TAIL_W = md.TreeSettings(max_iter=20, max_depth=5, step_size=0.2, seed=2026)
TAIL_S = md.TreeSettings(max_iter=20, max_depth=5, step_size=0.2, seed=2026)
SINGLE = md.TreeSettings(max_iter=20, max_depth=5, step_size=0.2, seed=2026)
MANY = md.TreeSettings(max_iter=40, max_depth=5, step_size=0.2, seed=2026)
PROFILE = md.TreeSettings(max_iter=20, max_depth=5, step_size=0.2, seed=2026)
BASELINE_SWEEP = (0.45, 0.50, 0.55, 0.60, 0.65)
TAIL_SWEEP = (0.40, 0.45, 0.50, 0.85, 0.90, 0.95)
PROFILE_SWEEP = (0.10, 0.15, 0.20, 0.25, 0.30)


def _tables(spark, base, keep=("NumberofLanes", "Temperature")):
    return (pn.labelled_readings(readers.read_observations(spark, base), keep),
            pn.test_readings(readers.read_test_rows(spark, base), keep))


def _stats(train, test, fold_seed=2026, fold_col=None):
    return md.with_fold_stats(md.model_rows(train, test, fold_seed, fold_col=fold_col))


def _learning_table(train, test, fold_columns: DataFrame, encodings: dict, history: bool, out: str) -> lt.LearningTable:
    """Features of both splits, stored under ``out``; ``fold_columns`` has Index and the fold of each assignment."""
    names = tuple(c for c in fold_columns.columns if c != "Index")
    rows = pn.union_splits(train, test).join(fold_columns, "Index", "left")
    paths = (f"{out}/{step}" for step in count())

    def store(df: DataFrame) -> DataFrame:
        path = next(paths)
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return lt.build(rows, names, encodings, history, store)


def _frames(table: lt.LearningTable, fold: str):
    """The frame of each left-out fold, stored when first asked for and shared by all models that use it."""
    return cache(lambda holdout: store_rows(lt.fold_frame(table, fold, holdout)))


def _report(spark, path: str, **fields) -> None:
    writers.write_text(spark, path, json.dumps(fields, default=float))


def validation_table(oof: DataFrame) -> DataFrame:
    """Per fold and pooled: rows, extremes, R² and tail R² of out-of-fold forecasts."""
    return mx.fold_report(oof)


def gbt_forecast(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = SINGLE,
                 weighted: bool = False) -> DataFrame:
    """Validate on five id-hash folds, refit on all labelled rows, forecast the test rows.

    ``out`` receives ``report.json`` (pooled out-of-fold R² and the leave-one-out baseline
    R²) and ``folds`` (the per-fold validation table).
    """
    train, test = _tables(spark, base)
    stats = _stats(train, test)
    weight = values.tail_weight(F.col("demand")) if weighted else None
    oof, _ = md.cross_validate(stats, settings, score_test=False, weight=weight)
    oof = store_rows(oof)
    validation_table(oof).write.mode("overwrite").parquet(f"{out}/folds")
    _report(spark, f"{out}/report.json", oof_r2=md.pooled_r2(oof), baseline_r2=md.loo_baseline_r2(train))
    return md.refit(stats, settings, weight=weight)


def tree_count_forecast(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = MANY) -> DataFrame:
    """Chooses the number of trees on five id-hash folds, refits on all labelled rows and forecasts the test rows.

    Returns the held-out error of every number of trees. ``out`` receives ``forecast``, by the
    refitted model, and ``report.json``.
    """
    train, test = _tables(spark, base)
    stats = _stats(train, test)
    scores = md.choose_tree_count(md.fold_frames(stats), md.feature_columns(), settings)
    n_trees, rmse, r2, _ = next(row for row in scores if row[3])
    _report(spark, f"{out}/report.json", n_trees=n_trees, oof_rmse=rmse, oof_r2=r2, baseline_r2=md.loo_baseline_r2(train))
    md.refit(stats, replace(settings, max_iter=n_trees)).write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.createDataFrame(scores, "n_trees int, rmse double, r2 double, chosen boolean")


def oof_forecast(spark: SparkSession, base: str, settings: md.TreeSettings = SINGLE) -> DataFrame:
    """Out-of-fold forecast of every labelled row: (Index, fold, demand)."""
    train, test = _tables(spark, base)
    oof, _ = md.cross_validate(_stats(train, test), settings, score_test=False)
    return oof.select("Index", F.col("fold").cast("int"), F.col("p").alias("demand"))


def asymmetric_forecast(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = TAIL_S) -> DataFrame:
    """Asymmetric-loss trees: fold models' test forecasts averaged; loss and R² reported."""
    train, test = _tables(spark, base)
    stats = _stats(train, test)
    oof, tst = md.cross_validate(stats, settings, fit_hook=md.asymmetric_fit)
    oof = store_rows(oof)
    loss = mx.asymmetric_mse(oof).first()
    _report(spark, f"{out}/report.json", oof_r2=md.pooled_r2(oof), oof_asymmetric_loss=loss["loss"],
            baseline_r2=md.loo_baseline_r2(train))
    return md.fold_averaged(tst)


def _with_anchor(spark, base, preds: DataFrame) -> DataFrame:
    anchor = tail.usable_values(readers.read_forecasts(spark, base), fx.ANCHOR).withColumnRenamed("demand", "anchor")
    return preds.join(anchor, "Index")


def _sweep(blend: DataFrame, weights, prefix: str = "safe") -> DataFrame:
    parts = []
    for w in weights:
        v = values.clip01(F.lit(w) * F.col("anchor") + F.lit(1 - w) * F.col("blend"))
        parts.append(blend.select(F.lit(f"{prefix}_{round(w * 100):d}").alias("candidate"), "Index", v.alias("demand")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _boosted(cands: DataFrame, names: list[str]) -> DataFrame:
    """Tail boost applied to each named candidate separately."""
    parts = []
    for n in names:
        one = cands.filter(F.col("candidate") == n).select("Index", "demand")
        parts.append(tail.tail_boost(one).select(F.lit(f"{n}_boost").alias("candidate"), "Index", "demand"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def baseline_forecast(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Two cross-validated ensembles, their even blend, anchor sweep and tail boosts."""
    train, test = _tables(spark, base, pn.ATTRIBUTES)
    folds = train.select("Index", *[hashed_fold("Index", s.seed).alias(name) for name, s in (("fold_a", BASELINE_A), ("fold_b", BASELINE_B))])
    table = _learning_table(train, test, folds, lt.BASELINE_ENCODINGS, False, f"{out}/table")
    oof_a, tst_a = md.cross_validate_frames(_frames(table, "fold_a"), table.features, BASELINE_A)
    oof_b, tst_b = md.cross_validate_frames(_frames(table, "fold_b"), table.features, BASELINE_B)
    oof_a, oof_b = store_rows(oof_a), store_rows(oof_b)
    validation_table(oof_a).withColumn("model", F.lit("a")).unionByName(
        validation_table(oof_b).withColumn("model", F.lit("b"))).write.mode("overwrite").parquet(f"{out}/folds")
    _report(spark, f"{out}/report.json", oof_r2_a=md.pooled_r2(oof_a), oof_r2_b=md.pooled_r2(oof_b),
            baseline_r2=md.loo_baseline_r2(train))
    a = md.fold_averaged(tst_a).withColumnRenamed("demand", "a")
    b = md.fold_averaged(tst_b).withColumnRenamed("demand", "b")
    both = store_rows(_with_anchor(spark, base, a.join(b, "Index"))
                       .withColumn("blend", F.lit(0.5) * F.col("a") + F.lit(0.5) * F.col("b")))
    plain = (both.select(F.lit("a").alias("candidate"), "Index", F.col("a").alias("demand"))
             .unionByName(both.select(F.lit("b").alias("candidate"), "Index", F.col("b").alias("demand")))
             .unionByName(both.select(F.lit("blend").alias("candidate"), "Index", values.clip01(F.col("blend")).alias("demand"))))
    safe = _sweep(both, BASELINE_SWEEP)
    cands = plain.unionByName(safe)
    cands = cands.unionByName(_boosted(cands, ["blend"] + [f"safe_{round(w * 100):d}" for w in BASELINE_SWEEP]))
    writers.write_candidate_tables(cands.withColumn("weight", F.lit(None).cast("double")), f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates").select("candidate", "Index", "demand")


def tail_forecast(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Tail-weighted and asymmetric ensembles on stratified folds, stretch and sweeps."""
    train, test = _tables(spark, base, pn.ATTRIBUTES)
    strat = fo.stratified_folds(train).select("Index", F.col("fold").alias("strat_fold"))
    table = _learning_table(train, test, strat, lt.TAIL_ENCODINGS, True, f"{out}/table")
    frames = _frames(table, "strat_fold")
    oof_w, tst_w = md.cross_validate_frames(frames, table.features, TAIL_W, weight=values.tail_weight(F.col("demand")))
    oof_s, tst_s = md.cross_validate_frames(frames, table.features, TAIL_S, fit_hook=md.asymmetric_fit)
    oof_w, oof_s = store_rows(oof_w), store_rows(oof_s)
    validation_table(oof_w).withColumn("model", F.lit("weighted")).unionByName(
        validation_table(oof_s).withColumn("model", F.lit("asymmetric"))).write.mode("overwrite").parquet(f"{out}/folds")
    under = {name: o.filter(F.col("y") >= md.ASYM_HIGH).select(F.avg(F.greatest(F.col("y") - F.col("p"), F.lit(0.0)))).first()[0]
             for name, o in (("weighted", oof_w), ("asymmetric", oof_s))}
    _report(spark, f"{out}/report.json", oof_r2_weighted=md.pooled_r2(oof_w), oof_r2_asymmetric=md.pooled_r2(oof_s),
            high_under_forecast=under)
    w = md.fold_averaged(tst_w).withColumnRenamed("demand", "weighted")
    s = md.fold_averaged(tst_s).withColumnRenamed("demand", "asymmetric")
    joined = store_rows(_with_anchor(spark, base, w.join(s, "Index")))
    blend = joined.select("Index", (F.lit(0.5) * F.col("weighted") + F.lit(0.5) * F.col("asymmetric")).alias("demand"))
    stretched = tail.extreme_stretch(blend, train).withColumnRenamed("demand", "blend")
    both = joined.join(stretched, "Index")
    cands = (both.select(F.lit("weighted").alias("candidate"), "Index", F.col("weighted").alias("demand"))
             .unionByName(both.select(F.lit("asymmetric").alias("candidate"), "Index", F.col("asymmetric").alias("demand")))
             .unionByName(both.select(F.lit("blend").alias("candidate"), "Index", F.col("blend").alias("demand")))
             .unionByName(_sweep(both, TAIL_SWEEP)))
    writers.write_candidate_tables(cands.withColumn("weight", F.lit(None).cast("double")), f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates").select("candidate", "Index", "demand")


def tuned_blend(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = TAIL_S) -> DataFrame:
    """Squared-error and asymmetric trees, mixed with the weight that forecasts held-out readings best.

    One row for each labelled row, forecast by models that never saw its fold, and for each test row,
    with the mean of the fold models. ``out`` receives ``report.json`` with the weight and the
    held-out R² of both models and of the blend.
    """
    train, test = _tables(spark, base)
    oof, tst = md.cross_validate(_stats(train, test), settings, fit_hook=md.asymmetric_fit, also=("squared",))
    held_out = store_rows(oof)
    weight = fx.best_weight(held_out, "squared", "p", "y")
    blend = F.lit(weight) * F.col("squared") + F.lit(1 - weight) * F.col("asymmetric")
    both = held_out.select("Index", F.lit("train").alias("split"), "squared", F.col("p").alias("asymmetric"), "y").unionByName(
        tst.groupBy("Index").agg(F.avg("squared").alias("squared"), F.avg("p").alias("asymmetric")).withColumn("split", F.lit("test")),
        allowMissingColumns=True).withColumn("demand", values.clip01(blend))
    both = store_rows(both)
    r2 = {f"oof_r2_{name}": md.pooled_r2(both.filter("split = 'train'").select("y", F.col(name).alias("p")))
          for name in ("squared", "asymmetric", "demand")}
    _report(spark, f"{out}/report.json", squared_weight=weight, baseline_r2=md.loo_baseline_r2(train), **r2)
    return both.select("Index", "split", "squared", "asymmetric", "demand")


PROFILE_NOMINAL = ("RoadType", "LargeVehicles", "Weather", "Landmarks", "gh_p4")
PROFILE_CONTEXT = ("slot", "hour", "slot_sin", "slot_cos", "hour_sin", "hour_cos", "Temperature", "NumberofLanes",
                   *(f"{name}_code" for name in PROFILE_NOMINAL))
#: The first early-window model sees the level and direction of a profile, the second also how it moves.
PROFILE_LEVEL = PROFILE_CONTEXT + pr.SLOT_COLUMNS + pr.SUMMARY_COLUMNS + ("m_trend",)
PROFILE_FEATURES = PROFILE_CONTEXT + pr.PROFILE_COLUMNS
#: Weights of the early-window forecasts in mixes with the anchor: of the second model, and of both models' mean.
PROFILE_MIXES = (0.06, 0.08, 0.10, 0.12)
PROFILE_EVEN_MIXES = (0.08, 0.10, 0.12)


def _profile_frame(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the early-window models, with folds that split no cell on the rows to learn from.

    Trees learn the daytime deviation ``_resid`` from ``_base``, the cell's own clipped early mean, so a
    cell whose level no training cell shares (a held-out hub) still starts from its own level.
    """
    keep = ("Temperature", "NumberofLanes", "RoadType", "LargeVehicles", "Weather", "Landmarks")
    train = pn.labelled_readings(readers.read_observations(spark, base), keep)
    test = pn.test_readings(readers.read_test_rows(spark, base), keep)
    rows = pr.training_set(train, test)
    for c in PROFILE_NOMINAL:
        rows = rows.withColumn(c, F.coalesce(F.col(c), F.lit(pn.MISSING)))
    rows = ordinal_codes(rows, PROFILE_NOMINAL)
    rows = rows.select("Index", "split", "geohash", "demand",
                       *[F.coalesce(values.nan_to_null(F.col(c).cast("double")), F.lit(-1.0)).alias(c) for c in PROFILE_FEATURES])
    rows = rows.withColumn("_base", F.when(F.col("m_mean") >= 0, values.clip01(F.col("m_mean"))).otherwise(0.0)) \
               .withColumn("_resid", F.col("demand") - F.col("_base"))
    cell_folds = fo.group_folds(rows.filter("split = 'train'").select("Index", "geohash")).select("Index", "fold")
    return store_rows(rows.join(cell_folds, "Index", "left"))


def _profile_scores(frame: DataFrame, settings: md.TreeSettings) -> dict[str, float | None]:
    """R² of the second early-window model on cells that it never saw, and of the early mean on the same rows."""
    known = frame.filter("split = 'train'")

    def forecast(f: int) -> DataFrame:
        trees = md.fit_gbt(known.filter(F.col("fold") != f), list(PROFILE_FEATURES), replace(settings, seed=settings.seed + f), label="_resid")
        return md.predict(*trees, known.filter(F.col("fold") == f), offset="_base").select(F.col("demand").alias("y"), F.col("prediction").alias("p"))

    held_out = md.at_once(forecast, range(5))
    naive = known.select(F.col("demand").alias("y"), F.col("_base").alias("p"))
    return {"oof_r2": md.pooled_r2(store_rows(reduce(DataFrame.unionByName, held_out))), "naive_r2": md.pooled_r2(naive)}


def _profile_predictions(frame: DataFrame, features: tuple[str, ...], settings: md.TreeSettings, name: str) -> DataFrame:
    """(Index, ``name``): forecasts of the test rows by trees fitted on every row to learn from."""
    trees = md.fit_gbt(frame.filter("split = 'train'"), list(features), settings, label="_resid")
    return md.predict(*trees, frame.filter("split = 'test'"), offset="_base").select("Index", F.col("prediction").alias(name))


def profile_forecast(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = PROFILE) -> DataFrame:
    """Early-window model: validate by cell on day 48, refit, forecast day 49, blend with the anchor."""
    frame = _profile_frame(spark, base)
    _report(spark, f"{out}/report.json", **_profile_scores(frame, settings))
    _profile_predictions(frame, PROFILE_FEATURES, settings, "demand").write.mode("overwrite").parquet(f"{out}/forecast")
    forecast = spark.read.parquet(f"{out}/forecast")
    blend = _with_anchor(spark, base, forecast.withColumnRenamed("demand", "blend"))
    sweep = _sweep(blend.select("Index", "anchor", "blend"), [1 - w for w in PROFILE_SWEEP], prefix="anchor")
    writers.write_candidate_tables(sweep.withColumn("weight", F.lit(None).cast("double")), f"{out}/blends")
    return forecast


def profile_candidates(rows: DataFrame) -> DataFrame:
    """(candidate, Index, anchor, demand) from rows with ``anchor`` and both early-window forecasts."""
    first, second, anchor = F.col("profile_1"), F.col("profile_2"), F.col("anchor")
    made = {"profile_1": first, "profile_2": second}
    made |= {f"mix_{round(w * 100):02d}": F.lit(1 - w) * anchor + F.lit(w) * second for w in PROFILE_MIXES}
    made |= {f"both_{round(w * 100):02d}": F.lit(1 - w) * anchor + F.lit(w / 2) * (first + second) for w in PROFILE_EVEN_MIXES}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("candidate"), values.clip01(v).alias("demand")) for name, v in made.items()]))
    return rows.select("Index", "anchor", each.alias("c")).select("c.candidate", "Index", "anchor", "c.demand")


def profile_blend(spark: SparkSession, base: str, out: str, settings: md.TreeSettings = PROFILE) -> DataFrame:
    """Two early-window models, their mean, and mixes of each with the anchor forecast.

    ``out`` receives one table for each of the ``candidates``, ``moved`` with the share of rows that a
    candidate moves noticeably from the anchor, and ``report.json``.
    """
    frame = _profile_frame(spark, base)
    _report(spark, f"{out}/report.json", **_profile_scores(frame, settings))
    first = _profile_predictions(frame, PROFILE_LEVEL, replace(settings, seed=settings.seed + 7), "profile_1")
    second = _profile_predictions(frame, PROFILE_FEATURES, settings, "profile_2")
    found = store_rows(profile_candidates(_with_anchor(spark, base, first.join(second, "Index"))))
    moved = (F.abs(F.col("demand") - F.col("anchor")) > fx.MOVED).cast("double")
    found.groupBy("candidate").agg(F.avg(moved).alias("share_moved")).write.mode("overwrite").parquet(f"{out}/moved")
    writers.write_candidate_tables(found.select("candidate", F.lit(None).cast("double").alias("weight"), "Index", "demand"), f"{out}/candidates")
    return spark.read.parquet(f"{out}/candidates").select("candidate", "Index", "demand")


# ---------------------------------------------------------------- jobs over a table folder

def run_gbt_regression(spark, base):
    """Squared-error boosted trees: validated, refitted, forecasting every usable test row."""
    return gbt_forecast(spark, base, scratch_dir(spark, "gbt"))


def run_refit_predict(spark, base):
    """Forecasts of a model refitted on all labelled rows with the number of trees chosen in validation."""
    out = scratch_dir(spark, "refit")
    tree_count_forecast(spark, base, out)
    return spark.read.parquet(f"{out}/forecast")


def run_choose_tree_count(spark, base):
    """Held-out error of every number of trees, and which one the final model gets."""
    return tree_count_forecast(spark, base, scratch_dir(spark, "tree-count"))


def run_oof_predictions(spark, base):
    """Out-of-fold forecasts of every labelled row."""
    return oof_forecast(spark, base)


def run_asymmetric_gbt(spark, base):
    """Trees aimed at the asymmetric loss; fold models' forecasts averaged."""
    return asymmetric_forecast(spark, base, scratch_dir(spark, "asymmetric"))


def run_baseline_forecast(spark, base):
    """The baseline training job, written as candidate forecasts."""
    return baseline_forecast(spark, base, scratch_dir(spark, "baseline-forecast"))


def run_tail_forecast(spark, base):
    """The tail-aware training job, written as candidate forecasts."""
    return tail_forecast(spark, base, scratch_dir(spark, "tail-forecast"))


def run_profile_forecast(spark, base):
    """The early-window model's day-49 forecast."""
    return profile_forecast(spark, base, scratch_dir(spark, "profile-forecast"))


def run_profile_blend(spark, base):
    """Two early-window models and their mixes with the anchor, one table each."""
    return profile_blend(spark, base, scratch_dir(spark, "profile-blend"))


def run_tuned_blend(spark, base):
    """Both tree models and their blend by the weight that held-out readings call for."""
    return tuned_blend(spark, base, scratch_dir(spark, "tuned-blend"))
