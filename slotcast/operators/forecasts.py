"""Saved forecast tables: de-duplication, alignment by id, blends and summaries.

Forecast tables are keyed by Index. They are always joined on it, never by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import values
from slotcast.sources import readers

ANCHOR = "stack"
PEAK = "peak"
FINAL_WEIGHTS = (0.983, 0.017)
SWEEP_WEIGHTS = (0.45, 0.50, 0.55, 0.60, 0.65)
HIGH = 0.99
MOVED = 0.005


def forecasts_once(fc: DataFrame) -> DataFrame:
    """One row per (model, Index); re-sent rows are identical. NaN becomes NULL."""
    return (fc.select("model", "Index", values.nan_to_null(F.col("demand")).alias("demand")).distinct())


def model_values(fc: DataFrame, model: str) -> DataFrame:
    """(Index, demand) of one model, once per Index, NaN as NULL."""
    return (fc.filter(F.col("model") == model)
              .select("Index", values.nan_to_null(F.col("demand")).alias("demand")).distinct())


def align(fc: DataFrame, left: str = ANCHOR, right: str = PEAK) -> DataFrame:
    """Inner join of two models on Index, one column per model; NULL values kept."""
    a = model_values(fc, left).withColumnRenamed("demand", f"demand_{left}")
    b = model_values(fc, right).withColumnRenamed("demand", f"demand_{right}")
    return a.join(b, "Index", "inner")


def usable_pairs(fc: DataFrame, restrict_to: DataFrame | None = None) -> DataFrame:
    """(Index, stack, peak) for ids where both models have a value.

    ``restrict_to`` (a frame with an Index column) keeps only those ids.
    """
    pairs = (align(fc).select("Index", F.col(f"demand_{ANCHOR}").alias("stack"),
                              F.col(f"demand_{PEAK}").alias("peak"))
             .filter(F.col("stack").isNotNull() & F.col("peak").isNotNull()))
    if restrict_to is not None:
        pairs = pairs.join(restrict_to.select("Index").distinct(), "Index", "left_semi")
    return pairs


def clip_predictions(fc: DataFrame) -> DataFrame:
    """Every (model, Index) clamped to [0, 1]; missing stays missing."""
    return forecasts_once(fc).select("model", "Index", values.clip01(F.col("demand")).alias("demand"))


def check_alignment(fc: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Per model: test ids it lacks, ids that are no test rows, and ids held more than once.

    Each model's ids are counted once, then one full outer join against the test ids
    tagged with every model name. The model list is tiny; the ids are never collected.
    """
    per_id = fc.groupBy("model", "Index").agg(F.count("*").alias("n_rows"))
    models = [r["model"] for r in fc.select("model").distinct().collect()]
    tids = test_raw.select("Index").distinct()
    if not models:
        return per_id.select("model", "Index", F.lit("missing").alias("issue"), "n_rows").limit(0)
    expected = tids.select("Index", F.explode(F.array(*[F.lit(m) for m in models])).alias("model"),
                           F.lit(True).alias("in_test"))
    joined = per_id.join(expected, ["model", "Index"], "full_outer")
    issues = F.array(
        F.when(F.col("n_rows").isNull(), F.lit("missing")),
        F.when(F.col("in_test").isNull(), F.lit("extra")),
        F.when(F.col("n_rows") > 1, F.lit("duplicate")))
    return (joined.select("model", "Index", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                          F.explode(issues).alias("issue"))
                  .filter(F.col("issue").isNotNull())
                  .select("model", "Index", "issue", "n_rows"))


def weighted_blend(pairs: DataFrame, weights: tuple[float, float] = FINAL_WEIGHTS) -> DataFrame:
    """``w_stack·stack + w_peak·peak`` per Index, on the stored values, not clipped."""
    ws, wp = weights
    return pairs.select("Index", (F.lit(ws) * F.col("stack") + F.lit(wp) * F.col("peak")).alias("demand"))


def best_weight(rows: DataFrame, a: str, b: str, y: str) -> float:
    """The w in [0, 1] for which ``w·a + (1 − w)·b`` has the smallest squared error against ``y``.

    The error is a parabola in w, so two sums over the rows give its lowest point. Equal forecasts give 1.
    """
    gap = F.col(a) - F.col(b)
    slope, curve = rows.agg(F.sum(gap * (F.col(y) - F.col(b))), F.sum(gap * gap)).first()
    return min(1.0, max(0.0, slope / curve)) if curve else 1.0


def _sweep(pairs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    w = F.explode(F.array(*[F.lit(float(x)) for x in weights])).alias("weight")
    swept = pairs.select("Index", "stack", "peak", w)
    mix = F.col("weight") * F.col("stack") + (F.lit(1.0) - F.col("weight")) * F.col("peak")
    return swept.select("weight", "Index", "stack", values.clip01(mix).alias("demand"))


def blend_sweep(pairs: DataFrame, weights: tuple[float, ...] = SWEEP_WEIGHTS) -> DataFrame:
    """One clipped candidate per anchor weight: ``w·stack + (1 − w)·peak``."""
    return _sweep(pairs, weights).drop("stack")


def candidate_report(pairs: DataFrame, weights: tuple[float, ...] = SWEEP_WEIGHTS) -> DataFrame:
    """Per anchor weight: count, mean, sample spread, high values and share moved from anchor."""
    swept = _sweep(pairs, weights)
    moved = F.abs(F.col("demand") - values.clip01(F.col("stack"))) > MOVED
    return (swept.groupBy("weight")
            .agg(F.count("*").alias("n_rows"), F.avg("demand").alias("mean"),
                 F.stddev_samp("demand").alias("std_samp"),
                 F.count_if(F.col("demand") >= HIGH).alias("n_high"),
                 (F.lit(100.0) * F.avg(moved.cast("double"))).alias("pct_moved")))


def correlation(a: str, b: str) -> Column:
    """Pearson correlation of two columns without gaps; NULL if either is constant."""
    constant = (F.min(a) == F.max(a)) | (F.min(b) == F.max(b))
    return F.when(~constant, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))


def candidate_agreement(pairs: DataFrame, weights: tuple[float, ...] = SWEEP_WEIGHTS) -> DataFrame:
    """For each pair of anchor weights: rows, correlation and mean / max absolute difference.

    Every candidate is a column of the same row, so one aggregation pass covers all pairs;
    no pairs of rows are formed.
    """
    def cand(w: float):
        return values.clip01(F.lit(w) * F.col("stack") + F.lit(1.0 - w) * F.col("peak"))
    wide = pairs.select(*[cand(w).alias(f"c{i}") for i, w in enumerate(weights)])
    combos = [(i, j) for i in range(len(weights)) for j in range(i + 1, len(weights))]
    aggs = []
    for i, j in combos:
        d = F.abs(F.col(f"c{i}") - F.col(f"c{j}"))
        aggs += [correlation(f"c{i}", f"c{j}").alias(f"r_{i}_{j}"), F.avg(d).alias(f"m_{i}_{j}"),
                 F.max(d).alias(f"x_{i}_{j}")]
    agg = wide.agg(F.count("*").alias("n_rows"), *aggs)
    rows = [F.struct(F.lit(float(weights[i])).alias("weight_a"), F.lit(float(weights[j])).alias("weight_b"),
                     F.col(f"r_{i}_{j}").alias("corr"), F.col(f"m_{i}_{j}").alias("mean_abs_diff"),
                     F.col(f"x_{i}_{j}").alias("max_abs_diff")) for i, j in combos]
    return agg.select("n_rows", F.explode(F.array(*rows)).alias("p")).select(
        "p.weight_a", "p.weight_b", "n_rows", "p.corr", "p.mean_abs_diff", "p.max_abs_diff")


def fold_average(fc: DataFrame) -> DataFrame:
    """Mean over models of each model's clipped value, for ids every model covers."""
    once = forecasts_once(fc)
    n_models = fc.select(F.count_distinct("model")).scalar()
    have = once.filter(F.col("demand").isNotNull())
    agg = have.groupBy("Index").agg(F.count("*").alias("_k"),
                                    F.avg(values.clip01(F.col("demand"))).alias("demand"))
    return agg.filter(F.col("_k") == n_models).select("Index", "demand")


def prediction_summary(fc: DataFrame) -> DataFrame:
    """Per model: count, mean, sample and population spread, count at or above 0.99."""
    once = forecasts_once(fc).filter(F.col("demand").isNotNull())
    c = values.clip01(F.col("demand"))
    return (once.withColumn("c", c).groupBy("model")
            .agg(F.count("*").alias("n_rows"), F.avg("c").alias("mean"),
                 F.stddev_samp("c").alias("std_samp"), F.stddev_pop("c").alias("std_pop"),
                 F.count_if(F.col("c") >= HIGH).alias("n_high")))


def prediction_drift(pairs: DataFrame) -> DataFrame:
    """Correlation of peak and anchor, share moved by more than 0.005, count changed at all."""
    d = F.abs(F.col("peak") - F.col("stack"))
    return pairs.agg(F.count("*").alias("n_rows"),
                     correlation("peak", "stack").alias("corr"),
                     (F.lit(100.0) * F.avg((d > MOVED).cast("double"))).alias("pct_moved"),
                     F.count_if(d > 1e-6).alias("n_changed"))


# ---------------------------------------------------------------- jobs over a table folder

def run_align_predictions(spark, base):
    """Stack and peak forecasts side by side, ids in both only."""
    return align(readers.read_forecasts(spark, base))


def run_check_alignment(spark, base):
    """Missing, extra and duplicate forecast ids per model."""
    return check_alignment(readers.read_forecasts(spark, base), readers.read_test_rows(spark, base))


def run_clip_predictions(spark, base):
    """Saved forecasts clamped to [0, 1]."""
    return clip_predictions(readers.read_forecasts(spark, base))


def run_weighted_blend(spark, base):
    """Final stacking blend of the stack and peak forecasts."""
    return weighted_blend(usable_pairs(readers.read_forecasts(spark, base)))


def run_blend_sweep(spark, base):
    """Anchor-weight blend candidates between stack and peak."""
    return blend_sweep(usable_pairs(readers.read_forecasts(spark, base)))


def run_candidate_report(spark, base):
    """Summary of each anchor-weight blend candidate."""
    return candidate_report(usable_pairs(readers.read_forecasts(spark, base)))


def run_candidate_agreement(spark, base):
    """Pairwise agreement of the anchor-weight blend candidates."""
    return candidate_agreement(usable_pairs(readers.read_forecasts(spark, base)))


def run_fold_average(spark, base):
    """Average of clipped forecasts over all saved models."""
    return fold_average(readers.read_forecasts(spark, base))


def run_prediction_summary(spark, base):
    """Per-model summary of clipped forecasts."""
    return prediction_summary(readers.read_forecasts(spark, base))


def run_prediction_drift(spark, base):
    """How far the peak forecast moves from the stack anchor."""
    return prediction_drift(usable_pairs(readers.read_forecasts(spark, base)))


# ---------------------------------------------------------------- DuckDB cross-checks

ALIGN_PREDICTIONS_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT s.Index, s.demand AS demand_stack, p.demand AS demand_peak
FROM fc s JOIN fc p ON s.Index = p.Index WHERE s.model = 'stack' AND p.model = 'peak'""")

CLIP_PREDICTIONS_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT model, Index, CASE WHEN demand < 0 THEN 0.0 WHEN demand > 1 THEN 1.0 ELSE demand END AS demand FROM fc""")

CHECK_ALIGNMENT_SQL = """
WITH per_id AS (SELECT model, Index, count(*) AS n FROM forecasts GROUP BY model, Index),
models AS (SELECT DISTINCT model FROM forecasts),
tids AS (SELECT DISTINCT Index FROM demand_test)
SELECT m.model, t.Index, 'missing' AS issue, CAST(0 AS BIGINT) AS n_rows
FROM models m, tids t
WHERE NOT EXISTS (SELECT 1 FROM per_id p WHERE p.model = m.model AND p.Index = t.Index)
UNION ALL
SELECT model, Index, 'extra', n FROM per_id WHERE Index NOT IN (SELECT Index FROM tids)
UNION ALL
SELECT model, Index, 'duplicate', n FROM per_id WHERE n > 1"""

WEIGHTED_BLEND_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="SELECT Index, 0.983 * stack + 0.017 * peak AS demand FROM pairs")

BLEND_SWEEP_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT w AS weight, Index, greatest(0.0, least(1.0, w * stack + (1 - w) * peak)) AS demand
FROM pairs, (SELECT unnest([0.45, 0.50, 0.55, 0.60, 0.65]) AS w)""")

CANDIDATE_REPORT_SQL = sql.with_ctes(sql.FORECASTS_CTE, """
c AS (SELECT w, Index, greatest(0.0, least(1.0, w * stack + (1 - w) * peak)) AS c,
             greatest(0.0, least(1.0, stack)) AS a
      FROM pairs, (SELECT unnest([0.45, 0.50, 0.55, 0.60, 0.65]) AS w))""", body="""
SELECT w AS weight, count(*) AS n_rows, avg(c) AS mean, stddev_samp(c) AS std_samp,
       count_if(c >= 0.99) AS n_high, 100.0 * avg(CAST(abs(c - a) > 0.005 AS DOUBLE)) AS pct_moved
FROM c GROUP BY w""")

CANDIDATE_AGREEMENT_SQL = sql.with_ctes(sql.FORECASTS_CTE, """
c AS (SELECT w, Index, greatest(0.0, least(1.0, w * stack + (1 - w) * peak)) AS v
      FROM pairs, (SELECT unnest([0.45, 0.50, 0.55, 0.60, 0.65]) AS w))""", body="""
SELECT a.w AS weight_a, b.w AS weight_b, count(*) AS n_rows, corr(a.v, b.v) AS corr,
       avg(abs(a.v - b.v)) AS mean_abs_diff, max(abs(a.v - b.v)) AS max_abs_diff
FROM c a JOIN c b ON a.Index = b.Index AND a.w < b.w GROUP BY a.w, b.w""")

FOLD_AVERAGE_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT Index, avg(greatest(0.0, least(1.0, demand))) AS demand
FROM fc WHERE demand IS NOT NULL GROUP BY Index
HAVING count(*) = (SELECT count(DISTINCT model) FROM forecasts)""")

PREDICTION_SUMMARY_SQL = sql.with_ctes(sql.FORECASTS_CTE, """
c AS (SELECT model, greatest(0.0, least(1.0, demand)) AS c FROM fc WHERE demand IS NOT NULL)""", body="""
SELECT model, count(*) AS n_rows, avg(c) AS mean, stddev_samp(c) AS std_samp, stddev_pop(c) AS std_pop,
       count_if(c >= 0.99) AS n_high FROM c GROUP BY model""")

PREDICTION_DRIFT_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT count(*) AS n_rows, corr(peak, stack) AS corr,
       100.0 * avg(CAST(abs(peak - stack) > 0.005 AS DOUBLE)) AS pct_moved,
       count_if(abs(peak - stack) > 1e-6) AS n_changed FROM pairs""")
