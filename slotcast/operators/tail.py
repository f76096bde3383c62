"""Tail corrections of forecasts: top-quantile selection, boosts, stretches and lifts.

Thresholds are interpolated quantiles of a whole forecast column. The exact form ranks
the column with a distributed sort (:func:`exact_quantiles`); the approximate form uses a
mergeable sketch for inputs too large to sort, within a stated rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import values
from slotcast.operators import forecasts as fx
from slotcast.operators.ordering import approx_quantiles, exact_quantiles
from slotcast.sources import readers

JUMP_QUANTILE = 0.996
JUMP_COEF = 0.97
BOOST_QUANTILES = (0.965, 0.98)
BOOST_FACTORS = (1.075, 1.035)
STRETCH_QUANTILE = 0.995
STRETCH_SHARE = 0.02
EXTREME = 0.99
APPROX_ACCURACY = 10000


def _quantiles(df: DataFrame, col: str, probs: list[float], approx: bool) -> list[float | None]:
    if approx:
        return approx_quantiles(df, col, probs, APPROX_ACCURACY)
    return exact_quantiles(df, col, probs)


def usable_values(fc: DataFrame, model: str) -> DataFrame:
    """(Index, demand) of one model with NULL and NaN dropped."""
    return fx.model_values(fc, model).filter(F.col("demand").isNotNull())


def top_quantile(vals: DataFrame, q: float = JUMP_QUANTILE, approx: bool = False) -> DataFrame:
    """Rows at or above the ``q`` quantile of ``demand``; ties all kept."""
    (t,) = _quantiles(vals, "demand", [q], approx)
    if t is None:
        return vals.select("Index", "demand", F.lit(None).cast("double").alias("threshold"))
    return vals.filter(F.col("demand") >= F.lit(t)).select("Index", "demand", F.lit(t).alias("threshold"))


def tail_boost(vals: DataFrame, quantiles: tuple[float, float] = BOOST_QUANTILES,
               factors: tuple[float, float] = BOOST_FACTORS, approx: bool = False) -> DataFrame:
    """×b1 above the first quantile, then ×b2 where the boosted value passes the second; clip.

    Both thresholds come from the original values, before any change.
    """
    q1, q2 = _quantiles(vals, "demand", list(quantiles), approx)
    p = F.col("demand")
    if q1 is None:
        return vals.select("Index", values.clip01(p).alias("demand"))
    p1 = F.when(p > F.lit(q1), p * F.lit(factors[0])).otherwise(p)
    p2 = F.when(p1 > F.lit(q2), p1 * F.lit(factors[1])).otherwise(p1)
    return vals.select("Index", values.clip01(p2).alias("demand"))


def extreme_stretch(blend: DataFrame, train: DataFrame, q: float = STRETCH_QUANTILE,
                    share: float = STRETCH_SHARE, extreme: float = EXTREME) -> DataFrame:
    """Move the top rows toward 1 when the labelled data holds more extremes than the forecast.

    Rows with ``p >= quantile(q)`` become ``p + share·(1 − p)`` only if the labelled share of
    ``y >= extreme`` exceeds the share of those rows; every value is clamped at the end.
    """
    (t,) = exact_quantiles(blend, "demand", [q])
    p = F.col("demand")
    if t is None:
        return blend.select("Index", values.clip01(p).alias("demand"))
    r_train = train.select(F.avg((F.col("demand") >= extreme).cast("double"))).first()[0]
    r_pred = blend.select(F.avg((p >= F.lit(t)).cast("double"))).first()[0]
    apply = bool(r_pred and r_train is not None and r_pred > 0 and r_train > r_pred)
    out = F.when(F.lit(apply) & (p >= F.lit(t)), F.least(F.lit(1.0), p + F.lit(share) * (F.lit(1.0) - p))) \
           .otherwise(p)
    return blend.select("Index", values.clip01(out).alias("demand"))


def even_blend(pairs: DataFrame) -> DataFrame:
    """(Index, demand) with demand = 0.5·stack + 0.5·peak."""
    return fx.weighted_blend(pairs, (0.5, 0.5))


def max_jump(pairs: DataFrame, base: DataFrame | None = None, quantile: float | None = JUMP_QUANTILE,
             coef: float = JUMP_COEF, gap_min: float | None = None, clip_one: float | None = None,
             approx: bool = False) -> DataFrame:
    """Lift the base forecast to ``coef·peak`` where the peak model is confident; clip.

    ``pairs`` holds (Index, stack, peak). The base is ``stack`` unless ``base`` (Index,
    demand) is given. Rows qualify when ``peak >= quantile`` of peak over the rows, or,
    with ``gap_min``, when ``peak − base >= gap_min``. With ``clip_one``, rows with
    ``peak >= clip_one`` become 1. The result is clamped to [0, 1].
    """
    if base is not None:
        rows = pairs.select("Index", "peak").join(base.select("Index", F.col("demand").alias("b")), "Index")
    else:
        rows = pairs.select("Index", "peak", F.col("stack").alias("b"))
    b, l = F.col("b"), F.col("peak")
    if gap_min is not None:
        lift = (l - b) >= F.lit(gap_min)
    else:
        (t,) = _quantiles(rows.select(F.col("peak").alias("demand")), "demand", [quantile], approx)
        lift = l >= F.lit(t) if t is not None else F.lit(False)
    out = F.when(lift, F.greatest(b, F.lit(coef) * l)).otherwise(b)
    if clip_one is not None:
        out = F.when(l >= F.lit(clip_one), F.lit(1.0)).otherwise(out)
    return rows.select("Index", values.clip01(out).alias("demand"))


# ---------------------------------------------------------------- jobs over a table folder

def run_top_quantile(spark, base):
    """Peak forecasts at or above their exact 0.996 quantile."""
    return top_quantile(usable_values(readers.read_forecasts(spark, base), fx.PEAK))


def run_top_quantile_approx(spark, base):
    """Peak forecasts at or above a sketched 0.996 quantile."""
    return top_quantile(usable_values(readers.read_forecasts(spark, base), fx.PEAK), approx=True)


def run_tail_boost(spark, base):
    """Stack forecast with the two-step tail boost (exact quantiles)."""
    return tail_boost(usable_values(readers.read_forecasts(spark, base), fx.ANCHOR))


def run_tail_boost_approx(spark, base):
    """Stack forecast with the two-step tail boost (sketched quantiles)."""
    return tail_boost(usable_values(readers.read_forecasts(spark, base), fx.ANCHOR), approx=True)


def run_extreme_stretch(spark, base):
    """Even stack-peak blend with the conditional extreme stretch."""
    from slotcast.operators.panel import labelled_readings
    pairs = fx.usable_pairs(readers.read_forecasts(spark, base))
    train = labelled_readings(readers.read_observations(spark, base))
    return extreme_stretch(even_blend(pairs), train)


def run_max_jump_quantile(spark, base):
    """Stack forecast lifted toward the peak forecast on the peak's top 0.4%."""
    return max_jump(fx.usable_pairs(readers.read_forecasts(spark, base)))


def run_max_jump_quantile_approx(spark, base):
    """Top-quantile lift with a sketched threshold."""
    return max_jump(fx.usable_pairs(readers.read_forecasts(spark, base)), approx=True)


def run_max_jump_gap(spark, base):
    """Stack forecast lifted where the peak exceeds it by at least 0.2."""
    return max_jump(fx.usable_pairs(readers.read_forecasts(spark, base)), gap_min=0.2)


def run_force_saturation(spark, base):
    """Top-quantile lift, then 1 wherever the peak forecast reaches 0.99."""
    return max_jump(fx.usable_pairs(readers.read_forecasts(spark, base)), clip_one=0.99)


# ---------------------------------------------------------------- DuckDB cross-checks

_PEAK = """
pk AS (SELECT DISTINCT ON (Index) Index, demand FROM forecasts
       WHERE model = 'peak' AND demand IS NOT NULL AND NOT isnan(demand))"""
_STACK = """
st AS (SELECT DISTINCT ON (Index) Index, demand FROM forecasts
       WHERE model = 'stack' AND demand IS NOT NULL AND NOT isnan(demand))"""

TOP_QUANTILE_SQL = sql.with_ctes(_PEAK, "q AS (SELECT quantile_cont(demand, 0.996) AS t FROM pk)", body="""
SELECT Index, demand, t AS threshold FROM pk, q WHERE demand >= t""")

TAIL_BOOST_SQL = sql.with_ctes(_STACK, """
q AS (SELECT quantile_cont(demand, 0.965) AS q1, quantile_cont(demand, 0.98) AS q2 FROM st)""", """
b AS (SELECT Index, CASE WHEN demand > q1 THEN demand * 1.075 ELSE demand END AS p1, q2 FROM st, q)""", body="""
SELECT Index, greatest(0.0, least(1.0, CASE WHEN p1 > q2 THEN p1 * 1.035 ELSE p1 END)) AS demand FROM b""")

EXTREME_STRETCH_SQL = sql.with_ctes(sql.TRAIN_CTE, sql.FORECASTS_CTE, """
p AS (SELECT Index, 0.5 * stack + 0.5 * peak AS p FROM pairs)""", """
q AS (SELECT quantile_cont(p, 0.995) AS t FROM p)""", """
r AS (SELECT (SELECT avg(CAST(demand >= 0.99 AS DOUBLE)) FROM train) AS r_train,
             (SELECT avg(CAST(p >= t AS DOUBLE)) FROM p, q) AS r_pred)""", body="""
SELECT Index, greatest(0.0, least(1.0,
       CASE WHEN r_pred > 0 AND r_train > r_pred AND p >= t THEN least(1.0, p + 0.02 * (1 - p)) ELSE p END)) AS demand
FROM p, q, r""")

MAX_JUMP_QUANTILE_SQL = sql.with_ctes(sql.FORECASTS_CTE, "q AS (SELECT quantile_cont(peak, 0.996) AS t FROM pairs)", body="""
SELECT Index, greatest(0.0, least(1.0, CASE WHEN peak >= t THEN greatest(stack, 0.97 * peak) ELSE stack END)) AS demand
FROM pairs, q""")

MAX_JUMP_GAP_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT Index, greatest(0.0, least(1.0, CASE WHEN peak - stack >= 0.2 THEN greatest(stack, 0.97 * peak) ELSE stack END)) AS demand
FROM pairs""")

FORCE_SATURATION_SQL = sql.with_ctes(sql.FORECASTS_CTE, "q AS (SELECT quantile_cont(peak, 0.996) AS t FROM pairs)", body="""
SELECT Index, greatest(0.0, least(1.0, CASE WHEN peak >= 0.99 THEN 1.0
                                            WHEN peak >= t THEN greatest(stack, 0.97 * peak) ELSE stack END)) AS demand
FROM pairs, q""")
