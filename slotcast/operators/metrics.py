"""Scores of forecasts of labelled readings: R², tail R², extremes and asymmetric loss.

R² is ``1 − SSE/SST`` (not the squared correlation), computed from mergeable aggregates
(``var_pop`` gives SST without a second pass), so per-fold and pooled scores come from one
``rollup``: the rollup's grand-total row, with a NULL fold, is the pooled score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import folds, values
from slotcast.operators import panel as pn
from slotcast.sources import readers

EXTREME = 0.99
TAIL_MIN_ROWS = 10
FOLD_SEED = 2026
N_FOLDS = 5


def r2_expr(sse: Column, sst: Column) -> Column:
    """1 − SSE/SST; with constant truth, 1 for an exact forecast and 0 otherwise."""
    return (F.when(sst.isNull(), F.lit(None).cast("double"))
             .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
             .otherwise(F.lit(1.0) - sse / sst))


def _spread(y: Column) -> Column:
    """Population variance, exactly 0 for equal values: merged partial variances leave a remainder."""
    return F.when(F.min(y) == F.max(y), F.lit(0.0)).otherwise(F.var_pop(y))


def _sums(y: Column, p: Column, cond: Column | None = None) -> list[Column]:
    if cond is not None:
        y, p = F.when(cond, y), F.when(cond, p)
    err = (y - p) * (y - p)
    return [F.count(y).alias("_n"), F.sum(err).alias("_sse"), _spread(y).alias("_var")]


def r2_table(df: DataFrame, group: list[str], rollup: bool = False) -> DataFrame:
    """``n_rows`` and ``r2`` of columns ``y``, ``p`` per group (plus a pooled row with rollup)."""
    grouped = df.rollup(*group) if rollup else df.groupBy(*group)
    agg = grouped.agg(*_sums(F.col("y"), F.col("p")))
    return agg.select(*group, F.col("_n").cast("long").alias("n_rows"),
                      r2_expr(F.col("_sse"), F.col("_var") * F.col("_n")).alias("r2"))


def loo_cell_forecast(train: DataFrame, cell: str = "geohash") -> DataFrame:
    """Stand-in forecast: mean demand of the cell's other readings, for cells with two or more."""
    stats = train.groupBy(cell).agg(F.sum("demand").alias("_s"), F.count("*").alias("_c"))
    out = train.join(stats.filter(F.col("_c") >= 2), cell)
    return out.withColumn("p", (F.col("_s") - F.col("demand")) / (F.col("_c") - 1)).drop("_s", "_c")


def with_fold(df: DataFrame, seed: int = FOLD_SEED, n_folds: int = N_FOLDS) -> DataFrame:
    """Add the seeded id-hash fold."""
    return df.withColumn("fold", folds.hashed_fold("Index", seed, n_folds))


def fold_report(scored: DataFrame) -> DataFrame:
    """Per fold and pooled: rows, extreme rows, R² and tail R² (NULL unless > 10 tail rows)."""
    y, p = F.col("y"), F.col("p")
    tail = y >= EXTREME
    agg = scored.rollup("fold").agg(
        *_sums(y, p), F.count_if(tail).alias("n_extreme"),
        F.count(F.when(tail, y)).alias("_tn"),
        F.sum(F.when(tail, (y - p) * (y - p))).alias("_tsse"),
        _spread(F.when(tail, y)).alias("_tvar"))
    tail_r2 = F.when(F.col("_tn") > TAIL_MIN_ROWS, r2_expr(F.col("_tsse"), F.col("_tvar") * F.col("_tn")))
    return agg.select(F.col("fold").cast("int").alias("fold"), F.col("_n").cast("long").alias("n_rows"),
                      F.col("n_extreme").cast("long").alias("n_extreme"),
                      r2_expr(F.col("_sse"), F.col("_var") * F.col("_n")).alias("r2"),
                      tail_r2.alias("tail_r2"))


def tail_r2(scored: DataFrame) -> DataFrame:
    """R² over extreme rows only; NULL unless there are more than 10 of them."""
    tail = scored.filter(F.col("y") >= EXTREME)
    agg = tail.agg(*_sums(F.col("y"), F.col("p")))
    return agg.select(F.col("_n").cast("long").alias("n_tail"),
                      F.when(F.col("_n") > TAIL_MIN_ROWS,
                             r2_expr(F.col("_sse"), F.col("_var") * F.col("_n"))).alias("tail_r2"))


def extreme_counts(rows: DataFrame) -> DataFrame:
    """Rows and extreme rows (demand ≥ 0.99) per fold, plus a pooled row with fold NULL."""
    return rows.rollup("fold").agg(F.count("*").alias("n_rows"),
                                   F.count_if(F.col("demand") >= EXTREME).alias("n_extreme")) \
               .select(F.col("fold").cast("int"), "n_rows", "n_extreme")


def asymmetric_terms(scored: DataFrame, alpha: float = 3.0, high_y: float = 0.80) -> DataFrame:
    """Residual, weight, gradient and hessian of the loss punishing high-demand under-forecasts."""
    r = F.col("p") - F.col("y")
    w = values.asymmetric_weight(F.col("y"), F.col("p"), alpha, high_y)
    return scored.select("Index", r.alias("residual"), w.alias("weight"),
                         (F.lit(2.0) * r * w).alias("gradient"), (F.lit(2.0) * w).alias("hessian"))


def asymmetric_mse(scored: DataFrame, alpha: float = 3.0, high_y: float = 0.80) -> DataFrame:
    """``Σ w·r² / n`` (divided by the row count, not by Σw)."""
    r = F.col("p") - F.col("y")
    w = values.asymmetric_weight(F.col("y"), F.col("p"), alpha, high_y)
    return scored.agg(F.count("*").alias("n_rows"), F.avg(w * r * r).alias("loss"))


# ---------------------------------------------------------------- jobs over a table folder

def _scored(spark, base):
    train = pn.labelled_readings(readers.read_observations(spark, base))
    return with_fold(loo_cell_forecast(train)).withColumn("y", F.col("demand"))


def run_r2_scores(spark, base):
    """R² of the leave-one-out cell mean per fold and pooled."""
    return r2_table(_scored(spark, base), ["fold"], rollup=True).select(
        F.col("fold").cast("int"), "n_rows", "r2")


def run_tail_r2(spark, base):
    """Tail R² of the leave-one-out cell mean."""
    return tail_r2(_scored(spark, base))


def run_extreme_counts(spark, base):
    """Extreme readings per fold and overall."""
    train = pn.labelled_readings(readers.read_observations(spark, base))
    return extreme_counts(with_fold(train))


def run_fold_report(spark, base):
    """Validation report per fold of the leave-one-out cell mean."""
    return fold_report(_scored(spark, base))


def run_asymmetric_gradients(spark, base):
    """Per-reading gradient terms of the asymmetric loss at the leave-one-out cell mean."""
    return asymmetric_terms(_scored(spark, base))


def run_asymmetric_mse(spark, base):
    """Asymmetric loss of the leave-one-out cell mean."""
    return asymmetric_mse(_scored(spark, base))


# ---------------------------------------------------------------- DuckDB cross-checks

_LOO = """
cs AS (SELECT geohash, sum(demand) AS s, count(*) AS c FROM train GROUP BY 1)""", """
sc AS (SELECT t.Index, t.demand AS y, (cs.s - t.demand) / (cs.c - 1) AS p,
              CAST(""" + sql.md5_hash_sql("t.Index", FOLD_SEED) + """ % 5 AS INT) AS fold
       FROM train t JOIN cs ON t.geohash = cs.geohash WHERE cs.c >= 2)"""

_GROUPED_R2 = """
g AS (SELECT fold, y, p FROM sc UNION ALL SELECT NULL, y, p FROM sc)""", """
m AS (SELECT fold, avg(y) AS ybar FROM g GROUP BY fold)""", """
a AS (SELECT g.fold, count(*) AS n, sum((y - p) * (y - p)) AS sse, sum((y - ybar) * (y - ybar)) AS sst,
             count_if(y >= 0.99) AS n_extreme
      FROM g JOIN m ON g.fold IS NOT DISTINCT FROM m.fold GROUP BY g.fold)""", """
tm AS (SELECT fold, avg(y) AS ybar FROM g WHERE y >= 0.99 GROUP BY fold)""", """
ta AS (SELECT g.fold, count(*) AS n, sum((y - p) * (y - p)) AS sse, sum((y - ybar) * (y - ybar)) AS sst
       FROM g JOIN tm ON g.fold IS NOT DISTINCT FROM tm.fold WHERE y >= 0.99 GROUP BY g.fold)"""

R2_SCORES_SQL = sql.with_ctes(sql.TRAIN_CTE, *_LOO, *_GROUPED_R2, body="""
SELECT fold, n AS n_rows, CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2
FROM a""")

FOLD_REPORT_SQL = sql.with_ctes(sql.TRAIN_CTE, *_LOO, *_GROUPED_R2, body="""
SELECT a.fold, a.n AS n_rows, a.n_extreme,
       CASE WHEN a.sst = 0 THEN CASE WHEN a.sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - a.sse / a.sst END AS r2,
       CASE WHEN ta.n > 10 THEN CASE WHEN ta.sst = 0 THEN CASE WHEN ta.sse = 0 THEN 1.0 ELSE 0.0 END
                                     ELSE 1 - ta.sse / ta.sst END END AS tail_r2
FROM a LEFT JOIN ta ON a.fold IS NOT DISTINCT FROM ta.fold""")

TAIL_R2_SQL = sql.with_ctes(sql.TRAIN_CTE, *_LOO, """
t AS (SELECT y, p FROM sc WHERE y >= 0.99)""", """
a AS (SELECT count(*) AS n, sum((y - p) * (y - p)) AS sse,
             sum((y - (SELECT avg(y) FROM t)) * (y - (SELECT avg(y) FROM t))) AS sst FROM t)""", body="""
SELECT n AS n_tail, CASE WHEN n > 10 THEN CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END
                                               ELSE 1 - sse / sst END END AS tail_r2 FROM a""")

EXTREME_COUNTS_SQL = sql.with_ctes(sql.TRAIN_CTE, """
f AS (SELECT CAST(""" + sql.md5_hash_sql("Index", FOLD_SEED) + """ % 5 AS INT) AS fold, demand FROM train)""", body="""
SELECT fold, count(*) AS n_rows, count_if(demand >= 0.99) AS n_extreme FROM f GROUP BY ROLLUP (fold)""")

ASYMMETRIC_GRADIENTS_SQL = sql.with_ctes(sql.TRAIN_CTE, *_LOO, """
w AS (SELECT Index, p - y AS r, CASE WHEN y >= 0.80 AND p - y < 0 THEN 3.0 ELSE 1.0 END AS w FROM sc)""", body="""
SELECT Index, r AS residual, w AS weight, 2 * r * w AS gradient, 2 * w AS hessian FROM w""")

ASYMMETRIC_MSE_SQL = sql.with_ctes(sql.TRAIN_CTE, *_LOO, body="""
SELECT count(*) AS n_rows, avg(CASE WHEN y >= 0.80 AND p - y < 0 THEN 3.0 ELSE 1.0 END * (p - y) * (p - y)) AS loss FROM sc""")
