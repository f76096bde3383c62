"""Submission jobs: the final blended and lifted forecast, the plain stack file, candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import values
from slotcast.operators import forecasts as fx
from slotcast.operators import tail
from slotcast.session import scratch_dir
from slotcast.sources import readers, writers

CANDIDATE_WEIGHTS = (0.85, 0.90, 0.95)


def final_forecast(fc: DataFrame, test_raw: DataFrame, saved_base: DataFrame | None = None) -> DataFrame:
    """Stack and peak joined on test ids; base = 0.983·stack + 0.017·peak; lift; clip.

    Where ``saved_base`` (Index, demand) has a value for an id, that is its base instead.
    """
    pairs = fx.usable_pairs(fc, restrict_to=test_raw)
    base = fx.weighted_blend(pairs)
    if saved_base is not None:
        saved = saved_base.groupBy("Index").agg(F.max(values.nan_to_null(F.col("demand"))).alias("_saved"))
        base = base.join(saved, "Index", "left").select("Index", F.coalesce("_saved", "demand").alias("demand"))
    return tail.max_jump(pairs, base=base)


def final_submission(spark: SparkSession, base: str, out: str, saved_base_path: str | None = None) -> DataFrame:
    """Write ``{out}/submission.csv`` and ``{out}/report.json``; return the submission rows."""
    fc = readers.read_forecasts(spark, base)
    test = readers.read_test_rows(spark, base)
    saved = readers.read_optional_predictions(spark, saved_base_path) if saved_base_path else None
    result = final_forecast(fc, test, saved)
    path = f"{out}/submission.csv"
    writers.write_single_csv(result, path)
    written = writers.read_submission(spark, path)
    writers.report(spark, f"{out}/report.json", used_saved_base=saved is not None, **writers.summary_figures(written))
    return written


def stack_submission(fc: DataFrame, test_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clipped stack value per test id, test ids lacking a usable stack value)."""
    stack = tail.usable_values(fc, fx.ANCHOR)
    tids = test_raw.select("Index").distinct()
    sub = stack.join(tids, "Index", "left_semi").select("Index", values.clip01(F.col("demand")).alias("demand"))
    lacking = tids.join(stack, "Index", "left_anti")
    return sub, lacking


def write_submission(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the stack forecast as ``{out}/submission.csv``; report ids without a value."""
    sub, lacking = stack_submission(readers.read_forecasts(spark, base), readers.read_test_rows(spark, base))
    path = f"{out}/submission.csv"
    writers.write_single_csv(sub, path)
    lacking.write.mode("overwrite").parquet(f"{out}/lacking_ids")
    written = writers.read_submission(spark, path)
    writers.report(spark, f"{out}/report.json", lacking_ids=lacking.count(), **writers.summary_figures(written))
    return written


def candidates(pairs: DataFrame, weights: tuple[float, ...] = CANDIDATE_WEIGHTS) -> DataFrame:
    """(candidate 'mix_85' …, weight, Index, clipped w·stack + (1 − w)·peak)."""
    swept = fx.blend_sweep(pairs, weights)
    name = F.concat(F.lit("mix_"), F.format_string("%.0f", F.col("weight") * 100))
    return swept.select(name.alias("candidate"), "weight", "Index", "demand")


def write_candidates(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write one table per candidate under ``{out}/candidate=…``; return all rows."""
    pairs = fx.usable_pairs(readers.read_forecasts(spark, base))
    writers.write_candidate_tables(candidates(pairs), out)
    back = spark.read.parquet(out)
    return back.select("candidate", "weight", "Index", "demand")


# ---------------------------------------------------------------- jobs over a table folder

def run_final_submission(spark, base):
    """The entry-point job: blend, lift the confident peak rows, clip and write the file."""
    out = scratch_dir(spark, "final-submission")
    return final_submission(spark, base, out, saved_base_path=f"{out}/saved_base.parquet")


def run_write_submission(spark, base):
    """The stack forecast written as a sorted submission file."""
    return write_submission(spark, base, scratch_dir(spark, "stack-submission"))


def run_write_candidates(spark, base):
    """Anchor-weight blend candidates written as one table each."""
    return write_candidates(spark, base, scratch_dir(spark, "candidates"))


# ---------------------------------------------------------------- DuckDB cross-checks

_TEST_PAIRS = """
tp AS (SELECT * FROM pairs WHERE Index IN (SELECT Index FROM demand_test))"""

FINAL_SUBMISSION_SQL = sql.with_ctes(sql.FORECASTS_CTE, _TEST_PAIRS, "q AS (SELECT quantile_cont(peak, 0.996) AS t FROM tp)", body="""
SELECT Index, greatest(0.0, least(1.0, CASE WHEN peak >= t THEN greatest(0.983 * stack + 0.017 * peak, 0.97 * peak)
                                            ELSE 0.983 * stack + 0.017 * peak END)) AS demand
FROM tp, q""")

WRITE_SUBMISSION_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT Index, CASE WHEN demand < 0 THEN 0.0 WHEN demand > 1 THEN 1.0 ELSE demand END AS demand
FROM fc WHERE model = 'stack' AND demand IS NOT NULL AND Index IN (SELECT Index FROM demand_test)""")

WRITE_CANDIDATES_SQL = sql.with_ctes(sql.FORECASTS_CTE, body="""
SELECT 'mix_' || CAST(CAST(round(w * 100) AS INT) AS VARCHAR) AS candidate, w AS weight, Index,
       greatest(0.0, least(1.0, w * stack + (1 - w) * peak)) AS demand
FROM pairs, (SELECT unnest([0.85, 0.90, 0.95]) AS w)""")
