"""Road attributes belong to a cell, so a reading that lacks one takes it from the cell's other readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions import cells, values
from slotcast.operators import panel as pn
from slotcast.sources import readers

TEXT_ATTRIBUTES = ("RoadType", "LargeVehicles", "Landmarks")
CELL_ATTRIBUTES = ("RoadType", "NumberofLanes", "LargeVehicles", "Landmarks")


def attribute_rows(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Every reading of a valid cell once, whatever its time and demand, with attributes in one spelling."""
    def tidy(raw: DataFrame, split: str) -> DataFrame:
        names = [(values.plain_text(c) if c in TEXT_ATTRIBUTES else F.col(c)).alias(c) for c in CELL_ATTRIBUTES]
        rows = raw.select("Index", F.lit(split).alias("split"), cells.clean_geohash("geohash").alias("geohash"), *names)
        return rows.filter(F.col("geohash").isNotNull())
    return tidy(obs_raw, "train").distinct().unionByName(tidy(test_raw, "test"))


def repair_attributes(rows: DataFrame) -> DataFrame:
    """Fills missing attributes with the most frequent value of the row's cell; add ``n_filled``.

    Ties go to the smallest value. Texts that the cell never has become ``Missing``; its number of
    lanes stays NULL. Values are counted before they are shuffled, so a cell with most of the rows
    sends only its few distinct values.
    """
    usual = rows.groupBy("geohash").agg(*[F.mode(c, deterministic=True).alias(f"_{c}") for c in CELL_ATTRIBUTES])
    fillable = [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in CELL_ATTRIBUTES]
    repaired = [F.coalesce(c, f"_{c}", *([F.lit(pn.MISSING)] if c in TEXT_ATTRIBUTES else [])).alias(c) for c in CELL_ATTRIBUTES]
    return rows.join(usual, "geohash", "left").select("Index", "split", "geohash", *repaired, sum(fillable[1:], fillable[0]).alias("n_filled"))


# ---------------------------------------------------------------- jobs over a table folder

def run_repair_attributes(spark, base):
    """Road attributes of every reading of both splits, with gaps filled from its cell."""
    return repair_attributes(attribute_rows(readers.read_observations(spark, base), readers.read_test_rows(spark, base)))


# ---------------------------------------------------------------- DuckDB cross-checks

_TIDY = "lower(trim(geohash)) AS geohash, NumberofLanes, " + ", ".join(f"nullif(lower(trim({c})), '') AS {c}" for c in TEXT_ATTRIBUTES)
_USUAL = ",\n".join(f"""
most_{c} AS (SELECT geohash, {c} AS v FROM r WHERE {c} IS NOT NULL GROUP BY geohash, {c}
       QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY count(*) DESC, {c}) = 1)""" for c in CELL_ATTRIBUTES)

REPAIR_ATTRIBUTES_SQL = f"""
WITH every AS (
  SELECT DISTINCT ON (Index) Index, 'train' AS split, {_TIDY} FROM demand_obs
  UNION ALL SELECT Index, 'test', {_TIDY} FROM demand_test),
r AS (SELECT * FROM every WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{6}}')),
{_USUAL}
SELECT Index, split, r.geohash, coalesce(RoadType, a.v, 'Missing') AS RoadType, coalesce(NumberofLanes, b.v) AS NumberofLanes,
       coalesce(LargeVehicles, c.v, 'Missing') AS LargeVehicles, coalesce(Landmarks, d.v, 'Missing') AS Landmarks,
       CAST(RoadType IS NULL AND a.v IS NOT NULL AS INT) + CAST(NumberofLanes IS NULL AND b.v IS NOT NULL AS INT)
       + CAST(LargeVehicles IS NULL AND c.v IS NOT NULL AS INT) + CAST(Landmarks IS NULL AND d.v IS NOT NULL AS INT) AS n_filled
FROM r LEFT JOIN most_RoadType a USING (geohash) LEFT JOIN most_NumberofLanes b USING (geohash)
       LEFT JOIN most_LargeVehicles c USING (geohash) LEFT JOIN most_Landmarks d USING (geohash)"""
