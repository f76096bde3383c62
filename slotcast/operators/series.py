"""Unbroken demand series: one value for each cell and labelled slot, with gaps filled from both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import clock
from slotcast.operators import panel as pn
from slotcast.operators import reference as rf
from slotcast.sources import readers

#: Slots in a row that carry labels: the whole reference day and the first nine slots of the next.
LABELLED_SLOTS = clock.SLOTS_PER_DAY + 9


def complete_panel(train: DataFrame, first_day: int = rf.REFERENCE_DAY, length: int = LABELLED_SLOTS) -> DataFrame:
    """``length`` rows for each cell with a reading in that time: geohash, day, slot, n_readings, demand.

    Slots without readings get the value on the straight line between the nearest ones with readings,
    or the nearest one's at either end. Readings are averaged before cells are put together, so a
    cell's series never has more than ``length`` entries, however many readings it has.
    """
    at = (F.col("day") - first_day) * clock.SLOTS_PER_DAY + F.col("slot")
    means = (train.withColumn("at", at).filter(F.col("at").between(0, length - 1))
                  .groupBy("geohash", "at").agg(F.count("*").alias("n"), F.avg("demand").alias("mean")))
    cells = means.groupBy("geohash").agg(F.map_from_entries(F.collect_list(F.struct("at", F.struct("at", "n", "mean")))).alias("seen"))
    steps = cells.select("geohash", "seen", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("at"))
    steps = steps.select("geohash", "at", F.try_element_at("seen", "at").alias("here"))
    series = Window.partitionBy("geohash").orderBy("at")
    before = F.last("here", ignorenulls=True).over(series.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("here", ignorenulls=True).over(series.rowsBetween(0, Window.unboundedFollowing))
    part = (F.col("at") - F.col("a.at")) / (F.col("b.at") - F.col("a.at"))
    between = F.col("a.mean") + (F.col("b.mean") - F.col("a.mean")) * part
    day = (F.lit(first_day) + F.floor(F.col("at") / clock.SLOTS_PER_DAY)).cast("int")
    return steps.select("*", before.alias("a"), after.alias("b")).select(
        "geohash", day.alias("day"), (F.col("at") % clock.SLOTS_PER_DAY).alias("slot"), F.coalesce("here.n", F.lit(0)).alias("n_readings"),
        F.when(F.col("a.at") < F.col("b.at"), between).otherwise(F.coalesce("a.mean", "b.mean")).alias("demand"))


# ---------------------------------------------------------------- jobs over a table folder

def run_complete_panel(spark, base):
    """Every cell's demand at all labelled slots, with gaps filled."""
    return complete_panel(pn.labelled_readings(readers.read_observations(spark, base)))


# ---------------------------------------------------------------- DuckDB cross-checks

COMPLETE_PANEL_SQL = sql.with_ctes(sql.TRAIN_CTE, """
m AS (SELECT geohash, (day - 48) * 96 + slot AS t, count(*) AS n, avg(demand) AS v FROM train
      WHERE day = 48 OR (day = 49 AND slot <= 8) GROUP BY 1, 2)""", """
grid AS (SELECT geohash, CAST(range AS INT) AS t FROM (SELECT DISTINCT geohash FROM m), range(105))""", """
near AS (SELECT g.geohash, g.t, (SELECT max(t) FROM m WHERE m.geohash = g.geohash AND m.t <= g.t) AS lo,
                (SELECT min(t) FROM m WHERE m.geohash = g.geohash AND m.t >= g.t) AS hi FROM grid g)""", body="""
SELECT near.geohash, 48 + near.t // 96 AS day, near.t % 96 AS slot, CASE WHEN lo = hi THEN a.n ELSE 0 END AS n_readings,
       CASE WHEN lo < hi THEN (a.v * (hi - near.t) + b.v * (near.t - lo)) / (hi - lo) ELSE coalesce(a.v, b.v) END AS demand
FROM near LEFT JOIN m a ON a.geohash = near.geohash AND a.t = lo LEFT JOIN m b ON b.geohash = near.geohash AND b.t = hi""")
