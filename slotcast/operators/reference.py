"""Lookups into the fully labelled reference day (day 48 by default).

Statistics are grouped aggregates (partial aggregation runs before the shuffle, so a hub
cell with many readings costs no more than its share), joined back on their keys. Tables
with a fixed bound on their size (one row per slot of the day) are broadcast; tables that
grow with the number of cells are left to the planner's size-checked join choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast import oracle_parts as sql
from slotcast.functions import cells, clock
from slotcast.operators import panel as pn
from slotcast.session import store_rows
from slotcast.sources import readers

REFERENCE_DAY = 48
OFFSETS = (-4, -2, -1, 1, 2, 4, 8)


PRIOR_DAY_COLUMNS = ("d48_same_slot", "d48_gh_mean", "d48_gh_std", "d48_gh_min", "d48_gh_max", "d48_p4_mean", "d48_p4_std", "d48_slot_mean",
                     "d48_slot_std", "d48_slot_m4", "d48_slot_m2", "d48_slot_m1", "d48_slot_p1", "d48_slot_p2", "d48_slot_p4", "d48_slot_p8")


def offset_name(o: int) -> str:
    """Column name of the reference value ``o`` slots away: d48_slot_m4 … d48_slot_p8."""
    return f"d48_slot_{'m' if o < 0 else 'p'}{abs(o)}"


def reference_rows(train: DataFrame, day: int = REFERENCE_DAY) -> DataFrame:
    """Usable labelled readings of the reference day."""
    return train.filter(F.col("day") == day)


def cell_stats(ref: DataFrame) -> DataFrame:
    """Per cell: count, mean, sample deviation, minimum and maximum of demand."""
    return ref.groupBy("geohash").agg(
        F.count("*").alias("n"), F.avg("demand").alias("d48_gh_mean"),
        F.stddev_samp("demand").alias("d48_gh_std"), F.min("demand").alias("d48_gh_min"),
        F.max("demand").alias("d48_gh_max"))


def area_stats(ref: DataFrame, length: int = 4) -> DataFrame:
    """Per parent area (first ``length`` characters): count, mean, sample deviation."""
    return (ref.withColumn("gh_p4", cells.prefix("geohash", length)).groupBy("gh_p4")
               .agg(F.count("*").alias("n"), F.avg("demand").alias("d48_p4_mean"),
                    F.stddev_samp("demand").alias("d48_p4_std")))


def slot_stats(ref: DataFrame) -> DataFrame:
    """Per slot of the day: count, mean, sample deviation. At most 96 rows."""
    return ref.groupBy("slot").agg(F.count("*").alias("n"), F.avg("demand").alias("d48_slot_mean"),
                                   F.stddev_samp("demand").alias("d48_slot_std"))


def same_slot_stats(ref: DataFrame) -> DataFrame:
    """Per (cell, slot): mean reference demand and the number of readings."""
    return ref.groupBy("geohash", "slot").agg(F.avg("demand").alias("d48_same_slot"),
                                              F.count("*").alias("n_same"))


def attach_same_slot(rows: DataFrame, ref: DataFrame) -> DataFrame:
    """Left-join the reference mean at the row's own cell and slot (``n_same`` 0 if none)."""
    out = rows.join(same_slot_stats(ref), ["geohash", "slot"], "left")
    return out.withColumn("n_same", F.coalesce(F.col("n_same"), F.lit(0)).cast("long"))


def slot_means(ref: DataFrame) -> DataFrame:
    """Per cell: ``by_slot``, the mean reference demand at each slot of the day, NULL without readings."""
    means = same_slot_stats(ref).groupBy("geohash").agg(F.map_from_entries(F.collect_list(F.struct("slot", "d48_same_slot"))).alias("_seen"))
    slots = F.sequence(F.lit(0), F.lit(clock.SLOTS_PER_DAY - 1))
    return means.select("geohash", F.transform(slots, lambda s: F.try_element_at("_seen", s)).alias("by_slot"))


def attach_offsets(rows: DataFrame, ref: DataFrame, offsets: tuple[int, ...] = OFFSETS) -> DataFrame:
    """Reference means of the row's cell at ``slot + o`` for each offset, by one join.

    Each cell brings its means of the whole day, from which a row picks. No wrap past midnight.
    """
    found = rows.join(slot_means(ref), "geohash", "left")
    return found.select(*rows.columns, *[F.get("by_slot", F.col("slot") + o).alias(offset_name(o)) for o in offsets])


def prior_day_features(rows: DataFrame, ref: DataFrame, day: int = REFERENCE_DAY) -> DataFrame:
    """All lookups into the reference day, for rows of later days only; earlier rows get NULL.

    A reading of the reference day would otherwise see its own demand. Such rows skip the joins.
    """
    cell = cell_stats(ref).drop("n").join(slot_means(ref), "geohash")
    later = rows.filter(F.col("day") > day).join(cell, "geohash", "left")
    picked = [F.get("by_slot", F.col("slot") + o).alias(offset_name(o) if o else "d48_same_slot") for o in (0, *OFFSETS)]
    later = later.select(*[c for c in later.columns if c != "by_slot"], *picked, cells.prefix("geohash", 4).alias("gh_p4"))
    later = later.join(area_stats(ref).drop("n"), "gh_p4", "left").join(F.broadcast(slot_stats(ref).drop("n")), "slot", "left")
    return later.drop("gh_p4").unionByName(rows.filter(F.col("day") <= day), allowMissingColumns=True)


def reference_day_forecast(test: DataFrame, ref: DataFrame) -> DataFrame:
    """No-model forecast: same cell and slot, else the cell mean, else the overall mean."""
    same = same_slot_stats(ref).select("geohash", "slot", "d48_same_slot")
    cell = ref.groupBy("geohash").agg(F.avg("demand").alias("cell_mean"))
    overall = ref.select(F.avg("demand")).scalar()
    out = test.select("Index", "geohash", "slot").join(same, ["geohash", "slot"], "left") \
              .join(cell, "geohash", "left")
    demand = F.coalesce("d48_same_slot", "cell_mean", overall)
    source = (F.when(F.col("d48_same_slot").isNotNull(), "slot")
               .when(F.col("cell_mean").isNotNull(), "cell").otherwise("all"))
    return out.select("Index", demand.alias("demand"), source.alias("source"))


# ---------------------------------------------------------------- jobs over a table folder

def _ref(spark, base):
    return reference_rows(pn.labelled_readings(readers.read_observations(spark, base)))


def _rows_and_reference(spark, base):
    """Usable rows of both splits, stored once, and those of them that are readings of the reference day."""
    rows = store_rows(pn.panel(spark, base).select("Index", "split", "geohash", "day", "slot", "demand"))
    return rows, reference_rows(rows.filter("split = 'train'"))


def run_cell_stats(spark, base):
    """Reference-day demand statistics per cell."""
    return cell_stats(_ref(spark, base))


def run_area_stats(spark, base):
    """Reference-day demand statistics per 4-character area."""
    return area_stats(_ref(spark, base))


def run_slot_stats(spark, base):
    """Reference-day demand statistics per slot of the day."""
    return slot_stats(_ref(spark, base))


def run_same_slot(spark, base):
    """Reference value at the same cell and slot for every usable row of both splits."""
    rows = pn.panel(spark, base).select("Index", "split", "geohash", "slot")
    out = attach_same_slot(rows, _ref(spark, base))
    return out.select("Index", "split", "d48_same_slot", "n_same")


def run_offsets(spark, base):
    """Reference values at nearby slots for every usable row of both splits."""
    rows, ref = _rows_and_reference(spark, base)
    out = attach_offsets(rows.select("Index", "geohash", "slot"), ref)
    return out.select("Index", *[offset_name(o) for o in OFFSETS])


def run_prior_day_features(spark, base):
    """Every reference-day lookup of both splits, without leaks into the reference day itself."""
    rows, ref = _rows_and_reference(spark, base)
    return prior_day_features(rows.drop("demand"), ref).select("Index", "split", *PRIOR_DAY_COLUMNS)


def run_reference_day_forecast(spark, base):
    """Model-free forecast of every usable test row from the reference day."""
    test = pn.test_readings(readers.read_test_rows(spark, base))
    return reference_day_forecast(test, _ref(spark, base))


# ---------------------------------------------------------------- DuckDB cross-checks

_REF = "ref AS (SELECT * FROM train WHERE day = 48)"

CELL_STATS_SQL = sql.with_ctes(sql.TRAIN_CTE, _REF, body="""
SELECT geohash, count(*) AS n, avg(demand) AS d48_gh_mean, stddev_samp(demand) AS d48_gh_std,
       min(demand) AS d48_gh_min, max(demand) AS d48_gh_max FROM ref GROUP BY geohash""")

AREA_STATS_SQL = sql.with_ctes(sql.TRAIN_CTE, _REF, body="""
SELECT substr(geohash, 1, 4) AS gh_p4, count(*) AS n, avg(demand) AS d48_p4_mean,
       stddev_samp(demand) AS d48_p4_std FROM ref GROUP BY 1""")

SLOT_STATS_SQL = sql.with_ctes(sql.TRAIN_CTE, _REF, body="""
SELECT slot, count(*) AS n, avg(demand) AS d48_slot_mean, stddev_samp(demand) AS d48_slot_std
FROM ref GROUP BY slot""")

SAME_SLOT_SQL = sql.with_ctes(sql.PANEL_CTE, "ref AS (SELECT * FROM train WHERE day = 48)", body="""
SELECT p.Index, p.split,
       (SELECT avg(r.demand) FROM ref r WHERE r.geohash = p.geohash AND r.slot = p.slot) AS d48_same_slot,
       (SELECT count(*) FROM ref r WHERE r.geohash = p.geohash AND r.slot = p.slot) AS n_same
FROM panel p""")

OFFSETS_SQL = sql.with_ctes(sql.PANEL_CTE, "ref AS (SELECT geohash, slot, avg(demand) AS v FROM train WHERE day = 48 GROUP BY 1, 2)",
                            body="SELECT p.Index, " + ", ".join(
    f"(SELECT v FROM ref r WHERE r.geohash = p.geohash AND r.slot = p.slot + ({o})) AS {offset_name(o)}"
    for o in OFFSETS) + " FROM panel p")

PRIOR_DAY_FEATURES_SQL = sql.with_ctes(sql.PANEL_CTE, _REF, """
s AS (SELECT geohash, slot, avg(demand) AS v FROM ref GROUP BY 1, 2)""", """
g AS (SELECT geohash, avg(demand) AS d48_gh_mean, stddev_samp(demand) AS d48_gh_std, min(demand) AS d48_gh_min, max(demand) AS d48_gh_max FROM ref GROUP BY 1)""", """
a AS (SELECT substr(geohash, 1, 4) AS area, avg(demand) AS d48_p4_mean, stddev_samp(demand) AS d48_p4_std FROM ref GROUP BY 1)""", """
t AS (SELECT slot, avg(demand) AS d48_slot_mean, stddev_samp(demand) AS d48_slot_std FROM ref GROUP BY 1)""",
    body="SELECT p.Index, p.split, (SELECT v FROM s WHERE s.geohash = p.geohash AND s.slot = p.slot AND p.day > 48) AS d48_same_slot, "
    "d48_gh_mean, d48_gh_std, d48_gh_min, d48_gh_max, d48_p4_mean, d48_p4_std, d48_slot_mean, d48_slot_std, " + ", ".join(
        f"(SELECT v FROM s WHERE s.geohash = p.geohash AND s.slot = p.slot + ({o}) AND p.day > 48) AS {offset_name(o)}" for o in OFFSETS) + """
FROM panel p LEFT JOIN g ON g.geohash = p.geohash AND p.day > 48 LEFT JOIN a ON a.area = substr(p.geohash, 1, 4) AND p.day > 48
             LEFT JOIN t ON t.slot = p.slot AND p.day > 48""")

REFERENCE_DAY_FORECAST_SQL = sql.with_ctes(sql.TRAIN_CTE, sql.TEST_CTE, _REF, """
s AS (SELECT geohash, slot, avg(demand) AS v FROM ref GROUP BY 1, 2)""", """
c AS (SELECT geohash, avg(demand) AS v FROM ref GROUP BY 1)""", body="""
SELECT t.Index, coalesce(s.v, c.v, (SELECT avg(demand) FROM ref)) AS demand,
       CASE WHEN s.v IS NOT NULL THEN 'slot' WHEN c.v IS NOT NULL THEN 'cell' ELSE 'all' END AS source
FROM test t LEFT JOIN s ON t.geohash = s.geohash AND t.slot = s.slot LEFT JOIN c ON t.geohash = c.geohash""")
