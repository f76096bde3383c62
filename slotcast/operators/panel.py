"""Validated panels of labelled readings and rows to forecast, and per-row features.

A reading is usable when its cell is a valid geohash (after trimming and lower-casing),
its time is ``H:M`` in range and, for labelled readings, its demand is a number in [0, 1].
Re-sent copies share an Index and are identical, so each Index counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions import cells, clock, values
from slotcast.sources import readers
from slotcast.sources.schemas import CATEGORY_COLUMNS
from slotcast import oracle_parts as sql

ATTRIBUTES = ("RoadType", "NumberofLanes", "LargeVehicles", "Landmarks", "Temperature", "Weather")
MISSING = "Missing"


def parse_rows(raw: DataFrame) -> DataFrame:
    """Add ``cell`` (normalised or NULL), ``hour``, ``minute``, ``slot`` and validity flags."""
    norm = cells.normalized_geohash("geohash")
    t = clock.parse_clock("timestamp")
    out = (raw.withColumn("_norm", norm)
              .withColumn("_t", t)
              .withColumn("geohash_ok", cells.is_valid_geohash(F.col("_norm")))
              .withColumn("cell", F.when(F.col("geohash_ok"), F.col("_norm")))
              .withColumn("hour", F.col("_t.hour"))
              .withColumn("minute", F.col("_t.minute"))
              .withColumn("slot", F.col("_t.slot"))
              .withColumn("timestamp_ok", F.col("slot").isNotNull()))
    if "demand" in raw.columns:
        out = out.withColumn("demand_ok", values.is_valid_target(F.col("demand")))
    return out.drop("_norm", "_t")


def _clean(parsed: DataFrame, keep: tuple[str, ...], labelled: bool) -> DataFrame:
    cond = F.col("geohash_ok") & F.col("timestamp_ok")
    if labelled:
        cond = cond & F.col("demand_ok")
    cols = [F.col("Index"), F.col("cell").alias("geohash"), F.col("day"), F.col("hour"),
            F.col("minute"), F.col("slot")]
    if labelled:
        cols.append(values.positive_zero(F.col("demand")).alias("demand"))
    for name in keep:
        if name == "Temperature":
            cols.append(values.nan_to_null(F.col("Temperature")).alias("Temperature"))
        else:
            cols.append(F.col(name))
    return parsed.filter(cond).select(*cols)


def labelled_readings(obs_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable labelled readings once per Index.

    Columns: Index, geohash, day, hour, minute, slot, demand, then ``keep`` attributes.
    Filtering and projection run before de-duplication, so the shuffle carries only usable
    rows and needed columns. Re-sent copies are identical, so ``distinct`` collapses them
    with a hash aggregate; rows are spread by the hash of all columns, Index included, so
    no key is hot.
    """
    return _clean(parse_rows(obs_raw), keep, labelled=True).distinct()


def test_readings(test_raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable rows to forecast (Index is unique in the table)."""
    return _clean(parse_rows(test_raw), keep, labelled=False)


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Stack both splits with a ``split`` tag; the test target is hidden as NULL."""
    test_cols = test.withColumn("demand", F.lit(None).cast("double"))
    return (train.withColumn("split", F.lit("train"))
                 .unionByName(test_cols.withColumn("split", F.lit("test")), allowMissingColumns=True))


def panel(spark, base: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Both usable splits of the tables in ``base`` in one frame."""
    train = labelled_readings(readers.read_observations(spark, base), keep)
    test = test_readings(readers.read_test_rows(spark, base), keep)
    return union_splits(train, test)


def all_rows_once(obs_raw: DataFrame, test_raw: DataFrame, cols: list[str]) -> DataFrame:
    """Every distinct Index of both tables (copies are identical) with ``cols``."""
    return (obs_raw.select("Index", *cols)
            .unionByName(test_raw.select("Index", *cols))
            .distinct())


# ---------------------------------------------------------------- per-row features

def time_slots(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Index, hour, minute, slot for every distinct Index; NULL when the time is invalid."""
    rows = all_rows_once(obs_raw, test_raw, ["timestamp"])
    t = clock.parse_clock("timestamp")
    return rows.select("Index", t.hour.alias("hour"), t.minute.alias("minute"), t.slot.alias("slot"))


def cyclic_features(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Sine and cosine of slot (96), hour (24) and minute (60) for every distinct Index."""
    t = time_slots(obs_raw, test_raw)
    return t.select("Index",
                    *clock.cyclic(F.col("slot"), clock.SLOTS_PER_DAY, "slot"),
                    *clock.cyclic(F.col("hour"), 24, "hour"),
                    *clock.cyclic(F.col("minute"), 60, "minute"))


def geohash_prefixes(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Normalised cell and its 3-, 4- and 5-character parent areas; NULL when invalid."""
    rows = all_rows_once(obs_raw, test_raw, ["geohash"])
    g = cells.clean_geohash("geohash")
    return rows.select("Index", g.alias("geohash"), cells.prefix(g, 3).alias("gh_p3"),
                       cells.prefix(g, 4).alias("gh_p4"), cells.prefix(g, 5).alias("gh_p5"))


def fill_categories(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Missing category values become ``Missing``; present values are kept byte for byte."""
    rows = all_rows_once(obs_raw, test_raw, list(CATEGORY_COLUMNS))
    return rows.select("Index", *[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c)
                                  for c in CATEGORY_COLUMNS])


def period_of_day(slot: Column, early_last: int = 8, horizon_last: int = 55) -> Column:
    """'early' for slots up to ``early_last``, 'horizon' up to ``horizon_last``, else 'late'."""
    return (F.when(slot <= early_last, "early")
             .when(slot <= horizon_last, "horizon")
             .otherwise("late"))


def period_slice(train: DataFrame) -> DataFrame:
    """Index, day, slot and period of every usable labelled reading."""
    return train.select("Index", "day", "slot", period_of_day(F.col("slot")).alias("period"))


def coerce_features(train: DataFrame) -> DataFrame:
    """Numeric inputs as doubles, with -1.0 standing for a missing value."""
    def num(c: str) -> Column:
        return F.coalesce(values.nan_to_null(F.col(c).cast("double")), F.lit(-1.0)).alias(c)
    return train.select("Index", *[num(c) for c in ("day", "hour", "minute", "slot",
                                                     "NumberofLanes", "Temperature")])


def interaction_keys(rows: DataFrame) -> DataFrame:
    """Composite keys cell|slot, cell|hour and area|slot that interaction encoders group on."""
    return rows.select(
        "Index",
        F.concat_ws("|", "geohash", F.col("slot").cast("string")).alias("geohash_slot"),
        F.concat_ws("|", "geohash", F.col("hour").cast("string")).alias("geohash_hour"),
        F.concat_ws("|", cells.prefix("geohash", 4), F.col("slot").cast("string")).alias("gh_p4_slot"))


def target_bins(train: DataFrame) -> DataFrame:
    """Fixed, left-closed demand bins 0-5; the extreme tail sits alone in bin 5."""
    return train.select("Index", "demand", values.demand_bin(F.col("demand")).alias("bin"))


def tail_weights(train: DataFrame) -> DataFrame:
    """Training weight 1, ×2.5 at demand ≥ 0.85 and ×5 more at demand ≥ 0.98."""
    return train.select("Index", values.tail_weight(F.col("demand")).alias("weight"))


# ---------------------------------------------------------------- cell and slot summaries

def distinct_cells(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Every valid cell of either table, with whether each split has it."""
    def tagged(df: DataFrame, tr: bool) -> DataFrame:
        g = cells.clean_geohash("geohash")
        return (df.select(g.alias("geohash")).filter(F.col("geohash").isNotNull())
                  .select("geohash", F.lit(tr).alias("t"), F.lit(not tr).alias("s")))
    both = tagged(obs_raw, True).unionByName(tagged(test_raw, False))
    return both.groupBy("geohash").agg(F.max("t").alias("in_train"), F.max("s").alias("in_test"))


def cell_coverage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Usable readings per cell and day, test rows per cell, and a coverage status."""
    t = train.select("geohash", (F.col("day") == 48).cast("long").alias("a"),
                     (F.col("day") == 49).cast("long").alias("b"), F.lit(0).cast("long").alias("c"))
    s = test.select("geohash", F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
                    F.lit(1).cast("long").alias("c"))
    agg = (t.unionByName(s).groupBy("geohash")
           .agg(F.sum("a").alias("n_day48"), F.sum("b").alias("n_day49"), F.sum("c").alias("n_test")))
    status = (F.when((F.col("n_day48") + F.col("n_day49") > 0) & (F.col("n_test") > 0), "both")
               .when(F.col("n_test") == 0, "train_only").otherwise("test_only"))
    return agg.withColumn("status", status)


def slot_panel(train: DataFrame) -> DataFrame:
    """One row per (cell, day, slot): reading count and demand mean, minimum and maximum."""
    return (train.groupBy("geohash", "day", "slot")
            .agg(F.count("*").alias("n_readings"), F.avg("demand").alias("demand_mean"),
                 F.min("demand").alias("demand_min"), F.max("demand").alias("demand_max")))


def validation_report(obs_raw: DataFrame, test_raw: DataFrame) -> DataFrame:
    """Rows failing each validation test per table (once per Index), plus re-sent copies.

    One grouping by Index yields the flags and the copy count of each id; a global sum of
    those per-id rows then gives every count in a single pass over each table.
    """
    def counts(raw: DataFrame, name: str, labelled: bool) -> DataFrame:
        parsed = parse_rows(raw)
        reasons = ["bad_geohash", "bad_timestamp"] + (["bad_demand"] if labelled else [])
        oks = {"bad_geohash": "geohash_ok", "bad_timestamp": "timestamp_ok", "bad_demand": "demand_ok"}
        per_id = parsed.groupBy("Index").agg(
            F.count("*").alias("_copies"),
            *[F.max((~F.col(oks[r])).cast("long")).alias(r) for r in reasons])
        totals = per_id.agg(*[F.coalesce(F.sum(r), F.lit(0)).cast("long").alias(r) for r in reasons],
                            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("resent"))
        pairs = [F.struct(F.lit(r).alias("reason"), F.col(r).alias("n_rows")) for r in reasons + ["resent"]]
        return (totals.select(F.lit(name).alias("table_name"), F.explode(F.array(*pairs)).alias("p"))
                      .select("table_name", "p.reason", "p.n_rows"))

    return counts(obs_raw, readers.OBSERVATIONS_TABLE, True).unionByName(
        counts(test_raw, readers.TEST_TABLE, False))


# ---------------------------------------------------------------- jobs over a table folder

def run_time_slots(spark, base):
    """Hour, minute and slot of every reading of both tables."""
    return time_slots(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


def run_cyclic_features(spark, base):
    """Cyclic time encodings of every reading of both tables."""
    return cyclic_features(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


def run_geohash_prefixes(spark, base):
    """Normalised cells and parent areas of every reading of both tables."""
    return geohash_prefixes(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


def run_fill_categories(spark, base):
    """Category columns with missing values filled, for every reading of both tables."""
    return fill_categories(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


def run_period_slice(spark, base):
    """Period of the day of every usable labelled reading."""
    return period_slice(labelled_readings(readers.read_observations(spark, base)))


def run_coerce_features(spark, base):
    """Numeric features of usable labelled readings with -1.0 for missing."""
    train = labelled_readings(readers.read_observations(spark, base), ("NumberofLanes", "Temperature"))
    return coerce_features(train)


def run_interaction_keys(spark, base):
    """Composite encoder keys of every usable row of both splits."""
    obs = readers.read_observations(spark, base)
    test = readers.read_test_rows(spark, base)
    rows = _clean(parse_rows(obs), (), labelled=False).unionByName(test_readings(test))
    return interaction_keys(rows.distinct())


def run_target_bins(spark, base):
    """Demand bin of every usable labelled reading."""
    return target_bins(labelled_readings(readers.read_observations(spark, base)))


def run_tail_weights(spark, base):
    """Tail-aware training weight of every usable labelled reading."""
    return tail_weights(labelled_readings(readers.read_observations(spark, base)))


def run_union_splits(spark, base):
    """Both usable splits stacked with the test target hidden."""
    return panel(spark, base).select("Index", "split", "geohash", "day", "slot", "demand")


def run_distinct_cells(spark, base):
    """Valid cells of either table and which split has them."""
    return distinct_cells(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


def run_cell_coverage(spark, base):
    """Per-cell reading counts and coverage status."""
    return cell_coverage(labelled_readings(readers.read_observations(spark, base)),
                         test_readings(readers.read_test_rows(spark, base)))


def run_slot_panel(spark, base):
    """Per (cell, day, slot) demand panel of the usable labelled readings."""
    return slot_panel(labelled_readings(readers.read_observations(spark, base)))


def run_validation_report(spark, base):
    """Data-quality counts per table and reason."""
    return validation_report(readers.read_observations(spark, base), readers.read_test_rows(spark, base))


# ---------------------------------------------------------------- DuckDB cross-checks

_BOTH_ONCE = """
both_once AS (
  SELECT DISTINCT ON (Index) Index, geohash, timestamp, RoadType, Weather, LargeVehicles, Landmarks
  FROM (SELECT Index, geohash, timestamp, RoadType, Weather, LargeVehicles, Landmarks FROM demand_obs
        UNION ALL
        SELECT Index, geohash, timestamp, RoadType, Weather, LargeVehicles, Landmarks FROM demand_test)
),
both_time AS (
  SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}')
                  AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                  AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59 THEN 1 END AS ok
  FROM both_once
)
"""

TIME_SLOTS_SQL = sql.with_ctes(_BOTH_ONCE, body="""
SELECT Index, CASE WHEN ok = 1 THEN CAST(split_part(timestamp, ':', 1) AS INT) END AS hour,
       CASE WHEN ok = 1 THEN CAST(split_part(timestamp, ':', 2) AS INT) END AS minute,
       CASE WHEN ok = 1 THEN CAST(split_part(timestamp, ':', 1) AS INT) * 4
                             + CAST(split_part(timestamp, ':', 2) AS INT) // 15 END AS slot
FROM both_time""")

CYCLIC_FEATURES_SQL = sql.with_ctes(_BOTH_ONCE, """
t AS (SELECT Index, CASE WHEN ok = 1 THEN CAST(split_part(timestamp, ':', 1) AS INT) END AS h,
             CASE WHEN ok = 1 THEN CAST(split_part(timestamp, ':', 2) AS INT) END AS m FROM both_time)
""", body="""
SELECT Index, sin(2 * pi() * (h * 4 + m // 15) / 96) AS slot_sin, cos(2 * pi() * (h * 4 + m // 15) / 96) AS slot_cos,
       sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos,
       sin(2 * pi() * m / 60) AS minute_sin, cos(2 * pi() * m / 60) AS minute_cos
FROM t""")

GEOHASH_PREFIXES_SQL = sql.with_ctes(_BOTH_ONCE, """
n AS (SELECT Index, CASE WHEN regexp_full_match(lower(trim(geohash)), '[0-9b-hjkmnp-z]{6}')
                         THEN lower(trim(geohash)) END AS g FROM both_once)
""", body="SELECT Index, g AS geohash, substr(g, 1, 3) AS gh_p3, substr(g, 1, 4) AS gh_p4, substr(g, 1, 5) AS gh_p5 FROM n")

FILL_CATEGORIES_SQL = sql.with_ctes(_BOTH_ONCE, body="""
SELECT Index, coalesce(RoadType, 'Missing') AS RoadType, coalesce(Weather, 'Missing') AS Weather,
       coalesce(LargeVehicles, 'Missing') AS LargeVehicles, coalesce(Landmarks, 'Missing') AS Landmarks
FROM both_once""")

PERIOD_SLICE_SQL = sql.with_ctes(sql.TRAIN_CTE, body="""
SELECT Index, day, slot, CASE WHEN slot <= 8 THEN 'early' WHEN slot <= 55 THEN 'horizon' ELSE 'late' END AS period
FROM train""")

COERCE_FEATURES_SQL = sql.with_ctes(sql.TRAIN_CTE, body="""
SELECT Index, CAST(day AS DOUBLE) AS day, CAST(hour AS DOUBLE) AS hour, CAST(minute AS DOUBLE) AS minute,
       CAST(slot AS DOUBLE) AS slot, coalesce(CAST(NumberofLanes AS DOUBLE), -1.0) AS NumberofLanes,
       coalesce(Temperature, -1.0) AS Temperature
FROM train""")

INTERACTION_KEYS_SQL = sql.with_ctes(sql.TRAIN_CTE, sql.TEST_CTE, """
rows_ AS (
  SELECT DISTINCT Index, g AS geohash, hr * 4 + mi // 15 AS slot, hr AS hour FROM obs_time
  WHERE regexp_full_match(g, '[0-9b-hjkmnp-z]{6}') AND hr IS NOT NULL
  UNION ALL SELECT Index, geohash, slot, hour FROM test
)""", body="""
SELECT Index, geohash || '|' || CAST(slot AS VARCHAR) AS geohash_slot,
       geohash || '|' || CAST(hour AS VARCHAR) AS geohash_hour,
       substr(geohash, 1, 4) || '|' || CAST(slot AS VARCHAR) AS gh_p4_slot
FROM rows_""")

TARGET_BINS_SQL = sql.with_ctes(sql.TRAIN_CTE, body="""
SELECT Index, demand, CAST((demand >= 0.05)::INT + (demand >= 0.15)::INT + (demand >= 0.35)::INT
       + (demand >= 0.65)::INT + (demand >= 0.90)::INT AS INT) AS bin FROM train""")

TAIL_WEIGHTS_SQL = sql.with_ctes(sql.TRAIN_CTE, body="""
SELECT Index, CASE WHEN demand >= 0.98 THEN 12.5 WHEN demand >= 0.85 THEN 2.5 ELSE 1.0 END AS weight FROM train""")

UNION_SPLITS_SQL = sql.with_ctes(sql.PANEL_CTE, body="SELECT Index, split, geohash, day, slot, demand FROM panel")

DISTINCT_CELLS_SQL = """
WITH c AS (
  SELECT lower(trim(geohash)) AS g, true AS t, false AS s FROM demand_obs
  UNION ALL SELECT lower(trim(geohash)), false, true FROM demand_test
)
SELECT g AS geohash, bool_or(t) AS in_train, bool_or(s) AS in_test
FROM c WHERE regexp_full_match(g, '[0-9b-hjkmnp-z]{6}') GROUP BY g"""

CELL_COVERAGE_SQL = sql.with_ctes(sql.TRAIN_CTE, sql.TEST_CTE, """
u AS (
  SELECT geohash, CAST(day = 48 AS BIGINT) AS a, CAST(day = 49 AS BIGINT) AS b, 0 AS c FROM train
  UNION ALL SELECT geohash, 0, 0, 1 FROM test
),
agg AS (SELECT geohash, CAST(sum(a) AS BIGINT) AS n_day48, CAST(sum(b) AS BIGINT) AS n_day49,
               CAST(sum(c) AS BIGINT) AS n_test FROM u GROUP BY geohash)
""", body="""
SELECT *, CASE WHEN n_day48 + n_day49 > 0 AND n_test > 0 THEN 'both'
               WHEN n_test = 0 THEN 'train_only' ELSE 'test_only' END AS status FROM agg""")

SLOT_PANEL_SQL = sql.with_ctes(sql.TRAIN_CTE, body="""
SELECT geohash, day, slot, count(*) AS n_readings, avg(demand) AS demand_mean,
       min(demand) AS demand_min, max(demand) AS demand_max
FROM train GROUP BY geohash, day, slot""")

VALIDATION_REPORT_SQL = """
WITH o AS (
  SELECT DISTINCT ON (Index) Index, geohash, timestamp, demand FROM demand_obs
), t AS (
  SELECT Index, geohash, timestamp FROM demand_test
), ok_time AS (
  SELECT 1
), flags_o AS (
  SELECT NOT coalesce(regexp_full_match(lower(trim(geohash)), '[0-9b-hjkmnp-z]{6}'), false) AS bg,
         NOT (coalesce(regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}'), false)
              AND CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}')
                       THEN CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                            AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59 ELSE false END) AS bt,
         NOT coalesce(demand IS NOT NULL AND NOT isnan(demand) AND demand >= 0 AND demand <= 1, false) AS bd
  FROM o
), flags_t AS (
  SELECT NOT coalesce(regexp_full_match(lower(trim(geohash)), '[0-9b-hjkmnp-z]{6}'), false) AS bg,
         NOT (coalesce(regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}'), false)
              AND CASE WHEN regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}')
                       THEN CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                            AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59 ELSE false END) AS bt
  FROM t
)
SELECT 'demand_obs' AS table_name, 'bad_geohash' AS reason, CAST(count_if(bg) AS BIGINT) AS n_rows FROM flags_o
UNION ALL SELECT 'demand_obs', 'bad_timestamp', count_if(bt) FROM flags_o
UNION ALL SELECT 'demand_obs', 'bad_demand', count_if(bd) FROM flags_o
UNION ALL SELECT 'demand_obs', 'resent', (SELECT count(*) FROM demand_obs) - (SELECT count(DISTINCT Index) FROM demand_obs)
UNION ALL SELECT 'demand_test', 'bad_geohash', count_if(bg) FROM flags_t
UNION ALL SELECT 'demand_test', 'bad_timestamp', count_if(bt) FROM flags_t
UNION ALL SELECT 'demand_test', 'resent', (SELECT count(*) FROM demand_test) - (SELECT count(DISTINCT Index) FROM demand_test)
"""
