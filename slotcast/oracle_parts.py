"""Shared SQL text used by the DuckDB cross-check queries of each operator.

Each operator module states what its query returns as a SQL constant built from these
parts; the test suite runs that SQL in DuckDB over the same Parquet tables and compares.
"""

# Valid labelled readings once per Index: normalised cell, parsed time, target in [0, 1].
TRAIN_CTE = """
obs_once AS (
  SELECT DISTINCT ON (Index) * FROM demand_obs
),
obs_parsed AS (
  SELECT *, lower(trim(geohash)) AS g,
         regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}') AS t_shape
  FROM obs_once
),
obs_time AS (
  SELECT *,
         CASE WHEN t_shape AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                   AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59
              THEN CAST(split_part(timestamp, ':', 1) AS INT) END AS hr,
         CASE WHEN t_shape AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                   AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59
              THEN CAST(split_part(timestamp, ':', 2) AS INT) END AS mi
  FROM obs_parsed
),
train AS (
  SELECT Index, g AS geohash, day, hr AS hour, mi AS minute, hr * 4 + mi // 15 AS slot,
         demand + 0.0 AS demand, RoadType, NumberofLanes, LargeVehicles, Landmarks,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, Weather
  FROM obs_time
  WHERE regexp_full_match(g, '[0-9b-hjkmnp-z]{6}') AND hr IS NOT NULL
    AND demand IS NOT NULL AND NOT isnan(demand) AND demand >= 0 AND demand <= 1
)
"""

# Valid rows to forecast: normalised cell and parsed time.
TEST_CTE = """
test_parsed AS (
  SELECT *, lower(trim(geohash)) AS g,
         regexp_full_match(timestamp, '[0-9]{1,2}:[0-9]{1,2}') AS t_shape
  FROM demand_test
),
test_time AS (
  SELECT *,
         CASE WHEN t_shape AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                   AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59
              THEN CAST(split_part(timestamp, ':', 1) AS INT) END AS hr,
         CASE WHEN t_shape AND CAST(split_part(timestamp, ':', 1) AS INT) <= 23
                   AND CAST(split_part(timestamp, ':', 2) AS INT) <= 59
              THEN CAST(split_part(timestamp, ':', 2) AS INT) END AS mi
  FROM test_parsed
),
test AS (
  SELECT Index, g AS geohash, day, hr AS hour, mi AS minute, hr * 4 + mi // 15 AS slot,
         RoadType, NumberofLanes, LargeVehicles, Landmarks,
         CASE WHEN isnan(Temperature) THEN NULL ELSE Temperature END AS Temperature, Weather
  FROM test_time
  WHERE regexp_full_match(g, '[0-9b-hjkmnp-z]{6}') AND hr IS NOT NULL
)
"""

# Both splits in one frame, test target hidden.
PANEL_CTE = TRAIN_CTE + "," + TEST_CTE + """,
panel AS (
  SELECT Index, 'train' AS split, geohash, day, hour, minute, slot, demand, RoadType, NumberofLanes,
         LargeVehicles, Landmarks, Temperature, Weather FROM train
  UNION ALL
  SELECT Index, 'test' AS split, geohash, day, hour, minute, slot, CAST(NULL AS DOUBLE) AS demand,
         RoadType, NumberofLanes, LargeVehicles, Landmarks, Temperature, Weather FROM test
)
"""

# Saved forecasts once per (model, Index), NaN read as NULL.
FORECASTS_CTE = """
fc AS (
  SELECT DISTINCT ON (model, Index) model, Index,
         CASE WHEN isnan(demand) THEN NULL ELSE demand END AS demand
  FROM forecasts
),
pairs AS (
  SELECT s.Index, s.demand AS stack, p.demand AS peak
  FROM fc s JOIN fc p ON s.Index = p.Index AND s.model = 'stack' AND p.model = 'peak'
  WHERE s.demand IS NOT NULL AND p.demand IS NOT NULL
)
"""


def md5_hash_sql(id_expr: str, seed: int) -> str:
    """SQL for the first 15 hex digits of md5('{seed}|{id}') as an integer."""
    return f"CAST(('0x' || substr(md5('{seed}|' || CAST({id_expr} AS VARCHAR)), 1, 15)) AS BIGINT)"


def with_ctes(*ctes: str, body: str) -> str:
    """Join CTE texts into one WITH query."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
