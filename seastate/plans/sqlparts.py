"""Shared DuckDB SQL building blocks for the SQL statements that tests compare the jobs with.

They restate the formulas of the feature table, cleaning and climatology
in plain SQL over views named like the tables, so tests can compare the
Spark jobs with an independent engine.
"""

from __future__ import annotations


def _v(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"


RAW_VALUES = ["latitude", "longitude", "swh", "u10", "v10", "pp1d", "mwd", "mdts", "mdww",
              "msqs", "mwd1", "mwd2", "mwd3"]

# Distinct normalized raw rows of sea_obs.
OBS_CTE = (
    "obs AS (SELECT DISTINCT CAST(time AS TIMESTAMP) AS time, "
    + ", ".join(_v(c) for c in RAW_VALUES)
    + " FROM sea_obs)"
)

_DIRS = ["mdts", "mdww", "mwd1", "mwd2", "mwd3", "mwd"]

# Full-profile feature rows, as CTE "features" (needs OBS_CTE before it).
FEATURES_CTE = f"""
bounds AS (SELECT min(latitude) AS lat_min, max(latitude) AS lat_max,
                  min(longitude) AS lon_min, max(longitude) AS lon_max FROM obs),
f0 AS (SELECT time AS "Time", latitude, longitude, swh AS "Hs", u10, v10,
              sqrt(u10 * u10 + v10 * v10) AS u10_mod, pp1d AS "Peak_period",
              {", ".join(_DIRS[:2])}, msqs, {", ".join(_DIRS[2:])}
       FROM obs),
f1 AS (SELECT *, 9.81::DOUBLE * "Peak_period" / (u10_mod + 1e-6) AS "Peak_period_n",
              u10_mod * u10_mod / 9.81::DOUBLE AS u10_n FROM f0),
features AS (
  SELECT "Time", latitude, longitude, "Hs", u10, v10, u10_mod, "Peak_period", "Peak_period_n",
         u10_n, "Peak_period_n" / (2 * pi()) AS "Wave_age", "Hs" / (u10_n + 1e-6) AS y,
         "Hs" / (9.81::DOUBLE * ("Peak_period" * "Peak_period") / (2 * pi()) + 1e-6) AS "Steepness",
         mdts, mdww, msqs, mwd1, mwd2, mwd3, mwd,
         (latitude - lat_min) / (lat_max - lat_min + 1e-6) AS lat_norm,
         (longitude - lon_min) / (lon_max - lon_min + 1e-6) AS lon_norm,
         sin(radians(longitude)) AS lon_sin, cos(radians(longitude)) AS lon_cos,
         u10 / (u10_mod + 1e-6) AS u10_cosine, v10 / (u10_mod + 1e-6) AS u10_sine,
         {", ".join(f"cos(radians({d})) AS {d}_cos, sin(radians({d})) AS {d}_sin" for d in _DIRS)}
  FROM f1, bounds)
"""

FULL_SELECT = (
    '"Time", latitude, longitude, "Hs", u10, v10, u10_mod, "Peak_period", "Peak_period_n", '
    'u10_n, "Wave_age", y, "Steepness", mdts, mdww, msqs, mwd1, mwd2, mwd3, mwd, lat_norm, '
    "lon_norm, lon_sin, lon_cos, u10_cosine, u10_sine, mdts_cos, mdts_sin, mdww_cos, mdww_sin, "
    "mwd1_cos, mwd1_sin, mwd2_cos, mwd2_sin, mwd3_cos, mwd3_sin, mwd_cos, mwd_sin"
)


def split_cte(run_id: int) -> str:
    """CTE "split_rows": features of kept rows labelled train/test for one run."""
    return f"""
settings AS (SELECT * FROM run_settings WHERE run_id = {run_id}),
split_rows AS (
  SELECT f.*, CASE WHEN f."Time" >= CAST(s.test_start AS TIMESTAMP) THEN 'test' ELSE 'train' END AS split
  FROM features f, settings s
  WHERE f.u10_mod >= s.min_speed AND f."Time" >= CAST(s.train_start AS TIMESTAMP))
"""


CLIMATOLOGY_CTE = """
gmean AS (SELECT avg("Hs") AS hs_g, avg("Steepness") AS st_g FROM split_rows WHERE split = 'train'),
clim AS (
  SELECT latitude, longitude,
         coalesce(avg(CASE WHEN split = 'train' THEN "Hs" END), (SELECT hs_g FROM gmean)) AS "Hs_mean_train",
         coalesce(avg(CASE WHEN split = 'train' THEN "Steepness" END), (SELECT st_g FROM gmean)) AS "Steepness_mean_train",
         CAST(count(*) FILTER (WHERE split = 'train') AS BIGINT) AS n_train
  FROM split_rows GROUP BY latitude, longitude),
clim_rows AS (
  SELECT r.*, c."Hs_mean_train", c."Steepness_mean_train"
  FROM split_rows r LEFT JOIN clim c USING (latitude, longitude))
"""

BASELINE_SCORED_CTE = """
scored AS (
  SELECT "Time", latitude, longitude, "Wave_age", y AS y_true,
         "Hs_mean_train" / (u10_n + 1e-6) AS y_pred,
         abs((y - "Hs_mean_train" / (u10_n + 1e-6)) / CASE WHEN y = 0 THEN 1e-6 ELSE y END) * 100 AS error
  FROM clim_rows WHERE split = 'test')
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


def baseline_base(run_id: int = 101) -> str:
    return with_ctes(OBS_CTE, FEATURES_CTE, split_cte(run_id), CLIMATOLOGY_CTE, BASELINE_SCORED_CTE)


def climatology_base(run_id: int = 101) -> str:
    return with_ctes(OBS_CTE, FEATURES_CTE, split_cte(run_id), CLIMATOLOGY_CTE)
