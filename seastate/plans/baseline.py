"""Feature, cleaning, climatology and baseline-report jobs over the raw long grid.

The baseline predicts ``y`` from the cell's training climatology,
``Hs_mean_train / (u10_n + EPS)``, so every report can be checked before a
network exists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators import climatology as clim
from seastate.operators import reports as rep
from seastate.operators.cleaning import held_out, split_audit, temporal_split
from seastate.operators.features import derive_row_features, prepare_features
from seastate.plans import sqlparts as sq
from seastate.schema import CELL, RAW_COLUMNS
from seastate.session import write_table
from seastate.sources.tables import (
    RunSettings,
    read_run_settings,
    normalize_raw_grid,
    read_table,
    run_settings,
)

DEFAULT_RUN = 101

# Settings of a run when none is configured: 1 m/s calm limit, training from
# 2018-01-01 up to the test start on 2022-12-31, wave-age limits 1.3 and 2.0.
DEFAULT_SETTINGS = RunSettings(
    run_id=0, run="default", version="default", profile="full",
    train_start=dt.date(2018, 1, 1), test_start=dt.date(2022, 12, 31), min_speed=1.0,
    wa_young=1.3, wa_old=2.0, use_sampling=False, n_samples=50_000, seed=42, epochs=200,
    batch_size=64, val_share=0.2, patience=10, explain_rows=1000, load_model=False,
    features=(), target="y", widths=(64, 128, 256, 512), head_width=128,
)


def baseline_cell_report(raw: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
                         distinct: bool = True) -> DataFrame:
    """Per-cell baseline error report of a raw long grid (``distinct=False`` keeps repeats)."""
    obs = normalize_raw_grid(raw, [c for c in RAW_COLUMNS if c in raw.columns])
    rows = derive_row_features(obs.distinct() if distinct else obs, "core")
    kept = clim.with_climatology(temporal_split(rows, settings))
    scored = rep.score(rep.baseline_prediction(held_out(kept, settings)))
    return rep.cell_error_map(scored)


def features(spark: SparkSession, root: str, profile: str = "full", norms: bool = True) -> DataFrame:
    return prepare_features(read_table(spark, root, "sea_obs"), profile, norms)


def split_rows(spark: SparkSession, root: str, settings: RunSettings) -> DataFrame:
    """Kept rows of a run (no position norms: the baseline and climatology never use them)."""
    return temporal_split(features(spark, root, norms=False), settings)


def climatology_rows(spark: SparkSession, root: str, settings: RunSettings) -> DataFrame:
    """Kept rows of a run with the cell climatology attached (all feature columns kept)."""
    rows = split_rows(spark, root, settings)
    return clim.attach_climatology(rows, clim.cell_climatology(rows))


def baseline_scored(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    rows = held_out(climatology_rows(spark, root, s), s)
    return rep.score(rep.baseline_prediction(rows))


# ---- jobs -----------------------------------------------------------------

def prepare_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the 38-column full feature table of the raw long grid for later jobs, and read it back."""
    return write_table(spark, features(spark, root, "full"), "features")


def prepare_core_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the 19-column core feature table for later jobs, and read it back."""
    return write_table(spark, features(spark, root, "core"), "core-features")


def temporal_split_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return split_rows(spark, root, s).select("Time", *CELL, "split")


def split_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning and split counts for every configured run, in one scan."""
    return split_audit(features(spark, root, norms=False), read_run_settings(spark, root))


def cell_climatology_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return clim.cell_climatology(split_rows(spark, root, s))


def global_climatology_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return clim.global_climatology(split_rows(spark, root, s))


def climatology_features_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return climatology_rows(spark, root, s).select(
        "Time", *CELL, "split", "Hs", "Steepness", "Wave_age", "y",
        "Hs_mean_train", "Steepness_mean_train",
    )


def baseline_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return baseline_scored(spark, root)


def baseline_mape_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.mape(baseline_scored(spark, root))


def cell_error_map_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.cell_error_map(baseline_scored(spark, root))


def regime_error_map_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return rep.regime_error_map(baseline_scored(spark, root, run_id), s.wa_young, s.wa_old)


def regime_mape_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return rep.regime_mape(baseline_scored(spark, root, run_id), s.wa_young, s.wa_old)


def regression_metrics_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    rows = rep.baseline_prediction(climatology_rows(spark, root, s))
    return rep.split_metrics(rows)


def rasterize_cell_errors_job(spark: SparkSession, root: str) -> DataFrame:
    cells = rep.cell_error_map(baseline_scored(spark, root))
    return rep.rasterize(cells, ["y_true", "y_pred", "error"])


def regime_error_rasters_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    scored = baseline_scored(spark, root, run_id)
    regimes = rep.regime_error_map(scored, s.wa_young, s.wa_old)
    return rep.rasterize(
        regimes, ["Wave_age", "y_true", "y_pred", "error"], lattice=scored.select(*CELL),
        by=["regime"], value_names=["wave_age", "y_true", "y_pred", "error"],
    )


def contour_bands_cell_error_job(spark: SparkSession, root: str) -> DataFrame:
    cells = rep.cell_error_map(baseline_scored(spark, root))
    return rep.contour_bands(cells, ["y_true", "y_pred", "error"], levels=10)


# ---- reference SQL (DuckDB) ------------------------------------------------

PREPARE_FEATURES_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + f"SELECT {sq.FULL_SELECT} FROM features"

PREPARE_CORE_FEATURES_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + (
    'SELECT "Time", latitude, longitude, "Hs", u10, v10, u10_mod, "Peak_period", "Peak_period_n", '
    'u10_n, "Wave_age", y, "Steepness", lat_norm, lon_norm, lon_sin, lon_cos, u10_cosine, u10_sine '
    "FROM features"
)

TEMPORAL_SPLIT_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE, sq.split_cte(DEFAULT_RUN)) + (
    'SELECT "Time", latitude, longitude, split FROM split_rows'
)

SPLIT_AUDIT_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + """
SELECT s.run_id,
       CAST(count(*) AS BIGINT) AS n_input,
       CAST(count(*) FILTER (WHERE f.u10_mod IS NULL OR f.u10_mod < s.min_speed) AS BIGINT) AS n_calm,
       CAST(count(*) FILTER (WHERE f.u10_mod >= s.min_speed AND f."Time" < CAST(s.train_start AS TIMESTAMP)) AS BIGINT) AS n_early,
       CAST(count(*) FILTER (WHERE f.u10_mod >= s.min_speed AND f."Time" >= CAST(s.train_start AS TIMESTAMP)
                                AND f."Time" < CAST(s.test_start AS TIMESTAMP)) AS BIGINT) AS n_train,
       CAST(count(*) FILTER (WHERE f.u10_mod >= s.min_speed AND f."Time" >= CAST(s.train_start AS TIMESTAMP)
                                AND f."Time" >= CAST(s.test_start AS TIMESTAMP)) AS BIGINT) AS n_test
FROM features f CROSS JOIN run_settings s GROUP BY s.run_id
"""

CELL_CLIMATOLOGY_SQL = sq.climatology_base() + (
    'SELECT latitude, longitude, "Hs_mean_train", "Steepness_mean_train", n_train FROM clim'
)

GLOBAL_CLIMATOLOGY_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE, sq.split_cte(DEFAULT_RUN)) + """
SELECT avg("Hs") AS "Hs_mean", avg("Steepness") AS "Steepness_mean",
       CAST(count("Hs") AS BIGINT) AS n_hs, CAST(count("Steepness") AS BIGINT) AS n_steepness
FROM split_rows WHERE split = 'train'
"""

CLIMATOLOGY_FEATURES_SQL = sq.climatology_base() + (
    'SELECT "Time", latitude, longitude, split, "Hs", "Steepness", "Wave_age", y, '
    '"Hs_mean_train", "Steepness_mean_train" FROM clim_rows'
)

BASELINE_SCORES_SQL = sq.baseline_base() + (
    'SELECT "Time", latitude, longitude, "Wave_age", y_true, y_pred, error FROM scored'
)

MAPE_TAIL = (
    "SELECT avg(error) AS mape, CAST(count(error) AS BIGINT) AS n_used, "
    "CAST(count(*) AS BIGINT) AS n_rows FROM scored"
)
BASELINE_MAPE_SQL = sq.baseline_base() + MAPE_TAIL

CELL_ERROR_MAP_TAIL = """
SELECT latitude, longitude, avg(y_true) AS y_true, avg(y_pred) AS y_pred, avg(error) AS error,
       CAST(count(error) AS BIGINT) AS n_used
FROM scored GROUP BY latitude, longitude
"""
CELL_ERROR_MAP_SQL = sq.baseline_base() + CELL_ERROR_MAP_TAIL

_REGIMES = """
regimes AS (
  SELECT s.*, CASE WHEN "Wave_age" <= (SELECT wa_young FROM settings) THEN 'Wind Sea'
                   WHEN "Wave_age" > (SELECT wa_old FROM settings) THEN 'Swell' END AS regime
  FROM scored s)
"""

REGIME_ERROR_MAP_TAIL = "," + _REGIMES + """
SELECT regime, latitude, longitude, avg("Wave_age") AS "Wave_age", avg(y_true) AS y_true,
       avg(y_pred) AS y_pred, avg(error) AS error, CAST(count(error) AS BIGINT) AS n_used
FROM regimes WHERE regime IS NOT NULL GROUP BY regime, latitude, longitude
"""
REGIME_ERROR_MAP_SQL = sq.baseline_base() + REGIME_ERROR_MAP_TAIL

REGIME_MAPE_TAIL = "," + _REGIMES + """
SELECT regime, avg(error) AS mape, CAST(count(error) AS BIGINT) AS n_used, CAST(count(*) AS BIGINT) AS n_rows
FROM regimes WHERE regime IS NOT NULL GROUP BY regime
"""
REGIME_MAPE_SQL = sq.baseline_base() + REGIME_MAPE_TAIL

REGRESSION_METRICS_SQL = sq.climatology_base() + """,
p AS (SELECT split, y, "Hs_mean_train" / (u10_n + 1e-6) AS y_pred FROM clim_rows),
labels AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
SELECT l.split,
       avg((p.y - p.y_pred) * (p.y - p.y_pred)) AS mse, avg(abs(p.y - p.y_pred)) AS mae,
       CAST(count(p.y) AS BIGINT) AS n
FROM labels l LEFT JOIN p ON p.split = l.split AND p.y IS NOT NULL AND p.y_pred IS NOT NULL
GROUP BY l.split
"""

_CELLS = """,
cells AS (
  SELECT latitude, longitude, avg(y_true) AS y_true, avg(y_pred) AS y_pred, avg(error) AS error
  FROM scored GROUP BY latitude, longitude)
"""

RASTERIZE_CELL_ERRORS_TAIL = _CELLS + """,
lats AS (SELECT DISTINCT latitude FROM cells),
lons AS (SELECT DISTINCT longitude FROM cells),
lattice AS (SELECT latitude, longitude FROM lats CROSS JOIN lons)
SELECT l.latitude,
       list(l.longitude ORDER BY l.longitude) AS longitudes,
       list(c.y_true ORDER BY l.longitude) AS y_true,
       list(c.y_pred ORDER BY l.longitude) AS y_pred,
       list(c.error ORDER BY l.longitude) AS error
FROM lattice l LEFT JOIN cells c USING (latitude, longitude)
GROUP BY l.latitude
"""
RASTERIZE_CELL_ERRORS_SQL = sq.baseline_base() + RASTERIZE_CELL_ERRORS_TAIL

REGIME_ERROR_RASTERS_SQL = sq.baseline_base() + "," + _REGIMES + """,
rcells AS (
  SELECT regime, latitude, longitude, avg("Wave_age") AS wave_age, avg(y_true) AS y_true,
         avg(y_pred) AS y_pred, avg(error) AS error
  FROM regimes WHERE regime IS NOT NULL GROUP BY regime, latitude, longitude),
lats AS (SELECT DISTINCT latitude FROM scored),
lons AS (SELECT DISTINCT longitude FROM scored),
keys AS (SELECT DISTINCT regime FROM rcells),
lattice AS (SELECT regime, latitude, longitude FROM keys CROSS JOIN lats CROSS JOIN lons)
SELECT l.regime, l.latitude,
       list(l.longitude ORDER BY l.longitude) AS longitudes,
       list(c.wave_age ORDER BY l.longitude) AS wave_age,
       list(c.y_true ORDER BY l.longitude) AS y_true,
       list(c.y_pred ORDER BY l.longitude) AS y_pred,
       list(c.error ORDER BY l.longitude) AS error
FROM lattice l LEFT JOIN rcells c USING (regime, latitude, longitude)
GROUP BY l.regime, l.latitude
"""


def _band(m: str, levels: int) -> str:
    return (
        f"CAST(CASE WHEN {m} IS NULL THEN NULL WHEN hi_{m} = lo_{m} THEN 1 "
        f"ELSE least(floor(({m} - lo_{m}) / (hi_{m} - lo_{m}) * {levels}) + 1, {levels}) END AS BIGINT) AS band_{m}"
    )


CONTOUR_BANDS_TAIL = _CELLS + """,
b AS (SELECT min(y_true) AS lo_y_true, max(y_true) AS hi_y_true, min(y_pred) AS lo_y_pred,
             max(y_pred) AS hi_y_pred, min(error) AS lo_error, max(error) AS hi_error FROM cells)
SELECT latitude, longitude, """ + ", ".join(_band(m, 10) for m in ("y_true", "y_pred", "error")) + """
FROM cells, b
"""
CONTOUR_BANDS_CELL_ERROR_SQL = sq.baseline_base() + CONTOUR_BANDS_TAIL

STREAM_PREPARE_FEATURES_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + (
    "SELECT " + sq.FULL_SELECT.replace("lat_norm, ", "").replace("lon_norm, ", "") + " FROM features"
)


# ---- added analyses ---------------------------------------------------------

def cell_error_trend_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Per cell and test month: mean baseline row error, to see whether the training
    climatology drifts over the test period."""
    scored = baseline_scored(spark, root, run_id)
    return scored.groupBy(*CELL, F.trunc(F.to_date("Time"), "month").alias("month")).agg(
        F.avg("error").alias("error"), F.count("error").cast("bigint").alias("n_used"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def regime_share_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Per cell: share of training rows that are wind sea, swell or between (wave age unknown
    counts as between), from the run's thresholds."""
    s = run_settings(spark, root, run_id)
    rows = split_rows(spark, root, s).where(F.col("split") == "train")
    w = F.col("Wave_age")
    return rows.groupBy(*CELL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_train"),
        (F.count_if(w <= s.wa_young) / F.count(F.lit(1))).alias("wind_sea_share"),
        (F.count_if(w > s.wa_old) / F.count(F.lit(1))).alias("swell_share"),
    )


CELL_ERROR_TREND_SQL = sq.baseline_base() + """
SELECT latitude, longitude, CAST(date_trunc('month', "Time") AS DATE) AS month, avg(error) AS error,
       CAST(count(error) AS BIGINT) AS n_used, CAST(count(*) AS BIGINT) AS n_rows
FROM scored GROUP BY ALL
"""

REGIME_SHARE_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE, sq.split_cte(DEFAULT_RUN)) + """
SELECT latitude, longitude, CAST(count(*) AS BIGINT) AS n_train,
       count(*) FILTER (WHERE "Wave_age" <= (SELECT wa_young FROM settings)) / count(*) AS wind_sea_share,
       count(*) FILTER (WHERE "Wave_age" > (SELECT wa_old FROM settings)) / count(*) AS swell_share
FROM split_rows WHERE split = 'train' GROUP BY latitude, longitude
"""
