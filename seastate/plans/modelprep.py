"""Jobs that prepare model inputs: scaler fit, input vectors, thresholds, samples, validation cut."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.climatology import with_climatology
from seastate.operators.cleaning import TEST, TRAIN, temporal_split
from seastate.operators.runs import complete_for_run, per_run, run_split_rows
from seastate.operators.sampling import exact_quantiles, ordered_cut, seeded_top_k
from seastate.operators.scaling import (
    assemble_inputs, complete_flag, fit_scaler, fit_scalers_per_run, scaler_stats,
)
from seastate.plans import sqlparts as sq
from seastate.plans.baseline import DEFAULT_RUN, features
from seastate.schema import CELL, CLIMATOLOGY_COLUMNS, FULL_COLUMNS, profile_columns
from seastate.session import checkpoint_root
from seastate.sources.tables import RunSettings, read_run_settings, run_settings

VALIDATION_ORDER = ["longitude", "latitude", "Time"]
SAMPLE_HASH_COLUMNS = ["Time", "latitude", "longitude", "Hs", "u10", "v10", "Peak_period"]
STRATA = ("young", "mid", "old")


def check_run_features(s: RunSettings, profile: str | None = None) -> None:
    """Fail before any job runs if a run asks for features its profile cannot give."""
    have = set(profile_columns(profile or s.profile)) | set(CLIMATOLOGY_COLUMNS)
    missing = [f for f in (*s.features, s.target) if f not in have]
    if missing:
        raise ValueError(
            f"run {s.run_id} ({s.profile} profile) asks for unavailable columns {missing}; "
            f"available: {sorted(have)}"
        )


def run_rows(spark: SparkSession, root: str, s: RunSettings) -> DataFrame:
    """Kept rows of one run with climatology (all full-profile columns)."""
    return with_climatology(temporal_split(features(spark, root), s))


def runs_rows(spark: SparkSession, root: str, runs: Sequence[RunSettings]) -> DataFrame:
    """Kept rows of several runs from one scan, tagged ``run_id``, with per-run climatology."""
    return with_climatology(run_split_rows(features(spark, root), runs), by=["run_id"])


def run_scaler(rows: DataFrame, s: RunSettings) -> dict[str, tuple[float, float]]:
    return scaler_stats(fit_scaler(rows.where(F.col("split") == TRAIN), s.features))


def model_inputs(spark: SparkSession, root: str, s: RunSettings, stats=None) -> DataFrame:
    """Every kept row of the run with ``x`` (standardized features), ``_y`` and ``complete``."""
    check_run_features(s, "full")
    rows = run_rows(spark, root, s)
    return assemble_inputs(rows, s.features, s.target, stats or run_scaler(rows, s))


def with_validation_roles(inputs: DataFrame, s: RunSettings) -> DataFrame:
    """Complete train rows labelled 'fit' or 'validate' by the explicit order."""
    train = inputs.where((F.col("split") == TRAIN) & F.col("complete"))
    return ordered_cut(train, VALIDATION_ORDER, 1.0 - s.val_share)


# ---- jobs -----------------------------------------------------------------

def standardize_fit_job(spark: SparkSession, root: str) -> DataFrame:
    runs = read_run_settings(spark, root)
    for r in runs:
        check_run_features(r, "full")
    return fit_scalers_per_run(runs_rows(spark, root, runs), runs)


def assemble_model_inputs_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return model_inputs(spark, root, s).select(
        "Time", *CELL, "split", "x", F.col("_y").alias("y"), "complete"
    )


def validation_split_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Fit or validate role of each complete training row.

    Roles depend only on row order and completeness, so no scaler is fitted
    (that would be a full pass for numbers the cut never uses), and only the
    order and key columns reach the cut's checkpoint.
    """
    s = run_settings(spark, root, run_id)
    check_run_features(s, "full")
    rows = run_rows(spark, root, s).select(
        "Time", *CELL, "split", complete_flag([*s.features, s.target]).alias("complete")
    )
    return with_validation_roles(rows, s).select("Time", *CELL, "role")


def _threshold_counts(train: DataFrame, runs: Sequence[RunSettings]) -> dict[int, tuple[int, int]]:
    young = F.col("Wave_age") <= per_run(runs, lambda r: r.wa_young)
    old = F.col("Wave_age") >= per_run(runs, lambda r: r.wa_old)
    rows = train.groupBy("run_id").agg(F.count_if(young).alias("ny"), F.count_if(old).alias("no")).collect()
    return {r.run_id: (r.ny, r.no) for r in rows}


def thresholds(spark: SparkSession, train: DataFrame, runs: Sequence[RunSettings], exact: bool = True) -> DataFrame:
    """Per run: configured thresholds, or the 0.35/0.65 wave-age quantiles when a stratum is thin."""
    counts = _threshold_counts(train, runs)
    out = []
    fallback = []
    for r in runs:
        ny, no = counts.get(r.run_id, (0, 0))
        need = int(0.3 * r.n_samples)
        if ny >= need and no >= need:
            out.append((r.run_id, r.wa_young, r.wa_old, False))
        else:
            fallback.append(r)
    if fallback:
        if exact:
            # Exact quantiles take several aggregate rounds; each would re-read and
            # re-de-duplicate the observations, so the fallback runs' wave ages
            # (two narrow columns) are written once and the rounds read those.
            ids = [r.run_id for r in fallback]
            checkpoint_root(spark)
            vals = train.where(F.col("run_id").isin(ids) & F.col("Wave_age").isNotNull()).select(
                "run_id", "Wave_age").checkpoint(eager=True)
            q = exact_quantiles(vals, "Wave_age", {(r.run_id,): [0.35, 0.65] for r in fallback}, by=["run_id"])
            for r in fallback:
                a, b = q[(r.run_id,)]
                out.append((r.run_id, a, b, True))
        else:
            ids = [r.run_id for r in fallback]
            rows = train.where(F.col("run_id").isin(ids)).groupBy("run_id").agg(
                F.percentile_approx("Wave_age", [0.35, 0.65], 10_000).alias("p")
            ).collect()
            got = {x.run_id: x.p for x in rows}
            for r in fallback:
                p = got.get(r.run_id) or [None, None]
                out.append((r.run_id, p[0], p[1], True))
    return spark.createDataFrame(out, "run_id long, wa_y double, wa_o double, fallback boolean")


def _train_rows(spark: SparkSession, root: str, runs: Sequence[RunSettings]) -> DataFrame:
    return run_split_rows(features(spark, root), runs).where(F.col("split") == TRAIN)


def stratum_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    runs = read_run_settings(spark, root)
    return thresholds(spark, _train_rows(spark, root, runs), runs, exact=True)


def approx_stratum_thresholds_job(spark: SparkSession, root: str) -> DataFrame:
    """As stratum thresholds, with approximate quantiles (rank error at most 1e-4 of the rows)."""
    runs = read_run_settings(spark, root)
    return thresholds(spark, _train_rows(spark, root, runs), runs, exact=False)


def stratified_rows(spark: SparkSession, train: DataFrame, runs: Sequence[RunSettings]) -> DataFrame:
    """Seeded wave-age stratified sample of train rows for each run (exact quotas)."""
    th = {r.run_id: (r.wa_y, r.wa_o) for r in thresholds(spark, train, runs).collect()}
    wy = per_run(runs, lambda r: th[r.run_id][0])
    wo = per_run(runs, lambda r: th[r.run_id][1])
    young = F.col("Wave_age") <= wy
    old = (F.col("Wave_age") >= wo) & ~F.coalesce(young, F.lit(False))
    tagged = train.withColumn(
        "stratum",
        F.when(F.coalesce(young, F.lit(False)), F.lit("young"))
        .when(F.coalesce(old, F.lit(False)), F.lit("old")).otherwise(F.lit("mid")),
    )
    quotas = {}
    for r in runs:
        n = r.n_samples
        quotas[(r.run_id, "young")] = int(0.3 * n)
        quotas[(r.run_id, "mid")] = int(0.4 * n)
        quotas[(r.run_id, "old")] = int(0.3 * n)
    seed = per_run(runs, lambda r: F.lit(r.seed).cast("bigint"))
    return seeded_top_k(tagged, seed, SAMPLE_HASH_COLUMNS, quotas, ["run_id", "stratum"])


def stratified_sample_job(spark: SparkSession, root: str) -> DataFrame:
    runs = [r for r in read_run_settings(spark, root) if r.use_sampling]
    if not runs:
        return spark.createDataFrame([], "run_id long, Time timestamp_ntz, latitude double, longitude double, stratum string")
    drawn = stratified_rows(spark, _train_rows(spark, root, runs), runs)
    return drawn.select("run_id", "Time", *CELL, "stratum")


def explain_sample(rows: DataFrame, runs: Sequence[RunSettings]) -> DataFrame:
    """Per run: ``min(explain_rows, available)`` complete test rows, drawn by seeded hash."""
    cand = rows.where((F.col("split") == TEST) & complete_for_run(runs))
    seed = per_run(runs, lambda r: F.lit(r.seed).cast("bigint"))
    return seeded_top_k(cand, seed, SAMPLE_HASH_COLUMNS, {(r.run_id,): r.explain_rows for r in runs}, ["run_id"])


def exact_sample_job(spark: SparkSession, root: str) -> DataFrame:
    runs = read_run_settings(spark, root)
    return explain_sample(runs_rows(spark, root, runs), runs).select("run_id", "Time", *CELL)


# ---- reference SQL (DuckDB) ------------------------------------------------

DEFAULT_FEATURES = [
    "Hs_mean_train", "Steepness_mean_train", "Wave_age", "lat_norm", "lon_norm", "lon_sin", "lon_cos",
    "mdts_cos", "mdts_sin", "mdww_cos", "mdww_sin", "mwd1_cos", "mwd1_sin", "mwd2_cos", "mwd2_sin",
    "mwd3_cos", "mwd3_sin", "mwd_cos", "mwd_sin", "u10_cosine", "u10_sine",
]

_MULTI_RUN = """
multi AS (
  SELECT s.run_id, f.*, CASE WHEN f."Time" >= CAST(s.test_start AS TIMESTAMP) THEN 'test' ELSE 'train' END AS split
  FROM features f CROSS JOIN run_settings s
  WHERE f.u10_mod >= s.min_speed AND f."Time" >= CAST(s.train_start AS TIMESTAMP)),
mg AS (SELECT run_id, avg("Hs") AS hs_g, avg("Steepness") AS st_g FROM multi WHERE split = 'train' GROUP BY run_id),
mc AS (SELECT m.run_id, latitude, longitude,
              coalesce(avg(CASE WHEN split = 'train' THEN "Hs" END), any_value(g.hs_g)) AS "Hs_mean_train",
              coalesce(avg(CASE WHEN split = 'train' THEN "Steepness" END), any_value(g.st_g)) AS "Steepness_mean_train"
       FROM multi m LEFT JOIN mg g USING (run_id) GROUP BY m.run_id, latitude, longitude),
mrows AS (SELECT m.*, c."Hs_mean_train", c."Steepness_mean_train" FROM multi m LEFT JOIN mc c USING (run_id, latitude, longitude))
"""

_PICK = "CASE name " + " ".join(
    f"WHEN '{c}' THEN \"{c}\"" for c in [*FULL_COLUMNS[1:], *CLIMATOLOGY_COLUMNS]
) + " END"

STANDARDIZE_FIT_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE, _MULTI_RUN) + f""",
fl AS (SELECT run_id, unnest(features) AS name, unnest(range(len(features))) AS position FROM run_settings),
vals AS (SELECT fl.run_id, fl.name, fl.position, {_PICK} AS v
         FROM mrows r JOIN fl USING (run_id) WHERE r.split = 'train')
SELECT run_id, name AS feature, CAST(position AS BIGINT) AS position, avg(v) AS mean,
       CASE WHEN stddev_pop(v) IS NULL OR stddev_pop(v) = 0 THEN 1.0 ELSE stddev_pop(v) END AS scale,
       CAST(count(v) AS BIGINT) AS n
FROM vals GROUP BY run_id, name, position
"""

STRATUM_THRESHOLDS_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + """,
multi AS (
  SELECT s.*, f."Wave_age"
  FROM features f CROSS JOIN run_settings s
  WHERE f.u10_mod >= s.min_speed AND f."Time" >= CAST(s.train_start AS TIMESTAMP)
    AND f."Time" < CAST(s.test_start AS TIMESTAMP)),
agg AS (SELECT run_id, any_value(wa_young) AS wa_young, any_value(wa_old) AS wa_old,
               any_value(n_samples) AS n_samples,
               count(*) FILTER (WHERE "Wave_age" <= wa_young) AS ny,
               count(*) FILTER (WHERE "Wave_age" >= wa_old) AS no,
               quantile_cont("Wave_age", 0.35) AS q35, quantile_cont("Wave_age", 0.65) AS q65
        FROM multi GROUP BY run_id),
t AS (SELECT *, ny >= CAST(floor(0.3 * n_samples) AS BIGINT) AND no >= CAST(floor(0.3 * n_samples) AS BIGINT) AS keep FROM agg)
SELECT run_id, CASE WHEN keep THEN wa_young ELSE q35 END AS wa_y,
       CASE WHEN keep THEN wa_old ELSE q65 END AS wa_o, NOT keep AS fallback
FROM t
"""

_SCALED = ", ".join(
    f"(\"{f}\" - m{i}) / CASE WHEN s{i} IS NULL OR s{i} = 0 THEN 1.0 ELSE s{i} END" for i, f in enumerate(DEFAULT_FEATURES)
)
_STATS = ", ".join(f'avg("{f}") AS m{i}, stddev_pop("{f}") AS s{i}' for i, f in enumerate(DEFAULT_FEATURES))
_COMPLETE = " AND ".join(f'"{f}" IS NOT NULL' for f in [*DEFAULT_FEATURES, "y"])

ASSEMBLE_MODEL_INPUTS_SQL = sq.climatology_base(DEFAULT_RUN) + f""",
st AS (SELECT {_STATS} FROM clim_rows WHERE split = 'train')
SELECT "Time", latitude, longitude, split, [{_SCALED}] AS x, y, ({_COMPLETE}) AS complete
FROM clim_rows, st
"""

VALIDATION_SPLIT_SQL = sq.climatology_base(DEFAULT_RUN) + f""",
c AS (SELECT * FROM clim_rows WHERE split = 'train' AND {_COMPLETE}),
o AS (SELECT "Time", latitude, longitude,
             row_number() OVER (ORDER BY longitude, latitude, "Time") - 1 AS idx, count(*) OVER () AS n FROM c)
SELECT "Time", latitude, longitude,
       CASE WHEN idx < CAST(floor(n * (1 - (SELECT val_share FROM settings))) AS BIGINT) THEN 'fit' ELSE 'validate' END AS role
FROM o
"""
