"""Jobs that apply a saved network: predictions, scored rows, error reports and attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.physics import relative_error
from seastate.operators import reports as rep
from seastate.operators.cleaning import held_out
from seastate.operators.network import Network, attribution_column, predict
from seastate.operators.runs import run_split_rows
from seastate.operators.climatology import with_climatology
from seastate.operators.scaling import assemble_inputs
from seastate.plans.baseline import features
from seastate.plans.modelprep import (
    check_run_features,
    explain_sample,
    model_inputs,
    run_rows,
    run_scaler,
    with_validation_roles,
)
from seastate.schema import CELL
from seastate.sources.model_store import load_network
from seastate.sources.tables import RunSettings, read_model_params, run_settings

MODEL_RUN = 102


def saved_network(spark: SparkSession, root: str, s: RunSettings) -> Network:
    """The run's saved weights and input statistics; fails clearly when the run has none."""
    return load_network(read_model_params(spark, root), s.run_id, s.features)


def saved_stats(net: Network, s: RunSettings) -> dict[str, tuple[float, float]]:
    return {f: (float(net.x_mean[i]), float(net.x_scale[i])) for i, f in enumerate(s.features)}


def scored_inputs(spark: SparkSession, root: str, s: RunSettings, net: Network, refit: bool = False) -> DataFrame:
    """Kept rows with ``x`` standardized by the saved (or refitted) statistics and ``y_pred``."""
    check_run_features(s, "full")
    rows = run_rows(spark, root, s)
    stats = run_scaler(rows, s) if refit else saved_stats(net, s)
    inputs = assemble_inputs(rows, s.features, s.target, stats)
    return predict(inputs, net).withColumn("y_pred", F.when(F.col("complete"), F.col("y_pred")))


def model_scored(spark: SparkSession, root: str, run_id: int = MODEL_RUN, net: Network | None = None) -> DataFrame:
    s = run_settings(spark, root, run_id)
    net = net or saved_network(spark, root, s)
    rows = held_out(scored_inputs(spark, root, s, net), s)
    return rows.select(
        "Time", *CELL, "Wave_age", F.col("_y").alias("y_true"), "y_pred",
        relative_error(F.col("_y"), F.col("y_pred")).alias("error"),
    )


def batch_predict_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    rows = scored_inputs(spark, root, s, net)
    return held_out(rows, s).where(F.col("complete")).select("Time", *CELL, "y_pred")


def batch_predict_refit_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    rows = scored_inputs(spark, root, s, net, refit=True)
    return held_out(rows, s).where(F.col("complete")).select("Time", *CELL, "y_pred")


def model_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return model_scored(spark, root)


def model_mape_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.mape(model_scored(spark, root))


def model_cell_error_map_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.cell_error_map(model_scored(spark, root))


def model_regime_error_map_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return rep.regime_error_map(model_scored(spark, root, run_id), s.wa_young, s.wa_old)


def model_regime_mape_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    return rep.regime_mape(model_scored(spark, root, run_id), s.wa_young, s.wa_old)


def model_error_rasters_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.rasterize(rep.cell_error_map(model_scored(spark, root)), ["y_true", "y_pred", "error"])


def model_contour_bands_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.contour_bands(rep.cell_error_map(model_scored(spark, root)), ["y_true", "y_pred", "error"], 10)


def model_regression_metrics_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    """MSE and MAE of the saved network on the fit and validate rows of the training data."""
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    inputs = model_inputs(spark, root, s, saved_stats(net, s))
    roles = with_validation_roles(inputs, s)
    scored = predict(roles, net)
    return rep.regression_metrics(scored, "role", ["fit", "validate"], truth="_y", pred="y_pred")


def attributions(spark: SparkSession, rows: DataFrame, net: Network, s: RunSettings) -> DataFrame:
    """One row per sampled row and feature with its integrated-gradient attribution."""
    names = F.array(*[F.lit(f) for f in s.features])
    att = rows.withColumn("_att", attribution_column(spark, net, "x"))
    return att.select("Time", *CELL, F.posexplode("_att").alias("_pos", "attribution")).select(
        "Time", *CELL, F.element_at(names, F.col("_pos") + 1).alias("feature"), "attribution"
    )


def explain_rows(spark: SparkSession, root: str, s: RunSettings, net: Network, stats=None) -> DataFrame:
    """The run's seeded sample of complete test rows, with standardized inputs."""
    rows = with_climatology(run_split_rows(features(spark, root), [s]), by=["run_id"])
    drawn = explain_sample(rows, [s])
    return assemble_inputs(drawn, s.features, s.target, stats or saved_stats(net, s))


def explain_attributions_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    return attributions(spark, explain_rows(spark, root, s, net), net, s)


def importance(att: DataFrame) -> DataFrame:
    """Mean signed attribution per feature, ranked descending (ties by name)."""
    means = att.groupBy("feature").agg(F.avg("attribution").alias("attribution"))
    # One row per model feature: a window over a handful of rows.
    w = Window.orderBy(F.col("attribution").desc(), F.col("feature"))
    return means.withColumn("rank", F.row_number().over(w).cast("bigint"))


def feature_importance_job(spark: SparkSession, root: str) -> DataFrame:
    return importance(explain_attributions_job(spark, root))


def model_skill_map_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    """Per cell: mean squared error of the saved network and of the climatology
    baseline on the same held-out rows of the run, and the skill score
    ``1 - mse_model / mse_base`` (positive where the network beats climatology).

    Both predictions come from one pass over the run's rows; rows count only
    where the truth and both predictions exist. One grouped aggregate, with
    map-side combining, so the shuffle carries cells, not rows.
    """
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    rows = held_out(scored_inputs(spark, root, s, net), s).withColumnRenamed("y_pred", "y_model")
    rows = rep.baseline_prediction(rows).withColumnRenamed("y_pred", "y_base")
    t = F.col("_y")
    both = rows.where(t.isNotNull() & F.col("y_model").isNotNull() & F.col("y_base").isNotNull())
    dm = t - F.col("y_model")
    db = t - F.col("y_base")
    per_cell = both.groupBy(*CELL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_used"),
        F.avg(dm * dm).alias("mse_model"),
        F.avg(db * db).alias("mse_base"),
    )
    return per_cell.withColumn(
        "skill", F.when(F.col("mse_base") > 0, F.lit(1.0) - F.col("mse_model") / F.col("mse_base"))
    )


# ---- reference SQL (DuckDB): the saved two-layer network as joins over its weights ----

def _network_ctes(run_id: int) -> str:
    from seastate.plans.modelprep import _PICK
    return f""",
fl AS (SELECT unnest(features) AS name, unnest(range(len(features))) AS f FROM run_settings WHERE run_id = {run_id}),
mp AS (SELECT DISTINCT tensor, i, j, value FROM model_params WHERE run_id = {run_id}),
test_rows AS (SELECT row_number() OVER () AS rid, * FROM clim_rows WHERE split = 'test'),
xv AS (SELECT r.rid, fl.f, {_PICK} AS v FROM test_rows r CROSS JOIN fl),
full_rows AS (SELECT rid FROM xv GROUP BY rid HAVING count(v) = (SELECT count(*) FROM fl)),
xs AS (SELECT xv.rid, xv.f, (xv.v - m.value) / s.value AS x
       FROM xv JOIN full_rows USING (rid)
       JOIN mp m ON m.tensor = 'x_mean' AND m.i = xv.f JOIN mp s ON s.tensor = 'x_scale' AND s.i = xv.f),
h0 AS (SELECT xs.rid, xs.f, w.j AS o, greatest(xs.x * w.value + b.value, 0) AS h
       FROM xs JOIN mp w ON w.tensor = 'w0' AND w.i = 0 JOIN mp b ON b.tensor = 'b0' AND b.j = w.j),
h1 AS (SELECT h0.rid, h0.f, w.j AS o, greatest(sum(h0.h * w.value) + any_value(b.value), 0) AS h
       FROM h0 JOIN mp w ON w.tensor = 'w1' AND w.i = h0.o JOIN mp b ON b.tensor = 'b1' AND b.j = w.j
       GROUP BY h0.rid, h0.f, w.j),
cw AS (SELECT max(j) + 1 AS c FROM mp WHERE tensor = 'w1'),
dh AS (SELECT h1.rid, w.j AS o, greatest(sum(h1.h * w.value) + any_value(b.value), 0) AS d
       FROM h1 CROSS JOIN cw JOIN mp w ON w.tensor = 'wd' AND w.i = h1.f * cw.c + h1.o
       JOIN mp b ON b.tensor = 'bd' AND b.j = w.j GROUP BY h1.rid, w.j),
yp AS (SELECT dh.rid, sum(dh.d * w.value) + any_value(bo.value) AS y_pred
       FROM dh JOIN mp w ON w.tensor = 'wo' AND w.i = dh.o JOIN mp bo ON bo.tensor = 'bo' GROUP BY dh.rid),
scored AS (
  SELECT r."Time", r.latitude, r.longitude, r."Wave_age", r.y AS y_true,
         CASE WHEN r.y IS NOT NULL THEN yp.y_pred END AS y_pred,
         abs((r.y - yp.y_pred) / CASE WHEN r.y = 0 THEN 1e-6 ELSE r.y END) * 100 AS error,
         r.y IS NOT NULL AND yp.y_pred IS NOT NULL AS complete
  FROM test_rows r LEFT JOIN yp USING (rid))
"""


def model_base(run_id: int = MODEL_RUN) -> str:
    from seastate.plans import sqlparts as sq
    return sq.climatology_base(run_id) + _network_ctes(run_id)


def _model_sql(tail: str) -> str:
    return model_base() + tail


# Network and climatology baseline on the same held-out rows, per cell.
MODEL_SKILL_MAP_TAIL = """,
paired AS (
  SELECT r.latitude, r.longitude, r.y AS y_true, yp.y_pred AS y_model,
         r."Hs_mean_train" / (r.u10_n + 1e-6) AS y_base
  FROM test_rows r LEFT JOIN yp USING (rid)),
cells AS (
  SELECT latitude, longitude, CAST(count(*) AS BIGINT) AS n_used,
         avg((y_true - y_model) * (y_true - y_model)) AS mse_model,
         avg((y_true - y_base) * (y_true - y_base)) AS mse_base
  FROM paired WHERE y_true IS NOT NULL AND y_model IS NOT NULL AND y_base IS NOT NULL
  GROUP BY latitude, longitude)
SELECT *, CASE WHEN mse_base > 0 THEN 1 - mse_model / mse_base END AS skill FROM cells
"""


def _build():
    from seastate.plans import baseline as B
    return {
        "BATCH_PREDICT_SQL": _model_sql('SELECT "Time", latitude, longitude, y_pred FROM scored WHERE complete'),
        "MODEL_SCORES_SQL": _model_sql(
            'SELECT "Time", latitude, longitude, "Wave_age", y_true, y_pred, error FROM scored'),
        "MODEL_MAPE_SQL": _model_sql(B.MAPE_TAIL),
        "MODEL_CELL_ERROR_MAP_SQL": _model_sql(B.CELL_ERROR_MAP_TAIL),
        "MODEL_REGIME_ERROR_MAP_SQL": _model_sql(B.REGIME_ERROR_MAP_TAIL),
        "MODEL_REGIME_MAPE_SQL": _model_sql(B.REGIME_MAPE_TAIL),
        "MODEL_ERROR_RASTERS_SQL": _model_sql(B.RASTERIZE_CELL_ERRORS_TAIL),
        "MODEL_CONTOUR_BANDS_SQL": _model_sql(B.CONTOUR_BANDS_TAIL),
        "MODEL_SKILL_MAP_SQL": _model_sql(MODEL_SKILL_MAP_TAIL),
    }


_SQL = _build()
BATCH_PREDICT_SQL = _SQL["BATCH_PREDICT_SQL"]
MODEL_SCORES_SQL = _SQL["MODEL_SCORES_SQL"]
MODEL_MAPE_SQL = _SQL["MODEL_MAPE_SQL"]
MODEL_CELL_ERROR_MAP_SQL = _SQL["MODEL_CELL_ERROR_MAP_SQL"]
MODEL_REGIME_ERROR_MAP_SQL = _SQL["MODEL_REGIME_ERROR_MAP_SQL"]
MODEL_REGIME_MAPE_SQL = _SQL["MODEL_REGIME_MAPE_SQL"]
MODEL_ERROR_RASTERS_SQL = _SQL["MODEL_ERROR_RASTERS_SQL"]
MODEL_CONTOUR_BANDS_SQL = _SQL["MODEL_CONTOUR_BANDS_SQL"]
MODEL_SKILL_MAP_SQL = _SQL["MODEL_SKILL_MAP_SQL"]
