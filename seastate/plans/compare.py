"""Saved networks side by side, and how far their predictions may be trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.functions.physics import EPS, relative_error
from seastate.operators.cleaning import TEST, held_out, midnight, split_label
from seastate.operators.climatology import cell_climatology
from seastate.operators.network import predict, predict_column
from seastate.operators.ranking import numbered
from seastate.operators.runs import run_split_rows
from seastate.operators.scaling import complete_flag, standardized_vector
from seastate.plans.baseline import features
from seastate.plans.model import MODEL_RUN, saved_network, saved_stats, scored_inputs
from seastate.plans.modelprep import check_run_features, with_validation_roles
from seastate.schema import CELL, CLIMATOLOGY_COLUMNS
from seastate.session import write_table
from seastate.sources.tables import read_model_params, read_run_settings, run_settings


def compare_saved_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Rank all runs with a saved network by their error on the held-out rows that every one of them predicts.

    All networks are applied to a row in the same pass. Each has its own climatology, so the cells'
    means stand side by side, one pair of columns for each run.
    """
    with_model = {r.run_id for r in read_model_params(spark, root).select("run_id").distinct().collect()}
    runs = [r for r in read_run_settings(spark, root) if r.run_id in with_model]
    if not runs:
        return spark.createDataFrame([], "run_id bigint, rank bigint, mape double, mse double, mae double, n_common bigint, n_own bigint")
    for r in runs:
        check_run_features(r, "full")
    own = lambda name, r: f"{name}_{r.run_id}" if name in CLIMATOLOGY_COLUMNS else name
    cells = cell_climatology(run_split_rows(features(spark, root, norms=False), runs), by=["run_id"]).groupBy(*[F.col(c).alias(f"_{c}") for c in CELL]).agg(
        *[F.max(F.when(F.col("run_id") == r.run_id, F.col(c))).alias(own(c, r)) for r in runs for c in CLIMATOLOGY_COLUMNS])
    late = features(spark, root).where(F.col("Time") >= midnight(min(r.test_start for r in runs)))
    rows = late.join(cells, (F.col("latitude") == F.col("_latitude")) & (F.col("longitude") == F.col("_longitude")), "left")

    def prediction(r) -> Column:
        net, names = saved_network(spark, root, r), [own(f, r) for f in r.features]
        x = standardized_vector(names, {own(f, r): stats for f, stats in saved_stats(net, r).items()})
        scored = (F.col("u10_mod") >= r.min_speed) & (split_label("Time", r.train_start, r.test_start) == TEST) & complete_flag([*names, r.target])
        whole = F.transform(x, lambda v: F.coalesce(v, F.lit(0.0)))  # rows with missing inputs aren't scored
        return F.when(scored, predict_column(spark, net, whole))

    rows = rows.withColumns({f"_p{r.run_id}": prediction(r) for r in runs})
    common = complete_flag([f"_p{r.run_id}" for r in runs])
    measures = []
    for r in runs:
        y, p = F.col(r.target), F.col(f"_p{r.run_id}")
        shared = lambda c: F.avg(F.when(common, c))
        measures.append(F.struct(
            F.lit(r.run_id).cast("bigint").alias("run_id"), shared(relative_error(y, p)).alias("mape"), shared((y - p) * (y - p)).alias("mse"),
            shared(F.abs(y - p)).alias("mae"), F.count_if(common).alias("n_common"), F.count(p).alias("n_own")))
    table = rows.agg(F.array(*measures).alias("runs")).select(F.inline("runs"))
    order = Window.orderBy(F.col("mape").asc_nulls_last(), "run_id")  # one row for each run
    return table.select("run_id", F.row_number().over(order).cast("bigint").alias("rank"), "mape", "mse", "mae", "n_common", "n_own")


def wave_height_ranges_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    """Per held-out row: the predicted wave height and a range meant to hold nine times out of ten.

    The width comes from how far the network misses the validation rows, which it wasn't fitted to: the
    miss at rank ``ceil(9 * (n + 1) / 10)``. With too few of them there is no range.
    """
    s = run_settings(spark, root, run_id)
    net = saved_network(spark, root, s)
    scored = scored_inputs(spark, root, s, net)
    miss = F.abs(F.col("_y") - F.col("y_pred"))
    checked = write_table(spark, predict(with_validation_roles(scored.drop("y_pred"), s).where("role = 'validate'"), net).select(
        F.lit(0).alias("all"), miss.alias("miss")), "misses")
    at = numbered(spark, checked, ["all"], ["miss"]).where(F.col("_at") == F.floor((9 * (F.col("_size") + 1) + 9) / 10) - 1).first()
    width = F.lit(None if at is None else at.miss).cast("double")
    height = lambda y: y * (F.col("u10_n") + F.lit(EPS))
    return held_out(scored, s).where(F.col("complete")).select(
        "Time", *CELL, "Hs", height(F.col("y_pred")).alias("Hs_pred"), height(F.col("y_pred") - width).alias("Hs_low"),
        height(F.col("y_pred") + width).alias("Hs_high"), (miss <= width).alias("covered"))
