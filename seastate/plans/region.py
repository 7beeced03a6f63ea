"""A saved network in a region that it never saw: predictions from saved fitted stages, and further training there."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.physics import EPS
from seastate.operators.cleaning import TEST, TRAIN, calm_wind_filter, split_label
from seastate.operators.climatology import attach_climatology, cell_climatology, fill_climatology, global_climatology
from seastate.operators.features import coordinate_bounds, normalize_coordinates, prepare_features
from seastate.operators.gradient import descend
from seastate.operators.grid import flatten_slabs
from seastate.operators.network import Network, predict
from seastate.operators.scaling import assemble_inputs
from seastate.plans.baseline import split_rows
from seastate.plans.model import MODEL_RUN, saved_network, saved_stats
from seastate.plans.modelprep import check_run_features
from seastate.schema import CELL
from seastate.session import work_path, write_table
from seastate.sources.model_store import load_network, read_saved, save_network
from seastate.sources.tables import RunSettings, read_sea_obs, read_slabs, run_settings


@dataclass
class FittedStages:
    """All that a run fitted on its own region: coordinate bounds, climatology, input statistics and network."""

    bounds: DataFrame
    cells: DataFrame
    overall: DataFrame
    net: Network


def save_stages(spark: SparkSession, root: str, s: RunSettings, place: str) -> None:
    """Fit a run's stages on the observations and save them with its network in the new folder ``place``.

    Fails before any work if the run has no saved network.
    """
    check_run_features(s, "full")
    net = saved_network(spark, root, s)
    coordinate_bounds(read_sea_obs(spark, root, list(CELL))).write.parquet(f"{place}/bounds")
    rows = split_rows(spark, root, s)
    cell_climatology(rows).write.parquet(f"{place}/cells")
    global_climatology(rows).write.parquet(f"{place}/overall")
    save_network(spark, net, s.run_id, f"{place}/model")


def load_stages(spark: SparkSession, s: RunSettings, place: str) -> FittedStages:
    """The stages that :func:`save_stages` saved, as any later job may load them."""
    bounds, cells, overall = (spark.read.parquet(f"{place}/{name}") for name in ("bounds", "cells", "overall"))
    return FittedStages(bounds, cells, overall, load_network(read_saved(spark, f"{place}/model"), s.run_id, s.features))


def region_inputs(raw: DataFrame, s: RunSettings, stages: FittedStages) -> DataFrame:
    """The feature rows of a raw long grid without calm ones, with model inputs; nothing is fitted on them.

    Cells that the climatology doesn't know get the mean over all training rows.
    """
    rows = normalize_coordinates(calm_wind_filter(prepare_features(raw, norms=False), s.min_speed), stages.bounds)
    known = fill_climatology(attach_climatology(rows, stages.cells), stages.overall)
    return assemble_inputs(known, s.features, s.target, saved_stats(stages.net, s))


def _region(spark: SparkSession, root: str, run_id: int) -> tuple[RunSettings, FittedStages, DataFrame]:
    s, place = run_settings(spark, root, run_id), work_path(spark, f"stages-{run_id}")
    save_stages(spark, root, s, place)
    stages = load_stages(spark, s, place)
    return s, stages, region_inputs(flatten_slabs(read_slabs(spark, root), keep_source=True).drop("source_file"), s, stages)


def predict_new_region_job(spark: SparkSession, root: str, run_id: int = MODEL_RUN) -> DataFrame:
    """Wave heights in metres for the region of the gridded slabs, by a network trained on another region."""
    _, stages, inputs = _region(spark, root, run_id)
    return predict(inputs, stages.net).select(
        "Time", *CELL, "Hs", "y_pred", (F.col("y_pred") * (F.col("u10_n") + F.lit(EPS))).alias("Hs_pred"))


def adapt_model_to_region_job(
    spark: SparkSession, root: str, run_id: int = MODEL_RUN, steps: int = 100, model_dir: str | None = None,
) -> DataFrame:
    """Train a saved network further on all rows of the slabs' region at once; the errors after each step.

    The adapted network is saved in ``model_dir``, apart from the original, which stays as it is.
    """
    s, stages, inputs = _region(spark, root, run_id)
    rows = inputs.withColumn("split", split_label("Time", s.train_start, s.test_start)).where(F.col("complete") & F.col("split").isNotNull())
    rows = write_table(spark, rows.select("x", "_y", "split"), "region-inputs")
    log: list[tuple] = []
    adapted = descend(rows, stages.net, steps, f"split = '{TRAIN}'", each=lambda *step: log.append((s.run_id, *step)))
    save_network(spark, adapted, s.run_id, model_dir or work_path(spark, "adapted-models"))
    return spark.createDataFrame(log, f"run_id bigint, step bigint, mse_{TRAIN} double, mse_{TEST} double")
