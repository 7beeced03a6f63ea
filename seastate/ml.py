"""``pyspark.ml`` stages for the fitted steps, so they compose in a ``Pipeline``.

* :class:`CellClimatology` fits per-cell training means (rows carry a
  ``split`` column) and its model attaches them to any rows.
* :class:`FeatureScaler` fits the z-score statistics on train rows and its
  model adds the standardized input vector ``x``, the target ``_y`` and
  ``complete``.
* :class:`NetworkRegressor` trains the per-feature network on complete rows
  (ordered validation cut, early stopping, resumable state) and its model
  adds ``y_pred``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.climatology import attach_climatology, cell_climatology
from seastate.operators.cleaning import TRAIN
from seastate.operators.network import Network, predict
from seastate.operators.sampling import ordered_cut
from seastate.operators.scaling import assemble_inputs, fit_scaler, scaler_stats
from seastate.operators.training import best_network, train
from seastate.session import work_path

VALIDATION_ORDER = ("longitude", "latitude", "Time")


class CellClimatologyModel(Model):
    def __init__(self, table: DataFrame):
        super().__init__()
        self.table = table

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return attach_climatology(dataset, self.table)


class CellClimatology(Estimator):
    """Per-cell training means of Hs and Steepness with the global fallback."""

    def _fit(self, dataset: DataFrame) -> CellClimatologyModel:
        return CellClimatologyModel(cell_climatology(dataset).checkpoint())


class FeatureScalerModel(Model):
    def __init__(self, features: Sequence[str], target: str, stats: dict):
        super().__init__()
        self.features, self.target, self.stats = tuple(features), target, stats

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assemble_inputs(dataset, self.features, self.target, self.stats)


class FeatureScaler(Estimator):
    """Population z-score per feature, fitted on rows whose ``split`` is 'train'."""

    def __init__(self, features: Sequence[str], target: str = "y"):
        super().__init__()
        self.features, self.target = tuple(features), target

    def _fit(self, dataset: DataFrame) -> FeatureScalerModel:
        train_rows = dataset.where(F.col("split") == TRAIN) if "split" in dataset.columns else dataset
        return FeatureScalerModel(self.features, self.target, scaler_stats(fit_scaler(train_rows, self.features)))


class NetworkRegressorModel(Model):
    def __init__(self, net: Network, history: list):
        super().__init__()
        self.net, self.history = net, history

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.net)


class NetworkRegressor(Estimator):
    """Data-parallel training of the per-feature network on complete train rows."""

    def __init__(self, n_features: int, widths: Sequence[int] = (64, 128, 256, 512), head: int = 128,
                 epochs: int = 200, batch_size: int = 64, patience: int = 10, seed: int = 42,
                 val_share: float = 0.2, state_dir: str | None = None):
        super().__init__()
        self.n_features, self.widths, self.head = n_features, tuple(widths), head
        self.epochs, self.batch_size, self.patience, self.seed = epochs, batch_size, patience, seed
        self.val_share, self.state_dir = val_share, state_dir

    def _fit(self, dataset: DataFrame) -> NetworkRegressorModel:
        rows = dataset.where(F.col("complete"))
        if "split" in rows.columns:
            rows = rows.where(F.col("split") == TRAIN)
        roles = ordered_cut(rows, list(VALIDATION_ORDER), 1.0 - self.val_share)
        st = train(
            dataset.sparkSession, roles.where(F.col("role") == "fit"), roles.where(F.col("role") == "validate"),
            self.n_features, self.widths, self.head, epochs=self.epochs, batch_size=self.batch_size,
            patience=self.patience, seed=self.seed,
            state_dir=self.state_dir or work_path(dataset.sparkSession, "ml-train"),
        )
        net = best_network(st, self.n_features, self.widths, self.head, self.seed)
        return NetworkRegressorModel(net, list(st.history))


def attach_scaler(net: Network, scaler: FeatureScalerModel) -> Network:
    """Store the scaler's statistics with the network (for saving with the weights)."""
    net.features = scaler.features
    net.x_mean = np.array([scaler.stats[f][0] or 0.0 for f in scaler.features])
    net.x_scale = np.array([scaler.stats[f][1] for f in scaler.features])
    return net
