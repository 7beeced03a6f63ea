"""Saved networks as tables: one value per tensor element, with the input statistics.

Layout (``run_id, tensor, i, j, value``): ``x_mean``/``x_scale`` hold the
standardization (i = feature position); ``w0, b0, w1, b1, ...`` the shared
per-feature layers (``w_k`` is [in][out], biases [0][out]); ``wd``/``bd``
the dense head and ``wo``/``bo`` the output unit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.network import Network

PARAM_SCHEMA = "run_id long, tensor string, i int, j int, value double"


class ModelNotFoundError(LookupError):
    """A run has no saved network."""


def _matrix(rows, tensor) -> np.ndarray:
    sel = [(r.i, r.j, r.value) for r in rows if r.tensor == tensor]
    if not sel:
        raise ModelNotFoundError(f"tensor {tensor} missing")
    ni = max(s[0] for s in sel) + 1
    nj = max(s[1] for s in sel) + 1
    m = np.zeros((ni, nj))
    for i, j, v in sel:
        m[i, j] = v
    return m


def network_from_rows(rows, features=()) -> Network:
    names = {r.tensor for r in rows}
    k = 0
    while f"w{k}" in names:
        k += 1
    if k == 0 or "wd" not in names:
        raise ModelNotFoundError("no network weights")
    sw = [_matrix(rows, f"w{i}") for i in range(k)]
    sb = [_matrix(rows, f"b{i}")[0] for i in range(k)]
    net = Network(sw, sb, _matrix(rows, "wd"), _matrix(rows, "bd")[0], _matrix(rows, "wo"),
                  _matrix(rows, "bo")[0], tuple(features))
    if "x_mean" in names:
        net.x_mean = _matrix(rows, "x_mean")[:, 0]
        net.x_scale = _matrix(rows, "x_scale")[:, 0]
    return net


def load_network(params: DataFrame, run_id: int, features=()) -> Network:
    """The saved network of a run (weights are configuration-sized and read to the driver).

    Raises :class:`ModelNotFoundError` naming the run when it has no weights.
    """
    rows = params.where(F.col("run_id") == run_id).dropDuplicates(["tensor", "i", "j"]).collect()
    if not rows:
        raise ModelNotFoundError(f"run {run_id} has no saved model")
    try:
        return network_from_rows(rows, features)
    except ModelNotFoundError as e:
        raise ModelNotFoundError(f"run {run_id} has no complete saved model: {e}") from None


def network_rows(net: Network, run_id: int) -> list[tuple]:
    out = []

    def add(name, m):
        m = np.atleast_2d(m)
        for i in range(m.shape[0]):
            for j in range(m.shape[1]):
                out.append((int(run_id), name, i, j, float(m[i, j])))

    for k, (w, b) in enumerate(zip(net.shared_w, net.shared_b)):
        add(f"w{k}", w)
        add(f"b{k}", b[None, :])
    add("wd", net.wd)
    add("bd", net.bd[None, :])
    add("wo", net.wo)
    add("bo", net.bo[None, :])
    if net.x_mean is not None:
        add("x_mean", np.asarray(net.x_mean)[:, None])
        add("x_scale", np.asarray(net.x_scale)[:, None])
    return out


def save_network(spark: SparkSession, net: Network, run_id: int, path: str) -> None:
    """Write the network and its input statistics under ``path/run_id=<id>`` (that run only)."""
    df = spark.createDataFrame(network_rows(net, run_id), PARAM_SCHEMA)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def read_saved(spark: SparkSession, path: str) -> DataFrame:
    """The saved networks in a folder, in the layout of the parameter table."""
    return spark.read.schema(PARAM_SCHEMA).parquet(path).select("run_id", "tensor", "i", "j", "value")
