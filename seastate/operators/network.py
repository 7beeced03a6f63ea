"""The per-feature network: shared layers per scalar feature, then a dense head.

Each feature value alone passes through the same small perceptron
(``1 -> w_0 -> ... -> C``, ReLU); the per-feature outputs are concatenated
feature-major (index ``f * C + c``) into a dense ReLU layer and a linear
output. Rows are independent, so any partitioning is valid.

The numpy functions here are the per-batch helpers that run inside Arrow
batches on executors; the Spark-facing wrappers broadcast the weights once
and apply them with pandas UDFs, so only the input vector crosses to Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.session import shared_value

# Most floats of activations one sub-batch may hold inside a task.
ACTIVATION_BUDGET = 4_000_000


@dataclass
class Network:
    """Weights of one network plus the input statistics it was trained with."""

    shared_w: list[np.ndarray]
    shared_b: list[np.ndarray]
    wd: np.ndarray
    bd: np.ndarray
    wo: np.ndarray
    bo: np.ndarray
    features: tuple[str, ...] = ()
    x_mean: np.ndarray | None = None
    x_scale: np.ndarray | None = None
    extra: dict = field(default_factory=dict)

    @property
    def n_features(self) -> int:
        return self.wd.shape[0] // self.shared_w[-1].shape[1]

    def params(self) -> list[np.ndarray]:
        return [*self.shared_w, *self.shared_b, self.wd, self.bd, self.wo, self.bo]

    def with_params(self, ps: Sequence[np.ndarray]) -> "Network":
        k = len(self.shared_w)
        return Network(list(ps[:k]), list(ps[k:2 * k]), ps[2 * k], ps[2 * k + 1], ps[2 * k + 2], ps[2 * k + 3],
                       self.features, self.x_mean, self.x_scale, dict(self.extra))

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.params()])

    def unflat(self, v: np.ndarray) -> "Network":
        out, o = [], 0
        for p in self.params():
            out.append(v[o:o + p.size].reshape(p.shape))
            o += p.size
        return self.with_params(out)


def init_network(n_features: int, widths: Sequence[int], head: int, seed: int,
                 features: Sequence[str] = ()) -> Network:
    """Glorot-uniform weights and zero biases, seeded."""
    rng = np.random.default_rng(seed)

    def glorot(i, o):
        lim = np.sqrt(6.0 / (i + o))
        return rng.uniform(-lim, lim, size=(i, o))

    ins = [1, *widths[:-1]]
    sw = [glorot(i, o) for i, o in zip(ins, widths)]
    sb = [np.zeros(o) for o in widths]
    c = widths[-1]
    return Network(sw, sb, glorot(n_features * c, head), np.zeros(head), glorot(head, 1), np.zeros(1),
                   tuple(features))


def dropout_masks(net: Network, n: int, rates: Sequence[float], rng: np.random.Generator) -> list[np.ndarray]:
    """Per shared layer: 0 for each dropped activation of ``n`` rows, else what makes up for the dropped ones."""
    masks = []
    for w, rate in zip(net.shared_w, rates, strict=True):
        units, values = w.shape[1], net.n_features * n
        drawn = np.frombuffer(rng.bytes(2 * units * values), np.uint16).reshape(units, values)
        masks.append((drawn >= round(rate * (1 << 16))) * w.dtype.type(1.0 / (1.0 - rate)))
    return masks


def forward(net: Network, x: np.ndarray, keep: bool = False, masks: Sequence[np.ndarray] = ()):
    """Predictions for ``x`` of shape (n, F); with ``keep`` also what :func:`backward` needs.

    ``masks`` multiply the activations of the shared layers in training. Activations have a long row for
    each unit, with the values of all features, so that no step works on narrow rows.
    """
    n, features = x.shape
    h = x.T.reshape(1, -1)
    layers = [h]
    for k, (w, b) in enumerate(zip(net.shared_w, net.shared_b)):
        h = np.dot(w.T, h)
        h += b[:, None]
        np.maximum(h, 0.0, out=h)
        if masks:
            h *= masks[k]
        layers.append(h)
    wd = _swapped(net.wd, features)  # units before features, as in the activations
    d = np.dot(wd.T, h.reshape(-1, n))
    d += net.bd[:, None]
    np.maximum(d, 0.0, out=d)
    y = np.dot(net.wo[:, 0], d) + net.bo[0]
    if keep:
        return y, (x.shape, layers, wd, d, masks)
    return y


def _swapped(wd: np.ndarray, first: int) -> np.ndarray:
    """The rows of ``wd``, numbered by two places of which the former has ``first`` values, with these exchanged."""
    return wd.reshape(first, -1, wd.shape[1]).transpose(1, 0, 2).reshape(wd.shape)


def backward(net: Network, cache, dy: np.ndarray, want_params: bool = True, want_inputs: bool = True):
    """Gradients of ``sum(dy * y)``: (parameter gradients or None, input gradient or None)."""
    (n, features), layers, wd, d, masks = cache
    g_wo = np.dot(d, dy)[:, None] if want_params else None
    g_bo = np.array([dy.sum()]) if want_params else None
    dd = net.wo * dy
    dd *= d > 0
    g_wd = _swapped(np.dot(layers[-1].reshape(-1, n), dd.T), len(layers[-1])) if want_params else None
    g_bd = dd.sum(1) if want_params else None
    dh = np.dot(wd, dd).reshape(layers[-1].shape)
    gw, gb = [], []
    for k in range(len(net.shared_w) - 1, -1, -1):
        dh *= layers[k + 1] > 0  # false for dropped activations too
        if masks:
            dh *= masks[k]
        if want_params:
            gw.append(np.dot(layers[k], dh.T))
            gb.append(dh.sum(1))
        if k or want_inputs:
            dh = np.dot(net.shared_w[k], dh)
    dx = dh.reshape(features, n).T if want_inputs else None
    if not want_params:
        return None, dx
    return [*gw[::-1], *gb[::-1], g_wd, g_bd, g_wo, g_bo], dx


def rows_per_chunk(net: Network, points: int = 1) -> int:
    width = max(max(w.shape[1] for w in net.shared_w), 1)
    per_row = net.n_features * width * (len(net.shared_w) + 1) * points + net.wd.shape[1] * points
    return max(1, ACTIVATION_BUDGET // max(per_row, 1))


def predict_array(net: Network, x: np.ndarray) -> np.ndarray:
    step = rows_per_chunk(net)
    return np.concatenate([forward(net, x[i:i + step]) for i in range(0, len(x), step)]) if len(x) else np.zeros(0)


def integrated_gradients(net: Network, x: np.ndarray, steps: int = 50) -> np.ndarray:
    """Per row and feature: ``x_f`` times the mean input gradient at ``(k / steps) * x``, k = 0..steps.

    Each row follows its own straight path from the all-zero baseline.
    """
    if len(x) == 0:
        return np.zeros_like(x)
    alphas = np.arange(steps + 1) / steps
    step = rows_per_chunk(net, steps + 1)
    out = []
    for i in range(0, len(x), step):
        xb = x[i:i + step]
        pts = (alphas[None, :, None] * xb[:, None, :]).reshape(-1, xb.shape[1])
        _, cache = forward(net, pts, keep=True)
        _, g = backward(net, cache, np.ones(len(pts)), want_params=False)
        mean_g = g.reshape(len(xb), steps + 1, -1).mean(1)
        out.append(xb * mean_g)
    return np.concatenate(out)


def _stack(s: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in s.to_numpy()]) if len(s) else np.zeros((0, 0))


def predict_column(spark: SparkSession, net: Network, x: Column | str) -> Column:
    """``y_pred`` of each row's input array; the weights are broadcast once per executor."""
    shared = shared_value(spark, net)

    @F.pandas_udf(T.DoubleType())
    def _predict(xs: pd.Series) -> pd.Series:
        m = shared()
        arr = _stack(xs)
        return pd.Series(predict_array(m, arr) if len(arr) else np.zeros(0))

    return _predict(F.col(x) if isinstance(x, str) else x)


def attribution_column(spark: SparkSession, net: Network, x: Column | str, steps: int = 50) -> Column:
    """Array of integrated-gradient attributions per feature of each row's input array."""
    shared = shared_value(spark, net)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _ig(xs: pd.Series) -> pd.Series:
        m = shared()
        arr = _stack(xs)
        if not len(arr):
            return pd.Series([], dtype=object)
        return pd.Series(list(integrated_gradients(m, arr, steps)))

    return _ig(F.col(x) if isinstance(x, str) else x)


def predict(df: DataFrame, net: Network, x: str = "x", out: str = "y_pred") -> DataFrame:
    """Adds ``out``; NULL where the input vector has a NULL entry."""
    ok = F.col(x).isNotNull() & F.forall(F.col(x), lambda v: v.isNotNull())
    return df.withColumn(out, F.when(ok, predict_column(df.sparkSession, net, x)))
