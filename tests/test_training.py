"""Training: convergence, early stopping, resume equivalence and the end-to-end job."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def _learnable(spark, n=3000, seed=0):
    # Made-up rows with a known non-linear target, for the test only.
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = np.sin(x[:, 0]) + 0.5 * x[:, 1] ** 2 - x[:, 2]
    rows = [(i, float(i % 7), float(i % 11), x[i].tolist(), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, latitude double, longitude double, x array<double>, _y double")
    df = df.withColumn("Time", F.timestamp_seconds("id").cast("timestamp_ntz"))
    return df.where(F.col("id") % 5 != 0), df.where(F.col("id") % 5 == 0), float(np.var(y))


def test_dropout_gradients_match_differences():
    from seastate.operators.network import backward, dropout_masks, forward, init_network
    rng = np.random.default_rng(0)
    net, x = init_network(3, [4, 5], 6, 1), rng.normal(size=(7, 3))
    net = net.unflat(net.flat() + rng.normal(scale=0.1, size=len(net.flat())))  # no unit sits exactly at 0
    masks = dropout_masks(net, 7, (0.2, 0.5), rng)
    assert set(np.unique(masks[1])) <= {0.0, 2.0}
    _, cache = forward(net, x, keep=True, masks=masks)
    grads = np.concatenate([g.ravel() for g in backward(net, cache, np.ones(7))[0]])
    flat = net.flat()
    for i in range(0, len(flat), 7):
        step = np.zeros_like(flat)
        step[i] = 1e-6
        slope = (forward(net.unflat(flat + step), x, masks=masks).sum() - forward(net.unflat(flat - step), x, masks=masks).sum()) / 2e-6
        assert abs(slope - grads[i]) < 1e-5
