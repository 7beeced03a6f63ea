"""Training on the gradient of all rows at once.

Every partition sums the gradient over its rows, and a Spark aggregate adds the sums up, so all cores
work on each step and the result depends neither on the number of tasks nor on the order of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.network import Network, backward, forward, rows_per_chunk
from seastate.operators.training import ADAM_EPS, BETA1, BETA2, LEARNING_RATE
from seastate.session import shared_value


def summed_gradients(rows: DataFrame, net: Network, where: str = "true") -> tuple[np.ndarray, dict[bool, tuple[float, int]]]:
    """The gradient of the sum of squared errors over the rows that ``where`` selects, and all rows' errors.

    ``rows`` has the input vector ``x`` and the target ``_y``. Errors come as {selected: (sum, rows)}.
    """
    shared, size = shared_value(rows.sparkSession, net), len(net.flat())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, total = shared(), np.zeros(size)
        step = rows_per_chunk(m)
        errors = np.zeros((2, 2))
        for b in batches:
            x = b.column(0).flatten().to_numpy(zero_copy_only=False).reshape(len(b), m.n_features)
            y, chosen = b.column(1).to_numpy(zero_copy_only=False), b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            for k in range(0, len(y), step):
                mine = chosen[k : k + step]
                predicted, cache = forward(m, x[k : k + step], keep=True)
                miss = predicted - y[k : k + step]
                for side in (0, 1):
                    errors[side] += (miss[mine == side] ** 2).sum(), (mine == side).sum()
                if mine.any():
                    total += np.concatenate([g.ravel() for g in backward(m, cache, 2 * miss * mine)[0]])
        values = np.concatenate([errors.ravel(), total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["i", "value"])

    sums = np.zeros(size + 4)
    for i, value in rows.select("x", "_y", F.expr(where)).mapInArrow(run, "i bigint, value double").groupBy("i").agg(F.sum("value")).collect():
        sums[i] = value  # one row for each weight
    return sums[4:], {True: (sums[2], int(sums[3])), False: (sums[0], int(sums[1]))}


def descend(
    rows: DataFrame, net: Network, steps: int, where: str = "true", lr: float = LEARNING_RATE,
    each: Callable[[int, float | None, float | None], None] = lambda *_: None,
) -> Network:
    """``net`` after ``steps`` steps of Adam down the mean squared error of the rows that ``where`` selects.

    ``each`` is told the number of every step, from 0, and the mean squared errors of the selected rows
    and of the others with the weights after it. Without selected rows there is only step 0.
    """
    flat = net.flat()
    m, v = np.zeros_like(flat), np.zeros_like(flat)
    for t in range(steps + 1):
        gradient, errors = summed_gradients(rows, net.unflat(flat), where)
        total, n = errors[True]
        each(t, *[float(e) / k if k else None for e, k in (errors[True], errors[False])])
        if not n or t == steps:
            break
        g = gradient / n
        m, v = BETA1 * m + (1 - BETA1) * g, BETA2 * v + (1 - BETA2) * g * g
        flat = flat - lr * (m / (1 - BETA1 ** (t + 1))) / (np.sqrt(v / (1 - BETA2 ** (t + 1))) + ADAM_EPS)
    return net.unflat(flat)
