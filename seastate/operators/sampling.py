"""Seeded sampling, exact and approximate quantiles, and the ordered validation cut.

Samples are ranked by a seeded hash of each row's content, so the same seed
draws the same rows whatever the partitioning. A top-k never funnels a
whole group into one task: rows are first thinned by a hash threshold sized
from the group's count (keeping a few standard deviations more than ``k``),
and only that thin remainder is ranked; a group that comes up short, as one
with many equal rows may, is redrawn from ever more of its rows. Exact
quantiles are found by counting around ``percentile_approx`` pivots.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seastate.session import checkpoint_root

HASH_SCALE = float(2 ** 63)
APPROX_ACCURACY = 10_000


def seeded_uniform(seed, cols: Sequence[str]) -> Column:
    """A value in [0, 1) from a 64-bit hash of the seed (an int or a Column) and the row's columns."""
    sc = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("bigint")
    h = F.xxhash64(sc, *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(HASH_SCALE)


def group_match(by: Sequence[str], g: Sequence) -> Column:
    """True on rows whose ``by`` columns equal the key tuple ``g``."""
    c = F.lit(True)
    for col, v in zip(by, g):
        c = c & (F.col(col) == F.lit(v))
    return c


def _keep_fraction(k: int, n: int) -> float:
    if n <= 0 or k >= n:
        return 1.0
    return min(1.0, (k + 6.0 * math.sqrt(k) + 64.0) / n)


def seeded_top_k(
    df: DataFrame, seed, hash_cols: Sequence[str], quotas: Mapping, by: Sequence[str],
    sizes: Mapping | None = None,
) -> DataFrame:
    """Exactly ``min(quota, size)`` rows per group of ``by`` with the smallest seeded hash.

    ``quotas`` maps a group key tuple to its quota. ``sizes`` (group counts)
    are computed when not given. The result is checkpointed (it is small)
    so later uses see the same rows without recomputation.
    """
    by = list(by)
    if sizes is None:
        sizes = {tuple(r[c] for c in by): r["n"] for r in df.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}
    u = seeded_uniform(seed, hash_cols)
    frac: dict = {g: _keep_fraction(int(quotas.get(g, 0)), int(sizes.get(g, 0))) for g in quotas}
    while True:
        thr = None
        lim = None
        for g, q in quotas.items():
            cond = group_match(by, g)
            thr = F.when(cond, F.lit(frac[g])) if thr is None else thr.when(cond, F.lit(frac[g]))
            lim = F.when(cond, F.lit(int(q))) if lim is None else lim.when(cond, F.lit(int(q)))
        if thr is None:
            return df.limit(0)
        w = Window.partitionBy(*by).orderBy("_u", *hash_cols)
        thin = df.withColumn("_u", u).where((F.col("_u") < thr) | (thr >= 1.0))
        drawn = thin.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= lim).drop("_u", "_rk")
        checkpoint_root(df.sparkSession)
        drawn = drawn.checkpoint(eager=True)
        got = {tuple(r[c] for c in by): r["n"] for r in drawn.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).collect()}
        short = [g for g, q in quotas.items() if frac[g] < 1.0 and got.get(g, 0) < min(int(q), int(sizes.get(g, 0)))]
        if not short:
            return drawn
        for g in short:
            frac[g] = min(1.0, frac[g] * 4)


def exact_quantiles(
    df: DataFrame, value: str, requests: Mapping, by: Sequence[str] = (), accuracy: int = APPROX_ACCURACY,
) -> dict:
    """Exact linearly interpolated quantiles (position ``q * (m - 1)``) of non-NULL ``value``.

    ``requests`` maps a group key tuple (``()`` without ``by``) to a list of
    quantiles. Returns ``{group: [values]}`` (None for an empty group).

    Each round takes approximate percentiles around the wanted ranks as
    pivots and counts the values below and equal to them. A rank either falls
    on a pivot, which is its value, or the search goes on strictly between two
    pivots, which hold about ``6 / accuracy`` of the values. Equal values are
    counted, never collected, so ties of any size are exact.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    first = vals.agg(F.count("*"), *[F.count_if(group_match(by, g)) for g in requests]).first()
    sizes = dict(zip(requests, first[1:]))
    ranks = {g: {k for q in qs for k in _neighbours(q, sizes[g])} for g, qs in requests.items() if sizes[g]}
    found: dict = {}
    # Where ranks are searched: (group, values above, values below, how many lie before, how many inside).
    todo = {(g, None, None, 0, sizes[g]): ks for g, ks in ranks.items()}
    while todo:
        inside = [group_match(by, g) & _between(lo, hi) for g, lo, hi, _, _ in todo]
        row = vals.agg(*[
            F.percentile_approx(F.when(cond, F.col("_v")), _pivot_positions(ks, before, n, accuracy), accuracy)
            for cond, ((_, _, _, before, n), ks) in zip(inside, todo.items())
        ]).first()
        pivots = [sorted(set(p)) for p in row]
        counts = iter(vals.agg(*[
            F.count_if(cond & test) for cond, ps in zip(inside, pivots) for p in ps
            for test in (F.col("_v") < F.lit(p), F.col("_v") == F.lit(p))
        ]).first())
        narrower: dict = {}
        for ((g, lo, hi, before, n), ks), ps in zip(todo.items(), pivots):
            start = before
            for p in [*ps, None]:
                below = before + (next(counts) if p is not None else n)
                equal = next(counts) if p is not None else 0
                between = {k for k in ks if start <= k < below}
                if between:
                    narrower[(g, lo, hi if p is None else p, start, below - start)] = between
                found.update({(g, k): p for k in ks if below <= k < below + equal})
                lo, start = p, below + equal
        todo = narrower
    result = {}
    for g, qs in requests.items():
        result[g] = [None] * len(qs)
        for j, q in enumerate(qs if sizes[g] else []):
            x0, x1 = (found[(g, k)] for k in _neighbours(q, sizes[g]))
            part = q * (sizes[g] - 1) % 1
            result[g][j] = x0 + part * (x1 - x0) if part else x0
    return result


def _neighbours(q: float, m: int) -> tuple[int, int]:
    """The ranks, from 0, on both sides of quantile ``q`` among ``m`` values."""
    k = math.floor(q * (m - 1))
    return k, min(k + 1, m - 1)


def _pivot_positions(ranks: set, before: int, n: int, accuracy: int) -> list[float]:
    """Where to look for ``ranks`` among ``n`` values: at each, and safely outside all of them."""
    at = sorted((k - before + 0.5) / n for k in ranks)
    return [max(0.0, at[0] - 3 / accuracy), *at, min(1.0, at[-1] + 3 / accuracy)]


def _between(lo, hi) -> Column:
    c = F.lit(True)
    if lo is not None:
        c = c & (F.col("_v") > F.lit(lo))
    if hi is not None:
        c = c & (F.col("_v") < F.lit(hi))
    return c


def ordered_cut(df: DataFrame, order: Sequence[str], first_share: float, partitions: int | None = None) -> DataFrame:
    """Label the first ``int(n * first_share)`` rows in ``order`` 'fit' and the rest 'validate'.

    Rows are range-partitioned and sorted on the order columns (sampling
    balances the ranges, so a hot key spreads by its later columns), each
    row gets its position inside its partition, the table is checkpointed,
    and per-partition counts (one number per partition) turn local positions
    into global ones. No window runs over the whole table.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(p, *order).sortWithinPartitions(*order)
    indexed = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = sorted(
        (r["_pid"], r["n"]) for r in indexed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    n = sum(c for _, c in counts)
    cut = int(n * first_share)
    offsets, acc = [], 0
    for q, c in counts:
        offsets.append((q, acc))
        acc += c
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid long, _off long")
    local = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    out = indexed.join(F.broadcast(off), pid == F.col("_pid"))
    idx = F.col("_off") + local
    return out.withColumn("role", F.when(idx < F.lit(cut), F.lit("fit")).otherwise(F.lit("validate"))).drop(
        "_mid", "_pid", "_off"
    )
