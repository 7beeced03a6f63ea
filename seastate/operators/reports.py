"""Error reports as tables: scores, MAPE, per-cell and per-regime maps, rasters and bands.

Every report is a grouped aggregate with map-side partial aggregation; the
per-cell outputs are at most one row per grid cell. Rasters and bands use
only one-row or axis-sized side tables, which are bounded by the lattice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.functions.physics import EPS, relative_error
from seastate.operators.cleaning import SWELL, TEST, TRAIN, WIND_SEA, regime
from seastate.schema import CELL

SCORE_COLUMNS = ["Time", "latitude", "longitude", "Wave_age", "y_true", "y_pred", "error"]


def baseline_prediction(df: DataFrame) -> DataFrame:
    """Climatology baseline: ``y_pred = Hs_mean_train / (u10_n + EPS)``."""
    return df.withColumn("y_pred", F.col("Hs_mean_train") / (F.col("u10_n") + F.lit(EPS)))


def score(df: DataFrame, truth: str = "y", pred: str = "y_pred") -> DataFrame:
    """Scored rows: ``y_true``, ``y_pred`` and the relative error of each row."""
    return df.select(
        "Time", *CELL, "Wave_age",
        F.col(truth).alias("y_true"), F.col(pred).alias("y_pred"),
        relative_error(F.col(truth), F.col(pred)).alias("error"),
    )


def mape(scored: DataFrame) -> DataFrame:
    """One row: mean of non-NULL errors, rows used, all rows."""
    return scored.agg(
        F.avg("error").alias("mape"),
        F.count("error").cast("bigint").alias("n_used"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def cell_error_map(scored: DataFrame) -> DataFrame:
    """Per cell: mean truth, prediction and row error (a mean of errors, not error of means)."""
    return scored.groupBy(*CELL).agg(
        F.avg("y_true").alias("y_true"), F.avg("y_pred").alias("y_pred"),
        F.avg("error").alias("error"), F.count("error").cast("bigint").alias("n_used"),
    )


def with_regime(scored: DataFrame, young: float, old: float) -> DataFrame:
    return scored.withColumn("regime", regime("Wave_age", young, old)).where(F.col("regime").isNotNull())


def regime_error_map(scored: DataFrame, young: float = 1.3, old: float = 2.0) -> DataFrame:
    """Per regime and cell: mean wave age, truth, prediction and error; empty regimes give no rows."""
    return with_regime(scored, young, old).groupBy("regime", *CELL).agg(
        F.avg("Wave_age").alias("Wave_age"), F.avg("y_true").alias("y_true"),
        F.avg("y_pred").alias("y_pred"), F.avg("error").alias("error"),
        F.count("error").cast("bigint").alias("n_used"),
    )


def regime_mape(scored: DataFrame, young: float = 1.3, old: float = 2.0) -> DataFrame:
    return with_regime(scored, young, old).groupBy("regime").agg(
        F.avg("error").alias("mape"), F.count("error").cast("bigint").alias("n_used"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


def regression_metrics(
    df: DataFrame, by: str, labels: Sequence[str], truth: str = "y", pred: str = "y_pred",
    name: str | None = None,
) -> DataFrame:
    """MSE and MAE per label of ``by`` over rows with both values, one row per label.

    A single aggregate with conditional terms, so every label appears even
    when it has no rows (NULL metrics, ``n`` 0).
    """
    d = F.col(truth) - F.col(pred)
    ok = F.col(truth).isNotNull() & F.col(pred).isNotNull()
    aggs = []
    for i, lab in enumerate(labels):
        m = ok & (F.col(by) == F.lit(lab))
        aggs += [
            F.avg(F.when(m, d * d)).alias(f"mse{i}"),
            F.avg(F.when(m, F.abs(d))).alias(f"mae{i}"),
            F.count_if(m).alias(f"n{i}"),
        ]
    one = df.agg(*aggs)
    out = name or by
    rows = [
        F.struct(
            F.lit(lab).alias(out), F.col(f"mse{i}").alias("mse"),
            F.col(f"mae{i}").alias("mae"), F.col(f"n{i}").cast("bigint").alias("n"),
        )
        for i, lab in enumerate(labels)
    ]
    return one.select(F.inline(F.array(*rows)))


def split_metrics(df: DataFrame) -> DataFrame:
    return regression_metrics(df, "split", [TRAIN, TEST])


def axis_array(df: DataFrame, col: str, alias: str) -> DataFrame:
    """One row holding the ascending distinct values of an axis.

    Axes lie on a fixed lattice (at most 1,441 longitudes at 0.25 degrees),
    so this row is bounded whatever the number of observations.
    """
    return df.agg(F.array_sort(F.collect_set(F.col(col))).alias(alias))


def rasterize(
    df: DataFrame, values: Sequence[str], lattice: DataFrame | None = None,
    by: Sequence[str] = (), value_names: Sequence[str] | None = None,
) -> DataFrame:
    """Per-cell values to one row per latitude, each value an array aligned with ``longitudes``.

    The lattice is every distinct latitude crossed with every distinct
    longitude of ``lattice`` (default ``df``). A cell without a row gives
    NULL. Longitudes are looked up in a per-latitude map instead of being
    joined onto an exploded lattice, so no lattice-sized join happens.
    """
    lat_src = lattice if lattice is not None else df
    lons = axis_array(lat_src, "longitude", "longitudes")
    lats = lat_src.select("latitude").distinct()
    names = list(value_names or values)
    by = list(by)
    grouped = df.groupBy(*by, "latitude").agg(
        *[
            F.map_from_entries(
                F.collect_list(F.struct(F.col("longitude"), F.col(v).cast("double")))
            ).alias(f"_m{i}")
            for i, v in enumerate(values)
        ]
    )
    if by:
        keys = df.select(*by).distinct().crossJoin(lats)
    else:
        keys = lats
    base = keys.crossJoin(F.broadcast(lons)).join(grouped, [*by, "latitude"], "left")
    cols = [*by, "latitude", "longitudes"]
    out = [_lookup("longitudes", f"_m{i}").alias(n) for i, n in enumerate(names)]
    return base.select(*cols, *out)


def _lookup(keys: str, mapping: str):
    m = F.col(mapping)
    return F.transform(keys, lambda x: F.try_element_at(m, x))


def contour_bands(
    df: DataFrame, measures: Sequence[str], levels: int = 10, keys: Sequence[str] = tuple(CELL),
    by: Sequence[str] = (),
) -> DataFrame:
    """Equal-width band 1..levels per value, from each measure's min and max over ``df``
    (per group of ``by``). A constant measure gives band 1, NULL stays NULL."""
    by = list(by)
    aggs = []
    for m in measures:
        aggs += [F.min(m).alias(f"_lo_{m}"), F.max(m).alias(f"_hi_{m}")]
    bounds = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    joined = df.join(F.broadcast(bounds), by) if by else df.crossJoin(F.broadcast(bounds))
    out = []
    for m in measures:
        v, lo, hi = F.col(m), F.col(f"_lo_{m}"), F.col(f"_hi_{m}")
        raw = F.floor((v - lo) / (hi - lo) * F.lit(levels)) + F.lit(1)
        band = (
            F.when(v.isNull(), F.lit(None))
            .when(hi == lo, F.lit(1))
            .otherwise(F.least(raw, F.lit(levels)))
        )
        out.append(band.cast("bigint").alias(f"band_{m}"))
    return joined.select(*keys, *out)


__all__ = [
    "SCORE_COLUMNS", "SWELL", "WIND_SEA", "axis_array", "baseline_prediction", "cell_error_map",
    "contour_bands", "mape", "rasterize", "regime_error_map", "regime_mape",
    "regression_metrics", "score", "split_metrics", "with_regime",
]
