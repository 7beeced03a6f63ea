"""Z-score scaling fitted on training rows, and packing model inputs.

The fitted statistics are a few numbers per feature (like a fitted MLlib
scaler, they live on the driver); applying them is a narrow projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.operators.cleaning import TRAIN
from seastate.sources.tables import RunSettings


def fit_scaler(train: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Per feature (and group): mean, population deviation (1 when 0 or NULL), values used.

    One aggregate computes every feature; the one row per group is then
    unpivoted to one row per feature.
    """
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}"), F.count(f).alias(f"n{i}")]
    one = train.groupBy(*by).agg(*aggs) if by else train.agg(*aggs)
    rows = []
    for i, f in enumerate(features):
        sd = F.col(f"s{i}")
        rows.append(F.struct(
            F.lit(f).alias("feature"), F.lit(i).cast("bigint").alias("position"),
            F.col(f"m{i}").alias("mean"),
            F.when(sd.isNull() | (sd == 0), F.lit(1.0)).otherwise(sd).alias("scale"),
            F.col(f"n{i}").cast("bigint").alias("n"),
        ))
    return one.select(*by, F.inline(F.array(*rows)))


def fit_scalers_per_run(rows: DataFrame, runs: Sequence[RunSettings]) -> DataFrame:
    """``standardize_fit`` for several runs from run-tagged rows in one aggregate."""
    names = sorted({f for r in runs for f in r.features})
    train = rows.where(F.col("split") == TRAIN)
    stats = fit_scaler(train, names, by=["run_id"])
    wanted = [(r.run_id, f, i) for r in runs for i, f in enumerate(r.features)]
    sel = train.sparkSession.createDataFrame(wanted, "run_id long, feature string, position long")
    # ``sel`` is one row per run and feature: configuration-sized.
    return stats.drop("position").join(F.broadcast(sel), ["run_id", "feature"]).select(
        "run_id", "feature", "position", "mean", "scale", "n"
    )


def scaler_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Fitted statistics to the driver: one (mean, scale) pair per feature."""
    return {r.feature: (r.mean, r.scale) for r in stats.collect()}


def standardized_vector(features: Sequence[str], stats: Mapping[str, tuple[float, float]]) -> Column:
    """Array of ``(value - mean) / scale`` in feature order; NULL entries stay NULL."""
    parts = []
    for f in features:
        mean, scale = stats[f]
        mean = 0.0 if mean is None else float(mean)
        parts.append(((F.col(f) - F.lit(mean)) / F.lit(float(scale))).cast("double"))
    return F.array(*parts)


def complete_flag(cols: Sequence[str]) -> Column:
    c = F.lit(True)
    for f in cols:
        c = c & F.col(f).isNotNull()
    return c


def assemble_inputs(rows: DataFrame, features: Sequence[str], target: str,
                    stats: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Each row's standardized input vector ``x``, target ``y`` and a completeness flag."""
    return rows.withColumns({
        "x": standardized_vector(features, stats),
        "_y": F.col(target).cast("double"),
        "complete": complete_flag([*features, target]),
    })
