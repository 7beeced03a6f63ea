"""Per-cell training climatology with a global fallback, and its attachment to rows.

One grouped aggregate over the kept rows yields per-cell sums and counts;
the global training mean is folded from those per-cell partials (a second,
tiny aggregate over the reused shuffle), so the observations are scanned
once. ``by`` adds leading group keys (such as ``run_id``) so one pass serves
several runs. Joins back
to rows go through adaptive execution: it broadcasts the per-cell table when
its runtime size allows and splits the hot cell's partition otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seastate.operators.cleaning import TRAIN
from seastate.schema import CELL


def cell_partials(split_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cell with a train or test row: sums and counts of train Hs and Steepness."""
    is_train = F.col("split") == F.lit(TRAIN)
    hs = F.when(is_train, F.col("Hs"))
    st = F.when(is_train, F.col("Steepness"))
    return split_rows.groupBy(*by, *CELL).agg(
        F.sum(hs).alias("hs_sum"), F.count(hs).alias("hs_n"),
        F.sum(st).alias("st_sum"), F.count(st).alias("st_n"),
        F.count_if(is_train).alias("n_train"),
    )


def global_from_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean Hs and Steepness over all train rows (not a mean of cell means), one row per group."""
    sums = [
        F.sum("hs_sum").alias("hs_sum"), F.sum("hs_n").alias("hs_n"),
        F.sum("st_sum").alias("st_sum"), F.sum("st_n").alias("st_n"),
    ]
    a = partials.groupBy(*by).agg(*sums) if by else partials.agg(*sums)
    return a.select(
        *by,
        F.when(F.col("hs_n") > 0, F.col("hs_sum") / F.col("hs_n")).alias("Hs_mean"),
        F.when(F.col("st_n") > 0, F.col("st_sum") / F.col("st_n")).alias("Steepness_mean"),
        F.coalesce(F.col("hs_n"), F.lit(0)).cast("bigint").alias("n_hs"),
        F.coalesce(F.col("st_n"), F.lit(0)).cast("bigint").alias("n_steepness"),
    )


def global_climatology(split_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``Hs_mean``, ``Steepness_mean``, ``n_hs``, ``n_steepness`` over train rows."""
    return global_from_partials(cell_partials(split_rows, by), by)


def climatology_from_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per-cell means with the global training mean as fallback.

    The global means are folded from the same per-cell partials (one row
    per group, so at most one per run) and broadcast back; the partials'
    shuffle is reused, so the observations feed one aggregate only and no
    task ever holds every cell.
    """
    g = global_from_partials(partials, by).select(
        *by, F.col("Hs_mean").alias("_hs_g"), F.col("Steepness_mean").alias("_st_g")
    )
    # ``g`` has one row per group of ``by`` (configuration-sized).
    joined = partials.join(F.broadcast(g), list(by), "left") if by else partials.crossJoin(F.broadcast(g))
    return joined.select(
        *by, *CELL,
        F.coalesce(F.when(F.col("hs_n") > 0, F.col("hs_sum") / F.col("hs_n")), F.col("_hs_g")).alias("Hs_mean_train"),
        F.coalesce(F.when(F.col("st_n") > 0, F.col("st_sum") / F.col("st_n")), F.col("_st_g")).alias("Steepness_mean_train"),
        F.col("n_train").cast("bigint").alias("n_train"),
    )


def cell_climatology(split_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per cell: training means of Hs and Steepness, NULL filled by the global training mean."""
    return climatology_from_partials(cell_partials(split_rows, by), by)


def attach_climatology(split_rows: DataFrame, clim: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Left-join per-cell means onto every row; row count unchanged.

    Rows with a NULL key get NULL means, as in a plain left join. The join
    itself is null-safe so the optimizer infers no not-NULL filter on the
    per-cell side: such a filter would be pushed below the de-duplication
    and keep the rows and the climatology from sharing one shuffle of the
    observations.
    """
    keys = [*by, *CELL]
    right = clim.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "Hs_mean_train", "Steepness_mean_train")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    joined = split_rows.join(right, cond, "left")
    rest = [c for c in split_rows.columns if c not in keys]
    return joined.select(
        *keys, *rest,
        F.when(has_key, F.col("Hs_mean_train")).alias("Hs_mean_train"),
        F.when(has_key, F.col("Steepness_mean_train")).alias("Steepness_mean_train"),
    )


def with_climatology(split_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return attach_climatology(split_rows, cell_climatology(split_rows, by), by)


def fill_climatology(df: DataFrame, means: DataFrame) -> DataFrame:
    """Replace missing cell means with the global training means of a one-row ``means`` table
    (``Hs_mean``, ``Steepness_mean``); the one row is broadcast."""
    m = means.select(F.col("Hs_mean").alias("_hs_g"), F.col("Steepness_mean").alias("_st_g"))
    return df.crossJoin(F.broadcast(m)).withColumns({
        "Hs_mean_train": F.coalesce(F.col("Hs_mean_train"), F.col("_hs_g")),
        "Steepness_mean_train": F.coalesce(F.col("Steepness_mean_train"), F.col("_st_g")),
    }).drop("_hs_g", "_st_g")
