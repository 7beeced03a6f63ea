"""Training-log reductions: latest values per epoch and early stopping.

A run's log has at most its epoch limit of rows, so windows partitioned by
run are small and bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["loss", "mae", "val_loss", "val_mae"]


def latest_history(history: DataFrame) -> DataFrame:
    """One row per (run, epoch): the values logged last (re-logged epochs count once)."""
    return history.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct(*METRICS), F.col("logged_at")).alias("_v")
    ).select("run_id", "epoch", *[F.col(f"_v.{m}").alias(m) for m in METRICS])


def early_stopping(history: DataFrame, patience: DataFrame) -> DataFrame:
    """Per run: where early stopping stops, the best epoch up to there, and whether it stopped early.

    ``history`` has ``run_id, epoch, val_loss`` (one row per epoch);
    ``patience`` has ``run_id, patience``. An epoch improves when its
    ``val_loss`` is non-NULL and strictly below every earlier one; ``wait``
    counts epochs since the last improvement and the walk stops at the first
    epoch where it reaches the patience.
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    h = history.join(F.broadcast(patience), "run_id")
    h = h.withColumn("_pos", F.row_number().over(w))
    prev_min = F.min("val_loss").over(before)
    h = h.withColumn(
        "_imp", F.col("val_loss").isNotNull() & (prev_min.isNull() | (F.col("val_loss") < prev_min))
    )
    h = h.withColumn("_last", F.max(F.when(F.col("_imp"), F.col("_pos"))).over(upto))
    h = h.withColumn("_wait", F.col("_pos") - F.coalesce(F.col("_last"), F.lit(0)))
    stops = h.groupBy("run_id").agg(
        F.min(F.when(F.col("_wait") >= F.col("patience"), F.col("_pos"))).alias("_stop_pos"),
        F.max("_pos").alias("_n"),
    )
    h = h.join(stops, "run_id")
    h = h.where(F.col("_pos") <= F.coalesce(F.col("_stop_pos"), F.col("_n")))
    return h.groupBy("run_id").agg(
        F.max("epoch").alias("stop_epoch"),
        F.max_by(F.col("epoch"), F.when(F.col("_imp"), F.col("_pos"))).alias("best_epoch"),
        F.max_by(F.col("val_loss"), F.when(F.col("_imp"), F.col("_pos"))).alias("best_val_loss"),
        F.max(F.col("_stop_pos").isNotNull()).alias("stopped_early"),
    ).select(
        F.col("run_id").cast("bigint"), F.col("stop_epoch").cast("bigint"),
        F.col("best_epoch").cast("bigint"), "best_val_loss", "stopped_early",
    )
