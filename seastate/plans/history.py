"""Jobs over the per-epoch training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.operators.history import early_stopping, latest_history
from seastate.sources.tables import read_table, read_train_history


def latest_training_history_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_history(read_train_history(spark, root))


def select_best_epoch_job(spark: SparkSession, root: str) -> DataFrame:
    hist = latest_history(read_train_history(spark, root))
    patience = read_table(spark, root, "run_settings").select("run_id", "patience")
    return early_stopping(hist, patience)


_LATEST = """
WITH h AS (
  SELECT run_id, epoch,
         CASE WHEN lower(CAST(loss AS VARCHAR)) LIKE '%nan' THEN NULL ELSE loss END AS loss,
         CASE WHEN lower(CAST(mae AS VARCHAR)) LIKE '%nan' THEN NULL ELSE mae END AS mae,
         CASE WHEN lower(CAST(val_loss AS VARCHAR)) LIKE '%nan' THEN NULL ELSE val_loss END AS val_loss,
         CASE WHEN lower(CAST(val_mae AS VARCHAR)) LIKE '%nan' THEN NULL ELSE val_mae END AS val_mae,
         row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC) AS rk
  FROM train_history),
latest AS (SELECT run_id, epoch, loss, mae, val_loss, val_mae FROM h WHERE rk = 1)
"""

LATEST_TRAINING_HISTORY_SQL = _LATEST + "SELECT * FROM latest"

SELECT_BEST_EPOCH_SQL = _LATEST + """,
w AS (
  SELECT l.*, s.patience,
         row_number() OVER (PARTITION BY l.run_id ORDER BY epoch) AS pos,
         min(val_loss) OVER (PARTITION BY l.run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM latest l JOIN run_settings s USING (run_id)),
i AS (SELECT *, val_loss IS NOT NULL AND (prev_min IS NULL OR val_loss < prev_min) AS imp FROM w),
x AS (SELECT *, pos - coalesce(max(CASE WHEN imp THEN pos END) OVER (PARTITION BY run_id ORDER BY epoch
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS wait FROM i),
s AS (SELECT run_id, min(CASE WHEN wait >= patience THEN pos END) AS stop_pos, max(pos) AS n FROM x GROUP BY run_id),
k AS (SELECT x.*, s.stop_pos FROM x JOIN s USING (run_id) WHERE x.pos <= coalesce(s.stop_pos, s.n))
SELECT run_id, CAST(max(epoch) AS BIGINT) AS stop_epoch,
       CAST(arg_max(epoch, pos) FILTER (WHERE imp) AS BIGINT) AS best_epoch,
       arg_max(val_loss, pos) FILTER (WHERE imp) AS best_val_loss,
       bool_or(stop_pos IS NOT NULL) AS stopped_early
FROM k GROUP BY run_id
"""
