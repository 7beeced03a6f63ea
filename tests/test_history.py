"""Training-log reductions: SQL comparison and the early-stopping hand case."""

import datetime as dt

import pytest

from seastate.operators.history import early_stopping, latest_history
from seastate.plans import history as H
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (H.latest_training_history_job, H.LATEST_TRAINING_HISTORY_SQL),
    (H.select_best_epoch_job, H.SELECT_BEST_EPOCH_SQL),
])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_early_stopping_hand_case(spark):
    losses = [5.0, 4.0, 4.0, 4.5, 3.0]
    hist = spark.createDataFrame([(1, e + 1, v) for e, v in enumerate(losses)], "run_id long, epoch long, val_loss double")
    pat = spark.createDataFrame([(1, 2)], "run_id long, patience long")
    r = early_stopping(hist, pat).first()
    assert (r.stop_epoch, r.best_epoch, r.best_val_loss, r.stopped_early) == (4, 2, 4.0, True)


def test_latest_keeps_last_logged(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 1.0, 1.0, 2.0, 2.0, t0), (1, 1, 0.5, 0.5, 1.5, 1.5, t0 + dt.timedelta(hours=1)),
            (1, 2, float("nan"), 1.0, 1.0, 1.0, t0)]
    df = spark.createDataFrame(rows, "run_id long, epoch long, loss double, mae double, val_loss double, val_mae double, logged_at timestamp_ntz")
    from seastate.functions.physics import nan_to_null
    from pyspark.sql import functions as F
    df = df.withColumn("loss", nan_to_null("loss"))
    got = {r.epoch: r for r in latest_history(df).collect()}
    assert got[1].loss == 0.5 and got[2].loss is None
