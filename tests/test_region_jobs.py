"""Saved networks in another region and side by side, each against plain NumPy or the single jobs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seastate.operators.gradient import descend, summed_gradients
from seastate.operators.network import backward, forward, init_network
from seastate.plans import compare, model, region
from seastate.sources.model_store import ModelNotFoundError
from seastate.sources.tables import read_run_settings, run_settings


def test_region_without_a_model_fails(spark, sf001):
    with pytest.raises(ModelNotFoundError, match="101"):
        region.predict_new_region_job(spark, sf001, run_id=101)


def test_gradient_steps_match_numpy_however_rows_are_dealt(spark):
    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(300, 3)), rng.normal(size=300)
    rows = spark.createDataFrame([(a.tolist(), float(b), i % 3 > 0) for i, (a, b) in enumerate(zip(x, y))], "x array<double>, _y double, fit boolean")
    net, fit = init_network(3, [4], 5, 2), np.arange(300) % 3 > 0
    predicted, cache = forward(net, x[fit], keep=True)
    want = np.concatenate([g.ravel() for g in backward(net, cache, 2 * (predicted - y[fit]))[0]])
    for parts in (1, 7):
        got, errors = summed_gradients(rows.repartition(parts), net, "fit")
        assert np.allclose(got, want) and errors[True] == (pytest.approx(((predicted - y[fit]) ** 2).sum()), 200) and errors[False][1] == 100
    log = []
    descend(rows, net, 3, "fit", lr=0.01, each=lambda *step: log.append(step))
    assert [step[0] for step in log] == [0, 1, 2, 3] and log[3][1] < log[0][1]
    log.clear()
    descend(rows, net, 3, "false", each=lambda *step: log.append(step))
    assert len(log) == 1 and log[0][1] is None


def test_adapted_model_improves_and_starts_as_saved(spark, sf001):
    log = region.adapt_model_to_region_job(spark, sf001, steps=4).orderBy("step").collect()
    assert [r.step for r in log] == list(range(5)) and log[-1].mse_train < log[0].mse_train


def test_compared_runs_match_their_own_scores(spark, sf001):
    got = {r.run_id: r for r in compare.compare_saved_runs_job(spark, sf001).collect()}
    own = {r: model.batch_predict_job(spark, sf001, r) for r in got}
    assert {r: got[r].n_own for r in got} == {r: own[r].count() for r in got}
    assert len(got) == len([r for r in read_run_settings(spark, sf001) if r.run_id != 101]) and sorted(r.rank for r in got.values()) == [1, 2, 3, 4]
    shared = None
    for r in got:
        scores = model.model_scored(spark, sf001, r).where("y_pred IS NOT NULL").select("Time", "latitude", "longitude", "error", F.abs(F.col("y_true") - F.col("y_pred")).alias("miss"))
        keys = scores.select("Time", "latitude", "longitude")
        shared = keys if shared is None else shared.intersect(keys)
        got[r] = (got[r], scores)
    for r, scores in got.values():
        want = scores.join(shared, ["Time", "latitude", "longitude"]).agg(F.avg("error").alias("mape"), F.avg("miss").alias("mae"), F.count("*").alias("n")).first()
        assert (r.mape, r.mae, r.n_common) == (pytest.approx(want.mape), pytest.approx(want.mae), want.n)


def test_ranges_hold_the_wanted_share_of_validation_rows(spark, sf001):
    got = compare.wave_height_ranges_job(spark, sf001)
    assert got.count() == model.batch_predict_job(spark, sf001).count()
    s = run_settings(spark, sf001, 102)
    net = model.saved_network(spark, sf001, s)
    inputs = model.model_inputs(spark, sf001, s, model.saved_stats(net, s))
    rows = model.predict(model.with_validation_roles(inputs, s).where("role = 'validate'"), net)
    misses = np.sort([r.m for r in rows.select(F.abs(F.col("_y") - F.col("y_pred")).alias("m")).collect()])
    width = misses[-(-9 * (len(misses) + 1) // 10) - 1]
    for r in got.join(model.model_scored(spark, sf001), ["Time", "latitude", "longitude"]).limit(200).collect():
        scale = r.Hs_pred / r.y_pred
        assert (r.Hs_high - r.Hs_pred) / scale == pytest.approx(width, rel=1e-6) and r.covered == (abs(r.y_true - r.y_pred) <= width)
