"""Saved-network jobs against a relational DuckDB evaluation of the same weights,
plus gradient and attribution laws of the numpy network."""

import numpy as np
import pytest

from seastate.operators.network import backward, forward, init_network, integrated_gradients
from seastate.plans import model as MD
from tests.oracle import assert_same_rows

CASES = [
    (MD.batch_predict_job, MD.BATCH_PREDICT_SQL),
    (MD.model_scores_job, MD.MODEL_SCORES_SQL),
    (MD.model_mape_job, MD.MODEL_MAPE_SQL),
    (MD.model_cell_error_map_job, MD.MODEL_CELL_ERROR_MAP_SQL),
    (MD.model_regime_error_map_job, MD.MODEL_REGIME_ERROR_MAP_SQL),
    (MD.model_regime_mape_job, MD.MODEL_REGIME_MAPE_SQL),
    (MD.model_error_rasters_job, MD.MODEL_ERROR_RASTERS_SQL),
    (MD.model_contour_bands_job, MD.MODEL_CONTOUR_BANDS_SQL),
    (MD.model_skill_map_job, MD.MODEL_SKILL_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, rel=1e-7)


def test_gradients_match_finite_differences():
    net = init_network(3, [4, 5], 6, seed=3)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 3))
    y, cache = forward(net, x, keep=True)
    gp, gx = backward(net, cache, np.ones(len(x)))
    eps = 1e-6
    for f in range(3):
        xp, xm = x.copy(), x.copy()
        xp[:, f] += eps
        xm[:, f] -= eps
        num = (forward(net, xp) - forward(net, xm)) / (2 * eps)
        assert np.allclose(num, gx[:, f], atol=1e-5)
    flat = net.flat()
    g = np.concatenate([p.ravel() for p in gp])
    for k in rng.choice(len(flat), 15, replace=False):
        fp, fm = flat.copy(), flat.copy()
        fp[k] += eps
        fm[k] -= eps
        num = (forward(net.unflat(fp), x).sum() - forward(net.unflat(fm), x).sum()) / (2 * eps)
        assert abs(num - g[k]) < 1e-4 * max(1, abs(num))


def test_attributions_sum_to_output_difference():
    net = init_network(4, [8, 8], 8, seed=5)
    x = np.random.default_rng(1).normal(size=(5, 4))
    att = integrated_gradients(net, x, steps=400)
    diff = forward(net, x) - forward(net, np.zeros_like(x))
    assert np.allclose(att.sum(1), diff, rtol=2e-2, atol=2e-3)


def test_missing_model_fails_clearly(spark, sf001):
    from seastate.sources.model_store import ModelNotFoundError
    with pytest.raises(ModelNotFoundError, match="101"):
        MD.batch_predict_job(spark, sf001, run_id=101)


def test_attributions_and_importance(spark, sf001):
    att = MD.explain_attributions_job(spark, sf001)
    rows = att.collect()
    feats = {r.feature for r in rows}
    assert len(feats) == 21
    imp = MD.feature_importance_job(spark, sf001).collect()
    assert sorted(r.rank for r in imp) == list(range(1, 22))
