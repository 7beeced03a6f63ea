"""Feature, cleaning, climatology and baseline report jobs against DuckDB SQL."""

import pytest

from seastate.plans import baseline as B
from tests.oracle import assert_same_rows

CASES = [
    (B.prepare_features_job, B.PREPARE_FEATURES_SQL),
    (B.prepare_core_features_job, B.PREPARE_CORE_FEATURES_SQL),
    (B.temporal_split_job, B.TEMPORAL_SPLIT_SQL),
    (B.split_audit_job, B.SPLIT_AUDIT_SQL),
    (B.cell_climatology_job, B.CELL_CLIMATOLOGY_SQL),
    (B.global_climatology_job, B.GLOBAL_CLIMATOLOGY_SQL),
    (B.climatology_features_job, B.CLIMATOLOGY_FEATURES_SQL),
    (B.baseline_scores_job, B.BASELINE_SCORES_SQL),
    (B.baseline_mape_job, B.BASELINE_MAPE_SQL),
    (B.cell_error_map_job, B.CELL_ERROR_MAP_SQL),
    (B.regime_error_map_job, B.REGIME_ERROR_MAP_SQL),
    (B.regime_mape_job, B.REGIME_MAPE_SQL),
    (B.regression_metrics_job, B.REGRESSION_METRICS_SQL),
    (B.rasterize_cell_errors_job, B.RASTERIZE_CELL_ERRORS_SQL),
    (B.regime_error_rasters_job, B.REGIME_ERROR_RASTERS_SQL),
    (B.contour_bands_cell_error_job, B.CONTOUR_BANDS_CELL_ERROR_SQL),
    (B.cell_error_trend_job, B.CELL_ERROR_TREND_SQL),
    (B.regime_share_job, B.REGIME_SHARE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_streamed_feature_columns_sql(spark, sf001):
    assert_same_rows(B.features(spark, sf001, norms=False), sf001, B.STREAM_PREPARE_FEATURES_SQL)
