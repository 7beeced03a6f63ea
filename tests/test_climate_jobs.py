"""Storms, return heights, the monthly atlas and the drift report against DuckDB SQL and hand-worked cases."""

import datetime as dt

import pytest

from seastate.operators.ranking import greatest_distances, group_quantiles
from seastate.operators.storms import exceedances, greatest_heights, storm_events
from seastate.plans import climate as C
from tests.oracle import assert_same_rows

CASES = [
    (C.storm_events_job, C.STORM_EVENTS_SQL), (C.return_wave_heights_job, C.RETURN_WAVE_HEIGHTS_SQL),
    (C.monthly_wave_atlas_job, C.MONTHLY_WAVE_ATLAS_SQL), (C.feature_drift_report_job, C.FEATURE_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql, rel=1e-7)


def test_storms_join_across_months_and_split_after_the_gap(spark):
    start = dt.datetime(2020, 1, 30)
    hours = {0: 9.0, 48: 8.0, 96: 9.0, 145: 7.0}  # 48 hours apart, across the turn of a month, then 49
    rows = [(start + dt.timedelta(hours=h), 1.0, 2.0, hs) for h, hs in hours.items()] * 2  # delivered twice
    rows += [(start - dt.timedelta(days=10, hours=h), 1.0, 2.0, 1.0) for h in range(96)]
    obs = spark.createDataFrame(rows, "time timestamp_ntz, latitude double, longitude double, swh double")
    got = storm_events(exceedances(spark, greatest_heights(obs))).orderBy("start_time").collect()
    assert [(r.start_time, r.end_time, r.peak_time, r.peak_hs, r.n_times, r.threshold) for r in got] == [
        (start, start + dt.timedelta(hours=96), start, 9.0, 3, 1.0),
        (start + dt.timedelta(hours=145), start + dt.timedelta(hours=145), start + dt.timedelta(hours=145), 7.0, 1, 1.0)]


def test_quantiles_and_distances_with_heavy_ties(spark):
    rows = spark.createDataFrame([("a", 1.0)] * 900 + [("a", float(i)) for i in range(2, 102)] + [(None, 5.0), (None, None)], "g string, v double")
    got = {r.g: (r.half, r.high) for r in group_quantiles(spark, rows, ["g"], "v", {"half": 0.5, "high": 0.95}).collect() if r.half}
    assert got["a"] == (1.0, pytest.approx(51.05))
    counts = spark.createDataFrame([(1, 0.0, 5, 0), (1, 1.0, 5, 5), (1, 2.0, 0, 5), (2, 0.0, 3, 0), (3, 0.0, 3, 1), (3, 9.0, 3, 1)], "g int, v double, n_a long, n_b long")
    assert {r.g: r.distance for r in greatest_distances(spark, counts, "g", "v").collect()} == {1: 0.5, 2: None, 3: 0.0}
