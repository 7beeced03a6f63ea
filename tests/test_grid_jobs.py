"""Grid jobs against DuckDB SQL, and hand cases for flattening, reordering and snapping."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from seastate.plans import grid as P
from tests.oracle import assert_same_rows

CASES = [
    (P.flatten_slabs_job, P.FLATTEN_SLABS_SQL),
    (P.grid_axes_job, P.GRID_AXES_SQL),
    (P.validate_raw_grid_job, P.VALIDATE_RAW_GRID_SQL),
    (P.nearest_cell_lookup_job, P.NEAREST_CELL_LOOKUP_SQL),
    (P.extract_point_series_job, P.EXTRACT_POINT_SERIES_SQL),
    (P.export_time_frames_job, P.EXPORT_TIME_FRAMES_SQL),
    (P.point_features_job, P.POINT_FEATURES_SQL),
    (P.point_features_by_name_job, P.POINT_FEATURES_BY_NAME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def _slab(spark):
    # A made-up 2 x 3 slab for the test (not real wave data).
    nan = float("nan")
    vals = [[1.0, 2.0, 3.0], [4.0, nan, 6.0]]
    row = {"source_file": "a.nc", "time": dt.datetime(2019, 5, 15, 18), "latitude": [1.0, 0.0],
           "longitude": [10.0, 11.0, 12.0]}
    for v in ["swh", "u10", "v10", "pp1d", "mwd", "mdts", "mdww", "msqs", "mwd1", "mwd2", "mwd3"]:
        row[v] = vals
    schema = ("source_file string, time timestamp_ntz, latitude array<double>, longitude array<double>, "
              + ", ".join(f"{v} array<array<double>>" for v in
                          ["swh", "u10", "v10", "pp1d", "mwd", "mdts", "mdww", "msqs", "mwd1", "mwd2", "mwd3"]))
    return spark.createDataFrame([row], schema)


def test_named_helpers(spark):
    from seastate.operators.climatology import fill_climatology
    from seastate.operators.features import canonical_columns, encode_directions
    df = spark.createDataFrame([(None, 2.0), (1.0, None)], "Hs_mean_train double, Steepness_mean_train double")
    means = spark.createDataFrame([(4.0, 0.5, 1, 1)], "Hs_mean double, Steepness_mean double, n_hs long, n_steepness long")
    got = sorted(tuple(r) for r in fill_climatology(df, means).collect())
    assert got == [(1.0, 0.5), (4.0, 2.0)]
    raw = spark.createDataFrame([(0.0, 90.0, 360.0)], "swh double, mwd double, pp1d double")
    r = encode_directions(canonical_columns(raw), ["mwd", "Peak_period"]).first()
    assert r.Hs == 0.0 and abs(r.mwd_cos) < 1e-12 and abs(r.mwd_sin - 1) < 1e-12
    assert abs(r.Peak_period_cos - 1) < 1e-12 and abs(r.Peak_period_sin) < 1e-12


def test_point_features_by_name_keeps_named_sites_only(spark, sf0001, tmp_path):
    # Made-up request list for the test: one named site, one blank name, one without a name.
    root = str(tmp_path)
    spark.read.parquet(f"{sf0001}/sea_obs.parquet").write.parquet(f"{root}/sea_obs.parquet")
    cell = spark.read.parquet(f"{sf0001}/sea_obs.parquet").select("latitude", "longitude").first()
    pts = [(1, float(cell.latitude), float(cell.longitude), "north buoy"),
           (2, float(cell.latitude), float(cell.longitude), "  "),
           (3, float(cell.latitude), float(cell.longitude), None)]
    spark.createDataFrame(pts, "point_id long, latitude double, longitude double, name string").write.parquet(
        f"{root}/query_points.parquet")
    got = P.point_features_by_name_job(spark, root)
    every = P.point_features_job(spark, root)
    assert {r.point_id for r in got.select("point_id").distinct().collect()} == {1}
    assert got.count() == every.where("point_id = 1").count() > 0
    assert {r.name for r in got.select("name").distinct().collect()} == {"north buoy"}
