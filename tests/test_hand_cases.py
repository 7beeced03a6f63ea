"""Hand-worked cases for formulas, filters, splits, climatology, thresholds, scaling and reports."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from seastate.functions import physics as P
from seastate.operators import climatology as C
from seastate.operators import reports as R
from seastate.operators.cleaning import calm_wind_filter, parse_time, regime, temporal_split
from seastate.operators.features import coordinate_bounds, normalize_coordinates
from seastate.operators.sampling import exact_quantiles
from seastate.operators.scaling import fit_scaler
from seastate.plans.baseline import DEFAULT_SETTINGS


def test_wind_and_wave_formulas(spark):
    df = spark.createDataFrame([(3.0, 4.0, 2.0, 10.0), (0.0, 0.0, 2.0, 10.0)], "u double, v double, hs double, tp double")
    s = P.wind_speed("u", "v")
    cos, sin = P.wind_direction("u", "v", s)
    n = P.wind_length_scale(s)
    pn = P.dimensionless_period("tp", s)
    rows = df.select(s.alias("s"), cos.alias("c"), sin.alias("n"), n.alias("u10_n"), pn.alias("pn"),
                     P.wave_age(pn).alias("wa"), P.dimensionless_height("hs", n).alias("y"),
                     P.wavelength("tp").alias("L"), P.steepness("hs", P.wavelength("tp")).alias("st")).collect()
    a, calm = rows
    assert a.s == 5 and a.c == pytest.approx(0.59999988) and a.n == pytest.approx(0.79999984)
    assert a.u10_n == pytest.approx(2.548420, abs=1e-6) and a.pn == pytest.approx(19.619996, abs=1e-6)
    assert a.wa == pytest.approx(3.122619, abs=1e-6) and a.y == pytest.approx(0.784800, abs=1e-6)
    assert a.L == pytest.approx(156.130999, abs=1e-6) and a.st == pytest.approx(0.012810, abs=1e-6)
    assert (calm.c, calm.n) == (0.0, 0.0) and calm.pn == pytest.approx(9.81e7) and calm.y == pytest.approx(2e6)


def test_direction_encoding(spark):
    df = spark.createDataFrame([(0.0,), (90.0,), (360.0,)], "d double")
    got = [(r.c, r.s) for r in df.select(P.direction_cos("d").alias("c"), P.direction_sin("d").alias("s")).collect()]
    for (c, s), (ec, es) in zip(got, [(1, 0), (0, 1), (1, 0)]):
        assert abs(c - ec) < 1e-12 and abs(s - es) < 1e-12


def test_relative_error_and_mape(spark):
    df = spark.createDataFrame([(2.0, 1.0), (4.0, 5.0), (0.0, 0.0), (0.0, 0.001)], "t double, p double")
    errs = [r.e for r in df.select(P.relative_error("t", "p").alias("e")).collect()]
    assert errs[:3] == [50.0, 25.0, 0.0] and errs[3] == pytest.approx(100_000)
    scored = df.limit(3).withColumn("error", P.relative_error("t", "p"))
    assert R.mape(scored).first().mape == pytest.approx(25.0)


def test_calm_filter_and_time_parse(spark):
    df = spark.createDataFrame([(0.999,), (1.0,), (float("nan"),), (None,)], "u10_mod double")
    kept = calm_wind_filter(df.select(P.nan_to_null("u10_mod").alias("u10_mod")), 1.0).collect()
    assert [r.u10_mod for r in kept] == [1.0]
    t = spark.createDataFrame([("2022-12-31 00:00:00",), ("2022-02-30 00:00:00",), ("x",), ("",)], "s string")
    got = [r.t for r in t.select(parse_time("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2022, 12, 31) and got[1:] == [None, None, None]


def test_temporal_split_boundaries(spark):
    times = [dt.datetime(2017, 12, 31, 23), dt.datetime(2018, 1, 1), dt.datetime(2022, 12, 30, 23), dt.datetime(2022, 12, 31)]
    df = spark.createDataFrame([(t, 5.0) for t in times], "Time timestamp_ntz, u10_mod double")
    got = {r.Time: r.split for r in temporal_split(df, DEFAULT_SETTINGS).collect()}
    assert times[0] not in got and got[times[1]] == "train" and got[times[2]] == "train" and got[times[3]] == "test"


def test_regimes(spark):
    df = spark.createDataFrame([(1.3,), (1.5,), (2.0,), (2.1,), (None,)], "w double")
    assert [r.g for r in df.select(regime("w").alias("g")).collect()] == ["Wind Sea", None, None, "Swell", None]


def test_coordinate_norms(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "latitude double, longitude double")
    got = sorted((r.lat_norm, r.lon_norm) for r in normalize_coordinates(df, coordinate_bounds(df)).collect())
    assert got[0] == (0.0, 0.0) and got[1][0] == pytest.approx(0.9999999) and got[1][1] == 0.0


def test_climatology_fallback_is_mean_of_rows(spark):
    rows = [("a", "train", 1.0), ("a", "train", 3.0), ("b", "train", 8.0), ("c", "train", None), ("d", "test", 5.0)]
    df = spark.createDataFrame([(ord(c) * 1.0, 0.0, s, h, h) for c, s, h in rows],
                               "latitude double, longitude double, split string, Hs double, Steepness double")
    got = {chr(int(r.latitude)): r.Hs_mean_train for r in C.cell_climatology(df).collect()}
    assert got == {"a": 2.0, "b": 8.0, "c": 4.0, "d": 4.0}


def test_threshold_quantiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "Wave_age double")
    q = exact_quantiles(df, "Wave_age", {(): [0.35, 0.65]})[()]
    assert q == pytest.approx([2.05, 2.95])


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = fit_scaler(df, ["x"]).first()
    assert r.mean == 2.5 and r.scale == pytest.approx(1.118034, abs=1e-6)
    assert (5 - r.mean) / r.scale == pytest.approx(2.236068, abs=1e-6)
    c = fit_scaler(spark.createDataFrame([(7.0,), (7.0,)], "x double"), ["x"]).first()
    assert c.scale == 1.0 and (9 - c.mean) / c.scale == 2.0


def test_error_means_and_metrics(spark):
    df = spark.createDataFrame([(0.0, 0.0, 2.0, 1.0), (0.0, 0.0, 4.0, 5.0)], "latitude double, longitude double, y_true double, y_pred double")
    scored = df.withColumn("error", P.relative_error("y_true", "y_pred")).withColumn("split", F.lit("test"))
    cell = R.cell_error_map(scored).first()
    assert (cell.y_true, cell.y_pred, cell.error) == (3.0, 3.0, 37.5)
    m = {r.split: r for r in R.regression_metrics(scored, "split", ["train", "test"], "y_true", "y_pred").collect()}
    assert (m["test"].mse, m["test"].mae, m["test"].n) == (1.0, 1.0, 2)
    assert m["train"].mse is None and m["train"].n == 0


def test_bands(spark):
    df = spark.createDataFrame([(0, 0.0), (1, 5.0), (2, 10.0), (3, None)], "k long, v double")
    got = {r.k: r.band_v for r in R.contour_bands(df, ["v"], 10, keys=["k"]).collect()}
    assert got == {0: 1, 1: 6, 2: 10, 3: None}
    const = spark.createDataFrame([(0, 3.0), (1, 3.0)], "k long, v double")
    assert {r.band_v for r in R.contour_bands(const, ["v"], 10, keys=["k"]).collect()} == {1}


def test_core_run_settings_round_trip():
    s = replace(DEFAULT_SETTINGS, run_id=9)
    assert s.min_speed == 1.0 and s.test_start == dt.date(2022, 12, 31)
