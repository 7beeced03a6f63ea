"""Feature CSV loading and export against DuckDB SQL, plus file-level checks."""

import glob
import os

import pytest
from seastate.sources.feature_csv import load_feature_csv


def _lines(spark, rows):
    # Made-up CSV lines for the test, including deliberately broken times.
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_header_trim_and_missing_column(spark):
    good = _lines(spark, [("a.csv", 1, "Time,latitude,longitude, Hs ,Steepness,Wave_age,y,u10_mod"),
                          ("a.csv", 2, "2022-12-31 00:00:00,1,2,3,nan,,5,6"),
                          ("a.csv", 3, "2022-02-30 00:00:00,1,2,3,4,5,5,6"),
                          ("a.csv", 4, "x,1,2,3,4,5,5,6"),
                          ("a.csv", 5, ",1,2,3,4,5,5,6")])
    rows, bad = load_feature_csv(good)
    got = rows.collect()
    assert len(got) == 1 and got[0].Hs == 3.0 and got[0].Steepness is None and got[0].Wave_age is None
    assert sorted(r.line_no for r in bad.collect()) == [3, 4, 5]
    lacking = _lines(spark, [("b.csv", 1, "Time,latitude,longitude, Hs ,Steepness,y,u10_mod"),
                             ("b.csv", 2, "2022-12-31 00:00:00,1,2,3,4,5,6")])
    with pytest.raises(ValueError, match="Wave_age"):
        load_feature_csv(lacking)
