"""Dates, times and frame names don't depend on the time zone of the driver or the session."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from seastate.functions.physics import frame_label
from seastate.operators.cleaning import midnight
from seastate.sources.feature_csv import load_feature_csv
from seastate.schema import FULL_COLUMNS


@pytest.fixture(params=["UTC", "America/Sao_Paulo"])
def zone(request, spark, monkeypatch):
    monkeypatch.setenv("TZ", request.param)
    time.tzset()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)
    monkeypatch.undo()
    time.tzset()


def test_midnight_and_frame_names(spark, zone):
    # On this date clocks in Sao Paulo went from midnight to one o'clock.
    row = spark.range(1).select(
        midnight(dt.date(2018, 11, 4)).cast("string").alias("midnight"),
        frame_label(F.lit("2018-11-04 00:00:00").cast("timestamp_ntz")).alias("frame")).first()
    assert tuple(row) == ("2018-11-04 00:00:00", "variable_2018-11-04_00:00:00")


def test_headers_lose_all_white_space_and_must_exist(spark):
    header = ",".join(f"\t{c} " for c in FULL_COLUMNS)
    line = ",".join(["2020-01-02 03:04:05", *["1.5"] * (len(FULL_COLUMNS) - 1)])
    rows = [("a", 1, header), ("a", 2, line)]
    schema = "file_name string, line_no long, line string"
    good, bad = load_feature_csv(spark.createDataFrame(rows, schema))
    assert good.count() == 1 and bad.count() == 0 and good.first().Hs == 1.5
    with pytest.raises(ValueError, match="no header line in 1 files: b"):
        load_feature_csv(spark.createDataFrame([*rows, ("b", 2, line)], schema))
