"""Plan properties that matter at scale, read from the executed adaptive plan."""

from pyspark.sql import functions as F

from seastate.operators import climatology as clim
from seastate.plans import baseline as B
from seastate.plans import modelprep as MP
from seastate.sources.tables import run_settings


def final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("Initial Plan")[0]


def test_multi_run_job_reads_the_raw_grid_once(spark, sf0001):
    # Rows and per-cell climatology share one scan and one de-duplication shuffle.
    plan = final_plan(MP.standardize_fit_job(spark, sf0001))
    assert plan.count("FileScan parquet [time") == 1
    assert "ReusedExchange" in plan


def test_climatology_has_no_single_task_window(spark, sf0001):
    rows = B.split_rows(spark, sf0001, B.DEFAULT_SETTINGS)
    plan = final_plan(clim.cell_climatology(rows))
    assert "Window" not in plan


def test_null_key_gets_no_climatology(spark):
    rows = spark.createDataFrame(
        [(1.0, 2.0, "train", 1.0, 0.1), (None, 2.0, "train", 3.0, 0.3)],
        "latitude double, longitude double, split string, Hs double, Steepness double",
    )
    got = clim.with_climatology(rows).orderBy(F.col("latitude").asc_nulls_last()).collect()
    assert got[0].Hs_mean_train == 1.0
    assert got[1].Hs_mean_train is None and got[1].Steepness_mean_train is None


def test_held_out_jobs_push_the_test_start_to_the_scan(spark, sf0001):
    s = run_settings(spark, sf0001, B.DEFAULT_RUN)
    plan = B.baseline_scores_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert f"GreaterThanOrEqual(time,{s.test_start.isoformat()}" in plan
    assert f"GreaterThanOrEqual(time,{s.train_start.isoformat()}" in plan
