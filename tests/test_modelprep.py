"""Scaler, input vectors, validation cut, thresholds and samples."""

import pytest
from pyspark.sql import functions as F

from seastate.operators.sampling import exact_quantiles, ordered_cut, seeded_top_k
from seastate.plans import modelprep as M
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (M.standardize_fit_job, M.STANDARDIZE_FIT_SQL),
    (M.assemble_model_inputs_job, M.ASSEMBLE_MODEL_INPUTS_SQL),
    (M.validation_split_job, M.VALIDATION_SPLIT_SQL),
    (M.stratum_thresholds_job, M.STRATUM_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, job, sql, which):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), root, sql)


def test_approx_thresholds_within_rank_bound(spark, sf001):
    exact = {r.run_id: r for r in M.stratum_thresholds_job(spark, sf001).collect()}
    approx = {r.run_id: r for r in M.approx_stratum_thresholds_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.fallback == e.fallback
        if not e.fallback:
            assert (a.wa_y, a.wa_o) == (e.wa_y, e.wa_o)
        else:
            assert abs(a.wa_y - e.wa_y) < 0.05 * max(1.0, abs(e.wa_y))


def test_exact_quantiles_hand_cases(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]] + [(None,)], "v double")
    assert exact_quantiles(df, "v", {(): [0.35, 0.65]})[()] == pytest.approx([2.05, 2.95])
    big = spark.range(0, 50_001).select((F.col("id") * 0.5).alias("v"))
    got = exact_quantiles(big, "v", {(): [0.35, 0.65]}, accuracy=100)[()]
    assert got == pytest.approx([0.35 * 50_000 * 0.5, 0.65 * 50_000 * 0.5])
    same = spark.range(0, 5000).select(F.lit(3.0).alias("v"))
    assert exact_quantiles(same, "v", {(): [0.35]}, accuracy=100)[()] == [3.0]


def test_seeded_top_k_exact_and_partition_independent(spark):
    df = spark.range(0, 20_000).select(F.col("id"), (F.col("id") % 3).alias("g"))
    quotas = {(0,): 100, (1,): 5000, (2,): 10_000}
    a = seeded_top_k(df, 7, ["id"], quotas, ["g"])
    b = seeded_top_k(df.repartition(13), 7, ["id"], quotas, ["g"])
    ga = {(r.g, r.id) for r in a.collect()}
    gb = {(r.g, r.id) for r in b.collect()}
    assert ga == gb
    counts = {g: sum(1 for x in ga if x[0] == g) for g in (0, 1, 2)}
    assert counts == {0: 100, 1: 5000, 2: 6666}


def test_ordered_cut_counts(spark):
    df = spark.range(0, 11).select(F.col("id").cast("double").alias("k"))
    got = {r.k: r.role for r in ordered_cut(df, ["k"], 0.8, partitions=3).collect()}
    assert [got[float(i)] for i in range(11)] == ["fit"] * 8 + ["validate"] * 3


def test_stratified_sample_properties(spark, sf001):
    got = M.stratified_sample_job(spark, sf001)
    rows = got.collect()
    keys = [(r.run_id, r.Time, r.latitude, r.longitude) for r in rows]
    assert len(rows) > 0
    runs = {r.run_id: r for r in M.read_run_settings(spark, sf001) if r.use_sampling}
    for rid, s in runs.items():
        per = [r for r in rows if r.run_id == rid]
        by = {st: sum(1 for r in per if r.stratum == st) for st in ("young", "mid", "old")}
        assert by["young"] <= int(0.3 * s.n_samples) and by["mid"] <= int(0.4 * s.n_samples)
    again = {(r.run_id, r.Time, r.latitude, r.longitude) for r in M.stratified_sample_job(spark, sf001).collect()}
    assert again == set(keys)


def test_exact_sample_sizes(spark, sf001):
    rows = M.exact_sample_job(spark, sf001).collect()
    runs = M.read_run_settings(spark, sf001)
    for r in runs:
        n = sum(1 for x in rows if x.run_id == r.run_id)
        assert 0 < n <= r.explain_rows


def test_exact_quantiles_with_heavy_ties(spark):
    df = spark.createDataFrame([(v,) for v in [1.0] * 200 + [2.0] * 200 + [None]], "v double")
    got = exact_quantiles(df, "v", {(): [0.0, 0.35, 0.5, 0.65, 1.0]}, accuracy=10)[()]
    assert got == [1.0, 1.0, 1.5, 2.0, 2.0]


def test_sample_of_equal_rows_is_full(spark):
    df = spark.range(5000).selectExpr("1 AS g", "7 AS k", "id")
    assert seeded_top_k(df, 3, ["k"], {(1,): 100}, ["g"]).count() == 100
