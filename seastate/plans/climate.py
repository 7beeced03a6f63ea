"""Wave climate jobs: storms and return heights by cell, the monthly atlas, and drift of model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.operators.cleaning import TEST, TRAIN
from seastate.operators.ranking import greatest_distances, group_quantiles
from seastate.operators.storms import exceedances, greatest_heights, storm_events
from seastate.plans import sqlparts as sq
from seastate.plans.baseline import DEFAULT_RUN, features
from seastate.plans.modelprep import DEFAULT_FEATURES, check_run_features, run_rows
from seastate.schema import CELL
from seastate.session import write_table
from seastate.sources.tables import read_sea_obs, run_settings

RETURN_YEARS = (1, 10, 50, 100)


def storm_events_job(spark: SparkSession, root: str) -> DataFrame:
    """The storms of every grid cell, with start, end, peak and the cell's threshold."""
    return storm_events(exceedances(spark, greatest_heights(read_sea_obs(spark, root, ["time", *CELL, "swh"]))))


def return_wave_heights_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cell: the storm wave height reached once in 1, 10, 50 and 100 years on average.

    A generalized Pareto distribution is fitted to the storms' peaks above the threshold by
    probability-weighted moments. NULL for a single storm, for equal peaks, and for periods in which
    less than one storm is expected.
    """
    heights = write_table(spark, greatest_heights(read_sea_obs(spark, root, ["time", *CELL, "swh"])), "wave-heights")
    storms = storm_events(exceedances(spark, heights))
    seconds = (F.unix_micros(F.max("time").cast("timestamp")) - F.unix_micros(F.min("time").cast("timestamp"))) / 1e6
    spans = heights.groupBy(*CELL).agg((seconds / 86400 / 365.25).alias("years"))
    ranked = storms.select(*CELL, "threshold", (F.col("peak_hs") - F.col("threshold")).alias("x")).groupBy(*CELL, "threshold").agg(
        F.array_sort(F.collect_list("x")).alias("x"))  # a cell's storms are at least two days apart, so there are few
    n = F.size("x").cast("bigint")
    weighted = F.aggregate(F.transform("x", lambda x, j: x * j), F.lit(0.0), lambda a, v: a + v)
    fit = ranked.select(
        *CELL, "threshold", n.alias("n"), (F.element_at("x", 1) == F.element_at("x", -1)).alias("equal"),
        (F.aggregate("x", F.lit(0.0), lambda a, v: a + v) / n).alias("b"), (weighted / n / F.nullif(n - 1, F.lit(0))).alias("c"))
    fit = fit.withColumn("k", F.try_divide(F.col("b"), 2 * F.col("c") - F.col("b")) - 2).withColumn("s", (1 + F.col("k")) * F.col("b"))
    rows = fit.join(spans, CELL).withColumn("period", F.explode(F.array(*[F.lit(y).cast("bigint") for y in RETURN_YEARS])))
    r = F.try_divide(F.col("period") * F.col("n"), F.col("years"))
    height = F.col("threshold") + F.when(F.col("k") == 0, F.col("s") * F.log(r)).otherwise(
        F.col("s") * F.try_divide(1 - F.pow(r, -F.col("k")), F.col("k")))
    return rows.select(*CELL, "period", F.col("n").alias("n_storms"), F.when((F.col("n") > 1) & ~F.col("equal") & (r >= 1), height).alias("return_hs"))


def monthly_wave_atlas_job(spark: SparkSession, root: str) -> DataFrame:
    """Per cell and calendar month: typical and extreme wave heights, mean period and direction."""
    month = F.month("Time").cast("bigint").alias("month")
    rows = write_table(spark, features(spark, root, norms=False).select(*CELL, month, "Hs", "Peak_period", "mwd_cos", "mwd_sin"), "atlas-rows")
    key = [*CELL, "month"]
    means = rows.groupBy(*key).agg(
        F.count("Hs").alias("n"), F.avg("Hs").alias("hs_mean"), F.max("Hs").alias("hs_max"), F.avg("Peak_period").alias("tp_mean"),
        F.avg("mwd_cos").alias("dir_cos"), F.avg("mwd_sin").alias("dir_sin"))
    quantiles = group_quantiles(spark, rows, key, "Hs", {"hs_p50": 0.5, "hs_p90": 0.9, "hs_p99": 0.99})
    return means.join(quantiles, key, "left").select(*key, "n", "hs_mean", "hs_p50", "hs_p90", "hs_p99", "hs_max", "tp_mean", "dir_cos", "dir_sin")


def feature_drift_report_job(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    """Per model input and target: how differently it is distributed in training and in the held-out period.

    ``distance`` is 0 for equal distributions and 1 for ranges that don't overlap.
    """
    s = run_settings(spark, root, run_id)
    check_run_features(s, "full")
    names = list(dict.fromkeys([*s.features, s.target]))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.col(f).cast("double").alias("value")) for i, f in enumerate(names)])
    side = lambda x: F.count_if(F.col("split") == x)
    counts = write_table(
        spark, run_rows(spark, root, s).select("split", F.inline(pairs)).groupBy("i", "value")
        .agg(side(TRAIN).alias("n_a"), side(TEST).alias("n_b")), "value-counts")
    known = F.col("value").isNotNull()

    def column(c: str, name: str) -> list:
        n, every = F.sum(F.when(known, F.col(c)).otherwise(0)), F.sum(c)
        return [n.alias(f"n_{name}"), F.try_divide(every - n, every).alias(f"missing_{name}"),
                F.try_divide(F.sum(F.col("value") * F.col(c)), n).alias(f"mean_{name}")]

    sums = counts.groupBy("i").agg(*column("n_a", "train"), *column("n_b", "test"))
    labels = F.broadcast(spark.createDataFrame(list(enumerate(names)), "i int, feature string"))  # one row for each input
    return labels.join(sums, "i", "left").join(greatest_distances(spark, counts.where(known), "i", "value"), "i", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_train", "n_test")],
        "missing_train", "missing_test", "mean_train", "mean_test", "distance")


# ---- reference SQL (DuckDB) ------------------------------------------------

_STORMS = sq.with_ctes(sq.OBS_CTE) + """,
heights AS (SELECT latitude, longitude, time, max(swh) AS hs FROM obs WHERE swh IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY hs) AS k,
                  count(*) OVER (PARTITION BY latitude, longitude) AS m FROM heights),
thresholds AS (SELECT latitude, longitude, hs AS threshold FROM ranked WHERE k = (95 * m + 99) // 100),
above AS (SELECT * FROM heights JOIN thresholds USING (latitude, longitude) WHERE hs > threshold),
gaps AS (SELECT *, CASE WHEN time > lag(time) OVER w + INTERVAL 48 HOUR THEN 1 ELSE 0 END AS opens
         FROM above WINDOW w AS (PARTITION BY latitude, longitude ORDER BY time)),
spells AS (SELECT *, sum(opens) OVER (PARTITION BY latitude, longitude ORDER BY time) AS spell FROM gaps),
storms AS (SELECT latitude, longitude, min(time) AS start_time, max(time) AS end_time, arg_min(time, (-hs, time)) AS peak_time,
                  max(hs) AS peak_hs, count(*) AS n_times, min(threshold) AS threshold
           FROM spells GROUP BY latitude, longitude, spell)
"""

STORM_EVENTS_SQL = _STORMS + "SELECT * FROM storms"

RETURN_WAVE_HEIGHTS_SQL = _STORMS + """,
spans AS (SELECT latitude, longitude, epoch(max(time) - min(time)) / 86400 / 365.25 AS years FROM heights GROUP BY ALL),
x AS (SELECT latitude, longitude, threshold, peak_hs - threshold AS x,
             row_number() OVER (PARTITION BY latitude, longitude ORDER BY peak_hs) AS j,
             count(*) OVER (PARTITION BY latitude, longitude) AS n FROM storms),
moments AS (SELECT latitude, longitude, threshold, n, min(x) = max(x) AS equal, avg(x) AS b,
                   avg(x * (j - 1) / nullif(n - 1, 0)) AS c FROM x GROUP BY latitude, longitude, threshold, n),
fit AS (SELECT *, b / (2 * c - b) - 2 AS k FROM moments),
r AS (SELECT *, (1 + k) * b AS s, period * n / years AS r FROM fit JOIN spans USING (latitude, longitude), (VALUES (1), (10), (50), (100)) t(period))
SELECT latitude, longitude, CAST(period AS BIGINT) AS period, n AS n_storms,
       CASE WHEN n = 1 OR equal OR r < 1 THEN NULL WHEN k = 0 THEN threshold + s * ln(r)
            ELSE threshold + s * (1 - pow(r, -k)) / k END AS return_hs
FROM r
"""

MONTHLY_WAVE_ATLAS_SQL = sq.with_ctes(sq.OBS_CTE, sq.FEATURES_CTE) + """
SELECT latitude, longitude, CAST(month("Time") AS BIGINT) AS month, count("Hs") AS n, avg("Hs") AS hs_mean,
       quantile_cont("Hs", 0.5) AS hs_p50, quantile_cont("Hs", 0.9) AS hs_p90, quantile_cont("Hs", 0.99) AS hs_p99,
       max("Hs") AS hs_max, avg("Peak_period") AS tp_mean, avg(mwd_cos) AS dir_cos, avg(mwd_sin) AS dir_sin
FROM features GROUP BY ALL
"""


def _drift_sql(names: list[str]) -> str:
    values = " UNION ALL ".join(f"SELECT '{n}' AS feature, split, CAST(\"{n}\" AS DOUBLE) AS v FROM clim_rows" for n in names)
    return sq.climatology_base(DEFAULT_RUN) + f""",
vals AS ({values}),
sizes AS (SELECT feature, count(v) FILTER (WHERE split = 'train') AS n_train, count(v) FILTER (WHERE split = 'test') AS n_test,
                 avg(CAST(v IS NULL AS INT)) FILTER (WHERE split = 'train') AS missing_train,
                 avg(CAST(v IS NULL AS INT)) FILTER (WHERE split = 'test') AS missing_test,
                 avg(v) FILTER (WHERE split = 'train') AS mean_train, avg(v) FILTER (WHERE split = 'test') AS mean_test
          FROM vals GROUP BY feature),
steps AS (SELECT feature, v, sum(count(*) FILTER (WHERE split = 'train')) OVER w AS a, sum(count(*) FILTER (WHERE split = 'test')) OVER w AS b
          FROM vals WHERE v IS NOT NULL GROUP BY feature, v WINDOW w AS (PARTITION BY feature ORDER BY v)),
far AS (SELECT feature, max(abs(a / n_train - b / n_test)) AS distance FROM steps JOIN sizes USING (feature) GROUP BY feature)
SELECT feature, n_train, n_test, missing_train, missing_test, mean_train, mean_test,
       CASE WHEN n_train > 0 AND n_test > 0 THEN distance END AS distance
FROM sizes LEFT JOIN far USING (feature)
"""


FEATURE_DRIFT_REPORT_SQL = _drift_sql([*DEFAULT_FEATURES, "y"])
