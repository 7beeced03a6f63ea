"""Streaming jobs over arriving grid rows, slabs and CSV lines.

Every job reads its table as a file stream, handles each micro-batch in
``foreachBatch`` against state tables under ``state_dir`` (see
:mod:`seastate.streaming.store`), and after the stream is drained returns
the same rows as the batch job. Exact repeats are recognised however far
apart they arrive: each batch's distinct rows are anti-joined with the
stored rows of the same months only (the store is partitioned by month).
Per-cell and per-run state is small and rewritten per batch; row-level
outputs are appended or, where late rows restate them, rewritten per cell
bucket with dynamic partition overwrite.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.functions.physics import relative_error
from seastate.operators import grid as G
from seastate.operators import reports as rep
from seastate.operators.cleaning import TEST, split_audit, temporal_split
from seastate.operators.climatology import cell_partials, climatology_from_partials
from seastate.operators.features import normalize_coordinates, stream_row_features
from seastate.operators.network import predict
from seastate.operators.scaling import assemble_inputs
from seastate.schema import CELL, FULL_COLUMNS, RAW_COLUMNS, RAW_VALUE_COLUMNS
from seastate.session import work_path
from seastate.sources.feature_csv import check_first_lines, check_headers, file_headers, parse_lines
from seastate.sources.tables import normalize_raw_grid, read_query_points, read_run_settings, run_settings
from seastate.streaming import store as S

RAW_SCHEMA = T.StructType(
    [T.StructField("time", T.TimestampNTZType())] + [T.StructField(c, T.DoubleType()) for c in RAW_COLUMNS[1:]]
)
ROW_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField("month", T.DateType())])


def _source_schema(spark: SparkSession, folder: str, table: str) -> T.StructType:
    return spark.read.parquet(S.table_files(folder, table)).schema


def new_distinct_rows(obs: DataFrame, state: str, batch_id: int, name: str = "rows") -> DataFrame:
    """This batch's distinct rows not seen in earlier batches; stored and returned (read back)."""
    spark = obs.sparkSession
    rows = obs.select(*RAW_COLUMNS).distinct().withColumn("month", F.trunc(F.to_date("time"), "month"))
    months = [r.month for r in rows.select("month").distinct().collect()]
    prev = S.read_batches(spark, state, name, ROW_SCHEMA, before=batch_id).where(F.col("month").isin(months))
    cond = [rows[c].eqNullSafe(prev[c]) for c in RAW_COLUMNS]
    new = rows.join(prev, cond, "left_anti") if months else rows
    S.write_batch(new, state, name, batch_id, partition_by=["month"])
    return S.read_batches(spark, state, name, ROW_SCHEMA).where(F.col("batch") == batch_id).drop("batch")


def _stored_rows(spark: SparkSession, state: str, upto: int, name: str = "rows") -> DataFrame:
    return S.read_batches(spark, state, name, ROW_SCHEMA, upto=upto).drop("batch", "month")


def _union_all(dfs):
    return reduce(lambda a, b: a.unionByName(b), dfs)


# ---- features ---------------------------------------------------------------

def stream_prepare_features(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid)
        S.write_batch(stream_row_features(new), state, "features", bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    cols = [c for c in FULL_COLUMNS if c not in ("lat_norm", "lon_norm")]
    schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "Time" else T.DoubleType()) for c in cols])
    return S.read_batches(spark, state, "features", schema).select(*cols)


# ---- raw-grid quality -------------------------------------------------------

QA_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("n_rows", T.LongType()), T.StructField("n_distinct", T.LongType()),
    T.StructField("n_wave_missing", T.LongType()), T.StructField("n_wind_missing", T.LongType()),
    T.StructField("is_land", T.BooleanType()),
])


def stream_validate_raw_grid(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(df: DataFrame, bid: int) -> None:
        obs = normalize_raw_grid(df)
        new = new_distinct_rows(obs, state, bid)
        delivered = obs.groupBy(*CELL).agg(
            F.count(F.lit(1)).alias("n_rows"), F.lit(0).cast("bigint").alias("n_distinct"),
            F.count_if(F.col("swh").isNull()).alias("n_wave_missing"),
            F.count_if(F.col("u10").isNull() | F.col("v10").isNull()).alias("n_wind_missing"),
            F.bool_and(F.col("swh").isNull()).alias("is_land"),
        )
        distinct = new.groupBy(*CELL).agg(
            F.lit(0).cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
            F.lit(0).cast("bigint").alias("n_wave_missing"), F.lit(0).cast("bigint").alias("n_wind_missing"),
            F.lit(None).cast("boolean").alias("is_land"),
        )
        prev = S.latest_snapshot(spark, state, "qa", QA_SCHEMA, before=bid)
        merged = _union_all([prev, delivered, distinct]).groupBy(*CELL).agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_rows", "n_distinct", "n_wave_missing", "n_wind_missing")],
            F.bool_and("is_land").alias("is_land"),
        )
        S.write_snapshot(merged, state, "qa", bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    return S.latest_snapshot(spark, state, "qa", QA_SCHEMA)


# ---- split audit --------------------------------------------------------------

AUDIT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in
                             ("run_id", "n_input", "n_calm", "n_early", "n_train", "n_test")])


def stream_split_audit(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    runs = read_run_settings(spark, folder)

    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid)
        counts = split_audit(stream_row_features(new), runs)
        prev = S.latest_snapshot(spark, state, "audit", AUDIT_SCHEMA, before=bid)
        merged = prev.unionByName(counts).groupBy("run_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in AUDIT_SCHEMA.fieldNames()[1:]]
        )
        S.write_snapshot(merged, state, "audit", bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    return S.latest_snapshot(spark, state, "audit", AUDIT_SCHEMA).select(*AUDIT_SCHEMA.fieldNames())


# ---- climatology and baseline report ------------------------------------------

PARTIAL_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("hs_sum", T.DoubleType()), T.StructField("hs_n", T.LongType()),
    T.StructField("st_sum", T.DoubleType()), T.StructField("st_n", T.LongType()),
    T.StructField("n_train", T.LongType()),
])


def _merge_partials(prev: DataFrame, new: DataFrame) -> DataFrame:
    return prev.unionByName(new.select(*PARTIAL_SCHEMA.fieldNames())).groupBy(*CELL).agg(
        F.sum("hs_sum").alias("hs_sum"), F.sum("hs_n").cast("bigint").alias("hs_n"),
        F.sum("st_sum").alias("st_sum"), F.sum("st_n").cast("bigint").alias("st_n"),
        F.sum("n_train").cast("bigint").alias("n_train"),
    )


def _update_partials(split_rows: DataFrame, state: str, bid: int) -> tuple[DataFrame, DataFrame]:
    """(previous partials, new partials) after folding in this batch's kept rows."""
    spark = split_rows.sparkSession
    prev = S.latest_snapshot(spark, state, "partials", PARTIAL_SCHEMA, before=bid)
    merged = _merge_partials(prev, cell_partials(split_rows))
    S.write_snapshot(merged, state, "partials", bid)
    return prev, S.latest_snapshot(spark, state, "partials", PARTIAL_SCHEMA, before=bid + 1)


def stream_cell_climatology(spark: SparkSession, folder: str, state: str, run_id: int = 101,
                            files_per_batch: int | None = None) -> DataFrame:
    s = run_settings(spark, folder, run_id)

    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid)
        _update_partials(temporal_split(stream_row_features(new), s), state, bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    return climatology_from_partials(S.latest_snapshot(spark, state, "partials", PARTIAL_SCHEMA))


def _changed_cells(old: DataFrame, new: DataFrame, cols) -> DataFrame:
    """Cells whose climatology values differ (NULL-safe), including new cells."""
    o = old.select(*CELL, *[F.col(c).alias(f"_o_{c}") for c in cols])
    j = new.join(o, CELL, "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in cols])
    return j.where(~same).select(*CELL)


TEST_ROW_COLS = ["Time", "latitude", "longitude", "Wave_age", "y", "u10_n"]
TEST_ROW_SCHEMA = T.StructType(
    [T.StructField("Time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in TEST_ROW_COLS[1:]]
    + [T.StructField("cb", T.IntegerType())]
)
CELL_REPORT_SCHEMA = T.StructType([
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("y_true", T.DoubleType()), T.StructField("y_pred", T.DoubleType()),
    T.StructField("error", T.DoubleType()), T.StructField("n_used", T.LongType()),
])


def stream_cell_error_map(spark: SparkSession, folder: str, state: str, run_id: int = 101,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per-cell baseline report kept current; cells whose climatology changes are restated."""
    s = run_settings(spark, folder, run_id)

    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid)
        kept = temporal_split(stream_row_features(new), s)
        tests = kept.where(F.col("split") == TEST).select(*TEST_ROW_COLS).withColumn("cb", S.cell_bucket())
        S.write_batch(tests, state, "tests", bid, partition_by=["cb"])
        old_p, new_p = _update_partials(kept, state, bid)
        cols = ["Hs_mean_train"]
        old_c, new_c = climatology_from_partials(old_p), climatology_from_partials(new_p)
        changed = _changed_cells(old_c, new_c, cols).unionByName(tests.select(*CELL)).distinct()
        changed = changed.withColumn("cb", S.cell_bucket()).checkpoint()
        buckets = [r.cb for r in changed.select("cb").distinct().collect()]
        rows = S.read_batches(spark, state, "tests", TEST_ROW_SCHEMA, upto=bid).where(F.col("cb").isin(buckets))
        rows = rows.join(changed.select(*CELL), CELL, "left_semi").join(new_c.select(*CELL, *cols), CELL)
        scored = rep.score(rep.baseline_prediction(rows))
        restated = rep.cell_error_map(scored)
        prev = S.latest_snapshot(spark, state, "report", CELL_REPORT_SCHEMA, before=bid)
        kept_old = prev.join(changed.select(*CELL), CELL, "left_anti")
        S.write_snapshot(kept_old.unionByName(restated), state, "report", bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    return S.latest_snapshot(spark, state, "report", CELL_REPORT_SCHEMA)


# ---- saved-network scores -------------------------------------------------------

BOUNDS_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in ("_lat_min", "_lat_max", "_lon_min", "_lon_max")])
ROW_FEATURE_COLS = [c for c in FULL_COLUMNS if c not in ("lat_norm", "lon_norm")]
ROW_FEATURE_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampNTZType() if c == "Time" else T.DoubleType()) for c in ROW_FEATURE_COLS]
    + [T.StructField("cb", T.IntegerType())]
)
SCORE_SCHEMA = T.StructType(
    [T.StructField("Time", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in ("latitude", "longitude", "Wave_age", "y_true", "y_pred", "error")]
    + [T.StructField("cb", T.IntegerType())]
)


def stream_model_scores(spark: SparkSession, folder: str, state: str, run_id: int = 102,
                        files_per_batch: int | None = None) -> DataFrame:
    """Test rows scored by the saved network as they arrive.

    A late train row changes its cell's climatology, and a row on a new
    extreme coordinate changes every position feature; the affected cell
    buckets are scored again from the stored test rows and overwritten.
    """
    from seastate.plans.model import saved_network, saved_stats

    s = run_settings(spark, folder, run_id)
    net = saved_network(spark, folder, s)
    stats = saved_stats(net, s)
    uses_norm = any(f in ("lat_norm", "lon_norm") for f in s.features)
    clim_cols = ["Hs_mean_train", "Steepness_mean_train"]

    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid)
        feats = stream_row_features(new)
        kept = temporal_split(feats, s)
        tests = kept.where(F.col("split") == TEST).select(*ROW_FEATURE_COLS).withColumn("cb", S.cell_bucket())
        S.write_batch(tests, state, "tests", bid, partition_by=["cb"])
        old_p, new_p = _update_partials(kept, state, bid)
        old_c, new_c = climatology_from_partials(old_p), climatology_from_partials(new_p)
        old_b = S.latest_snapshot(spark, state, "bounds", BOUNDS_SCHEMA, before=bid)
        batch_b = new.agg(F.min("latitude").alias("_lat_min"), F.max("latitude").alias("_lat_max"),
                          F.min("longitude").alias("_lon_min"), F.max("longitude").alias("_lon_max"))
        merged_b = old_b.unionByName(batch_b).agg(*[
            (F.min(c) if c.endswith("min") else F.max(c)).alias(c) for c in BOUNDS_SCHEMA.fieldNames()
        ])
        S.write_snapshot(merged_b, state, "bounds", bid)
        nb = S.latest_snapshot(spark, state, "bounds", BOUNDS_SCHEMA, before=bid + 1)
        ob = old_b.collect()
        moved = uses_norm and (not ob or tuple(ob[0]) != tuple(nb.first()))
        stored = S.read_batches(spark, state, "tests", ROW_FEATURE_SCHEMA, upto=bid)
        if moved:
            buckets = [r.cb for r in stored.select("cb").distinct().collect()]
        else:
            changed = _changed_cells(old_c, new_c, clim_cols).unionByName(tests.select(*CELL))
            buckets = [r.cb for r in changed.select(S.cell_bucket().alias("cb")).distinct().collect()]
        if not buckets:
            return
        rows = stored.where(F.col("cb").isin(buckets)).drop("batch")
        rows = normalize_coordinates(rows, nb).join(new_c.select(*CELL, *clim_cols), CELL, "left")
        inputs = assemble_inputs(rows, s.features, s.target, stats)
        scored = predict(inputs, net).select(
            "Time", *CELL, "Wave_age", F.col("_y").alias("y_true"),
            F.when(F.col("complete"), F.col("y_pred")).alias("y_pred"), "cb",
        ).withColumn("error", relative_error(F.col("y_true"), F.col("y_pred")))
        (scored.select(*SCORE_SCHEMA.fieldNames()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("cb").parquet(f"{state}/scores"))

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    if not S.exists(spark, f"{state}/scores"):
        return spark.createDataFrame([], SCORE_SCHEMA).drop("cb")
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{state}/scores").drop("cb")


# ---- point series -----------------------------------------------------------------

AXES_SCHEMA = T.StructType([T.StructField("_lats", T.ArrayType(T.DoubleType())),
                            T.StructField("_lons", T.ArrayType(T.DoubleType()))])
SNAP_SCHEMA = T.StructType([T.StructField("point_id", T.LongType()),
                            T.StructField("cell_latitude", T.DoubleType()),
                            T.StructField("cell_longitude", T.DoubleType())])
SERIES_COLS = ["point_id", "time", "latitude", "longitude", *RAW_VALUE_COLUMNS]


def stream_extract_point_series(spark: SparkSession, folder: str, state: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Each point's series appended as rows arrive; a point whose nearest cell moves
    (a new axis value arrived) gets its new cell's full series, and rows of its old
    cell are withdrawn from the result."""
    points = read_query_points(spark, folder).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("point_id", "latitude", "longitude")

    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(normalize_raw_grid(df), state, bid).drop("month")
        old_axes = S.latest_snapshot(spark, state, "axes", AXES_SCHEMA, before=bid)
        batch_axes = G.grid_axis_arrays(new)
        axes = old_axes.unionByName(batch_axes).agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_lats")))).alias("_lats"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("_lons")))).alias("_lons"),
        )
        S.write_snapshot(axes, state, "axes", bid)
        axes = S.latest_snapshot(spark, state, "axes", AXES_SCHEMA, before=bid + 1)
        snaps = G.nearest_cells(points, axes=axes).select(
            "point_id", "latitude", "longitude", "cell_latitude", "cell_longitude")
        old = S.latest_snapshot(spark, state, "snaps", SNAP_SCHEMA, before=bid)
        S.write_snapshot(snaps.select(*SNAP_SCHEMA.fieldNames()), state, "snaps", bid)
        snaps = snaps.join(
            old.select("point_id", F.col("cell_latitude").alias("_ola"), F.col("cell_longitude").alias("_olo")),
            "point_id", "left",
        ).withColumn(
            "_moved", ~(F.col("cell_latitude").eqNullSafe(F.col("_ola")) & F.col("cell_longitude").eqNullSafe(F.col("_olo")))
        ).checkpoint()

        def attach(rows: DataFrame, sn: DataFrame) -> DataFrame:
            j = rows.join(
                sn.select("point_id", F.col("latitude").alias("_rla"), F.col("longitude").alias("_rlo"),
                          F.col("cell_latitude").alias("latitude"), F.col("cell_longitude").alias("longitude")),
                CELL,
            )
            return j.select("point_id", F.col("latitude").alias("cell_latitude"),
                            F.col("longitude").alias("cell_longitude"), "time",
                            F.col("_rla").alias("latitude"), F.col("_rlo").alias("longitude"), *RAW_VALUE_COLUMNS)

        fresh = attach(new, snaps.where(~F.col("_moved")))
        moved = attach(_stored_rows(spark, state, bid), snaps.where(F.col("_moved")))
        S.write_batch(fresh.unionByName(moved), state, "series", bid)

    src = S.table_source(spark, folder, "sea_obs", _source_schema(spark, folder, "sea_obs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    schema = T.StructType([
        T.StructField("point_id", T.LongType()), T.StructField("cell_latitude", T.DoubleType()),
        T.StructField("cell_longitude", T.DoubleType()), T.StructField("time", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in RAW_VALUE_COLUMNS],
    ])
    out = S.read_batches(spark, state, "series", schema).drop("batch")
    final = S.latest_snapshot(spark, state, "snaps", SNAP_SCHEMA)
    return out.join(final, ["point_id", "cell_latitude", "cell_longitude"], "left_semi").select(*SERIES_COLS).distinct()


# ---- slabs and frames -------------------------------------------------------------

def stream_flatten_slabs(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = None) -> DataFrame:
    def handle(df: DataFrame, bid: int) -> None:
        new_distinct_rows(G.flatten_slabs(df), state, bid)

    src = S.table_source(spark, folder, "grid_slabs", _source_schema(spark, folder, "grid_slabs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    return S.read_batches(spark, state, "rows", ROW_SCHEMA).select(*RAW_COLUMNS)


TIMES_SCHEMA = T.StructType([T.StructField("time", T.TimestampNTZType())])
FRAME_SCHEMA = T.StructType([
    T.StructField("frame", T.StringType()), T.StructField("time", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
    T.StructField("swh", T.DoubleType()), T.StructField("band", T.LongType()),
    T.StructField("fk", T.StringType()),
])


def stream_time_frames(spark: SparkSession, folder: str, state: str, limit: int = 5000, levels: int = 120,
                       files_per_batch: int | None = None) -> DataFrame:
    """Frames of the ``limit`` earliest times kept current; a late early step displaces the latest frame."""
    def handle(df: DataFrame, bid: int) -> None:
        new = new_distinct_rows(G.flatten_slabs(df), state, bid)
        old = S.latest_snapshot(spark, state, "times", TIMES_SCHEMA, before=bid)
        times = old.unionByName(new.select("time")).distinct().orderBy("time").limit(limit)
        S.write_snapshot(times, state, "times", bid)
        times = S.latest_snapshot(spark, state, "times", TIMES_SCHEMA, before=bid + 1)
        touched = times.join(new.select("time").distinct(), "time", "left_semi").unionByName(
            times.join(old, "time", "left_anti")).distinct()
        if touched.isEmpty():
            return
        rows = _stored_rows(spark, state, bid).join(F.broadcast(touched), "time", "left_semi")  # at most limit times
        frames = G.time_frames(rows, "swh", limit, levels).withColumn(
            "fk", F.regexp_replace(F.col("time").cast("string"), "[^0-9]", ""))
        (frames.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("fk").parquet(f"{state}/frames"))

    src = S.table_source(spark, folder, "grid_slabs", _source_schema(spark, folder, "grid_slabs"), files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    final = S.latest_snapshot(spark, state, "times", TIMES_SCHEMA)
    if not S.exists(spark, f"{state}/frames"):
        return spark.createDataFrame([], FRAME_SCHEMA).drop("fk")
    frames = spark.read.schema(FRAME_SCHEMA).parquet(f"{state}/frames")
    return frames.join(final, "time", "left_semi").select("frame", "time", "latitude", "longitude", "swh", "band")


# ---- delivered CSV lines ------------------------------------------------------------

HEADER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
])
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
CSV_SCHEMA = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "Time" else T.DoubleType()) for c in FULL_COLUMNS])
QUARANTINE_SCHEMA = T.StructType([*LINE_SCHEMA.fields, T.StructField("reason", T.StringType())])


def stream_load_feature_csv(spark: SparkSession, folder: str, state: str, files_per_batch: int | None = None,
                            complete: bool = False) -> DataFrame:
    """Parse CSV lines as they arrive; lines that come before their file's header wait for it.

    With ``complete``, all files are known to have arrived, so one that still has no header is an error.
    """
    def handle(df: DataFrame, bid: int) -> None:
        heads = file_headers(df)
        check_headers(heads)
        S.write_batch(heads, state, "headers", bid)
        data = df.where(F.col("line_no") > 1).select(*LINE_SCHEMA.fieldNames())
        S.write_batch(data, state, "lines", bid)
        all_heads = S.read_batches(spark, state, "headers", HEADER_SCHEMA, upto=bid).drop("batch")
        this_heads = S.read_batches(spark, state, "headers", HEADER_SCHEMA).where(F.col("batch") == bid).drop("batch")
        waiting = S.read_batches(spark, state, "lines", LINE_SCHEMA, before=bid).drop("batch").join(
            this_heads.select("file_name"), "file_name", "left_semi")
        parsed = parse_lines(data, all_heads).unionByName(parse_lines(waiting, this_heads))
        S.write_batch(parsed.where(F.col("Time").isNotNull()).select(*FULL_COLUMNS), state, "out", bid)
        bad = parsed.where(F.col("Time").isNull()).select(
            "file_name", "line_no", "line",
            F.when(F.coalesce(F.col("_time_text"), F.lit("")) == "", F.lit("empty time"))
            .otherwise(F.lit("unreadable time")).alias("reason"))
        S.write_batch(bad, state, "quarantine", bid)

    src = S.table_source(spark, folder, "feature_csv_lines", _source_schema(spark, folder, "feature_csv_lines"),
                         files_per_batch)
    S.run_to_end(src, handle, f"{state}/_checkpoint")
    if complete:
        heads = S.read_batches(spark, state, "headers", HEADER_SCHEMA).select("file_name", F.lit(1).cast("long").alias("line_no"))
        check_first_lines(S.read_batches(spark, state, "lines", LINE_SCHEMA).select("file_name", "line_no").unionByName(heads))
    return S.read_batches(spark, state, "out", CSV_SCHEMA).select(*FULL_COLUMNS).distinct()


def stream_quarantine(spark: SparkSession, state: str) -> DataFrame:
    return S.read_batches(spark, state, "quarantine", QUARANTINE_SCHEMA).drop("batch").distinct()


# ---- jobs over a tables folder ---------------------------------------------------

def _job(fn, name, **settings):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return fn(spark, root, work_path(spark, f"stream-{name}"), **settings)
    job.__name__ = f"stream_{name}_job"
    job.__doc__ = fn.__doc__
    return job


stream_prepare_features_job = _job(stream_prepare_features, "prepare_features")
stream_validate_raw_grid_job = _job(stream_validate_raw_grid, "validate_raw_grid")
stream_split_audit_job = _job(stream_split_audit, "split_audit")
stream_cell_climatology_job = _job(stream_cell_climatology, "cell_climatology")
stream_cell_error_map_job = _job(stream_cell_error_map, "cell_error_map")
stream_model_scores_job = _job(stream_model_scores, "model_scores")
stream_extract_point_series_job = _job(stream_extract_point_series, "extract_point_series")
stream_flatten_slabs_job = _job(stream_flatten_slabs, "flatten_slabs")
stream_time_frames_job = _job(stream_time_frames, "time_frames")
stream_load_feature_csv_job = _job(stream_load_feature_csv, "load_feature_csv", complete=True)
