"""Readers of the stored tables.

Each reader casts once on ingest (floats widen to double) and turns NaN into
NULL, so downstream filters and aggregates need no NaN guards and Parquet
predicate pushdown stays usable.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.functions.physics import nan_to_null
from seastate.schema import RAW_COLUMNS, RAW_VALUE_COLUMNS, require_columns


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def normalize_raw_grid(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw long grid with double coordinates and values, NaN as NULL.

    Accepts ``valid_time`` in place of ``time``. ``columns`` limits the
    projection (so the scan reads only those), default all raw columns.
    """
    if "time" not in raw.columns and "valid_time" in raw.columns:
        raw = raw.withColumnRenamed("valid_time", "time")
    cols = list(columns or RAW_COLUMNS)
    require_columns(raw, cols, "raw grid")
    out = []
    for c in cols:
        if c == "time":
            out.append(F.col("time").cast("timestamp_ntz").alias("time"))
        elif c in ("latitude", "longitude"):
            out.append(nan_to_null(F.col(c).cast("double")).alias(c))
        else:
            out.append(nan_to_null(F.col(c).cast("double")).alias(c))
    return raw.select(*out)


def read_sea_obs(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The raw long grid as delivered (repeats kept), normalized."""
    return normalize_raw_grid(read_table(spark, root, "sea_obs"), columns)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once. Hash-partitions on every column, so one hot
    cell spreads over many tasks by time."""
    return df.distinct()


def read_query_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "query_points").select(
        F.col("point_id").cast("bigint"),
        nan_to_null(F.col("latitude").cast("double")).alias("latitude"),
        nan_to_null(F.col("longitude").cast("double")).alias("longitude"),
        F.col("name"),
    )


@dataclass(frozen=True)
class RunSettings:
    """One experiment's settings (a row of the run settings table)."""

    run_id: int
    run: str
    version: str
    profile: str
    train_start: dt.date
    test_start: dt.date
    min_speed: float
    wa_young: float
    wa_old: float
    use_sampling: bool
    n_samples: int
    seed: int
    epochs: int
    batch_size: int
    val_share: float
    patience: int
    explain_rows: int
    load_model: bool
    features: tuple[str, ...]
    target: str
    widths: tuple[int, ...]
    head_width: int

    @staticmethod
    def from_row(r) -> "RunSettings":
        d = r.asDict()
        return RunSettings(
            run_id=int(d["run_id"]), run=d["run"], version=d["version"], profile=d["profile"],
            train_start=_as_date(d["train_start"]), test_start=_as_date(d["test_start"]),
            min_speed=float(d["min_speed"]), wa_young=float(d["wa_young"]),
            wa_old=float(d["wa_old"]), use_sampling=bool(d["use_sampling"]),
            n_samples=int(d["n_samples"]), seed=int(d["seed"]), epochs=int(d["epochs"]),
            batch_size=int(d["batch_size"]), val_share=float(d["val_share"]),
            patience=int(d["patience"]), explain_rows=int(d["explain_rows"]),
            load_model=bool(d["load_model"]), features=tuple(d["features"]),
            target=d["target"], widths=tuple(int(w) for w in d["widths"]),
            head_width=int(d["head_width"]),
        )


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def read_run_settings(spark: SparkSession, root: str) -> list[RunSettings]:
    """All configured runs, ordered by id. The settings table is configuration
    (one row per experiment), so it is read to the driver."""
    rows = read_table(spark, root, "run_settings").orderBy("run_id").collect()
    return [RunSettings.from_row(r) for r in rows]


def run_settings(spark: SparkSession, root: str, run_id: int) -> RunSettings:
    rows = read_table(spark, root, "run_settings").where(F.col("run_id") == run_id).collect()
    if not rows:
        raise ValueError(f"run {run_id} is not in the run settings table")
    return RunSettings.from_row(rows[0])


def read_train_history(spark: SparkSession, root: str) -> DataFrame:
    t = read_table(spark, root, "train_history")
    return t.select(
        F.col("run_id").cast("bigint"), F.col("epoch").cast("bigint"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in ("loss", "mae", "val_loss", "val_mae")],
        F.col("logged_at").cast("timestamp_ntz"),
    )


def read_slabs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "grid_slabs")


def read_feature_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_csv_lines")


def read_model_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_params")
