"""Raw long grid to the feature table (core or full profile).

The plan is one narrow scan-and-project over the distinct raw rows plus one
tiny global aggregate (coordinate bounds) that is broadcast back as a single
row. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.functions.physics import (
    EPS,
    dimensionless_height,
    dimensionless_period,
    direction_cos,
    direction_sin,
    steepness,
    wave_age,
    wavelength,
    wind_cosine,
    wind_length_scale,
    wind_sine,
    wind_speed,
)
from seastate.schema import (
    CORE_COLUMNS,
    CORE_RAW_COLUMNS,
    DIRECTIONS,
    RAW_COLUMNS,
    profile_columns,
    require_columns,
)
from seastate.sources.tables import distinct_rows, normalize_raw_grid


# Raw names renamed in the feature table.
RENAMES = {"time": "Time", "swh": "Hs", "pp1d": "Peak_period"}


def canonical_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rename raw names (``time``, ``swh``, ``pp1d``) and project an ordered column list."""
    out = df.withColumnsRenamed({k: v for k, v in RENAMES.items() if k in df.columns})
    return out.select(*columns) if columns else out


def encode_directions(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Add ``<c>_cos`` and ``<c>_sin`` for angles in degrees (no compass correction)."""
    enc = {}
    for d in cols or DIRECTIONS:
        enc[f"{d}_cos"] = direction_cos(d)
        enc[f"{d}_sin"] = direction_sin(d)
    return df.withColumns(enc)


def encode_longitude(df: DataFrame) -> DataFrame:
    """Add ``lon_sin`` and ``lon_cos``; latitude has no such encoding."""
    return df.withColumns({"lon_sin": direction_sin("longitude"), "lon_cos": direction_cos("longitude")})


def coordinate_bounds(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row of latitude and longitude minimum and maximum (a partial/final aggregate)."""
    return df.agg(
        F.min(lat).alias("_lat_min"), F.max(lat).alias("_lat_max"),
        F.min(lon).alias("_lon_min"), F.max(lon).alias("_lon_max"),
    )


def _norm(x: str, lo: str, hi: str) -> Column:
    return (F.col(x) - F.col(lo)) / (F.col(hi) - F.col(lo) + F.lit(EPS))


def normalize_coordinates(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``lat_norm`` and ``lon_norm`` from a one-row bounds table.

    The bounds table has exactly one row, so broadcasting it is size-safe.
    """
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("lat_norm", _norm("latitude", "_lat_min", "_lat_max"))
        .withColumn("lon_norm", _norm("longitude", "_lon_min", "_lon_max"))
        .drop("_lat_min", "_lat_max", "_lon_min", "_lon_max")
    )


def derive_row_features(obs: DataFrame, profile: str = "full", carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-row wind, wave and position features (everything but the bounds-based norms).

    ``obs`` is a normalized raw grid (``time``, ``swh``, ``pp1d`` ... as double);
    ``carry`` names extra key columns kept in front.
    """
    speed = wind_speed("u10", "v10")
    u10_n = wind_length_scale("u10_mod")
    period_n = dimensionless_period("Peak_period", "u10_mod")
    cols: dict[str, Column] = {}
    base = obs.select(
        *carry, F.col("time").alias("Time"), "latitude", "longitude",
        F.col("swh").alias("Hs"), "u10", "v10", F.col("pp1d").alias("Peak_period"),
        *[c for c in ("msqs", *DIRECTIONS) if c in obs.columns and profile == "full"],
    )
    cols["u10_mod"] = speed
    out = base.withColumns(cols)
    out = out.withColumns({
        "Peak_period_n": period_n,
        "u10_n": u10_n,
        "u10_cosine": wind_cosine("u10", "u10_mod"),
        "u10_sine": wind_sine("v10", "u10_mod"),
        "lon_sin": direction_sin("longitude"),
        "lon_cos": direction_cos("longitude"),
        "Steepness": steepness("Hs", wavelength("Peak_period")),
    })
    out = out.withColumns({
        "Wave_age": wave_age("Peak_period_n"),
        "y": dimensionless_height("Hs", "u10_n"),
    })
    if profile == "full":
        enc = {}
        for d in DIRECTIONS:
            enc[f"{d}_cos"] = direction_cos(d)
            enc[f"{d}_sin"] = direction_sin(d)
        out = out.withColumns(enc)
    return out


def prepare_features(raw: DataFrame, profile: str = "full", norms: bool = True) -> DataFrame:
    """Raw long grid to the feature table of ``profile`` ('full' 38 or 'core' 19 columns).

    One row per distinct input row (exact repeats once); calm and land rows
    stay. ``lat_norm``/``lon_norm`` use bounds over all input rows; with
    ``norms=False`` they are left out (and their bounds aggregate is skipped).
    """
    cols = profile_columns(profile)
    need = RAW_COLUMNS if profile == "full" else CORE_RAW_COLUMNS
    if "time" not in raw.columns and "valid_time" in raw.columns:
        raw = raw.withColumnRenamed("valid_time", "time")
    require_columns(raw, need, f"raw grid ({profile} profile)")
    present = [c for c in RAW_COLUMNS if c in raw.columns]
    obs = normalize_raw_grid(raw, present)
    rows = derive_row_features(distinct_rows(obs), profile)
    if not norms:
        return rows.select(*[c for c in cols if c not in ("lat_norm", "lon_norm")])
    return normalize_coordinates(rows, coordinate_bounds(obs)).select(*cols)


def prepare_core_features(raw: DataFrame) -> DataFrame:
    return prepare_features(raw, "core")


def stream_row_features(obs: DataFrame) -> DataFrame:
    """Full-profile features that need no whole-table bounds (for streams)."""
    cols = [c for c in profile_columns("full") if c not in ("lat_norm", "lon_norm")]
    return derive_row_features(obs, "full").select(*cols)


__all__ = [
    "CORE_COLUMNS",
    "coordinate_bounds",
    "derive_row_features",
    "normalize_coordinates",
    "prepare_core_features",
    "prepare_features",
    "stream_row_features",
]
