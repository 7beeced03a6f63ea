"""Column lists of the raw grid and the two feature-table profiles, and name checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

CELL = ["latitude", "longitude"]

# Wave directions, in degrees, that the full profile encodes as cosine and sine.
DIRECTIONS = ["mdts", "mdww", "mwd1", "mwd2", "mwd3", "mwd"]

# Raw long-grid columns, keyed by the first three.
RAW_COLUMNS = [
    "time", "latitude", "longitude", "swh", "u10", "v10", "pp1d",
    "mwd", "mdts", "mdww", "msqs", "mwd1", "mwd2", "mwd3",
]
RAW_VALUE_COLUMNS = RAW_COLUMNS[3:]
WAVE_COLUMNS = ["swh", "pp1d", "mwd", "mdts", "mdww", "msqs", "mwd1", "mwd2", "mwd3"]

# The core profile needs only these raw columns.
CORE_RAW_COLUMNS = ["time", "latitude", "longitude", "swh", "u10", "v10", "pp1d"]

# Core feature table, 19 columns in order.
CORE_COLUMNS = [
    "Time", "latitude", "longitude", "Hs", "u10", "v10", "u10_mod", "Peak_period",
    "Peak_period_n", "u10_n", "Wave_age", "y", "Steepness", "lat_norm", "lon_norm",
    "lon_sin", "lon_cos", "u10_cosine", "u10_sine",
]

# Full feature table, 38 columns in order.
FULL_COLUMNS = [
    "Time", "latitude", "longitude", "Hs", "u10", "v10", "u10_mod", "Peak_period",
    "Peak_period_n", "u10_n", "Wave_age", "y", "Steepness", "mdts", "mdww", "msqs",
    "mwd1", "mwd2", "mwd3", "mwd", "lat_norm", "lon_norm", "lon_sin", "lon_cos",
    "u10_cosine", "u10_sine",
    "mdts_cos", "mdts_sin", "mdww_cos", "mdww_sin", "mwd1_cos", "mwd1_sin",
    "mwd2_cos", "mwd2_sin", "mwd3_cos", "mwd3_sin", "mwd_cos", "mwd_sin",
]

# Columns the training loader cannot work without.
LOADER_REQUIRED = ["Time", "latitude", "longitude", "Hs", "Steepness", "Wave_age", "y", "u10_mod"]

# Per-cell training means that a model may use as features.
CLIMATOLOGY_COLUMNS = ["Hs_mean_train", "Steepness_mean_train"]

PROFILES = {"full": FULL_COLUMNS, "core": CORE_COLUMNS}


def profile_columns(profile: str) -> list[str]:
    try:
        return PROFILES[profile]
    except KeyError:
        raise ValueError(f"unknown profile {profile!r}; expected one of {sorted(PROFILES)}") from None


def missing_columns(available: Iterable[str], required: Iterable[str]) -> list[str]:
    have = set(available)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, cols: Iterable[str], context: str = "") -> DataFrame:
    """Raise ``ValueError`` naming missing and available columns; return ``df`` unchanged.

    Only the schema is inspected, so no Spark job runs.
    """
    cols = list(cols)
    missing = missing_columns(df.columns, cols)
    if missing:
        where = f" in {context}" if context else ""
        raise ValueError(
            f"missing columns{where}: {missing}; available columns: {list(df.columns)}"
        )
    return df
