"""Column expressions: the physical formulas of the feature table."""

from seastate.functions.physics import (
    EPS,
    G,
    dimensionless_height,
    dimensionless_period,
    direction_cos,
    direction_sin,
    frame_label,
    nan_to_null,
    relative_error,
    steepness,
    wave_age,
    wavelength,
    wind_cosine,
    wind_length_scale,
    wind_direction,
    wind_sine,
    wind_speed,
)

__all__ = [
    "EPS",
    "G",
    "dimensionless_height",
    "dimensionless_period",
    "direction_cos",
    "direction_sin",
    "frame_label",
    "nan_to_null",
    "relative_error",
    "steepness",
    "wave_age",
    "wavelength",
    "wind_cosine",
    "wind_length_scale",
    "wind_direction",
    "wind_sine",
    "wind_speed",
]
