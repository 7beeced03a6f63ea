"""Wind, wave and error formulas as native Spark Column expressions.

Everything here compiles into whole-stage generated code; no Python runs per
row. ``EPS`` is always added to a denominator, not only when it is zero, so
calm wind gives large but finite dimensionless values instead of an error.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gravity in m/s^2 and the guard added to every denominator.
G = 9.81
EPS = 1e-6
# Denominator that replaces an exact zero truth in relative errors.
ERROR_EPS = 1e-6

TWO_PI = 2.0 * math.pi


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    """NaN and NULL both mean missing; keep only NULL so filters and aggregates skip it."""
    c = _c(x)
    return F.nanvl(c, F.lit(None).cast("double"))


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """``u10_mod = sqrt(u10^2 + v10^2)``."""
    u, v = _c(u), _c(v)
    return F.sqrt(u * u + v * v)


def wind_cosine(u: Column | str, speed: Column | str) -> Column:
    """``u10_cosine = u10 / (u10_mod + EPS)``; calm wind gives 0."""
    return _c(u) / (_c(speed) + F.lit(EPS))


def wind_sine(v: Column | str, speed: Column | str) -> Column:
    """``u10_sine = v10 / (u10_mod + EPS)``."""
    return _c(v) / (_c(speed) + F.lit(EPS))


def wind_length_scale(speed: Column | str) -> Column:
    """``u10_n = u10_mod^2 / G``."""
    s = _c(speed)
    return s * s / F.lit(G)


def dimensionless_period(tp: Column | str, speed: Column | str) -> Column:
    """``Peak_period_n = G * Peak_period / (u10_mod + EPS)``."""
    return F.lit(G) * _c(tp) / (_c(speed) + F.lit(EPS))


def wave_age(period_n: Column | str) -> Column:
    """``Wave_age = Peak_period_n / (2 pi)``."""
    return _c(period_n) / F.lit(TWO_PI)


def dimensionless_height(hs: Column | str, scale: Column | str) -> Column:
    """``y = Hs / (u10_n + EPS)``: the model target."""
    return _c(hs) / (_c(scale) + F.lit(EPS))


def wavelength(tp: Column | str) -> Column:
    """Deep-water wavelength ``G * Peak_period^2 / (2 pi)``."""
    t = _c(tp)
    return F.lit(G) * (t * t) / F.lit(TWO_PI)


def steepness(hs: Column | str, length: Column | str) -> Column:
    """``Steepness = Hs / (Wavelength + EPS)``."""
    return _c(hs) / (_c(length) + F.lit(EPS))


def direction_cos(deg: Column | str) -> Column:
    """Cosine of an angle in degrees."""
    return F.cos(F.radians(_c(deg)))


def direction_sin(deg: Column | str) -> Column:
    """Sine of an angle in degrees."""
    return F.sin(F.radians(_c(deg)))


def relative_error(truth: Column | str, pred: Column | str, eps: float = ERROR_EPS) -> Column:
    """``|(t - p) / d| * 100`` with ``d = eps`` when the truth is exactly 0, else ``t``.

    NULL when either side is NULL.
    """
    t, p = _c(truth), _c(pred)
    d = F.when(t == F.lit(0.0), F.lit(eps)).otherwise(t)
    return F.abs((t - p) / d) * F.lit(100.0)


def frame_label(ts: Column | str) -> Column:
    """Frame name of a time step: ``variable_yyyy-MM-dd_HH:mm:ss``, whatever the session's time zone."""
    return F.concat(F.lit("variable_"), F.translate(F.substring(_c(ts).cast("timestamp_ntz").cast("string"), 1, 19), " ", "_"))


def wind_direction(u: Column | str, v: Column | str, speed: Column | str) -> tuple[Column, Column]:
    """``(u10_cosine, u10_sine)``: the wind's unit direction; calm wind gives (0, 0)."""
    return wind_cosine(u, speed), wind_sine(v, speed)
