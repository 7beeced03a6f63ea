"""Cleaning and splitting: wind filter, time parsing, date split, sea regimes, audit counts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seastate.sources.tables import RunSettings

TRAIN, TEST = "train", "test"
WIND_SEA, SWELL = "Wind Sea", "Swell"

# A time as delivered in the feature CSV: 'YYYY-MM-DD HH:MM:SS'.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def midnight(d: dt.date) -> Column:
    """A date read as midnight, as a zone-less timestamp literal.

    A Python datetime would be converted by the local time zone on its way; text is not.
    """
    return F.lit(f"{d.isoformat()[:10]} 00:00:00").cast("timestamp_ntz")


def calm_wind_filter(df: DataFrame, min_speed: float = 1.0) -> DataFrame:
    """Keep ``u10_mod >= min_speed``; missing speed is dropped (NULL compares false)."""
    return df.where(F.col("u10_mod") >= F.lit(float(min_speed)))


def stripped(text: Column) -> Column:
    """Text without white space around it."""
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_time(col: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' text to a zone-less timestamp; NULL when empty, junk or impossible."""
    c = stripped(F.col(col) if isinstance(col, str) else col)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def split_label(time: Column | str, train_start: dt.date, test_start: dt.date) -> Column:
    """'train' for ``[train_start, test_start)``, 'test' for ``>= test_start``, else NULL."""
    t = F.col(time) if isinstance(time, str) else time
    return (
        F.when(t >= midnight(test_start), F.lit(TEST))
        .when(t >= midnight(train_start), F.lit(TRAIN))
    )


def temporal_split(features: DataFrame, settings: RunSettings) -> DataFrame:
    """Wind filter, then label each row train or test by date; earlier rows are dropped.

    The plain lower bound on ``Time`` repeats what the label implies in a
    form the Parquet scan can use to skip row groups.
    """
    kept = calm_wind_filter(features, settings.min_speed).where(F.col("Time") >= midnight(settings.train_start))
    return kept.withColumn(
        "split", split_label("Time", settings.train_start, settings.test_start)
    ).where(F.col("split").isNotNull())


def held_out(split_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """The test rows of a run's split rows.

    ``Time >= test_start`` says the same as ``split = 'test'``; stated on the
    raw column it reaches the Parquet scan, so jobs over held-out rows read
    only the row groups of the test period.
    """
    return split_rows.where((F.col("split") == TEST) & (F.col("Time") >= midnight(settings.test_start)))


def regime(wave_age: Column | str, young: float = 1.3, old: float = 2.0) -> Column:
    """'Wind Sea' for ``Wave_age <= young``, 'Swell' for ``Wave_age > old`` (strictly), else NULL."""
    w = F.col(wave_age) if isinstance(wave_age, str) else wave_age
    return F.when(w <= F.lit(float(young)), F.lit(WIND_SEA)).when(w > F.lit(float(old)), F.lit(SWELL))


def regime_filter(df: DataFrame, young: float = 1.3, old: float = 2.0) -> DataFrame:
    return df.withColumn("regime", regime("Wave_age", young, old)).where(F.col("regime").isNotNull())


def split_audit(features: DataFrame, runs: Sequence[RunSettings]) -> DataFrame:
    """Rows kept and lost at each cleaning step, for every run, in **one** scan.

    Each run contributes conditional counts to a single aggregate; the
    one-row result is unpivoted to one row per run.
    """
    aggs = []
    for r in runs:
        calm = F.col("u10_mod").isNull() | (F.col("u10_mod") < F.lit(r.min_speed))
        early = ~calm & (F.col("Time") < midnight(r.train_start))
        train = ~calm & ~early & (F.col("Time") < midnight(r.test_start))
        test = ~calm & ~early & ~train
        k = r.run_id
        aggs += [
            F.count_if(calm).alias(f"c{k}"), F.count_if(early).alias(f"e{k}"),
            F.count_if(train).alias(f"t{k}"), F.count_if(test).alias(f"s{k}"),
        ]
    one = features.agg(F.count(F.lit(1)).alias("n_input"), *aggs)
    rows = [
        F.struct(
            F.lit(r.run_id).cast("bigint").alias("run_id"),
            F.col("n_input").cast("bigint").alias("n_input"),
            F.col(f"c{r.run_id}").cast("bigint").alias("n_calm"),
            F.col(f"e{r.run_id}").cast("bigint").alias("n_early"),
            F.col(f"t{r.run_id}").cast("bigint").alias("n_train"),
            F.col(f"s{r.run_id}").cast("bigint").alias("n_test"),
        )
        for r in runs
    ]
    return one.select(F.inline(F.array(*rows)))
