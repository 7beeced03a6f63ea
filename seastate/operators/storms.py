"""Storms of each grid cell: spells in which waves exceed the cell's own threshold.

A cell with a very long series is split by month. Spells are first formed within each month, and those
that meet at the turn of a month with too short a gap are joined afterwards; by then a cell has no more
rows than spells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.operators.ranking import value_at_rank
from seastate.schema import CELL
from seastate.session import write_table

PERCENT, GAP_HOURS = 95, 48


def greatest_heights(obs: DataFrame) -> DataFrame:
    """Per cell and time the greatest wave height, so repeated and conflicting deliveries count once."""
    return obs.where(F.col("swh").isNotNull()).groupBy(*CELL, "time").agg(F.max("swh").alias("hs"))


def exceedances(spark: SparkSession, heights: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``heights`` strictly above their cell's threshold, with ``threshold``.

    The threshold is the value at rank ``ceil(percent * m / 100)`` of the cell's m values.
    """
    heights = write_table(spark, heights, "wave-heights")
    return heights.join(value_at_rank(spark, heights, CELL, "hs", percent), CELL).where("hs > threshold")


def _with_spells(rows: DataFrame, group: list[str], start: str, end: str, gap_hours: int) -> DataFrame:
    """``rows`` with ``_spell``, which grows by one after each gap of more than ``gap_hours``."""
    order = Window.partitionBy(*group).orderBy(start)
    apart = F.col(start) > F.lag(end).over(order) + F.make_dt_interval(hours=F.lit(gap_hours))
    return rows.withColumn("_new", F.when(apart, 1).otherwise(0)).withColumn("_spell", F.sum("_new").over(order)).drop("_new")


def _peak(height: str, time: str) -> Column:
    """The greatest height with the earliest time that has it."""
    return F.min(F.struct((-F.col(height)).alias("below"), F.col(time).alias("time"))).alias("_peak")


def storm_events(above: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per storm: exceedances of a cell each at most ``gap_hours`` after the one before.

    ``above`` is as from :func:`exceedances`.
    """
    monthly = above.withColumn("_month", F.date_trunc("month", "time").cast("date"))
    parts = _with_spells(monthly, [*CELL, "_month"], "time", "time", gap_hours).groupBy(*CELL, "_month", "_spell").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), _peak("hs", "time"),
        F.count("*").alias("n_times"), F.min("threshold").alias("threshold"),
    ).select(*CELL, "start_time", "end_time", (-F.col("_peak.below")).alias("peak_hs"), F.col("_peak.time").alias("peak_time"), "n_times", "threshold")
    storms = _with_spells(parts, CELL, "start_time", "end_time", gap_hours).groupBy(*CELL, "_spell").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), _peak("peak_hs", "peak_time"),
        F.sum("n_times").alias("n_times"), F.min("threshold").alias("threshold"))
    return storms.select(
        *CELL, "start_time", "end_time", F.col("_peak.time").alias("peak_time"), (-F.col("_peak.below")).alias("peak_hs"), "n_times", "threshold")
