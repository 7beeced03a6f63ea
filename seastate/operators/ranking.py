"""Places of rows in their group's order, exact quantiles of any number of groups, and distances of distributions.

Rows are dealt to tasks by ranges of group and order, and numbered within each range; the number of
rows in every range, one figure for each task, turns these into places in the whole table. So a group
may hold any share of the rows without ending in one task, and there may be any number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.session import write_table


def _dealt(spark: SparkSession, rows: DataFrame, keys: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` written in ranges of ``keys``, with ``_task`` and ``_local``, the place within it."""
    order = [F.col(c).asc_nulls_first() for c in keys]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order, *ties).withColumn("_id", F.monotonically_increasing_id())
    return write_table(spark, ranged, "ranges").withColumns({
        "_task": F.shiftright("_id", 33), "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")


def _same(columns: Sequence[str]) -> Column:
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return same


def numbered(spark: SparkSession, rows: DataFrame, group: Sequence[str], order: Sequence[str], ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``_group`` (a number for each group), ``_at`` (the place in it, from 0) and ``_size``.

    Nulls come first. ``ties`` order rows that are equal in ``order``.
    """
    ranged = _dealt(spark, rows, [*group, *order], ties)
    before, starts = 0, []
    for task, n in sorted(map(tuple, ranged.groupBy("_task").agg(F.count("*")).collect())):
        starts.append((task, before))
        before += n
    starts = F.broadcast(spark.createDataFrame(starts, "_task bigint, _before bigint"))  # one row for each task
    placed = ranged.join(starts, "_task").withColumn("_place", F.col("_before") + F.col("_local")).drop("_task", "_before", "_local")
    first = write_table(spark, placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in group]).agg(
        F.min("_place").alias("_group"), F.count("*").alias("_size")), "groups")
    return placed.join(first, _same(group)).withColumn("_at", F.col("_place") - F.col("_group")).drop("_place", *[f"_of_{c}" for c in group])


def group_quantiles(spark: SparkSession, rows: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: exact quantiles of non-NULL ``value``, linearly interpolated at place ``q * (n - 1)``."""
    placed = numbered(spark, rows.where(F.col(value).isNotNull()).select(*group, value), group, [value])
    at = {name: F.lit(q) * (F.col("_size") - 1) for name, q in quantiles.items()}
    wanted = F.lit(False)
    for place in at.values():
        wanted = wanted | (F.col("_at") == F.floor(place)) | (F.col("_at") == F.ceil(place))
    ends = []
    for name, place in at.items():
        ends += [F.max(F.when(F.col("_at") == F.floor(place), F.col(value))).alias(f"_low_{name}"),
                 F.max(F.when(F.col("_at") == F.ceil(place), F.col(value))).alias(f"_high_{name}"),
                 F.max(place - F.floor(place)).alias(f"_part_{name}")]
    found = placed.where(wanted).groupBy(*group).agg(*ends)
    between = lambda name: F.col(f"_low_{name}") + F.col(f"_part_{name}") * (F.col(f"_high_{name}") - F.col(f"_low_{name}"))
    return found.select(*group, *[between(name).alias(name) for name in at])


def value_at_rank(spark: SparkSession, rows: DataFrame, group: Sequence[str], value: str, percent: int) -> DataFrame:
    """Per group: the value of non-NULL ``value`` at rank ``ceil(percent * n / 100)``, counted from 1, as ``threshold``."""
    placed = numbered(spark, rows.where(F.col(value).isNotNull()).select(*group, value), group, [value])
    rank = F.floor((F.lit(percent) * F.col("_size") + 99) / 100)
    return placed.where(F.col("_at") == rank - 1).select(*group, F.col(value).alias("threshold"))


def greatest_distances(spark: SparkSession, counts: DataFrame, group: str, value: str) -> DataFrame:
    """Per ``group``: ``distance``, the greatest difference of the shares of two sides up to any value.

    ``counts`` tells how often each ``value`` occurs on either side (``n_a``, ``n_b``), with one row
    for each value, so ties of any size cost one row. NULL if a side is empty.
    """
    ranged = _dealt(spark, counts, [group, value])
    sides = ["n_a", "n_b"]
    parts = ranged.groupBy(group, "_task").agg(*[F.sum(c).alias(f"{c}_in") for c in sides])  # one row for each group in a task
    earlier = Window.partitionBy(group).orderBy("_task")
    parts = parts.select(
        group, "_task", *[(F.sum(f"{c}_in").over(earlier) - F.col(f"{c}_in")).alias(f"{c}_before") for c in sides],
        *[F.sum(f"{c}_in").over(Window.partitionBy(group)).alias(f"{c}_all") for c in sides])
    up_to = Window.partitionBy(group, "_task").orderBy("_local")
    running = ranged.select(group, "_task", *[F.sum(c).over(up_to).alias(c) for c in sides]).join(parts, [group, "_task"])
    share = lambda c: (F.col(f"{c}_before") + F.col(c)) / F.nullif(F.col(f"{c}_all"), F.lit(0))
    return running.groupBy(group).agg(F.max(F.abs(share("n_a") - share("n_b"))).alias("distance"))
