"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import written


def _to_smallest(links: DataFrame, upward: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them and itself instead.

    With ``upward`` only larger neighbours move, else only smaller ones. The smallest neighbour is
    found by an aggregate and joined back, so a node with very many links stays split over tasks.
    """
    both = links if not upward else links.union(links.select("b", "a"))
    least = both.groupBy("b" if not upward else "a").agg(F.min("a" if not upward else "b").alias("least"))
    if upward:
        moved = both.join(least, "a").where("b > a").select(F.least("least", "a").alias("a"), "b")
    else:
        moved = both.join(least, "b")
        moved = moved.select(F.col("least").alias("a"), F.col("a").alias("b")).union(least.select(F.col("least").alias("a"), "b"))
    return moved.where("a < b").distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every linked node: the smallest node that it can reach.

    ``links`` has the columns a and b. Links move to ever smaller nodes until each component is a
    star around its smallest; the number of rounds grows with the logarithm of the longest path.
    """
    links = written(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("b").alias("node"), F.col("a").alias("label")).union(links.select("a", "a").distinct())
        before = now
        links = written(spark, _to_smallest(_to_smallest(links, True), False), "links")


def nearby(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node within some steps; nodes with one label are connected."""
    both = links.union(links.select("b", "a")).toDF("node", "other").distinct()
    near = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label"))
    of_other = near.toDF("other", "next")
    wider = both.join(of_other, "other").groupBy("node").agg(F.min("next").alias("label"))
    further = wider.toDF("label", "next")
    return wider.join(further, "label").select("node", F.least("label", "next").alias("label"))
