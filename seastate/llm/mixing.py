"""Sampling a corpus so that its tokens follow target shares by source, language and topic.

The three sets of shares overlap: a source has its own languages and topics. Iterative proportional
fitting scales the table of tokens by source, language and topic until all three agree with their
targets, which gives each cell of the table its sampling probability.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import small_table, uniform, written
from seastate.llm.token_counts import content_digest, counts_by_content, tokenizer_definition
from seastate.session import work_path

#: The first pattern found in a text names its topic; any other text is "general".
TOPICS = {
    "licence": r"(?i)licen[cs]e|copyright",
    "contact": r"[^\s@]@[^\s@]+\.[a-z]|\+[0-9][ ().0-9-]{7}",
}
#: Default targets: the natural shares of tokens, raised to this power, so large values give way to small ones.
POWER = 0.8
#: Share of all tokens that jobs draw.
SIZE = 0.8
#: Tables with more combinations of values than this are fitted by Spark aggregates, smaller ones on the driver.
DENSE_CELLS = 1_000_000
ROUNDS, CLOSE = 200, 1e-9
REST = "\0rest"

#: Target shares by column and value; None stands for tempered ones.
Targets = Mapping[str, Mapping[str, float] | None]
TEMPERED: Targets = {"source": None, "lang": None, "topic": None}


def topic(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    found = F.lit("general")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def dealt(shares: np.ndarray, amounts: np.ndarray, size: float) -> np.ndarray:
    """``size`` dealt out by ``shares``; a value takes its amount at most, and the others share what it can't take."""
    level = 0.0
    while True:
        full = level * shares > amounts
        free = shares[~full].sum()
        higher = (size - amounts[full].sum()) / free if free > 0 else level
        if higher <= level * (1 + 1e-12):
            return np.minimum(level * shares, amounts)
        level = higher


def rake(
    cells: np.ndarray, targets: list[np.ndarray], rounds: int = ROUNDS, close: float = CLOSE, size: float | None = None,
) -> np.ndarray:
    """Shares of all tokens for each cell, whose sums along each axis follow ``targets``.

    They add up to ``size``, and no cell gives more than it has. Without a size they add up to 1 and
    cells may give any amount. Targets that can't be met go to the others in proportion.
    """
    natural = cells / max(cells.sum(), 1e-300)
    limit = natural if size is not None else np.where(cells > 0, np.inf, 0.0)
    others = [tuple(i for i in range(cells.ndim) if i != axis) for axis in range(cells.ndim)]
    wanted = [dealt(t, limit.sum(axis=o), 1.0 if size is None else size) for t, o in zip(targets, others)]
    fitted, before = natural * (1.0 if size is None else size), np.inf
    for _ in range(rounds):
        worst = 0.0
        for axis, target in enumerate(wanted):
            sums = fitted.sum(axis=others[axis])
            factor = np.divide(target, sums, out=np.zeros_like(sums), where=sums > 0)
            worst = max(worst, np.abs(target - sums).max(initial=0.0))
            fitted = np.minimum(fitted * factor.reshape([-1 if i == axis else 1 for i in range(cells.ndim)]), limit)
        if worst < close or abs(before - worst) < close / 100:
            break
        before = worst
    return fitted


def _grouped(docs: DataFrame, targets: Targets) -> DataFrame:
    """``docs`` with the group of each value: itself, or REST for nulls and values that given targets don't name."""
    named = lambda c, shares: F.col(c).isNotNull() if shares is None else F.col(c).isin(*shares)
    return docs.withColumns({f"_{c}": F.when(named(c, shares), F.col(c)).otherwise(REST) for c, shares in targets.items()})


def _target_shares(spark: SparkSession, cells: DataFrame, column: str, shares: Mapping[str, float] | None, power: float) -> DataFrame:
    """``_column`` and ``target``: the given shares, or flatter ones than the natural shares of all values."""
    group = f"_{column}"
    if shares is not None:
        given = {**shares, REST: max(0.0, 1.0 - sum(shares.values()))}
        return small_table(spark, [list(given), list(given.values())], f"{group} string, target double")
    total = cells.agg(F.sum("n")).first()[0] or 1
    sums = cells.groupBy(group).agg((F.sum("n") / total).alias("share"))
    raised = F.pow("share", F.lit(power))
    natural, flat = sums.where(F.col(group) != REST).agg(F.sum("share"), F.sum(raised)).first()
    scale = (natural or 0.0) / (flat or 1.0)
    return sums.select(group, F.when(F.col(group) == REST, F.col("share")).otherwise(raised * scale).alias("target"))


def _raked_on_driver(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame], size: float | None) -> DataFrame:
    rows = [tuple(r) for r in cells.collect()]
    shares, places = [], []
    for i, wanted in enumerate(targets.values()):
        wanted, values = dict(map(tuple, wanted.collect())), sorted({r[i] for r in rows})
        at = {v: k for k, v in enumerate(values)}
        shares.append(np.array([wanted.get(v, 0.0) for v in values]))
        places.append([at[r[i]] for r in rows])
    table = np.zeros([len(s) for s in shares])
    table[tuple(places)] = [r[-1] for r in rows]
    fitted = rake(table, shares, size=size)[tuple(places)].tolist() if rows else []
    columns = [[r[i] for r in rows] for i in range(len(targets) + 1)]
    return small_table(spark, [*columns, fitted], ", ".join(f"_{c} string" for c in targets) + ", n bigint, fitted double")


def _dealt_by_spark(spark: SparkSession, cells: DataFrame, column: str, wanted: DataFrame, size: float | None) -> DataFrame:
    """As ``dealt``, for the values of one column that occur."""
    has = F.sum("natural") if size is not None else F.when(F.sum("n") > 0, float("inf")).otherwise(0.0)
    values = written(spark, cells.groupBy(column).agg(has.alias("amount")).join(wanted, column, "left").select(
        column, "amount", F.coalesce("target", F.lit(0.0)).alias("target")), "mixing-targets")
    level = 0.0
    while True:
        full = F.col("target") * level > F.col("amount")
        taken, free = values.agg(F.sum(F.when(full, F.col("amount"))), F.sum(F.when(~full, F.col("target")))).first()
        higher = ((1.0 if size is None else size) - (taken or 0.0)) / free if free else level
        if higher <= level * (1 + 1e-12):
            return values.select(column, F.least("amount", F.col("target") * level).alias("target"))
        level = higher


def _raked_by_spark(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame], size: float | None) -> DataFrame:
    """As ``rake``, on a table of the cells that occur."""
    total = cells.agg(F.sum("n")).first()[0] or 1
    natural = cells.withColumn("natural", F.col("n") / total)
    wanted = {c: _dealt_by_spark(spark, natural, f"_{c}", t, size) for c, t in targets.items()}
    fitted, before = natural.withColumn("fitted", F.col("natural") * (1.0 if size is None else size)), math.inf
    for _ in range(ROUNDS):
        worst = 0.0
        for c, target in wanted.items():
            sums = written(spark, fitted.groupBy(f"_{c}").agg(F.sum("fitted").alias("sum")).join(target, f"_{c}"), "mixing-sums")
            worst = max(worst, sums.agg(F.max(F.abs(F.col("target") - F.col("sum")))).first()[0] or 0.0)
            factors = sums.select(f"_{c}", F.when(F.col("sum") > 0, F.col("target") / F.col("sum")).otherwise(0.0).alias("factor"))
            scaled = F.col("fitted") * F.col("factor")
            fitted = fitted.join(factors, f"_{c}").withColumn("fitted", scaled if size is None else F.least(scaled, "natural")).select(
                *cells.columns, "natural", "fitted")
        fitted = written(spark, fitted, "mixing-fitted")
        if worst < CLOSE or abs(before - worst) < CLOSE / 100:
            break
        before = worst
    return fitted.drop("natural")


def sampling_rates(
    spark: SparkSession, docs: DataFrame, targets: Targets = TEMPERED, power: float = POWER, size: float | None = None,
) -> DataFrame:
    """The fitted sampling probability of each combination of values, for ``with_rates``.

    ``docs`` has ``n_tokens`` and the columns that ``targets`` names. Where a column has None for its
    targets, each value has its own: its natural share of the tokens raised to ``power``, so small
    values gain against larger ones however many there are. Null values keep their natural share
    together, and values that given targets don't name share what is left.

    ``size`` is the share of all tokens to draw. Values with fewer tokens than their target are kept
    whole, and the others make up for them. Without a size, all targets are met exactly and the
    sample is as large as that allows without repeating a document: the rarest values then limit it.
    """
    groups = [f"_{c}" for c in targets]
    cells = _grouped(docs, targets).groupBy(*groups).agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n"))
    cells = written(spark, cells, "mixing-cells")
    wanted = {c: _target_shares(spark, cells, c, shares, power) for c, shares in targets.items()}
    n_cells = math.prod(cells.agg(*[F.countDistinct(g) for g in groups]).first())
    fitted = written(spark, (_raked_on_driver if n_cells <= DENSE_CELLS else _raked_by_spark)(spark, cells, wanted, size), "mixing-fitted")
    ratio = F.col("fitted") / F.col("n")
    largest, total = fitted.where("n > 0").agg(F.max(ratio), F.sum("n")).first()
    most = (largest if size is None else 1.0 / (total or 1)) or 1.0
    rate = F.when(F.col("n") > 0, ratio / most).otherwise(1.0)  # combinations without any tokens weigh nothing
    return written(spark, fitted.select(*groups, rate.alias("rate")), "mixing-rates")


def with_rates(docs: DataFrame, targets: Targets, rates: DataFrame) -> DataFrame:
    """``docs`` with the column ``rate``."""
    groups = [f"_{c}" for c in targets]
    return _grouped(docs, targets).join(rates, groups).drop(*groups)


def _prepared(spark: SparkSession, docs: DataFrame, tokenizer: str | None, cache: str | None) -> DataFrame:
    """``docs`` with its topic and its number of tokens in place of its text."""
    counts = counts_by_content(spark, docs, tokenizer_definition(tokenizer), cache or work_path(spark, "token-cache"))
    marked = docs.select("*", topic(F.coalesce("text", F.lit(""))).alias("topic"), content_digest(F.col("text")).alias("content"))
    return marked.drop("text").join(counts, "content").drop("content")


def mixed(
    spark: SparkSession, docs: DataFrame, targets: Targets = TEMPERED, seed: int = 5,
    tokenizer: str | None = None, cache: str | None = None, size: float | None = None,
) -> DataFrame:
    """The rows of ``docs`` drawn by their rates, with its columns as they are.

    ``targets`` and ``size`` are as in ``sampling_rates``, ``tokenizer`` and ``cache`` as in ``token_counts_job``.

    A row's draw depends on its doc_id, its text and the seed alone: repeated rows stay or go
    together, and a task that runs again draws the same. Empty texts have no weight in the
    shares, but are drawn at the rate of their values.
    """
    own = docs.toDF(*[f"d{i}" for i in range(len(docs.columns))])
    at = {c: F.col(f"d{docs.columns.index(c)}") for c in ("doc_id", "source", "lang", "text")}
    weights = written(spark, _prepared(spark, docs.select("source", "lang", "text"), tokenizer, cache), "mixing-weights")
    rates = sampling_rates(spark, weights, targets, size=size)
    marked = own.select("*", at["source"].alias("source"), at["lang"].alias("lang"), topic(F.coalesce(at["text"], F.lit(""))).alias("topic"))
    drawn = with_rates(marked, targets, rates).where(uniform(seed, at["doc_id"], at["text"]) < F.col("rate"))
    return drawn.select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(docs.columns)])


def mixing_job(
    spark: SparkSession, root: str, seed: int = 5, tokenizer: str | None = None, cache: str | None = None, size: float = SIZE,
) -> DataFrame:
    """Per document: its topic and tokens, its sampling rate, and whether the draw takes it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "lang", "text")
    drawn = docs.withColumn("draw", uniform(seed, "doc_id", "text"))
    marked = written(spark, _prepared(spark, drawn, tokenizer, cache), "mixing-weights")
    return with_rates(marked, TEMPERED, sampling_rates(spark, marked, size=size)).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "rate", (F.col("draw") < F.col("rate")).alias("sampled"))
