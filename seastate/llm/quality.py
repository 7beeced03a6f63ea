"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs punish languages with long words and sources with many lists. Here every document is
measured once; mergeable quantile sketches of the measures, one per language and source, give the
thresholds, and each document is judged by those of its own group.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from seastate.llm.columns import add_columns, written

SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
#: Least number of words, and the largest share of words inside repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Fewer documents than this give no threshold of their own; the wider group's sketch counts.
MIN_GROUP = 200
#: A threshold lies so many spreads from the median, and at least the given distance.
SPREADS = 6.0
SLACK = {"symbols": 0.1, "dup_lines": 0.4, "word_length": 6.0}

_SPACE = b" \t\n\v\f\r"
_CONTINUATION = bytes(range(0x80, 0xC0))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text holds at least twice."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total = end = 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(text: bytes) -> tuple[int, ...]:
    """The values of MEASURES for one text."""
    words = text.split()
    lines, seen, repeats = text.split(b"\n"), set(), 0
    for line in lines:
        if line in seen:
            repeats += bool(line.strip())
        else:
            seen.add(line)
    return (
        len(words),
        len(text.translate(None, _CONTINUATION + _SPACE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        repeats,
        repeated_words(words),
        len(lines),
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns MEASURES of the texts in column ``text``. Null text has no words."""
    def start():
        return lambda texts: list(zip(*map(measure, texts))) or [[] for _ in MEASURES]

    return add_columns(docs, text, [StructField(m, LongType()) for m in MEASURES], start)


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.col("n_symbols") / words,
        "dup_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "word_length": F.col("word_chars") / words,
    }


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _limits(min_group: int) -> Column:
    """The thresholds that a row of sketches gives, or null if it stands for too few documents."""
    limits = []
    for name, slack in SLACK.items():
        low, mid, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.1, 0.5, 0.9))
        limits.append((mid + F.greatest(SPREADS * (mid - low), F.lit(slack))).alias(f"max_{name}"))
        limits.append((mid - F.greatest(SPREADS * (high - mid), F.lit(slack))).alias(f"min_{name}"))
    return F.when(F.col("n") >= min_group, F.struct(*limits))


def group_thresholds(measures: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per (lang, source) with its thresholds in the struct ``limits``.

    Documents that the base rules reject don't shape them. The spread is taken on the side of the
    median away from the threshold, so junk in a tail doesn't widen its own limit. A group of fewer
    than ``min_group`` documents takes the merged sketch of its language, and a small language that
    of all documents; if those are too few as well, ``limits`` is null and nothing more is rejected.
    Null language or source is a group like any other.
    """
    groups = measures.groupBy("lang", "source").agg(
        F.count_if(~base_failed()).alias("n"),
        *[F.kll_sketch_agg_double(F.when(~base_failed(), r)).alias(k) for k, r in _ratios().items()],
    )
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(k).alias(k) for k in SLACK]]
    of_lang = groups.groupBy("lang").agg(*merged).select(
        F.col("lang").alias("of_lang"), _limits(min_group).alias("lang_limits"))
    of_all = groups.agg(*merged).select(_limits(min_group).alias("all_limits"))
    return (
        groups.select("lang", "source", _limits(min_group).alias("own"))
        .join(of_lang, F.col("lang").eqNullSafe(F.col("of_lang")))
        .crossJoin(F.broadcast(of_all))  # one row
        .select("lang", "source", F.coalesce("own", "lang_limits", "all_limits").alias("limits"))
    )


def judged(measures: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``measures`` with ``base_failed`` and ``kept``, by the thresholds of each row's group."""
    within = F.lit(True)
    for name, ratio in _ratios().items():
        within &= ratio.between(F.col(f"limits.min_{name}"), F.col(f"limits.max_{name}"))
    groups = thresholds.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    return (
        measures.join(groups, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))
        .drop("_lang", "_source", "limits")
    )


def quality_verdicts(spark: SparkSession, docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Per document: doc_id, lang, source, the measures, ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text, lang and source; other columns are ignored. Null or empty text has no
    words and fails. Repeated rows are judged alike and each stays. An empty table gives none.
    """
    rows = written(spark, measured(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality-measures")
    return judged(rows, written(spark, group_thresholds(rows, min_group), "quality-thresholds"))


def keep_good(spark: SparkSession, docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The rows of ``docs`` that pass, with its columns as they are.

    The texts are measured twice, once for the thresholds and once for the verdicts, which moves no
    text between machines.
    """
    own = docs.toDF(*[f"d{i}" for i in range(len(docs.columns))])
    at = {c: f"d{docs.columns.index(c)}" for c in ("lang", "source", "text")}
    rows = measured(docs.select("lang", "source", "text")).drop("text")
    thresholds = written(spark, group_thresholds(rows, min_group), "quality-thresholds")
    both = measured(own, at["text"]).withColumns({c: F.col(at[c]) for c in ("lang", "source")})
    kept = judged(both, thresholds).where("kept")
    return kept.select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(docs.columns)])


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents: doc_id, n_words, the measures, base_failed and kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return quality_verdicts(spark, docs).select(
        "doc_id", *MEASURES[:5], "base_failed", "kept", "lang", "source")
