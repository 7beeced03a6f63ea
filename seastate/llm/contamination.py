"""Benchmark decontamination with suffix arrays over the training text.

Each task sorts the suffixes of its own documents (a suffix array over words) and looks up every
suffix of the benchmark in it by binary search. A match of WINDOW words, or of a whole shorter item,
marks the words of the document at all places where it occurs. Neighbouring matches merge into
passages; those that follow each other in one item as well make up the longest verbatim match.

Only suffixes that open with enough consecutive benchmark words are sorted: no other can match.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from seastate.llm.columns import add_columns, written

WINDOW = 10
#: The benchmark is broadcast in parts of about this many bytes of text, one pass over the corpus each.
PART_BYTES = 32 << 20
#: Words whose suffixes are sorted together; a longer document has its own array.
ARRAY_WORDS = 1 << 21

#: Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))

FOUND = [
    StructField("n_words", LongType()),
    StructField("passages", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
    StructField("items", ArrayType(StringType())),
    StructField("longest", LongType()),
]


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


def benchmark_windows(items: list[tuple[str | None, bytes]], window: int = WINDOW) -> dict:
    """The distinct windows of a part of the benchmark as rows of word numbers, and the items that hold each.

    ``places`` has the places of all windows in the benchmark, those of window i from ``first[i]`` on.
    """
    ids: dict[bytes, int] = {}
    holders: dict[tuple[int, ...], set] = defaultdict(set)
    numbers: dict[tuple[int, ...], int] = {}
    held: list[int] = []
    for item, text in items:
        seq = [ids.setdefault(w, len(ids) + 1) for w in words(text)]
        for i in range(max(1, len(seq) - window + 1) if seq else 0):
            holders[w := tuple(seq[i : i + window])].add(item)
            held.append(numbers.setdefault(w, len(numbers)))
        held.append(-1)  # no window follows the last one of an item
    rows = np.zeros((len(holders), window), np.int32)
    for row, w in zip(rows, holders):
        row[: len(w)] = w
    lengths = np.array([len(w) for w in holders], np.int64)
    places = np.argsort(np.array(held, np.int64), kind="stable")
    first = np.searchsorted(np.array(held, np.int64)[places], np.arange(len(holders) + 1))
    return {"ids": ids, "windows": rows, "lengths": lengths, "items": [sorted(s - {None}) for s in holders.values()],
            "places": places, "first": first}


def longest_match(starts: list[int], which: list[int], bench: dict) -> int:
    """Words of the longest passage that stands in one item as it does in the document.

    ``which`` has the windows found, in the order of their ``starts`` in the document.
    """
    best, at, runs, before = 0, -2, {}, {}
    for start, w in zip(starts, which):
        if start != at:
            before, runs, at = runs if start == at + 1 else {}, {}, start
        for place in bench["places"][bench["first"][w] : bench["first"][w + 1]].tolist():
            runs[place] = before.get(place - 1, 0) + 1
            best = max(best, runs[place] + int(bench["lengths"][w]) - 1)
    return best


def suffix_array(seq: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` numbers that follow each; ``seq`` is padded by ``depth``."""
    columns = [seq[starts + k] for k in reversed(range(depth))]
    return starts[np.lexsort(columns)]


def search(seq: np.ndarray, order: np.ndarray, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window, where the suffixes that begin with it start and end in ``order``.

    All binary searches advance together, a word at a time: the suffixes that share the first k
    words of a window lie together, ordered by word k + 1.
    """
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order), np.int64)
    for k in range(windows.shape[1]):
        word = windows[:, k]
        ends = []
        for past in (False, True):
            a, b = low.copy(), high.copy()
            while (a < b).any():
                mid = (a + b) // 2
                at = seq[order[np.minimum(mid, len(order) - 1)] + k]
                right = (at <= word if past else at < word) & (a < b)
                a, b = np.where(right, mid + 1, a), np.where(right | (a >= b), b, mid)
            ends.append(a)
        low, high = np.where(k < lengths, ends[0], low), np.where(k < lengths, ends[1], high)
    return low, high


def find(texts: list[bytes], bench: dict) -> list[tuple[int, list[tuple[int, int]], list[str], int]]:
    """Per text: its words, the merged word ranges that match, the items they come from, and the longest match."""
    ids = bench["ids"]  # words become numbers text by text: as objects they take over ten times the memory
    split = [np.fromiter((ids.get(w, 0) for w in words(t)), np.int32) for t in texts]
    found: list = [None] * len(texts)
    first = 0
    while first < len(texts):  # documents in groups of about ARRAY_WORDS words
        last, size = first + 1, len(split[first])
        while last < len(texts) and size + len(split[last]) <= ARRAY_WORDS:
            size += len(split[last])
            last += 1
        found[first:last] = _find(split[first:last], bench)
        first = last
    return found


def _find(docs: list[np.ndarray], bench: dict) -> list:
    windows, lengths, items_of = bench["windows"], bench["lengths"], bench["items"]
    sizes = np.array([len(d) for d in docs], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes + 1)])  # a 0 ends each document
    seq = np.zeros(offsets[-1] + windows.shape[1], np.int32)
    for d, at in zip(docs, offsets):
        seq[at : at + len(d)] = d
    out: list = [(int(n), [], [], 0) for n in sizes]
    gaps = np.flatnonzero(seq == 0)
    known = np.flatnonzero(seq)
    if not len(known) or not len(windows):
        return out
    run = gaps[np.searchsorted(gaps, known)] - known
    order = suffix_array(seq, known[run >= lengths.min()], windows.shape[1])
    if not len(order):
        return out
    low, high = search(seq, order, windows, lengths)
    hits = np.flatnonzero(high > low)
    counts = high[hits] - low[hits]
    if not len(hits):
        return out
    which = np.repeat(hits, counts)
    places = order[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low[hits], counts)]
    by_place = np.argsort(places, kind="stable")
    places, which = places[by_place], which[by_place]
    owners = np.searchsorted(offsets, places, "right") - 1
    for part in np.split(np.arange(len(places)), np.flatnonzero(np.diff(owners)) + 1):
        doc = owners[part[0]]
        spans: list[list[int]] = []
        for start, n in zip((places[part] - offsets[doc]).tolist(), lengths[which[part]].tolist()):
            if spans and start <= spans[-1][1]:
                spans[-1][1] = max(spans[-1][1], start + n)
            else:
                spans.append([start, start + n])
        items = set().union(*(items_of[w] for w in set(which[part].tolist())))
        longest = longest_match((places[part] - offsets[doc]).tolist(), which[part].tolist(), bench)
        out[doc] = (out[doc][0], [tuple(s) for s in spans], sorted(items), longest)
    return out


def _merged(spans: F.Column) -> F.Column:
    """Overlapping or touching ranges of an array joined into one."""
    start = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, x):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= x["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(x)))

    return F.aggregate(F.array_sort(spans), start, add)


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` (word ranges, end exclusive), ``items`` and ``longest``.

    A passage may be made up of several items side by side; ``longest`` counts the words of the
    longest verbatim match with a single one.

    ``benchmark`` has item_id and text. Null texts have no words; null item ids mark words but name
    no item. Repeated rows of ``docs`` each get their result. A benchmark of more than PART_BYTES is
    searched in parts, with a pass over the corpus for each, so tasks hold one part at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-total // PART_BYTES))
    result = docs
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(benchmark_windows([(r[0], r[1].encode()) for r in rows], window))

        def start(shared=shared):
            return lambda texts: list(zip(*find(texts, shared.value))) or [[]] * len(FOUND)

        if not part:
            result = add_columns(result, "text", FOUND, start)
            continue
        earlier = result.withColumnsRenamed({"passages": "passages_before", "items": "items_before", "longest": "longest_before"})
        result = (
            add_columns(written(spark, earlier, "contamination-part"), "text", FOUND, start)
            .withColumn("passages", _merged(F.concat("passages", "passages_before")))
            .withColumn("items", F.array_sort(F.array_union("items", "items_before")))
            .withColumn("longest", F.greatest("longest", "longest_before"))
            .drop("passages_before", "items_before", "longest_before")
        )
    return result


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, with its columns as they are."""
    own = docs.toDF(*[f"d{i}" for i in range(len(docs.columns))])
    at = f"d{docs.columns.index('text')}"
    clean = find_contamination(spark, own.withColumnRenamed(at, "text"), benchmark, window).where(F.size("passages") == 0)
    return clean.withColumnRenamed("text", at).select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(docs.columns)])


def contamination_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words inside benchmark passages and the items they come from.

    ``items_sha256`` digests the comma-joined item ids in string order; ``longest`` is the longest
    verbatim match with one item, in words.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_contamination(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    lengths = F.transform("passages", lambda p: p["end"] - p["start"])
    hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, n: a + n)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "longest", "passages",
    )
