"""Near-duplicate documents by an exact Jaccard join over word shingles.

The join is a search by T-occurrence: of the inverted lists of a document's shingles, a similar
document must stand in at least T. As in DivideSkip, the longest lists are set aside. The short ones
are merged, here by sorting all lists across the cluster, and tell which documents can still reach
the overlap; only for those are the remaining shingles probed by binary search.

Which documents are connected matters, not every link between them. Documents with equal shingles
count once, and pairs that are already connected aren't compared, so large groups of copies cost
time in proportion to their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from seastate.llm.columns import add_columns, encoded, parts, without_rows, written
from seastate.llm.components import components, nearby
from seastate.llm.shared_shingles import SetReader, similar
from seastate.llm.shingles import Fingerprints, set_number, shingle_sets

PERCENT = 80
#: Counters for the lengths of inverted lists; shingles that share one get the sum of their lengths.
COUNTER_BITS = 16
#: In each of the first rounds, the documents of a list are compared with so many of its members. With
#: fewer of them, large groups of near copies stay apart and leave far more pairs to the last round.
LEADERS, ROUNDS = 16, 1


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def list_ranks(docs: DataFrame) -> np.ndarray:
    """The place of each counter among all, from those whose shingles occur least in the whole corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = Fingerprints(), np.zeros(1 << COUNTER_BITS, np.int64)
        for b in parts(batches):
            slots = [_slots(prints(t.lower().split())) for t in encoded(b.column(0))]
            if slots:
                counts += np.bincount(np.concatenate(slots), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    total = np.zeros(1 << COUNTER_BITS, np.int64)
    sums = docs.select("text").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total[sums["slot"]] = sums["n"]  # one row for each counter
    ranks = np.empty(1 << COUNTER_BITS, np.uint16)
    ranks[np.argsort(total, kind="stable")] = np.arange(1 << COUNTER_BITS)
    return ranks


def merged_lists(n: np.ndarray | int, percent: int):
    """How many of a document's n lists are merged: any T - 1 of them may be set aside."""
    return n - (percent * n + 99) // 100 + 1


def with_short_lists(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """``docs`` with ``node``, ``n`` (its shingles) and ``short``, the shingles whose lists are merged.

    A task gives the lists of equal documents once.
    """
    def start():
        prints, seen = Fingerprints(), set()

        def columns(texts):
            nodes, sizes, short = [], [], []
            for s in shingle_sets(texts, prints):
                node = set_number(s)
                nodes.append(node)
                sizes.append(len(s))
                if node in seen or not len(s):
                    short.append(None)
                    continue
                seen.add(node)
                order = np.argsort(ranks[_slots(s)], kind="stable")
                short.append(s[order[: merged_lists(len(s), percent)]].view(np.int64))
            return [nodes, sizes, short]
        return columns

    fields = [StructField("node", LongType()), StructField("n", LongType()), StructField("short", ArrayType(LongType()))]
    return add_columns(docs, "text", fields, start).drop("text")


def _arrays(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])


def _batch(rows: np.ndarray, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=names)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (shingle, node, n, place) in order, those whose shingle has several nodes, each once."""
    held, linked, names = np.zeros((4, 0), np.int64), False, ["shingle", "node", "n", "place"]
    for b in batches:
        rows = np.hstack([held, _arrays(b)])
        if not rows.shape[1]:
            continue
        again = (rows[:2, 1:] == rows[:2, :-1]).all(axis=0)
        rows = rows[:, np.concatenate([[True], ~again])]
        same = rows[0, 1:] == rows[0, :-1]
        before = np.concatenate([[linked], same])
        out = before[:-1] | same  # whether the last row is shared is known with the next batch
        yield _batch(rows[:, :-1][:, out], names)
        held, linked = rows[:, -1:], bool(before[-1])
    if linked:
        yield _batch(held, names)


def with_leaders(batches: Iterator[pa.RecordBatch], leaders: int = LEADERS) -> Iterator[pa.RecordBatch]:
    """Of rows (shingle, node, n, label, place) in list order, each node with the first ``leaders`` of its list.

    Pairs with the same label are connected already and left out.
    """
    first = np.zeros((5, 0), np.int64)
    for b in batches:
        rows = np.hstack([first, _arrays(b)])
        if not rows.shape[1]:
            continue
        at = np.arange(rows.shape[1])
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        start = np.repeat(starts, np.diff(np.append(starts, len(at))))
        for k in range(leaders):
            i = at[(start + k < at) & (at >= first.shape[1])]
            x, y = rows[1:, start[i] + k], rows[1:, i]
            x, y = x[:, differ := x[2] != y[2]], y[:, differ]
            low = x[0] < y[0]
            yield _batch(np.vstack([np.where(low, x[:2], y[:2]), np.where(low, y[:2], x[:2])]), ["a", "n_a", "b", "n_b"])
        first = rows[:, starts[-1] : starts[-1] + leaders]


def _can_reach(percent: int) -> Column:
    """Whether a pair that shares ``shared`` merged lists can have the overlap that a link needs.

    Up to the end of the document whose merged lists end first, all shared lists are counted; beyond
    it lie no more than that document's other lists.
    """
    least = F.ceil((F.col("n_a") + F.col("n_b")) * percent / (100.0 + percent) - 1e-6)
    rest = lambda n: F.ceil(F.col(n) * percent / 100.0 - 1e-6) - 1
    return (F.col("shared") + F.greatest(rest("n_a"), rest("n_b")) >= least) & (
        100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))


def _candidates(pairs: DataFrame, percent: int) -> DataFrame:
    counted = pairs.groupBy("a", "b").agg(F.min("n_a").alias("n_a"), F.min("n_b").alias("n_b"), F.count("*").alias("shared"))
    return counted.where(_can_reach(percent)).select("a", "b")


def _every_pair(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of documents that may be similar and aren't connected yet.

    Of the shingles that two similar documents share, the rarest has at most as many before it in
    either document as that document may have for itself. This leaves ``room`` for a partner: percent
    times its size at most. A list needs no pair whose documents also share the list before it, as
    those with a common passage do.

    The members of a list with the same label and list before are first paired as one group, so
    connected documents never meet in the join; then the smaller group's members are looked up.
    """
    room = F.lit(100) * F.col("n") - F.lit(100 + percent) * F.col("place")
    useful = lists.withColumn("room", room).where(F.lit(percent * percent) * F.col("n") <= 100 * F.col("room")).withColumn(
        "before", F.coalesce(F.lag("shingle").over(Window.partitionBy("node").orderBy("place")), F.lit(0)))
    group = ["shingle", "label", "before"]
    groups = useful.groupBy(*group).agg(F.count("*").alias("members"), F.min("n").alias("n"), F.max("room").alias("room"))
    side = lambda rows, x: rows.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in rows.columns if c != "shingle"])
    fit = lambda x, y: (percent * F.col(f"n_{y}") <= F.col(f"room_{x}")) & (percent * F.col(f"n_{x}") <= F.col(f"room_{y}"))
    pairs = side(groups, "x").join(side(groups, "y"), "shingle").where(
        "label_x != label_y AND (before_x != before_y OR before_x = 0) AND (members_x, label_x) < (members_y, label_y)"
    ).where(fit("x", "y"))
    nodes = useful.select(*group, "node", "n", "room")
    some = pairs.drop("n_x", "room_x").join(side(nodes, "x"), ["shingle", "label_x", "before_x"]).where(fit("x", "y"))
    both = some.drop("n_y", "room_y").join(side(nodes, "y"), ["shingle", "label_y", "before_y"]).where(fit("x", "y"))
    return both.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct()


def _row_print(doc_id: Column | str, text: Column | str) -> Column:
    return F.xxhash64(doc_id, text)


def _rows_with_groups(spark: SparkSession, docs: DataFrame, percent: int) -> DataFrame:
    """The columns of ``near_duplicates`` with ``row``, the row's fingerprint, and ``label``, its group's number."""
    docs = docs.select("doc_id", "text", _row_print("doc_id", "text").alias("row"))
    rows = written(spark, with_short_lists(docs, list_ranks(docs), percent), "join-rows")
    nodes = rows.where("n > 0").groupBy("node").agg(F.min("row").alias("row"), F.min("doc_id").alias("first"))
    postings = rows.where(F.col("short").isNotNull()).select("node", "n", F.posexplode("short").alias("place", "shingle")).select(
        "shingle", "node", "n", F.col("place").cast("long"))
    lists = written(
        spark, postings.repartition("shingle").sortWithinPartitions("shingle", "node")
        .mapInArrow(_shared, "shingle bigint, node bigint, n bigint, place bigint"), "join-lists")
    links, sets = without_rows(spark, "a bigint, b bigint"), SetReader(spark, docs, nodes)
    for turn in range(ROUNDS + 1):
        known = lists.withColumn("label", F.col("node"))
        if turn:
            known = lists.join(nearby(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
            several = known.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            known = written(spark, known.join(several.select("shingle"), "shingle"), "join-open")
        known = known.select("shingle", "node", "n", "label", "place")
        if turn < ROUNDS:
            candidates = _candidates(
                known.repartition("shingle").sortWithinPartitions("shingle", F.xxhash64(F.lit(turn), "node"))
                .mapInArrow(with_leaders, "a bigint, n_a bigint, b bigint, n_b bigint"), percent)
        else:
            candidates = _every_pair(known, percent)
        candidates = written(spark, candidates, "join-pairs")
        links = links.union(written(spark, similar(spark, candidates, sets, percent), "join-links"))
    labels = components(spark, links)
    least = (
        nodes.join(labels, "node", "left").select("node", "first", F.coalesce("label", "node").alias("label"))
    )
    ids = least.join(least.groupBy("label").agg(F.min("first").alias("component")), "label").select("node", "component", "label")
    return rows.join(ids.withColumnRenamed("node", "of"), (F.col("node") == F.col("of")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"), "row", "label")


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_shingles`` and ``component_id``.

    Two documents are linked if at least ``percent`` of the shingles of both are shared: runs of
    five words, with A-Z as a-z, or the whole text if it has fewer words. ``component_id`` is the
    smallest doc_id that links lead to, the document's own included. Null and empty texts have no
    shingles and no links. Repeated rows are copies like any other; null doc_ids are never the
    smallest.
    """
    return _rows_with_groups(spark, docs, percent).drop("row", "label")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with its columns as they are.

    It has the group's smallest doc_id. A row delivered again is a near-duplicate like any other,
    while unrelated texts with the same doc_id all stay, as do rows without a doc_id or a text.
    """
    own = docs.toDF(*[f"d{i}" for i in range(len(docs.columns))])
    at = {c: F.col(f"d{docs.columns.index(c)}") for c in ("doc_id", "text")}
    found = _rows_with_groups(spark, own.select(*[c.alias(n) for n, c in at.items()]), percent)
    found = written(spark, found.where("doc_id IS NOT NULL AND n_shingles > 0"), "join-groups")
    first = found.where("component_id = doc_id").groupBy("label").agg(F.min("row").alias("first"))
    rows = found.groupBy("row", "label").agg(F.count("*").alias("n")).join(first, "label")
    others = written(spark, rows.select("row", (F.col("row") == F.col("first")).alias("stays"), "n").where("NOT stays OR n > 1"), "join-others")
    marked = own.withColumn("row", _row_print(at["doc_id"], at["text"])).join(others, "row", "left")
    once = marked.where("stays IS NULL").union(marked.where("stays").dropDuplicates(["row"]))  # only repeated rows are moved
    return once.select(*own.columns).toDF(*docs.columns)


def ngram_join_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents with their near-duplicates."""
    return near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
