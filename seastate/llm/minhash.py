"""Near-duplicate documents by b-bit MinHash.

The minimum of a hash function over a document's shingles agrees between two documents with a
probability equal to their similarity. Groups of minima, the bands, are keys: documents with a key in
common are candidates. Of each minimum only the lowest bits are kept, packed into a few numbers; how
many of them agree, less those that agree by chance, estimates the similarity of a candidate pair.
Pairs that may be similar enough are confirmed on their full shingle sets.

Documents with equal sets count once. In a large group of near copies all members are first compared
with a few of them; what is connected needs no comparison any more. The documents
that are left with a key in common are all compared in blocks, by their packed bits and then by a bit map of
their shingles, so that only pairs leave a block that are very likely similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from seastate.llm.columns import add_columns, without_rows, written
from seastate.llm.components import components, nearby
from seastate.llm.ngram_join import with_leaders
from seastate.llm.shared_shingles import MAP_BITS, SetReader, bit_map, room_for, similar
from seastate.llm.shingles import Fingerprints, mixed, set_number, shingle_sets

WORDS, PERCENT = 2, 80
#: Two documents of similarity 0.8 have no band in common with a probability of (1 - 0.8**4)**24, 3 in a million.
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
#: Bits kept of each minimum, and how many minima one 64-bit number holds.
BITS, PACKED = 4, 16
#: Standard deviations by which an estimate may fall short of the limit.
SLACK = 6.0
#: Rounds in which a key's documents are compared with a few of them, before the rest is compared in blocks.
ROUNDS, BLOCK = 1, 512
#: So many of them. The blocks send on only pairs that are very likely similar, so a few are enough.
LEADERS = 4

_draw = np.random.default_rng(13)
_FACTORS = _draw.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, (HASHES, 1), np.uint32)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    x, least = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, (1 << 32) - 1, np.uint32)
    for k in range(0, len(x), 2048):  # so that the table stays in the processor's cache
        least = np.minimum(least, (_FACTORS * x[k : k + 2048] + _SHIFTS).min(1))
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    wide = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(0, ROWS, 2):
        key = mixed(key + (wide[:, k] << np.uint64(32) | wide[:, k + 1]), k + 1)
    return key.view(np.int64)


def packed_bits(least: np.ndarray) -> np.ndarray:
    low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, PACKED)
    return np.bitwise_or.reduce(low << (np.arange(PACKED, dtype=np.uint64) * np.uint64(BITS)), 1).view(np.int64)


def least_equal(percent: int) -> int:
    """How many kept minima of a pair must agree for it to be confirmed.

    Unequal minima agree in their kept bits with a probability of 2**-BITS.
    """
    share = percent / 100 + (1 - percent / 100) / (1 << BITS)
    return math.ceil(HASHES * share - SLACK * math.sqrt(HASHES * share * (1 - share)))


def equal_minima(x: str, y: str) -> Column:
    """How many kept minima agree in two columns of packed bits."""
    lowest = int("1" * PACKED, 16)
    unequal = F.lit(0)
    for k in range(HASHES // PACKED):
        both = F.col(x)[k].bitwiseXOR(F.col(y)[k])
        both = both.bitwiseOR(F.shiftrightunsigned(both, 1))
        unequal = unequal + F.bit_count(both.bitwiseOR(F.shiftrightunsigned(both, 2)).bitwiseAND(F.lit(lowest)))
    return F.lit(HASHES) - unequal


def with_sketches(docs: DataFrame) -> DataFrame:
    """``docs`` with ``node``, ``n``, ``bands``, ``bits`` and ``map`` in place of its text.

    A task gives the last three for equal documents once.
    """
    def start():
        prints, seen = Fingerprints(WORDS), set()

        def columns(texts):
            out = []
            for s in shingle_sets(texts, prints):
                node = set_number(s)
                if node in seen or not len(s):
                    out.append((node, len(s), None, None, None))
                    continue
                seen.add(node)
                least = minima(s)
                out.append((node, len(s), band_keys(least), packed_bits(least), np.frombuffer(bit_map(s), np.int64)))
            return [list(c) for c in zip(*out)] or [[]] * 5
        return columns

    longs = ArrayType(LongType())
    fields = [StructField("node", LongType()), StructField("n", LongType()), *[StructField(c, longs) for c in ("bands", "bits", "map")]]
    return add_columns(docs, "text", fields, start).drop("text")


def _sizes_fit(percent: int) -> Column:
    return F.lit(100) * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sizes and packed bits allow the similarity."""
    side = lambda x: nodes.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("bits").alias(f"bits_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.where(_sizes_fit(percent) & (equal_minima("bits_a", "bits_b") >= least_equal(percent))).select("a", "b")


def _with_first(keys: DataFrame, turn: int) -> DataFrame:
    """Each document of a key with those that come first in this round's order, unless they are connected.

    The order is the same for all keys, so two documents with many keys in common meet the same others.
    """
    rows = keys.select("key", "node", F.lit(0).cast("long").alias("n"), "label", F.lit(0).cast("long").alias("place"))
    dealt = rows.repartition("key").sortWithinPartitions("key", F.xxhash64(F.lit(turn), "node"))
    return dealt.mapInArrow(partial(with_leaders, leaders=LEADERS), "a bigint, n_a bigint, b bigint, n_b bigint").select("a", "b").distinct()


def _all_within(keys: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs of unconnected documents with a key in common whose packed bits and bit maps allow the similarity.

    A key's documents are dealt to blocks, and each two blocks meet in a group of their own.
    """
    sizes = keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = keys.join(sizes, "key").join(nodes.select("node", "n", "bits", "map"), "node").withColumn("own", F.pmod(F.hash("node"), F.col("blocks")))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    rows = met.select(group.alias("group"), "node", "label", "n", F.col("own").cast("long"), (F.col("own") == F.col("other")).cast("long").alias("same"),
                      *[F.col("bits")[k].alias(f"b{k}") for k in range(HASHES // PACKED)], *[F.col("map")[k].alias(f"m{k}") for k in range(MAP_BITS // 64)])
    enough, low, maps = least_equal(percent), np.uint64(int("1" * PACKED, 16)), 6 + HASHES // PACKED

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for b in _and_end(batches):
            rows = held if b is None else np.stack([c.to_numpy() for c in b.columns])
            if b is not None and held is not None:
                rows = np.hstack([held, rows])
            if rows is None or not rows.shape[1]:
                continue
            ends = rows.shape[1] if b is None else int(np.searchsorted(rows[0], rows[0, -1]))  # the last group may go on
            rows, held = rows[:, :ends], rows[:, ends:]
            for k in range(1, ends):
                i = np.flatnonzero(rows[0, k:] == rows[0, :-k])
                if not len(i):
                    break
                x, y = rows[:maps, i], rows[:maps, i + k]
                small, large = np.minimum(x[3], y[3]), np.maximum(x[3], y[3])
                fit = (x[2] != y[2]) & ((x[4] != y[4]) | (x[5] == 1)) & (100 * small >= percent * large)
                x, y, i = x[:, fit], y[:, fit], i[fit]
                differ = (x[6:] ^ y[6:]).view(np.uint64)
                differ |= differ >> np.uint64(1)
                differ |= differ >> np.uint64(2)
                likely = HASHES - np.bitwise_count(differ & low).sum(0, dtype=np.int64) >= enough
                x, y, i = x[:, likely], y[:, likely], i[likely]
                room = room_for(percent, x[3], y[3], *(rows[maps:, j].view(np.uint64).T for j in (i, i + k)))
                x, y = x[1, room], y[1, room]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint").distinct()


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_shingles`` and ``component_id``.

    Two documents are linked if at least ``percent`` of the shingles of both are shared: runs of two
    words, with A-Z as a-z, or the whole text if it has fewer words. ``component_id`` is the smallest
    doc_id that links lead to, the document's own included. Null and empty texts have no shingles and
    no links. Repeated rows are copies like any other; null doc_ids are never the smallest. Other
    columns are ignored, and an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    rows = written(spark, with_sketches(docs), "minhash-rows")
    full = rows.where("n > 0")
    nodes = written(spark, full.groupBy("node").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("least_id"), F.min("n").alias("n"),
        F.max(F.struct("bits", "bands", "map")).alias("sketch")).select("node", "row", "least_id", "n", "sketch.*"), "minhash-nodes")
    keys = nodes.select("node", F.explode("bands").alias("key"))
    several = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high").select("key")
    keys = written(spark, keys.join(several, "key"), "minhash-keys")
    links, sets = without_rows(spark, "a bigint, b bigint"), SetReader(spark, docs, nodes, WORDS)
    checked = links
    for turn in range(ROUNDS + 1):
        known = keys.withColumn("label", F.col("node"))
        if turn:
            known = keys.join(nearby(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
            several = known.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            known = written(spark, known.join(several.select("key"), "key"), "minhash-open")
        pairs = _likely(_with_first(known, turn), nodes, percent) if turn < ROUNDS else _all_within(known, nodes, percent)
        pairs = written(spark, pairs.join(checked, ["a", "b"], "left_anti"), "minhash-pairs")
        checked = checked.union(pairs)
        links = links.union(written(spark, similar(spark, pairs, sets, percent), "minhash-links"))
    labels = nodes.select("node", "least_id").join(components(spark, links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labels.groupBy("label").agg(F.min("least_id").alias("component"))
    of_node = labels.join(least, "label").select(F.col("node").alias("of"), "component")
    return rows.join(of_node, (F.col("node") == F.col("of")) & (F.col("n") > 0), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def minhash_job(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents with their near-duplicates, and mark the one of each group to keep."""
    found = near_duplicates(spark, spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
