"""Checks pairs of documents on their full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import encoded, parts, roughly_in, without_rows, written
from seastate.llm.shingles import WORDS, Fingerprints, shingle_sets

#: Bits of the map that stands for a set in the first comparison.
MAP_BITS = 2048


def bit_map(shingles: np.ndarray, bits: int = MAP_BITS) -> bytes:
    """A bit for each remainder that occurs among the shingles."""
    found = np.zeros(bits, np.uint8)
    found[shingles & np.uint64(bits - 1)] = 1
    return np.packbits(found).tobytes()


def fitting_map(shingles: np.ndarray) -> bytes:
    """A bit map with at least two bits for each shingle, as a full one would rule no pair out."""
    return bit_map(shingles, max(MAP_BITS, 1 << (2 * len(shingles) - 1).bit_length()))


def folded(maps: list[bytes], size: int) -> np.ndarray:
    """Bit maps as rows of ``size`` bytes; the parts of longer ones are laid over each other."""
    return np.stack([np.bitwise_or.reduce(np.frombuffer(m, np.uint64).reshape(-1, size // 8)) for m in maps])


def room_for(percent: int, n: np.ndarray, m: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets of the sizes ``n`` and ``m`` with the bit maps ``x`` and ``y``, a row each, may be similar.

    Each bit that only one set has stands for a shingle at least that the other lacks.
    """
    lacking = lambda own, other: np.bitwise_count(own & ~other).sum(1, dtype=np.int64)
    most = np.minimum(n - lacking(x, y), m - lacking(y, x))
    return 100 * most >= percent * (n + m - most)


class SetReader:
    """What pairs of documents need of their shingle sets; each is made from its text once and kept.

    ``docs`` has ``row`` and ``text``, ``nodes`` tells for each ``node`` a ``row`` with its text.
    """

    def __init__(self, spark: SparkSession, docs: DataFrame, nodes: DataFrame, words: int = WORDS):
        self.spark, self.docs, self.nodes, self.words = spark, docs.select("row", "text"), nodes.select("node", "row"), words
        self.known = {kind: without_rows(spark, f"node bigint, n bigint, {kind} binary") for kind in ("bits", "shingles")}

    def maps(self, pairs: DataFrame) -> DataFrame:
        """``node``, ``n`` and the bit map ``bits`` of at least the documents in ``pairs`` (a, b)."""
        return self._of(pairs, "bits", fitting_map)

    def sets(self, pairs: DataFrame) -> DataFrame:
        """``node``, ``n`` and all ``shingles`` of at least the documents in ``pairs`` (a, b)."""
        return self._of(pairs, "shingles", np.ndarray.tobytes)

    def _of(self, pairs: DataFrame, kind: str, pack: Callable[[np.ndarray], bytes]) -> DataFrame:
        known, words = self.known[kind], self.words
        ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        new = written(self.spark, ends.join(known.select("node"), "node", "left_anti").join(self.nodes, "node"), "set-ends")

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            prints = Fingerprints(words)
            for b in parts(batches):
                sets = list(shingle_sets(encoded(b.column(1)), prints))
                columns = [b.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(pack, sets), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "n", kind])

        texts = roughly_in(self.docs, "row", new.select("row"), then=read, schema=f"row bigint, n bigint, {kind} binary")
        self.known[kind] = known.union(written(self.spark, new.join(texts, "row").select("node", "n", kind), f"set-{kind}"))
        return self.known[kind]


def _sides(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    for x in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns]), x)
    return pairs.select("a", "b", *[f"{c}_{x}" for x in ("a", "b") for c in columns])


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose bit maps leave room for the similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches):
            n, x, m, y = (c.to_numpy(zero_copy_only=False) for c in b.columns[2:])
            sizes, possible = np.array([min(len(i), len(j)) for i, j in zip(x, y)]), np.zeros(len(b), bool)
            for size in np.unique(sizes):
                at = sizes == size
                possible[at] = room_for(percent, n[at], m[at], folded(x[at], size), folded(y[at], size))
            yield b.select([0, 1]).filter(pa.array(possible))

    return _sides(pairs, sets, "n", "bits").mapInArrow(compare, "a bigint, b bigint")


def similar(spark: SparkSession, pairs: DataFrame, sets: SetReader, percent: int) -> DataFrame:
    """The distinct ``pairs`` (a, b) that share at least ``percent`` of the shingles of both.

    Bit maps rule most of the others out, so that whole sets are made and travel only for pairs that are
    likely similar. Those are compared by binary search of one set in the other.
    """
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in parts(batches):
            alike = []
            for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist()):
                x, y = sorted((np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)), key=len)
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield b.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    possible = written(spark, _possible(pairs, sets.maps(pairs), percent), "possible-pairs")
    return _sides(possible, sets.sets(possible), "shingles").mapInArrow(probe, "a bigint, b bigint")
