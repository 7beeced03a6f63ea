"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's rounds over all vectors. To save comparisons, each block of vectors
holds a cover tree for every part: a node stands for all points within a radius of its centre and
knows their number and sum. If one entry is nearer to the centre than any other by more than twice
the radius, it is the nearest for the whole subtree, by the triangle inequality. Only nodes where
that doesn't hold are opened, down to their points, which are compared one by one.

Components are whole numbers and all arithmetic is exact, so neither the blocks nor the trees nor
the order of rows change the result.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seastate.llm.columns import written
from seastate.session import shared_value

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 1024
#: Components beyond this size would make squared distances too large for 64 bits.
LARGEST = 65_536.0
#: Vectors in one block, and points below which a node isn't divided any further.
BLOCK, LEAF = 16_384, 32


@dataclass
class CoverTree:
    """The points of a block, ordered so that each node's are next to each other, and the nodes."""

    points: np.ndarray  # distinct points
    counts: np.ndarray  # how often each occurs
    row: np.ndarray  # the place among the points of each vector of the block
    centre: np.ndarray  # of each node, a place among the points
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray  # the children of a node are next to each other
    children: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray


def cover_tree(vectors: np.ndarray) -> CoverTree:
    """Divides points into balls of half the radius again and again; equal points are one."""
    points, row, counts = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
    exact = points.astype(np.float64)
    order = np.arange(len(points))
    nodes = [[0, 0, len(points), 0.0, 0, 0]]  # centre, start, end, radius, first child, children
    k = 0
    while k < len(nodes):
        centre, start, end = nodes[k][:3]
        inside = order[start:end].copy()
        far = np.sqrt(((exact[inside] - exact[centre]) ** 2).sum(1))
        nodes[k][3] = float(far.max(initial=0.0))
        if end - start > LEAF:
            reach, found, at = nodes[k][3] / 2, [], start
            nodes[k][4] = len(nodes)
            while len(inside):
                near = far <= reach
                near[np.argmin(far)] = True
                ball = inside[near]
                order[at : at + len(ball)] = ball
                found.append([centre, at, at + len(ball), 0.0, 0, 0])
                at, inside = at + len(ball), inside[~near]
                if len(inside):
                    centre = inside[0]
                    far = np.sqrt(((exact[inside] - exact[centre]) ** 2).sum(1))
            nodes[k][5] = len(found)
            nodes += found
        k += 1
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    centre, start, end, radius, first, children = map(np.array, zip(*nodes))
    counts = counts[order]
    before = lambda x: np.concatenate([np.zeros((1, *x.shape[1:]), np.int64), np.cumsum(x, 0)])
    sums, sizes = before(points[order].astype(np.int64) * counts[:, None]), before(counts)
    return CoverTree(
        points[order], counts, place[row.ravel()], place[centre], start, end, radius, first, children,
        sums[end] - sums[start], sizes[end] - sizes[start])


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances, exact: as floats while they are whole numbers below 2**53, else as integers."""
    most = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * float(most) ** 2 * points.shape[1] < 2**53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return (p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)


def assign(tree: CoverTree, entries: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Nearest entries: whole nodes with theirs, and the points that had to be compared with theirs.

    Of several nearest ones the first counts.
    """
    whole, single, open_ = [], [np.zeros(0, np.int64)], np.zeros(1, np.int64)
    while len(open_):
        far = np.sqrt(_distances(tree.points[tree.centre[open_]], entries).astype(np.float64))
        nearest = far.argmin(1)
        least = far[np.arange(len(far)), nearest]
        far[np.arange(len(far)), nearest] = np.inf
        sure = far.min(1) - least > 2 * tree.radius[open_] + 1e-6 * (1 + least)
        whole.append((open_[sure], nearest[sure]))
        rest = open_[~sure]
        inner = tree.children[rest] > 0
        single.append(_ranges(tree.start[rest[~inner]], tree.end[rest[~inner]]))
        rest = rest[inner]
        open_ = _ranges(tree.first_child[rest], tree.first_child[rest] + tree.children[rest])
    single = np.concatenate(single)
    return whole, single, _distances(tree.points[single], entries).argmin(1)


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _totals(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sum."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    whole, single, nearest = assign(tree, entries)
    for nodes, theirs in whole:
        np.add.at(counts, theirs, tree.sizes[nodes])
        np.add.at(sums, theirs, tree.sums[nodes])
    np.add.at(counts, nearest, tree.counts[single])
    np.add.at(sums, nearest, tree.points[single].astype(np.int64) * tree.counts[single, None])
    return counts, sums


def _codes(tree: CoverTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector of the block and the squared distance to it."""
    nearest = np.zeros(len(tree.points), np.int64)
    whole, single, theirs = assign(tree, entries)
    for nodes, entry in whole:
        nearest[_ranges(tree.start[nodes], tree.end[nodes])] = np.repeat(entry, tree.end[nodes] - tree.start[nodes])
    nearest[single] = theirs
    error = ((tree.points.astype(np.int64) - entries[nearest]) ** 2).sum(1)
    return nearest[tree.row], error[tree.row]


def usable(vector: Column) -> Column:
    """Whether a vector can be encoded: not null, and all components numbers of at most LARGEST."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))


def _parts(vectors: pa.Array, width: int) -> np.ndarray:
    """The parts (part, vector, component) of vectors as whole numbers; shorter vectors end in zeros."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).astype(np.int32)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.zeros((len(sizes), PARTS * width), np.int32)
    full[np.repeat(np.arange(len(sizes)), sizes), _ranges(np.zeros_like(sizes), sizes)] = flat
    return full.reshape(len(sizes), PARTS, width).transpose(1, 0, 2)


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """One row for each block of vectors: their other columns as lists, and the trees of their parts."""
    others = rows.schema.fields[:-1]
    schema = T.StructType([*[T.StructField(f.name, T.ArrayType(f.dataType)) for f in others], T.StructField("trees", T.BinaryType())])

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), c.combine_chunks()) for c in table.columns[:-1]]
        trees = [cover_tree(p) for p in _parts(table.columns[-1].combine_chunks(), width)]
        return pa.RecordBatch.from_arrays([*lists, pa.array([pickle.dumps([vars(t) for t in trees])], pa.binary())], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for b in batches:
            for k in range(0, len(b), BLOCK):
                piece = b.slice(k, BLOCK)
                if held and sum(map(len, held)) + len(piece) > BLOCK:
                    yield block(held)
                    held = []
                held.append(piece)
        if held and sum(map(len, held)):
            yield block(held)

    return rows.mapInArrow(run, schema)


def _unpacked(trees: bytes) -> list[CoverTree]:
    return [CoverTree(**t) for t in pickle.loads(trees)]


def _next_round(spark: SparkSession, blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts that it is nearest to."""
    shared, width = shared_value(spark, books), books.shape[2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared()
        counts, sums = np.zeros(now.shape[:2], np.int64), np.zeros(now.shape, np.int64)
        for b in batches:
            for trees in b.column(0).to_pylist():
                for k, tree in enumerate(_unpacked(trees)):
                    c, s = _totals(tree, now[k])
                    counts[k] += c
                    sums[k] += s
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["part", "entry", "n", *[f"s{i}" for i in range(width)]])

    sums = [f"s{i}" for i in range(width)]
    schema = ", ".join(f"{c} bigint" for c in ["part", "entry", "n", *sums])
    totals = blocks.select("trees").mapInArrow(run, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ["n", *sums]])
    books = books.copy()
    for part, entry, n, *total in totals.collect():  # one row for each entry
        books[part, entry] = [t // n for t in total]
    return books


def encoded_vectors(
    spark: SparkSession, vectors: DataFrame, id_column: str, vector_column: str, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """The other columns of ``vectors`` with ``code`` and ``error``, and the codebooks (part, entry, component).

    A vector is cut into PARTS equal parts; where lengths differ or can't be divided, vectors count as
    ending in zeros. The codebooks start as the parts of the vectors with the smallest ids, nulls last,
    and of equal ids those with the smaller vectors. Each round moves every entry to the mean of its
    parts; entries without any stay. ``code`` has two hex digits for each part's entry, ``error`` is
    the squared distance summed over parts. Vectors that are null, empty, too large or not all numbers
    are left out. Without any others the codebooks are empty.
    """
    rows = vectors.where(usable(F.col(vector_column)))
    rows = rows.select(*[c for c in vectors.columns if c != vector_column], F.col(vector_column).alias("_vector"))
    width = -(-(rows.agg(F.max(F.size("_vector"))).first()[0] or 0) // PARTS)
    first = rows.orderBy(F.col(id_column).asc_nulls_last(), "_vector").select(F.col("_vector").cast("array<double>")).limit(entries)
    start = pa.array([r[0] for r in first.collect()], pa.list_(pa.float64()))
    books = _parts(start, width).astype(np.int64)
    blocks = written(spark, _blocks(rows, width), "vector-blocks")
    for _ in range(rounds if len(start) else 0):
        books = _next_round(spark, blocks, books)
    shared = shared_value(spark, books)
    names = [f.name for f in blocks.schema.fields[:-1]]
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = shared()
        for b in batches:
            for i in range(len(b)):
                found = [_codes(tree, now[k]) for k, tree in enumerate(_unpacked(b.column(len(names))[i].as_py()))]
                codes = np.stack([c for c, _ in found], 1).astype(np.uint8)
                text = [c.tobytes().hex() for c in codes]
                error = np.sum([e for _, e in found], 0)
                yield pa.RecordBatch.from_arrays([*[b.column(k)[i].values for k in range(len(names))], pa.array(text), pa.array(error)], names=schema.names)

    return blocks.mapInArrow(run, schema), books


def codebooks_digest(books: np.ndarray) -> str:
    """A digest of all components, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Encode all embeddings, and tell how much each label loses by it."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "label", "embedding")
    codes, books = encoded_vectors(spark, vectors, "vec_id", "embedding")
    codes = written(spark, codes, "vector-codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
