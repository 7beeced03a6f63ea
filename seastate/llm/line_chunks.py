"""Removal of repeated multi-line chunks, with built-in DataFrame functions only.

A hash that rolls over the hashes of a text's lines decides where chunks end, so an inserted line moves
no ends but those beside it, and a repeated stretch has the same chunks wherever it stands. Chunks of
two lines and more are looked up in the whole corpus. A repeated stretch can begin and end inside a
chunk; for those ends, and for blocks shorter than a chunk, the pairs of lines outside repeated chunks
are looked up too. What was found before, by (doc_id, line) order, is removed once its bytes agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import written

#: A chunk ends where this many low bits of the rolling hash are zero: after four lines on average.
END_BITS = 2


def _has_text(line: Column) -> Column:
    return line.rlike(r"\S")


def _hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def _next(values: Column | str) -> Column:
    """The array from its second value on."""
    return F.slice(values, 2, F.greatest(F.size(values), F.lit(0)))


def _ends_chunk(a: Column, b: Column) -> Column:
    """Whether a chunk ends between two lines, by the cyclic hash of both."""
    rolled = F.shiftleft(a, 1).bitwiseOR(F.shiftrightunsigned(a, 63)).bitwiseXOR(b)
    return rolled.bitwiseAND(F.lit((1 << END_BITS) - 1)) == 0


def with_chunks(docs: DataFrame) -> DataFrame:
    """Each chunk of each text: doc_id, ``start`` and ``size`` in lines with text, ``print``, and ``pairs``.

    ``pairs`` has the fingerprint of each line of the chunk with the next line, which for the last one
    belongs to the chunk after it.
    """
    hashed = docs.select("doc_id", _hashes(F.filter(F.split("text", "\n", -1), _has_text)).alias("line"))
    following = _next("line")
    ends = F.transform(F.zip_with("line", following, _ends_chunk), lambda end, i: F.when(end, i + 1))
    pairs = F.zip_with("line", following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(F.array(a, b))))
    cut = hashed.where(F.size("line") > 1).select("doc_id", "line", pairs.alias("pairs"), F.filter(ends, F.isnotnull).alias("ends"))
    chunk = lambda start, end: F.struct(
        start.alias("start"), (end - start).alias("size"),
        F.when(end - start > 1, F.xxhash64(F.slice("line", start + 1, end - start))).otherwise(F.xxhash64("doc_id", start)).alias("print"),
        F.slice("pairs", start + 1, end - start).alias("pairs"))
    return cut.select("doc_id", F.inline(F.zip_with(
        F.concat(F.array(F.lit(0)), "ends"), F.concat("ends", F.array(F.size("line"))), chunk)))


def _pieces(docs: DataFrame) -> DataFrame:
    """What is looked up: chunks that occur several times, and pairs of lines that aren't inside a repeat of one."""
    chunks = with_chunks(docs)
    first = chunks.where("size > 1").groupBy("print").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = chunks.join(first, "print", "left").withColumn(
        "again", F.col("n").isNotNull() & ~F.struct("doc_id", "start").eqNullSafe(F.col("first")))
    whole = F.when(F.col("n").isNotNull(), F.array(F.struct("start", "size", "print")))
    pairs = F.transform("pairs", lambda p, i: F.when(
        p.isNotNull() & (~F.col("again") | (i == F.col("size") - 1)),
        F.struct((F.col("start") + i).alias("start"), F.lit(2).alias("size"), p.alias("print"))))
    return marked.select("doc_id", F.inline(F.filter(F.concat(F.coalesce(whole, F.array()), pairs), F.isnotnull)))


def _removed(found: Column | str, at: Column | str) -> Column:
    """The places of the ``found`` lines with text, and of lines without text between two of them in a row."""
    last = lambda a, b: F.when(b == a + 1, F.get(at, b) - 1).otherwise(F.get(at, a))
    return F.flatten(F.zip_with(found, _next(found), lambda a, b: F.sequence(F.get(at, a), last(a, b))))


def without_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, text without repeated chunks, n_lines before, n_removed lines.

    Every block of two lines and more that occurred before is removed, and no single line is. Lines
    without text don't count: they stay, but for those inside a removed block, and two blocks that
    differ in them only are equal. The first occurrence is no repeat, so every line that is removed
    stays somewhere before. Rows with the same doc_id count as one document, so repeated rows keep the
    same chunks; null doc_ids form one such document. Null text stays null and has no lines. An empty
    table gives an empty one, and other columns are ignored.

    Only fingerprints are compared across the corpus. The text of a repeated piece's first
    occurrence then goes to the documents that repeat it, and is compared there byte by byte.
    """
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key")
    rows, split = docs.select(key, "doc_id", "text"), F.split("text", "\n", -1)
    pieces = written(docs.sparkSession, _pieces(docs), "line-pieces")
    firsts = (
        pieces.groupBy("print").agg(F.min(F.struct("doc_id", "start", "size")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("print", "first.*")
    )
    block = lambda start, size: F.array_join(F.slice("line", start + 1, size), "\n")
    texts = (
        firsts.groupBy(key).agg(F.collect_list(F.struct("print", "start", "size")).alias("firsts"))
        .join(rows.select("key", F.filter(split, _has_text).alias("line")), "key")
        .select(F.col("key").alias("first_key"), F.inline(F.transform("firsts", lambda f: F.struct(
            f["print"].alias("print"), (f["start"] + f["size"]).alias("end"), f["start"].alias("first_start"),
            block(f["start"], f["size"]).alias("block")))))
        .where(F.xxhash64(_hashes(F.split("block", "\n", -1))) == F.col("print"))
        .groupBy("print").agg(F.min(F.struct("block", "first_key", "first_start", "end")).alias("first"))
    )
    same = F.col("key") == F.col("first.first_key")
    repeats = (
        pieces.join(texts, "print").select(key, "start", "size", "first")
        .where(~same | (F.col("start") != F.col("first.first_start")))
        .groupBy("key").agg(F.collect_set(F.struct(
            "start", "size", F.when(same, F.greatest("start", "first.end")).otherwise(F.col("start")).alias("from"),
            F.col("first.block").alias("block"))).alias("repeats"))
    )
    agrees = lambda r: (F.size("line") >= r["start"] + r["size"]) & (block(r["start"], r["size"]) == r["block"])
    found = F.flatten(F.transform(F.filter("repeats", agrees), lambda r: F.sequence(r["from"], r["start"] + r["size"] - 1)))
    return (
        rows.join(repeats, "key", "left")
        .withColumn("all", split)
        .withColumn("line", F.filter("all", _has_text))
        .withColumn("at", F.filter(F.transform("all", lambda x, i: F.when(_has_text(x), i)), F.isnotnull))
        .withColumn("found", F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<int>")))
        .withColumn("removed", F.coalesce(_removed("found", "at"), F.array().cast("array<int>")))
        .withColumn("kept", F.when(F.size("all") > 0, F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "removed")))
        .select(
            "doc_id",
            F.when(F.size("removed") == 0, F.col("text")).otherwise(
                F.array_join(F.transform("kept", lambda i: F.col("all")[i]), "\n")).alias("text"),
            F.greatest(F.size("all"), F.lit(0)).cast("long").alias("n_lines"),
            F.size("removed").cast("long").alias("n_removed"))
    )


def line_chunks_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the multi-line chunks that an earlier document or line already has."""
    return without_repeated_chunks(spark.read.parquet(f"{root}/documents.parquet"))
