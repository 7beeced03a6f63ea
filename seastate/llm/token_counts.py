"""Token counts with a cache keyed by content and tokenizer digests.

Counting tokens is the dearest step of corpus accounting, and most of a corpus doesn't change from
one delivery to the next. Counts live in a table keyed by the digests of the text and the tokenizer;
only texts that it lacks are encoded, each distinct text once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import parts, without_rows
from seastate.session import work_path

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens bigint"
#: Distinct words whose counts a Python worker remembers before it starts afresh.
WORD_MEMORY = 500_000


def token_counter(definition: str):
    """A function from a list of texts to their token counts, without added special tokens.

    ``definition`` is the content of a ``tokenizers`` JSON file. Special tokens written in a text
    count as one token, as is the library's default.

    A plain byte-level BPE never merges across a space that a word follows. Its texts are cut there,
    and each distinct word is encoded once and remembered. Texts in which other white space follows
    a space, and those of other kinds of tokenizers, are encoded whole.
    """
    import json

    from tokenizers import Tokenizer

    model = Tokenizer.from_str(definition)
    kind = json.loads(definition)
    before = kind.get("pre_tokenizer") or {}
    by_word = (
        kind["model"]["type"] == "BPE" and not kind.get("normalizer") and before.get("type") == "ByteLevel"
        and before.get("use_regex", True) and not before.get("add_prefix_space")
        and not any(t["single_word"] or t["lstrip"] or t["rstrip"] or " " in t["content"] for t in kind["added_tokens"])
    )
    encode = lambda texts: [len(e) for e in model.encode_batch_fast(texts, add_special_tokens=False)]
    if not by_word:
        return encode
    known: dict[str, float] = {}

    def count(text: str) -> int:
        first, *rest = text.split(" ")
        if new := [w for w in set(rest) if w not in known]:
            if len(known) > WORD_MEMORY:
                known.clear()
                new = list(set(rest))
            counts = encode([f" {w}" for w in new])
            known.update((w, n if w and not w[0].isspace() else math.nan) for w, n in zip(new, counts))
        total = sum(map(known.__getitem__, rest))
        return encode([text])[0] if math.isnan(total) else total + encode([first])[0]

    return lambda texts: [count(t) for t in texts]


def tokenizer_definition(path: str | None = None) -> str:
    """The content of a ``tokenizers`` JSON file, by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def content_digest(text: Column) -> Column:
    """The key of a text in the cache; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def counts_by_content(spark: SparkSession, docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """``content`` and ``n_tokens`` of every text in the cache, once those of ``docs`` are in it.

    ``cache`` is the folder of the cache table; it is made if absent and only ever appended to.
    Two jobs that miss the same text at once may both append it, so it is read through a
    de-duplication.
    """
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    without_rows(spark, CACHE_SCHEMA).write.mode("append").parquet(cache)

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE_SCHEMA).parquet(cache)
        return table.where(F.col("tokenizer") == tokenizer).groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    misses = (
        docs.select(content_digest(F.col("text")).alias("content"), text.alias("text"))
        .join(stored(), "content", "left_anti")
        .dropDuplicates(["content"])
    )
    shared = spark.sparkContext.broadcast({"definition": definition})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        kept = shared.value  # stays in the Python worker, and with it the words that earlier tasks counted
        if "counter" not in kept:
            kept["counter"] = token_counter(kept["definition"])
        count = kept["counter"]
        for b in parts(batches):
            n = count(b.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([tokenizer] * len(n), pa.string()), pa.array(n, pa.int64())],
                names=["content", "tokenizer", "n_tokens"])

    misses.mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(cache)
    return stored()


def with_token_counts(spark: SparkSession, docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``cache`` is as in ``counts_by_content``. Null text counts as empty. Repeated rows each get their
    count.
    """
    counts = counts_by_content(spark, docs, definition, cache)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return (
        docs.select("doc_id", content_digest(F.col("text")).alias("content"), n_bytes)
        .join(counts, "content")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def token_counts_job(
    spark: SparkSession, root: str, tokenizer: str | None = None, limit: int = 1024, cache: str | None = None
) -> DataFrame:
    """Count the tokens of all documents and mark those over ``limit``.

    ``tokenizer`` is the path of a ``tokenizers`` JSON file, by default byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names. Without ``cache`` the job starts a new one.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = with_token_counts(spark, docs, tokenizer_definition(tokenizer), cache or work_path(spark, "token-cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
