"""Uniform shuffling of documents into shards of exact sizes.

Sorting a corpus by a random key needs a full range sort, and dealing rows out at random gives
uneven shards. Here the number of rows that each part of the input sends to each shard is drawn
first, from the multivariate hypergeometric distribution that a uniform shuffle would give. Each
part then permutes its rows and deals them out by those numbers, and each shard permutes what it got.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seastate.llm.columns import small_table

#: Rows that one task permutes, while parts and blocks stay below MOST_PARTS.
TASK_ROWS = 4_000
MOST_PARTS = 2_048


def communication_matrix(rows: np.ndarray, sizes: np.ndarray, seed: int) -> np.ndarray:
    """How many rows each part sends to each block: row sums are ``rows``, column sums ``sizes``."""
    draw, left = np.random.default_rng(seed), sizes.copy()
    matrix = np.zeros((len(rows), len(sizes)), np.int64)
    for part, n in enumerate(rows):
        matrix[part] = draw.multivariate_hypergeometric(left, n, method="marginals")
        left -= matrix[part]
    return matrix


def shuffled_into_shards(spark: SparkSession, docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot``, its place in the shard from 0 without gaps.

    Shard sizes differ by one row at most. The result depends only on the rows and the seed, so
    tasks that run again after a loss agree with the first run. Nulls are values like any other,
    equal rows are dealt out separately, and an empty table gives an empty one. Earlier columns
    named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    own = docs.toDF(*[f"d{i}" for i in range(len(docs.columns))])
    content = [F.col(f.name) for f in own.schema if "map<" not in f.dataType.simpleString()]
    total = own.count()
    parts = min(MOST_PARTS, max(1, -(-total // TASK_ROWS)))
    blocks = min(MOST_PARTS // shards + 1, max(1, -(-total // (TASK_ROWS * shards))))  # in each shard
    keyed = own.withColumns({
        "key": F.xxhash64(F.lit(seed), *content), "again": F.xxhash64(F.lit(seed + 1), *content),
    }).withColumn("part", F.pmod("key", F.lit(parts)).cast("int"))

    rows = np.zeros(parts, np.int64)
    for part, n in keyed.groupBy("part").count().collect():  # at most MOST_PARTS rows
        rows[part] = n
    shard_rows = np.array([total // shards + (s < total % shards) for s in range(shards)])
    sizes = np.array([n // blocks + (b < n % blocks) for n in shard_rows for b in range(blocks)])
    ends = np.cumsum(communication_matrix(rows, sizes, seed), axis=1).reshape(parts, shards, blocks)
    offsets = np.cumsum(sizes.reshape(shards, blocks), axis=1) - sizes.reshape(shards, blocks)
    plan = small_table(
        spark, [list(range(parts)), ends[:, :, -1].tolist(), ends.tolist()],
        "part int, shard_ends array<bigint>, block_ends array<array<bigint>>")
    shard, block = np.indices(offsets.shape)
    starts = small_table(spark, [x.ravel().tolist() for x in (shard, block, offsets)], "shard int, block int, first bigint")

    passed = lambda array: F.size(F.filter(array, lambda end: end <= F.col("place")))
    first = Window.partitionBy("part").orderBy("key", "again")
    second = Window.partitionBy("shard", "block").orderBy("again", "key")
    return (
        keyed.withColumn("place", F.row_number().over(first) - 1)
        .join(F.broadcast(plan), "part")  # its size is bounded by MOST_PARTS squared
        .withColumn("shard", passed(F.col("shard_ends")))
        .withColumn("block", passed(F.col("block_ends")[F.col("shard")]))
        .drop("shard_ends", "block_ends")
        .withColumn("place", F.row_number().over(second) - 1)
        .join(F.broadcast(starts), ["shard", "block"])
        .select(*[F.col(f"d{i}").alias(n) for i, n in enumerate(docs.columns)], "shard",
                (F.col("first") + F.col("place")).alias("slot"))
    )


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """Assign every document to one of 16 shards: its size in bytes, checksum, shard and slot."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_into_shards(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
