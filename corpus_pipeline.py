"""From raw documents to training shards.

Each stage takes the documents that the one before it kept and returns a table with the same
columns; the last one adds the shard and the place in it. ``run`` writes each stage's result to the
shared checkpoint folder and reads it again, so a lost executor never sets the work back by more
than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seastate.llm import contamination, mixing, ngram_join, quality, sharding
from seastate.llm.columns import written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the quality rules of their language and source reject."""
    return quality.keep_good(spark, docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With one document of each group of near-duplicates."""
    return ngram_join.keep_one_of_each(spark, docs)


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that hold a passage of the benchmark in ``sf_dir``."""
    return contamination.remove_contaminated(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens follow the target shares of sources, languages and topics."""
    return mixing.mixed(spark, docs, size=mixing.SIZE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffled into 16 shards of equal size."""
    return sharding.shuffled_into_shards(spark, docs)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram join", keep_distinct),
    ("decontamination", keep_unseen),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents in ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
