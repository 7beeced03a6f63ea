"""Merkle manifest of a dataset: one root digest for all rows, and a short proof for each.

Every row is a leaf. Rows are grouped (here by language) and put in order; each run of ``FANOUT``
neighbours becomes the digest of its members, level by level, until one node is left for the group.
The groups' last nodes are put together in the same way. A row can then be checked against the root
with nothing but its siblings on the way up, so a copy of a part of the data needs no second copy.

A level is one aggregate: conditional aggregates spread the children of each parent over as many
columns as a parent has places. All columns joined give the parent's digest; without a child's own
column they are its siblings. Digests travel as 32 bytes and are hashed as lower-case hex text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seastate.llm.columns import written
from seastate.operators.ranking import numbered

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_BYTES = 32


def leaf_digest(*values: Column | str) -> Column:
    """The digest of a row: of each value ``-`` if it is null, else its UTF-8 length, ``:`` and itself."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def as_text(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


def _digest_of(joined: Column) -> Column:
    """The digest of digests that stand one after another."""
    return F.unhex(F.sha2(as_text(joined), 256))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: the digests of each run's children one after another, and the digest of them all.

    A node that is the last of its group goes up as it is.
    """
    slot = F.pmod("_at", F.lit(FANOUT))
    columns = [f"_c{k}" for k in range(FANOUT)]
    spread = nodes.groupBy("_group", F.floor(F.col("_at") / FANOUT).alias("_at")).agg(
        F.min("_size").alias("_size"), *[F.max(F.when(slot == k, F.col("_digest"))).alias(c) for k, c in enumerate(columns)])
    joined = F.concat(*[F.coalesce(c, F.unhex(F.lit(""))) for c in columns])
    return spread.select("_group", "_at", "_size", joined.alias("_children")).select(
        "_group", "_at", F.ceil(F.col("_size") / FANOUT).alias("_size"), "_children",
        F.when(F.col("_size") > 1, _digest_of(F.col("_children"))).otherwise(F.col("_children")).alias("_digest"))


def _with_paths(children: DataFrame, parents: DataFrame) -> DataFrame:
    """``children`` with ``_path``: what stands before and after each in its run, then the same of its parents."""
    up = parents.select(
        F.col("_group").alias("_g"), F.col("_at").alias("_p"), F.col("_children").alias("_run"), F.col("_path").alias("_above"), "_top")
    own = F.pmod("_at", F.lit(FANOUT)).cast("int") * DIGEST_BYTES
    siblings = F.struct(F.substring("_run", F.lit(1), own).alias("before"), F.substring("_run", own + 1 + DIGEST_BYTES, F.lit(FANOUT * DIGEST_BYTES)).alias("after"))
    found = children.join(up, (F.col("_group") == F.col("_g")) & (F.floor(F.col("_at") / FANOUT) == F.col("_p")))
    path = F.when(F.col("_size") > 1, F.concat(F.array(siblings), F.col("_above"))).otherwise(F.col("_above"))
    return found.withColumn("_path", path).drop("_g", "_p", "_above", "_run")


def _tree(spark: SparkSession, leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``leaves`` with ``_top``, the last node of their group, and the ``_path`` to it.

    ``leaves`` has ``_group``, ``_at``, ``_size`` and ``_digest``. ``above`` adds ``_top`` and the rest
    of the path to the table of last nodes.
    """
    levels, size = [leaves], leaves.agg(F.max("_size")).first()[0] or 0
    while size > 1:
        levels.append(written(spark, _parents(levels[-1]), "manifest-level"))
        size = -(-size // FANOUT)
    paths = above(levels.pop())
    while levels:
        paths = _with_paths(levels.pop(), paths)
        if levels:
            paths = written(spark, paths, "manifest-paths")
    return paths


def with_proofs(spark: SparkSession, rows: DataFrame, leaf: str, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``subroot`` and ``root`` (digests) and ``path``, the siblings of each on the way up.

    ``leaf`` names the column with a row's digest, ``group`` and ``order`` what groups and orders rows.
    Null groups and keys come first. Rows with the same key are ordered by their digests, so equal
    rows are leaves of their own next to each other and the order of delivery doesn't matter. An
    empty table gives an empty one.
    """
    leaves = numbered(spark, rows.withColumn("_digest", F.col(leaf)), [group], order, ["_digest"])
    names = leaves.where("_at = 0").select(F.col("_group").alias("_of"), F.col(group).alias("_name"))

    def root_of(tops: DataFrame) -> DataFrame:
        return tops.withColumns({"_top": F.col("_digest"), "_path": F.array().cast("array<struct<before: binary, after: binary>>")})

    def join_groups(tops: DataFrame) -> DataFrame:
        own = tops.join(names, F.col("_group") == F.col("_of")).select(F.lit(0).alias("_all"), "_name", "_of", "_digest")
        tree = _tree(spark, numbered(spark, own, ["_all"], ["_name"]), root_of)
        above = tree.select("_of", F.struct(F.col("_digest").alias("sub"), F.col("_top").alias("all")).alias("_top"), "_path")
        return tops.join(above, F.col("_group") == F.col("_of")).drop("_of")

    return _tree(spark, leaves, join_groups).select(
        *rows.columns, F.col("_top.sub").alias("subroot"), F.col("_top.all").alias("root"), F.col("_path").alias("path"))


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, s: _digest_of(F.concat(s["before"], node, s["after"])))


def proof_digest(path: Column | str) -> Column:
    """One digest for all siblings of a row, from its own run up to the root."""
    return _digest_of(F.aggregate(path, F.unhex(F.lit("")), lambda all_, s: F.concat(all_, s["before"], s["after"])))


def lower_ascii(text: Column | str) -> Column:
    """``text`` with A-Z as a-z and nothing else changed."""
    text = F.col(text) if isinstance(text, str) else text
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """Prove every document against the root of the table, and show that changed copies are found out.

    To try the proofs, every third document or so is checked by a copy whose text lost its capitals:
    ``verified`` is false where that changed anything. Documents whose text is null or without
    capitals stay as they are and pass.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    chosen = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    changed = F.when(chosen & F.col("text").rlike("[A-Z]"), leaf_digest(*[lower_ascii(c) if c == "text" else c for c in FIELDS]))
    leaves = docs.select("doc_id", "lang", leaf_digest(*FIELDS).alias("leaf"), changed.alias("changed"))
    proven = with_proofs(spark, leaves, "leaf", "lang", ["doc_id"]).withColumn("back", folded(F.coalesce("changed", "leaf"), "path"))
    return proven.select(
        "doc_id", *[as_text(c).alias(c) for c in ("leaf", "subroot", "root")], as_text(proof_digest("path")).alias("proof_sha256"),
        as_text("back").alias("folded_root"), (F.col("back") == F.col("root")).alias("verified"))
