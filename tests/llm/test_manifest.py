"""The dataset manifest against one built by plain loops. All rows are made up."""

import hashlib
import random
import zlib

import pytest

from seastate.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def last_node(nodes):
    """The last node, and the siblings of each node on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 8 * 8 : k // 8 * 8 + 8]
            paths[i].append((run[: k % 8], run[k % 8 + 1 :]))
            at[i] = k // 8
        nodes = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], paths


def by_loops(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = {x: sorted([r for r in rows if r[2] == x], key=lambda r: (r[0] is not None, r[0], leaf(r))) for x in langs}
    subs = {x: last_node([leaf(r) for r in g]) for x, g in groups.items()}
    root, up = last_node([subs[x][0] for x in langs])
    out = []
    for x, above in zip(langs, up):
        for r, path in zip(groups[x], subs[x][1]):
            text = r[4]
            if text is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            node = leaf((*r[:4], text))
            for before, after in path + above:
                node = digest(*before, node, *after)
            proof = digest(*[s for before, after in path + above for s in before + after])
            out.append((r[0], leaf(r), subs[x][0], root, proof, node, node == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("n", [0, 700])
def test_manifest_matches_loops(spark, tmp_path, n):
    draw = random.Random(n)
    langs = ["en"] * 12 + [None, "", "de", "é", "zz"] + [f"l{i}" for i in range(7)]
    rows = [
        (i * 3, draw.choice(["a", None]), draw.choice(langs), draw.choice([None, i]), draw.choice([None, "", "Some Text É", "plain", "x" * 5000 + "Y"]))
        for i in range(n)]
    rows += rows[:3]  # delivered twice
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.manifest_job(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == (by_loops(rows) if rows else [])


def test_null_keys_and_other_columns(spark):
    rows = spark.createDataFrame([(None, "b", "x"), (2, None, "y"), (None, "b", "z")], "doc_id long, lang string, root string")
    rows = rows.withColumnRenamed("root", "_place_name").withColumn("leaf", manifest.leaf_digest("doc_id", "_place_name"))
    got = manifest.with_proofs(spark, rows, "leaf", "lang", ["doc_id"])
    assert got.count() == 3 and got.where(manifest.folded("leaf", "path") == got["root"]).count() == 3
