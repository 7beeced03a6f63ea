"""Vector codes against plain comparisons of every vector with every entry. All vectors are made up."""

import hashlib
import math

import numpy as np
import pytest

from seastate.llm import codebooks


def by_force(rows, entries=256, rounds=4):
    kept = sorted([r for r in rows if r[2] is not None and all(x is not None and math.isfinite(x) for x in r[2])], key=lambda r: (r[0], r[2]))
    whole = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[2]] for r in kept], dtype=np.int64)
    parts = whole.reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = parts[:, :entries].copy()
    nearest = lambda: [((p[:, None] - b[None]) ** 2).sum(2).argmin(1) for p, b in zip(parts, books)]
    for _ in range(rounds):
        for k, near in enumerate(nearest()):
            for e in set(near.tolist()):
                mine = parts[k][near == e]
                books[k, e] = mine.sum(0) // len(mine)
    near = nearest()
    error = sum(((p - b[n]) ** 2).sum(1) for p, b, n in zip(parts, books, near))
    by_label = {}
    for r, e in zip(kept, error):
        by_label[r[1]] = by_label.get(r[1], 0) + int(e)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    return sorted(
        (r[0], "".join(f"{n[i]:02x}" for n in near), int(error[i]), by_label[r[1]], digest) for i, r in enumerate(kept))


def write(spark, rows, path):
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").repartition(3)
    frame.write.parquet(f"{path}/embeddings.parquet")


@pytest.mark.parametrize("spread", [0.3, 3000.0])  # the larger one needs whole-number arithmetic
def test_codes_match_brute_force(spark, tmp_path, spread, monkeypatch):
    monkeypatch.setattr(codebooks, "BLOCK", 500)
    draw = np.random.default_rng(3)
    centres = draw.normal(0, spread, (6, 16))
    rows = [(i, int(i % 6) if i % 7 else None, (centres[i % 6] + draw.normal(0, spread / (1 + i % 50), 16)).tolist()) for i in range(1500)]
    rows += [(2000 + i, 1, rows[5][2]) for i in range(300)]  # one vector very often
    rows += [(-1, 2, None), (-2, 2, [None] * 16), (-3, 2, [math.nan] * 16), (-4, None, [math.inf] + [0.0] * 15)]
    write(spark, rows, tmp_path)
    got = codebooks.vector_codes_job(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, got.collect())) == by_force(rows)


def test_few_and_no_vectors(spark, tmp_path):
    rows = [(1, 1, [0.5, -0.5, 0.25, 0.0]), (2, None, [0.5, -0.5, 0.25, 0.1]), (3, None, None)]
    write(spark, rows, tmp_path / "few")
    assert sorted(map(tuple, codebooks.vector_codes_job(spark, str(tmp_path / "few")).collect())) == by_force(rows)
    write(spark, rows[2:], tmp_path / "none")
    assert codebooks.vector_codes_job(spark, str(tmp_path / "none")).count() == 0


def test_whole_subtrees_take_one_entry():
    draw = np.random.default_rng(1)
    centres = draw.integers(-9000, 9000, (5, 8))
    points = (centres[np.arange(4000) % 5] + draw.integers(-20, 20, (4000, 8))).astype(np.int32)
    tree = codebooks.cover_tree(points)
    _, compared, _ = codebooks.assign(tree, centres)
    assert len(compared) == 0  # five far clusters need no comparison of single points


def test_uneven_vectors_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (1, [1.0, 2.0, 3.0]), (None, [1.0]), (2, [1e9]), (3, [])], "id long, v array<double>")
    codes, books = codebooks.encoded_vectors(spark, rows, "id", "v")
    assert books.shape == (4, 3, 1) and [r.error for r in codes.collect()] == [0, 0, 0]
