"""Operators on documents against brute-force versions, with nulls, empty and repeated rows. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from seastate.llm import columns, contamination, line_chunks, minhash, mixing, ngram_join, quality, shared_shingles, sharding, token_counts

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(LETTERS) for _ in range(draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_texts():
    base, passage = prose(200, 1), prose(60, 2)
    edited = base.split()
    edited[100] = "changed"
    return [
        base, base, " ".join(edited), base.upper(), None, "", " \n ", "one two", "ONE  two", passage + " " + prose(80, 3),
        prose(90, 4) + "\n" + passage, (0, base), (None, base), (None, None), prose(30_000, 5), "é " * 40, "a b c d e f g h i j k",
    ]


def test_contamination_matches_brute_force(spark, documents, odd_texts):
    items = [("q1", " ".join(prose(60, 2).split()[5:30])), ("q2", "One, TWO!"), ("q3", None), ("q4", "..."), (None, prose(12, 9)), ("q5", "one two")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    docs = documents([*odd_texts, "start " + prose(12, 9) + " end"])
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = [(i, w[k : k + 10]) for i, t in items for w in [split(t)] for k in range(max(1, len(w) - 9)) if w]
    for window_bytes in (contamination.PART_BYTES, 100):  # one part, and several
        contamination.PART_BYTES, before = window_bytes, contamination.PART_BYTES
        got = contamination.find_contamination(spark, docs, bench).collect()
        contamination.PART_BYTES = before
        assert len(got) == docs.count()
        for r in got:
            w, hit, found = split(r.text), set(), set()
            for item, x in windows:
                for k in range(len(w) - len(x) + 1):
                    if w[k] == x[0] and w[k : k + len(x)] == x:
                        hit |= set(range(k, k + len(x)))
                        found |= {item} - {None}
            assert r.n_words == len(w)
            assert {i for a, b in r.passages for i in range(a, b)} == hit
            assert r["items"] == sorted(found)
    clean = contamination.remove_contaminated(spark, docs, bench)
    assert clean.columns == docs.columns and clean.count() == sum(not r.passages for r in got)


def test_longest_match_is_within_one_item():
    draw = random.Random(8)
    pool = [prose(draw.randint(3, 14), 60 + i) for i in range(12)]
    items = [(f"q{i}", " ".join(draw.choices(pool, k=draw.randint(1, 3)))) for i in range(30)]
    texts = [" ".join(draw.choices([*pool, "other"], k=12)) for _ in range(60)] + ["", "other", f"{items[0][1]} {items[1][1]}"]
    bench = contamination.benchmark_windows([(i, t.encode()) for i, t in items])
    for text, (*_, longest) in zip(texts, contamination.find([t.encode() for t in texts], bench), strict=True):
        w, want = text.split(), 0
        for item in (t.split() for _, t in items):
            least = min(10, len(item))
            run = [0] * (len(item) + 1)
            for x in w:
                run = [0] + [run[k] + 1 if x == y else 0 for k, y in enumerate(item)]
                want = max([want, *(r for r in run if r >= least)])
        assert longest == want


def components_by_force(rows, words=5):
    sets = []
    for d, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    label = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and label[j] > label[i] and 100 * len(a & b) >= 80 * len(a | b):
                    label[j], changed = label[i], True
    least = {}
    for (d, _), x in zip(rows, label):
        if d is not None:
            least[x] = min(d, least.get(x, d))
    return Counter((d, len(s), least.get(x, d)) for (d, _), s, x in zip(rows, sets, label))


def test_ngram_join_matches_brute_force(spark, documents, odd_texts):
    chain, group = prose(120, 7).split(), []
    for i in range(60):  # a chain of near copies, each further from the first
        chain[(i * 7) % 120] = f"edit{i}"
        group.append(" ".join(chain))
    docs = documents([*odd_texts, *group])
    got = Counter(map(tuple, ngram_join.near_duplicates(spark, docs).collect()))
    assert got == components_by_force([(r.doc_id, r.text) for r in docs.collect()])
    kept = ngram_join.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 1").count() == 0 and kept.where("doc_id = 4").count() == 1


def near_copies(n, edits, seed):
    """``n`` versions of one text that differ in ``edits`` words each."""
    base, draw = prose(100, seed).split(), random.Random(seed)
    return [" ".join(f"w{i}" if k in changed else w for k, w in enumerate(base)) for i in range(n) for changed in [draw.sample(range(100), edits)]]


@pytest.mark.parametrize("rounds", [minhash.ROUNDS, 0])  # with none, all pairs come from the comparison in blocks
def test_minhash_matches_brute_force(spark, documents, odd_texts, monkeypatch, rounds):
    monkeypatch.setattr(minhash, "ROUNDS", rounds)
    monkeypatch.setattr(minhash, "BLOCK", 16)
    docs = documents([*odd_texts, *near_copies(60, 5, 31), *near_copies(60, 3, 32), *near_copies(20, 20, 33), "a b", "A  b", "b a"])
    got = minhash.near_duplicates(spark, docs)
    assert Counter(map(tuple, got.collect())) == components_by_force([(r.doc_id, r.text) for r in docs.collect()], words=2)


def test_packed_minima_estimate_similarity():
    draw = np.random.default_rng(4)
    for shared in (100, 500, 800):
        sets = [np.concatenate([s, t]) for s in [draw.integers(0, 1 << 64, shared, np.uint64)] for t in draw.integers(0, 1 << 64, (2, (1000 - shared) // 2), np.uint64)]
        x, y = (minhash.packed_bits(minhash.minima(s)).view(np.uint64) for s in sets)
        nibbles = [(int(a) >> k & 15) == (int(b) >> k & 15) for a, b in zip(x, y) for k in range(0, 64, 4)]
        assert abs((np.mean(nibbles) - 1 / 16) / (15 / 16) - shared / 1000) < 0.2
    assert minhash.least_equal(80) < 0.8 * minhash.HASHES


def test_bit_maps_never_rule_out_similar_sets():
    draw = np.random.default_rng(5)
    for n in (1, 9, 300, 5000):
        x = draw.integers(0, 1 << 64, n, np.uint64)
        y = np.concatenate([x[: n - n // 10], draw.integers(0, 1 << 64, n // 10, np.uint64)])  # 9 of 11 are shared
        far = draw.integers(0, 1 << 64, n, np.uint64)
        room = lambda a, b: shared_shingles.room_for(80, np.array([n]), np.array([n]), *(np.frombuffer(shared_shingles.bit_map(s), np.uint64)[None] for s in (a, b)))
        assert room(x, y).all() and (n == 5000 or not room(x, far).any())


def test_bit_maps_tell_long_documents_apart():
    draw = np.random.default_rng(7)
    x = draw.integers(0, 1 << 64, 5000, np.uint64)
    others = {shared: np.concatenate([x[:shared], draw.integers(0, 1 << 64, 6000 - shared, np.uint64)]) for shared in (4900, 3000)}
    room = {}
    for shared, y in others.items():
        maps = [shared_shingles.fitting_map(s) for s in (x, y)]
        size = min(map(len, maps))
        room[shared] = shared_shingles.room_for(80, np.array([5000]), np.array([6000]), *(shared_shingles.folded([m], size) for m in maps)).item()
    assert room == {4900: True, 3000: False}


def test_one_row_stays_of_a_document_delivered_twice(spark, documents):
    alone, copied, other = prose(30, 21), prose(30, 22), prose(30, 23)
    docs = documents([(1, alone), (1, alone), (2, copied), (2, copied), (3, copied), (3, other), (None, alone), (4, None), (4, None)])
    kept = Counter((r.doc_id, r.text) for r in ngram_join.keep_one_of_each(spark, docs).collect())
    assert kept == Counter([(1, alone), (2, copied), (3, other), (None, alone), (4, None), (4, None)])


def test_last_round_of_the_join_alone_finds_all_links(spark, documents, monkeypatch):
    monkeypatch.setattr(ngram_join, "ROUNDS", 0)
    passage, texts = prose(40, 11), []
    for i in range(40):  # a common passage in texts of many lengths; some are similar through it, some not
        texts.append(f"{prose(i % 9, 100 + i)} {passage} {prose(i // 3, 200 + i)}")
    docs = documents([*texts, *(f"{t} more" for t in texts[::4]), passage])
    got = Counter(map(tuple, ngram_join.near_duplicates(spark, docs).collect()))
    assert got == components_by_force([(r.doc_id, r.text) for r in docs.collect()])


def test_quality_measures_and_thresholds(spark, documents, odd_texts):
    texts = [prose(100, i) for i in range(60)]
    junk = " ".join(w + "###" for w in prose(100, 99).split())
    lines = "same line here\n" * 30 + prose(60, 98)
    docs = documents([*texts, junk, lines, *odd_texts])
    got = {r.doc_id: r for r in quality.quality_verdicts(spark, docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), min_group=20).collect()}
    assert all(got[i].kept for i in range(60)) and not got[60].kept and not got[60].base_failed
    for r in docs.where("doc_id > 0").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        split = (r.text or "").split("\n")
        repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in split[:i] for i, x in enumerate(split))
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_dup_lines, g.n_repeat_words) == (len(words), sum(map(len, words)), repeats, len(inside))
        assert g.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    kept = quality.keep_good(spark, docs, min_group=20)
    assert kept.columns == docs.columns and kept.where("doc_id = 60").count() == 0


def test_line_chunks_keep_the_first_copy(spark, documents):
    shared = "\n".join(prose(8, i) for i in range(60))
    docs = documents([shared, "new first line\n" + shared + "\nlast", None, "", "a\n\na\n\n", (9, "x\ny"), (9, "x\ny"), (None, shared)])
    rows = line_chunks.without_repeated_chunks(docs).collect()
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(r)
    assert len(rows) == docs.count()
    assert got[None][0].text == shared  # null sorts before all doc_ids
    assert len(got[0][0].text.split("\n")) <= 2 and got[0][0].n_removed >= 58
    assert got[1][0].text.startswith("new first line") and got[1][0].text.endswith("last") and got[1][0].n_removed >= 40
    assert got[2][0].text is None and [r.text for r in got[9]] == ["x\ny", "x\ny"]


def test_short_repeated_blocks_are_removed_whole(spark, documents):
    line = lambda i: prose(6, 800 + i)
    texts, blocks = [], [[line(1000 + 10 * i + k) for k in range(2 + i % 4)] for i in range(40)]
    for turn in range(2):
        texts += ["\n".join([line(100 * turn + i), *block, line(300 + 100 * turn + i)]) for i, block in enumerate(blocks)]
    again = "\n".join([line(1), line(2), "same", "same", "same", "same", line(3)])
    blanks = "\n".join([line(4), "", "", "", "", "", line(5)])
    got = {r.doc_id: r for r in line_chunks.without_repeated_chunks(documents([*texts, again, blanks, f"x\n{blanks}\n\n\ny"])).collect()}
    for i, block in enumerate(blocks):
        assert got[i].text == texts[i] and got[40 + i].n_removed == len(block)
        assert got[40 + i].text == f"{line(100 + i)}\n{line(400 + i)}"
    assert got[80].text.count("same") == 2 and got[80].n_removed == 2
    assert got[81].text == blanks and got[82].text == "x\n\n\ny"


def without_repeats_by_force(texts):
    """Each text without the pairs of lines that occurred before; blank lines inside what is removed go too."""
    first, out = {}, []
    for d, text in enumerate(texts):
        lines = text.split("\n")
        at = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for i in range(len(at) - 1):
            doc, start = first.setdefault((lines[at[i]], lines[at[i + 1]]), (d, i))
            if (doc, start) != (d, i):
                gone |= {i + 1} if (doc, start + 1) == (d, i) else {i, i + 1}
        between = {k for i in gone if i + 1 in gone for k in range(at[i], at[i + 1])}
        out.append("\n".join(x for i, x in enumerate(lines) if i not in between | {at[g] for g in gone}))
    return out


def test_repeated_blocks_match_brute_force(spark, documents):
    draw = random.Random(7)
    pool = [prose(3, 900 + i) for i in range(40)] + ["", " \r", "\t"]
    blocks = [[draw.choice(pool) for _ in range(draw.randint(2, 12))] for _ in range(25)]
    texts = ["\n".join(line for _ in range(draw.randint(0, 6)) for line in [*draw.choice(blocks), prose(3, draw.random())]) for _ in range(80)]
    texts += ["Where?\n\nYes.\n\nWho is it?\n\nYes.\n\nIt was dark.", "One.\r\n\r\nTwo.\r\n\r\nOne.\r\n\r\nThree.", "\n".join(["same"] * 7)]
    texts.append("\n".join(prose(2, i) for i in range(20_000, 26_000)))
    texts.append("new\n" + texts[-1] + "\nlast")
    got = {r.doc_id: r for r in line_chunks.without_repeated_chunks(documents(texts)).collect()}
    assert [got[i].text for i in range(len(texts))] == without_repeats_by_force(texts)
    assert got[80].text == texts[80] and got[81].text == texts[81] and got[84].text == "new\nlast"


def test_shards_are_exact_and_repeatable(spark, documents, odd_texts):
    docs = documents(odd_texts * 30)
    got = sharding.shuffled_into_shards(spark, docs, 7)
    rows = got.collect()
    sizes = Counter(r.shard for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    again = sharding.shuffled_into_shards(spark, docs.repartition(5), 7)
    assert Counter(zip(*[[r[c] for r in rows] for c in ("doc_id", "text", "shard", "slot")])) == Counter(
        map(tuple, again.select("doc_id", "text", "shard", "slot").collect()))


def test_raking_meets_all_targets():
    cells = np.random.default_rng(2).uniform(1, 9, (4, 3, 2))
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.3, 0.2]), np.array([0.9, 0.1])]
    fitted = mixing.rake(cells, targets)
    for axis, t in enumerate(targets):
        assert np.allclose(fitted.sum(axis=tuple(i for i in range(3) if i != axis)), t, atol=1e-6)


def test_mixing_follows_targets(spark, documents, odd_texts):
    docs = documents([prose(20, i) for i in range(3000)])
    kept = mixing.mixed(spark, docs, {"source": {"s0": 0.8, "s1": 0.2}, "lang": {"en": 0.8}})
    shares = {r.source: r["count"] for r in kept.groupBy("source").agg({"*": "count"}).toDF("source", "count").collect()}
    assert kept.columns == docs.columns and 0.76 < shares["s0"] / sum(shares.values()) < 0.84
    assert mixing.mixed(spark, documents(odd_texts)).count() <= len(odd_texts)


def test_mixing_weighs_tokens(spark, tmp_path):
    texts = [("s0", "the same plain words again"), ("s1", "水は高い所から低い所へ流れる"), ("s1", None)]  # made up; the second has no spaces
    rows = [(i, *texts[i % 3][::-1], "en") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {r.doc_id: r.n_tokens for r in token_counts.token_counts_job(spark, str(tmp_path)).collect()}
    got = {r.doc_id: r.n_tokens for r in mixing.mixing_job(spark, str(tmp_path)).collect()}
    assert got == want and got[1] > got[0] and got[2] == 0


@pytest.mark.parametrize("dense_cells", [mixing.DENSE_CELLS, 0])
def test_every_small_source_has_its_own_target(spark, monkeypatch, dense_cells):
    monkeypatch.setattr(mixing, "DENSE_CELLS", dense_cells)
    sizes = {"hot": 1_000_000} | {f"small{i}": 10 * (i + 1) for i in range(150)}
    docs = spark.createDataFrame([(s, lang, n) for s, n in sizes.items() for lang in ("en", "es")], "source string, lang string, n_tokens long")
    targets = {"source": None, "lang": {"en": 0.6, "es": 0.4}}
    rates = {(r.source, r.lang): r.rate for r in mixing.with_rates(docs, targets, mixing.sampling_rates(spark, docs, targets)).collect()}
    for s, n in sizes.items():
        assert rates[s, "en"] == pytest.approx((10 / n) ** (1 - mixing.POWER), rel=1e-6)
        assert rates[s, "es"] == pytest.approx(rates[s, "en"] * 2 / 3, rel=1e-6)


@pytest.mark.parametrize("dense_cells", [mixing.DENSE_CELLS, 0])
def test_a_tiny_source_does_not_shrink_the_sample(spark, monkeypatch, dense_cells):
    monkeypatch.setattr(mixing, "DENSE_CELLS", dense_cells)
    sizes = {("hot", "en"): 900_000, ("hot", "es"): 100_000, ("mid", "en"): 150_000, ("mid", "es"): 50_000, ("tiny", "en"): 10, (None, "es"): 0}
    docs = spark.createDataFrame([(s, lang, n) for (s, lang), n in sizes.items()], "source string, lang string, n_tokens long")
    targets = {"source": None, "lang": {"en": 0.8, "es": 0.2}}
    rates = {(r.source, r.lang): r.rate for r in mixing.with_rates(docs, targets, mixing.sampling_rates(spark, docs, targets, size=0.5)).collect()}
    drawn = {k: n * rates[k] for k, n in sizes.items()}
    total = sum(sizes.values())
    assert sum(drawn.values()) == pytest.approx(0.5 * total, rel=1e-6)
    assert max(rates.values()) <= 1 and rates["tiny", "en"] > 0.99
    assert drawn["hot", "es"] + drawn["mid", "es"] == pytest.approx(0.1 * total, rel=1e-4)
    assert rates["mid", "en"] > rates["hot", "en"]  # the smaller source gains


def test_what_small_values_cannot_take_goes_to_the_others():
    assert np.allclose(mixing.dealt(np.array([0.5, 0.3, 0.2]), np.array([0.9, 0.05, 0.05]), 0.8), [0.7, 0.05, 0.05])
    assert np.allclose(mixing.dealt(np.array([0.5, 0.5]), np.array([np.inf, 0.0]), 1.0), [1.0, 0.0])
    assert np.allclose(mixing.dealt(np.array([0.5, 0.5]), np.array([0.2, 0.3]), 0.8), [0.2, 0.3])


def test_columns_are_computed_from_few_texts_at_a_time(spark):
    docs = spark.range(2300, numPartitions=1).select("id", F.concat(F.lit("text "), "id").alias("text"))
    together = lambda: lambda texts: [[len(texts)] * len(texts), [int(t.split()[1]) for t in texts]]
    got = columns.add_columns(docs, "text", [StructField("together", LongType()), StructField("of", LongType())], together).collect()
    assert [r.of for r in got] == [r.id for r in got] == list(range(2300))
    assert max(r.together for r in got) <= columns.PART_ROWS


def test_fitted_shares_reach_spark_without_rows_from_python(spark):
    cells = spark.createDataFrame([("s0", 3), ("s1", 1)], "_source string, n bigint")
    targets = {"source": columns.small_table(spark, [["s0", "s1"], [0.5, 0.5]], "_source string, target double")}
    fitted = mixing._raked_on_driver(spark, cells, targets, None)
    assert "LocalTableScan" in fitted._jdf.queryExecution().executedPlan().toString()  # rows from Python would start more workers
    assert {tuple(r) for r in fitted.collect()} == {("s0", 3, 0.5), ("s1", 1, 0.5)}
