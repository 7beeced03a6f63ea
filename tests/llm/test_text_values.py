"""Token counts, page text and personal data, on texts made up for the tests."""

import os
import random
import re

import pytest
from tokenizers import Tokenizer

from seastate.llm import html_text, personal_data, token_counts


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_token_counts_equal_the_library(definition):
    draw = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "12", ".", "'s", "<|endoftext|>", "\xa0", "漢", "\x1c", " x"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(5000)]
    encoded = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert token_counts.token_counter(definition)(texts) == [len(e) for e in encoded]


def test_cache_encodes_each_text_once(spark, documents, definition, tmp_path):
    cache = str(tmp_path / "counts")
    first = token_counts.with_token_counts(spark, documents(["one two", "one two", None, ""]), definition, cache)
    assert sorted(map(tuple, first.collect())) == [(0, 7, 2), (1, 7, 2), (2, 0, 0), (3, 0, 0)]
    assert spark.read.parquet(cache).count() == 2
    more = token_counts.with_token_counts(spark, documents(["one two", "three"]), definition, cache)
    assert more.count() == 2 and spark.read.parquet(cache).count() == 3


def test_main_text(spark):
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="ad">Buy now.</div><article><h1>Caf&eacute; &amp; bar</h1><p>First  <b>bo</b>ld
    words.<p>Short.</p><section class="comments"><p>I disagree with all of this and say so at length.</p></section></article>
    <footer>&copy; site</footer></body></html>"""
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (1, page, "x")], "page_id long, html string, text string")
    got = [(r.page_id, r.text) for r in html_text.with_main_text(pages).collect()]
    want = "Café & bar First bold words. Short."
    assert got == [(1, want), (2, ""), (3, ""), (1, want)]


def test_articles_in_containers_named_after_a_sidebar():
    tree = html_text.trained_tree()
    article = "<article><h1>Locks</h1><p>A lock lifts boats from one level of a canal to the next.</p></article>"
    side = '<div class="sidebar"><p>Subscribe to our letter about canals.</p></div>'
    related = '<div class="related"><article><p>Ten more canals that you should see this year.</p></article></div>'
    page = f'<body><div class="row sidebar-right">{article}{side}</div>{related}</body>'
    want = "Locks A lock lifts boats from one level of a canal to the next."
    assert html_text.main_text(page, tree) == want
    assert html_text.main_text(f"<body><aside>{article}</aside></body>", tree) == ""


@pytest.mark.parametrize("control", ["<button>Like", "<select><option>One", "<div><button>Like</div>", "<button><span>Like</span></button>"])
def test_controls_without_an_end_hide_no_text(control):
    page = f"<body><article><p>Before the control stands a sentence.</p>{control}<p>After it comes another one.</p></article></body>"
    assert html_text.main_text(page, html_text.trained_tree()) == "Before the control stands a sentence. After it comes another one."


def test_tree_on_pages_it_has_not_seen():
    for i, page in enumerate(html_text.PAGES):  # each page held out in turn
        tree = html_text.trained_tree(html_text.PAGES[:i] + html_text.PAGES[i + 1 :])
        blocks = html_text.blocks_of(page)
        right = [html_text.is_main(tree, x) == bool(b[5]) for b, x in zip(blocks, html_text.features_of(blocks))]
        assert sum(right) >= 0.6 * len(right)


def test_patterns_match_their_definitions():
    kinds = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    right = (
        lambda m: True, lambda m: all(int(p) < 256 for p in m.split(".")),
        lambda m: 14 <= len(personal_data.digits(m)) <= 19 and personal_data.luhn(personal_data.digits(m)),
        lambda m: 10 <= len(personal_data.digits(m)) <= 15)
    draw = random.Random(4)
    for _ in range(20_000):
        text = "".join(draw.choices("a1.@+ -(09%é", k=draw.randint(0, 40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(kinds) for m in re.finditer(p, text) if right[k](m[0]))
        assert personal_data.pattern_spans(text) == want


def test_repeated_numbers_share_their_label(spark, documents):
    text = "Call +1 (168) 555-5254 now. Order 88120 4471 9920. Later dial 168-555-5254."
    rows = personal_data.with_personal_data(documents([text, None, "", "1" * 50_000, "No numbers here."])).collect()
    assert rows[0].base_spans == "phone:5:22" and rows[0].spans == f"phone:5:22,phone:{text.index('168-')}:{len(text) - 1}"
    assert [r.spans for r in rows[1:]] == ["", "", "", ""]
