"""Extraction of a page's main text by a decision tree over its text blocks.

A page is cut into a flat list of text blocks. Each is described by its number of words and its
share of linked words, the same of its neighbours, and the kind of region it lies in. A decision
tree learned from the labelled pages in ``html_examples`` tells main text from the rest.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from seastate.llm.columns import add_columns
from seastate.llm.html_examples import PAGES

BREAKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot "
    "th thead tr ul".split())
UNSEEN = frozenset("button canvas iframe math noscript object script select style svg template textarea title".split())
#: Elements that enclose regions; the others open and close too carelessly in real pages to be tracked.
REGIONS = frozenset("article aside body details dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: These can't hold paragraphs or headings, so one of those ends them if their end tag is missing.
CONTROLS, ENDS_CONTROLS = frozenset(("button", "select")), frozenset("article h1 h2 h3 h4 h5 h6 main p section".split())
OUTSIDE = frozenset("aside dialog fieldset footer form header menu nav".split())
#: Words in class, id and role attributes that name regions other than the main text.
HINTS = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|masthead|menu|"
    r"modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\s_-])")
INSIDE = re.compile(r"(?i)(?:^|[\s_-])(?:article|body|content|entry|main|post|story)(?:$|[\s_-])")
FEATURES = ("outside", "inside", "words", "links", "words_before", "links_before", "words_after", "links_after")


class Blocks(HTMLParser):
    """Collects [text, words, linked words, outside, inside, label] for each block of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[list] = []
        self.parts: list[str] = []
        self.linked = self.in_link = 0
        self.unseen: list[tuple[str, int]] = []  # with the number of regions around
        self.regions: list[tuple[str, int, int]] = []  # outside: 1 by its name, 2 by its element
        self.found_main = False
        self.label = 0

    def end_block(self):
        if words := "".join(self.parts).split():
            _, out, main = self.regions[-1] if self.regions else ("", 0, 0)
            self.blocks.append([" ".join(words), len(words), min(self.linked, len(words)), min(out, 1), main, self.label])
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ENDS_CONTROLS:
            self.unseen = [u for u in self.unseen if u[0] not in CONTROLS]
        if tag in UNSEEN:
            self.unseen.append((tag, len(self.regions)))
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.in_link = 1
        elif tag in BREAKS:
            self.end_block()
            self.in_link = 0
        if tag in REGIONS:
            _, out, main = self.regions[-1] if self.regions else ("", 0, 0)
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
            main |= tag in ("article", "main") or bool(INSIDE.search(named))
            hinted = tag != "body" and bool(HINTS.search(named))
            if tag in ("article", "main") and out == 1 and not hinted and not self.found_main:
                out = 0  # a container may be named after the sidebar that it leaves room for
            out = max(out, 2 * (tag in OUTSIDE and not (main and tag == "header")), hinted)
            self.found_main |= bool(main and not out)
            self.regions.append((tag, int(out), int(main)))

    def handle_endtag(self, tag):
        if (at := next((i for i, u in enumerate(self.unseen) if u[0] == tag), None)) is not None:
            del self.unseen[at:]
        elif tag == "a":
            self.in_link = 0
        elif tag in BREAKS:
            self.end_block()
        if tag in REGIONS:
            at = next((i for i in reversed(range(len(self.regions))) if self.regions[i][0] == tag), None)
            if at is not None:
                del self.regions[at:]
                self.unseen = [u for u in self.unseen if u[1] <= at]  # what the region held ends with it

    def handle_data(self, data):
        if not self.unseen:
            self.parts.append(data)
            self.linked += self.in_link and len(data.split())

    def handle_comment(self, data):
        if data in ("main", "rest"):
            self.label = int(data == "main")


def blocks_of(html: str) -> list[list]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def features_of(blocks: list[list]) -> np.ndarray:
    """One row of FEATURES for each block."""
    if not blocks:
        return np.zeros((0, len(FEATURES)))
    size = np.array([[b[1], b[2] / b[1]] for b in blocks], float)
    around = np.vstack([[0.0, 0.0], size, [0.0, 0.0]])
    return np.hstack([[[b[3], b[4]] for b in blocks], size, around[:-2], around[2:]])


def varied(blocks: list[list], draw: np.random.Generator) -> list[list]:
    """The blocks of a labelled page with other lengths, and with main blocks repeated or left out.

    Real articles have many more paragraphs than a hand-labelled page, of any length.
    """
    out = []
    for text, words, linked, *rest in blocks:
        main = rest[-1]
        for _ in range(draw.integers(0, 6) if main else 1):
            n = max(1, round(words * draw.lognormal(0, 1.2 if main else 0.3)))
            out.append([text, n, round(n * linked / words), *rest])
    return out


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6, least: int = 10) -> tuple | float:
    """A decision tree by Gini impurity: (feature, limit, tree up to it, tree above it), or the share of main text."""
    share = float(y.mean())
    if depth == 0 or share in (0.0, 1.0):
        return share
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for limit in (values[:-1] + values[1:]) / 2:
            left = x[:, f] <= limit
            if min(left.sum(), (~left).sum()) < least:
                continue
            cost = sum(s.sum() * s_y.mean() * (1 - s_y.mean()) for s, s_y in ((left, y[left]), (~left, y[~left])))
            if best is None or cost < best[0] - 1e-12:
                best = (cost, f, float(limit))
    if best is None:
        return share
    _, f, limit = best
    left = x[:, f] <= limit
    return f, limit, grow_tree(x[left], y[left], depth - 1, least), grow_tree(x[~left], y[~left], depth - 1, least)


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        f, limit, low, high = tree
        tree = low if row[f] <= limit else high
    return tree > 0.5


def trained_tree(pages: tuple[str, ...] = PAGES, variants: int = 40, seed: int = 3) -> tuple | float:
    """The tree learned from pages in which the comments ``main`` and ``rest`` label what follows."""
    draw = np.random.default_rng(seed)
    labelled = [blocks_of(p) for p in pages]
    table = [b for b in (varied(p, draw) for p in labelled for _ in range(variants)) if b] + labelled
    return grow_tree(np.vstack([features_of(b) for b in table]), np.array([b[5] for p in table for b in p]))


def main_text(html: str, tree: tuple | float) -> str:
    blocks = blocks_of(html)
    return " ".join(b[0] for b, row in zip(blocks, features_of(blocks)) if is_main(tree, row))


def with_main_text(pages: DataFrame, tree: tuple | float | None = None) -> DataFrame:
    """``pages`` with the column ``text``: the main text of ``html``, empty if there is none.

    White space within a block becomes one space, and blocks are joined in page order by one space.
    Null html counts as empty. Repeated pages each get their text.
    """
    tree = trained_tree() if tree is None else tree

    def start():
        return lambda pages: [[main_text(p.decode("utf-8", "replace"), tree) for p in pages]]

    return add_columns(pages, "html", [StructField("text", StringType())], start)


def html_text_job(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
