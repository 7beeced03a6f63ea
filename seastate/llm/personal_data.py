"""Personal data in text: exact patterns, extended by a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card numbers and phone numbers. People
then repeat them carelessly: a phone number without its country code, an address with "(at)". Such
candidates are ambiguous alone. The random field labels all candidates of a document together:
neighbours in the text share a potential, and so do distant candidates with the same or similar
characters, so a number found once as a phone number marks its other spellings too. Labels are
inferred by loopy message passing. Spans from the patterns are fixed and always kept.
"""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from seastate.llm.columns import add_columns

KINDS = ("email", "ip", "card", "phone")
#: A candidate becomes a span when one label but "other" has this probability.
CONFIDENT = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Candidates that the patterns leave: seven digits and more with separators, and spelled-out addresses.
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}(?![\w-])")
_SPELLED = re.compile(r"(?<![\w.+-])[A-Za-z0-9._%+-]{1,64} ?[(\[{](?:at|AT)[)\]}] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[{](?:dot|DOT)[)\]}]) ?[A-Za-z0-9-]{1,63}){1,4}")
_CUES = tuple(re.compile(p) for p in (
    r"(?i)(?:mail|contact|write)\W*$", r"(?i)(?:\bip|host|server|address)\W*$", r"(?i)(?:card|visa|credit)\W*$", r"(?i)(?:phone|call|tel|fax|mobile)\W*$"))


def digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def luhn(number: str) -> bool:
    values = [int(c) for c in reversed(number)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all well-formed items, in text order; each kind by itself never overlaps."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            found.append((start, 0, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p := g.lstrip("0")) < 4 and int(p or 0) < 256 for g in m.groups()):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if 14 <= len(d := digits(m[0])) <= 19 and luhn(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= len(digits(m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, 4, end) of possible personal data outside ``spans``."""
    found = []
    if _DIGIT.search(text):
        found = [(m.start(), 4, m.end()) for m in _NUMBER.finditer(text)]
    if "at" in text or "AT" in text:
        if any(x in text for x in ("(at", "[at", "{at", "(AT", "[AT", "{AT")):
            found += [(m.start(), 4, m.end()) for m in _SPELLED.finditer(text)]
    free, nodes = 0, iter([*spans, (len(text) + 1, 0, 0)])
    out, span = [], next(nodes)
    for c in sorted(found):  # both lists run in text order
        while span[0] < c[0] and span[0] <= len(text):
            free, span = max(free, span[2]), next(nodes)
        if c[0] >= free and c[2] <= span[0]:
            out.append(c)
            free = c[2]
    return out


def node_features(text: str, node: tuple[int, int, int]) -> np.ndarray:
    """What a candidate looks like by itself, as 0/1 values."""
    start, _, end = node
    item, before = text[start:end], text[max(0, start - 16) : start]
    n = len(digits(item))
    return np.array(
        [1, "@" in item or "at" in item.lower(), n < 10, 10 <= n <= 12, n > 13, item.count(".") == 3, not re.search(r"[ ().-]", item),
         *[bool(c.search(before)) for c in _CUES]], float)


def similar_to(text: str, nodes: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Pairs of distant nodes with the same or similar characters; each node links to the last such one."""
    last: dict[str, int] = {}
    pairs = []
    for i, (start, _, end) in enumerate(nodes):
        item = text[start:end].lower()
        words = re.sub(r"[(\[{]at[)\]}]|@", " ", item).split()
        key = words[0] if "@" in item or len(words) > 1 and re.search(r"[a-z]", item) else digits(item)[-7:]
        if key in last:
            pairs.append((last[key], i))
        last[key] = i
    return pairs


def _factor_sums(x, labels, pairs, weights):
    """Scores of each node's labels, given the labels of the nodes that it is linked with."""
    alone, chain, skip = weights
    scores = x @ alone.T
    for links, table in ((zip(range(len(x) - 1), range(1, len(x))), chain), (pairs, skip)):
        for i, j in links:
            scores[i] += table[:, labels[j]]
            scores[j] += table[labels[i]]
    return scores


def train(examples: tuple[str, ...], rounds: int = 250, rate: float = 0.3, decay: float = 0.0002) -> list[np.ndarray]:
    """Potentials learned by pseudo-likelihood from texts with marks like [phone:555 010 2233]."""
    table, draw = [], random.Random(6)
    texts = [*examples, *(" ".join(draw.sample(examples, 3)) for _ in range(60))]  # neighbours by chance teach nothing
    for marked in texts:
        text, labels, spans = "", [], []
        for plain, kind, item in re.findall(r"([^\[]*)(?:\[(\w+):([^\]]*)\])?", marked):
            text += plain
            if kind:
                spans.append((len(text), len(text) + len(item), KINDS.index(kind)))
                text += item
        base = pattern_spans(text)
        nodes = sorted([*base, *candidates(text, base)])
        for start, kind, end in nodes:
            labels.append(kind if kind < 4 else next((k for a, b, k in spans if a < end and start < b), 4))
        if nodes:
            table.append((np.array([node_features(text, n) for n in nodes]), np.array(labels), similar_to(text, nodes)))
    weights = [np.zeros((5, table[0][0].shape[1])), np.zeros((5, 5)), np.zeros((5, 5))]
    for _ in range(rounds):
        steps = [-decay * w for w in weights]
        total = sum(len(y) for _, y, _ in table)
        for x, y, pairs in table:
            scores = _factor_sums(x, y, pairs, weights)
            p = np.exp(scores - scores.max(axis=1, keepdims=True))
            miss = np.eye(5)[y] - p / p.sum(axis=1, keepdims=True)
            steps[0] += miss.T @ x / total
            for k, links in ((1, zip(range(len(y) - 1), range(1, len(y)))), (2, pairs)):
                for i, j in links:
                    steps[k][:, y[j]] += miss[i] / total
                    steps[k][y[i]] += miss[j] / total
        weights = [w + rate * 10 * s for w, s in zip(weights, steps)]
    return weights


def infer(x: np.ndarray, fixed: list[int], pairs: list[tuple[int, int]], weights: list[np.ndarray], rounds: int = 12) -> np.ndarray:
    """Label probabilities of each node by loopy sum-product; ``fixed`` has known labels, or 4 for unknown ones."""
    alone, chain, skip = weights
    prior = np.exp(x @ alone.T)
    known = np.array(fixed) < 4
    prior[known] = np.eye(5)[np.array(fixed)[known]]
    n = len(x)
    links = [(i, i + 1, chain) for i in range(n - 1)] + [(i, j, skip) for i, j in pairs]
    edges = np.array([(i, j) for i, j, _ in links] + [(j, i) for i, j, _ in links], int).reshape(-1, 2)
    tables = np.exp(np.array([t for *_, t in links] + [t.T for *_, t in links])).reshape(-1, 5, 5)
    messages = np.full((len(edges), 5), 0.2)
    back = np.roll(np.arange(len(edges)), len(links))
    for _ in range(rounds):
        log = np.log(prior + 1e-30)
        np.add.at(log, edges[:, 1], np.log(messages + 1e-30))
        out = log[edges[:, 0]] - np.log(messages[back] + 1e-30)
        new = np.einsum("ea,eab->eb", np.exp(out - out.max(axis=1, keepdims=True)), tables)
        messages = new / new.sum(axis=1, keepdims=True)
    log = np.log(prior + 1e-30)
    np.add.at(log, edges[:, 1], np.log(messages + 1e-30))
    p = np.exp(log - log.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def all_spans(text: str, weights: list[np.ndarray]) -> tuple[list, list]:
    """The pattern spans of a text, and those with the spans that the random field adds."""
    base = pattern_spans(text)
    more = candidates(text, base)
    if not more:
        return base, base
    nodes = sorted([*base, *more])
    p = infer(np.array([node_features(text, n) for n in nodes]), [n[1] for n in nodes], similar_to(text, nodes), weights)
    best = p[:, :4].argmax(axis=1)
    added = [(n[0], int(k), n[2]) for n, k, q in zip(nodes, best, p) if n[1] == 4 and q[k] >= CONFIDENT]
    return base, sorted([*base, *added])


#: Training texts, made up; no number or address in them belongs to anyone.
EXAMPLES = (
    "Call +1 (555) 010-2233 or [phone:(555) 010-2233] before noon, order 4711 220 9981 07.",
    "My number is +49 555 0102244, so dial [phone:0555 0102244]. The parcel is 88172 66120 9.",
    "Phone: [phone:555-010-7788]. Fax: [phone:555-010-7789]. Ticket 2023-11-05-0042.",
    "Tel. [phone:(555) 010 9911], customer 100 200 300 4.",
    "Write to ann@example.com; if that fails, ann(at)example.com reads [email:ann (at) example.com] too.",
    "Mail [email:bo (at) example (dot) org] for the keys.", "Contact [email:team(at)example.net] or +1 555 010 3344.",
    "Card 4111 1111 1111 1111 was charged, the receipt says [card:1111 1111 1111] again.",
    "The server 192.0.2.17 answered; reference 4952935900253059 and 9807915762804497 are batch numbers.",
    "Ann has +1 (555) 010-4455. Lot 7731 9920 4. In the office it is [phone:555.010.4455] or [phone:(555) 010 4455], lot 7731 9920 4.",
    "Numbers 2390409500648961 and +1 555 010 6677 and 7663683147833397.", "Batch 5500112233445567. Then [phone:555 010 6688] for +1 555 010 6688.",
    "ISBN 978-3-16-148410-5 and 0 306 40615 7 are books.", "Serial 1234567890 and 2345678901.", "Total 1 250 000 units in 2 400 100 boxes.",
    "On 2021-03-04 10 samples and 20220405 more.", "Population 12.345.678 and 9.876.543 by census.", "+1 555 010 5566 is ours. Invoice 200100300400.",
    "Reach me at +44 555 010 7711. [phone:555 010 7711] works at night. Part no 7788 99 1122.", "4000000000000003 isn't a card, nor is 1234 5678 9012 3456.",
)


def with_personal_data(docs: DataFrame, weights: list[np.ndarray] | None = None) -> DataFrame:
    """``docs`` with pattern counts ``n_*``, ``base_spans`` and ``spans``.

    Spans are written kind:start:end in characters of the whole text, end exclusive, ordered by
    start and then as KINDS, with commas between. Null text counts as empty and has none.
    """
    weights = train(EXAMPLES) if weights is None else weights
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    def start():
        def find(texts):
            rows = [all_spans(t.decode("utf-8", "replace"), weights) for t in texts]
            counts = [[sum(s[1] == k for s in base) for base, _ in rows] for k in range(4)]
            return [*counts, [written(base) for base, _ in rows], [written(both) for _, both in rows]]
        return find

    fields = [*[StructField(f"n_{k}", LongType()) for k in KINDS], StructField("base_spans", StringType()), StructField("spans", StringType())]
    return add_columns(docs, "text", fields, start)


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts of well-formed items, a digest of their spans, and all spans found."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return with_personal_data(docs).select(
        "doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base_spans", 256).alias("base_sha256"), "spans")
