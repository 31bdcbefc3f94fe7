"""Main text of web pages, found by a linear-chain conditional random field over their leaf blocks.

A page is read into blocks: runs of text without a block element inside. Features of a block are the tags,
classes and roles of its ancestors, and the length, punctuation and links of its text. The field scores each
block and each change between text and surroundings; Viterbi decoding finds the best labels of a whole page.

It is trained on a bounded sample of the pages themselves. Pages that mark their article give the labels, and
the blocks of a page are also set into other common page layouts, so that the model learns layouts the sample
lacks. Extraction is one narrow stage over whole pages.

Defined results: NULL, empty and text-free pages have the text "". Repeated rows are read one by one. The time of a page
grows with its length, however badly formed it is; what follows the last ``>`` is text. A corpus without a page that marks its
article trains on the other layouts alone.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.frames import with_fields

def _tokens(value: str, attributes: str) -> re.Pattern:
    """Comments, elements without text, tags and other markup; ``value``: what may follow an equals sign."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<(script|style|noscript|template|svg|iframe|title|textarea|select|button)(?=[\s/>])"
        rf"(?:=\s*(?:{value})|[^>/]|/(?!>))*+"
        # A self-closed element is empty, unless its own end tag follows before another one begins.
        r"(?:/>(?:(?:(?!<\1[\s/>]).)*?</\1\s*>)?|>.*?(?:</\1\s*>|\Z))"
        rf"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)({attributes})>"
        r"|(<[/!?a-zA-Z][^>]*+(?:>|\Z))", re.S | re.I)


TOKEN = _tokens(r"\"[^\"]*\"|'[^']*'|[^\s>\"'][^\s>]*", r"(?:[^>\"']|\"[^\"]*\"|'[^']*')*+")
#: For the rest of a page after a tag whose quotes never end.
UNQUOTED = _tokens(r"[^\s>]+", "[^>]*+")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr input meta link base".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element of the first kind ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


#: An open element of this kind shields those around it from being ended.
SHIELDS = ("ul", "ol", "dl", "table", "div", "article", "section")
YEAR = re.compile(r"\b\d{4}\b")


class Ancestors:
    """The features of the elements around a block, as a chain: blocks share what lies around them both."""

    __slots__ = ("above", "own", "size")

    def __init__(self, above: Ancestors | None, own: tuple[str, ...]) -> None:
        self.above, self.own, self.size = above, own, len(own) + (above.size if above else 0)

    def names(self) -> list[str]:
        chain, node = [], self
        while node:
            chain.append(node.own)
            node = node.above
        return [f for own in reversed(chain) for f in own]


@dataclass(frozen=True)
class Block:
    text: str
    tag: str
    around: Ancestors
    linked: int  # characters inside links


def markup(page: str) -> Iterator[re.Match]:
    """The markup of a page in order. A tag whose quotes never end closes at its first ``>``, and quotes mean nothing
    after it. So no part of a page is searched again for every tag before it."""
    at, tokens = 0, TOKEN
    while at < len(page):
        for m in tokens.finditer(page, at):
            at = m.end()
            if m[5] and not m[5].endswith(">"):
                return
            if tokens is TOKEN and m[5] and re.match("</?[a-zA-Z]", m[5]):
                at, tokens = m.start(), UNQUOTED
                break
            yield m
        else:
            return


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page with any text, in page order, in time proportional to its length."""
    found: list[Block] = []
    top = Ancestors(None, ())
    stack: list[tuple[str, str, Ancestors]] = []  # tag, nearest block tag, features down to here
    places: dict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
    known: set[str] = set()  # features of all open elements
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            _, tag, around = stack[-1] if stack else ("", "", top)
            found.append(Block(text, tag, around, linked))
        parts.clear()
        linked = 0

    def text_run(run: str) -> None:
        nonlocal linked
        if run:
            parts.append(run)
            if places["a"]:
                linked += len(run)

    def end_from(place: int) -> None:
        while len(stack) > place:
            tag, _, around = stack.pop()
            places[tag].pop()
            if around is not (stack[-1][2] if stack else top):
                known.difference_update(around.own)

    def last(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=-1)

    at, page = 0, page or ""
    for m in markup(page):
        text_run(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
        else:
            close()
        if m[2]:
            if places[tag]:
                end_from(places[tag][-1])
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # a new block ends an open paragraph, and its forgotten inline elements
            over = last(("p", *ENDS.get(tag, ())))
            if over > last(SHIELDS):
                end_from(over)
        names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])) if m[4] else ""
        around = stack[-1][2] if stack else top
        new = dict.fromkeys((f"<{tag}>", *(f".{w}" for w in re.findall(r"[a-z]+", names.lower()))))
        if own := tuple(f for f in new if f not in known):
            known.update(own)
            around = Ancestors(around, own)
        places[tag].append(len(stack))
        stack.append((tag, (stack[-1][1] if stack else "") if tag in INLINE else tag, around))
    text_run(page[at:])
    close()
    return found


def features(page: list[Block]) -> list[list[str]]:
    """The names of the features that hold for each block, but for those of its ancestors."""
    out = []
    for i, b in enumerate(page):
        n = len(b.text)
        year = YEAR.search(b.text)
        out.append([
            "always", f"tag {b.tag}", f"length {min(8, n.bit_length())}",
            f"links {min(3, 4 * b.linked // max(1, n))}",
            "sentence" if b.text[-1] in ".!?…\"”»" and n > 40 else "no sentence",
            f"commas {min(3, b.text.count(','))}",
            *(["sign"] if re.search(r"[©®|·»]", b.text) or year and "rights" in b.text[year.end():] else []),
            *(["first"] if i == 0 else []), *(["last"] if i == len(page) - 1 else [])])
    return out


@dataclass
class Field:
    """Log-linear scores of two labels: 1 is main text. ``change[a][b]``: score of label b after a."""

    weights: dict[str, float]
    change: list[list[float]]

    def scores(self, names: list[list[str]]) -> list[float]:
        known = self.weights
        return [sum(known.get(f, 0.0) for f in fs) for fs in names]

    def label(self, page: list[Block]) -> list[int]:
        """The best labels of the blocks of a page. What lies around several blocks is scored once."""
        around: dict[Ancestors, float] = {}
        scores = self.scores(features(page))
        for i, b in enumerate(page):
            node, new = b.around, []
            while node and node not in around:
                new.append(node)
                node = node.above
            total = around[node] if node else 0.0
            for node in reversed(new):
                total += sum(self.weights.get(f, 0.0) for f in node.own)
                around[node] = total
            scores[i] += total
        return self.decode(scores)

    def decode(self, scores: list[float]) -> list[int]:
        """The best labels of all blocks together (Viterbi)."""
        best, back = (0.0, 0.0), []
        for i, s in enumerate(scores):
            if i == 0:
                best = (0.0, s)
                continue
            to = [max((best[a] + self.change[a][b], a) for a in (0, 1)) for b in (0, 1)]
            back.append((to[0][1], to[1][1]))
            best = (to[0][0], to[1][0] + s)
        if not scores:
            return []
        labels = [int(best[1] > best[0])]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def _expected(field: Field, scores: list[float]) -> tuple[list[float], list[list[float]]]:
    """The chance of label 1 for every block, and the expected number of each change (forward-backward)."""
    def add(a: float, b: float) -> float:
        high = max(a, b)
        return high + math.log(math.exp(a - high) + math.exp(b - high))

    n, c = len(scores), field.change
    ahead = [(0.0, scores[0])]
    for s in scores[1:]:
        a = ahead[-1]
        ahead.append((add(a[0] + c[0][0], a[1] + c[1][0]), add(a[0] + c[0][1], a[1] + c[1][1]) + s))
    behind = [(0.0, 0.0)] * n
    for i in range(n - 2, -1, -1):
        b, s = behind[i + 1], scores[i + 1]
        behind[i] = tuple(add(c[x][0] + b[0], c[x][1] + s + b[1]) for x in (0, 1))
    total = add(*ahead[-1])
    chance = [math.exp(ahead[i][1] + behind[i][1] - total) for i in range(n)]
    changes = [[0.0, 0.0], [0.0, 0.0]]
    for i in range(n - 1):
        for x in (0, 1):
            for y in (0, 1):
                changes[x][y] += math.exp(ahead[i][x] + c[x][y] + (scores[i + 1] if y else 0) + behind[i + 1][y] - total)
    return chance, changes


def train(pages: list[tuple[list[Block], list[int]]], epochs: int = 6, seed: int = 1) -> Field:
    """Maximum likelihood by stochastic gradient steps with per-weight rates (AdaGrad) and a small penalty."""
    field, rng = Field(defaultdict(float), [[0.0, 0.0], [0.0, 0.0]]), random.Random(seed)
    seen: dict[object, float] = defaultdict(lambda: 1e-2)
    ready = [([b.around.names() + own for b, own in zip(page, features(page))], y) for page, y in pages if page]
    for _ in range(epochs):
        rng.shuffle(ready)
        for names, labels in ready:
            chance, changes = _expected(field, field.scores(names))
            slope: dict[str, float] = defaultdict(float)
            for fs, y, p in zip(names, labels, chance):
                for f in fs:
                    slope[f] += y - p
            for f, g in slope.items():
                g -= 1e-3 * field.weights[f]
                seen[f] += g * g
                field.weights[f] += 0.3 * g / math.sqrt(seen[f])
            for a, b in zip(labels, labels[1:]):
                changes[a][b] -= 1
            for a in (0, 1):
                for b in (0, 1):
                    g = -changes[a][b] - 1e-3 * field.change[a][b]
                    seen[a, b] += g * g
                    field.change[a][b] += 0.3 * g / math.sqrt(seen[a, b])
    field.weights = dict(field.weights)
    return field


#: Surroundings of an article in common page layouts: element, and the names that sites give it.
SURROUNDINGS = (
    ("nav", "menu navigation navbar nav breadcrumb breadcrumbs toolbar pagination pager"),
    ("header", "header masthead topbar site-header logo branding"),
    ("footer", "footer site-footer copyright colophon legal bottom"),
    ("aside", "sidebar side widget related recommended popular trending more-stories toc"),
    ("div", "ad ads advert advertisement sponsor sponsored promo promotion banner teaser"),
    ("div", "notice cookie cookies consent gdpr alert warning message paywall popup modal overlay"),
    ("section", "comments comment comment-list comment-body replies reply respond discussion disqus feedback reader"),
    ("form", "form search newsletter subscribe subscription signup login contact"),
    ("div", "share sharing social follow tags meta byline author-box author-bio"),
)
#: New layouts to train on, at least.
LAYOUTS = 1200
ARTICLES = (("article", ""), ("main", "content main"), ("div", "article-body post-content entry-content story text body"),
            ("div", "content article"), ("section", "post entry story"), ("div", ""))


def _marked(page: list[Block]) -> list[int]:
    """Labels of a page that marks its article: what is in it, but for parts marked as something else."""
    other = {f".{w}" for _, names in SURROUNDINGS for w in re.findall("[a-z]+", names)} - {".more", ".body", ".side", ".site"}
    other |= {"<nav>", "<footer>", "<aside>", "<form>"}
    return [int("<article>" in names and not other & names) for names in (set(b.around.names()) for b in page)]


def _laid_out(texts: list[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """Texts of a page set into a random layout. Both kinds of blocks get the same texts, so that only a
    long look at the surroundings tells them apart."""
    found: list[tuple[str, int]] = []

    def part(kind: tuple[str, str], inner: str, label: int, some: list[str]) -> None:
        tag, names = kind
        name = rng.choice(names.split()) if names else ""
        attribute = f' {rng.choice(("class", "id"))}="{name}"' if name and (tag == "div" or rng.random() < 0.7) else ""
        body = "".join(f"<{inner}>{html.escape(t)}</{inner}>" for t in some)
        if inner == "li":
            body = f"<ul>{body}</ul>"
        found.append((f"<{tag}{attribute}>{body}</{tag}>", label))

    piece = lambda: (lambda t: t if rng.random() < 0.5 else " ".join(t.split()[:rng.randint(1, 8)]))(rng.choice(texts))
    other = lambda: part(rng.choice(SURROUNDINGS), rng.choice(("p", "p", "li", "div", "span", "h3")), 0,
                         [piece() for _ in range(rng.randint(1, 4))])
    for _ in range(rng.randint(1, 3)):
        other()
    before = len(found)
    part(("h1", ""), "span", 1, [piece()])
    for _ in range(rng.randint(1, 4)):
        part(("div", "") if rng.random() < 0.2 else ("section", ""), rng.choice(("p", "p", "p", "li", "li", "h2", "blockquote", "pre", "td")), 1,
             [rng.choice(texts) for _ in range(rng.randint(1, 4))])
        if rng.random() < 0.3:
            other()
    after = len(found)
    for _ in range(rng.randint(1, 3)):
        other()
    tag, names = rng.choice(ARTICLES)
    around = (f"<{tag}>", *(f".{w}" for w in re.findall("[a-z]+", rng.choice(names.split() or [""]))))
    page, labels = [], []
    for i, (markup, label) in enumerate(found):
        for b in blocks(markup):
            inside = around if before <= i < after else ()
            page.append(Block(b.text, b.tag, Ancestors(None, ("<html>", "<body>", *inside, *b.around.names())), b.linked))
            labels.append(label)
    return page, labels


def learn(pages: DataFrame, html_column: str = "html", sample: int = 400, seed: int = 1, longest: int = 500_000,
          deepest: int = 200) -> Field:
    """A field trained on at most ``sample`` pages, chosen by a hash of their contents, and on new layouts of
    their texts. Pages of more than ``longest`` characters are not chosen, and those with more than ``deepest`` different
    names around a block give texts only. Both bounds concern training alone."""
    page = F.col(html_column)
    ranked = pages.select(page.alias("page"), F.xxhash64(page).alias("rank")).where(
        F.length("page").between(1, longest))
    # The last rank is found first, so that only whole pages of the sample travel.
    last = ranked.select("rank").orderBy("rank").limit(sample).agg(F.max("rank")).first()[0]
    rows = ranked.where(F.col("rank") <= F.lit(last)).orderBy("rank", "page").limit(sample).collect()
    rng, known = random.Random(seed), []
    for row in rows:
        found = blocks(row.page)
        if all(b.around.size <= deepest for b in found) and any(labels := _marked(found)):
            known.append((found, labels))
        if texts := [b.text for b in found]:
            known += [_laid_out(texts, rng) for _ in range(max(3, LAYOUTS // len(rows)))]
    return train(known, seed=seed)


def extract(df: DataFrame, field: Field, html_column: str = "html", text: str = "text") -> DataFrame:
    """Adds the main text of every page: its blocks in order, parted by an empty line."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(html_column).to_pylist():
                found = blocks(page)
                texts.append("\n\n".join(b.text for b, y in zip(found, field.label(found)) if y))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, text])

    return df.mapInArrow(run, with_fields(df, **{text: "string"}))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, learn(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
