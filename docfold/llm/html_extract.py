"""Main text of web pages from a probabilistic model over the element tree.

A page is a tree of block elements with runs of text as leaves.  Every node is
content or not.  Its own features (tag, words of its class, id and role, share
of link text) pull it one way, and potentials between parent and child pull
both towards the same answer.  Sum-product message passing, once up and once
down the tree, gives every node's exact probability of being content, so a
paragraph inside an article stays whatever it looks like, and an advert inside
the article goes.

The weights are fitted on labelled pages: HTML in which elements carry
``data-label="content"`` or ``data-label="other"``, which holds for what they
contain up to the next label.  ``labelled_pages`` makes such pages from common
layouts; a list of one's own can take their place.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|template|iframe|svg(?![^>]*/>)|select|textarea|noscript)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quotation mark opens a value only after an equals sign.
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(class|id|role|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that stay inside a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup svg time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An element that opens ends an open one of these tags when no container lies between.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Parts of an article, and the elements in which they may lie beside other things.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl table figure".split())
HOLDERS = frozenset(["page", "body", "div"])
#: Elements found as often outside an article as inside; they take their parent's side.
NEUTRAL = frozenset("p div span li ul".split())
#: How strongly parent and child agree, in log-odds.
AGREEMENT = 6.0


class Page:
    """The tree of a page: for each node its parent, features and label, and the text runs."""

    def __init__(self, source: str):
        self.parent, self.features, self.label, self.loose = [-1], [["tag:page"]], [None], {}
        self.runs: list[tuple[int, str]] = []
        self.open, self.link = [("page", 0)], 0
        self.text: list[str] = []
        self.linked = 0
        at = 0
        for token in TOKEN.finditer(source):
            self.add_text(source[at:token.start()])
            at = token.end()
            if token[3]:
                self.add_tag(token[3].lower(), bool(token[2]), token[4])
        self.add_text(source[at:])
        self.end_run()

    def add_text(self, text: str) -> None:
        if text:
            text = html.unescape(text)
            self.text.append(text)
            self.linked += len(text) if self.link else 0

    def end_run(self) -> None:
        """Close the current run of text and make it a leaf of the innermost open element."""
        text = " ".join("".join(self.text).split())
        if text:
            share = self.linked / max(1, sum(map(len, self.text)))
            self.runs.append((self.add_node(["links:all"] if share > 0.8 else [], None, loose=share <= 0.8), text))
        self.text, self.linked = [], 0

    def add_node(self, features: list[str], label: bool | None, loose: bool = False) -> int:
        """Add a node to the innermost open element.

        An article may have no element of its own.  Its blocks then lie ``loose``
        beside menus and footers, and share a node as if an element held them.
        """
        tag, parent = self.open[-1]
        label = self.label[parent] if label is None else label
        if loose and tag in HOLDERS:
            if parent not in self.loose:
                self.loose[parent] = len(self.parent)
                self.parent.append(parent)
                self.features.append(["loose:" + tag])
                self.label.append(label)
            parent = self.loose[parent]
        self.parent.append(parent)
        self.features.append(features)
        self.label.append(label)
        return len(self.parent) - 1

    def add_tag(self, tag: str, closes: bool, attributes: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self.link = 0 if closes else 1
            elif tag == "br":
                self.text.append(" ")
            return
        self.end_run()
        self.link = 0
        if closes:
            self.close({tag})
            return
        if self.open[-1][0] == "p":
            self.open.pop()
        if tag in ENDED_BY and self.open[-1][0] in ENDED_BY[tag]:
            self.open.pop()
        features, label = [] if tag in NEUTRAL else ["tag:" + tag], None
        for name, *values in NAMED.findall(attributes) if attributes else ():
            value = "".join(values)
            if name.lower() == "data-label":
                label = value == "content"
            else:
                features += {"name:" + word.lower() for word in WORD.findall(value)}
        node = self.add_node(features, label, loose=tag in BLOCKS and not any(f.startswith("name:") for f in features))
        if tag not in VOID and not attributes.endswith("/"):
            self.open.append((tag, node))

    def close(self, tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] in tags:
                del self.open[depth:]
                return


def log_odds_message(odds: float) -> float:
    """What a neighbour with these log-odds says through the agreement potential."""
    strength = math.tanh(AGREEMENT / 2) * math.tanh(max(-30.0, min(30.0, odds)) / 2)
    return 2 * math.atanh(max(-1 + 1e-12, min(1 - 1e-12, strength)))


def marginals(parent: Sequence[int], own: Sequence[float]) -> list[float]:
    """Exact log-odds of every node, from its own log-odds and all others; parents come before children."""
    up, sent = list(own), [0.0] * len(own)
    for i in range(len(own) - 1, 0, -1):
        sent[i] = log_odds_message(up[i])
        up[parent[i]] += sent[i]
    for i in range(1, len(own)):
        up[i] += log_odds_message(up[parent[i]] - sent[i])
    return up


def fit(pages: Sequence[str], rounds: int = 250, rate: float = 2.0, decay: float = 1e-3) -> dict[str, float]:
    """Feature weights that make the labels of ``pages`` most likely, by gradient ascent on the whole model."""
    trees = [Page(page) for page in pages]
    names = {name: i for i, name in enumerate(sorted({f for t in trees for node in t.features for f in node}))}
    owner = np.concatenate([np.full(len(node), i, int) for i, node in enumerate(n for t in trees for n in t.features)])
    column = np.array([names[f] for t in trees for node in t.features for f in node])
    label = np.array([bool(x) for t in trees for x in t.label], float)
    uses = np.bincount(column) + 5
    weights = np.zeros(len(names))
    for _ in range(rounds):
        own = np.bincount(owner, weights[column], len(label)).tolist()
        odds, at = [], 0
        for tree in trees:
            odds += marginals(tree.parent, own[at:at + len(tree.parent)])
            at += len(tree.parent)
        missed = label - 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        weights += rate * np.bincount(column, missed[owner], len(names)) / uses - decay * weights
    return {name: float(weights[i]) for name, i in names.items()}


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Made-up pages of common layouts, with the parts of an article and of everything around it labelled."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(draw.choices("aeiourstlnmdk", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most)))

    def links(count: int) -> str:
        return "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(count))

    def part(tags: str, names: str, inside: str, label: str = "other") -> str:
        tag, name = draw.choice(tags.split()), draw.choice(names.split("|"))
        named = draw.choice(['class="{0}"', 'id="{0}"', 'class="{0} x"']).format(name) if name else ""
        return f'<{tag} data-label="{label}" {named}>{inside}</{tag}>'

    def around() -> list[str]:
        menu = part("nav nav div ul", "|menu|nav|navigation|navbar|breadcrumb|toc|main-menu", links(draw.randint(2, 7)))
        return [
            menu if "<nav" in menu or "=" in menu.split(">")[0][22:] else f"<nav data-label=other>{menu}</nav>",
            part("header", "|header|site-header|masthead|top|banner", f"<p>{words(1, 9)}</p>"),
            part("div", "header|site-header|masthead|banner|topbar|logo", f"<h2>{words(1, 6)}</h2>"),
            part("div section", "ad|ads|advert|advertisement|sponsored|promo|adsbox|banner-ad", words(3, 40)),
            part("div section", "cookie|notice|cookie-notice|consent|alert|popup|modal|gdpr|message|paywall", f"<p>{words(5, 30)}</p>"),
            part("form", "|search|login|newsletter|subscribe|signup", f"<p>{words(2, 12)}</p><label>{words(1, 3)}</label><button>{words(1, 2)}</button>"),
            part("div", "newsletter|subscribe|share|social|related|recommended|tags|pagination|popular|trending", f"<p>{words(2, 20)}</p>"),
            part("aside", "|sidebar|widget|related", f"<h3>{words(1, 4)}</h3><p>{words(5, 40)}</p>"),
            part("div", "sidebar|side|widget|rail|secondary", f"<h3>{words(1, 4)}</h3><p>{words(5, 40)}</p><ul>{links(3)}</ul>"),
        ]

    def after() -> list[str]:
        reader = "".join(part("div li article", "comment|reply|comment-body", f"<p>{words(3, 60)}</p>") for _ in range(draw.randint(1, 4)))
        return [
            part("section div ol", "comments|comment-list|respond|discussion|disqus|replies|reader-comments|responses", f"<h3>{words(1, 3)}</h3>{reader}"),
            part("footer", "|footer|site-footer", words(2, 30)),
            part("div", "footer|site-footer|colophon|copyright|legal|bottom", f"<p>{words(2, 30)}</p>"),
        ]

    def article(wrapped: bool) -> str:
        blocks = [
            lambda: f"<p>{words(1, 90)}</p>", lambda: f"<p>{words(5, 90)}</p>", lambda: f"<p><b>{words(3, 40)}<br>",
            lambda: f"<h2>{words(1, 8)}</h2>", lambda: f"<h3>{words(1, 8)}</h3>", lambda: f"<blockquote><p>{words(4, 40)}</p></blockquote>",
            lambda: f"<ul>{''.join(f'<li>{words(1, 20)}</li>' for _ in range(3))}</ul>", lambda: f"<pre>{words(3, 30)}</pre>",
            lambda: f'<ol><li><a href="#">{words(1, 6)}</a></li><li>{words(1, 9)}</li></ol>', lambda: f'<p><a href="#">{words(1, 9)}</a></p>',
            lambda: f"<table><tr><th>{words(1, 2)}</th><td>{words(1, 5)}</td></tr></table>", lambda: f"<div>{words(4, 60)}</div>",
            lambda: f"<section><h2>{words(1, 5)}</h2><p>{words(4, 60)}</p></section>", lambda: f"<figure><figcaption>{words(2, 12)}</figcaption></figure>",
        ]
        said = [draw.choice(blocks)() for _ in range(draw.randint(0, 9))]
        if draw.random() < 0.35:
            said.insert(draw.randint(0, len(said)), draw.choice(around()[3:]))
        inside = f"<h1>{words(2, 12)}</h1>" * (draw.random() < 0.85) + "".join(said)
        if not wrapped and said:
            said = [f"<h1>{words(2, 12)}</h1>"] * (draw.random() < 0.85) + said
            return "".join(block if "data-label" in block[:20] else re.sub(r"\A<\w+", r"\g<0> data-label=content", block) for block in said)
        tags, names = draw.choice([
            ("article", "|post|entry|story"), ("article", "|"), ("main", "|content"), ("div", "content|article|post|entry-content|main|story|article-body|main-content|post-body|text"),
            ("section", "content|article|post-content|story-body|main")])
        return part(tags, names, inside, "content")

    pages = []
    for _ in range(count):
        before, behind, wrapped = around(), after(), draw.random() < 0.8
        body = draw.sample(before, draw.choice([0, 0, 1, 2, 3, 5])) + [article(wrapped)] + draw.sample(before, draw.randint(0, 2)) + draw.sample(behind, draw.randint(0, 3))
        inside = "".join(body)
        if draw.random() < 0.4:
            inside = f'<div data-label=other class="{draw.choice(["wrapper", "container", "page", "row", "layout", "site"])}">{inside}</div>'
        pages.append(inside if wrapped and draw.random() < 0.4 else f"<html><head></head><body data-label=other>{inside}</body></html>")
    return pages


def main_text(source: str, weights: dict[str, float]) -> str:
    """The content blocks of a page in page order, with an empty line between them."""
    page = Page(source)
    odds = marginals(page.parent, [sum(weights.get(f, 0.0) for f in node) for node in page.features])
    return "\n\n".join(text for node, text in page.runs if odds[node] > 0)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", keep: Sequence[str] = ("page_id", "url"),
                 training: Sequence[str] | None = None) -> DataFrame:
    """Extract the main text of every row of ``pages``.

    Returns the columns ``keep`` and ``text_col``: the article's blocks in page
    order, joined by an empty line.  Character references are decoded and white
    space inside a block becomes one space.  ``training`` holds labelled pages,
    by default those of ``labelled_pages``.

    Null and empty pages, and those without an article, give an empty text.
    Broken markup is read as far as it goes.  Repeated rows stay.  Other
    columns are ignored.  An empty table gives an empty result.
    """
    shared = pages.sparkSession.sparkContext.broadcast(fit(labelled_pages() if training is None else training))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page or "", shared.value) for page in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*keep, text_col])

    schema = T.StructType([*(pages.schema[name] for name in keep), T.StructField(text_col, T.StringType())])
    return pages.select(F.col(html_col), *keep).mapInArrow(run, schema)
