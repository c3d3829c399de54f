"""The main text of web pages, chosen by boosted trees over the nodes of the page.

Trees score every block-level node: does it hold article text? A dynamic program
then picks the most likely consistent choice for the whole page, in which a
dropped node takes everything below it along.

The trees are trained here, on pages laid out at random around sentences of real
pages: the layout says which nodes belong to the article, so no labels are needed.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.boosting import BoostedTrees

# Pages whose sentences are used for training, the first by hashed id, and the pages laid out from them.
SAMPLE_PAGES = 200
LAYOUTS = 800

INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Never text of a page.
HIDDEN = set("script style noscript template title svg canvas iframe object select option datalist textarea button".split())
# Hidden elements that may lack an end tag; they then end where a block starts or their parent ends.
LEFT_OPEN = {"option", "button"}
CLOSES_PARAGRAPH = set("li dt dd tr td th option".split())
TAGS = (
    "p h1 h2 h3 h4 h5 h6 div section article main nav header footer aside ul ol li form table td blockquote pre figure "
    "figcaption dl dd body address details fieldset"
).split()
# Words of class, id and role attributes, by what they say about a node.
HINTS = {
    "article": "article content main post entry story body text",
    "advert": "ad ads advert advertisement sponsor sponsored promo banner",
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs pagination pager tags share social",
    "edge": "header masthead top footer bottom copyright legal contentinfo",
    "side": "sidebar aside widget related recommended complementary",
    "comment": "comment comments reply replies discussion disqus respond",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay",
    "form": "newsletter subscribe signup login search form",
}
_HINT_OF = {word: kind for kind, words in HINTS.items() for word in words.split()}
_WORD = re.compile(r"[a-z]+")


class Node:
    """A block-level element; ``blocks`` holds (place in the page, text) of its own inline text."""

    __slots__ = ("tag", "hints", "parent", "children", "blocks", "linked")

    def __init__(self, tag: str, hints: str, parent: Node | None):
        self.tag, self.parent = tag, parent
        self.hints = {_HINT_OF[w] for w in _WORD.findall(hints.lower()) if w in _HINT_OF} if hints else set()
        self.children: list[Node] = []
        self.blocks: list[tuple[int, str]] = []
        self.linked = 0
        if parent:
            parent.children.append(self)


class PageParser(HTMLParser):
    """Builds the tree of block-level nodes; unclosed and stray tags are tolerated."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("body", "", None)
        self.parts: list[str] = []
        self.n_blocks = self.hidden = self.links = self.link_chars = 0
        self.hidden_tag = ""
        # What follows the first block inside a hidden element that may lack its end tag.
        self.held: list[tuple] = []
        self.inside: Counter = Counter()
        self.open: Counter = Counter()  # tags of the open elements

    def end_element(self) -> None:
        if self.node.parent:
            self.open[self.node.tag] -= 1
            self.node = self.node.parent

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.node.blocks.append((self.n_blocks, text))
            self.node.linked += min(self.link_chars, len(text))
            self.n_blocks += 1
        self.parts, self.link_chars = [], 0

    def end_hidden(self) -> None:
        """Ends a hidden element without an end tag; what was held back is read as part of the page."""
        held, self.held, self.hidden = self.held, [], 0
        self.inside.clear()
        for handle, *given in held:
            handle(*given)

    def close(self) -> None:
        super().close()
        while self.hidden and self.held:
            self.end_hidden()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.hidden and tag == self.hidden_tag and tag in LEFT_OPEN:
            self.end_hidden()
        if self.hidden and self.hidden_tag in LEFT_OPEN:
            block = tag not in INLINE and tag not in HIDDEN and tag not in VOID
            self.inside[tag] += block
            if self.held or block:
                self.held.append((self.handle_starttag, tag, attrs))
        elif self.hidden:
            self.hidden += tag == self.hidden_tag and tag not in VOID
        elif tag in HIDDEN:
            self.hidden, self.hidden_tag = 1, tag
        elif tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            self.links = 0
            if self.node.tag == "p" or self.node.tag == tag and tag in CLOSES_PARAGRAPH:
                self.end_element()
            if tag not in VOID and tag not in ("html", "head", "body"):
                self.node = Node(tag, " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")), self.node)
                self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        if tag not in HIDDEN:  # a hidden element closed at once hides nothing
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden and self.hidden_tag in LEFT_OPEN and tag != self.hidden_tag:
            if not self.inside[tag] and tag not in INLINE and self.open[tag]:
                self.end_hidden()
            elif self.held:
                self.held.append((self.handle_endtag, tag))
            self.inside[tag] -= self.inside[tag] > 0
        if self.hidden:
            if tag == self.hidden_tag:
                self.hidden -= 1
                self.held = []
                self.inside.clear()
        elif tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self.end_block()
            still_open = self.open[tag] - 1
            while self.open[tag] > max(still_open, 0):
                self.end_element()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.link_chars += len(data.strip())
        elif self.held:
            self.held.append((self.handle_data, data))


def page_nodes(html: str, parser: PageParser | None = None) -> list[Node]:
    """The page's block-level nodes, parents before their children."""
    parser = parser or PageParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    nodes, todo = [], [parser.root]
    while todo:
        nodes.append(node := todo.pop())
        todo.extend(reversed(node.children))
    return nodes


def node_features(nodes: list[Node]) -> np.ndarray:
    """One row per node: its tag, attribute words, depth, text below it, links and siblings."""
    place = {id(n): i for i, n in enumerate(nodes)}
    parents = [place[id(n.parent)] if n.parent else -1 for n in nodes]
    chars, linked, marks, below = (np.zeros(len(nodes)) for _ in range(4))
    for i in range(len(nodes) - 1, -1, -1):
        node = nodes[i]
        for _, text in node.blocks:
            chars[i] += len(text)
            marks[i] += text.count(".") + text.count(",")
        linked[i] += node.linked
        below[i] += 1
        if i:
            for x in (chars, linked, marks, below):
                x[parents[i]] += x[i]
    total, rows = max(chars[0], 1), np.zeros((len(nodes), 12 + len(TAGS) + 2 * len(HINTS)))
    depth = np.zeros(len(nodes))
    above: list[set] = []
    siblings: dict[int, int] = {}
    for i, node in enumerate(nodes):
        p = parents[i]
        depth[i] = depth[p] + 1 if i else 0
        nth = siblings[p] = siblings.get(p, -1) + 1
        family = node.parent.children if node.parent else [node]
        above.append(above[p] | nodes[p].hints | {nodes[p].tag} if i else set())
        rows[i, :12] = (
            depth[i], np.log1p(chars[i]), chars[i] / total, linked[i] / max(chars[i], 1), marks[i] / max(chars[i], 1),
            chars[i] / below[i], np.log(below[i]), nth / len(family), len(family),
            chars[i] / max(chars[p], 1) if i else 1, len(node.blocks), bool(above[i] & {"article", "main"}),
        )
        if node.tag in _TAG_PLACE:
            rows[i, _TAG_PLACE[node.tag]] = 1
        for hint, column in _HINT_PLACE.items():
            rows[i, column] = hint in node.hints
            rows[i, column + len(HINTS)] = hint in above[i]
    return rows


_TAG_PLACE = {t: 12 + i for i, t in enumerate(TAGS)}
_HINT_PLACE = {h: 12 + len(TAGS) + i for i, h in enumerate(HINTS)}


def consistent_choice(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept nodes in which no node is kept below a dropped one."""
    place = {id(n): i for i, n in enumerate(nodes)}
    kept, dropped = odds.tolist(), (-odds).tolist()  # of whole subtrees, by the choice at their top
    keep = [False] * len(nodes)
    for i in range(len(nodes) - 1, -1, -1):
        keep[i] = kept[i] > dropped[i]
        if nodes[i].parent:
            above = place[id(nodes[i].parent)]
            kept[above] += max(kept[i], dropped[i])
            dropped[above] += dropped[i]
    for i, node in enumerate(nodes):
        if node.parent and not keep[place[id(node.parent)]]:
            keep[i] = False
    return keep


def texts_of(pages: list[list[Node]], trees: BoostedTrees) -> list[str]:
    """The article text of each page: its kept blocks in page order."""
    features = [node_features(p) for p in pages]
    odds = np.split(trees.log_odds(np.vstack(features)), np.cumsum([len(f) for f in features])[:-1])
    out = []
    for nodes, o in zip(pages, odds):
        o[0] = max(o[0], 0.0) + 30  # the body itself holds whatever article there is
        keep = consistent_choice(nodes, o)
        out.append("\n".join(t for _, t in sorted(b for n, k in zip(nodes, keep) if k for b in n.blocks)))
    return out


class Layout:
    """Random pages around given sentences. Nodes marked ``data-main`` hold article text."""

    def __init__(self, sentences: list[str], seed: int):
        self.sentences, self.rng = sentences, random.Random(seed)

    def text(self, most: int = 3) -> str:
        return escape(" ".join(self.rng.choice(self.sentences) for _ in range(self.rng.randint(1, most))))

    def words(self) -> str:
        return " ".join(self.text(1).split()[: self.rng.randint(1, 3)])

    def links(self) -> str:
        items = [f'<a href="/x">{self.words()}</a>' for _ in range(self.rng.randint(3, 9))]
        if self.rng.random() < 0.7:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>"
        return self.rng.choice([" | ", " "]).join(items)

    def wrap(self, tags: str, hints: str, inner: str, main: bool = False, bare: float = 0.1) -> str:
        tag, hint = self.rng.choice(tags.split()), self.rng.choice(hints.split())
        if tag in ("div", "section", "p") and not main:
            bare = 0.0  # nothing else would tell such a node from the article
        kind = "" if self.rng.random() < bare else f' {self.rng.choice(["class", "id"])}="{hint}{self.rng.choice(["", "-box", " wide"])}"'
        return f"<{tag}{kind}{' data-main' * main}>{inner}</{tag}>"

    def comments(self) -> str:
        one = lambda: self.wrap("div li article", "comment reply", f"<p>{self.text(2)}</p>", bare=0.5)
        inner = "<h3>Comments</h3>" * (self.rng.random() < 0.5) + "".join(one() for _ in range(self.rng.randint(1, 5)))
        return self.wrap("section div ol", "comments replies discussion disqus respond", inner)

    def clutter(self) -> str:
        return self.rng.choice(
            [
                lambda: self.wrap("nav div ul", "nav menu navbar breadcrumb pagination navigation", self.links(), bare=0.5),
                lambda: self.wrap("div aside p section", "ad ads advert sponsored promo banner advertisement", self.text(2)),
                lambda: self.wrap("aside div", "sidebar widget related recommended aside", f"<h3>{self.words()}</h3>" + self.rng.choice([self.links(), f"<p>{self.text(2)}</p>"]), bare=0.5),
                lambda: self.wrap("div section p", "cookie consent notice alert gdpr popup modal", self.text(2)),
                lambda: self.wrap("form", "newsletter search login subscribe signup form", f"<label>{self.text(1)}</label><input><p>{self.words()}</p>", bare=0.6),
                lambda: self.wrap("div ul", "share social tags", self.links()),
            ]
        )()

    def article(self) -> str:
        def block() -> str:
            kind = self.rng.random()
            if kind < 0.06:
                return f"<ul data-main><li data-main>{self.text(1)}<li data-main>{self.text(1)}</ul>"
            if kind < 0.1:
                return f"<blockquote data-main><p data-main>{self.text(2)}</p></blockquote>"
            if kind < 0.16:
                return f"<h{(n := self.rng.choice('234'))} data-main>{self.words()}</h{n}>"
            if kind < 0.2:
                return f"<div data-main>{self.text(4)}</div>"
            if kind < 0.24:
                return f"<table data-main><tr data-main><td data-main>{self.words()}<td data-main>{self.words()}</table>"
            text = self.words() if kind < 0.32 else self.text(6)
            return f"<p data-main>{text}" + "</p>" * (self.rng.random() < 0.8)

        title = f"<h1 data-main>{self.text(1)}</h1>"
        blocks = [title] * (self.rng.random() < 0.9) + [block() for _ in range(self.rng.choice([1, 2, 3, 5, 8, 14]))]
        if self.rng.random() < 0.3:
            blocks.insert(self.rng.randint(1, len(blocks)), self.clutter())
        if self.rng.random() < 0.15:
            blocks.append(self.comments())
        return self.wrap("article article main div section", "article content post entry story main text", "".join(blocks), True, 0.5)

    def page(self) -> str:
        parts = [self.clutter() for _ in range(self.rng.randint(0, 3))] + [self.article()]
        parts += [self.clutter() for _ in range(self.rng.randint(0, 2))]
        if self.rng.random() < 0.35:
            parts.append(self.comments())
        inner = "".join(parts)
        if self.rng.random() < 0.4:
            inner = self.wrap("div main", "page content wrapper container", inner, True, 0.4)
        head = self.wrap("header div", "header masthead top", f"<p>{self.words()}</p>" + self.links(), bare=0.5)
        foot = self.wrap("footer div", "footer bottom copyright legal", "&copy; " + self.text(1), bare=0.5)
        return head * (self.rng.random() < 0.5) + inner + foot * (self.rng.random() < 0.8)


class _MarkedParser(PageParser):
    """Also notes which nodes are marked as article text."""

    def __init__(self):
        super().__init__()
        self.marked: set[int] = set()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        before = self.node
        super().handle_starttag(tag, attrs)
        if self.node is not before and ("data-main", None) in attrs:
            self.marked.add(id(self.node))


def marked_nodes(html: str) -> tuple[list[Node], set[int]]:
    """The nodes of a page and the ids of those marked as article text."""
    parser = _MarkedParser()
    return page_nodes(html, parser), parser.marked


def _plain_page(maker: Layout) -> str:
    """A page of a few paragraphs and nothing else."""
    heading = f"<h1 data-main>{maker.words()}</h1>" * (maker.rng.random() < 0.3)
    return heading + "".join(f"<p data-main>{maker.text(4)}</p>" for _ in range(maker.rng.choice([1, 1, 2, 3])))


def fit_layouts(sentences: list[str], layouts: int = LAYOUTS, seed: int = 5) -> BoostedTrees:
    """Trains on ``layouts`` random pages built from ``sentences``, and a twentieth as many plain ones."""
    maker = Layout(sorted(sentences) or ["Some words of text."], seed)
    values, labels = [], []
    for i in range(layouts + layouts // 20):
        nodes, marked = marked_nodes(maker.page() if i < layouts else _plain_page(maker))
        values.append(node_features(nodes)[1:])
        labels += [id(n) in marked for n in nodes[1:]]
    return BoostedTrees(rounds=40, depth=5, rate=0.3, bins=16).fit(np.vstack(values), np.array(labels, float))


def sample_sentences(pages: DataFrame) -> list[str]:
    """Texts of the blocks of at most SAMPLE_PAGES pages."""
    chosen = pages.where("html IS NOT NULL").select("html").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    blocks = (t for r in chosen.toLocalIterator() for n in page_nodes(r["html"]) for _, t in n.blocks)
    return list(dict.fromkeys(s.strip() for t in blocks for s in re.findall(r"[^.!?]+[.!?]?", t) if s.strip()))


def extract_main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """``pages`` plus ``text``, the article text of ``html``.

    Blocks are joined by one line break in page order; white space inside a block
    becomes one space and character references are decoded. A null or empty page
    and one without article text give an empty text. Other columns pass through;
    an incoming text is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out: list[str] = []
            for at in range(0, len(batch), 200):
                out += texts_of([page_nodes(h or "") for h in batch.iloc[at : at + 200]], shared.value)
            yield pd.Series(out, dtype=object)

    return pages.drop("text").withColumn("text", texts("html"))
