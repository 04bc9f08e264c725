"""The main text of web pages, chosen by boosted trees over the nodes of a page.

Every element gets the chance that it belongs to the article, from its size, its links,
its place among its siblings and the names in its attributes. The choices for a page are
then made together: going down the tree a path may enter the article once and leave it
once, so no part of an article hangs below something that was dropped.
"""

from __future__ import annotations

import random
import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.columns import Reader, with_text_columns

_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_UNSEEN = frozenset("head script style noscript template svg iframe select textarea button object".split())
#: What a head may hold; anything else ends it, since its end tag can be left out.
_IN_HEAD = frozenset("title meta link base script style noscript template".split())
#: Never part of a control, so they end one that was left open.
_NOT_IN_CONTROL = frozenset("article aside footer h1 h2 h3 h4 h5 h6 header main nav ol p section table ul".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                    "sub sup time tt u var wbr img label".split())
#: An opening tag on the left ends an open element on the right.
_ENDS = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th", "option": "option"} | dict.fromkeys(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split(), "p")
#: Element names and parts of class, id and role that hint at the article, and at the rest.
_MAIN = frozenset("article main content post entry story body text articlebody".split())
_REST = frozenset("nav header footer aside form menu navigation navbar sidebar banner ad ads advert advertisement sponsored promo "
                  "cookie consent notice alert popup modal newsletter subscribe share social related recommended breadcrumb "
                  "breadcrumbs comment comments disqus respond reply login search copyright widget toolbar pagination".split())


class Node:
    __slots__ = ("tag", "names", "parent", "children", "chars", "linked", "marks", "tags", "label")

    def __init__(self, tag: str, names: set[str], parent: Node | None):
        self.tag, self.names, self.parent, self.children = tag, names, parent, []
        self.chars = self.linked = self.marks = self.tags = self.label = 0


class Page(HTMLParser):
    """A page as nodes in page order, and its text as (node, text) with None between blocks."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", set(), None)]
        self.at, self.hidden, self.parts = self.nodes[0], 0, []
        self.feed(html)
        self.close()
        for node in reversed(self.nodes):
            node.tags += 1
            if node.tag == "a":
                node.linked = node.chars
            if node.parent:
                for field in ("chars", "linked", "marks", "tags"):
                    setattr(node.parent, field, getattr(node.parent, field) + getattr(node, field))

    def _end_hidden(self, tag: str) -> None:
        """Close an open head or control that ``tag`` cannot stand in."""
        node = self.at
        while node.parent and not (node.tag == "head" or node.tag in ("button", "select") and tag in _NOT_IN_CONTROL):
            if node.tag in _UNSEEN and node.tag not in ("button", "select"):
                return
            node = node.parent
        if node.parent and (node.tag != "head" or tag not in _IN_HEAD):
            self.handle_endtag(node.tag)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden:
            self._end_hidden(tag)
        if tag not in _INLINE:
            self.parts.append(None)
        if tag in _EMPTY or tag in ("html", "body"):
            return
        ends, open_node = _ENDS.get(tag), self.at
        while ends and open_node.parent and (open_node.tag in _INLINE or open_node.tag == ends):
            if open_node.tag == ends:
                self.at = open_node.parent
                break
            open_node = open_node.parent
        names = {n for key, value in attrs if key in ("class", "id", "role", "itemprop") and value
                 for n in re.findall(r"[a-z]+", value.lower())}
        node = Node(tag, names, self.at)
        self.at.children.append(node)
        self.nodes.append(node)
        self.at = node
        self.hidden += tag in _UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.parts.append(None)
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            while self.at is not node.parent:
                self.hidden -= self.at.tag in _UNSEEN
                self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append((self.at, data))
            self.at.chars += len(data.strip())
            self.at.marks += data.count(".") + data.count(",")

    def features(self) -> np.ndarray:
        """One row per node."""
        rows, hints = [], {}
        total = max(self.nodes[0].chars, 1)
        depth = {self.nodes[0]: 0}
        for node in self.nodes:
            up = node.parent
            above = hints[up] if up else (0, 0)
            depth[node] = depth[up] + 1 if up else 0
            named = {node.tag, *node.names}
            # a header within an article is part of it
            own = int(bool(named & _MAIN)), int(bool(named & _REST) and not (node.tag == "header" and above[0]))
            hints[node] = (above[0] | own[0], above[1] | own[1])
            siblings = up.children if up else [node]
            around = max(up.chars if up else total, 1)
            rows.append((depth[node], np.log1p(node.chars), node.chars / total, node.chars / around, node.linked / max(node.chars, 1),
                         node.chars / node.tags, node.marks / max(node.chars, 1), len(siblings),
                         sum(s.tag == node.tag for s in siblings) / len(siblings), len(node.children), *own, *above))
        return np.array(rows, float)

    def text(self, kept: set[Node]) -> str:
        """The kept text: white space within a block is one space, and so are the gaps between blocks."""
        return " ".join("".join("\n" if part is None else part[1] for part in self.parts if part is None or part[0] in kept).split())


_MAIN_FORMS = [("article", ""), ("main", ""), ("div", "content"), ("div", "post"), ("section", "story"), ("div", "entry"), ("div", "")]
_REST_FORMS = [("nav", ""), ("div", "menu"), ("header", ""), ("footer", ""), ("aside", "sidebar"), ("div", "notice"), ("div", "ad"),
               ("form", ""), ("div", "related"), ("div", "footer"), ("section", "comments"), ("div", "")]


def _teach(page: Page, draw: random.Random) -> None:
    """Label the nodes of a page that marks its article, then vary how it is marked.

    Sites name the same regions differently, so the elements of regions get other names,
    and sometimes the last blocks of an article become reader comments."""
    for node in page.nodes:
        up = node.parent
        inside = bool(up and up.label)
        starts = not inside and (node.tag in ("article", "main") or "articlebody" in node.names)
        node.label = int((starts or inside) and not (inside and {node.tag, *node.names} & _REST))
    for node in page.nodes[1:]:
        form = None
        if node.label and not node.parent.label:
            form = draw.choice(_MAIN_FORMS)
            if len(node.children) > 3 and draw.random() < 0.3:
                last = node.children[-1]
                last.names, below = {"comment"}, [last]
                while below:
                    child = below.pop()
                    child.label = 0
                    below += child.children
        elif {node.tag, *node.names} & _REST and node.parent.tag in ("html", "body"):
            form = draw.choice(_REST_FORMS)
        if form:
            node.tag, node.names = form[0], {form[1]} - {""}


def fit_main_text(pages: DataFrame, html_col: str = "html", max_pages: int = 400, trees: int = 12) -> dict:
    """Boosted trees that tell article nodes from others, as plain values.

    Learned from at most ``max_pages`` of the pages that mark their article by element
    names, the same ones for the same table. Without any such page every node that hints
    at the article counts as one."""
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]")).select(F.col(html_col).alias("html"))
    sample = marked.select("html", F.xxhash64("html").alias("h"))
    last = sample.select("h").distinct().orderBy("h").limit(max_pages).agg(F.max("h")).first()[0]
    if last is None:
        return {"trees": [], "weights": []}

    def start() -> Reader:
        def read(rows: pa.RecordBatch) -> list:
            nodes = []
            for html in rows.column("html").to_pylist():
                page = Page(html)
                _teach(page, random.Random(len(html)))
                nodes.append([[float(n.label), *f] for n, f in zip(page.nodes, page.features().tolist())])
            return [pa.array(nodes, pa.list_(pa.list_(pa.float64())))]

        return read

    taught = with_text_columns(sample.where(F.col("h") <= last).dropDuplicates(["h"]), "html", "nodes array<array<double>>", start)
    rows = taught.select(F.explode("nodes").alias("n")).select(
        F.get("n", F.lit(0)).alias("label"), array_to_vector(F.slice("n", 2, 100)).alias("features")).checkpoint()
    model = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(rows)

    def flat(node, rows: list) -> list:
        """A tree as rows of feature, threshold, left, right and prediction."""
        row = [-1, 0.0, 0, 0, node.prediction()]
        rows.append(row)
        if node.subtreeDepth():
            split = node.split()
            row[:2] = split.featureIndex(), split.threshold()
            row[2] = len(rows)
            flat(node.leftChild(), rows)
            row[3] = len(rows)
            flat(node.rightChild(), rows)
        return rows

    return {"trees": [np.array(flat(t._call_java("rootNode"), [])) for t in model.trees], "weights": list(model.treeWeights)}


def _log_odds(model: dict, features: np.ndarray) -> np.ndarray:
    if not model["trees"]:
        return np.where(features[:, -4] + features[:, -2] > features[:, -3] + features[:, -1], 2.0, -2.0)
    total = np.zeros(len(features))
    for tree, weight in zip(model["trees"], model["weights"]):
        at = np.zeros(len(features), int)
        while (tree[at, 0] >= 0).any():
            feature = tree[at, 0].astype(int)
            goes = np.where(features[np.arange(len(at)), feature] <= tree[at, 1], tree[at, 2], tree[at, 3]).astype(int)
            at = np.where(feature >= 0, goes, at)
        total += weight * tree[at, 4]
    return 2 * total


def _decode(nodes: list[Node], odds: np.ndarray, change: float = 1.5) -> set[Node]:
    """The article's nodes in the likeliest labelling in which every path from the root
    runs outside, then inside, then outside again; each change costs ``change``."""
    inside = -np.logaddexp(0, -odds)
    outside = -np.logaddexp(0, odds)
    best = {}  # per node: the best score of its subtree before, in and after the article
    for i in range(len(nodes) - 1, -1, -1):
        before, within, after = outside[i], inside[i], outside[i]
        for child in nodes[i].children:
            b, w, a = best[child]
            before, within, after = before + max(b, w - change), within + max(w, a - change), after + a
        best[nodes[i]] = before, within, after
    state = {nodes[0]: 0}
    for node in nodes:
        for child in node.children:
            b, w, a = best[child]
            state[child] = (int(w - change > b), 1 + int(a - change > w), 2)[state[node]]
    return {node for node in nodes if state[node] == 1}


def extract_main_text(pages: DataFrame, model: dict, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article without menus, notices, adverts, forms and comments.

    A null or empty page, or one without an article, has an empty text. A column named
    ``text`` is replaced."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def start() -> Reader:
        def read(rows: pa.RecordBatch) -> list:
            parsed = [Page(html or "") for html in rows.column(html_col).to_pylist()]
            features = [page.features() for page in parsed]
            odds = np.split(_log_odds(shared.value, np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
            return [pa.array([page.text(_decode(page.nodes, o)) for page, o in zip(parsed, odds)], pa.string())]

        return read

    return with_text_columns(pages, html_col, "text string", start)
