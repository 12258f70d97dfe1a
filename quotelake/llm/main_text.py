"""Extract the main text of web pages: boosted trees judge DOM nodes, and a tree search makes the verdicts agree.

Each page becomes a tree of its block elements. A node is described by its subtree's text and
link density, its own text, its depth and place among its siblings, its tag, and what its and
its ancestors' tags, classes and ids say. Gradient-boosted trees, fitted on pages whose markup
names its parts (``article``, ``nav``, ``footer`` and the like), turn that into odds. They see
every training page twice, once without these names, so that other pages can be judged too.
Decoding then picks the best consistent labelling: nothing inside a part that is left out
can be main text, though main text may hold parts to leave out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.session import fresh_dir

ship_by_value(__name__)

# A head is not skipped as a whole, as its end tag may be left out: only what it holds is.
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*/>"
                   r"|<(script|style|noscript|template|svg|title|textarea|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
BLOCKS = {"html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table",
          "tr", "td", "th", "thead", "tbody", "blockquote", "pre", "figure", "figcaption", "nav", "header", "footer", "aside", "form", "fieldset",
          "address", "details", "summary", "hr", "dialog", "center"}
EMPTY = {"hr"}
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MAIN_TAGS, OTHER_TAGS = {"main", "article"}, {"nav", "footer", "aside", "form", "header", "dialog"}
MAIN_NAMES = {"article", "content", "main", "post", "entry", "story", "body", "text"}
OTHER_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "sponsor", "nav", "menu", "navigation", "breadcrumb", "breadcrumbs", "footer", "header",
               "sidebar", "comment", "comments", "cookie", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share", "social",
               "related", "promo", "login", "search", "form", "widget", "toolbar"}
N_FEATURES = 16
SEMANTIC = slice(9, 15)
Node = list  # [tag, parent, named main, named other, own text parts' length, link length, children, depth, place]


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """(block elements in page order, text blocks as (index of the element, text))."""
    nodes: list[Node] = [["html", -1, 0, 0, 0, 0, 0, 0, 0]]
    stack, blocks, part, link, at = [0], [], [], 0, 0

    def flush():
        if part:
            text = " ".join(html.unescape("".join(part)).split())
            if text:
                blocks.append((stack[-1], text))
                nodes[stack[-1]][4] += len(text)
            part.clear()

    for token in TOKEN.finditer(page):
        if token.start() > at:
            part.append(page[at:token.start()])
            if link:
                nodes[stack[-1]][5] += token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            link = not token[2]
        elif tag in ("br", "img"):
            part.append(" ")
        elif tag in BLOCKS:
            flush()
            link = 0
            if token[2]:
                open_ = next((i for i in range(len(stack) - 1, 0, -1) if nodes[stack[i]][0] == tag), 0)
                if open_:
                    del stack[open_:]
                continue
            if nodes[stack[-1]][0] == "p":  # a block element ends an open paragraph
                stack.pop()
            while len(stack) > 1 and nodes[stack[-1]][0] in CLOSES.get(tag, ()):
                stack.pop()
            names = {x for m in NAMED.findall(token[4]) for x in re.split(r"[^a-z]+", m.lower())} if token[4] else ()
            parent = nodes[stack[-1]]
            nodes.append([tag, stack[-1], int(tag in MAIN_TAGS or not MAIN_NAMES.isdisjoint(names)),
                          int(tag in OTHER_TAGS or not OTHER_NAMES.isdisjoint(names)), 0, 0, 0, parent[7] + 1, parent[6]])
            parent[6] += 1
            if tag not in EMPTY:
                stack.append(len(nodes) - 1)
    if at < len(page):
        part.append(page[at:])
    flush()
    return nodes, blocks


def describe(nodes: list[Node]) -> np.ndarray:
    """The features of each node."""
    n = len(nodes)
    parent = [x[1] for x in nodes]
    text, links, size = [x[4] for x in nodes], [x[5] for x in nodes], [1] * n
    for i in range(n - 1, 0, -1):
        p = parent[i]
        text[p] += text[i]
        links[p] += links[i]
        size[p] += size[i]
    main, other = [x[2] for x in nodes], [x[3] for x in nodes]
    for i in range(1, n):
        main[i] = main[i] or main[parent[i]]
        other[i] = other[i] or other[parent[i]]
    own = np.array([x[2:9] for x in nodes], float)
    text, links, size, up = np.array(text, float), np.array(links, float), np.array(size, float), np.maximum(parent, 0)
    tags = [x[0] for x in nodes]
    return np.column_stack([np.log1p(text), links / np.maximum(text, 1), np.log1p(text / size), np.log1p(own[:, 2]), np.minimum(own[:, 5], 20),
                            own[:, 6] / np.maximum(own[up, 4], 1), np.log1p(own[:, 4]), text / np.maximum(text[up], 1), np.arange(n) / n,
                            main, other, own[:, 0], own[:, 1], [t in MAIN_TAGS for t in tags], [t in OTHER_TAGS for t in tags],
                            [t in ("p", "h1", "h2", "h3", "blockquote", "pre") for t in tags]])


def choose(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """Which nodes' own text is main text, by the best labelling in which no main text lies inside a part left out.

    A node is main text (2), holds main text further down (1) or is left out with all it holds (0).
    """
    score = [[0.0, -0.1, 0.0] for _ in nodes]
    for i in range(len(nodes) - 1, -1, -1):
        gain = float(odds[i]) * min(nodes[i][4], 500) ** 0.5
        s = score[i]
        s[0] -= gain
        s[1] -= gain
        s[2] += gain
        if i:
            up = score[nodes[i][1]]
            up[0] += s[0]
            up[1] += max(s)
            up[2] += max(s[0], s[2])
    state = [0] * len(nodes)
    for i, s in enumerate(score):
        above = state[nodes[i][1]] if i else 1
        state[i] = 0 if above == 0 else (max((2, 1, 0), key=s.__getitem__) if above == 1 else (2 if s[2] >= s[0] else 0))
    return [x == 2 for x in state]


def fit_node_trees(pages: DataFrame, sample: int = 400, html_column: str = "html") -> list[tuple] | None:
    """Fit the boosted trees on the nodes of at most ``sample`` different pages that name their parts; None if none do."""
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for page in batch["html"]:
                nodes, _ = parse(page)
                x = describe(nodes)
                own = np.array([n[4] > 0 for n in nodes]) & ((x[:, 9] > 0) | (x[:, 10] > 0))
                if not own.any():  # nothing on the page says what its parts are
                    continue
                label = ((x[:, 9] > 0) & (x[:, 10] == 0)).astype(float)
                plain = x.copy()
                plain[:, SEMANTIC] = 0
                yield pd.DataFrame({"x": [*x[own], *plain[own]], "label": np.tile(label[own], 2)})

    known = pages.select(F.col(html_column).cast("string").alias("html")).where("html is not null").withColumn("hash", F.xxhash64("html"))
    wanted = known.select("hash").distinct().orderBy("hash").limit(sample)
    some = known.join(F.broadcast(wanted), "hash", "left_semi").groupBy("hash").agg(F.min("html").alias("html")).select("html")
    path = fresh_dir(pages.sparkSession, "page-nodes")
    some.mapInPandas(learn, "x array<double>, label double").write.parquet(path)
    table = pages.sparkSession.read.schema("x array<double>, label double").parquet(path)
    if table.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(table.coalesce(2).select(array_to_vector("x").alias("features"), "label"))
    return tree_tables(model)


def tree_tables(model: GBTClassificationModel) -> list[tuple]:
    """Each tree as arrays: feature (-1 at a leaf), threshold, left and right child, value times the tree's weight."""
    out = []
    for tree, weight in zip(model.trees, model.treeWeights):
        rows: list[list] = []

        def add(node) -> int:
            at = len(rows)
            rows.append([-1, 0.0, at, at, node.prediction() * weight])
            if node.subtreeDepth():
                split = node.split()
                rows[at][:2] = split.featureIndex(), split.threshold()
                rows[at][2], rows[at][3] = add(node.leftChild()), add(node.rightChild())
            return at

        add(tree._java_obj.rootNode())
        out.append(tuple(np.array(c) for c in zip(*rows)))
    return out


def node_odds(trees: list[tuple] | None, x: np.ndarray) -> np.ndarray:
    """Log odds of being main text. Without trees, what the names of the parts say."""
    if trees is None:
        return np.where(x[:, 10] > 0, -1.0, 1.0)
    total = np.zeros(len(x))
    for feature, threshold, left, right, value in trees:
        at = np.zeros(len(x), int)
        for _ in range(8):
            at = np.where(x[np.arange(len(x)), feature[at]] <= threshold[at], left[at], right[at])
        total += value[at]
    return 2 * total


def extract_main_text(pages: DataFrame, trees: list[tuple] | None, html_column: str = "html") -> DataFrame:
    """Return the input's columns with ``text`` (replaced if there is one): the main text, one line for each block.

    White space within a block becomes one space and character references are decoded. Null,
    empty and textless pages give an empty text. Repeated rows stay.
    """
    def extract(batch: pd.Series) -> pd.Series:
        out = []
        for first in range(0, len(batch), 200):
            parsed = [parse(p or "") for p in batch[first:first + 200]]
            odds = node_odds(trees, np.concatenate([describe(nodes) for nodes, _ in parsed]))
            at = 0
            for nodes, blocks in parsed:
                chosen = choose(nodes, odds[at:at + len(nodes)])
                at += len(nodes)
                out.append("\n".join(text for node, text in blocks if chosen[node]))
        return pd.Series(out, dtype=object)

    extract.__annotations__ = {"batch": pd.Series, "return": pd.Series}
    return pages.withColumn("text", F.pandas_udf(extract, "string")(F.col(html_column).cast("string")))
