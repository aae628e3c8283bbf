"""Extract the main text of web pages with a tree-structured graphical model.

The blocks of a page are the variables of the model: main text or not. A
block's features (tag, names, length and links) speak for one of the two, and
each pair of parent and child has a potential for every combination. As the page is a
tree, one sum-product pass upward and one downward give each block's exact
marginal probability. Features and potentials are trained by gradient ascent on
the likelihood of labelled pages, which needs the same two passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.page_tree import Node, parse

EPOCHS, RATE, DECAY = 25, 0.3, 1e-4


def _features(nodes: list[Node]) -> list[list[str]]:
    chars, links = [n.chars for n in nodes], [n.link_chars for n in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        chars[nodes[i].parent] += chars[i]
        links[nodes[i].parent] += links[i]
    found = []
    for i, node in enumerate(nodes):
        own = ["any", f"tag {node.tag}", f"chars {min(chars[i], 2000).bit_length()}", f"links {4 * links[i] // max(chars[i], 1)}"]
        found.append(own + [f"name {name}" for name in dict.fromkeys(node.names)])
    return found


def _edge(node: Node) -> int:
    """Kind of the link to the parent: named blocks and sections change their
    parent's label more easily than plain ones."""
    return int(bool(node.names) or node.tag in ("nav", "header", "footer", "aside", "form", "article", "main", "section", "dialog"))


def _log_odds(one: float, other: float, belief: float) -> float:
    """log((e^(one + belief) + 1) / (e^(other + belief) + 1)), without overflow."""
    a, b = one + belief, other + belief
    return (a + math.log1p(math.exp(-a)) if a > 0 else math.log1p(math.exp(a))) - (
        b + math.log1p(math.exp(-b)) if b > 0 else math.log1p(math.exp(b))
    )


class BlockModel:
    """Weights of features, and for each kind of edge the potentials (parent,
    child) = (0, 0), (0, 1), (1, 0), (1, 1)."""

    def __init__(self):
        self.weights: dict[str, float] = defaultdict(float)
        self.edges = [[0.0] * 4, [0.0] * 4]

    def beliefs(self, nodes: list[Node], features: list[list[str]]) -> tuple[list[float], list[float], list[float]]:
        """Log odds of each node: given the whole page, given only what is below
        it, and those of its parent given all but the node's branch."""
        weight = self.weights.get
        below = [sum(weight(name, 0.0) for name in own) for own in features]
        up = [0.0] * len(nodes)
        kinds = [_edge(node) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            t00, t01, t10, t11 = self.edges[kinds[i]]
            up[i] = t10 - t00 + _log_odds(t11 - t10, t01 - t00, below[i])
            below[nodes[i].parent] += up[i]
        whole, outside = below[:], [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            t00, t01, t10, t11 = self.edges[kinds[i]]
            outside[i] = whole[nodes[i].parent] - up[i]
            whole[i] = below[i] + t01 - t00 + _log_odds(t11 - t01, t10 - t00, outside[i])
        return whole, below, outside

    def train(self, pages: list[str]) -> BlockModel:
        """Learn from pages with labels as in :mod:`labelled_pages`."""
        parsed = []
        for html in pages:
            nodes, _ = parse(html)
            labels = []
            for node in nodes:
                inherited = labels[node.parent] if labels else 0
                labels.append(int(node.label == "main") if node.label else inherited)
            parsed.append((nodes, _features(nodes), labels))
        squares: dict = defaultdict(lambda: 1e-6)
        for _ in range(EPOCHS):
            for nodes, features, labels in parsed:
                whole, below, outside = self.beliefs(nodes, features)
                slope: dict = defaultdict(float)
                for i, node in enumerate(nodes):
                    error = labels[i] - 1 / (1 + math.exp(-max(min(whole[i], 35), -35)))
                    for name in features[i]:
                        slope[name] += error
                    if i:
                        kind = _edge(node)
                        joint = self.edges[kind]
                        logs = [joint[k] + (k >> 1) * outside[i] + (k & 1) * below[i] for k in range(4)]
                        top = max(logs)
                        shares = [math.exp(x - top) for x in logs]
                        for k in range(4):
                            slope[kind, k] += (labels[node.parent] * 2 + labels[i] == k) - shares[k] / sum(shares)
                for key, value in slope.items():
                    table, at = (self.edges[key[0]], key[1]) if isinstance(key, tuple) else (self.weights, key)
                    value -= DECAY * table[at]
                    squares[key] += value * value
                    table[at] += RATE * value / math.sqrt(squares[key])
        self.weights = dict(self.weights)
        return self

    def extract(self, html: str) -> str:
        """Main text of a page, a line for each block."""
        nodes, runs = parse(html)
        whole, _, _ = self.beliefs(nodes, _features(nodes))
        return "\n".join(text for node, text in runs if whole[node] > 0)


def extract_main_texts(pages: DataFrame, model: BlockModel) -> DataFrame:
    """page_id, url and ``text`` for each row of ``pages`` (page_id, url, html).

    The text is empty if the html is null, empty, or has no main text. Rows
    that repeat are all returned. Whole pages are read.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                texts = pa.array([model.extract(html.as_py() or "") for html in part["html"]], pa.string())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], texts], ["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(extract, "page_id BIGINT, url STRING, text STRING")
