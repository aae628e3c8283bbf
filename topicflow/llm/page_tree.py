"""Parse HTML into a small tree of blocks.

Only what layout needs is kept: block elements with their parents, the text
runs between block borders, and tag, class, id and role names. Broken markup is
read leniently: what isn't closed ends with its parent.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that don't break a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output progress q rp "
    "rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math semantics mrow mi mn mo ms mtext mspace mfrac msqrt mroot mstyle merror mpadded mphantom mfenced menclose maction "
    "msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mlabeledtr mtd "
    "annotation annotation-xml".split()
)
#: Elements whose content is no page text. An annotation repeats a formula in another notation.
HIDDEN = frozenset(
    "head script style template noscript title textarea select svg iframe object canvas video audio annotation annotation-xml".split()
)
#: Inline elements that stand apart from the text before them.
_SPACED = frozenset("br mspace mtd".split())
_RAW = frozenset("script style title textarea iframe noscript".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends open elements of these kinds, up to the nearest of the bounds.
_ENDS = {
    **dict.fromkeys(("li",), ({"li"}, {"ul", "ol", "menu"})),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
        "nav ol p pre section table ul".split(),
        ({"p"}, {"div", "article", "section", "td", "li", "blockquote", "main", "aside", "body"}),
    ),
}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.S,
)
_NAMED = re.compile(r"\b(class|id|role|data-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_MAY_HIDE = re.compile(r"hidden|display", re.I)
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    """A block element: its tag, the words of its names, and its own text runs."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    label: str | None = None
    chars: int = 0
    link_chars: int = 0


def _hides(attributes: str) -> bool:
    """Whether an element has the attribute ``hidden`` or a style that doesn't display it."""
    if not _MAY_HIDE.search(attributes):
        return False
    named = [(name.lower(), unescape("".join(values))) for name, *values in _ATTRIBUTE.findall(attributes)]
    return any(name == "hidden" or (name == "style" and _NOT_DISPLAYED.search(value)) for name, value in named)


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Nodes, parents before children, and text runs as (node, text) in page order."""
    nodes, runs, words = [Node("body", -1)], [], []
    open_ = [("body", 0)]  # tag and node; inline elements share their parent's node
    links = at = 0
    hidden = 0  # depth of the outermost open element that is hidden

    def close_run() -> None:
        if hidden:
            return
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            runs.append((open_[-1][1], text))

    def close(depth: int) -> None:
        nonlocal links, hidden
        while len(open_) > depth:
            tag, node = open_[-1]
            if tag not in INLINE:
                close_run()
            open_.pop()
            links -= tag == "a"
            if len(open_) <= hidden:
                hidden = 0

    def add(text: str) -> None:
        if hidden:
            return
        text = unescape(text)
        words.append(text)
        node, n = nodes[open_[-1][1]], len(text.strip())
        node.chars += n
        node.link_chars += n if links else 0

    while at < len(html):
        found = _TOKEN.search(html, at)
        if not found:
            add(html[at:])
            break
        if found.start() > at:
            add(html[at : found.start()])
        at = found.end()
        ending, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if ending:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if open_[i][0] == tag), None)
            if depth:
                close(depth)
            continue
        if tag in _SPACED and not hidden:
            words.append(" ")
        if tag == "svg" and attributes.endswith("/"):  # drawings may close themselves, other elements can't
            continue
        if tag in HIDDEN:
            # Skip to where the element ends, minding elements of the same tag inside it.
            if tag not in INLINE:
                close_run()
            depth = 1
            while depth:
                after = re.compile(rf"<(/?){re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                if not after:
                    at = len(html) if tag in _RAW else at
                    break
                at = after.end()
                closes_itself = tag == "svg" and after.group().endswith("/>")
                depth += -1 if after.group(1) else (tag not in _RAW and not closes_itself)
            continue
        if tag in _VOID or tag in ("html", "body"):
            if tag == "hr":
                close_run()
            continue
        if tag in _ENDS:
            ends, bounds = _ENDS[tag]
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in ends:
                    close(i)
                    break
                if open_[i][0] in bounds:
                    break
        hides = not hidden and _hides(attributes)
        if tag in INLINE or hidden or hides:
            if tag not in INLINE:
                close_run()
            if hides:
                hidden = len(open_)
            open_.append((tag, open_[-1][1]))
            links += tag == "a"
            continue
        close_run()
        node = Node(tag, open_[-1][1])
        if "=" in attributes:
            for name, *values in _NAMED.findall(attributes):
                value = "".join(values)
                if name.lower() == "data-label":
                    node.label = value
                else:
                    node.names += [word.lower() for word in _WORDS.findall(value)]
        nodes.append(node)
        open_.append((tag, len(nodes) - 1))
    close(1)
    close_run()
    return nodes, runs
