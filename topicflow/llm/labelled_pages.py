"""Labelled training pages: common page layouts with made-up text.

An element with ``data-label="main"`` holds main text and one with
``data-label="other"`` doesn't; elements inside inherit the label. Text
outside of any label is no main text. Layouts differ in which parts they
have, how these are named, where they stand, and how long their texts are.
"""

from __future__ import annotations

import random

_CONTENT_NAMES = (
    "article content post entry story main-content article-body post-content entry-content story-body text "
    "article__content page-content body-text blog-post"
).split()
#: Parts that aren't main text: possible tags, possible names, and what they hold.
_PARTS = {
    "menu": ("nav ul div header", "nav menu navbar main-menu top-nav navigation breadcrumbs topbar", "links"),
    "header": ("header div", "header site-header masthead logo banner top", "short"),
    "footer": ("footer div", "footer site-footer copyright colophon legal bottom", "mixed"),
    "sidebar": ("aside div section", "sidebar widget side rail related-posts recommended popular trending", "mixed"),
    "advert": ("div aside section ins", "ad ads advert advertisement sponsored promo ad-slot adsense", "prose"),
    "notice": ("div section dialog", "cookie cookie-notice consent gdpr notice alert popup modal banner", "prose"),
    "form": ("form div", "search newsletter subscribe login signup contact-form", "form"),
    "comments": ("section div ol", "comments comment-list discussion responses replies disqus reader-comments", "comments"),
    "share": ("div ul", "share social sharing share-buttons follow tags", "links"),
    "pages": ("div nav ul", "pagination pager prev-next more-stories", "links"),
}
_BEFORE = ["menu", "header", "notice", "advert", "form", "share"]
_AFTER = ["footer", "sidebar", "comments", "share", "pages", "advert", "form", "notice"]
_INSIDE = ["advert", "share", "comments", "form", "sidebar", "menu", "notice"]


class _Page:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        letters = "etaoinshrdlu"
        n = self.random.randint(low, high)
        return " ".join("".join(self.random.choices(letters, k=self.random.randint(1, 9))) for _ in range(n)).capitalize() + "."

    def element(self, tag: str, names: str, inner: str, label: str = "") -> str:
        name = self.random.choice(["class", "class", "id"])
        named = f' {name}="{names}"' if names else ""
        return f"<{tag}{named}{f' data-label={label!r}' if label else ''}>{inner}</{tag}>"

    def link(self) -> str:
        return f'<a href="#">{self.words(1, 3)}</a>'

    def part(self, kind: str) -> str:
        tags, names, holds = _PARTS[kind]
        tag = self.random.choice(tags.split())
        name = self.random.choice(names.split()) if tag in ("div", "ul", "section", "ins", "ol") or self.random.random() < 0.5 else ""
        if holds == "links":
            links = [f"<li>{self.link()}</li>" for _ in range(self.random.randint(2, 9))]
            inner = "".join(links) if tag in ("ul", "ol") else f"<ul>{''.join(links)}</ul>"
        elif holds == "short":
            inner = self.random.choice([self.link(), f"<p>{self.words(2, 8)}</p>", f"<h2>{self.words(1, 4)}</h2>"])
        elif holds == "prose":
            inner = self.random.choice([self.words(4, 40), f"<p>{self.words(4, 40)}</p>", f"<p>{self.words(4, 30)}</p>{self.link()}"])
        elif holds == "form":
            inner = f"<label>{self.words(1, 4)}</label><input><p>{self.words(3, 15)}</p><button>{self.words(1, 2)}</button>"
        elif holds == "comments":
            texts = [f"<p>{self.words(1, 60)}</p>" for _ in range(self.random.randint(1, 5))]
            inner = f"<h3>{self.words(1, 3)}</h3>" + "".join(self.element("div", "comment", text) for text in texts)
        else:
            inner = self.random.choice(["&copy; " + self.words(3, 30), f"<p>{self.words(3, 30)}</p>{self.link()}", f"<h3>{self.words(1, 4)}</h3><ul><li>{self.link()}</li><li>{self.link()}</li></ul>"])
        return self.element(tag, name, inner, "other")

    def main_text(self) -> str:
        blocks = [f"<h1>{self.words(2, 12)}</h1>"] if self.random.random() < 0.8 else []
        for _ in range(self.random.choice([1, 2, 4, 8, 15])):
            kind = self.random.random()
            text = self.words(1, self.random.choice([3, 12, 40, 150]))
            if kind < 0.75:
                blocks.append(f"<p>{text}</p>")
            elif kind < 0.82:
                blocks.append(f"<h2>{self.words(1, 8)}</h2>")
            elif kind < 0.88:
                blocks.append("<ul>" + "".join(f"<li>{self.words(1, 20)}</li>" for _ in range(3)) + "</ul>")
            elif kind < 0.92:
                blocks.append(f"<blockquote><p>{text}</p></blockquote>")
            elif kind < 0.95:
                blocks.append(f"<table><tr><td>{self.words(1, 5)}</td><td>{self.words(1, 5)}</td></tr></table>")
            else:
                blocks.append(f'<p>{text} <a href="#">{self.words(1, 4)}</a> {self.words(1, 20)}</p>')
        for kind in self.random.sample(_INSIDE, self.random.choice([0, 0, 1, 2])):
            blocks.insert(self.random.randint(1, len(blocks)), self.part(kind))
        return "".join(blocks)

    def html(self) -> str:
        choice = self.random.random()
        tag = "article" if choice < 0.45 else "main" if choice < 0.55 else self.random.choice(["div", "section"])
        name = self.random.choice(_CONTENT_NAMES) if tag in ("div", "section") or self.random.random() < 0.4 else ""
        main = self.element(tag, name, self.main_text(), "main")
        if self.random.random() < 0.4:
            main = self.element("div", self.random.choice(["wrapper", "container", "page", "row", "layout"]), main)
        before = [self.part(kind) for kind in self.random.sample(_BEFORE, self.random.randint(1, 4))]
        after = [self.part(kind) for kind in self.random.sample(_AFTER, self.random.randint(1, 4))]
        return f"<html><head><title>{self.words(2, 9)}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


def labelled_pages(n: int = 600, seed: int = 1) -> list[str]:
    """``n`` pages, the same for the same seed."""
    return [_Page(seed * 1_000_003 + i).html() for i in range(n)]
