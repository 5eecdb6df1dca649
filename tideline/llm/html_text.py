"""Main text of web pages as a maximum-scoring subsequence of words and tags.

A page is read as a sequence: words score above zero and tags below, and one linear scan finds the contiguous
region with the highest total. The scores come from the pages that mark their content with a single
``<article>`` or ``<main>``: what is common inside scores high for words and costs little for tags, what is
common outside scores low. Elements that are never content (menus, footers, forms, scripts, adverts, reader
comments) are passed over, and each costs as much as one tag.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.work import WorkTables

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|textarea|template|iframe|svg)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^<>]|<(?![a-z!?/]))*+)>|<[!?/][^<>]*+>", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold the content of a page that has them.
ROOTS = {"article", "main"}
#: Elements that are never content.
FURNITURE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in a class, id or role that name furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "contentinfo",
    "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "pagination",
    "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsored", "subscribe", "widget",
}
#: Words that may stand beside those in a longer name, such as ``site-footer`` or ``comment-list``.
_BESIDE = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "global", "inner", "item", "items", "left", "links",
    "list", "main", "page", "post", "posts", "primary", "right", "section", "site", "top", "wrap", "wrapper",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

_CELLS = {"td", "th", "tr", "thead", "tbody", "tfoot"}
#: Elements whose end tag may be left out, and the start tags that end them then.
ENDED_BY = {
    "p": _CELLS | {
        "address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "dd", "dt", "fieldset",
        "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu",
        "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"},
    "li": _CELLS | {"li"}, "dt": _CELLS | {"dt", "dd"}, "dd": _CELLS | {"dt", "dd"},
    "td": _CELLS, "th": _CELLS, "tr": _CELLS - {"td", "th"}, **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot"}),
    "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
}
#: Elements within which a start tag ends nothing outside.
_WALLS = {
    "article", "aside", "blockquote", "button", "details", "dl", "fieldset", "figure", "footer", "form", "header", "main", "menu",
    "nav", "object", "ol", "section", "table", "ul",
}

Event = tuple[str, str, bool]  # kind ("word" kinds are the enclosing element), text or "", inside a root


def _named_furniture(attributes: str, in_root: bool) -> bool:
    """Whether a class, role or id says that an element is furniture. Inside the content, ids are anchors of its
    sections, and only one that names reader comments counts."""
    for attribute, *value in _NAMED.findall(attributes):
        for name in "".join(value).lower().split():
            words = set(re.findall("[a-z]+", name))
            said = words & ({"comment", "comments", "disqus"} if in_root and attribute.lower() == "id" else FURNITURE_NAMES)
            if said and words <= FURNITURE_NAMES | _BESIDE:
                return True
    return False


class _Unclosed:
    """An element whose end tag may be missing, and the blocks open in it; ``around`` counts those open outside."""

    def __init__(self, name: str, around: Counter[str]):
        self.name, self.around = name, around
        self.walls = {"table"} if name in _CELLS else _WALLS
        self.inner: list[str] = []
        self.count: Counter[str] = Counter()
        self.walled = 0

    def ended_before(self, closing: str, name: str) -> bool:
        """Whether the element has ended when this tag comes, which then belongs to what follows."""
        if not closing:
            if name in ENDED_BY[self.name] and not self.walled:
                return True
            if name not in INLINE | VOID:
                self.inner.append(name)
                self.count[name] += 1
                self.walled += name in self.walls
            return False
        if self.count[name]:
            last = ""
            while last != name:
                last = self.inner.pop()
                self.count[last] -= 1
                self.walled -= last in self.walls
            return False
        return name != self.name and name not in INLINE and self.around[name] > 0 and not self.count["table"]

    def ended_by(self, closing: str, name: str) -> bool:
        """Whether this is the element's own end tag."""
        return bool(closing) and name == self.name and not self.walled


def events(html: str) -> Iterator[Event]:
    """Tags and runs of text in page order. A tag is ``<name`` or ``</name`` without text; a run of text has
    the name of the block that holds it."""
    at, skipped, depth, roots, block = 0, "", 0, 0, "body"
    around: Counter[str] = Counter()
    unclosed = None
    for m in _TAG.finditer(html):
        if not skipped and m.start() > at:
            yield block, html[at:m.start()], roots > 0
        at = m.end()
        closing, name = m[2], (m[3] or "").lower()
        if not name:
            continue
        if skipped and not (name in ROOTS and not closing):  # content never lies in furniture that was left open
            if unclosed:
                if unclosed.ended_by(closing, name):
                    skipped, unclosed = "", None
                    continue
                if unclosed.ended_before(closing, name):
                    skipped, unclosed = "", None
            elif name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
                continue
            if skipped:
                continue
        skipped, unclosed = "", None
        if not closing and name not in VOID:
            if (name in FURNITURE or name == "header" and not roots
                    or m[4] and name not in ROOTS | _HEADINGS | {"html", "body"} and _named_furniture(m[4], roots > 0)):
                skipped, depth = name, 1
                unclosed = _Unclosed(name, around) if name in ENDED_BY else None
                yield f"<{name}", "", roots > 0
                continue
        if name not in INLINE and name not in VOID:
            around[name] = max(0, around[name] + (-1 if closing else 1))
        if name in ROOTS:
            roots = max(0, roots + (-1 if closing else 1))
        if name not in INLINE and name != "br":
            block = "body" if closing else name
        yield f"<{closing}{name}", "", roots > 0
    if not skipped and at < len(html):
        yield block, html[at:], roots > 0


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter[tuple[str, bool]] = Counter()
    for batch in batches:
        for html in batch["html"]:
            if len(re.findall(r"<(?:article|main)\b", html, re.I)) == 1:
                for kind, text, inside in events(html):
                    seen[kind, inside] += len(text.split()) if text else kind[0] == "<"
    yield pd.DataFrame([(kind, inside, n) for (kind, inside), n in seen.items()], columns=["kind", "inside", "n"])


def learn_scores(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Scores of words by the block that holds them (0.5 to 8) and of tags (-4 to -0.05), from all pages with
    a single content element. Only one count per kind of word or tag comes to the driver; kinds that make up less than a
    hundred-thousandth of all have the scores of kinds that were never seen."""
    counted = WorkTables(pages.sparkSession, "page-scores").save(
        pages.select(F.col(html_col).alias("html")).dropna().mapInPandas(_count, "kind string, inside boolean, n long")
        .groupBy("kind").agg(F.sum(F.when(F.col("inside"), F.col("n"))).alias("inside"), F.sum("n").alias("n")))
    total = counted.agg(F.sum("n")).first()[0] or 0
    odds = {r.kind: log(((r.inside or 0) + 1) / (r.n - (r.inside or 0) + 1)) for r in counted.where(F.col("n") * 100_000 >= total).collect()}
    return {k: min(-0.05, max(-4.0, x)) if k[0] == "<" else max(0.5, min(8.0, x)) for k, x in odds.items()}


def main_text(html: str | None, scores: dict[str, float]) -> str:
    """The text of the best region: blocks in page order on lines of their own, white space turned into single
    spaces, character references decoded. Tags without a score cost next to nothing, so that rare elements of an
    article stay. Empty if the page has no text."""
    found = list(events(html or ""))
    best, begin, end, total, start = 0.0, 0, 0, 0.0, 0
    for i, (kind, text, _) in enumerate(found):
        total += scores.get(kind, 1.0) * len(text.split()) if text else scores.get(kind, -0.05)
        if total > best:
            best, begin, end = total, start, i + 1
        if total <= 0:
            total, start = 0.0, i + 1
    blocks, parts = [], []
    for kind, text, _ in found[begin:end]:
        if text:
            parts.append(unescape(text))
        elif kind == "<br":
            parts.append(" ")
        elif kind.strip("</") not in INLINE:
            blocks.append("".join(parts))
            parts = []
    lines = (" ".join(b.split()) for b in [*blocks, "".join(parts)])
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, scores: dict[str, float]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars. Null html counts as
    empty; other columns are ignored."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(html, scores) for html in batch["html"]]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
            .mapInPandas(extract, f"page_id {kind}, url string, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
