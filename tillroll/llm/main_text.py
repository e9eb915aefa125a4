"""Main text of web pages by the best-scoring stretch of the page.

A page is a line of words and tags. Each word scores between a half and one, each tag has a
cost. Pages with a marked article teach both: words score the more, and tags cost the less, the
more often their like stands within that article. One pass over the line finds the contiguous
stretch with the highest sum. That is the main text, without menus, adverts and the like. Marks
don't count in the search, because pages also mark teasers as articles.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import pieces

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements whose content is no markup up to their end tag.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Start tags that end an open element whose own end tag was left out.
ENDED_BY = {"p": {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dd", "div", "dl", "dt", "fieldset", "figcaption",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "main", "menu", "nav", "ol", "p",
                  "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
            "th": {"td", "th", "tr", "tbody", "tfoot"}, "tr": {"tr", "tbody", "tfoot"}, "option": {"option", "optgroup"}, "head": {"body"}}
#: Elements that are never main text, and names in class, id or role that say the same of any element.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", *RAW}
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "contentinfo", "cookie", "cookies", "consent", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
               "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe", "widget"}
#: These mark the main text; a page header is aside unless it stands within one.
MARKED = {"article", "main"}
#: Tags and kinds of words that get a weight of their own, the most frequent first. All other tags share one, as do all other words.
MOST_KINDS = 2000
OTHER_TAGS, OTHER_WORDS = "*", "* words"
#: What a tag costs at most, and one of which nothing is known. An article goes on after an element that others don't have.
DEAREST, UNKNOWN = 2.0, 0.1
#: Parts of a name that say that an element lacks or has something, or what it is about, and not what it is.
ABOUT = {"no", "not", "has", "with", "without", "category", "tag", "topic"}


def is_aside(name: str) -> bool:
    """Whether a class, id or role is a listed name, or begins or ends with one, as ``comment-list`` and ``cookie_banner`` do."""
    parts = re.split("[-_]+", name)
    return name in ASIDE_NAMES or bool({parts[0], parts[-1]} & ASIDE_NAMES) and ABOUT.isdisjoint(parts)


def parse(page: str) -> list[tuple]:
    """The page as a line of ``(text, path)`` and ``(None, path, tag)``.

    ``path`` holds the tags of the open elements, the outermost first. An element that is
    aside is left out with all it holds; the tag ``"div aside"`` stands for a whole ``div``.
    An element around a marked article is not aside, whatever its name, unless it stands within
    an article itself: articles in there are comments and the like.
    """
    line, path, at = [], (), 0
    #: Open elements that look aside: depth, place in the line, and whether they are around an article.
    asides: list[list] = []

    def leave(depth: int) -> bool:
        """Closes the elements from ``depth`` on; whether the outermost of them was aside."""
        nonlocal path
        path, dropped = path[:depth], False
        while asides and asides[-1][0] >= depth:
            outer, start, around = asides.pop()
            if around:
                line[start] = (None, line[start][1], line[start][2].removesuffix(" aside"))
            else:
                del line[start + 1:]
                dropped = outer == depth
        return dropped

    while found := MARKUP.search(page, at):
        if found.start() > at:
            line.append((page[at:found.start()], path))
        at, (end, tag, rest) = found.end(), found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if end:
            depth = next((d for d in range(len(path) - 1, -1, -1) if path[d] == tag), None)
            if depth is None or not leave(depth):
                line.append((None, path, "/" + tag))
            continue
        if tag not in INLINE:
            while (depth := next((d for d in range(len(path) - 1, -1, -1) if path[d] not in INLINE), None)) is not None \
                    and tag in ENDED_BY.get(path[depth], ()):
                leave(depth)
        line.append((None, path, tag))
        if tag in VOID or rest.endswith("/") and tag not in ASIDE:
            continue
        if tag in MARKED:
            for aside in asides:
                aside[2] = aside[2] or "article" not in path[:aside[0]]
        elif tag not in ("body", "html"):
            names = {w for n in NAMES.findall(rest) for w in n.lower().strip("\"'").split()} if rest else set()
            if tag in ASIDE or any(map(is_aside, names)) or (tag == "header" or "header" in names) and not MARKED.intersection(path):
                asides.append([len(path), len(line) - 1, False])
                line[-1] = (None, path, f"{tag} aside")
        path = (*path, tag)
        if tag in RAW:
            close = re.compile(f"</{tag}", re.I).search(page, at)
            at = close.start() if close else len(page)
    if at < len(page):
        line.append((page[at:], path))
    leave(0)
    return line


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest sum above zero; the first and longest of equals."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best or total == best > 0 and start == found[0]:
            best, found = total, (start, i + 1)
    return found


def kind(x: tuple) -> str:
    """What the weight of an item of the line goes by: the tag, or for words the element right around them."""
    return x[2] if x[0] is None else f"{x[1][-1] if x[1] else ''} words"


def main_text(page: str, weights: dict[str, float]) -> str:
    """The main text of a page, one line for each block; empty if it has none."""
    line = parse(page)
    other_tags, other_words = weights.get(OTHER_TAGS, -UNKNOWN), weights.get(OTHER_WORDS, 1.0)
    start, end = best_stretch([weights.get(kind(x), other_tags) if x[0] is None else
                               len(x[0].split()) * weights.get(kind(x), other_words) for x in line])
    blocks = [""]
    for x in line[start:end]:
        if x[0] is not None:
            blocks[-1] += x[0]
        elif x[2] == "br":
            blocks[-1] += " "
        elif x[2].removesuffix(" aside").lstrip("/") not in INLINE:
            blocks.append("")
    return "\n".join(b for b in (" ".join(unescape(b).split()) for b in blocks) if b)


def weigh(kind: str, inside: int, n: int) -> float:
    """The weight of a kind that stands ``inside`` of ``n`` times within an article.

    Words score a half and half that share. Tags cost the log odds of standing outside, from 0.01 to ``DEAREST``.
    """
    if kind.endswith(" words"):
        return (1 + (inside + 1) / (n + 1)) / 2
    return -min(DEAREST, max(0.01, log((n - inside + 1) / (inside + 1))))


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """What each tag and each kind of word weighs, from all pages that mark an article.

    Where every tag has a weight of its own, tags never seen cost ``UNKNOWN``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, bool]] = Counter()
        for batch in pieces(batches):
            for page in batch["html"].to_pylist():
                for x in parse(page):
                    counts[kind(x), any(t in MARKED for t in x[1])] += 1 if x[0] is None else len(x[0].split())
        for (k, inside), n in list(counts.items()):
            counts[OTHER_WORDS if k.endswith(" words") else OTHER_TAGS, inside] += n
        yield pa.record_batch([pa.array([k for k, _ in counts], pa.string()), pa.array([i for _, i in counts], pa.bool_()),
                               pa.array(counts.values(), pa.int64())], ["kind", "inside", "n"])

    rows = (pages.select(F.col(html_col).alias("html")).filter(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
            .mapInArrow(count, "kind string, inside boolean, n long").groupBy("kind")
            .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
            .orderBy(F.col("kind").isin(OTHER_TAGS, OTHER_WORDS).desc(), F.desc("n"), "kind").limit(MOST_KINDS + 2).collect())
    counts = {r["kind"]: (r["inside"], r["n"]) for r in rows}
    others = {k: counts.pop(k) for k in (OTHER_TAGS, OTHER_WORDS) if k in counts}
    weights = {k: weigh(k, *c) for k, c in counts.items()}
    for other, (inside, n) in others.items():
        own = [c for k, c in counts.items() if k.endswith(" words") == (other == OTHER_WORDS)]
        inside, n = inside - sum(i for i, _ in own), n - sum(m for _, m in own)
        if n:
            weights[other] = weigh(other, inside, n)
    return weights


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``text_col``, which replaces a column of that name.

    Character references are decoded, white space within a block becomes one blank and blocks
    are joined by line feeds. Null and empty pages have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(learn_weights(pages, html_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = pa.array([main_text(p or "", sent.value) for p in batch["__html"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), found], [*kept, text_col])

    kept = [c for c in pages.columns if c != text_col]
    return (pages.select(*kept, F.col(html_col).alias("__html"))
            .mapInArrow(extract, pages.select(*kept).schema.add(text_col, "string")))
