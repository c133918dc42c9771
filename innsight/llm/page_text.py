"""The main text of web pages, found by agreement among the pages of a host.

Each page is cut into blocks of text, each under a path of containers: tags with
their classes, digits removed. Menus, adverts and other extras are left out by tag,
class or id. The deepest path that holds nearly all remaining prose of a page leads to
its article. The page votes for the outermost container on it that is marked as content,
or for the whole path if none is, and for a wider one if the headline stands outside.
The most frequent path of a host wins, and every page is read again from that path. A
page without it is read from its own path.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.session import cut_lineage

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|title|textarea|select|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<button\b[^>]*>.*?</button\s*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-z][a-z0-9:-]*)([^>]*)>|<[!?/][^>]*>|<[a-z!?/][^>]*\Z", re.S | re.I)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "tr", "table", "tbody", "center", "header", "nav", "footer", "aside", "form", "dialog", "menu", "head"}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "figure", "figcaption", "hr", "th", "thead", "tfoot", "caption", "address", "fieldset", "details", "summary"}
#: Tags that end where the next block begins, closed or not.
SHORT = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags that end where the next one of the same group begins, up to the list around them.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Tags that never hold article text.
EXTRA_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
#: Words in a class, id or role that mark everything but the article.
EXTRA_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup",
    "promo", "promoted", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar", "signup", "skip", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Of these, words that also name parts of an article. They count only beside words that say how a page is built.
UNSURE_WORDS = {"comment", "menu", "notice", "related", "search", "share"}
BUILD_WORDS = {
    "area", "articles", "bar", "block", "box", "button", "buttons", "container", "content", "field", "form", "icons", "inner", "input", "item", "items",
    "links", "list", "main", "module", "panel", "posts", "region", "row", "section", "site", "stories", "top", "wrap", "wrapper"}

#: Tags, and words in a class or id, of containers that hold a whole article with its headline.
CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}


def _is_extra(names: str) -> bool:
    """Whether one of the classes, ids or roles marks something other than the article."""
    for name in names.split():
        words = set(re.split(r"[^a-z]+", name)) - {""}
        marks = words & EXTRA_WORDS
        if marks - UNSURE_WORDS or (marks and words <= UNSURE_WORDS | BUILD_WORDS):
            return True
    return False


def _blocks(page: str) -> list[tuple[tuple[str, ...], str, bool]]:
    """(container path, text, whether it is a headline) of each block of text outside extras, in page order."""
    found, text, at, extra, headline = [], [], 0, 0, False
    stack = []  # open blocks: tag, name in the path (empty for all but containers), whether it is an extra, whether it holds an article

    def close() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            found.append((tuple(x[1] for x in stack if x[1]), words, headline))
        text.clear()

    def leave(depth: int) -> int:
        """How many extras end when the blocks from this depth on do."""
        ended = sum(x[2] for x in stack[depth:])
        del stack[depth:]
        return ended

    for token in _TOKEN.finditer(page):
        if not extra:
            text.append(page[at: token.start()])
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if tag == "br" and not extra:
            text.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        ends = bool(token[2] or token[5])
        headline = tag == "h1" and not ends
        if ends:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                extra -= leave(depth)
            continue
        if stack and stack[-1][0] in SHORT:
            extra -= leave(len(stack) - 1)
        if tag in ITEMS:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] in ITEMS[tag] or stack[k][0] in ("ul", "ol", "dl") or stack[k][1]), None)
            if depth is not None and stack[depth][0] in ITEMS[tag]:
                extra -= leave(depth)
        if tag == "hr":
            continue
        names = " ".join(a or b or c for a, b, c in _NAMED.findall(token[4] or token[7] or "")).lower()
        words = set(re.split(r"[^a-z]+", names)) - {""}
        whole = tag in ("article", "main") or (tag in CONTAINERS - {"html", "body", "header"} and bool(words & CONTENT_WORDS))
        inside = bool(stack) and stack[-1][3]
        skip = tag in EXTRA_TAGS or (tag == "header" and not inside) or (
            tag not in ("html", "body", "article", "main") and _is_extra(names))
        stack.append((tag, ".".join([tag, *sorted(words)]) if tag in CONTAINERS else "", skip, inside or whole))
        extra += skip
    if not extra:
        text.append(page[at:])
    close()
    return found


def _best_path(blocks: list[tuple[tuple[str, ...], str, bool]]) -> tuple[str, ...]:
    """The outermost content container around nine tenths of the prose, or the deepest of any kind; a wider one if only that has a headline."""
    held: dict[tuple[str, ...], int] = defaultdict(int)
    headed = set()
    for path, text, headline in blocks:
        for k in range(len(path) + 1):
            held[path[:k]] += len(text)
            if headline:
                headed.add(path[:k])
    path = max((p for p, n in held.items() if 10 * n >= 9 * held[()]), key=len, default=())
    for k, name in enumerate(path):
        tag, *words = name.split(".")
        if tag not in ("html", "body") and CONTENT_WORDS & {tag, *words}:
            path = path[: k + 1]
            break
    return next((path[:k] for k in range(len(path), -1, -1) if path[:k] in headed), path)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        best = [" ".join(_best_path(_blocks(x.as_py() or ""))) for x in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(best, pa.string())], ["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            part, texts = batch.slice(at, 500), []
            for page, path in zip(part["html"], part["path"]):
                blocks, want = _blocks(page.as_py() or ""), tuple((path.as_py() or "").split())
                if not any(p[: len(want)] == want for p, *_ in blocks):
                    want = _best_path(blocks)
                texts.append("\n".join(text for p, text, _ in blocks if p[: len(want)] == want))
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host(url):
    """The lower-cased host of a URL column; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) -> page_id, url, text, n_chars (code points).

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds. A page without main text, or with
    null html, has an empty text. Pages without a host vote together.
    """
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    votes = rows.select("host", "html").mapInArrow(_votes, "host string, path string").filter("path != ''")
    ranked = votes.groupBy("host", "path").count()
    # Once written, their size is known: they are broadcast if small, and large hosts are split if not.
    winners = cut_lineage(ranked.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path")))
    kinds = {c: t for c, t in rows.dtypes}
    return rows.join(winners, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        _texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string").withColumn("n_chars", F.length("text").cast("long"))
