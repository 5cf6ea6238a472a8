"""Main text of web pages by agreement within a host.

Every page scores its containers by the running text they hold, widens the best
one to the whole article around it and votes for that path, which names tags and
classes with numbers generalised. The path
with most votes in a host wins, and each of the host's pages is read again at
that path. So a page whose own best container misleads (a long menu, a short
article) follows its siblings; a page without the path keeps its own choice.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

# Elements that hold no article text, wherever they stand.
SKIPPED_TAGS = frozenset("nav aside footer form button select textarea noscript template iframe svg object dialog".split())

# Words in a class, id or role that mark menus, notices, adverts and reader comments. They don't
# count against an element that holds the article itself.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav\w*|"
    r"newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)

# Elements that can hold an article.
CONTAINERS = frozenset("body main article section div td header".split())

# Containers whose whole text belongs together.
WHOLES = frozenset(["article", "main"])

# Elements that begin and end a block of text.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd pre blockquote table tr td th figure figcaption address hr title head html".split())

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# What an open element ends with, though its end tag is missing: another one of its kind, unless the named element lies between.
ENDED_BY = {"li": ("li", ("ul", "ol")), "td": ("td", ("table",)), "th": ("td", ("table",)), "tr": ("td", ("table",))}

# A block that ends like a sentence and is no copyright line.
_SENTENCE = re.compile(r"(?!.*(?:©|\bcopyright\b|\ball rights reserved\b)).*[.!?…。！？][\"'”’»)\]]*\Z", re.I | re.S)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title)\b.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


class _Open(NamedTuple):
    """An open element: its tag, its name in the path if it is a container, whether it is skipped, and the number of its mark."""

    tag: str
    name: str | None
    skipped: bool = False
    mark: int = 0


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """Blocks of text outside skipped elements, in page order.

    Each comes with the path of its containers and the characters of it that are
    links. Character references are decoded and white space becomes one space.
    An element with a name that marks it as no part of the article is skipped,
    unless it is or holds an ``article``, ``main`` or ``h1`` and has most of the
    running text.
    """
    articles: set[int] = set()
    blocks = [b for b in _marked_blocks(page, articles) if articles.issuperset(b[3])]
    running: Counter = Counter()
    for _, text, link_chars, marks in blocks:
        running.update(dict.fromkeys((0, *marks), max(0, len(text) - 2 * link_chars)))
    return [(path, text, link_chars) for path, text, link_chars, marks in blocks if all(2 * running[m] > running[0] for m in marks)]


def _marked_blocks(page: str, articles: set[int]) -> Iterator[tuple[tuple[str, ...], str, int, tuple[int, ...]]]:
    """Blocks outside skipped tags, with the numbers of the marked elements around them.

    The numbers of those that are or hold an ``article``, ``main`` or ``h1`` are added to ``articles``.
    """
    stack: list[_Open] = []
    path: tuple[str, ...] = ()
    marks: tuple[int, ...] = ()
    skipping, linked, link_chars, at, last_mark = False, False, 0, 0, 0
    parts: list[str] = []

    def block() -> Iterator[tuple[tuple[str, ...], str, int, tuple[int, ...]]]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            yield path, text, link_chars, marks

    for token in _TOKEN.finditer(page):
        if not skipping and token.start() > at:
            parts.append(page[at:token.start()])
            link_chars += (token.start() - at) * linked
        at = token.end()
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing, names = token[2] or token[5], token[4] or token[7] or ""
        if tag == "a":
            linked = not closing
        elif tag == "br":
            parts.append(" ")
        holds = tag in CONTAINERS or tag in SKIPPED_TAGS
        breaks = holds or tag in BLOCKS
        marked = not closing and tag not in VOID and tag not in ("html", "body") and any(
            SKIPPED_NAMES.search(m[1] or m[2] or m[3] or "") for m in _NAME.finditer(names))
        if breaks or marked or closing and stack and stack[-1].mark:
            yield from block()
            parts, link_chars = [], 0
        before = len(stack)
        if closing:
            depth = next((i for i in range(before - 1, -1, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
        elif breaks:
            if stack and stack[-1].tag == "p":
                stack.pop()
            if tag in ENDED_BY:
                kind, borders = ENDED_BY[tag]
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i].tag == kind:
                        del stack[i:]
                    if i >= len(stack) or stack[i].tag in borders:
                        break
        if not closing and tag not in VOID and not names.endswith("/"):
            if marked:
                last_mark += 1
            if tag in WHOLES or tag == "h1":
                articles.update(o.mark for o in stack if o.mark)
                if marked and tag in WHOLES:
                    articles.add(last_mark)
            if holds or marked or tag in ("ul", "ol", "table"):
                own = _CLASS.search(names) if holds else None
                kind = re.sub(r"\d+", "#", " ".join(sorted((own[1] or own[2] or own[3] or "").lower().split()))) if own else ""
                stack.append(_Open(tag, (f"{tag}.{kind}" if kind else tag) if holds else None, tag in SKIPPED_TAGS, last_mark if marked else 0))
        elif len(stack) == before:
            continue
        skipping = any(o.skipped for o in stack)
        path = tuple(o.name for o in stack if o.name)
        marks = tuple(o.mark for o in stack if o.mark)
    if not skipping:
        parts.append(page[at:])
    yield from block()


def _is_whole(name: str) -> bool:
    return name.partition(".")[0] in WHOLES


def _widened(best: tuple[str, ...], blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    """The container around ``best`` that holds the rest of its article, or ``best`` itself.

    Within an ``article`` or ``main`` all running text belongs to it. Elsewhere a
    parent counts while it holds running text of its own or sentences in other
    containers than a page header. Parents that add nothing are passed over.
    """
    top = next((i for i, name in enumerate(best) if _is_whole(name)), None)
    found = best
    for depth in range(len(best) - 1, top or 0, -1):
        around = best[:depth]
        more = [(path, text) for path, text, link_chars in blocks
                if path[:depth] == around and path[:len(found)] != found and len(text) > 2 * link_chars]
        if top is not None and more or any(
                len(path) == depth or path[depth].partition(".")[0] != "header" and _SENTENCE.match(text) for path, text in more):
            found = around
        elif more:
            break
    return found


def _best_path(blocks: list[tuple[tuple[str, ...], str, int]]) -> tuple[str, ...]:
    scores: Counter = Counter()
    for path, text, link_chars in blocks:
        share = float(max(0, len(text) - 2 * link_chars))
        for depth in range(len(path), 0, -1):
            scores[path[:depth]] += share
            share /= 2
    return _widened(max(scores, key=lambda p: (scores[p], p)), blocks) if scores else ()


def best_container(page: str) -> str | None:
    """Path of the article around the container with most running text; a container gets half of what its child holds."""
    return ">".join(_best_path(text_blocks(page))) or None


def main_text(page: str | None, path: str | None = None) -> str:
    """Blocks within ``path``, two line feeds apart; within the page's own best container if it lacks the path.

    Where the article stands directly in the page's body, the page's header is left out.
    """
    blocks = text_blocks(page or "")

    def within(container: tuple[str, ...]) -> list[str]:
        size = len(container)
        bare = not container or container[-1].partition(".")[0] == "body"
        return [text for own, text, _ in blocks if own[:size] == container and not (
            bare and len(own) > size and own[size].partition(".")[0] == "header")]

    return "\n\n".join((path and within(tuple(path.split(">")))) or within(_best_path(blocks)))


def extract_pages(df: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``path`` (the host's winning container) of every page.

    Null and empty pages give an empty text. Pages without a usable address
    have no host and follow their own best container. Repeated rows each give a
    row, and other columns play no part. The table of winners has one row per
    host; Spark broadcasts it if it is small and else joins with hot hosts split.
    """
    host = F.nullif(F.regexp_extract(F.lower(F.col(url_col)), r"^[a-z][a-z0-9+.-]*://([^/?#:]+)", 1), F.lit(""))
    pages = df.select(F.col(id_col), F.col(url_col), F.col(html_col), host.alias("_host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_container(page) for page in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string())], ["host", "path"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, path) for page, path in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), batch.column(3)],
                                             [id_col, url_col, "text", "path"])

    votes = pages.filter(F.col("_host").isNotNull() & F.col(html_col).isNotNull()).select("_host", html_col).mapInArrow(
        vote, "host string, path string").filter("path is not null").groupBy("host", "path").count()
    winners = stored(votes.groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path")), "host-paths")
    kind = pages.schema[0].dataType.simpleString()
    return (pages.join(winners, F.col("_host") == F.col("host"), "left").select(id_col, url_col, html_col, "path")
            .mapInArrow(extract, f"`{id_col}` {kind}, `{url_col}` string, text string, path string"))
