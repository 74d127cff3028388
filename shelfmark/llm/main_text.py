"""Main text of web pages, with the template of each host deduced from its pages.

Tokens (elements and text blocks) of a host's pages that occur equally often on
every page form an equivalence class.  A text block whose class also holds
markup, on enough pages, belongs to the template that the host fills with its
articles, be it around or inside them.  Pages with the same text count once, so
that copies of an article don't look like a template.  A page's main text is
what the template leaves of its article, or without one, of all text outside
menus, adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.host_trust import host_of
from shelfmark.llm.tables import BROADCAST_ROWS, written

#: Pages of a host, with different texts, that must share a class before its text counts as template.
MIN_PAGES = 5

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9-]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>|<[!?][^>]*+>?|(?P<text>[^<]++|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that can hold a part of a page, and those that start a new block of text.
_REGIONS = frozenset("html head body div section article main nav header footer aside form dialog ul ol table details fieldset select button figure".split())
_BLOCKS = _REGIONS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr blockquote pre figcaption hr address caption summary title".split())
_SPACES = frozenset("br td th wbr".split()) - {"wbr"}
_ARTICLES = frozenset(("article", "main"))
#: Elements, and names in their class, id or role, that mark what is not part of an article.
_ASIDE = frozenset("head nav footer aside form dialog select button".split())
_NEVER_ASIDE = _ARTICLES | {"html", "body"}
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs footer sidebar "
    "comment comments respond disqus cookie cookies consent notice notices newsletter subscribe share sharing social related popup modal complementary contentinfo search".split()
)


def _walk(page: str) -> list[tuple[str, str, bool]]:
    """(kind, value, inside an article) of a page's elements and text blocks in order, without the text of asides.

    Kind is ``element`` or ``text``.  An aside that holds the page's article is none.
    """
    above, aside, holder = [0], [False], [0]  # of each region: the one around it, whether it is marked, its article
    names = [""]
    stack = [0]
    found: list[tuple[str, str, int]] = []
    parts: list[str] = []

    def block():
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            found.append(("text", text, stack[-1]))
        parts.clear()

    for m in _TOKEN.finditer(page):
        if m["text"]:
            parts.append(m["text"])
            continue
        tag = (m["tag"] or "").lower()
        if tag in _SPACES:
            parts.append(" ")
        if tag not in _BLOCKS:
            continue
        block()
        if tag not in _REGIONS:
            continue
        if m["end"]:
            if any(tag == names[r] for r in stack):
                while names[stack.pop()] != tag:
                    pass
            continue
        called = " ".join(a or b or c for a, b, c in _NAMES.findall(m["attrs"])).lower()
        inside = holder[stack[-1]]
        apart = tag in _ASIDE or not _ASIDE_NAMES.isdisjoint(called.split()) or (tag == "header" and not inside)
        found.append(("element", f"{tag} {called}".strip(), stack[-1]))
        above.append(0 if tag in ("html", "body") else stack[-1])
        aside.append(apart and tag not in _NEVER_ASIDE)
        holder.append(len(names) if tag in _ARTICLES else inside)
        names.append(tag)
        stack.append(len(names) - 1)
    block()

    hidden = _hidden(above, aside)
    if any(hidden[r] for r, tag in enumerate(names) if tag in _ARTICLES):
        sizes = Counter()  # text in each region, without asides inside it
        for kind, value, r in found:
            sizes[r] += len(value) if kind == "text" else 0
        for r in range(len(names) - 1, 0, -1):
            sizes[above[r]] += 0 if aside[r] else sizes[r]
        shown = [(len(value), holder[r] > 0) for kind, value, r in found if kind == "text" and not hidden[r]]
        rest = sum(n for n, article in shown if article) or sum(n for n, _ in shown)
        largest = max((r for r, tag in enumerate(names) if tag in _ARTICLES and hidden[r]), key=lambda r: sizes[r])
        if sizes[largest] > rest:
            while largest:
                aside[largest] = False
                largest = above[largest]
            hidden = _hidden(above, aside)
    return [(kind, value, holder[r] > 0) for kind, value, r in found if kind == "element" or not hidden[r]]


def _hidden(above: list[int], aside: list[bool]) -> list[bool]:
    """Whether each region is an aside or inside one."""
    hidden = list(aside)
    for r in range(1, len(above)):
        hidden[r] = aside[r] or hidden[above[r]]
    return hidden


def _main_blocks(found: list[tuple[str, str, bool]]) -> list[str]:
    """The text blocks of a walked page's articles, or without any, all of them."""
    texts = [(value, article) for kind, value, article in found if kind == "text"]
    return [value for value, article in texts if article] or [value for value, _ in texts]


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each element and each text block outside asides occurs on a page."""
    for batch in batches:
        rows = []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = _walk(page.as_py() or "")
            mark = xxhash.xxh64_intdigest("\n".join(_main_blocks(found)))
            for (kind, value), n in Counter((kind, value) for kind, value, _ in found).items():
                rows.append((host, kind == "text", xxhash.xxh64_intdigest(value) >> 1, xxhash.xxh64_intdigest(f"{mark} {n}") >> 32))
        columns = zip(*rows) if rows else ((),) * 4
        types = pa.string(), pa.bool_(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["host", "is_text", "token", "place"])


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, frame): hashes of the text blocks that belong to the template of each host of ``pages`` (host, html)."""
    tokens = pages.mapInArrow(_tokens, "host string, is_text boolean, token long, place long").distinct()
    # The sum over (page, count) is the same for tokens with the same occurrence vector.
    vectors = tokens.groupBy("host", "is_text", "token").agg(F.sum("place").alias("vector"), F.count(F.lit(1)).alias("pages"))
    vectors = written(vectors.filter(F.col("pages") >= MIN_PAGES), "occurrence-vectors")
    markup = vectors.filter("not is_text").select("host", "vector", "pages").distinct()
    frame = vectors.filter("is_text").join(markup, ["host", "vector", "pages"], "left_semi")
    return frame.groupBy("host").agg(F.collect_list("token").alias("frame"))


def _main_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, frame in zip(batch.column(2), batch.column(3)):
            known = set(frame.as_py() or ())
            blocks = _main_blocks(_walk(page.as_py() or ""))
            texts.append("\n".join(v for v in blocks if xxhash.xxh64_intdigest(v) >> 1 not in known))
        sizes = pa.array([len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), sizes], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block is one space,
    and blocks are joined by line feeds in page order.  Null and empty pages,
    and pages without an article or free text, give an empty text.  Unclosed
    and unknown markup is read as browsers do, as far as blocks are concerned.
    """
    placed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    frames = written(host_templates(placed.select("host", "html")), "host-frames")
    if frames.count() <= BROADCAST_ROWS // 10:
        frames = F.broadcast(frames)
    return placed.join(frames, "host", "left").select("page_id", "url", "html", "frame").mapInArrow(_main_texts, "page_id long, url string, text string, n_chars long")
