"""Main text of web pages, without the templates of their sites.

The source of every container element is hashed, and the hashes are counted
per host, once for each distinct article.  An element that recurs with many
articles of its host belongs to the site's template and is deleted with all it holds; so are elements whose tag or
class names a menu, footer, advert or the like, unless they hold the article.  Of what is left, the article
is the text, or the whole body where a page marks no article.  Reader comments and related stories are often marked
as articles too; they are no articles where the page has one outside such parts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.url_filter import url_parts
from meterline.operators.broadcast import bounded_broadcast
from meterline.session import checkpoint_root

#: An element belongs to the template from so many articles of its host, and from this share of them.
MIN_ARTICLES = 5
MIN_SHARE = 0.3

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)", re.S
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_RAW = set("script style textarea title".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINERS = set("aside details div dl fieldset figure footer form header nav ol section table ul".split())
_DROPPED = set(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg template"
    " textarea title".split()
)
#: Class names, ids and roles of what is not content, with or without a word for the part of the page they make up.
_DROPPED_NAMES = set(
    "ad ads ad-banner ad-slot advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist"
    " comments comment-form comment-respond complementary consent contentinfo cookie cookies cookie-banner cookie-bar"
    " cookie-consent cookie-notice disqus disqus_thread footer footer-nav header main-menu main-nav main-navigation"
    " masthead menu modal nav nav-bar nav-menu navbar navigation newsletter newsletter-signup notice notices page-footer"
    " popup promo promoted related related-articles related-posts share share-bar share-buttons share-links sharing"
    " sidebar sidebar-left sidebar-right site-footer site-header site-nav site-navigation social social-icons"
    " social-links social-media social-share sponsor sponsored subscribe widget".split()
)
_PART = re.compile(r"(?:[-_]+(?:area|block|body|box|container|inner|item|list|outer|section|wrap|wrapper|[0-9]+))+\Z")
_COMMENTS = {"comment", "comments", "commentlist"}
#: Elements that no name drops, and those that no id drops, as ids of headings and paragraphs tell their subject.
_NEVER_BY_NAME = set("html body main".split())
_NEVER_BY_ID = set("h1 h2 h3 h4 h5 h6 p".split())


class _Element:
    """``holds_article``: an element marked as article or main is in it.
    ``holds_story``: one that lies in no part named as something else."""

    __slots__ = ("tag", "start", "above", "dropped", "named", "in_article", "holds_article", "holds_story")

    def __init__(self, tag: str, start: int, above: _Element | None, dropped: bool, named: bool, in_article: bool):
        self.tag, self.start, self.above = tag, start, above
        self.dropped, self.named, self.in_article = dropped, named, in_article
        self.holds_article = tag == "article"
        self.holds_story = False

    def is_content(self) -> bool:
        """Known once the page is read: a name does not drop what holds the article."""
        around = [self]
        while around[-1].above:
            around.append(around[-1].above)
        has_story = around[-1].holds_story
        return not any(e.dropped or e.named and not (e.holds_story if has_story else e.holds_article) for e in around)


def _names_dropped(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a name tells that the element is not content.  The header of an
    article is, and an article is unless it is named a comment."""
    if tag in _NEVER_BY_NAME:
        return False
    names = {
        _PART.sub("", name)
        for kind, value in _NAMES.findall(attributes)
        if kind.lower() != "id" or tag not in _NEVER_BY_ID
        for name in value.strip("\"'").lower().split()
    }
    if in_article:
        names.discard("header")
    return not names.isdisjoint(_COMMENTS if tag == "article" else _DROPPED_NAMES)


def _walk(html: str, on_text: Callable, on_break: Callable, on_close: Callable) -> None:
    """Report each run of text with its element, each end of a block, and each
    element's end.  Elements that are never closed end with their parent."""
    open_ = [_Element("", 0, None, False, False, False)]
    at, raw = 0, None

    def close(until: int, end: int) -> None:
        while len(open_) > until:
            on_close(open_.pop(), end)

    while True:
        tag = (raw or _TAG).search(html, at)
        end = tag.start() if tag else len(html)
        if at < end:
            on_text(html[at:end], open_[-1])
        if not tag:
            close(1, end)
            return
        at = tag.end()
        if raw:
            raw = None
            close(len(open_) - 1, at)
            continue
        name = (tag[2] or "").lower()
        if name in _BLOCKS:
            on_break()
        elif name == "br":
            on_text(" ", open_[-1])
        if tag[1]:
            depth = next((d for d in range(len(open_) - 1, 0, -1) if open_[d].tag == name), None)
            if depth:
                close(depth, at)
            continue
        if not name or name in _VOID:
            continue
        if name == "body":
            close(1, end)
        elif name in _BLOCKS and open_[-1].tag == "p":
            close(len(open_) - 1, end)
        above, is_article = open_[-1], name in ("article", "main")
        named = _names_dropped(name, tag[3] or "", above.in_article)
        if is_article:
            for element in open_:
                element.holds_article = True
            if name == "main":
                holders = open_[1:]  # the page's story may still be an article in it
            else:
                holders = [] if named or any(element.named for element in open_) else open_
            for element in holders:
                element.holds_story = True
        dropped = name in _DROPPED and not (name == "header" and above.in_article)
        open_.append(_Element(name, end, above, dropped, named, above.in_article or is_article))
        if name in _RAW:
            raw = re.compile(rf"</{name}[^>]*(?:>|\Z)", re.I)


def _nothing(*_) -> None:
    pass


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def subtrees(html: str) -> list[tuple[int, int, int]]:
    """Hash, start and end of the source of each container that holds no article."""
    found = []

    def close(element: _Element, end: int) -> None:
        if element.tag in _CONTAINERS and not element.holds_article:
            found.append((_digest(html[element.start : end]), element.start, end))

    _walk(html, _nothing, _nothing, close)
    return found


def main_text(html: str, template: set[int] = frozenset()) -> str:
    """The page's text without the subtrees in ``template``: one line per block,
    white space within a block folded."""
    if template:
        kept, at = [], 0
        for start, end in sorted((start, end) for digest, start, end in subtrees(html) if digest in template):
            if start >= at:
                kept.append(html[at:start])
                at = end
        html = "<hr>".join([*kept, html[at:]])

    blocks: dict[bool, list[list[tuple[str, _Element]]]] = {True: [[]], False: [[]]}

    def text(found: str, element: _Element) -> None:
        blocks[element.in_article][-1].append((found, element))

    def end_block() -> None:
        for lines in blocks.values():
            if lines[-1]:
                lines.append([])

    _walk(html, text, end_block, _nothing)

    def lines(in_article: bool) -> list[str]:
        kept = ("".join(found for found, element in block if element.is_content()) for block in blocks[in_article])
        return [" ".join(unescape(block).split()) for block in kept]

    chosen = lines(True)
    if not any(chosen):
        chosen = lines(False)
    return "\n".join(block for block in chosen if block)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col, url_col, text`` per row of ``pages``.

    NULL and empty pages have an empty text.  Pages without a host share the
    empty one.  Copies of a page count once, so they cannot turn its content into
    template.  Containers that hold an article are never template."""
    checkpoint_root(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    plain = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_parts(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html")
    )
    found = plain.select("host", "html").mapInArrow(_hash_subtrees, "host string, article long, hash long").distinct()
    counts = found.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_ARTICLES).checkpoint()
    sizes = counts.where("hash IS NULL").select("host", F.col("n").alias("articles"))
    often = counts.where("hash IS NOT NULL").join(sizes, "host").where(F.col("n") >= MIN_SHARE * F.col("articles"))
    templates = often.groupBy(F.col("host").alias("site")).agg(F.collect_list("hash").alias("template")).checkpoint()
    told = plain.join(bounded_broadcast(templates), F.col("host") == F.col("site"), "left").select("id", "url", "html", "template")
    texts = told.mapInArrow(_extract, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")


def _hash_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each host's articles with the hashes of the elements around and in them, and
    a row without a hash for the article itself."""
    for batch in batches:
        found: set[tuple[str, int, int | None]] = set()
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            article = _digest(main_text(html or ""))
            found.add((host, article, None))
            found.update((host, article, digest) for digest, _, _ in subtrees(html or ""))
        hosts, articles, hashes = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(articles, pa.int64()), pa.array(hashes, pa.int64())],
            ["host", "article", "hash"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        found = [main_text(html or "", set(template or ())) for html, template in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("url"), pa.array(found, pa.string())], ["id", "url", "text"]
        )
