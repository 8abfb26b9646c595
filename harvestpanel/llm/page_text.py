"""Main text of web pages, with the templates of their sites removed.

A page is cut into blocks: the text between the tags of paragraphs, headings, list
items and the like.  Navigation, forms, adverts and other furniture that names
itself, by its tag or its class, is left out.  If the page has an article or main
element, only that counts.

Templates that don't name themselves are found by repetition.  Element subtrees
are hashed, inside articles too, and Spark counts on how many different pages of a
host each occurs.  Subtrees on a large share of the host's pages are deleted, so
passages that some pages quote stay, however many pages the host has.

Null or empty pages, and pages without text, give an empty text.  Broken markup is
read as far as it goes: end tags may be missing, and an open quote ends its tag.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel.llm.storage import stored

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe|svg|select)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without content, elements inside a line of text, and elements that are never main text.
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_FURNITURE = set("aside button dialog footer form head header menu nav".split())
#: Words in classes, ids and roles that name furniture.
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer header masthead menu menubar nav navbar navigation newsletter notice notices notification outbrain pagination pager popup promo promoted related "
    "respond search share sharing sidebar skip social sponsor sponsored subscribe subscription taboola toolbar widget".split()
)
#: Elements whose start ends an open paragraph or an open element of their own kind.
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_ENDS_OWN_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_MAIN = {"article", "main"}


@dataclass
class _Element:
    tag: str
    first: int  # of its blocks
    hidden: bool
    main: bool


@dataclass
class Page:
    """Blocks of a page, and its subtrees as (hash, first block, end block)."""

    blocks: list[str] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)


def _hash(tag: str, blocks: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join([tag, *blocks]).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _names_furniture(tag: str, attributes: str) -> bool:
    if tag in _FURNITURE:
        return True
    if tag in _MAIN or tag in ("html", "body") or "=" not in attributes:
        return False
    return any(word.lower() in _FURNITURE_NAMES for names in _NAMES.findall(attributes) for word in _WORDS.findall("".join(names)))


def read_page(html: str) -> Page:
    """Cut a page into its blocks; furniture, and all outside an article where there is one, is left out."""
    blocks: list[str] = []
    in_main: list[bool] = []
    subtrees: list[tuple[str, int, int, bool]] = []
    stack = [_Element("", 0, False, False)]
    line: list[str] = []

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(text)
            in_main.append(stack[-1].main)

    def close() -> None:
        element = stack.pop()
        if len(blocks) > element.first and not element.hidden:
            subtrees.append((element.tag, element.first, len(blocks), element.main and element.tag not in _MAIN))

    def close_kinds(kinds: set[str], barrier: set[str]) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in kinds:
                while len(stack) > depth:
                    close()
                return
            if stack[depth].tag in barrier:
                return

    at = 0
    for match in _TAG.finditer(html):
        if match.start() > at and not stack[-1].hidden:
            line.append(html[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                line.append(" ")
            elif not match[2] and not stack[-1].hidden and tag not in _EMPTY and _names_furniture(tag, match[4]):
                end_block()
                stack.append(_Element(tag, len(blocks), True, stack[-1].main))
            elif match[2] and stack[-1].tag == tag:
                close()
            continue
        end_block()
        if match[2]:
            close_kinds({tag}, set())
            continue
        if tag in _ENDS_PARAGRAPH:
            close_kinds({"p"}, _ENDS_PARAGRAPH - {"p"} | {"td", "th", "li"})
        if tag in _ENDS_OWN_KIND:
            close_kinds(_ENDS_OWN_KIND[tag], {"ul", "ol", "dl", "table", "select"})
        if tag not in _EMPTY:
            above = stack[-1]
            stack.append(_Element(tag, len(blocks), above.hidden or _names_furniture(tag, match[4]), above.main or tag in _MAIN))
    if not stack[-1].hidden:
        line.append(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    return _content(blocks, in_main, subtrees)


def _content(blocks: list[str], in_main: list[bool], subtrees: list[tuple[str, int, int, bool]]) -> Page:
    """Keep the article, if any, and the subtrees that may be templates.

    A heading inside an article belongs to the text behind it, however many articles share it.
    It can only go with a subtree that holds both.
    """
    article = any(in_main)
    place = [0]
    for own in in_main:
        place.append(place[-1] + (own or not article))
    page = Page([x for x, own in zip(blocks, in_main, strict=True) if own or not article])
    for tag, first, end, inner in subtrees:
        if not article or inner and not re.fullmatch("h[1-6]", tag):
            page.subtrees.append((_hash(tag, blocks[first:end]), place[first], place[end]))
    return page


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def site_templates(pages: DataFrame, min_share: float = 0.3, min_pages: int = 5) -> DataFrame:
    """host and the hashes of subtrees that occur on at least such a share of its different pages, and on so many."""

    def subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, found, texts = [], [], []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                page = read_page(html)
                own = [None, *{x for x, _, _ in page.subtrees}] if page.blocks else []  # None counts the page itself
                hosts += [host] * len(own)
                found += own
                texts += [_hash("", page.blocks) if own else 0] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(found, pa.int64()), pa.array(texts, pa.int64())], ["host", "subtree", "page"])

    named = pages.select(_host("url").alias("host"), "html").where("host <> '' and html is not null")
    counts = named.mapInArrow(subtrees, "host string, subtree long, page long").distinct().groupBy("host", "subtree").count()
    counts = stored(counts.where(F.col("count") >= min_pages))
    totals = counts.where("subtree is null").select("host", F.col("count").alias("pages"))
    common = counts.where("subtree is not null").join(totals, "host").where(F.col("count") >= F.col("pages") * min_share)
    return common.groupBy("host").agg(F.collect_list("subtree").alias("templates"))


def main_text(pages: DataFrame, min_share: float = 0.3, min_pages: int = 5) -> DataFrame:
    """page_id, url, text and n_chars of every page."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, templates in zip(batch.column("html").to_pylist(), batch.column("templates").to_pylist(), strict=True):
                page = read_page(html or "")
                gone = set(templates or ())
                dropped = {i for x, first, end in page.subtrees if x in gone for i in range(first, end)} if gone else ()
                texts.append("\n".join(x for i, x in enumerate(page.blocks) if i not in dropped))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    templates = stored(site_templates(pages, min_share, min_pages))
    own = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", _host("url").alias("host"))
    joined = own.join(templates, "host", "left").select("page_id", "url", "html", "templates")
    return joined.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
