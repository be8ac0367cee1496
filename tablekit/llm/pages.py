"""Main text of web pages, by what varies between the pages of a site.

The pages of a host are merged into one style tree: a node is a path of
elements with their classes, and carries how often each form (the order of its
child elements) and each content occurred there.  Its importance is the entropy
of these over the pages, scaled to 0..1: a notice that reads the same everywhere
has none.  Copies of a page count as one: an article is no notice because many
addresses show it.  Branches of low importance are taken out of every page, as
are elements whose name or class says that they hold no main text (menus,
adverts, forms, ...).  Names do not count where they would take the main text
itself: see ``misnamed``.  If a page marks its article, only what is inside counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.tokens import slices

#: Comments, drawings without content, elements whose content is no markup, tags, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/>])(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"
    r"|<(script|style|noscript|template|textarea|iframe|svg|title|select)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/a-zA-Z][^>]*>", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Parts into which the pages of each host are dealt.
HOST_PARTS = 64

#: Elements that stand inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_MAIN_TEXT = frozenset("head nav footer aside button dialog menu".split())
ARTICLE = frozenset("article main".split())
#: An element that opens while one of these is open closes it.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
#: Words in a class, id or role that mark what is no main text.
NO_MAIN_TEXT_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo "
    "related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: Words that say how a part is built and not what it holds: of a name such as
#: "related-posts-list", the last word that is none of these counts.
PLAIN_WORDS = frozenset(
    "area bar block blocks body bottom box button buttons column container content fixed form group head header inner "
    "item items label left link links list main outer panel post posts right row section slot title top unit wrap wrapper".split())

#: Elements that hold a page's main text whatever their names say.
NEVER_NAMED = frozenset("html body main".split())
#: An article may be a comment on another one; no other name speaks against it.
COMMENT_NAMES = frozenset("comment comments replies".split())


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


#: Elements, each with the words in its names that mark no main text.
Around = tuple[tuple[int, frozenset[str]], ...]


@lru_cache(100_000)
def words_against(names: str) -> frozenset[str]:
    """What in the names of an element says that it holds no main text."""
    found = set()
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        telling = [w for w in words if w not in PLAIN_WORDS] or words
        found.update(telling[-1:])
    return NO_MAIN_TEXT_NAMES & found


def blocks_of(html: str | None) -> tuple[list[tuple[str, str, bool]], dict[str, list[str]]]:
    """The text blocks of a page, each with its path and whether it may be main
    text, in page order, and the child elements of every path.  No main text
    are parts whose names say so and, on a page with an article, what is outside it."""
    html = html or ""
    # Element, path, may hold main text, the elements around it that a name speaks against, the article it is in.
    stack: list[tuple[str, str, bool, Around, int]] = [("", "", True, (), 0)]
    blocks: list[tuple[str, str, bool, Around, int, bool]] = []
    children: dict[str, list[str]] = {}
    articles, opened, held, at = 0, 0, [], 0

    def flush() -> None:
        text = " ".join(unescape("".join(held)).split()) if held else ""
        if text:
            blocks.append((stack[-1][1], text, articles > 0, *stack[-1][3:], stack[-1][2]))
        held.clear()

    def close(depth: int) -> None:
        nonlocal articles
        flush()
        articles -= sum(element in ARTICLE for element, *_ in stack[depth:])
        del stack[depth:]

    for found in MARKUP.finditer(html):
        if found.start() > at:
            held.append(html[at:found.start()])
        at = found.end()
        element = (found[3] or "").lower()
        if not element:
            continue
        names = NAMED.findall(found[4]) if "=" in found[4] else ()
        words = " ".join(map("".join, names)).lower()
        named = words_against(words) if words else None
        if found[2]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == element), 0)
            if depth:
                close(depth)
            elif element not in INLINE:
                flush()
        elif element in VOID:
            held.append(" ")
            if element == "hr":
                flush()
        elif element not in INLINE or named:
            flush()
            if (ends := CLOSED_BY.get(element)) and stack[-1][0] in ends:
                close(len(stack) - 1)
                if element == "tr" and stack[-1][0] == "tr":
                    close(len(stack) - 1)
            _, path, main, around, article = stack[-1]
            children.setdefault(path, []).append(element)
            key = re.sub(r"\d+", "0", f"{element}.{'.'.join(words.split())}" if words else element)
            in_article_header = element == "header" and articles > 0
            main = main and element not in NO_MAIN_TEXT and (element != "header" or in_article_header)
            articles += element in ARTICLE
            opened += 1
            if element == "form":
                named = (named or frozenset()) | {"form"}
            if element == "article":
                named = named and named & COMMENT_NAMES
                article = article or (0 if named else opened)
            if named and element not in NEVER_NAMED:
                around = (*around, (opened, named))
            stack.append((element, f"{path}/{key}", main, around, article))
    held.append(html[at:])
    flush()
    open_to = [b for b in blocks if b[5]]
    wrong = misnamed(open_to) if any(b[3] for b in open_to) else set()
    main = [b[5] and all(element in wrong for element, _ in b[3]) for b in blocks]
    inside = any(b[2] for b, may in zip(blocks, main) if may)
    return [(b[0], b[1], may and (b[2] or not inside)) for b, may in zip(blocks, main)], children


def misnamed(blocks: list[tuple[str, str, bool, Around, int, bool]]) -> set[int]:
    """The elements whose names do not count, as they hold most of the main text.

    That is the text of the page's article if it marks one, and else all text.
    An element may hold most of it alone, or together with others for which the
    same word speaks: page builders call every part of a text a widget.
    """
    only = {b[4] for b in blocks} - {0}
    if len(only) == 1:
        blocks = [b for b in blocks if b[4]]
    half = sum(len(b[1]) for b in blocks) / 2
    blocks = [b for b in blocks if b[3]]
    if sum(len(b[1]) for b in blocks) <= half:
        return set()
    held: Counter[int] = Counter()
    for _, text, _, around, *_ in blocks:
        held.update({element: len(text) for element, _ in around})
    wrong = {element for element, size in held.items() if size > half}
    said: Counter[str] = Counter()
    for _, text, _, around, *_ in blocks:
        said.update({word: len(text) for element, words in around if element not in wrong for word in words})
    common = {word for word, size in said.items() if size > half}
    return wrong | {element for b in blocks for element, words in b[3] if words <= common}


def site_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``path``, ``n_pages`` and ``importance`` of every node of every
    host's style tree that holds text.  The tree is grown from whole pages; those of
    a host with the same main text count once."""
    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for host, html in zip(part["host"].to_pylist(), part["html"].to_pylist()):
                    blocks, children = blocks_of(html)
                    contents: dict[str, list[str]] = {}
                    for path, text, _ in blocks:
                        contents.setdefault(path, []).append(text)
                    page = _key("\n\n".join(text for _, text, main in blocks if main))
                    rows += [(host, page, _key(path), _key(" ".join(children.get(path, ()))), _key("\n".join(texts)))
                             for path, texts in contents.items()]
                columns = list(zip(*rows)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)],
                    names=["host", "page", "path", "form", "content"])

    seen = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(
        nodes, "host string, page bigint, path bigint, form bigint, content bigint")
    n, pages_with = F.sum("count"), F.count_distinct("page").alias("count")
    entropy = (F.log(n) - F.sum(F.col("count") * F.log("count")) / n) / F.log(n)
    # A node's form and its content are one feature: it is as varied as both together.
    return seen.groupBy("host", "path", "form", "content").agg(pages_with).groupBy("host", "path").agg(
        n.alias("n_pages"), F.when(n > 1, entropy).otherwise(1.0).alias("importance"))


def _key(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def main_text(pages: DataFrame, least_importance: float = 0.3, enough_pages: int = 5) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``.

    White space inside a block is one space; blocks follow each other in page
    order, parted by an empty line.  Null and empty pages have an empty text.  A
    node counts as unimportant if at least ``enough_pages`` different pages of the
    host have it; pages without a host are judged alone.  Repeated rows stay.
    """
    pages = pages.select("page_id", "url", "html", page_host(F.col("url")).alias("host"))
    dull = site_tree(pages).where((F.col("importance") < least_importance) & (F.col("n_pages") >= enough_pages)).groupBy(
        "host").agg(F.collect_set("path").alias("dull"))
    # A host's pages are dealt into parts, and its few dull paths go to each, so
    # the pages of a very large site do not meet in one task.
    dull = dull.select("host", "dull", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))).alias("part"))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("url"), F.lit(HOST_PARTS)).cast("int"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = []
                for html, paths in zip(part["html"].to_pylist(), part["dull"].to_pylist()):
                    out = set(paths or ())
                    found.append("\n\n".join(text for path, text, main in blocks_of(html)[0] if main and (not out or _key(path) not in out)))
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(found, pa.string())],
                                                 names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(dull, ["host", "part"], "left").select("page_id", "url", "html", "dull").mapInArrow(
        texts, f"page_id {kind}, url string, text string")
