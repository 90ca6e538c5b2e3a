"""Main text of web pages: hosts agree on where their articles stand.

Every page scores its containers, those at one path together, and votes for the best path, written
with tags and classes but without numbers. The votes are counted per host, and each page is read again at its
host's winning path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.llm.tables import materialise, read_table

# Comments, elements whose content is not markup, and tags; what is unclosed runs to the end.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)", re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role|itemprop|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)

_INLINE = frozenset("a abbr acronym b bdi bdo big button cite code data del dfn em font i img ins kbd label mark optgroup option q rp rt ruby s "
                    "samp select small span strike strong sub sup time tt u var wbr br".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE = frozenset("nav header footer aside form button select dialog menu head".split())
_ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search toolbar".split())
# Words of classes and ids. Adverts and the like have them in any name, other asides only beside words of the last list.
_ADVERT_WORDS = frozenset("ad ads adsbygoogle adsense advert adverts advertisement advertisements advertising cookie cookies disqus gdpr "
                          "outbrain sponsor sponsored sponsors taboola".split())
_ASIDE_WORDS = frozenset("banner breadcrumb breadcrumbs comment commentlist comments consent disclaimer footer header masthead menu modal nav navbar "
                         "navigation newsletter notice notices pager pagination popup promo promos promoted promotion related replies respond share "
                         "sharing sidebar social subscribe toolbar widget widgets".split())
_PLAIN_WORDS = frozenset("area article articles bar block body bottom box button buttons container content count fixed form global group icons inner "
                         "item items left link links list main mobile outer page panel post posts primary right row secondary section signup site "
                         "sticky stories story text thread title top wrap wrapper".split())
_DENIALS = frozenset("blocker free has hoc no with without".split())  # as in "ad-free" or "has-sidebar"
_WHOLE = frozenset("html body main article".split())  # never set aside for a class
_ARTICLES = frozenset("article entry hentry post story".split())
_CONTENT = re.compile(r"(?<![a-z])(article|body|content|entry|main|post|story|text)(?![a-z])", re.I)
_WEIGHTS = {"article": 1.5, "main": 1.3, "body": 0.8}
_CONTAINERS = frozenset("body main article section div td".split())


@dataclass(slots=True)
class _Node:
    tag: str
    place: int  # the number of its path
    depth: int
    aside: bool
    weight: float
    first: int  # its blocks are those from here
    last: int = -1
    inline: bool = False


@dataclass(slots=True)
class Page:
    """Text blocks, empty where they are set aside, the containers, and the tree of their paths.

    A path is the number of its parent and one step, so deep nesting costs no more than its tags.
    """

    blocks: list[str]
    nodes: list[_Node]
    places: dict[tuple[int, str], int]

    def path(self, place: int) -> str:
        above, steps = {n: key for key, n in self.places.items()}, []
        while place:
            place, step = above[place]
            steps.append(step)
        return "".join(f">{step}" for step in reversed(steps))

    def place(self, path: str) -> int:
        """The number of a path, -1 if the page has none such."""
        at = 0
        for step in path.split(">")[1:]:
            at = self.places.get((at, step), -1)
        return at


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMED.finditer(text)}


@lru_cache(maxsize=10_000)
def aside_by_name(names: str) -> str:
    """What classes and ids say of an element: ``advert``, ``aside``, ``doubtful`` (its text must tell) or nothing."""
    found = ""
    for name in names.split():
        words = {w.lower() for w in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)}
        if words & _DENIALS:
            continue
        if words & _ADVERT_WORDS:
            return "advert"
        if words & _ASIDE_WORDS and found != "aside":
            found = "aside" if words <= _ASIDE_WORDS | _PLAIN_WORDS else "doubtful"
    return "doubtful" if found and not _ARTICLES.isdisjoint(names.lower().split()) else found


def read_page(html: str) -> Page:
    """The text blocks of a page outside what is set aside, and its containers with their blocks."""
    root = _Node("", 0, 0, False, 0.5, 0)
    page, stack, parts, at = Page([], [root], {}), [root], [], 0
    blocks, links, linked, in_link = page.blocks, [], 0, False
    opened: Counter[str] = Counter()
    named: list[tuple[_Node, bool]] = []  # set aside by name: for sure, or if its text agrees

    def owner() -> int:
        """The place on the stack of the block that the text here belongs to."""
        k = len(stack) - 1
        while stack[k].inline:
            k -= 1
        return k

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            parts.clear()
            if text and not stack[owner()].aside:
                blocks.append(text)
                links.append(min(linked, len(text)))
            linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node.last = len(blocks)
            opened[node.tag] -= 1

    def add(text: str) -> None:
        nonlocal linked
        if not stack[-1].inline:
            parts.append(text)
            linked += len(text) * in_link

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at, tag = m.end(), (m[3] or "").lower()
        if not tag:
            continue
        inline = tag in _INLINE
        if inline:
            if tag == "br":
                add(" ")
            elif tag == "a":
                in_link = not m[2]
            if m[2]:
                if stack[-1].inline and stack[-1].tag == tag:
                    close(len(stack) - 1)
                continue
            if tag in _EMPTY or not (m[4] or tag in _ASIDE or stack[-1].inline):
                continue
        else:
            flush()
            in_link = in_link and not m[2]
            if m[2]:
                if opened[tag] > 0:
                    close(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
                continue
            if tag in _EMPTY:
                continue
            # A block ends an open paragraph, and a list item or cell the one before it.
            top = owner()
            if stack[top].tag == "p" and top == len(stack) - 1 or stack[top].tag == tag and tag in ("p", "li", "tr", "td", "th", "dt", "dd"):
                close(top)
        above, a = stack[-1], _attributes(m[4]) if m[4] else {}
        names = f"{a.get('class', '')} {a.get('id', '')}" if a else ""
        mark = aside_by_name(names) if a and tag not in _WHOLE else ""
        aside = tag in _ASIDE or mark == "advert" or bool(a) and (
            a.get("role", "").lower() in _ASIDE_ROLES or "hidden" in a or a.get("aria-hidden", "").lower() == "true")
        if inline:
            if aside or mark == "aside" or above.inline and tag == above.tag:
                stack.append(_Node(tag, above.place, above.depth, True, 0.0, len(blocks), inline=True))
                opened[tag] += 1
            continue
        classes = ".".join(sorted({re.sub(r"[\d>]+", "", c) for c in a.get("class", "").split()} - {""}))
        weight = _WEIGHTS.get(tag, 1.0) * (1.2 if a.get("itemprop", "").lower() == "articlebody" or _CONTENT.search(names) else 1.0)
        place = page.places.setdefault((above.place, f"{tag}{'.' * bool(classes)}{classes}"), len(page.places) + 1)
        node = _Node(tag, place, above.depth + 1, aside or above.aside, weight, len(blocks))
        stack.append(node)
        opened[tag] += 1
        if not node.aside:
            if mark:
                named.append((node, mark == "aside"))
            if tag in _CONTAINERS:
                page.nodes.append(node)
    if at < len(html):
        add(html[at:])
    flush()
    close(0)
    page.blocks = _without(blocks, links, named)
    return page


def _without(blocks: list[str], links: list[int], named: list[tuple[_Node, bool]]) -> list[str]:
    """Empty the blocks of what names set aside.

    Where a name leaves doubt, and where nothing else would be left, only what consists mostly of links goes.
    """
    if not named:
        return blocks
    sizes, linked = ([0, *accumulate(x)] for x in (map(len, blocks), links))
    mostly_links = [2 * (linked[n.last] - linked[n.first]) >= sizes[n.last] - sizes[n.first] for n, _ in named]
    for trust in (True, False):
        cuts = [0] * (len(blocks) + 1)
        for (node, sure), menu in zip(named, mostly_links, strict=True):
            if menu or sure and trust:
                cuts[node.first] += 1
                cuts[node.last] -= 1
        kept = ["" if cut else b for b, cut in zip(blocks, accumulate(cuts), strict=False)]
        if any(kept):
            break
    return kept


def best_place(page: Page, sizes: list[int]) -> int:
    """The path whose containers hold the most text for their kind.

    Of equal paths, one with a single container comes before those that split its text, then the deeper.
    """
    worth: dict[int, list[float]] = {}
    for n in page.nodes:
        text = sizes[n.last] - sizes[n.first]
        found = worth.setdefault(n.place, [0.0, 0, n.depth])
        found[0] += text * n.weight
        found[1] += text > 0
    return max(worth, key=lambda p: (round(worth[p][0], 6), worth[p][1] < 2, worth[p][2]))


def main_text(html: str | None, path: str | None = None) -> tuple[str, str]:
    """Text and path of a page's article: at ``path`` if the page has text there, else at its own best.

    An article may be split into several containers at one path; they never lie inside each other.
    """
    page = read_page(html or "")
    sizes = [0, *accumulate(map(len, page.blocks))]
    place = -1 if path is None else page.place(path)
    if not any(n.place == place and sizes[n.last] > sizes[n.first] for n in page.nodes):
        place = best_place(page, sizes)
    text = "\n".join(b for n in page.nodes if n.place == place for b in page.blocks[n.first : n.last] if b)
    return text, page.path(place)


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        read = ((host.as_py(), *main_text(html.as_py())) for host, html in zip(batch.column("host"), batch.column("html"), strict=True))
        found = [(host, path, len(text)) for host, text, path in read if text]
        columns = zip(*found, strict=True) if found else ([], [], [])
        kinds = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["host", "path", "chars"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py(), p.as_py())[0] for h, p in zip(batch.column("html"), batch.column("path"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per input row: ``id_col``, ``url_col`` and ``text``, the page's article.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles,
    markup and reader comments. Character references are decoded, white space inside a block
    becomes one space, and blocks are joined in page order by a line feed. A null or empty page
    gives empty text. A page whose host has no winning path, or that has no text there, or whose
    url is null, uses its own best path. All containers at a path are joined, so an article that an
    advert splits stays whole. A class or id that names an aside only in part ("share-price") removes
    nothing but lists of links. Pages without text have no vote. Ids may be null or repeat; other columns are ignored.

    Of a host's paths the one with most votes wins, then the one with most text, then the first
    in the alphabet. Only counts leave the voting tasks, so a host with a third of all pages
    does not burden one of them.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"))
    votes = source.where("host <> ''").select("host", "html").mapInArrow(_votes, "host string, path string, chars long")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"))
    first = Window.partitionBy("host").orderBy(F.desc("n"), F.desc("chars"), "path")
    winners = materialise(counted.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("host", "path"), "host-paths")
    schema = T.StructType([source.schema["id"], source.schema["url"], T.StructField("text", T.StringType())])
    read = source.join(winners, "host", "left").select("id", "url", "html", "path").mapInArrow(_texts, schema)
    return read.toDF(id_col, url_col, "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
