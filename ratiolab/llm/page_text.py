"""Main text of web pages, by deducing the template that the pages of a host share.

Elements that occur equally often in each of a host's pages form an equivalence class.  A class is valid if it
has several elements that follow each other in the same order on all pages.  Valid classes, nested as their
elements are, form the template and divide pages into slots.  Slots whose text is the same on all pages, or mostly
links, are filled by the template; the text of all others shows where the article is.  The article is kept whole,
also what it shares with other pages, but for elements whose tag or name stands for comments, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.tables import BROADCAST_BYTES, checkpointed, table
from ratiolab.operators.guards import broadcast_if_small

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements within a line of text; all others start a new block.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time u var wbr".split())
# Elements and words in class, id and role names that stand around an article.
AROUND = frozenset("head title nav header footer aside button select dialog iframe menu".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu nav navbar navigation newsletter notice "
    "popup promo related search share sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLES = ("article", "main")
# Pages that must share a tag or slot before it is judged.
LEAST_PAGES = 3


def _tokens(html: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, label or text) of texts, opening and closing tags."""
    at = 0
    for match in TOKEN.finditer(html):
        if match.start() > at:
            yield "text", "", html[at : match.start()]
        at = match.end()
        if match[3]:
            name = match[3].lower()
            names = " ".join(sorted({w for m in NAMES.finditer(match[4]) for w in (m[1] or m[2] or m[3] or "").lower().split()}))
            yield ("close" if match[2] else "open"), name, f"{match[2]}{name} {names}".strip()
    if at < len(html):
        yield "text", "", html[at:]


@lru_cache(1 << 16)
def _slot(around: int, tag: str) -> int:
    return int.from_bytes(blake2b(f"{around} {tag}".encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


class Outline:
    """Elements of a page, each after the one around it, and its texts with the element that holds them.

    Elements with the same slot are nested alike; class, id and role names count for tags of the ``template`` only.
    """

    def __init__(self, html: str, template: frozenset[str] = frozenset()):
        self.names, self.labels, self.parents = [""], [""], [0]
        self.slots = [0]
        self.texts: list[tuple[int, str]] = []
        open_now = [0]
        for kind, name, value in _tokens(html):
            if kind == "text":
                self.texts.append((open_now[-1], unescape(value)))
                continue
            if name not in INLINE:
                self.texts.append((open_now[-1], " "))
                block = next((i for i in range(len(open_now) - 1, 0, -1) if self.names[open_now[i]] not in INLINE), 0)
                if kind == "open" and self.names[open_now[block]] == "p":  # a paragraph ends where the next block starts
                    del open_now[block:]
            if kind == "open":
                if name not in VOID:
                    self.names.append(name)
                    self.labels.append(value)
                    self.parents.append(open_now[-1])
                    slot = self.slots[open_now[-1]]
                    self.slots.append(slot if name in INLINE and value not in template else _slot(slot, value if value in template else name))
                    open_now.append(len(self.names) - 1)
            else:
                # Elements whose end tag is missing end with the one around them.
                ends = next((i for i in range(len(open_now) - 1, 0, -1) if self.names[open_now[i]] == name), None)
                if ends:
                    del open_now[ends:]

    def sizes(self, fills: frozenset[int] = frozenset()) -> list[int]:
        """Characters of text in every element outside of the slots ``fills``, head and titles left out."""
        sizes = [0] * len(self.names)
        for element, text in self.texts:
            if self.slots[element] not in fills:
                sizes[element] += len(text.strip())
        for element in range(len(sizes) - 1, 0, -1):
            if self.names[element] in ("head", "title"):
                sizes[element] = 0
            sizes[self.parents[element]] += sizes[element]
        return sizes

    def article(self, fills: frozenset[int] | None) -> int:
        """The element that holds the article, or 0 for the whole page.

        It is the article or main element with most text outside of the slots that the template ``fills``.  Where there is
        none, it is the innermost element with over half of that text.
        """
        sizes = self.sizes()
        own = self.sizes(fills) if fills else sizes
        wanted = next((a for a in ARTICLES if a in self.names), None)
        if wanted:
            return max((i for i, name in enumerate(self.names) if name == wanted), key=lambda i: (own[i], sizes[i]))
        if fills is None:
            return 0
        inner = max((i for i in range(len(own)) if 2 * own[i] > own[0]), default=0)
        while self.names[inner] in INLINE or self.names[inner] in ("p", "h1"):  # blocks of text lie within the article
            inner = self.parents[inner]
        return 0 if self.names[inner] in ("html", "body") else inner

    def shown(self, fills: frozenset[int] | None = None) -> list[bool]:
        """Is the element part of the main text?

        Elements are hidden by their tag or by their class, id and role names.  What holds the article is never hidden.
        On pages without an article or main element, neither is a form or a named element that holds most of the text,
        and text outside of the article counts if the template doesn't fill its slot.
        """
        sizes, article = self.sizes(), self.article(fills)
        tagged = self.names[article] in ARTICLES
        holders, element = {0}, article
        while element:
            holders.add(element)
            element = self.parents[element]
        inside, hidden = [not article], [False]
        for i in range(1, len(self.names)):
            name, parent = self.names[i], self.parents[i]
            around = name in AROUND and not (name == "header" and tagged and inside[parent])
            named = name == "form" or not AROUND_NAMES.isdisjoint(self.labels[i].split()[1:])
            most = not tagged and 2 * sizes[i] > sizes[0]
            inside.append(inside[parent] and article > 0 or i == article or tagged and name == self.names[article])
            hidden.append(hidden[parent] or i not in holders and (around or named and not most))
        return [not h and (s or not tagged and slot not in (fills or ())) for s, h, slot in zip(inside, hidden, self.slots, strict=True)]


def _elements(html: str | None) -> Iterator[str]:
    """Labels of a page's elements in order; end tags say nothing new."""
    return (label for kind, _, label in _tokens(html or "") if kind == "open")


def _tag_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's number of every element."""
    for batch in batches:
        hosts, pages, tags, counts = [], [], [], []
        for host, page, html in zip(*(batch.column(c).to_pylist() for c in ("host", "page_key", "html")), strict=True):
            found = Counter(_elements(html))
            hosts += [host] * len(found)
            pages += [page] * len(found)
            tags += found.keys()
            counts += found.values()
        yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(tags, pa.string()), pa.array(counts, pa.int64())], ["host", "page_key", "tag", "n"])


def element_classes(pages: DataFrame) -> DataFrame:
    """Elements with equal occurrence vectors: ``host``, ``vector`` and the ``tags`` of each class of several.

    A vector is summed into one number, so those of a host of any size are compared without being gathered, and pages
    that are stored twice change no class.
    """
    counts = pages.mapInArrow(_tag_counts, "host string, page_key long, tag string, n long")
    found = F.sum(F.xxhash64("page_key", "n").cast("decimal(38,0)"))
    vectors = counts.groupBy("host", "tag").agg(found.alias("vector"), F.approx_count_distinct("page_key", 0.01).alias("pages"))
    classes = vectors.where(F.col("pages") >= LEAST_PAGES).groupBy("host", "vector").agg(F.array_sort(F.collect_list("tag")).alias("tags"))
    return classes.where(F.size("tags") > 1)


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every page and class, a hash of the order in which the class's elements follow each other, 0 if it changes."""
    for batch in batches:
        rows = []
        for host, html, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "classes")), strict=True):
            class_of = {tag: i for i, tags in enumerate(classes) for tag in tags}
            found = defaultdict(list)
            for tag in _elements(html):
                if tag in class_of:
                    found[class_of[tag]].append(tag)
            for i, tags in found.items():
                turn = tags[: len(classes[i])]
                same = tags == turn * (len(tags) // len(turn))
                rows.append((host, classes[i], _slot(1, " > ".join(turn)) if same else 0))
        columns = list(zip(*rows, strict=True)) or [()] * 3
        kinds = (pa.string(), pa.list_(pa.string()), pa.int64())
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "tags", "order"])


def host_tags(pages: DataFrame) -> DataFrame:
    """For each ``host``, the ``tags`` of its template: those of all classes whose elements keep one order on all pages."""
    classes = checkpointed(element_classes(pages)).groupBy("host").agg(F.collect_list("tags").alias("classes"))
    known = pages.select("host", "html").join(broadcast_if_small(classes, BROADCAST_BYTES), "host")
    orders = known.mapInArrow(_orders, "host string, tags array<string>, order long").groupBy("host", "tags")
    valid = orders.agg(F.min("order").alias("least"), F.max("order").alias("most")).where("least = most AND least != 0")
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tags")).alias("tags"))


def _slot_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and length of each page's text in every slot, and how much of it is in links."""
    for batch in batches:
        rows = []
        for host, html, tags in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "tags")), strict=True):
            page = Outline(html or "", frozenset(tags))
            linked, heading, texts = [False], [False], defaultdict(list)
            for name, parent in zip(page.names[1:], page.parents[1:], strict=True):
                heading.append(heading[parent] or name == "h1")  # often a link to the page itself
                linked.append((linked[parent] or name == "a") and not heading[-1])
            for element, text in page.texts:
                if text := " ".join(text.split()):
                    texts[page.slots[element]].append((text, linked[element]))
            whole = _slot(0, html or "")
            for slot, found in texts.items():
                rows.append((host, slot, whole, _slot(0, " ".join(t for t, _ in found)), sum(len(t) for t, _ in found), sum(len(t) for t, link in found if link)))
        columns = list(zip(*rows, strict=True)) or [()] * 6
        yield pa.record_batch([pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], ["host", "slot", "page", "text", "n_chars", "n_linked"])


def host_templates(pages: DataFrame) -> DataFrame:
    """For each ``host`` with enough pages, the ``tags`` of its template and the slots that the template ``fills``."""
    tags = checkpointed(host_tags(pages))
    known = pages.select("host", "html").join(broadcast_if_small(tags, BROADCAST_BYTES), "host")
    texts = known.mapInArrow(_slot_texts, "host string, slot long, page long, text long, n_chars long, n_linked long")
    ends = [f(c).alias(f"{n}_{c}") for c in ("page", "text") for n, f in (("least", F.min), ("most", F.max))]
    slots = texts.groupBy("host", "slot").agg(F.count("*").alias("pages"), *ends, F.sum("n_chars").alias("n_chars"), F.sum("n_linked").alias("n_linked"))
    # Copies of one page say nothing about what differs between pages.
    judged = (F.col("pages") >= LEAST_PAGES) & (F.col("least_page") != F.col("most_page"))
    filled = judged & ((F.col("least_text") == F.col("most_text")) | (3 * F.col("n_linked") > 2 * F.col("n_chars")))
    fills = slots.groupBy("host").agg(F.collect_list(F.when(filled, F.col("slot"))).alias("fills"), F.max(judged).alias("judged"))
    return tags.join(fills.where("judged").drop("judged"), "host")


def main_text(html: str, tags: frozenset[str] = frozenset(), fills: frozenset[int] | None = None) -> str:
    """Text of a page's article, given its host's template ``tags`` and the slots that the template ``fills``, if known."""
    page = Outline(html, tags)
    shown = page.shown(fills)
    return " ".join("".join(text if shown[element] else " " for element, text in page.texts).split())


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``page_id``, ``url`` and ``html``.

    Character references are decoded and white space becomes one space.  Null and empty pages have an
    empty text; pages without a host share one template; repeated rows give repeated results.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = checkpointed(host_templates(pages.select("host", F.xxhash64("html").alias("page_key"), "html")))

    @F.arrow_udf("string")
    def text(html: pa.Array, tags: pa.Array, fills: pa.Array) -> pa.Array:
        pages = zip(html.to_pylist(), tags.to_pylist(), fills.to_pylist(), strict=True)
        return pa.array([main_text(h or "", frozenset(t or ()), None if f is None else frozenset(f)) for h, t, f in pages], pa.string())

    return pages.join(broadcast_if_small(templates, BROADCAST_BYTES), "host", "left").select("page_id", "url", text("html", "tags", "fills").alias("text"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages, with its length."""
    return extract_text(table(spark, folder, "pages", "page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))
