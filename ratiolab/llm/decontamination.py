"""Find benchmark passages in training documents by winnowing.

Both sides keep the smallest hash of the word k-grams in every window of consecutive k-grams.  Two
texts that share ``span`` words share such a window, hence a fingerprint, so no shared span of that
length is missed.  Windows whose fingerprint is known are then compared as a whole, and neighbouring
hits extend to spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.hashing import BASE, LETTERS_AND_DIGITS, gram_hashes, mix, powers, sliding_min, text_blocks, utf8, word_hashes
from ratiolab.llm.tables import table

FILTER_BITS = 18
FOUND = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, item_ids: array<string>>"


class _Windows:
    """Windows of one length in words, with their fingerprints and the items that hold them."""

    def __init__(self, length: int, gram: int, items: list[tuple[int, np.ndarray]]):
        self.length, self.gram = length, min(gram, length)
        self.factors = powers(BASE, length)
        marks = [np.unique(self.fingerprints(h)) for _, h in items]
        self.marks = np.unique(np.concatenate(marks))
        self.maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.maybe[self.marks >> np.uint64(64 - FILTER_BITS)] = True
        hashes = np.concatenate([gram_hashes(h, length) for _, h in items])
        owners = np.concatenate([np.full(len(h) - length + 1, item) for item, h in items])
        pairs = np.unique(np.rec.fromarrays([hashes, owners], names="window,owner"))
        self.windows, self.first = np.unique(pairs.window, return_index=True)
        self.first, self.items = np.append(self.first, len(pairs)), np.ascontiguousarray(pairs.owner)

    def fingerprints(self, words: np.ndarray) -> np.ndarray:
        """For every window, the smallest hash of its k-grams."""
        return sliding_min(gram_hashes(words, self.gram), self.length - self.gram + 1)

    def hits(self, words: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known windows that lie within one text, and which windows they are."""
        if len(words) < self.length:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        marks = self.fingerprints(words)
        at = np.flatnonzero(self.maybe[marks >> np.uint64(64 - FILTER_BITS)])
        at = at[_is_in(marks[at], self.marks)[0] & (text_of[at] == text_of[at + self.length - 1])]
        whole = np.zeros(len(at), dtype=np.uint64)
        for i, factor in enumerate(self.factors):
            whole += words[at + i] * factor
        known, place = _is_in(mix(whole), self.windows)
        return at[known], place[known]


def _is_in(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[place] == values, place


class BenchmarkIndex:
    """Fingerprints and windows of a block of benchmark items."""

    def __init__(self, ids: list[str], texts: list[str], span: int, gram: int):
        words, counts = word_hashes(*utf8(pa.array(texts, pa.string())), LETTERS_AND_DIGITS)
        ends = np.cumsum(counts)
        by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (end, n) in enumerate(zip(ends, counts, strict=True)):
            if n:
                by_length.setdefault(min(int(n), span), []).append((item, words[0][end - n : end]))
        self.ids = np.array(ids, dtype=object)
        self.parts = [_Windows(length, gram, items) for length, items in sorted(by_length.items())]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
        """For every text: its number of words, the spans of hit words, and the ids of items it holds."""
        (words,), counts = word_hashes(*utf8(texts), LETTERS_AND_DIGITS)
        text_of = np.repeat(np.arange(len(counts)), counts)
        change = np.zeros(len(words) + 1, dtype=np.int64)
        items: list[set[str]] = [set() for _ in counts]
        for part in self.parts:
            at, window = part.hits(words, text_of)
            np.add.at(change, at, 1)
            np.add.at(change, at + part.length, -1)
            for text, w in {*zip(text_of[at].tolist(), window.tolist(), strict=True)}:
                items[text].update(self.ids[part.items[part.first[w] : part.first[w + 1]]])
        hit = np.cumsum(change[:-1]) > 0
        begins = np.cumsum(counts) - counts
        spans: list[list[tuple[int, int]]] = [[] for _ in counts]
        if hit.any():
            edge = np.ones(len(hit), dtype=bool)
            edge[1:] = (hit[1:] != hit[:-1]) | (text_of[1:] != text_of[:-1])
            runs = np.flatnonzero(edge)
            for first, last in zip(runs, np.append(runs[1:], len(hit)), strict=True):
                if hit[first]:
                    text = text_of[first]
                    spans[text].append((int(first - begins[text]), int(last - begins[text])))
        yield from zip(counts.tolist(), spans, items, strict=True)


def _indexes(benchmark: DataFrame, item_id: str, text: str, span: int, gram: int, block_bytes: int) -> Iterator[BenchmarkIndex]:
    """The items in blocks of bounded size."""
    ids: list[str] = []
    texts: list[str] = []
    size = 0
    for row in benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")), F.col(text)).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1] or "")
        size += len(texts[-1])
        if size >= block_bytes:
            yield BenchmarkIndex(ids, texts, span, gram)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkIndex(ids, texts, span, gram)


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _search_column(index: Broadcast):
    """A column function that looks for one block of items and adds to what earlier blocks found."""

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out, row = [], 0
        for block in text_blocks(pa.record_batch([texts], ["text"]), "text"):
            for n_words, spans, items in index.value.search(block.column(0)):
                before = earlier[row].as_py()
                if before:
                    spans = _union(spans + [(s["first"], s["last"]) for s in before["spans"]])
                    items = items | {*before["item_ids"]}
                out.append({"n_words": n_words, "spans": [{"first": a, "last": b} for a, b in spans], "item_ids": sorted(items)})
                row += 1
        return pa.array(out, type=FOUND_TYPE)

    return search


_SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(_SPAN)), ("item_ids", pa.list_(pa.string()))])


def find_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "found",
    span: int = 13,
    gram: int = 6,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Add column ``into`` to ``docs``: number of words, spans of words shared with the benchmark, item ids.

    Words are runs of letters, digits and characters beyond ASCII, in lower case (A-Z).  A span is hit
    when ``span`` consecutive words of an item occur there; an item of fewer words, but not none, must
    occur whole.  The benchmark is used in blocks of ``block_bytes`` of text, so its size is free; documents never
    move between tasks.  Null and empty texts have no words and no hits, repeated rows get equal results,
    an empty benchmark finds nothing, a null item id counts as an empty one.  A column of ``docs`` that is already named ``into``
    is replaced.
    """
    context = docs.sparkSession.sparkContext
    indexes = _indexes(benchmark, item_id, item_text, span, gram, block_bytes)
    first = next(indexes, None) or BenchmarkIndex([], [], span, gram)
    source = F.col(text)
    docs = docs.withColumn(into, _search_column(context.broadcast(first))(source, F.lit(None).cast(FOUND)))
    for index in indexes:
        docs = docs.withColumn(into, _search_column(context.broadcast(index))(source, F.col(into)))
    return docs


def is_contaminated(found: str = "found") -> F.Column:
    """At least a twentieth of a document's words, and not none, come from the benchmark."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= F.col(f"{found}.n_words"))


def hit_words(found: str = "found") -> F.Column:
    return F.aggregate(F.col(f"{found}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of it comes from benchmark items, and a digest of which."""
    docs = find_benchmark(table(spark, folder, "documents", "doc_id", "text"), table(spark, folder, "benchmark", "item_id", "text"))
    return docs.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("found.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("found.item_ids"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
