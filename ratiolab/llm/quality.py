"""Score documents for quality with gradient-boosted trees over statistics of their texts.

A text's statistics are shares and ratios that hardly depend on its length: of capitals, digits, symbols, repeated
words and lines, and so on.  Trees are grown on histograms of binned statistics, and kept as flat arrays, so that
a block of documents walks down all trees with a few array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.hashing import NOT_SPACE, byte_class, text_blocks, utf8, word_hashes
from ratiolab.llm.tables import table

KEEP_FROM = 0.3
BINS = 64
CAPITALS = byte_class(bytes(range(65, 91)))
CONTINUED = byte_class(bytes(range(128, 192)))  # bytes within a character
# Shares of a text's characters.
KINDS = {
    "capitals": CAPITALS,
    "digits": byte_class(b"0123456789"),
    "spaces": ~NOT_SPACE,
    "line_ends": byte_class(b"\n"),
    "stops": byte_class(b".,;:"),
    "calls": byte_class(b"!?"),
    "brackets": byte_class(b"'\"()[]-"),
    "symbols": byte_class(b"#$%&*|"),
    "markup": byte_class(b"<>{}\\/_=+@^~`"),
    "controls": byte_class(bytes([*range(0, 9), *range(14, 32), 127])),
    "beyond_ascii": byte_class(bytes(range(192, 256))),
}
STATISTICS = (
    *KINDS, "repeated_characters", "shouting", "words", "word_length", "vocabulary", "most_frequent_word", "doubled_words",
    "words_again_after_one", "repeated_pairs", "line_length", "repeated_lines",
)


def _distinct(keys: np.ndarray, text_of: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct keys of every text, and how often its most frequent one occurs."""
    order = np.lexsort((keys, text_of))
    keys, text_of = keys[order], text_of[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (text_of[1:] != text_of[:-1])
    firsts = np.flatnonzero(new)
    most = np.zeros(n, dtype=np.int64)
    np.maximum.at(most, text_of[firsts], np.diff(np.append(firsts, len(keys))))
    return np.bincount(text_of[firsts], minlength=n), most


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for every whole text; those of null and empty texts are 0."""
    data, offsets = utf8(texts)
    n = len(texts)
    of_bytes = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:], strict=True)])
    characters = np.maximum(of_bytes @ ~CONTINUED, 1)

    def share_of_next(found: np.ndarray) -> np.ndarray:
        """Characters for which the next one is ``found``, which may not belong to another text."""
        places = np.flatnonzero(found) + 1
        text_of = np.searchsorted(offsets, places, side="right") - 1
        return np.bincount(text_of[places != offsets[text_of]], minlength=n) / characters

    hashes, counts = word_hashes(data, offsets, NOT_SPACE)
    words, text_of, some = hashes[0], np.repeat(np.arange(n), counts), np.maximum(counts, 1)
    distinct, most = _distinct(words, text_of, n)

    def again_after(step: int) -> np.ndarray:
        return np.bincount(text_of[step:][(text_of[step:] == text_of[:-step]) & (words[step:] == words[:-step])], minlength=n) / some

    within = text_of[1:] == text_of[:-1]
    distinct_pairs, _ = _distinct((words[1:] * np.uint64(3) + words[:-1])[within], text_of[1:][within], n)
    lines, n_lines = word_hashes(data, offsets, np.arange(256) != ord("\n"))
    distinct_lines, _ = _distinct(lines[0], np.repeat(np.arange(n), n_lines), n)
    columns = [
        *[of_bytes @ members / characters for members in KINDS.values()],
        share_of_next((data[1:] == data[:-1]) & ~CONTINUED[data[1:]]),
        share_of_next(CAPITALS[data[1:]] & CAPITALS[data[:-1]]),
        np.log1p(counts),
        of_bytes @ (NOT_SPACE & ~CONTINUED) / some,
        distinct / np.sqrt(some),
        most / some,
        again_after(1),
        again_after(2),
        1 - (distinct_pairs + 1) / (np.maximum(counts - 1, 0) + 1),
        counts / np.maximum(n_lines, 1),
        1 - (distinct_lines + 1) / (n_lines + 1),
    ]
    return np.stack(columns, axis=1)


@dataclass
class BoostedTrees:
    """Trees of one depth as flat arrays: node ``i`` of a tree leads to ``2 i + 1`` and ``2 i + 2``, then to leaves.

    A row goes right where its statistic exceeds the node's limit.  Nodes that don't split have an infinite limit.
    """

    start: float
    statistic: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log odds of label 1 for rows of statistics."""
        trees, n_nodes = np.arange(len(self.leaf)), self.limit.shape[1]
        node = np.zeros((len(x), len(trees)), dtype=np.int64)
        rows = np.arange(len(x))[:, None]
        while len(trees) and node[0, 0] < n_nodes:
            node = 2 * node + 1 + (x[rows, self.statistic[trees, node]] > self.limit[trees, node])
        return self.start + self.leaf[trees, node - n_nodes].sum(1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for every text."""
        return 1 / (1 + np.exp(-np.clip(self.margins(text_statistics(texts)), -30, 30)))


def _best_splits(gradient: np.ndarray, curvature: np.ndarray, penalty: float, least: float) -> tuple[np.ndarray, ...]:
    """For histograms of (node, statistic, bin), the split of each node that lowers the loss most, and its gain."""
    left_g, left_h = gradient.cumsum(2)[:, :, :-1], curvature.cumsum(2)[:, :, :-1]
    all_g, all_h = gradient[:, :1].sum(2)[:, :, None], curvature[:, :1].sum(2)[:, :, None]
    gain = left_g**2 / (left_h + penalty) + (all_g - left_g) ** 2 / (all_h - left_h + penalty) - all_g**2 / (all_h + penalty)
    gain[(left_h < least) | (all_h - left_h < least)] = 0
    gain = gain.reshape(len(gain), -1)
    best = gain.argmax(1)
    return best // (BINS - 1), best % (BINS - 1), gain[np.arange(len(gain)), best]


def grow(x: np.ndarray, label: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1, penalty: float = 1.0, least: float = 1.0) -> BoostedTrees:
    """Boost the log loss over rows of statistics; splits leave at least ``least`` of curvature on either side."""
    n, n_columns = x.shape
    n_nodes = (1 << depth) - 1
    start = float(np.log((label.sum() + 0.5) / (n - label.sum() + 0.5)))
    out = BoostedTrees(start, np.zeros((trees, n_nodes), dtype=np.int64), np.full((trees, n_nodes), np.inf), np.zeros((trees, n_nodes + 1)))
    if not n:
        return out
    limits = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
    places = np.stack([np.searchsorted(limits[i], x[:, i], side="left") + i * BINS for i in range(n_columns)], axis=1)
    margin = np.full(n, start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        gradient, curvature = chance - label, chance * (1 - chance)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            cells = ((node - first)[:, None] * (n_columns * BINS) + places).ravel()
            histograms = [
                np.bincount(cells, np.repeat(w, n_columns), width * n_columns * BINS).reshape(width, n_columns, BINS) for w in (gradient, curvature)
            ]
            column, cut, gain = _best_splits(*histograms, penalty, least)
            split = gain > 1e-9
            out.statistic[tree, first : first + width] = column
            out.limit[tree, first : first + width][split] = limits[column, cut][split]
            node = 2 * node + 1 + (x[np.arange(n), out.statistic[tree, node]] > out.limit[tree, node])
        leaf = node - n_nodes
        out.leaf[tree] = -rate * np.bincount(leaf, gradient, n_nodes + 1) / (np.bincount(leaf, curvature, n_nodes + 1) + penalty)
        margin += out.leaf[tree, leaf]
    return out


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, "text"):
            flat = pa.array(text_statistics(block.column("text")).ravel())
            offsets = np.arange(block.num_rows + 1, dtype=np.int32) * len(STATISTICS)
            yield pa.record_batch([pa.ListArray.from_arrays(offsets, flat), block.column("label")], ["statistics", "label"])


def train(labelled: DataFrame) -> BoostedTrees:
    """Fit trees to columns ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    The driver gets their statistics, never texts.  Rows with neither label are left out; without any rows every
    score is 0.5.
    """
    rows = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    found = rows.mapInArrow(_statistics_of, "statistics array<double>, label int").toArrow()
    x = found["statistics"].combine_chunks().flatten().to_numpy() if found.num_rows else np.zeros(0)
    label = found["label"].to_numpy() if found.num_rows else np.zeros(0)
    x = x.reshape(-1, len(STATISTICS))
    order = np.lexsort((label, *x.T))  # the trees don't depend on the order in which tasks end
    return grow(x[order], label[order])


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> BoostedTrees:
    """Fit trees to about ``max_rows`` labelled documents at most, chosen by a hash of their ids.

    The bound covers only the rows that labels are learned from; every document is scored.  Of a document
    with several labels the highest counts.
    """
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~_held_out())
    known = known.groupBy("doc_id").agg(F.max("quality").alias("label"))
    share = max_rows / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    return train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"))


def quality(trees: BoostedTrees, spark: SparkSession, text: str = "text") -> Column:
    """Score of each row's whole text between 0 and 1; null and empty texts get the score of empty statistics."""
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = [shared.value.scores(b.column(0)) for b in text_blocks(pa.record_batch([texts], ["text"]), "text")]
        return pa.array(np.concatenate(blocks) if blocks else np.zeros(0))

    return score(F.col(text))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the labelled ones."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    trees = train_on_labels(docs, table(spark, folder, "labels", "doc_id", "quality"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), quality(trees, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))
