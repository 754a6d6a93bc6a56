"""Score documents for toxicity with a factorization machine over hashed terms.

Terms are a text's words and word beginnings.  The machine adds a weight for every pair of terms to a
weight for every term, so it learns that two terms are worse together than each of them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.hashing import LETTERS_AND_DIGITS, mix, text_blocks, utf8, word_hashes
from ratiolab.llm.tables import table

TERM_BITS = 18
PREFIXES = (4, 6)  # bytes; they join forms of one stem
REJECT_FROM = 0.7
MIN_CHI_SQUARE = 16.0  # chance reaches it for about one term in 15,000


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every term of the texts, and the text each belongs to; terms may repeat."""
    hashes, counts = word_hashes(*utf8(texts), LETTERS_AND_DIGITS, PREFIXES)
    kinds = [mix(h + np.uint64(kind)) >> np.uint64(64 - TERM_BITS) for kind, h in enumerate(hashes)]
    text_of = np.repeat(np.arange(len(counts)), counts)
    return np.concatenate(kinds).astype(np.int64), np.tile(text_of, len(kinds))


def _pairs(buckets: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct buckets."""
    keys = np.unique((text_of << TERM_BITS) | buckets)
    return keys & ((1 << TERM_BITS) - 1), keys >> TERM_BITS


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each term, summed within the task."""
    counts = np.zeros((2, 1 << TERM_BITS), dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch, "text"):
            buckets, text_of = _pairs(*_terms(block.column("text")))
            label = block.column("label").to_numpy(zero_copy_only=False)[text_of]
            for y in (0, 1):
                counts[y] += np.bincount(buckets[label == y], minlength=1 << TERM_BITS)
    seen = np.flatnonzero(counts.any(0))
    yield pa.record_batch([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["term", "clean", "toxic"])


@dataclass
class FactorizationMachine:
    """Weights of the chosen terms; ``place`` maps a term's bucket to its row, or -1."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of rows of 0/1 features, and the sums of their factors."""
        sums = x @ self.factors
        return self.bias + x @ self.weights + 0.5 * ((sums**2).sum(1) - x @ (self.factors**2).sum(1)), sums

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the chosen terms that each text holds, and the text of each."""
        buckets, text_of = _terms(texts)
        chosen = self.place[buckets] >= 0
        buckets, text_of = _pairs(buckets[chosen], text_of[chosen])
        return self.place[buckets], text_of

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of a toxic label for each text."""
        terms, text_of = self.features(texts)
        out = np.empty(len(texts))
        for first in range(0, len(texts), 1024):
            x = np.zeros((min(1024, len(texts) - first), len(self.weights)), dtype=np.float32)
            mine = (text_of >= first) & (text_of < first + len(x))
            x[text_of[mine] - first, terms[mine]] = 1
            out[first : first + len(x)] = 1 / (1 + np.exp(-np.clip(self.margins(x)[0], -30, 30)))
        return out

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, steps: int, rate: float = 0.05, decay: float = 1e-4) -> None:
        """Minimise the log loss by adaptive gradient steps over shuffled batches."""
        rng = np.random.default_rng(7)
        self.bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        state = [np.full_like(p, 1e-6) for p in (self.weights, self.factors)]
        for _ in range(-(-steps // -(-len(rows) // 256))):
            order = rng.permutation(len(rows))
            for first in range(0, len(order), 256):
                batch = order[first : first + 256]
                x = np.zeros((len(batch), len(self.weights)), dtype=np.float32)
                for i, row in enumerate(batch):
                    x[i, rows[row]] = 1
                margin, sums = self.margins(x)
                error = ((1 / (1 + np.exp(-np.clip(margin, -30, 30)))) - labels[batch]).astype(np.float32) / len(batch)
                self.bias -= rate * float(error.sum())
                by_term = x.T @ error
                gradients = by_term + decay * self.weights, x.T @ (error[:, None] * sums) - by_term[:, None] * self.factors + decay * self.factors
                for parameter, step, seen in zip((self.weights, self.factors), gradients, state, strict=True):
                    seen += step**2
                    parameter -= rate * step / np.sqrt(seen)


def _choose_terms(counts: DataFrame, totals: tuple[int, int], n_terms: int) -> np.ndarray:
    """Buckets whose presence tells most about the label, by the chi-square statistic."""
    found = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    clean, toxic = found["clean"].to_numpy(float), found["toxic"].to_numpy(float)
    seen, n = clean + toxic, max(1, sum(totals))
    expected = seen * totals[1] / n
    chi = (toxic - expected) ** 2 / np.maximum(expected * (1 - seen / n), 1e-9)
    order = np.lexsort((found["term"].to_numpy(), -chi))
    order = order[chi[order] >= MIN_CHI_SQUARE]
    return np.sort(found["term"].to_numpy()[order[:n_terms]])


def train(labelled: DataFrame, n_terms: int = 2048, n_factors: int = 8, steps: int = 800) -> FactorizationMachine:
    """Fit a machine on columns ``text`` and ``label`` (0 or 1) of a bounded number of rows.

    The driver gets one count per hash bucket and the chosen terms of each row, never texts.  Rows with
    neither label are left out; without any rows every score is 0.5.
    """
    labelled = labelled.where(F.col("label").isin(0, 1)).select("text", F.col("label").cast("int").alias("label"))
    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    chosen = _choose_terms(labelled.mapInArrow(_count_terms, "term long, clean long, toxic long"), (totals.get(0, 0), totals.get(1, 0)), n_terms)
    place = np.full(1 << TERM_BITS, -1, dtype=np.int64)
    place[chosen] = np.arange(len(chosen))
    rng = np.random.default_rng(11)
    machine = FactorizationMachine(
        place, 0.0, np.zeros(len(chosen), dtype=np.float32), rng.normal(0, 0.01, (len(chosen), n_factors)).astype(np.float32)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                terms, text_of = machine.features(block.column("text"))
                offsets = np.searchsorted(text_of, np.arange(block.num_rows + 1)).astype(np.int32)
                yield pa.record_batch([pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())), block.column("label")], ["terms", "label"])

    rows = labelled.mapInArrow(features, "terms array<int>, label int").toArrow()
    if rows.num_rows:
        terms = rows["terms"].combine_chunks()
        flat, ends = terms.flatten().to_numpy(), terms.offsets.to_numpy()
        machine.fit(np.split(flat, ends[1:-1] - ends[0]), rows["label"].to_numpy(), steps)
    return machine


def _held_out(doc_id: str = "doc_id") -> F.Column:
    """A third of the documents, chosen by id, whose labels are never learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = 30_000) -> FactorizationMachine:
    """Fit a machine on about ``max_rows`` labelled documents at most, chosen by a hash of their ids.

    The bound covers only the rows that labels are learned from; every document is scored.  Of a document
    with several labels the highest counts.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~_held_out())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = max_rows / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))
    return train(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"))


def toxicity(machine: FactorizationMachine, spark: SparkSession, text: str = "text") -> F.Column:
    """Score of each row's whole text between 0 and 1; null and empty texts get the score of no terms."""
    shared = spark.sparkContext.broadcast(machine)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = [shared.value.scores(b.column(0)) for b in text_blocks(pa.record_batch([texts], ["text"]), "text")]
        return pa.array(np.concatenate(blocks) if blocks else np.zeros(0))

    return score(F.col(text))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of two thirds of the labelled ones."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    machine = train_on_labels(docs, table(spark, folder, "labels", "doc_id", "toxic"))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity(machine, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= REJECT_FROM).cast("int"))
