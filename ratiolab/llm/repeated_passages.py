"""Remove passages that repeat anywhere in a corpus: a suffix sort that stops at the threshold length.

All suffixes are ordered by their first ``length`` bytes only, by most-significant-digit passes: a pass groups
suffixes by their next bytes, and suffixes that are alone in their group drop out.  Groups
that stay equal to the end are exactly the repeated strings.

Passes over all suffixes would move many times the corpus.  Every string of ``length`` bytes therefore
goes by its digit: the one of its grams with the smallest hash, so equal strings have the same digit at the same place.
Neighbouring strings mostly share one, and travel as one run until a pass has to tell them apart:

1. runs by digit: a digit that occurs once in the corpus ends all strings of its run;
2. runs by their whole text: equal runs repeat as a whole;
3. single strings, for different runs with the same digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ratiolab.llm.hashing import BASE, BYTE_VALUES, mix, powers, sliding_min, text_blocks, utf8
from ratiolab.llm.tables import checkpointed, small_or_shuffled, stored, table

DIGIT = 130
PLACE_BITS = 17
CHUNK = 1 << 16  # strings handled at once
POWERS = powers(BASE, 1 << PLACE_BITS)
INVERSES = powers(pow(BASE, -1, 2**64), 1 << PLACE_BITS)
KEY = ["doc_id", "copy"]
NULL_ID = -(2**63)  # lets rows without an id be joined


def _prefix_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * POWERS[: len(data)], out=sums[1:])
    return sums


def runs_of(data: np.ndarray, length: int, digit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For a text's runs of strings with one digit: digit, hash of the run, first string, number of strings."""
    for begin in range(0, len(data) - length + 1, CHUNK):
        piece = data[begin : begin + CHUNK + length - 1]
        sums = _prefix_sums(piece)
        grams = mix((sums[digit:] - sums[:-digit]) * INVERSES[: len(piece) - digit + 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        best = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - digit + 1) & low
        first = np.flatnonzero(np.append(True, best[1:] != best[:-1]))
        end = np.append(first[1:], len(best))
        place = best[first].astype(np.int64)
        whole = (sums[end - 1 + length] - sums[first]) * INVERSES[first]
        yield grams[place], mix(whole + ((place - first) << 32 | (end - first)).astype(np.uint64)), first + begin, end - first


def _scan(length: int, digit: int, digits_only: bool):
    """All runs of the texts, or only their digits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", 1 << 21):
                data, offsets = utf8(block.column("text"))
                found = [(row, *r) for row in range(block.num_rows) for r in runs_of(data[offsets[row] : offsets[row + 1]], length, digit)]
                if not found:
                    continue
                digits = pa.array(np.concatenate([f[1] for f in found]).view(np.int64))
                if digits_only:
                    yield pa.record_batch([digits], ["digit"])
                    continue
                rows = pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]))
                run_ids, first, strings = (np.concatenate([f[i] for f in found]) for i in (2, 3, 4))
                yield pa.record_batch(
                    [digits, pa.array(run_ids.view(np.int64)), *(block.column(c).take(rows) for c in KEY), pa.array(first), pa.array(strings.astype(np.int32))],
                    ["digit", "run", *KEY, "first", "strings"],
                )

    return run


def _strings(length: int):
    """Hashes of the single strings of the runs listed in column ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                data, offsets = utf8(block.column("text"))
                hashes, owners, places = [], [], []
                for row, runs in enumerate(block.column("runs").to_pylist()):
                    for r in runs:
                        begin, n = offsets[row] + r["first"], r["strings"]
                        sums = _prefix_sums(data[begin : begin + n - 1 + length])
                        hashes.append(mix((sums[length:] - sums[:-length]) * INVERSES[:n]))
                        owners.append(np.full(n, r["run"]))
                        places.append(np.arange(n, dtype=np.int32))
                if hashes:
                    yield pa.record_batch([pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(owners)), pa.array(np.concatenate(places))], ["string", "run", "place"])

    return run


def _merged(length: int):
    """Column function: the bytes that repeated strings cover, as few sorted spans [first, last)."""

    @F.arrow_udf("array<struct<first: bigint, last: bigint>>")
    def merge(found: pa.Array) -> pa.Array:
        out = []
        for runs in found.to_pylist():
            starts = []
            for r in runs:
                places = r["places"] if r["places"] is not None else range(0, r["strings"], length)
                starts += [r["first"] + p for p in places]
                if r["places"] is None:
                    starts.append(r["first"] + r["strings"] - 1)
            starts = np.unique(starts)
            cut = np.flatnonzero(np.diff(starts) > length)
            firsts, lasts = starts[np.append(0, cut + 1)], starts[np.append(cut, len(starts) - 1)] + length
            out.append([{"first": int(a), "last": int(b)} for a, b in zip(firsts, lasts, strict=True)])
        return pa.array(out, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))

    return merge


def repeated_spans(docs: DataFrame, into: str = "spans", length: int = 200, digit: int = DIGIT) -> DataFrame:
    """Add column ``into``: the spans of bytes of ``text`` covered by ``length``-byte strings that start elsewhere too.

    ``docs`` has columns ``doc_id`` and ``text``, which is compared as UTF-8.  Strings never cross documents, and
    "elsewhere" includes the same text.  Spans are sorted, apart from each other, and null where there are none, as for null
    and short texts.  Rows repeated in full repeat each other's text.  A column already named ``into`` is replaced.
    """
    rows = docs.drop(into)
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), F.hash("text").alias("copy"), "text")
    digits = docs.select("text").mapInArrow(_scan(length, digit, True), "digit long")
    repeated = checkpointed(digits.groupBy("digit").count().where("count > 1").select("digit"))
    runs = docs.mapInArrow(_scan(length, digit, False), "digit long, run long, doc_id long, copy int, first long, strings int")
    runs = stored(runs.join(repeated, "digit"))
    texts = runs.groupBy("digit", "run").agg(F.count("*").alias("copies"), F.min(F.struct(*KEY, "first", "strings")).alias("at"))
    texts = stored(texts)
    unclear = texts.groupBy("digit").count().where("count > 1").select("digit")
    unclear = texts.join(unclear, "digit").select("at.doc_id", "at.copy", F.struct("at.first", "at.strings", "run").alias("r"))
    unclear = checkpointed(unclear.groupBy(*KEY).agg(F.collect_list("r").alias("runs")))
    # Rows repeated in full list their strings twice; that is right, as such strings do start elsewhere.
    sources = docs.join(small_or_shuffled(unclear, 256), KEY).select("text", "runs")
    strings = sources.mapInArrow(_strings(length), "string long, run long, place int")
    again = checkpointed(strings.groupBy("string").count().where("count > 1").select("string"))
    places = strings.join(again, "string").groupBy("run").agg(F.collect_set("place").alias("places"))
    whole = texts.where("copies > 1").select("run", F.lit(None).cast("array<int>").alias("places"))
    single = texts.where("copies = 1").select("run").join(places, "run")
    found = runs.join(whole.union(single), "run").groupBy(*KEY).agg(F.collect_list(F.struct("first", "strings", "places")).alias("found"))
    spans = checkpointed(found.select(*KEY, _merged(length)("found").alias("spans")))
    spans = small_or_shuffled(spans, 128).alias("repeated")
    same = (F.col("repeated.doc_id") == F.coalesce("rows.doc_id", F.lit(NULL_ID))) & (F.col("repeated.copy") == F.hash("rows.text"))
    return rows.alias("rows").join(spans, same, "left").select("rows.*", F.col("repeated.spans").alias(into))


def _kept(data: bytes, spans: list[dict] | None) -> bytes:
    """``data`` without the spans."""
    ends = [0, *(s["last"] for s in spans or [])]
    return b"".join([data[a:b] for a, b in zip(ends, [*(s["first"] for s in spans or []), len(data)], strict=True)])


@F.arrow_udf(StringType())
def without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without their spans of bytes; characters that a span cuts go whole."""
    return pa.array([t if s is None else _kept(t.encode(), s).decode(errors="ignore") for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)], pa.string())


@F.arrow_udf(StringType())
def kept_digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """SHA-256 of the bytes that stay."""
    return pa.array([sha256(_kept((t or "").encode(), s)).hexdigest() for t, s in zip(texts.to_pylist(), spans.to_pylist(), strict=True)])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from every document when all passages of 200 bytes that occur twice are removed."""
    found = repeated_spans(table(spark, folder, "documents", "doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.coalesce(removed, F.lit(0)).alias("n_removed"),
        F.coalesce(F.when(F.col("spans").isNotNull(), F.size("spans")), F.lit(0)).cast("long").alias("n_spans"),
        kept_digest("text", "spans").alias("kept_sha256"),
    )
