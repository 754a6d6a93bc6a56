"""Pack tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared lengths).
Pieces are placed from the longest to the shortest, each into the open sequence that fits best under
every capacity.  Equal lengths are interchangeable, so the driver packs the histogram of lengths, which
has at most ``tokens`` rows however large the corpus is, and tasks then look up each piece's place.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratiolab.llm.encoding import shared_encoder, tokenizer_file
from ratiolab.llm.tables import checkpointed, small_or_shuffled, table

PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids_crc32: bigint>>"
PIECES_TYPE = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))
ROWS_PER_SALT = 100_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how much each of the three counts when sequences are compared."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.0, 0.0)
    rule: str = "residual norm"  # or "dot product"


def pack_lengths(histogram: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Places of all pieces as runs of equal length, in rows of
    (length, rank of the run's first piece, first sequence, pieces per sequence, offset in the sequence).
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.int64)
    weights = np.array(capacity.weights)
    left = np.zeros((0, 3), dtype=np.int64)  # what the sequences of each run still hold
    runs = np.zeros((0, 2), dtype=np.int64)  # first sequence of the run, number of sequences
    used, places = 0, []
    for length in sorted(histogram, reverse=True):
        need, rank, count = np.array([length, 1, length * length]), 0, histogram[length]
        if (need > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while count:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                if capacity.rule == "dot product":
                    score = -((left[fits] / full) * (need / full) * weights).sum(1)
                else:
                    score = (weights * ((left[fits] - need) / full) ** 2).sum(1)
                run = fits[score.argmin()]
                room, (first, n) = left[run], runs[run]
                left, runs = np.delete(left, run, 0), np.delete(runs, run, 0)
            else:
                room, first = full, used
                each = 1 if capacity.rule == "dot product" else int((full // need).min())
                n = -(-count // each)
                used += n
            each = 1 if capacity.rule == "dot product" else int((room // need).min())
            filled = min(n, count // each)
            rest = min(count - filled * each, each) if filled < n else 0
            new_left, new_runs = [], []
            for sequences, pieces in ((filled, each), (1, rest)):
                if sequences and pieces:
                    places.append((length, rank, first, pieces, full[0] - room[0]))
                    new_left.append(room - pieces * need)
                    new_runs.append((first, sequences))
                    first, n = first + sequences, n - sequences
                    rank, count = rank + sequences * pieces, count - sequences * pieces
            if n:
                new_left.append(room)
                new_runs.append((first, n))
            left, runs = np.vstack([left, *new_left]), np.vstack([runs, *new_runs])
    return np.array(places, dtype=np.int64).reshape(-1, 5)


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 in column ``rank``, splitting frequent lengths over tasks."""
    salts = max(1, pieces.count() // ROWS_PER_SALT)
    columns = pieces.columns
    pieces = pieces.withColumn("salt", F.pmod(F.xxhash64(*columns), F.lit(salts)))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = pieces.groupBy("length", "salt").count()
    starts = counts.select("length", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy(*columns))
    ranked = pieces.withColumn("within", within - 1).join(small_or_shuffled(checkpointed(starts), 64), ["length", "salt"])
    return ranked.select(*columns, (F.col("first") + F.col("within")).alias("rank"))


def pack(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table with a column ``length`` of at least 1.

    Pieces of a sequence follow each other without gaps from offset 0.  Repeated rows are packed each.
    An empty table gives an empty result; other columns are kept.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = pack_lengths(histogram, capacity)
    # One sorted key for length and rank; counts stay far below 2**48.
    keys = places[:, 0] << 48 | places[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((keys[np.argsort(keys)], places[np.argsort(keys)]))

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, places = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        _, first_rank, sequence, each, offset = places[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        after = rank - first_rank
        return pa.StructArray.from_arrays([pa.array(sequence + after // each), pa.array(offset + after % each * length)], ["sequence_id", "offset"])

    columns = pieces.columns
    placed = _ranked(pieces).withColumn("place", place("length", "rank"))
    return placed.select(*columns, "place.sequence_id", "place.offset")


def token_pieces(text: str, tokenizer: str, end_id: int, longest: int) -> F.Column:
    """Each text's ids and the end id, cut into pieces of ``longest`` tokens; the last may be shorter."""

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        end = end_id.to_bytes(4, "little")
        encoder, out = shared_encoder(tokenizer), []
        for text in texts:
            ids = encoder.encode_batch([text.as_py()])[0] + end
            raw = [ids[first : first + 4 * longest] for first in range(0, len(ids), 4 * longest)]
            out.append([{"piece": i, "start": i * longest, "length": len(r) // 4, "ids_crc32": zlib.crc32(r)} for i, r in enumerate(raw)])
        return pa.array(out, PIECES_TYPE)

    return cut(F.col(text))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, capacity: Capacity = Capacity()) -> DataFrame:
    """Encode, cut and pack ``doc_id`` and ``text`` of ``docs``: one row per piece.  A null text is empty."""
    pieces = docs.select("doc_id", F.explode(token_pieces("text", tokenizer_file(tokenizer), end_id, capacity.tokens)).alias("p"))
    return pack(checkpointed(pieces.select("doc_id", "p.*")), capacity)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(table(spark, folder, "documents", "doc_id", "text"))
