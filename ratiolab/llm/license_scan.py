"""Find licence notices in documents by MinHash over overlapping text windows.

A window slides over every document, as long as the notice that it looks for.  The smallest hashes of its shingles are the
coordinates of its sketch, and each coordinate is a band of its own: a window that shares any with a notice is a candidate.
With 12 bands, a window that holds four fifths of a notice's shingles is missed once in 500,000.  Candidates are verified by
exact containment, and a short notice's version numbers must all be there.  Of related licences that match the same place,
the one that explains most of its words is reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.hashing import BASE, LETTERS_AND_DIGITS, gram_hashes, mix, sliding_min, text_blocks, utf8, word_hashes
from ratiolab.llm.tables import table



def _known() -> dict[str, str | tuple[str, ...]]:
    """Usual short notices and full licence texts by SPDX-style name, from the folder ``licenses``."""
    folder, known = Path(__file__).with_name("licenses"), defaultdict(list)
    for line in (folder / "notices.tsv").read_text("utf-8").splitlines():
        name, notice = line.split("\t")
        known[name].append(notice)
    for path in sorted(folder.glob("*.txt")):
        known[path.stem].append(path.read_text("utf-8"))
    return {name: texts[0] if len(texts) == 1 else tuple(texts) for name, texts in known.items()}


NOTICES = _known()
SHINGLE = 5
BANDS = 12
# Longer notices differ between versions in more than a number.
SHORT_WORDS = 60
FOUND = "doc_id long, license string, first_word long, n_words long, containment double"


def _band(grams: np.ndarray, band: int) -> np.ndarray:
    return mix(grams ^ np.uint64((band + 1) * BASE % 2**64))


class Notice:
    """Shingles and sketch of one notice; notices of fewer words than a shingle are one shingle."""

    def __init__(self, name: str, text: str, shingle: int):
        (words,), _ = word_hashes(*utf8(pa.array([text])), LETTERS_AND_DIGITS)
        if not len(words):
            raise ValueError(f"notice {name} has no words")
        self.name, self.n_words, self.shingle = name, len(words), min(shingle, len(words))
        grams = gram_hashes(words, self.shingle)
        self.width, self.grams = len(grams), np.unique(grams)
        self.sketch = [_band(self.grams, b).min() for b in range(BANDS)]
        # Every number with the word before it.
        numbers = [i for i, word in enumerate(re.findall("[a-z0-9]+", text.lower())) if i and re.fullmatch(r"v?\d+", word)]
        self.versions = gram_hashes(words, 2)[np.array(numbers) - 1] if numbers and text.isascii() and len(words) <= SHORT_WORDS else words[:0]
        family = re.match("[A-Za-z]*", name)[0]
        self.family = "GNU" if family in ("GPL", "LGPL", "AGPL", "GFDL") else family or name

    def find(self, grams: np.ndarray, pairs: np.ndarray, band: Callable[[int], np.ndarray], least: float) -> Iterator[tuple[int, float]]:
        """First words of the windows that hold the notice, each the best of those that overlap it, and how much they hold."""
        windows = len(grams) - self.width + 1
        order = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        mine = np.flatnonzero(self.grams[order] == grams)
        if windows < 1 or len(mine) < least * len(self.grams):
            return
        near = np.zeros(windows, dtype=bool)
        for b, smallest in enumerate(self.sketch):
            near |= sliding_min(band(b), self.width) == smallest
        # A shingle counts in the windows that hold it but not the same shingle before it.
        by_gram = mine[np.argsort(order[mine], kind="stable")]
        before = np.full(len(grams), -1)
        same = order[by_gram[1:]] == order[by_gram[:-1]]
        before[by_gram[1:][same]] = by_gram[:-1][same]
        change = np.zeros(len(grams) + 1, dtype=np.int64)
        np.add.at(change, np.maximum(before[mine] + 1, np.maximum(mine - self.width + 1, 0)), 1)
        np.add.at(change, mine + 1, -1)
        held = np.cumsum(change)[:windows] / len(self.grams)
        at = np.flatnonzero(near & (held >= least))
        for version in self.versions:
            places = np.flatnonzero(pairs == version)
            at = at[np.searchsorted(places, at) < np.searchsorted(places, at + self.n_words - 1)]
        best: tuple[int, float] | None = None
        for place in at.tolist():
            if best and place < best[0] + self.n_words:
                best = max(best, (place, held[place]), key=lambda x: (x[1], -x[0]))
                continue
            if best:
                yield best
            best = place, held[place]
        if best:
            yield best


def _best_of_family(found: list[tuple[int, float, Notice]]) -> list[tuple[int, float, Notice]]:
    """Of overlapping places of one family, those that explain most words."""
    taken: dict[str, list[tuple[int, int]]] = defaultdict(list)
    kept = []
    for place, held, notice in sorted(found, key=lambda x: (-round(x[1] * len(x[2].grams)) - x[2].shingle, -x[1], x[0], x[2].name)):
        end = place + notice.n_words
        if all(end <= first or last <= place for first, last in taken[notice.family]):
            taken[notice.family].append((place, end))
            kept.append((place, held, notice))
    return kept


def scan_licenses(docs: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None, shingle: int = SHINGLE, containment: float = 0.8) -> DataFrame:
    """Every place in the whole ``text`` of ``docs`` that holds at least ``containment`` of a notice's shingles.

    One row per place: ``doc_id``, ``license``, first word, number of words and containment.  Documents without
    notices, and null or empty texts, have no rows; rows that repeat give repeated results.
    """
    texts = {name: (text,) if isinstance(text, str) else text for name, text in (NOTICES if notices is None else notices).items()}
    known = [Notice(name, text, shingle) for name in sorted(texts) for text in texts[name]]
    sizes = {size: np.unique(np.concatenate([n.grams for n in known if n.shingle == size])) for size in sorted({n.shingle for n in known})}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = {size: np.zeros(1 << 20, dtype=bool) for size in sizes}
        for size, grams in sizes.items():
            marked[size][grams >> np.uint64(44)] = True
        for batch in batches:
            for block in text_blocks(batch, "text"):
                (words,), counts = word_hashes(*utf8(block.column("text")), LETTERS_AND_DIGITS)
                text_of = np.repeat(np.arange(len(counts)), counts)
                begins = np.cumsum(counts) - counts
                ids, rows = block.column("doc_id").to_pylist(), []
                for text in _texts_with(words, text_of, sizes, marked):
                    mine = words[begins[text] : begins[text] + counts[text]]
                    rows += [(ids[text], n.name, place, n.n_words, float(held)) for place, held, n in _best_of_family(_places(mine, known, sizes, containment))]
                if rows:
                    types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64()
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "license", "first_word", "n_words", "containment"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, FOUND)


def _texts_with(words: np.ndarray, text_of: np.ndarray, sizes: dict[int, np.ndarray], marked: dict[int, np.ndarray]) -> list[int]:
    """Texts that hold any shingle of a notice; no other can hold most of one."""
    found: set[int] = set()
    for size, known in sizes.items():
        if len(words) >= size:
            grams = gram_hashes(words, size)
            at = np.flatnonzero(marked[size][grams >> np.uint64(44)])
            found.update(text_of[at[np.isin(grams[at], known)]].tolist())
    return sorted(found)


def _places(words: np.ndarray, known: list[Notice], sizes: dict[int, np.ndarray], least: float) -> list[tuple[int, float, Notice]]:
    """Places of all notices in the words of one text."""
    grams = {size: gram_hashes(words, size) for size in sizes if len(words) >= size}
    pairs = gram_hashes(words, 2) if len(words) > 1 else words[:0]
    bands = {size: cache(partial(_band, g)) for size, g in grams.items()}
    return [(p, held, n) for n in known if n.shingle in grams for p, held in n.find(grams[n.shingle], pairs, bands[n.shingle], least)]


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(table(spark, folder, "documents", "doc_id", "text"))
