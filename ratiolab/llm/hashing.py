"""Vectorised hashing of words and byte strings in Arrow batches of texts.

All hashes are 64-bit.  Two different strings share one with a chance of about 2**-64, which stays
negligible against the pairs that a corpus of many terabytes compares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 19  # bytes hashed at once, which bounds memory for texts of any length
_RANDOM = np.random.default_rng(20_240_607)
BYTE_VALUES = _RANDOM.integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table: is a byte one of ``members``?"""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


# Words are runs of ASCII letters, digits and all other characters beyond ASCII.
LETTERS_AND_DIGITS = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))
# Words are runs of anything but ASCII white space.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble hashes so that any of their bits can be used."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row and where each text starts; the last offset is the end.  Null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(batch: pa.RecordBatch, column: str, size: int = PIECE) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``size`` text bytes; a longer text is a slice of its own."""
    _, offsets = utf8(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, prefixes: tuple[int, ...] = ()
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of every text in order, and each text's number of words.

    The first array hashes whole words; one more for each of ``prefixes`` hashes their first bytes.
    """
    hashes: list[list[np.ndarray]] = [[np.zeros(0, dtype=np.uint64)] for _ in range(1 + len(prefixes))]
    counts = np.zeros(len(offsets) - 1, dtype=np.int64)
    begin = 0
    while begin < len(data):
        end = _word_end(data, min(begin + PIECE, len(data)), word_bytes)
        piece = LOWER[data[begin:end]]
        starts = word_bytes[piece]
        places = np.flatnonzero(starts)
        if len(places):
            new_text = np.zeros(len(piece), dtype=bool)
            new_text[offsets[(offsets >= begin) & (offsets < end)] - begin] = True
            starts[1:] &= ~word_bytes[piece[:-1]] | new_text[1:]
            firsts = np.flatnonzero(starts[places])
            lengths = np.diff(np.append(firsts, len(places)))
            within = np.arange(len(places)) - np.repeat(firsts, lengths)
            values = BYTE_VALUES[piece[places]] * _word_powers(int(lengths.max()))[within]
            hashes[0].append(mix(np.add.reduceat(values, firsts)))
            for out, length in zip(hashes[1:], prefixes, strict=True):
                out.append(mix(np.add.reduceat(np.where(within < length, values, np.uint64(0)), firsts)))
            texts = np.searchsorted(offsets, places[firsts] + begin, side="right") - 1
            counts += np.bincount(texts, minlength=len(counts))
        begin = end
    return [np.concatenate(out) for out in hashes], counts


def _word_end(data: np.ndarray, end: int, word_bytes: np.ndarray) -> int:
    """The first place from ``end`` on that isn't within a word."""
    while end < len(data) and word_bytes[LOWER[data[end - 1]]] and word_bytes[LOWER[data[end]]]:
        outside = ~word_bytes[LOWER[data[end : end + 4096]]]
        end += int(outside.argmax()) if outside.any() else len(outside)
    return end


_POWERS = powers(BASE, 1024)


def _word_powers(n: int) -> np.ndarray:
    return _POWERS if n <= len(_POWERS) else powers(BASE, n)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes; they may run across texts."""
    if len(hashes) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(hashes) - n + 1, dtype=np.uint64)
    factor = 1
    for i in range(n):
        out += hashes[i : len(hashes) - n + 1 + i] * np.uint64(factor)
        factor = factor * BASE % 2**64
    return mix(out)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done :]) if width > done else values
