"""Encoding, packing and token files: exact against the tokenizers library, and round trips."""

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratiolab.llm import encoding, packing, token_counts, token_files

CAPACITIES = [
    packing.Capacity(50, 50, 2500),
    packing.Capacity(50, 3, 900, (1.0, 0.5, 0.2)),
    packing.Capacity(50, 4, 2500, (1.0, 0.5, 0.2), "dot product"),
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(encoding.tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_encoder_equals_the_library(ids_of, rows):
    odd = ["don't WE'LL 's", "É é ǅ İ ΑΣ", "<|endoftext|> x<|startoftext|>", "a b c\u0085d", "한국어 ﬁ ½ 123a", "ß ẞ STRASSE!?", "a_b __ $$$", "\x1c \x1d"]
    texts = [r[1] for r in rows] + odd
    encoder = encoding.TextEncoder(encoding.tokenizer_file(), capacity=50)
    assert encoder.encode_batch(texts) == [ids_of(t) for t in texts]


@pytest.mark.parametrize("capacity", CAPACITIES)
def test_packing_keeps_every_capacity_without_gaps(spark, capacity):
    rng = random.Random(2)
    longest = int(min(capacity.tokens, capacity.attention**0.5))
    pieces = spark.createDataFrame([(i, rng.choice([longest, 7, rng.randint(1, longest)])) for i in range(700)], "id long, length long")
    sequences = {}
    for r in packing.pack(pieces, capacity).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(map(len, sequences.values())) == 700
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= capacity.tokens
        assert len(held) <= capacity.documents and sum(n * n for _, n in held) <= capacity.attention


def test_packed_documents_cover_all_ids(docs, rows, ids_of, no_docs):
    found = packing.pack_documents(docs, capacity=packing.Capacity(64, 64, 4096)).collect()
    tokens = sum(len(ids_of(r[1])) // 4 + 1 for r in rows)
    assert sum(r.length for r in found) == tokens
    least = max(-(-tokens // 64), sum(r.length > 32 for r in found))  # no two of the longer pieces share a sequence
    assert len({r.sequence_id for r in found}) <= 1.01 * least + 1
    ids = {r[0]: ids_of(r[1]) + bytes(4) for r in rows}
    assert all(zlib.crc32(ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]) == r.ids_crc32 for r in found)
    assert packing.pack_documents(no_docs).count() == 0


def test_length_histogram(docs, rows, ids_of, no_docs):
    lengths = [len(ids_of(r[1])) // 4 for r in rows]
    for r in token_counts.length_histogram(docs).collect():
        assert r.documents == lengths.count(r.length)
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)
        assert r.tokens_whole == sum(n for n in lengths if n <= r.length)
        assert r.share == pytest.approx(sum(n <= r.length for n in lengths) / len(lengths))
    assert token_counts.length_histogram(no_docs).count() == 0


def test_token_files_round_trip(docs, rows, ids_of, no_docs, tmp_path):
    shards = token_files.write_token_files(docs, str(tmp_path))
    found = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    expected = sorted(((r[0], ids_of(r[1]) + b"\2\0\0\0") for r in rows), key=lambda r: (r[0] is not None, r[0]))
    assert [(r.doc_id, r.n_tokens, r.ids_crc32) for r in found] == [(i, len(ids) // 4, zlib.crc32(ids)) for i, ids in expected]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    assert token_files.read_token_files(token_files.write_token_files(no_docs, str(tmp_path))).count() == 0


def test_reader_decompresses_only_what_is_asked_and_notices_damage(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    texts = [os.urandom(4 * n) for n in (3, 0, 30, 5, 9, 1)]
    writer = token_files.TokenFileWriter(open(tmp_path / "f", "wb"))
    for i, ids in enumerate(texts):
        writer.add(i, ids)
    writer.close()
    data = bytearray((tmp_path / "f").read_bytes())
    reader = token_files.TokenFileReader(pa.BufferReader(bytes(data)))
    assert [*reader.documents(np.array([4, 2]))] == [(2, texts[2]), (4, texts[4])]
    data[30] ^= 255  # deliberately damaged for the test
    reader = token_files.TokenFileReader(pa.BufferReader(bytes(data)))
    assert [*reader.documents(np.array([5]))] == [(5, texts[5])]
    with pytest.raises(Exception, match="decompress"):
        [*reader.documents()]
    import zstandard

    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO((tmp_path / "f").read_bytes()), read_across_frames=True).read()
    assert plain == b"".join(texts)
