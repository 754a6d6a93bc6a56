"""Near copies, repeated passages and embeddings against brute force."""

from collections import Counter

import numpy as np
import pytest

from ratiolab.llm import embedding_links, near_duplicates, repeated_passages


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("shingle", [2, 5])
@pytest.mark.parametrize("limit", [2000, 6])
def test_near_duplicates_are_exact(docs, rows, shingle, limit, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", limit)
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", 200 * limit)
    sets = {}
    for doc_id, text, *_ in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x1c", "~").split()
        grams = {tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)} or ({tuple(words)} if words else set())
        if doc_id is not None:
            sets[doc_id] = grams
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = components(sets, links)
    found = near_duplicates.near_duplicates(docs, shingle=shingle).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found if r.doc_id is not None} == {i: (expected[i], len(s)) for i, s in sets.items()}


def test_sketches_estimate_similarity_and_fill_for_tiny_sets():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(0, 2**63, 800).astype(np.uint64), rng.integers(0, 2**63, (2, 100)).astype(np.uint64)
    a, b, tiny = near_duplicates.sketches([np.append(shared, own[0]), np.append(shared, own[1]), shared[:1]])
    assert abs((a == b).mean() - 0.8) < 0.12
    assert (tiny < 2**64 - 1).all()


def test_repeated_spans_are_exact(docs, rows):
    length, starts = 60, Counter()
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    for _, data in texts:
        starts.update(data[i : i + length] for i in range(len(data) - length + 1))
    expected = []
    for doc_id, data in texts:
        hit = np.zeros(len(data) + 2, dtype=bool)
        for i in range(len(data) - length + 1):
            if starts[data[i : i + length]] > 1:
                hit[i + 1 : i + length + 1] = True
        edges = np.flatnonzero(hit[1:] != hit[:-1])
        expected.append((str(doc_id), len(data), tuple(zip(edges[::2].tolist(), edges[1::2].tolist()))))
    found = repeated_passages.repeated_spans(docs, into="n_hit", length=length, digit=30).collect()
    assert found[0].asDict().keys() == {"doc_id", "text", "lang", "n_hit"}
    assert sorted((str(r.doc_id), len((r.text or "").encode()), tuple((s.first, s.last) for s in r.n_hit or [])) for r in found) == sorted(expected)


def test_removal_takes_characters_cut_by_a_span(spark):
    df = spark.createDataFrame([("aéb", [(2, 3)]), ("aéb", None), (None, None)], "text string, spans array<struct<first: long, last: long>>")
    assert [r[0] for r in df.select(repeated_passages.without_spans("text", "spans")).collect()] == ["ab", "aéb", None]


@pytest.mark.parametrize("limit", [2000, 15])
def test_embedding_links_are_exact(spark, limit, monkeypatch):
    monkeypatch.setattr(embedding_links, "BUCKET_ROWS", limit)
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(6, 16))
    vectors = [(centre[i % 6] + rng.normal(size=16) * rng.choice([0.01, 0.2, 0.35])).tolist() for i in range(150)]
    vectors += [vectors[0]] * 4 + [None, [], [0.0] * 16, [float("nan")] * 16, [None, *vectors[1][1:]], [float("inf"), *vectors[1][1:]], vectors[2][:8]]
    rows = [(i, v, None if i % 29 == 28 else i % 2) for i, v in enumerate(vectors)]
    good = {i: (np.array(v), label) for i, v, label in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else 0
    links = [(i, j) for i, (a, x) in good.items() for j, (b, y) in good.items() if i != j and x == y and cosine(a, b) >= 0.93]
    expected, degree = components(range(len(rows)), links), Counter(i for i, _ in links)
    found = embedding_links.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], expected[i]) for i in range(len(rows))}


def test_empty_tables(no_docs, spark):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.repeated_spans(no_docs).count() == 0
    assert embedding_links.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
