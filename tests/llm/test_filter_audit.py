"""The audit of filters against running them one after the other in every order."""

import re
from fractions import Fraction
from itertools import combinations, permutations
from math import factorial

import pytest

from ratiolab.llm import filter_audit as A

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text, doc_id, rows):
    words = WORD.findall(text)
    capitals = sum("A" <= c <= "Z" for c in text)
    copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)
    tests = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), bool(re.search("[#$%&*|]", text)), copy
    return {letter for letter, test in zip("ABCDE", tests, strict=True) if test}


def brute_force(rows, labels):
    out = {}
    docs = [((p or ""), failed(t or "", i, rows), labels.get(i, (None, None))) for i, t, p, *_ in rows]
    for part in {p for p, *_ in docs}:
        mine = [(f, marks) for p, f, marks in docs if p == part]
        totals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if letter in d[0]]
                left = [d for d in left if letter not in d[0]]
                totals[letter] += len(gone)
                failing = sum(letter in f for f, _ in mine)
                alone = sum(f == {letter} for f, _ in mine)
                lost = sum(m[0] == 1 for _, m in gone), sum(m[1] == 1 for _, m in gone)
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, *lost, letter)
        for (p, order, step), row in out.items():
            if p == part:
                out[p, order, step] = (*row[:-1], totals[row[-1]])
    return out


@pytest.fixture(scope="module")
def audited():
    """Made-up documents that fail every combination of filters, among them copies, nulls and repeated rows."""
    base = " ".join(f"word{i}" for i in range(60))
    texts = [base, base + " #", base.upper(), "word " * 60, "SHORT", "", None, "a | b", base.upper() + " $", "WORD* " * 70, "é" * 300, base + "\x0b\x1c"]
    rows = [(i, texts[i * 7 % len(texts)], [None, "", "web", "books"][i % 4]) for i in range(60)]
    return [*rows, rows[5], rows[40], (None, base, "web"), (None, None, None)]


def test_every_order_matches_running_it(spark, audited):
    labels = {i: (i % 2 if i % 5 else None, i % 3 == 0 and 1 or 0) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 7, 7) for r in audited], "doc_id long, text string, source string, fails int, quality int").repartition(3)
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(0, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = A.audit(A.count_failures(docs, marks), "ABCDE", ["good", "toxic"]).collect()
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in found}
    assert len(found) == len(got)
    assert got == brute_force(audited, labels)


def test_no_documents_give_no_rows(spark, no_docs):
    docs = no_docs.selectExpr("doc_id", "text", "lang source")
    assert A.audit(A.count_failures(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")), "ABCDE", ["good", "toxic"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_numerators_are_those_of_marginal_contributions(n):
    for i, row in enumerate(A.shapley_numerators(n)):
        expected = [Fraction(0)] * (1 << n)
        others = [j for j in range(n) if j != i]
        for size in range(n):
            for coalition in combinations(others, size):
                number = sum(1 << j for j in coalition)
                share = factorial(size) * factorial(n - size - 1)
                expected[number | 1 << i] += share
                expected[number] -= share
        assert row[1:] == expected[1:]  # the empty coalition is worth nothing
