import random

import pytest

DOCS = "doc_id long, text string, lang string, n_hit int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: random words, copies, near copies, shared passages, odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopéß", k=rng.randint(1, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = [text(rng.randint(1, 300)) for _ in range(60)]
    passage = text(60)
    for i in range(12):  # one passage in different surroundings
        texts.append(f"{text(20)}\n{passage} {text(15 + i)}")
    base = text(200).split()
    for _ in range(25):  # near copies, some of which only link through others
        edited = list(base)
        for _ in range(rng.randint(0, 18)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    texts += [texts[3]] * 5 + [None, None, "", "   \n", "one", "ONE", "two words", "a " * 900, "é" * 700, "x" * 50_000, "tab\tand\x1cunit\x0bseparators", "!?!"]
    out = [(i, t, "en", 1) for i, t in enumerate(texts)]
    return [*out, out[7], out[7], (None, texts[5], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
