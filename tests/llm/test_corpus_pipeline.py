"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_one_row_of_repeated_documents_survives(spark):
    # Made-up texts; rows repeat in full, lack an id, or share one with another text.
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in ("ash", "birch", "cedar", "date"))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, b), (3, c), (2, c), (2, d), (None, c), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(1, a), (None, b), (2, c), (2, d), (5, None), (5, "")]))
    left = {r.text for r in corpus_pipeline.cut_repeated_passages(spark, kept, "").collect()}
    assert left == {a, b, c, d, None, ""}
