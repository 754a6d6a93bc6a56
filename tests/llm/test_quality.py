"""Quality scores: statistics of texts, the search for splits, and accuracy on documents that weren't learned."""

import numpy as np
import pyarrow as pa

from ratiolab.llm import quality as Q


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["One two two ONE.\nOne two two ONE.", "", None, "aa", "aa a", "é" * 40, "  ", "ßß ß\n\n!!", "x" * 700_000]
    together = Q.text_statistics(pa.array(texts))
    alone = np.concatenate([Q.text_statistics(pa.array([t], pa.string())) for t in texts])
    np.testing.assert_allclose(together, alone)
    first = dict(zip(Q.STATISTICS, together[0], strict=True))
    assert np.isclose(first["capitals"], 8 / 33) and np.isclose(first["words"], np.log1p(8))
    assert first["doubled_words"] == 2 / 8 and first["repeated_lines"] > 0 and first["vocabulary"] == 3 / np.sqrt(8)
    assert not together[1].any() and not together[2].any() and np.isfinite(together).all()


def test_a_single_tree_splits_where_the_loss_falls_most():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 9, (300, 3)).astype(float)
    label = ((x[:, 1] > 4) ^ (rng.random(300) < 0.1)).astype(int)
    tree = Q.grow(x, label, trees=1, depth=1, rate=1.0)
    chance = label.mean() + (0.5 - label.mean()) / (len(x) + 1)
    gradient, curvature = chance - label, np.full(len(x), chance * (1 - chance))

    def gain(column, limit):
        right = x[:, column] > limit
        return sum(gradient[side].sum() ** 2 / (curvature[side].sum() + 1) for side in (right, ~right))

    best = max(((c, v) for c in range(3) for v in range(8)), key=lambda s: gain(*s))
    assert (tree.statistic[0, 0], tree.limit[0, 0]) == best == (1, 4)
    right = x[:, 1] > 4
    np.testing.assert_allclose(tree.leaf[0, 1], -gradient[right].sum() / (curvature[right].sum() + 1), rtol=1e-6)


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(2)
    x = rng.random((4000, 4))
    label = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.3)).astype(int)
    trees = Q.grow(x[:3000], label[:3000])
    assert ((trees.margins(x[3000:]) > 0) == label[3000:]).mean() > 0.97


def test_held_out_documents_are_told_apart(spark, data_root):
    found = Q.quality_scores(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    rows = found.where("held_out").toPandas()
    good = rows[rows["quality"] == 1]["predicted"]
    bad = rows[rows["quality"] == 0]["predicted"]
    assert good.mean() > 0.98 and bad.mean() < 0.05 and len(bad) > 50


def test_odd_tables(spark, docs, no_docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 3 == 0) quality").union(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int"))
    for table in (docs, no_docs):
        trees = Q.train_on_labels(table, labels)
        scores = table.select(Q.quality(trees, spark).alias("score")).toPandas()["score"]
        assert len(scores) == table.count() and scores.between(0, 1).all()
    unlearned = Q.train_on_labels(docs, labels.limit(0))
    assert {r[0] for r in docs.select(Q.quality(unlearned, spark)).collect()} == {0.5}
