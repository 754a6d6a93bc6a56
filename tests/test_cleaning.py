"""Cleaning leaves rows where they are."""

from ratiolab.operators import prepare


def test_rows_are_not_shuffled_to_clean_them(spark):
    rows = spark.createDataFrame([(i, "a", [float(i), None], str(i % 2)) for i in range(20)], "row_id long, dataset string, features array<double>, target string")
    clean, _ = prepare.clean_rows(rows.localCheckpoint())
    assert "Exchange hashpartitioning" not in clean._jdf.queryExecution().executedPlan().toString()
    assert clean.count() == 20
