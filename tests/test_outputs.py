"""What jobs write is what they read back, and nothing that exists is replaced."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratiolab.plans import analysis, prepare, reports
from ratiolab.sources import outputs, tables


def same_rows(a, b):
    assert a.columns == b.columns
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_keeps_text_and_nulls(spark, tmp_path):
    texts = ["a,b", 'say "x"', "two\nlines", "dos\r\nlines", "back\\slash", 'end\\"', "", None, " spaces ", "null", "#", '"', "é\u2028"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id int, text string, again string")
    outputs.write_csv(df, str(tmp_path / "out"))
    assert sorted(outputs.read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exported_runs_survive_the_round_trip(spark, data_root, tmp_path, scale):
    folder = f"{data_root}/{scale}"
    assert same_rows(reports.export_runs_csv(spark, folder, str(tmp_path / "csv")), reports.export_runs_csv(spark, folder))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refits_are_merged_into_the_stored_log_once(spark, data_root, tmp_path, scale):
    folder, log = f"{data_root}/{scale}", str(tmp_path / "log")
    assert same_rows(reports.ingest_run_logs(spark, folder, log), reports.ingest_run_logs(spark, folder))
    schema = tables.run_log(spark, folder).schema
    before, _ = outputs.latest_run_log(spark, log, schema)
    assert "pareto_front_fitted_pipelines" in before.columns
    first = reports.backfill_refits(spark, folder, log)
    assert same_rows(first, reports.backfill_refits(spark, folder))
    filled = first.where("old_score_refitted IS NULL AND score_refitted IS NOT NULL").count()
    after, version = outputs.latest_run_log(spark, log, schema)
    assert version == (1 if filled else 0)
    assert before.exceptAll(after).count() == filled == after.exceptAll(before).count()
    reports.backfill_refits(spark, folder, log)
    assert outputs.latest_run_log(spark, log, schema)[1] == version
    with pytest.raises(AnalysisException):
        reports.ingest_run_logs(spark, folder, log)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_labelled_rows_are_clean_or_in_quarantine(spark, data_root, tmp_path, scale):
    folder, out = f"{data_root}/{scale}", str(tmp_path)
    clean = prepare.ingest_labelled_dataset(spark, folder, out)
    assert same_rows(clean, prepare.ingest_labelled_dataset(spark, folder))
    bad = spark.read.parquet(f"{out}/quarantine")
    assert bad.where("reason IS NULL").isEmpty()
    assert clean.count() + bad.count() == tables.read_table(spark, folder, "labelled_rows").count()
    codes = spark.read.parquet(f"{out}/label_dictionary").select("dataset", F.col("code").alias("label"))
    assert clean.join(codes, ["dataset", "label"], "left_anti").isEmpty()


def test_reports_never_replace_a_folder(spark, data_root, tmp_path):
    (tmp_path / "mean_by_ratio").mkdir()
    (tmp_path / "mean_by_ratio" / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        for _ in range(2):
            analysis.write_reports(spark, f"{data_root}/sf0.001", str(tmp_path))
    assert (tmp_path / "mean_by_ratio" / "kept.txt").read_text() == "kept"
