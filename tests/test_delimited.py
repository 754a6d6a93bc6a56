"""Delivered text files against Python's own reader of delimited text."""

import csv
import math
import re

import pytest

from ratiolab.plans import prepare
from ratiolab.sources import delimited

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def split(line):
    return None if line.count('"') % 2 else next(csv.reader([line]), [""]) or [""]


def plain(lines, catalog):
    """Features, targets and rejected lines by plain loops."""
    files, good, out, rejected = {}, [], {}, set()
    for r in lines:
        files.setdefault((r["dataset"], r["file_name"]), []).append(r)
    names_of = {}
    for (dataset, _), rows in files.items():
        label = catalog.get(dataset) or "target"
        header = next((r for r in sorted(rows, key=lambda r: r["line_id"]) if r["line_no"] == 0), None)
        names = header and split(header["line"])
        accepted = names and len(set(names)) == len(names) and label in names
        if accepted:
            names_of.setdefault(dataset, set()).update(n for n in names if n != label)
        for r in rows:
            values = split(r["line"]) if accepted else None
            if r["line_no"] == 0:
                continue
            if values is None or len(values) != len(names) or values[names.index(label)] in ("", "NaN"):
                rejected.add(r["line_id"])
            else:
                found = dict(zip(names, values, strict=True))
                good.append((r["line_id"], dataset, {n: v for n, v in found.items() if n != label and v not in ("", "NaN")}, found[label]))
    values = {}
    for _, dataset, row, _ in good:
        for name, value in row.items():
            values.setdefault((dataset, name), set()).add(value)
    for line_id, dataset, row, target in good:
        features = []
        for name in sorted(names_of[dataset]):
            mine = values.get((dataset, name), set())
            numeric = all(NUMBER.fullmatch(v) and math.isfinite(float(v)) for v in mine)
            features.append(None if name not in row else float(row[name]) if numeric else float(sorted(mine).index(row[name])))
        out[line_id] = (dataset, features, target)
    return out, rejected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables_match_plain_loops(spark, data_root, scale):
    lines = spark.read.parquet(f"{data_root}/{scale}/source_lines.parquet")
    catalog = spark.read.parquet(f"{data_root}/{scale}/dataset_catalog.parquet")
    found = delimited.load(lines, catalog)
    rows, rejected = plain(lines.collect(), {r["dataset"]: r["target"] for r in catalog.collect()})
    assert {r["line_id"]: (r["dataset"], r["features"], r["target"]) for r in found.rows.collect()} == rows
    assert {r["line_id"] for r in found.rejected.collect()} == rejected


def test_quotes(spark):
    lines = ['a,b', '"a,b",c', '"say ""hi""",', '""""', '"",""', 'x"y', '"open,b', ',']
    found = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r[0]: r[1] for r in found.select("i", delimited.fields(found["line"])).collect()}
    assert [got[i] for i in range(len(lines))] == [["a", "b"], ["a,b", "c"], ['say "hi"', ""], ['"'], ["", ""], None, None, ["", ""]]


def test_written_tables_explain_the_features(spark, data_root, tmp_path):
    rows = prepare.load_delimited_datasets(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out" / "rows")).count() == rows.count() > 0
    columns = spark.read.parquet(str(tmp_path / "out" / "columns")).filter("position IS NOT NULL").groupBy("dataset").count().collect()
    assert {r["dataset"]: r["count"] for r in columns}.items() >= {r["dataset"]: len(r["features"]) for r in rows.collect()}.items()
    assert spark.read.parquet(str(tmp_path / "out" / "codes")).filter("code = 0").count() > 0
