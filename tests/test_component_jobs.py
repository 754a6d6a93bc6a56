"""The new component jobs over the odd tables: one output row per imputed row and one width per dataset."""

import os

import pytest

from ratiolab.plans import components as CP


@pytest.mark.parametrize("job,width", [
    ("pca", lambda d: d),
    ("agglomerate_features", lambda d: min(2, d)),
    ("combine_features", lambda d: 2 * d),
    ("nystroem", None),
    ("one_hot", None),
])
def test_component_job_shapes(spark, data_root, job, width):
    folder = os.path.join(data_root, "odd")
    rows = CP.imputed_rows(spark, folder)
    dims = {r["dataset"]: len(r["features"]) for r in rows.select("dataset", "features").dropDuplicates(["dataset"]).collect()}
    n_in = rows.count()
    out = getattr(CP, job)(spark, folder).collect()
    assert len(out) == n_in
    assert len({r["row_id"] for r in out}) == len({(r["row_id"]) for r in rows.select("row_id").collect()})
    widths = {}
    for r in out:
        widths.setdefault(r["dataset"], set()).add(len(r["features"]))
    assert all(len(w) == 1 for w in widths.values())
    if width is not None:
        for name, w in widths.items():
            assert w == {width(dims[name])} or (job == "pca" and max(w) <= dims[name])
    if job == "one_hot":
        for name, w in widths.items():
            assert max(w) >= dims[name]
