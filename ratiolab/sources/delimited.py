"""Labelled datasets that are delivered as lines of delimited text files.

Lines have ``line_id``, ``dataset``, ``file_name``, ``line_no`` (0: the header) and ``line``.  Files of a dataset
may name their columns in any order and lack some.  Everything stays in column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratiolab.operators.guards import broadcast_if_small

FILE = ["dataset", "file_name"]
CUT = "\0"  # stands for a comma between fields while a line is taken apart
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def fields(line: Column) -> Column:
    """Fields of a line; null if a quote isn't closed.

    Split at quotes, every other piece lies within quotes, where commas are text.  An empty piece between two of these is
    a doubled quote.
    """
    pieces = F.split(line, '"')
    last = F.size(pieces) - 1

    def piece(p: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, p).when((p == "") & (i > 0) & (i < last), F.lit('"')).otherwise(F.replace(p, F.lit(","), F.lit(CUT)))

    return F.when(last % 2 == 0, F.split(F.array_join(F.transform(pieces, piece), ""), CUT))


def present(value: Column) -> Column:
    """The value, or null if it is empty or NaN."""
    return F.when((value != "") & (value != "NaN"), value)


@dataclass
class Delivery:
    """What becomes of delivered lines: ``rows`` (line_id, dataset, features, target), ``rejected`` lines with a ``reason``,
    each dataset's ``columns`` with their ``position`` (null for the label), and the ``codes`` of values that aren't numbers."""

    rows: DataFrame
    rejected: DataFrame
    columns: DataFrame
    codes: DataFrame


def _files(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Names and label column of every file, and why it is rejected, if it is."""
    headers = lines.groupBy(*FILE).agg(F.min_by("line", F.when(F.col("line_no") == 0, F.col("line_id"))).alias("header"), F.max(F.col("line_no") == 0).alias("headed"))
    labels = catalog.groupBy("dataset").agg(F.max("target").alias("label"))
    files = headers.join(broadcast_if_small(labels), "dataset", "left").withColumn("label", F.coalesce("label", F.lit("target")))
    files = files.withColumn("names", F.when(F.col("headed"), fields(F.col("header"))))
    reason = (
        F.when(F.col("names").isNull(), "no_header")
        .when(F.size(F.array_distinct("names")) < F.size("names"), "repeated_name")
        .when(~F.array_contains("names", F.col("label")), "no_label_column")
    )
    return files.select(*FILE, "names", "label", reason.alias("file_reason"))


def value_codes(values: DataFrame) -> DataFrame:
    """Zero-based rank of every distinct ``value`` of a ``dataset`` and ``name`` in code-point order.

    Values are sorted over all tasks, so a column with as many values as rows is no burden on any of them.
    """
    keys = ["dataset", "name"]
    # The number of partitions is fixed here, as row numbers within partitions are read again.
    ordered = values.select(*keys, "value").distinct().repartitionByRange(*keys, "value").sortWithinPartitions(*keys, "value")
    ordered = ordered.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("id", 33)
    sizes = ordered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))  # one row per task
    placed = ordered.withColumn("task", task).join(F.broadcast(before), "task").select(*keys, "value", (F.col("before") + F.col("id").bitwiseAND((1 << 33) - 1)).alias("place"))
    firsts = placed.groupBy(*keys).agg(F.min("place").alias("first"))
    return placed.join(broadcast_if_small(firsts), keys).select(*keys, "value", (F.col("place") - F.col("first")).alias("code"))


def load(lines: DataFrame, catalog: DataFrame) -> Delivery:
    """One numeric feature table from all delivered lines.

    The label column is the catalogue's ``target``, or "target".  Features follow the code-point order of the column names
    of all accepted files.  Columns whose values are all finite decimal numbers keep them, others hold value codes.
    """
    files = broadcast_if_small(_files(lines, catalog))
    parsed = lines.filter("line_no != 0").join(files, FILE).withColumn("values", fields(F.col("line")))
    parsed = parsed.withColumn("target", present(F.get("values", (F.array_position("names", F.col("label")) - 1).cast("int"))))
    reason = (
        F.when(F.col("file_reason").isNotNull(), F.col("file_reason"))
        .when(F.col("values").isNull(), "unclosed_quote")
        .when(F.size("values") != F.size("names"), "field_count")
        .when(F.col("target").isNull(), "no_label")
    )
    parsed = parsed.withColumn("reason", reason)
    rejected = parsed.filter("reason IS NOT NULL").select("line_id", *FILE, "line_no", "line", "reason")
    good = parsed.filter("reason IS NULL").select("line_id", "dataset", "label", "names", "values", "target")
    good = good.withColumn("key", F.monotonically_increasing_id()).checkpoint()

    cells = good.select("key", "dataset", "label", F.explode(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))).alias("f"))
    cells = cells.select("key", "dataset", "f.name", present(F.col("f.value")).alias("value")).filter("value IS NOT NULL AND name != label")
    number = F.col("value").rlike(NUMBER) & (F.abs(F.expr("try_cast(value AS double)")) < float("inf"))
    texts = cells.groupBy("dataset", "name").agg(F.min(number).alias("numeric")).filter("NOT numeric").select("dataset", "name")
    coded = cells.join(broadcast_if_small(texts), ["dataset", "name"]).checkpoint()
    codes = value_codes(coded).checkpoint()
    by_row = coded.join(broadcast_if_small(codes), ["dataset", "name", "value"]).groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("name", "code"))).alias("codes"))

    names = files.filter("file_reason IS NULL").select("dataset", "label", F.explode("names").alias("name")).distinct()
    columns = names.groupBy("dataset").agg(F.array_sort(F.collect_list(F.when(F.col("name") != F.col("label"), F.col("name")))).alias("columns"))
    rows = good.join(broadcast_if_small(columns), "dataset").join(by_row, "key", "left").withColumn("own", F.map_from_arrays("names", "values"))
    # A column that isn't coded holds numbers only.
    texts_of = broadcast_if_small(texts.groupBy("dataset").agg(F.collect_list("name").alias("texts")))
    rows = rows.join(texts_of, "dataset", "left")
    as_number = lambda c: F.when(~F.coalesce(F.array_contains("texts", c), F.lit(False)), present(F.col("own")[c])).try_cast("double")
    features = F.transform("columns", lambda c: F.coalesce(F.col("codes")[c].cast("double"), as_number(c)))
    places = columns.select("dataset", F.posexplode("columns").alias("position", "name"))
    return Delivery(rows.select("line_id", "dataset", features.alias("features"), "target"), rejected, names.select("dataset", "name").join(places, ["dataset", "name"], "left"), codes)
