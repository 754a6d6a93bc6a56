"""Tell how much each filter of a corpus removes by itself, given the others that run before and after it.

Every document gets the set of filters that it fails.  Counting the documents that any coalition of filters
removes answers all questions about any order of them, so texts are read once whatever the number of orders.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratiolab.llm.tables import stored, table

SPACE = r"[\x20\x09-\x0D]+"


def shapley_numerators(n: int) -> list[list[int]]:
    """What a player's Shapley value, times the number of orders, takes of every coalition's worth.

    Shapley values are the additive worths closest to those of all coalitions, weighted by the Shapley kernel,
    that add up to the worth of all players.  The normal equations of that least-squares problem are solved in
    rationals, with one right-hand side for each coalition; bit ``i`` of a coalition's number stands for player ``i``.
    """
    whole = (1 << n) - 1
    weight = [Fraction(0)] * (whole + 1)
    for coalition in range(1, whole):
        size = coalition.bit_count()
        weight[coalition] = Fraction(n - 1, comb(n, size) * size * (n - size))
    # The last unknown is the multiplier of the constraint.
    rows = []
    for i in range(n):
        left = [sum((weight[c] for c in range(whole + 1) if c >> i & 1 and c >> j & 1), Fraction(0)) for j in range(n)]
        rows.append([*left, Fraction(1), *[weight[c] * (c >> i & 1) for c in range(whole + 1)]])
    rows.append([*[Fraction(1)] * n, Fraction(0), *[Fraction(int(c == whole)) for c in range(whole + 1)]])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    values = [[x * factorial(n) for x in row[n + 1 :]] for row in rows[:n]]
    assert all(x.denominator == 1 for row in values for x in row)
    return [[int(x) for x in row] for row in values]


def audit(counts: DataFrame, filters: str, losses: list[str], part: str = "part") -> DataFrame:
    """What each of the filters named by the letters ``filters`` does in every order of all of them.

    ``counts`` has, for each ``part`` and set of failed filters ``fails`` (bit 0: the first letter), the number of
    documents ``n`` and how many of these are counted by each column of ``losses``.  Returns one row per part, order and
    step: documents ``kept`` after the step, ``removed`` in it, ``redundant`` (failing its filter, removed before),
    ``unique_fails`` (failing no other filter), ``<loss>_lost`` in it, and ``shapley``, the filter's removed documents
    summed over all orders.  Parts without removals have rows of zeros; an empty table has none.
    """
    n, whole = len(filters), (1 << len(filters)) - 1

    def removed_by_coalition(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("fails").bitwiseAND(c) != 0, F.col(count)).otherwise(0)) for c in range(whole + 1)])

    measures = {"removal": "n", **{f"{loss}_removal": loss for loss in losses}}
    tables = counts.groupBy(part).agg(F.sum("n").alias("total"), *[removed_by_coalition(c).alias(name) for name, c in measures.items()])
    shares = [
        sum((F.col("removal")[c] * share for c, share in enumerate(row) if share), F.lit(0)) for row in shapley_numerators(n)
    ]
    tables = tables.withColumn("shapley_of", F.array(*shares))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = tables.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))

    def place(step: Column | int) -> Column:
        return F.instr(F.lit(filters), F.substring("filter_order", step, F.lit(1))) - 1

    before = sum(
        (F.when(F.col("step") > i, F.call_function("shiftleft", F.lit(1), place(F.lit(i)))).otherwise(0) for i in range(1, n)), F.lit(0)
    )
    steps = steps.withColumns({"before": before, "own": place(F.col("step"))})
    steps = steps.withColumn("bit", F.call_function("shiftleft", F.lit(1), F.col("own")))
    after = F.col("before") + F.col("bit")

    def removed(measure: str) -> Column:
        return F.col(measure)[after] - F.col(measure)[F.col("before")]

    return steps.select(
        part,
        "filter_order",
        "step",
        (F.col("total") - F.col("removal")[after]).alias("kept"),
        removed("removal").alias("removed"),
        (F.col("removal")[F.col("bit")] - removed("removal")).alias("redundant"),
        (F.col("removal")[whole] - F.col("removal")[whole - F.col("bit")]).alias("unique_fails"),
        *[removed(f"{loss}_removal").alias(f"{loss}_lost") for loss in losses],
        F.col("shapley_of")[F.col("own")].alias("shapley"),
    )


def text_failures(text: Column) -> list[Column]:
    """Does a text fail the filters: under 50 words, few distinct words, many capitals, symbols of markup?"""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return [
        F.size(words) < 50,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5,
        text.rlike("[#$%&*|]"),
    ]


def count_failures(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """Documents by part and failed filters, for ``audit``: those of ``text_failures``, then copies of earlier texts.

    A copy has the same text as a document with a smaller ``doc_id``, in whatever part.  Null texts are empty, null
    parts the empty string.  Rows without an id are no copies of others, nor are rows that repeat the smallest id.
    Of a document with several labels the highest counts; without labels it is neither ``good`` nor ``toxic``.
    """
    text = F.coalesce("text", F.lit(""))
    flags = text_failures(text)
    rows = docs.select(
        F.col("doc_id").alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        sum((F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(flags)), F.lit(0)).alias("fails"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    rows = stored(rows.join(marks, "id", "left"))
    # Joined by text and id, so that the copies of a frequent text are spread by their ids.
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    rows = rows.join(firsts, ["digest", "id"], "left")
    copy = F.when(F.col("first").isNull() & F.col("id").isNotNull(), 1 << len(flags)).otherwise(0)
    return rows.groupBy("part", (F.col("fails") + copy).alias("fails")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("quality") == 1, 1)).alias("good"), F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic")
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of five usual text filters over all documents, by source."""
    docs = table(spark, folder, "documents", "doc_id", "text", "source")
    return audit(count_failures(docs, table(spark, folder, "labels", "doc_id", "quality", "toxic")), "ABCDE", ["good", "toxic"])
