"""What each quality filter removes, whatever order the filters run in.

A document's result under every order follows from the set of filters it fails. So
documents are first counted by part and set of failed filters, at most 32 cells a part
for five filters. Each part's cells then fold over one constant array that holds every
step of every order: SQL's ``aggregate`` adds a cell to all steps at once, element by
element. No order is ever run over the documents themselves.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.session import write_once

SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, as conditions under which it fails.

    A: fewer than 50 words. B: fewer than 65% of the words differ. C: more than 5% of the
    characters are A-Z. D: holds a symbol of markup, code or tables.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n_words < 50, "B": n_distinct.cast("long") * 100 < n_words.cast("long") * 65,
            "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 5, "D": text.rlike(r"[#$%&*|]")}


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, good, toxic`` for every row of ``docs`` (doc_id, text, source).

    ``failed`` has one bit for each of :data:`FILTERS`, the first letter lowest. Filter E
    fails texts that a row with a smaller id holds as well; a row without an id neither
    fails it nor makes others fail. A null text is empty, a null source the part ``''``.
    ``labels`` (doc_id, quality, toxic) marks good and toxic documents; unlabelled ones are neither.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = sum((F.when(fails, 1 << FILTERS.index(k)).otherwise(0) for k, fails in text_failures(text).items()), F.lit(0))
    slim = write_once(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                                  bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-audit")
    # The row that every other one with its text repeats. Joined by text and id, no large group of copies meets in one task.
    firsts = slim.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id")).where("first_id is not null")
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    copy = F.col("doc_id").isNotNull() & F.col("first_id").isNull()
    return (slim.join(firsts, (F.col("digest") == F.col("same")) & (F.col("doc_id") == F.col("first_id")), "left").join(marks, F.col("doc_id") == F.col("marked"), "left")
            .select("part", (F.col("failed") + F.when(copy, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"),
                    *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))))


def fold_orders(judged: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Counts for every part, order of the filters and step, from :func:`failed_filters`' columns.

    Columns: ``part, filter_order, step``; ``kept`` after the step; ``removed`` by it;
    ``redundant`` (fail its filter, but were removed earlier); ``unique_fails`` (fail no
    other filter); ``good_lost`` and ``toxic_lost`` among the removed; ``shapley``, what the
    step's filter removes in all orders together. An empty table has no parts and no rows.
    """
    orders = ["".join(p) for p in permutations(filters)]
    places = [(o, s) for o in orders for s in range(len(filters))]
    own = [1 << filters.index(o[s]) for o, s in places]
    before = [sum(1 << filters.index(c) for c in o[:s]) for o, s in places]
    steps = F.arrays_zip(F.lit(own).alias("own"), F.lit(before).alias("before"))

    cells = judged.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def add(sums: Column, cell: Column) -> Column:
        def at(total: Column, step: Column) -> Column:
            fails = cell["failed"].bitwiseAND(step["own"]) != 0
            gone = cell["failed"].bitwiseAND(step["before"]) != 0
            counted = {"kept": (~fails & ~gone, "n"), "removed": (fails & ~gone, "n"), "redundant": (fails & gone, "n"),
                       "unique_fails": (cell["failed"] == step["own"], "n"),
                       "good_lost": (fails & ~gone, "good"), "toxic_lost": (fails & ~gone, "toxic")}
            return F.struct(*((total[k] + F.when(when, cell[n]).otherwise(F.lit(0).cast("long"))).alias(k)
                              for k, (when, n) in counted.items()))
        return F.zip_with(sums, steps, at)

    zeros = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(k) for k in COUNTS)), len(places))
    summed = parts.select("part", F.aggregate("cells", zeros, add).alias("sums"))
    total = lambda bit: F.aggregate(F.zip_with("sums", steps, lambda x, s: F.when(s["own"] == bit, x["removed"]).otherwise(F.lit(0).cast("long"))),
                                    F.lit(0).cast("long"), lambda a, x: a + x)
    with_totals = summed.select("part", "sums", F.array(*(total(1 << i) for i in range(len(filters)))).alias("totals"))
    order = F.element_at(F.lit(orders), F.floor(F.col("pos") / len(filters)).cast("int") + 1)
    step = F.col("pos") % len(filters) + 1
    letter = F.element_at(F.lit([filters.index(o[s]) + 1 for o, s in places]), F.col("pos") + 1)
    return (with_totals.select("part", "totals", F.posexplode("sums").alias("pos", "at"))
            .select("part", order.alias("filter_order"), step.cast("int").alias("step"), *(F.col("at")[k].alias(k) for k in COUNTS),
                    F.element_at("totals", letter).alias("shapley")))
