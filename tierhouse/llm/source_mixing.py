"""Mixing sources to target weights by systematic sampling.

Every source has a target size in words. Its documents are put in one order, each
adds the source's expected number of copies to a running sum that starts at one
random offset, and a document is emitted once for every whole number the sum
crosses. The order runs along document size, so the words taken follow the target
closely, not only the number of documents.

The running sum of equal steps is a rank. Ranks are numbered in cells of one source,
one range of sizes and, where that still holds many rows, one hash share; counts per
cell give each cell its first rank. No source is ever handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Rows of a cell that one task numbers, about.
CELL_ROWS = 100_000
#: No document is taken more often than this.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size`` with each source's ``target``.

    Sources in code point order, null last, take the weights in turn, repeating. They
    share the total of all sizes by weight; a source that would get more than ``most``
    times its size stays there, and the rest share what it leaves. One row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    # In this order, sources reach their caps one after another.
    order = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # What each unit of weight gets if all earlier sources are at their caps and none from here on.
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0))) / F.sum("weight").over(later)
    free = F.col("share") * F.col("weight") < F.col("cap")
    level = F.min(F.when(free, F.struct("place", "share"))).over(everything)["share"]
    return (sizes.withColumn("weight", weight).withColumn("cap", cap)
            .withColumn("share", share).withColumn("place", F.row_number().over(order))
            .withColumn("level", level)
            .select("source", "source_size", F.least(F.col("cap").cast("double"),
                                                      F.coalesce(F.col("level") * F.col("weight"), F.col("cap").cast("double"))).alias("target")))


def mix_sources(docs: DataFrame, weights: list[int] = (1, 2, 3), seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with one more column, ``mix`` (replacing any of that name): a struct of ``size`` (words of the text),
    ``source_size, target`` (words) and ``copies``, how often the mix takes the row.

    Null texts have size 0. A null source is a source of its own. Rows that repeat an
    id are sampled one by one. Sources without a word have target 0 and no copies. The same rows and
    ``seed`` give the same copies again.
    """
    names = [c for c in docs.columns if c != "mix"]
    own = [f"c{i}" for i in range(len(names))]  # no name of the input can clash with those below
    docs = docs.select(*(docs[f"`{c}`"].alias(o) for c, o in zip(names, own)))
    doc_id, text, origin = (own[names.index(c)] for c in (id_col, text_col, source_col))
    size = word_count(F.col(text).cast("string"))
    source = F.col(origin).cast("string")
    # Eight ranges of sizes for every doubling.
    cell = F.floor(F.log2(F.greatest(size, F.lit(1))) * 8).cast("int")
    # Rows that repeat an id, or have none, are told apart by their text, so that a rerun puts them in the same order.
    spread = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    keys = ["_source", "_cell", "_share"]

    sized = docs.withColumns({"_size": size, "_source": source, "_cell": cell, "_spread": spread})
    cells = sized.groupBy("_source", "_cell").agg(F.count("*").alias("rows"), F.sum("_size").alias("words"))
    targets = source_targets(cells.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size")), list(weights))
    plan = cells.join(targets, F.col("_source").eqNullSafe(F.col("source"))).select(
        F.col("_source").alias("p_source"), F.col("_cell").alias("p_cell"), "source_size", "target",
        F.ceil(F.col("rows") / CELL_ROWS).alias("shares"))
    placed = (sized.join(plan, F.col("_source").eqNullSafe(F.col("p_source")) & (F.col("_cell") == F.col("p_cell")))
              .withColumn("_share", F.pmod("_spread", "shares")))
    counts = placed.groupBy(*keys).agg(F.count("*").alias("n"))
    before = Window.partitionBy("_source").orderBy("_cell", "_share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(*(F.col(k).alias(f"f{k}") for k in keys), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_size", "_spread", F.col(doc_id)))
    ranked = placed.withColumn("_rank", rank)
    ranked = ranked.join(firsts, ranked["_source"].eqNullSafe(firsts["f_source"]) & (ranked["_cell"] == firsts["f_cell"])
                         & (ranked["_share"] == firsts["f_share"]))
    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("_source", F.lit("")), F.col("_source").isNull()), F.lit(1 << 20)) / (1 << 20)
    upto = lambda n: F.floor(step * n + offset)
    end = F.col("_rank") + F.col("first")
    return ranked.select(*(F.col(o).alias(c) for o, c in zip(own, names)), F.struct(
        F.col("_size").alias("size"), "source_size", "target", (upto(end) - upto(end - 1)).cast("int").alias("copies")).alias("mix"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken."""
    names = docs.columns
    own = [f"c{i}" if c == "mix" else c for i, c in enumerate(names)]
    taken = mix_sources(docs.toDF(*own), **options).where("mix.copies > 0")
    return taken.withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(*own).toDF(*names)
