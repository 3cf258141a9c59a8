"""Landed files that repeat another file in whole or in part under another name.

Every record has a fingerprint that ignores quoting and padding. Files with the same set of
records, in whatever order, have equal sums over it, so whole copies are found by one
grouping and compared with the rest as one file.

Files that share only part of their records are found through the records themselves.
Of two files, the smaller must hold at least a tenth of its records in common with the other, so
that it can leave out just under a tenth when it looks for partners. It leaves out those
that most files hold, such as a common default row; they would otherwise bring every
file together with every other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.session import write_once
from tierhouse.sources.landed import split_records
from tierhouse.sources.routing import route_columns

#: Files share something worth reporting from one record in so many on.
ONE_IN = 10


def record_fingerprint(fields: Column) -> Column:
    """128 bits of a record's fields without spaces at their ends and empty fields at the record's end;
    NULL for a record with nothing but empty fields."""
    texts = F.transform(fields, lambda f: F.trim(F.coalesce(f, F.lit(""))))
    last = F.array_max(F.transform(texts, lambda f, i: F.when(f != "", i + 1)))
    return F.when(last.isNotNull(), F.unhex(F.md5(F.to_json(F.slice(texts, F.lit(1), last)))))


def resent_files(files: DataFrame) -> DataFrame:
    """Pairs of landed files with the same target table that share records.

    ``files`` are landed files as :func:`tierhouse.sources.landed.split_records` takes them; those that
    belong to no raw table are left out. A pair is reported if it shares a record and at least
    a tenth of the smaller file's; repeats within a file count once. Columns: ``file_name`` and
    ``other_file`` (in code point order), ``target_table``, ``records``, ``other_records``,
    ``shared_records`` and ``is_copy``.
    """
    _, target, action = route_columns(F.col("file_name"))
    routed = files.where(action == "load")
    rows = write_once(split_records(routed).select("file_name", target.alias("target_table"), record_fingerprint(F.col("fields")).alias("record"))
                      .where("record is not null").distinct(), "record-fingerprints")

    summed = [F.count("*").alias("records"), F.bit_xor(F.xxhash64("record")).alias("folded"),
              F.sum(F.xxhash64(F.lit(1), "record").cast("decimal(38,0)")).alias("total")]
    per_file = rows.groupBy("target_table", "file_name").agg(*summed)
    sets = per_file.groupBy("target_table", "records", "folded", "total").agg(F.min("file_name").alias("set"), F.collect_list("file_name").alias("names"))
    # One row per file: small beside its records.
    sets = write_once(sets.select("set", "target_table", "records", "names"), "record-sets")

    held = rows.withColumnRenamed("file_name", "set").join(sets.select("set", F.col("records").alias("size")), "set")
    spread = held.groupBy("target_table", "record").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = write_once(held.join(spread, ["target_table", "record"]), "shared-records")

    # Records of a set by how many sets hold them, most first: how many are at least as common.
    commoner = F.sum("n").over(Window.partitionBy("set").orderBy(F.col("holders").desc()))
    droppable = (shared.groupBy("set", "size", "holders").agg(F.count("*").alias("n")).withColumn("n", commoner)
                 .where(F.col("n") < F.ceil(F.col("size") / ONE_IN)).groupBy("set").agg(F.min("holders").alias("too_common")))
    looking = shared.join(droppable, "set", "left").where("too_common is null or holders < too_common")
    looking = looking.select("target_table", "record", F.col("set").alias("small"), F.col("size").alias("small_size"))
    larger = (F.col("size") > F.col("small_size")) | (F.col("size") == F.col("small_size")) & (F.col("set") > F.col("small"))
    pairs = looking.join(shared, ["target_table", "record"]).where(larger).select("small", "small_size", "set").distinct()
    records_of = lambda name: shared.select(F.col("set").alias(name), "record")
    counted = (pairs.join(records_of("small"), "small").join(records_of("set"), ["set", "record"])
               .groupBy("small", "small_size", "set").agg(F.count("*").alias("shared_records")).where(F.col("shared_records") * ONE_IN >= F.col("small_size")))

    left = sets.select(F.col("set").alias("small"), F.col("names").alias("small_names"))
    across = (counted.join(left, "small").join(sets, "set")
              .select("target_table", "shared_records", F.col("small_size").alias("size_a"), F.col("records").alias("size_b"),
                      F.explode("small_names").alias("a"), "names").withColumn("b", F.explode("names")).drop("names"))
    copies = (sets.where(F.size("names") > 1)
              .select("target_table", F.col("records").alias("shared_records"), F.col("records").alias("size_a"), F.col("records").alias("size_b"),
                      F.explode("names").alias("a"), "names").withColumn("b", F.explode("names")).drop("names").where("a < b"))
    swap = F.col("a") > F.col("b")
    pick = lambda one, other: F.when(swap, F.col(other)).otherwise(F.col(one))
    return across.unionByName(copies).select(
        pick("a", "b").alias("file_name"), pick("b", "a").alias("other_file"), "target_table",
        pick("size_a", "size_b").alias("records"), pick("size_b", "size_a").alias("other_records"), "shared_records",
        ((F.col("size_a") == F.col("shared_records")) & (F.col("size_b") == F.col("shared_records"))).alias("is_copy"))
