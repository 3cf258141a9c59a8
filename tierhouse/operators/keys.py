"""Dense surrogate keys and key-violation checks.

``surrogate_key`` numbers every row 1..N in a total order without the
single-partition exchange that ``row_number().over(Window.orderBy(...))``
plans. Rows are range-partitioned and sorted by Spark and written once; a
running total of the partition sizes (one row per partition) is broadcast as
the offset.

A live view can't write anything, so its SQL text cuts the rows into range
buckets by a few boundary tuples sampled when the view is published
(``bucket_bounds``, ``bucket_sql``, ``numbered_sql``). The keys are the same.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse.session import write_once

PARTITION, PLACE = "_range", "_place"
BUCKET = "_key_bucket"
ROWS_PER_BUCKET = 250_000
MAX_BUCKETS = 4096
SAMPLES_PER_BUCKET = 32


def _tree(bounds: list, test, leaf):
    """A balanced tree over bucket ids: log2(#bounds) tests per row."""
    def build(lo: int, hi: int):
        # bucket ids lo..hi; bounds[lo..hi-1] separate them
        if lo == hi:
            return leaf(lo)
        mid = (lo + hi + 1) // 2
        return test(bounds[mid - 1], build(lo, mid - 1), build(mid, hi))
    return build(0, len(bounds))


def bucket_bounds(df: DataFrame, order_cols: Sequence[str], rows_per_bucket: int = ROWS_PER_BUCKET,
                  max_buckets: int = MAX_BUCKETS, seed: int = 7) -> list:
    """Sorted boundary tuples that cut ``df`` into buckets of about
    ``rows_per_bucket`` rows along ``order_cols`` (ascending, NULLs first).

    Taken from a sample bounded by ``max_buckets * SAMPLES_PER_BUCKET`` rows;
    an empty list means a single bucket.
    """
    n = df.count()
    buckets = min(max_buckets, max(1, math.ceil(n / rows_per_bucket)))
    if buckets == 1:
        return []
    key = F.struct(*[F.col(c) for c in order_cols])
    fraction = min(1.0, SAMPLES_PER_BUCKET * buckets / n)
    sample = (df.select(key.alias("k")).sample(False, fraction, seed)
              .orderBy(*[F.col(f"k.{c}").asc_nulls_first() for c in order_cols])
              .collect())
    picks: list = []
    for b in range(1, buckets):
        if not sample:
            break
        row = tuple(sample[min(len(sample) - 1, b * len(sample) // buckets)]["k"])
        if not picks or row != picks[-1]:
            picks.append(row)
    return picks


def sql_literal(value, dtype: T.DataType) -> str:
    """A Spark SQL literal of ``value`` typed as ``dtype``."""
    type_name = dtype.simpleString()
    if value is None:
        return f"CAST(NULL AS {type_name})"
    if isinstance(dtype, T.StringType):
        return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(dtype, T.DateType):
        return f"DATE'{value.isoformat()}'"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return f"CAST('{value.isoformat(sep=' ')}' AS {type_name})"
    if isinstance(dtype, T.BooleanType):
        return "TRUE" if value else "FALSE"
    return f"CAST('{value}' AS {type_name})"


def bucket_sql(bounds: list, fields: Sequence[T.StructField]) -> str:
    """SQL text of each row's bucket id for ``bounds`` (see :func:`bucket_bounds`)."""
    if not bounds:
        return "0"
    key = "named_struct(" + ", ".join(f"'{f.name}', `{f.name}`" for f in fields) + ")"

    def lit(b):
        return "named_struct(" + ", ".join(
            f"'{f.name}', {sql_literal(b[i], f.dataType)}" for i, f in enumerate(fields)) + ")"
    return _tree(bounds, lambda b, lo, hi: f"CASE WHEN {key} < {lit(b)} THEN {lo} ELSE {hi} END", str)


def numbered_sql(source_sql: str, columns: Sequence[str], order_cols: Sequence[str], name: str,
                 bucket_expr: str) -> str:
    """SQL that numbers ``source_sql`` as :func:`surrogate_key` does, for a live view."""
    cols = ", ".join(f"`{c}`" for c in columns)
    order = ", ".join(f"`{c}` ASC NULLS FIRST" for c in order_cols)
    return (
        f"WITH _src AS ({source_sql}),\n"
        f"_b AS (SELECT *, {bucket_expr} AS {BUCKET} FROM _src),\n"
        f"_sizes AS (SELECT {BUCKET}, count(1) AS _rows FROM _b GROUP BY {BUCKET}),\n"
        f"_offsets AS (SELECT {BUCKET}, coalesce(sum(_rows) OVER (ORDER BY {BUCKET} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _offset FROM _sizes)\n"
        f"SELECT /*+ BROADCAST(_offsets) */ CAST(_offset + row_number() OVER "
        f"(PARTITION BY _b.{BUCKET} ORDER BY {order}) AS BIGINT) AS `{name}`, {cols}\n"
        f"FROM _b JOIN _offsets ON _b.{BUCKET} = _offsets.{BUCKET}")


def in_order(df: DataFrame, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` written once in the given order (ascending, NULLs first), with
    each row's range partition as ``PARTITION`` and its place there, from 0,
    as ``PLACE``.

    Spark samples the ranges, so their size follows the number of shuffle
    partitions however many rows there are and however hot a leading key
    is. Rows equal in every order column share a range.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    # These ids hold the partition in their upper bits and a running number in the lower 33.
    rows = write_once(ranged.withColumn(PLACE, F.monotonically_increasing_id()), "ordered")
    return rows.withColumns({PARTITION: F.shiftright(PLACE, 33), PLACE: F.col(PLACE).bitwiseAND(F.lit((1 << 33) - 1))})


def surrogate_key(df: DataFrame, order_cols: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Prepend ``name``: 1..N by ``order_cols`` ascending, NULLs first.

    Rows equal in every order column are interchangeable, so include all
    output columns in ``order_cols`` for a fully determined numbering.
    """
    rows = in_order(df, order_cols, partitions)
    sizes = rows.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select(PARTITION, F.coalesce(before, F.lit(0)).alias("_offset"))  # one row per partition
    return (rows.join(F.broadcast(offsets), PARTITION)
            .select((F.col("_offset") + F.col(PLACE) + 1).cast("long").alias(name), *df.columns))


def key_violations(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys that repeat or are NULL (even once), with their row counts.

    A partial (map-side) aggregate: each task ships one count per key.
    """
    keys = list(keys)
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where((F.col(count_name) > 1) | any_null))
