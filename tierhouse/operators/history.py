"""Version histories: next and previous rows of the same key.

``with_neighbours`` returns, for every row, values of the next and/or
previous row of the same key in a total order. Rows are range-partitioned along
``(key, order...)`` (see :func:`tierhouse.operators.keys.in_order`), so a key that
holds a third of all rows is spread over many partitions and tasks. Rows at a
partition's edge take their neighbour from the first or last row of the adjacent
one (one row per partition, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.keys import PARTITION, PLACE, in_order

KEY = "_nk"


def with_neighbours(df: DataFrame, key: "str | Column", order: Sequence[str], values: Sequence[str],
                    want_next: bool = True, want_prev: bool = False,
                    partitions: int | None = None) -> DataFrame:
    """Add ``_next_<v>`` / ``_prev_<v>`` for each ``v`` in ``values`` plus
    ``_has_next`` / ``_has_prev``. ``order`` (ascending, NULLs first) must
    order rows of a key totally, or tied rows must agree on ``values``.
    NULL keys form one group."""
    key_col = F.col(key) if isinstance(key, str) else key
    cols = df.columns
    rows = in_order(df.withColumn(KEY, key_col), [KEY, *order], partitions)
    payload = F.struct(F.col(KEY).alias("k"), *[F.col(v).alias(v) for v in values])
    w = Window.partitionBy(PARTITION).orderBy(PLACE)
    # One row per partition: what its neighbours hold next to it.
    edges = rows.groupBy(PARTITION).agg(F.min_by(payload, PLACE).alias("_first"), F.max_by(payload, PLACE).alias("_last"))
    ew = Window.orderBy(PARTITION)
    edges = edges.select(PARTITION, F.lead("_first").over(ew).alias("_next_first"), F.lag("_last").over(ew).alias("_prev_last"))
    out = rows
    if want_next:
        out = out.withColumn("_nx_in", F.lead(payload).over(w))
    if want_prev:
        out = out.withColumn("_pv_in", F.lag(payload).over(w))
    out = out.join(F.broadcast(edges), PARTITION)
    if want_next:
        out = out.withColumn("_nx", F.coalesce(F.col("_nx_in"), F.col("_next_first")))
    if want_prev:
        out = out.withColumn("_pv", F.coalesce(F.col("_pv_in"), F.col("_prev_last")))
    return _finish(out, cols, values, want_next, want_prev)


def _finish(out: DataFrame, cols, values, want_next, want_prev) -> DataFrame:
    extra = []
    for flag, src, prefix in ((want_next, "_nx", "_next_"), (want_prev, "_pv", "_prev_")):
        if not flag:
            continue
        same = F.col(src).isNotNull() & F.col(f"{src}.k").eqNullSafe(F.col(KEY))
        extra.append(same.alias(f"_has_{prefix.strip('_')}"))
        extra += [F.when(same, F.col(f"{src}.{v}")).alias(f"{prefix}{v}") for v in values]
    return out.select(*cols, *extra)


def close_intervals(df: DataFrame, key: "str | Column", start: str, end: str,
                    tiebreak: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Replace ``end`` by the next version's start minus one day (NULL for
    the last version); versions order by start (NULLs first), then
    ``tiebreak``. The source end date is discarded."""
    n = with_neighbours(df, key, [start, *tiebreak], [start], partitions=partitions)
    return n.withColumn(end, F.date_sub(F.col(f"_next_{start}"), 1)).drop(f"_next_{start}", "_has_next")


def join_histories(left: DataFrame, right: DataFrame, key: str, start: str, end: str,
                   partitions: int | None = None) -> DataFrame:
    """One history of both sides: a period begins wherever a version of either begins.

    Each side has ``key``, ``start`` and columns of its own, at most one row per key and start; a
    version holds until the key's next one. Columns of a side without a version yet are NULL.
    ``end`` is the next period's start, NULL for the last.

    The sweep over all starts carries the last version of each side forward. Rows are
    range-partitioned along (key, start), and what is open at a partition's end is carried
    into the next through one row per partition, so a long history is spread over many tasks.
    """
    sides = {"_left": [c for c in left.columns if c not in (key, start)], "_right": [c for c in right.columns if c not in (key, start)]}
    starts = (left.select(key, start, F.struct(*sides["_left"]).alias("_left"))
              .unionByName(right.select(key, start, F.struct(*sides["_right"]).alias("_right")), allowMissingColumns=True)
              .groupBy(key, start).agg(*(F.first(s, ignorenulls=True).alias(s) for s in sides)))
    rows = in_order(starts, [key, start], partitions)
    mine = Window.partitionBy(PARTITION, key).orderBy(PLACE)
    filled = rows.withColumns({s: F.last(s, ignorenulls=True).over(mine.rowsBetween(Window.unboundedPreceding, 0)) for s in sides})
    edges = filled.groupBy(PARTITION).agg(F.min_by(F.struct(key, start), PLACE).alias("_first"), F.max_by(F.struct(key, *sides), PLACE).alias("_last"))
    # A key that ends one partition and fills those before it: its versions so far.
    so_far = Window.partitionBy(f"_last.{key}").orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, 0)
    carried = edges.select(PARTITION, "_first", F.struct(F.col(f"_last.{key}").alias("k"), *(
        F.last(F.col(f"_last.{s}"), ignorenulls=True).over(so_far).alias(s) for s in sides)).alias("_open"))
    order = Window.orderBy(PARTITION)
    carried = carried.select(PARTITION, F.lag("_open").over(order).alias("_before"), F.lead("_first").over(order).alias("_after"))
    joined = filled.withColumn("_next", F.lead(start).over(mine)).join(F.broadcast(carried), PARTITION)
    value = {s: F.coalesce(F.col(s), F.when(F.col("_before.k").eqNullSafe(F.col(key)), F.col(f"_before.{s}"))) for s in sides}
    after = F.when(F.col(f"_after.{key}").eqNullSafe(F.col(key)), F.col(f"_after.{start}"))
    return (joined.select(key, start, F.coalesce("_next", after).alias(end), *(value[s].alias(s) for s in sides))
            .select(key, start, end, *(F.col(s)[c].alias(c) for s, columns in sides.items() for c in columns)))
