"""Keep the best row per key.

Implemented as a hash/sort aggregate of ``min(struct(order..., payload...))``
rather than a ``row_number`` window. The aggregate is computed partially on
the map side before the shuffle, so a key that holds a third of all rows
still reaches the reducer as one row per map task: hot keys cost no more
than cold ones. The same expression works in a streaming aggregation, where
the state keeps a single struct per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.ordering import order_key

BEST = "_best"


def best_row_struct(df: DataFrame, keys: Sequence[str], order: Sequence) -> Column:
    """The struct whose minimum is the best row: order fields, then every
    non-key column (so ties among the order fields fall to the remaining
    columns in schema order, ascending, NULLs first)."""
    payload = [F.col(c).alias(c) for c in df.columns if c not in keys]
    return F.struct(*order_key(df.schema, order), *payload)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the first row by
    ``order``, ties broken by all other columns in schema order.

    ``order`` uses the spec of :func:`tierhouse.functions.ordering.order_key`,
    e.g. ``[("cst_create_date", "desc", "last")]`` for "latest date wins,
    undated rows lose".
    """
    keys = list(keys)
    best = best_row_struct(df, keys, order)
    agg = df.groupBy(*keys).agg(F.min(best).alias(BEST))
    return agg.select(*[F.col(c) if c in keys else F.col(f"{BEST}.{c}").alias(c) for c in df.columns])


def count_and_keep_first(df: DataFrame, keys: Sequence[str], order: Sequence,
                         count_name: str) -> DataFrame:
    """Like :func:`keep_latest`, plus the number of input rows per key."""
    keys = list(keys)
    best = best_row_struct(df, keys, order)
    agg = df.groupBy(*keys).agg(F.min(best).alias(BEST), F.count(F.lit(1)).alias(count_name))
    cols = [F.col(c) if c in keys else F.col(f"{BEST}.{c}").alias(c) for c in df.columns]
    return agg.select(*cols, F.col(count_name))
