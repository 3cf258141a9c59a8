"""Ledgers of processed objects and files.

``bookmark``: which landed objects are new or changed since the previous
run, judged by a ledger keyed by (bucket, object_name) that stores the
generation and size last processed. ``upsert_by_key``: replace ledger rows
by key, never adding a second row for a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT_KEY = ["bucket", "object_name"]


def latest_objects(events: DataFrame) -> DataFrame:
    """Per object, the notification with the largest generation (redelivered
    events count once). A partial aggregate of ``max(struct)``."""
    best = F.max(F.struct("generation", "size_bytes"))
    return (events.groupBy(*OBJECT_KEY).agg(best.alias("_e"))
            .select(*OBJECT_KEY, F.col("_e.generation").alias("generation"),
                    F.col("_e.size_bytes").alias("size_bytes")))


def changed_objects(current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Objects absent from the ledger ('new') or with another generation or
    size ('changed'); unchanged objects are left out."""
    seen = ledger.select(*OBJECT_KEY, F.col("generation").alias("_g"), F.col("size_bytes").alias("_s"))
    joined = current.join(seen, OBJECT_KEY, "left")
    change = (F.when(F.col("_g").isNull(), F.lit("new"))
              .when(~F.col("_g").eqNullSafe(F.col("generation")) | ~F.col("_s").eqNullSafe(F.col("size_bytes")),
                    F.lit("changed")))
    return (joined.select(*OBJECT_KEY, "generation", "size_bytes", change.alias("change"))
            .where(F.col("change").isNotNull()))


def upsert_by_key(ledger: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ledger rows whose key is in ``updates`` are replaced by the update."""
    keys = list(keys)
    kept = ledger.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*ledger.columns))


BOOKMARK_TABLE = "landed_object_bookmarks"


def bookmark_run(events: DataFrame, wh, layer: str = "bronze") -> DataFrame:
    """Objects that are new or changed since the last run, judged against the
    bookmark ledger; the ledger is then updated with what this run selected.
    Returns the selection as written (a stable table, not a re-plan)."""
    current = latest_objects(events)
    if wh.exists(layer, BOOKMARK_TABLE):
        ledger = wh.read(layer, BOOKMARK_TABLE)
    else:
        ledger = current.limit(0)
    changes = wh.replace(layer, BOOKMARK_TABLE + "_selection", changed_objects(current, ledger))
    wh.replace(layer, BOOKMARK_TABLE, upsert_by_key(ledger, changes.drop("change"), OBJECT_KEY))
    return changes
