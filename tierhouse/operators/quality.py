"""Row-level quality rules: reasons arrays, zone splits and rule counts.

All rules are column expressions evaluated in one projection; counting the
rules is a single aggregate with one ``count_if`` per rule, so a report over
the whole table is one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CURATED = "curated"
QUARANTINE = "quarantine"


def reasons_column(rules: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names of the rules that hold, in rule order; empty if none.

    A rule whose condition is NULL (unknown) does not hold.
    """
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_compact(F.array(*flagged))


def quarantine_split(df: DataFrame, rules: Sequence[tuple[str, Column]],
                     reasons: str = "reasons", zone: str = "zone") -> DataFrame:
    """Tag every row with its reasons and its zone: each row lands in exactly
    one of ``curated`` or ``quarantine``; no row is lost or added."""
    tagged = df.withColumn(reasons, reasons_column(rules))
    return tagged.withColumn(zone, F.when(F.size(reasons) > 0, F.lit(QUARANTINE)).otherwise(F.lit(CURATED)))


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]],
                name: str = "rule", count: str = "rows") -> DataFrame:
    """One row per rule with the number of rows breaking it (0 included)."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_r{i}")
                      for i, (_, cond) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias(name), F.col(f"_r{i}").cast("long").alias(count))
        for i, (rule, _) in enumerate(rules)]))
    return counts.select(stacked.alias("_s")).select(f"_s.{name}", f"_s.{count}")


INT32 = (-(2 ** 31), 2 ** 31 - 1)


def conform_schema(df: DataFrame, widths=None, required: Sequence[str] = (), ranges=None,
                   name: str = "violations") -> DataFrame:
    """Keep every row and list how it breaks the declared schema.

    Entries are ``<column>:missing`` (NULL in a required column),
    ``<column>:too_long`` (more characters than the declared width) and
    ``<column>:out_of_range`` (outside a declared integer range), in column
    order; the array is empty for a conforming row.
    """
    widths, ranges = dict(widths or {}), dict(ranges or {})
    checks = []
    for c in df.columns:
        col = F.col(c)
        if c in required:
            checks.append(F.when(col.isNull(), F.lit(f"{c}:missing")))
        if c in widths:
            checks.append(F.when(F.length(col) > widths[c], F.lit(f"{c}:too_long")))
        if c in ranges:
            lo, hi = ranges[c]
            checks.append(F.when((col < lo) | (col > hi), F.lit(f"{c}:out_of_range")))
    return df.withColumn(name, F.array_compact(F.array(*checks)))
