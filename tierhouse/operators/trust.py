"""Learn which source to trust for each field from the sources' disagreement alone.

A statement is either the true value or a value drawn from those common in the
field, and each source is right with a chance of its own per field. Two estimates
take turns: how likely each stated value is the true one, given the chances, and
how often each source is right, given those values. Agreement on a rare value
counts for more than agreement on a common one.

Every round reads the grouped statements once, without a shuffle beyond one row per
field and source; only these chances pass through the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.session import write_once

log = logging.getLogger(__name__)

#: Chances stay this far from 0 and 1, so that one source never decides alone for good.
MARGIN = 0.001


@dataclass
class Resolved:
    #: Per key and field: ``first_stated``, ``most_stated`` and ``learned_value``.
    values: DataFrame
    #: Per field and source: ``trust``, the chance that a statement of it is true.
    trust: DataFrame


def _grouped(claims: DataFrame, keys: Sequence[str], sources: Sequence[str]) -> DataFrame:
    """One row per key and field: its statements by source, with each value's share of the field."""
    rows = claims.where(F.col("value").isNotNull() & F.col("field").isNotNull()).select(
        *keys, "field", "value", F.array_position(F.lit(list(sources)), F.col("source")).cast("int").alias("source")).where("source > 0")
    counts = rows.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_count"))
    totals = counts.groupBy("field").agg(F.sum("_count").alias("_total"))
    shares = counts.join(totals, "field").select("field", "value", (F.col("_count") / F.col("_total")).alias("share"))
    return (rows.join(shares, ["field", "value"]).groupBy(*keys, "field")
            .agg(F.array_sort(F.collect_set(F.struct("source", "value", "share"))).alias("claims")))


def _odds(trust: dict[str, list[float]], sources: int) -> Column:
    """Per row, the odds of each source in the row's field; even odds where nothing is known yet."""
    even = F.lit([1.0] * sources)
    if not trust:
        return even
    known = F.create_map(*chain.from_iterable((F.lit(f), F.lit([t / (1 - t) for t in row])) for f, row in trust.items()))
    return F.coalesce(F.try_element_at(known, F.col("field")), even)


def _scored(groups: DataFrame, trust: dict[str, list[float]], sources: int) -> DataFrame:
    """Adds ``stated``: every distinct value of the group with the logarithm of its weight."""
    return groups.withColumn("odds", _odds(trust, sources)).withColumn("stated", F.expr("""
        transform(array_distinct(transform(claims, c -> named_struct('value', c.value, 'share', c.share))),
                  s -> named_struct('score', aggregate(filter(claims, c -> c.value = s.value), ln(s.share),
                                                       (sum, c) -> sum + ln(1 + odds[c.source - 1] / s.share)),
                                    'value', s.value, 'share', s.share))"""))


def _learn(groups: DataFrame, trust: dict[str, list[float]], sources: int) -> dict[str, list[float]]:
    """One round: how often each source's statements are true, by the present chances."""
    weighed = (_scored(groups, trust, sources)
               .withColumn("top", F.expr("array_max(stated).score"))
               # The true value may also be one that no source states.
               .withColumn("all", F.expr("""aggregate(stated, greatest(0D, 1 - aggregate(stated, 0D, (sum, s) -> sum + s.share)) * exp(-top),
                                                      (sum, s) -> sum + exp(s.score - top))"""))
               .select("field", "odds", "stated", "top", "all", F.explode("claims").alias("c")))
    true = F.expr("exp(filter(stated, s -> s.value = c.value)[0].score - top) / all * odds[c.source - 1] / (odds[c.source - 1] + c.share)")
    out: dict[str, list[float]] = {}
    for field, source, chance in weighed.groupBy("field", "c.source").agg(F.avg(true)).collect():  # one row per field and source
        out.setdefault(field, [0.5] * sources)[source - 1] = min(max(chance, MARGIN), 1 - MARGIN)
    return out


def learn_trust(claims: DataFrame, keys: Sequence[str], sources: Sequence[str], tolerance: float = 0.005, rounds: int = 50) -> Resolved:
    """Settle every field of every key from ``claims`` (``keys``, ``field``, ``source``, ``value``).

    ``sources`` names the sources in their fixed order of preference, which
    ``first_stated`` follows; statements of others, NULL values and NULL fields are
    left out. A repeated statement counts once. ``most_stated`` settles ties at random,
    alike on every run. Learning ends when no chance moves by more than ``tolerance``.
    A source that states nothing for a field has no row in ``trust``.
    """
    groups = write_once(_grouped(claims, keys, sources), "claims")
    trust: dict[str, list[float]] = {}
    for _ in range(rounds):
        before, trust = trust, _learn(groups, trust, len(sources))
        if before and all(abs(a - b) <= tolerance for f in trust for a, b in zip(before[f], trust[f])):
            break
    for field, row in sorted(trust.items()):
        log.info("trust for %s: %s", field, ", ".join(f"{s} {t:.2f}" for s, t in zip(sources, row)))
    votes = F.transform("stated", lambda s: F.struct(
        F.size(F.filter("claims", lambda c: c["value"] == s["value"])).alias("votes"),
        F.xxhash64(*keys, "field", s["value"]).alias("draw"), s["value"].alias("value")))
    values = _scored(groups, trust, len(sources)).select(
        *keys, "field", F.col("claims")[0]["value"].alias("first_stated"),
        F.array_max(votes)["value"].alias("most_stated"), F.array_max("stated")["value"].alias("learned_value"))
    rows = [(f, s, t) for f, row in sorted(trust.items()) for s, t in zip(sources, row)]
    stated = groups.select("field", F.explode("claims.source").alias("n")).distinct()
    named = stated.select("field", F.element_at(F.lit(list(sources)), F.col("n")).alias("source"))
    learned = claims.sparkSession.createDataFrame(rows, "field string, source string, trust double")
    return Resolved(values, learned.join(named, ["field", "source"], "left_semi"))
