"""Connected components with DataFrames.

Alternates the *large-star* and *small-star* rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is
one partial aggregate (minimum neighbour per node) and one join of the edge
list with it, so the work per round is linear in the edges and a node with
millions of neighbours is split by AQE like any skewed join key; no round
expands a component into all of its pairs. It converges in O(log^2 n)
rounds; at the end every component is a star around its smallest node.
The edge list is written to the shared folder after each round, so the
lineage stays one round deep. Two rounds are compared by the count and a
commutative checksum of their distinct edges, which is one scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierhouse.operators.keys import surrogate_key
from tierhouse.session import write_once

log = logging.getLogger(__name__)

SRC, DST = "src", "dst"


def _undirected(edges: DataFrame, distinct: bool = True) -> DataFrame:
    both = edges.select(SRC, DST).unionByName(edges.select(F.col(DST).alias(SRC), F.col(SRC).alias(DST)))
    both = both.where(F.col(SRC) != F.col(DST))
    return both.distinct() if distinct else both


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour v of u to the smallest of u's closed neighbourhood."""
    m = edges.groupBy(SRC).agg(F.least(F.min(DST), F.first(SRC)).alias("_m"))
    linked = edges.join(m, SRC).where(F.col(DST) > F.col(SRC))
    # Duplicates do not change the next round's minima; the round ends distinct.
    return _undirected(linked.select(F.col(DST).alias(SRC), F.col("_m").alias(DST)), distinct=False)


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = edges.where(F.col(DST) <= F.col(SRC))
    m = low.groupBy(SRC).agg(F.least(F.min(DST), F.first(SRC)).alias("_m"))
    linked = low.join(m, SRC).select(F.col(DST).alias(SRC), F.col("_m").alias(DST))
    return _undirected(linked.unionByName(m.select(F.col(SRC), F.col("_m").alias(DST))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksums of a distinct edge list."""
    h = F.xxhash64(SRC, DST)
    return tuple(edges.agg(F.count("*"), F.bit_xor(h), F.sum(F.shiftright(h, 20))).first())


def _numbered_components(nodes: DataFrame, edges: DataFrame, max_rounds: int) -> DataFrame:
    """Components of text nodes, found over their numbers in text order.

    The smallest number stands for the smallest text. Rounds over numbers shuffle
    less, and their minima are hash aggregates instead of sorts.
    """
    edges = edges.select(SRC, DST).where(F.col(SRC) != F.col(DST)).distinct()
    texts = nodes.select("node").union(edges.select(SRC)).union(edges.select(DST)).distinct()
    numbers = write_once(surrogate_key(texts, ["node"], "n"), "numbered-nodes")
    a, b = (numbers.select(F.col("node").alias(f"_{end}"), F.col("n").alias(f"{end}_n")) for end in (SRC, DST))
    linked = (edges.join(a, F.col(SRC) == F.col(f"_{SRC}")).join(b, F.col(DST) == F.col(f"_{DST}"))
              .select(F.col(f"{SRC}_n").alias(SRC), F.col(f"{DST}_n").alias(DST)))
    found = connected_components(numbers.select(F.col("n").alias("node")), linked, max_rounds)
    first = numbers.select(F.col("n").alias("component"), F.col("node").alias("_first"))
    return (numbers.join(found.withColumnRenamed("node", "n"), "n").join(first, "component")
            .select("node", F.col("_first").alias("component")))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``nodes`` (column ``node``)
    and of ``edges`` (columns ``src``, ``dst``); ``component`` is the
    smallest node of the component in the column type's ordering."""
    if isinstance(nodes.schema["node"].dataType, T.StringType):
        return _numbered_components(nodes, edges, max_rounds)
    e = write_once(_undirected(edges), "edges")
    before = _fingerprint(e)
    for round_no in range(max_rounds):
        e = write_once(_small_star(_large_star(e)), "edges")
        after = _fingerprint(e)
        if after == before:
            log.info("connected components converged after %s rounds", round_no + 1)
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centre = e.groupBy(SRC).agg(F.least(F.min(DST), F.first(SRC)).alias("component"))
    all_nodes = nodes.select("node").unionByName(e.select(F.col(SRC).alias("node"))).distinct()
    return (all_nodes.join(centre, all_nodes["node"] == centre[SRC], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
