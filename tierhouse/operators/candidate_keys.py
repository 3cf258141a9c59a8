"""Which sets of columns identify a row.

Two rows that agree in some columns rule out every set within them. The search keeps
the largest such sets found so far. The smallest sets within none of them are the only candidates
left, and counting the hashes of their values tells which really identify rows. Each of the others has
rows that collide; a few of those are looked up, and the columns in which they
agree rule out more sets. It ends when every candidate holds.

Most candidates collide often, also within a part of the rows: two equal rows of the part are
two rows of the table. So a large table is first searched in a part of bounded size. The few
candidates left are then tried on all rows: first by a share of their hashes, which holds
all rows of the values it covers, then by a hash for every row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.session import write_once

#: Colliding pairs looked up for each candidate. More pairs may save rounds; the result is the same.
PAIRS = 256
#: Tables of more rows than this are first searched in about so many of their rows, then by a share of their hashes.
ROWS_AT_ONCE = 100_000
SHARE = 16


def smallest_outside(agreed: Iterable[frozenset], columns: frozenset) -> set[frozenset]:
    """The smallest sets of columns that lie within none of the ``agreed`` sets."""
    found = {frozenset()}
    for some in agreed:
        inside = {s for s in found if s <= some}
        found -= inside
        grown = {s | {c} for s in inside for c in columns - some}
        found |= {s for s in grown if not any(t < s for t in found | grown)}
    return found


def _hashes(sets: list[frozenset], columns: list[str]) -> Column:
    """For each set of columns its place in ``sets`` and a hash of the row's values in it, NULL equal to NULL."""
    # Hashing skips NULLs, so which columns are NULL is hashed too.
    parts = [[x for c in columns if c in s for x in (F.col(c), F.col(c).isNull())] for s in sets]
    return F.inline(F.array(*[F.struct(F.lit(i).alias("set"), F.xxhash64(*p).alias("hash")) for i, p in enumerate(parts)]))


def _colliding(rows: DataFrame, sets: list[frozenset], columns: list[str], share: int = 1) -> dict[frozenset, list]:
    """Some pairs of rows for each set of columns in which rows are equal, looked for among one hash in ``share``."""
    in_share = F.pmod("hash", F.lit(share)) == 0
    hashed = rows.select(_hashes(sets, columns)).where(in_share)
    repeated = hashed.groupBy("set", "hash").agg(F.count("*").alias("n")).where("n > 1")
    # One hash of every slot, so PAIRS for each set at most; the rarest, so that few rows are looked up.
    slot = F.pmod(F.xxhash64("hash"), F.lit(PAIRS)).alias("slot")
    picked = repeated.groupBy("set", slot).agg(F.min_by("hash", "n").alias("hash")).select("set", "hash").collect()
    if not picked:
        return {}
    listed = F.broadcast(rows.sparkSession.createDataFrame(picked, "set int, hash long"))
    row = F.struct(*columns)
    pairs = (rows.select(*columns, _hashes(sets, columns)).where(in_share).join(listed, ["set", "hash"])
             .groupBy("set", "hash").agg(F.min(row).alias("a"), F.max(row).alias("b")).collect())  # PAIRS rows per set at most
    found = {sets[i]: [(r["a"], r["b"]) for r in pairs if r["set"] == i] for i in {r["set"] for r in picked}}
    return {s: some if any(s <= _agreed(a, b, columns) for a, b in some) else _equal(rows, s, columns) for s, some in found.items()}


def _equal(rows: DataFrame, some: frozenset, columns: list[str]) -> list:
    """Pairs of rows equal in a set of columns by value, for when different values had the same hash."""
    row = F.struct(*columns)
    grouped = rows.groupBy(*[c for c in columns if c in some]).agg(F.min(row).alias("a"), F.max(row).alias("b"), F.count("*").alias("n"))
    return [(r["a"], r["b"]) for r in grouped.where("n > 1").select("a", "b").limit(PAIRS).collect()]


def _agreed(a, b, columns: list[str]) -> frozenset:
    return frozenset(c for c in columns if a[c] == b[c])


def candidate_keys(df: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> list[tuple[str, ...]]:
    """All smallest sets of columns in which no two different rows of ``df`` are equal.

    Rows equal in every column are one row. With no more than one row, each single column is a key.
    """
    names = df.columns
    columns = [f"c{i}" for i in range(len(names))]
    rows = write_once(df.toDF(*columns).distinct(), "distinct-rows")
    searches = [(rows, 1)]
    if (count := rows.count()) > rows_at_once:
        part = write_once(rows.sample(rows_at_once / count, seed=0), "some-rows")
        searches = [(part, 1), (rows, SHARE), (rows, 1)]
    agreed: set[frozenset] = {frozenset()}  # a key has a column at least
    for searched, share in searches:
        known: set[frozenset] = set()  # no rows collide in this search
        while open_sets := sorted(smallest_outside(agreed, frozenset(columns)) - known, key=sorted):
            collided = {s: pairs for s, pairs in _colliding(searched, open_sets, columns, share).items() if pairs}
            known |= set(open_sets) - set(collided)
            agreed |= {_agreed(a, b, columns) for pairs in collided.values() for a, b in pairs}
            agreed = {s for s in agreed if not any(s < t for t in agreed)}
    return [tuple(names[columns.index(c)] for c in columns if c in s) for s in sorted(smallest_outside(agreed, frozenset(columns)), key=lambda s: (len(s), sorted(s)))]
