"""Nearest vectors by inner product, found along several Hilbert curves.

Vectors are projected at random to a few dimensions and numbered along a Hilbert curve,
once for each of several projections and shifts. Spark range-partitions the vectors by
curve position. Close vectors mostly lie close on one of the curves, so a query meets
good candidates among its neighbours there; the best of all curves, merged and ranked by
their exact inner products, give each query a floor that its nearest vectors must reach.

A second pass completes the answer. Vectors lie in slabs, runs of the first curve, and each
slab in cells with a centre and a radius. A query skips every cell that can't hold a vector
above its floor and is compared with the others block by block. On clustered vectors
most cells are skipped. On vectors without structure none can be, and no curve alone would
find most neighbours; there, the second pass is what makes the result whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import release_memory
from tierhouse.session import write_once

CURVES = 3
#: Projected dimensions and bits for each; together they fit a signed 64-bit key.
DIMENSIONS, BITS = 7, 9
#: Neighbours on either side along a curve that a query is compared with, at least.
WINDOW = 1024
SLAB_ROWS = 65_536
CELL_ROWS = 512
QUERY_ROWS = 1024


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along the Hilbert curve of integer ``points`` (rows) with ``bits`` bits a dimension.

    Each level of the curve is a smaller copy of the whole, mirrored or turned; undoing that from
    the highest bit down leaves coordinates whose interleaved bits are the position's Gray code.
    """
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        below = level - 1
        for axis in range(len(x)):
            high = (x[axis] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            if axis:
                x[axis] ^= swap
        level >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    level = top
    while level > 1:
        flip ^= np.where((x[-1] & level) != 0, level - 1, 0)
        level >>= 1
    x ^= flip
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            keys = (keys << 1) | ((x[axis] >> bit) & 1)
    return keys


def curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Positions of the vectors' directions along one curve; every curve has its own projection and shift."""
    rng = np.random.default_rng([curve, vectors.shape[1]])
    axes = rng.standard_normal((vectors.shape[1], DIMENSIONS))
    shift = rng.random(DIMENSIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # A random projection of a unit vector is close to a standard normal: four deviations each way, and room for the shift.
    grid = np.clip(((unit @ axes + 4) / 8 + shift) / 2, 0, 1 - 1e-9)
    return hilbert_keys((grid * (1 << BITS)).astype(np.int64), BITS)


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors stored as bytes, the first of which gives their precision, as rows of a matrix."""
    rows = column.to_pylist()
    kind = np.dtype(f"<f{rows[0][0]}")
    flat = np.frombuffer(b"".join(r[1:] for r in rows), kind)
    return flat.reshape(len(rows), -1).astype(np.float64)


def _first_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> np.ndarray:
    """Rows to keep of a sorted run: of equal vectors, those with the ``copies`` smallest ids, each once.

    More can't be among any query's ``copies - 1`` nearest, since equal vectors tie and smaller ids win.
    """
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
    _, group = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, group))
    g, i = group[order], ids[order]
    fresh = np.concatenate([[True], (g[1:] != g[:-1]) | (i[1:] != i[:-1])])
    starts = np.concatenate([[True], g[1:] != g[:-1]])
    nth = np.cumsum(fresh)
    nth -= np.maximum.accumulate(np.where(starts, nth, 0)) - 1
    return np.sort(order[fresh & (nth <= copies)])


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
          floors: np.ndarray | None = None) -> Iterator[tuple[int, int, float]]:
    """``(query, vector, score)`` of each query's ``k`` best other vectors here that reach its floor."""
    rough = queries.astype(np.float32) @ vectors.astype(np.float32).T
    # Single precision picks, double precision decides.
    slack = 1e-5 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    least = np.full(len(queries), -np.inf) if floors is None else floors
    if len(ids) > k:
        least = np.maximum(least, np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k])
    at, to = np.nonzero((rough >= (least - slack)[:, None]) & (rough > -np.inf))
    scores = np.einsum("ij,ij->i", queries[at], vectors[to])
    order = np.lexsort((ids[to], -scores, at))
    at, to, scores = at[order], to[order], scores[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    for a, t, s in zip(at[place < k], to[place < k], scores[place < k]):
        yield int(query_ids[a]), int(ids[t]), float(s)


PAIRS = "query_id long, vec_id long, score double"


def _pairs(found: Iterable[tuple[int, int, float]]) -> pa.RecordBatch:
    rows = list(found)
    columns = list(zip(*rows)) if rows else [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                                      ["query_id", "vec_id", "score"])


def _packer(copies: int, kind: str) -> Callable:
    """Vectors as bytes with their curve positions, without those that take no part."""
    head = bytes([np.dtype(kind).itemsize])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists, asked = (batch.column(i) for i in range(3))
            ids = ids.to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = flat.reshape(len(ids), -1)
            asked = asked.to_numpy(zero_copy_only=False).astype(bool)
            keep = np.isfinite(vectors).all(1) & (vectors != 0).any(1)
            ids, vectors, asked = ids[keep], vectors[keep] + 0.0, asked[keep]
            if not len(ids):
                continue
            searched = np.zeros(len(ids), bool)
            searched[_first_copies(ids, vectors, copies)] = True
            use = searched | asked
            ids, vectors, asked, searched = ids[use], vectors[use], asked[use], searched[use]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([head + v.tobytes() for v in vectors.astype(kind)], pa.binary()), pa.array(asked), pa.array(searched),
                 *(pa.array(curve_keys(vectors, c)) for c in range(CURVES))],
                ["vec_id", "vector", "asked", "searched", *(f"key{c}" for c in range(CURVES))])
    return pack


def _along_curve(k: int) -> Callable:
    """Compare queries with their neighbours in a partition sorted by curve position."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, asked, searched = np.zeros(0, np.int64), None, np.zeros(0, bool), np.zeros(0, bool)
        done = 0  # rows before this one have been compared

        def compare(upto: int) -> pa.RecordBatch:
            q = np.flatnonzero(asked[done:upto]) + done
            if not len(q):
                return _pairs([])
            near = slice(max(0, done - WINDOW), upto + WINDOW)
            use = searched[near]
            return _pairs(_best(ids[q], vectors[q], ids[near][use], vectors[near][use], k) if use.any() else [])

        for batch in batches:
            for at in range(0, batch.num_rows, WINDOW):
                part = batch.slice(at, WINDOW)
                ids = np.concatenate([ids, part.column(0).to_numpy()])
                vectors = _matrix(part.column(1)) if vectors is None else np.concatenate([vectors, _matrix(part.column(1))])
                asked = np.concatenate([asked, part.column(2).to_numpy(zero_copy_only=False)])
                searched = np.concatenate([searched, part.column(3).to_numpy(zero_copy_only=False)])
                if len(ids) - done >= 2 * WINDOW:
                    yield compare(upto := len(ids) - WINDOW)
                    drop = max(0, upto - WINDOW)
                    ids, vectors, asked, searched = ids[drop:], vectors[drop:], asked[drop:], searched[drop:]
                    done = upto - drop
        if vectors is not None and done < len(ids):
            yield compare(len(ids))
    return search


def _within_slabs(k: int) -> Callable:
    """Compare the queries of each slab with its cells. Rows come by slab, vectors before queries."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slab, pending, cells = None, [], []

        def close() -> None:
            """Cut the slab's vectors, in curve order, into cells."""
            if not pending:
                return
            ids = np.concatenate([p[0] for p in pending])
            vectors = np.concatenate([p[1] for p in pending])
            pending.clear()
            keep = _first_copies(ids, vectors, k + 1)
            ids, vectors = ids[keep], vectors[keep]
            for at in range(0, len(ids), CELL_ROWS):
                part = vectors[at:at + CELL_ROWS]
                centre = part.mean(0)
                cells.append((ids[at:at + CELL_ROWS], part, centre, np.linalg.norm(part - centre, axis=1).max()))

        def ask(ids: np.ndarray, queries: np.ndarray, floors: np.ndarray) -> Iterator[tuple]:
            if not cells:
                return
            reach = queries @ np.array([c[2] for c in cells]).T + np.linalg.norm(queries, axis=1)[:, None] * np.array([c[3] for c in cells])
            open_cells = reach * (1 + 1e-9) + 1e-12 >= floors[:, None]
            for c in range(0, len(cells), 16):  # up to 16 cells share one matrix product
                some = open_cells[:, c:c + 16]
                q, use = np.flatnonzero(some.any(1)), np.flatnonzero(some.any(0)) + c
                if len(q):
                    yield from _best(ids[q], queries[q], np.concatenate([cells[u][0] for u in use]),
                                     np.concatenate([cells[u][1] for u in use]), k, floors[q])

        for batch in batches:
            slabs = batch.column(0).to_numpy()
            edges = np.flatnonzero(np.diff(slabs)) + 1
            for start, end in zip([0, *edges], [*edges, len(slabs)]):
                if slabs[start] != slab:
                    slab = slabs[start]
                    pending.clear()
                    cells.clear()
                    release_memory()
                part = batch.slice(start, end - start)
                is_query = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                n = int((~is_query).sum())
                if n:
                    pending.append((part.column(3).slice(0, n).to_numpy(), _matrix(part.column(4).slice(0, n))))
                if n < len(is_query):
                    close()
                    for at in range(n, len(is_query), QUERY_ROWS):
                        some = part.slice(at, QUERY_ROWS)
                        yield _pairs(ask(some.column(3).to_numpy(), _matrix(some.column(4)), some.column(5).to_numpy()))
    return search


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best pairs, every vector once."""
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _prepared(vectors: DataFrame, asked: str, k: int) -> DataFrame:
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"),
                          F.coalesce(F.expr(asked), F.lit(False)).alias("asked")).where("vec_id is not null and size(v) > 0")
    whole = rows.where(~F.exists("v", lambda x: x.isNull()))
    width = whole.agg(F.max(F.size("v"))).first()[0] or 1
    padded = F.when(F.size("v") < width, F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))).otherwise(F.col("v"))
    keys = ", ".join(f"key{c} long" for c in range(CURVES))
    kind = "<f4" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "<f8"
    packed = whole.withColumn("v", padded).mapInArrow(_packer(k + 1, kind), f"vec_id long, vector binary, asked boolean, searched boolean, {keys}")
    return write_once(packed, "vectors")


def curve_neighbours(packed: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best neighbours of each query along every curve."""
    columns = ("vec_id", "vector", "asked", "searched")
    return reduce(DataFrame.unionByName, (
        packed.select(*columns, f"key{c}").repartitionByRange(f"key{c}").sortWithinPartitions(f"key{c}", "vec_id")
        .select(*columns).mapInArrow(_along_curve(k), PAIRS) for c in range(CURVES)))


def nearest_vectors(vectors: DataFrame, asked: str, k: int = 20, complete: bool = True) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` (vec_id, embedding) for those that meet
    the SQL condition ``asked``.

    Nearness is the inner product in double precision, ties go to the smaller id, and a query
    with fewer other vectors gets them all. Rows without an id, and vectors that are null, empty, zero or
    hold a null or non-finite component, take no part. Shorter vectors count as filled up with
    zeros. Of rows that repeat an id, the nearest counts; none is its own neighbour. An empty table
    gives no rows. ``complete=False`` returns only what the curves find.
    """
    packed = _prepared(vectors, asked, k)
    found = curve_neighbours(packed, k)
    if not complete:
        return _ranked(found, k)
    best = _ranked(found, k)
    floors = best.where(F.col("rank") == k).select(F.col("query_id").alias("floor_id"), F.col("score").alias("floor"))
    rows = packed.where("searched").count()
    slabs = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows // SLAB_ROWS))
    cuts = packed.where("searched").stat.approxQuantile("key0", [i / slabs for i in range(1, slabs)], 0.1 / slabs) if rows else []
    cuts = F.lit(sorted({int(c) for c in cuts}) or [0])
    own_slab = F.size(F.filter(cuts, lambda c: c <= F.col("key0")))
    stored = packed.where("searched").select(own_slab.alias("slab"), F.lit(False).alias("is_query"), "key0", "vec_id", "vector", F.lit(None).cast("double").alias("floor"))
    queries = packed.where("asked").join(floors, F.col("vec_id") == F.col("floor_id"), "left").select(
        F.explode(F.sequence(F.lit(0), F.size(cuts))).alias("slab"), F.lit(True).alias("is_query"), "key0", "vec_id", "vector",
        F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    placed = stored.unionByName(queries).repartitionById(slabs, "slab").sortWithinPartitions("slab", "is_query", "key0", "vec_id")
    return _ranked(placed.mapInArrow(_within_slabs(k), PAIRS), k)
