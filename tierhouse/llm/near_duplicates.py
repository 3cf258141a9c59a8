"""Near-duplicate documents by fast similarity sketching.

Each document is the set of its distinct runs of five words. Its sketch
(Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching", FOCS 2017) throws
every element into a random bin, round after round, and each bin keeps the
smallest value of the earliest round that reached it. After ``bins`` random
rounds, one more round per bin is bound to fill that bin, so every coordinate is
filled whatever the size of the set, and the share of equal coordinates
concentrates around the Jaccard similarity.

Bands of coordinates name buckets. Documents that meet in a bucket form candidate
families, and inside a family the full sets are compared exactly. Families of any
size are cut into blocks and compared block by block, each comparison returning a
spanning forest of its links: no link is lost and no group is expanded into pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import constants, mix, shingles, slices, split_words, text_bytes
from tierhouse.operators.graph import connected_components
from tierhouse.session import write_once

SHINGLE = 5
#: At similarity 0.85, two documents miss each other in all bands with a
#: chance of (1 - 0.85**8)**40, three in a million.
ROWS, BANDS = 8, 40
BINS = ROWS * BANDS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Largest block of a family: documents, and elements of their sets.
BLOCK_DOCS, BLOCK_ELEMENTS = 1000, 1_000_000


def sketch(elements: np.ndarray, offsets: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` coordinates per non-empty set (CSR: elements and offsets)."""
    docs = len(offsets) - 1
    out = np.full((docs, bins), EMPTY)
    flat = out.reshape(-1)
    seeds = constants(2 * bins, 3)
    base = np.repeat(np.arange(docs) * bins, np.diff(offsets))
    for i in range(2 * bins):
        h = mix(elements ^ seeds[i])
        spot = (((h >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).astype(np.int64) if i < bins else i - bins
        value = (h & np.uint64(0xFFFFFFFF)) | np.uint64(i << 32)  # an earlier round always wins
        np.minimum.at(flat, base + spot, value)
        open_docs = (out == EMPTY).any(axis=1)
        if not open_docs.any():
            break
        stay = open_docs[base // bins]
        if not stay.all():
            elements, base = elements[stay], base[stay]
    return out


def band_keys(sketches: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit bucket name per band of ``rows`` coordinates."""
    bands = sketches.shape[1] // rows
    parts = sketches.reshape(len(sketches), bands, rows) * constants(rows, 4)
    return mix(parts.sum(axis=2, dtype=np.uint64) + constants(bands, 5)).view(np.int64)


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; words fold A-Z and split at ASCII white space."""
    hashes, off = shingles(split_words(*text_bytes(texts), fold_case=True), size)
    return [np.unique(hashes[a:b]) for a, b in zip(off[:-1], off[1:])]


def _describe(threshold_pct: int, size: int):
    # Sets this small differ by more than the threshold unless they are equal.
    least = next(n for n in range(1, 1000) if 100 * n >= threshold_pct * (n + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1), size)
            counts = np.array([len(s) for s in sets], np.int64)
            bands: list = [None] * len(sets)
            order = [i for i in np.argsort(counts, kind="stable") if counts[i] >= least]
            at = 0
            while at < len(order):  # sets of like size together, a cache's worth at a time
                to = at + 1
                total = counts[order[at]]
                while to < len(order) and to - at < 256 and total + counts[order[to]] <= 1 << 16:
                    total += counts[order[to]]
                    to += 1
                part = order[at:to]
                offsets = np.concatenate([[0], np.cumsum(counts[part])])
                for i, keys in zip(part, band_keys(sketch(np.concatenate([sets[i] for i in part]), offsets))):
                    bands[i] = keys
                at = to
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(counts),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                         pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "set_key", "bands"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary()), *batch.columns[2:]],
                                             ["doc_id", "elements", "family", "n_blocks"])

    return run


def similar_pairs(sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Boolean matrix: ``100 * |A and B| >= threshold_pct * |A or B|``, exactly.

    Elements found in one set only never count towards an intersection, so the
    product runs over the shared ones, a slice of them at a time.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, codes, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[codes] > 1
    new = np.cumsum(seen > 1) - 1
    owner, codes = owner[shared], new[codes[shared]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for low in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [low, low + width])
        present = np.zeros((len(sets), width), np.float32)
        present[owner[a:b], codes[a:b] - low] = 1
        both += present @ present.T
    both = both.astype(np.int64)
    return 100 * both >= threshold_pct * (sizes[:, None] + sizes[None, :] - both)


def _link(threshold_pct: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        linked = similar_pairs([np.frombuffer(x, np.uint64) for x in table.column("elements").to_pylist()], threshold_pct)
        # Walk each component once; its smallest id stands for it.
        src, dst = [], []
        unseen = np.ones(len(ids), bool)
        for i in np.argsort(ids, kind="stable"):
            if not unseen[i]:
                continue
            unseen[i] = False
            front = np.array([i])
            while len(front):
                front = np.flatnonzero(linked[front].any(axis=0) & unseen)
                unseen[front] = False
                src.append(ids[front])
                dst.append(np.full(len(front), ids[i]))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        return pa.table({"src": pa.array(join(src), pa.int64()), "dst": pa.array(join(dst), pa.int64())})

    return run


def near_duplicates(docs: DataFrame, threshold_pct: int = 85, shingle: int = SHINGLE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable over links of at least
    ``threshold_pct`` percent Jaccard similarity, and ``kept`` marks the row that
    carries it. Null, empty and word-free texts have an empty set and link with
    nothing. Rows without an id are never linked, have a null component and are
    kept; rows that repeat an id share its component. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    described = write_once(texts.mapInArrow(
        _describe(threshold_pct, shingle), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    # Equal sets count as one document, its smallest id.
    firsts = (described.where("doc_id is not null and set_key is not null").groupBy("set_key")
              .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands")))
    firsts = write_once(firsts, "sets")
    spots = firsts.select("first_id", F.explode("bands").alias("bucket"))
    hubs = spots.groupBy("bucket").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("_top")).where("hub < _top")
    met = spots.join(hubs, "bucket").where("first_id <> hub").select(F.col("first_id").alias("src"), F.col("hub").alias("dst"))
    families = connected_components(met.select(F.col("src").alias("node")).limit(0), met.distinct())
    # Rows that repeat an id add their sets to the same family.
    sized = described.where("n_shingles > 0").join(families, F.col("doc_id") == F.col("node")).groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS)).cast("int").alias("n_blocks"))
    members = families.join(sized, "component").select("node", F.col("component").alias("family"), "n_blocks")
    sets = (texts.join(members, F.col("doc_id") == F.col("node")).select("doc_id", "text", "family", "n_blocks")
            .mapInArrow(_sets(shingle), "doc_id long, elements binary, family long, n_blocks int"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    paired = (sets.withColumn("own", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select("doc_id", "elements", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = paired.groupBy("family", "low", "high").applyInArrow(_link(threshold_pct), "src long, dst long")
    groups = connected_components(links.select(F.col("src").alias("node")).limit(0), links)
    component = F.coalesce("component", "first_id", "doc_id")
    return (described.join(firsts.select("set_key", "first_id"), "set_key", "left")
            .join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate group: that of the smallest id,
    or one without an id where no row of the group has any.

    Rows are told apart by a key of their own, written with them once, so rows that
    repeat an id or have none are compared like all others.
    """
    names = docs.columns
    docs = docs.toDF(*(f"c{i}" if c in ("_row", "_id", "_dropped") else c for i, c in enumerate(names)))
    keyed = write_once(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
    copies = write_once(near_duplicates(keyed, id_col="_row", **options).where("not kept")
                        .select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")), "copies")
    members = (copies.union(copies.select("_group", "_group").distinct())
               .join(keyed.select("_row", F.col(id_col).alias("_id")), "_row"))
    stay = members.groupBy("_group").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row"))["_row"].alias("_row"))
    dropped = members.join(stay.select("_row"), "_row", "left_anti").select(F.col("_row").alias("_dropped"))
    return keyed.join(dropped, F.col("_row") == F.col("_dropped"), "left_anti").drop("_row").toDF(*names)
