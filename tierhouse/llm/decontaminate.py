"""Benchmark passages in training documents, found through an FM-index per shard.

Documents are indexed once, a shard of about a million words at a time, and the
indexes are written as a table with one file per shard. Benchmark texts come to
the shards in blocks of bounded size; each block's phrases are looked up in every
index, so neither side is ever joined row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.phrase_index import PhraseIndex
from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import Words, release_memory, slices, split_words, text_bytes
from tierhouse.session import new_run_dir

#: Words are runs of digits, ASCII letters and all non-ASCII characters.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
WINDOW = 10
SHARD_WORDS = 1_000_000
#: Characters of benchmark text sent to the executors at a time.
BLOCK_CHARS = 4_000_000

INDEX_SCHEMA = ("shard long, doc_ids array<long>, offsets array<long>, n long, vocabulary binary, planes binary, "
                "counts binary, marks binary, samples binary")
FOUND_SCHEMA = "shard long, place int, spans array<struct<start:long,end:long>>, items array<string>"


def words_of(texts: pa.Array) -> Words:
    return split_words(*text_bytes(texts), separators=SEPARATORS, fold_case=True)


def _index(shard_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        ids: list = []
        hashes: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            row = PhraseIndex.build(np.concatenate(hashes), offsets).to_row()
            row |= {"shard": (part << 32) + number, "doc_ids": ids, "offsets": offsets.tolist()}
            return pa.RecordBatch.from_pylist([row], schema)

        schema = pa.schema([("shard", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                            ("n", pa.int64()), *((x, pa.binary()) for x in ("vocabulary", "planes", "counts", "marks", "samples"))])
        for batch in slices(batches):
            words = words_of(batch.column(1))
            at = 0
            while at < batch.num_rows:  # a shard ends after the document that fills it
                room = shard_words - sum(map(len, hashes))
                to = min(batch.num_rows, int(np.searchsorted(words.offsets, words.offsets[at] + room)))
                to = max(to, at + 1)
                ids += batch.column(0)[at:to].to_pylist()
                hashes.append(words.hashes[words.offsets[at]:words.offsets[to]])
                counts.append(np.diff(words.offsets[at:to + 1]))
                at = to
                if sum(map(len, hashes)) >= shard_words:
                    yield shard()
                    ids, hashes, counts, number = [], [], [], number + 1
        if ids:
            yield shard()

    return run


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shard_words: int = SHARD_WORDS) -> DataFrame:
    """An FM-index per shard of documents, written to the shared folder, one file each.

    Null texts count as empty. The table serves any number of searches.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = new_run_dir(spark, "phrase-index")
    (docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
     .mapInArrow(_index(shard_words), INDEX_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path))
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def _blocks(items: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[tuple[list[str], Words]]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("string")).toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= block_chars:
            yield ids, words_of(pa.array(texts, pa.string()))
            ids, texts, size = [], [], 0
    if ids:
        yield ids, words_of(pa.array(texts, pa.string()))


def phrases_by_length(words: Words, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Item numbers and windows; items shorter than a window are one phrase each."""
    counts = np.diff(words.offsets)
    for length in np.unique(np.minimum(counts, window)):
        if length:
            items = np.flatnonzero(counts >= window if length == window else counts == length)
            runs = counts[items] - length + 1
            first = np.repeat(words.offsets[items] - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
            yield np.repeat(items, runs), words.hashes[first[:, None] + np.arange(length)]


def _search(block, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words = block.value
        for batch in batches:
            for row in batch.to_pylist():
                index = PhraseIndex.from_row(row)
                # A document's end takes one place in the indexed text.
                begins = np.array(row["offsets"], np.int64) + np.arange(len(row["offsets"]))
                hits = []
                for items, phrases in phrases_by_length(words, window):
                    number, at = index.find(phrases)
                    hits.append(np.stack([at, at + phrases.shape[1], items[number]], axis=1))
                if not hits or not sum(map(len, hits)):
                    continue
                found = np.concatenate(hits)
                found = found[np.argsort(found[:, 0], kind="stable")]
                place = np.searchsorted(begins, found[:, 0], "right") - 1
                cuts = np.flatnonzero(np.diff(place)) + 1
                out = []
                for part, own in zip(np.split(found, cuts), place[np.concatenate([[0], cuts])]):
                    start, end = part[:, 0], np.maximum.accumulate(part[:, 1])
                    new = np.concatenate([[True], start[1:] > end[:-1]])
                    last = np.append(np.flatnonzero(new)[1:] - 1, len(part) - 1)
                    spans = [{"start": int(a - begins[own]), "end": int(b - begins[own])} for a, b in zip(start[new], end[last])]
                    out.append({"shard": row["shard"], "place": int(own), "spans": spans,
                                "items": [ids[i] for i in np.unique(part[:, 2])]})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("shard", pa.int64()), ("place", pa.int32()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]))
            release_memory()

    return run


def merged_spans(spans: Column) -> Column:
    """Overlapping and touching spans joined, in order."""
    grow = lambda done, s: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(s)))
    kind = "array<struct<start:long,end:long>>"
    return F.aggregate(F.array_sort(spans), F.array().cast(kind), lambda done, s: grow(done, s).cast(kind))


def benchmark_overlap(index: DataFrame, items: DataFrame, window: int = WINDOW, item_id: str = "item_id",
                      item_text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Per indexed document: ``doc_id, n_words, spans, items``.

    ``spans`` are word positions (end exclusive) to remove: the union of all
    occurrences of any ``window`` consecutive words of an item. ``items`` lists
    the ids of the items that occur, as sorted distinct strings (a null id reads as '').
    Documents without words, or an empty benchmark, give empty lists.
    """
    spark = index.sparkSession
    docs = index.select("shard", F.posexplode(F.arrays_zip(
        "doc_ids", F.expr("transform(sequence(1, size(doc_ids)), i -> offsets[i] - offsets[i - 1])").alias("n_words")))
        .alias("place", "doc")).select("shard", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))
    found = spark.createDataFrame([], FOUND_SCHEMA)
    for block in _blocks(items, item_id, item_text, block_chars):
        found = found.unionByName(index.mapInArrow(_search(spark.sparkContext.broadcast(block), window), FOUND_SCHEMA))
    found = found.groupBy("shard", "place").agg(
        merged_spans(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return docs.join(found, ["shard", "place"], "left").select(
        "doc_id", "n_words", F.coalesce("spans", F.array().cast("array<struct<start:long,end:long>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold any window of a benchmark item. Only a row's own
    text decides: rows are found again by its hash, so missing and repeated ids do no harm."""
    key = F.xxhash64(F.col(text_col).cast("string"))
    index = index_documents(docs.select(key.alias("key"), F.col(text_col).alias("text")), id_col="key")
    hit = benchmark_overlap(index, items, window).where(F.size("spans") > 0).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, key == hit["_hit"], "left_anti")
