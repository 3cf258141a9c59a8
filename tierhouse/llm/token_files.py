"""Token ids of a corpus in compressed binary files, one wavelet matrix per shard.

Documents are put in id order, encoded, and written a shard at a time: one file
holds the ids of its documents as succinct bit-planes, with document ids and
boundaries beside them. A shard answers access, counts and lookups from its own
file, and the ids come back exactly.

A byte-level tokenizer never joins a word with the white space or punctuation after
it, so words that occur again are encoded once and their ids copied.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierhouse.llm.tables import ship_package
from tierhouse.llm.wavelet import WaveletMatrix
from tierhouse.llm.words import hash_runs, release_memory, slices, text_bytes
from tierhouse.session import new_run_dir

SHARD_TOKENS = 2_000_000
#: Words whose ids a worker remembers between batches.
REMEMBERED = 1_000_000
SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20])
LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
#: Second bytes of the letters from U+00C0 to U+00FF, all of which begin with 0xC3.
ACCENTED = np.array([0x80 <= i < 0xC0 and i not in (0x97, 0xB7) for i in range(256)])

SCHEMA = "part int, number int, part_start long, doc_ids array<long>, offsets array<long>, planes binary"


def gather(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices of the runs ``starts[i] : starts[i] + counts[i]``, one after another."""
    shift = starts - np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else starts
    return np.repeat(shift, counts) + np.arange(int(counts.sum()))


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.bytes_of[number] = len(token)  # one character stands for one byte
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Punctuation that ends a word. What an added token holds may stand inside that token.
        self.stops = np.array([33 <= i < 127 and not chr(i).isalnum() and not any(chr(i) in t for t in added) for i in range(256)])
        # A space and letters are always one word, so the same model encodes them without the search for word
        # boundaries; and side by side, unless a token could reach from one word into the next.
        self.letters = Tokenizer(self.tokenizer.model)
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        alphabet = " " + "".join(chr(i) for i in range(256) if LETTER[i] or i >= 0xC0 and chr(i).isalpha())
        (shown, _), = self.letters.pre_tokenizer.pre_tokenize_str(alphabet)
        self.simple = (self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
                       and not any(set(t) <= set(alphabet) for t in added)
                       and not any(shown[0] in t.lstrip(shown[0]) and set(t) <= set(shown) for t in vocabulary))
        self.forget()

    def forget(self) -> None:
        self.keys, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # sorted hashes, and their places below
        self.starts, self.counts, self.ids = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes cut before each run of white space and after words: starts and ends."""
        space, before = SPACE[data], np.zeros(len(data), bool)
        before[1:] = space[1:] & ~space[:-1]
        cuts = np.flatnonzero(before)
        # White space outside ASCII (two or three bytes) must stay with what follows it.
        p = cuts[data[cuts - 1] >= 0x80]
        wide = (data[p - 2] == 0xC2) | np.isin(data[np.maximum(p - 3, 0)], [0xE1, 0xE2, 0xE3])
        before[p[wide]] = False
        stops = np.flatnonzero(self.stops[data])
        last = data[stops - 1]
        before[stops[LETTER[last] | ACCENTED[last] & (data[stops - 2] == 0xC3)]] = True
        before[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
        starts = np.flatnonzero(before)
        return starts, np.append(starts[1:], len(data))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts and the offsets of each text's ids; null reads as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        starts, ends = self._pieces(data, offsets)
        coded = pa.array(hash_runs(data, starts, ends)).dictionary_encode()
        distinct, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        example = np.empty(len(distinct), np.int64)
        example[which] = np.arange(len(which))
        order = np.argsort(distinct)
        distinct, example = distinct[order], example[order]
        if len(self.keys) > REMEMBERED:
            self.forget()
        spot = np.searchsorted(self.keys, distinct)
        known = spot < len(self.keys)
        known[known] = self.keys[spot[known]] == distinct[known]
        slots = np.empty(len(distinct), np.int64)
        slots[known] = self.slots[spot[known]]
        new = np.flatnonzero(~known)
        if len(new):
            slots[new] = np.arange(len(new)) + len(self.starts)
            self._learn(data, starts[example[new]], ends[example[new]])
            self.keys = np.insert(self.keys, spot[new], distinct[new])
            self.slots = np.insert(self.slots, spot[new], slots[new].astype(np.int32))
        place = np.empty_like(slots)
        place[order] = slots
        # The ids of this batch's distinct pieces lie close together before they are copied to every occurrence.
        counts = self.counts[place]
        own = self.ids[gather(self.starts[place], counts)]
        begins, counts = (np.cumsum(counts) - counts)[which], counts[which]
        ids = own[gather(begins, counts)]
        sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        return ids, sums[np.searchsorted(starts, offsets)]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new pieces: words of letters and others of the form white space + word run together, the rest alone."""
        size, final = ends - starts, data[ends - 1]
        joined = SPACE[data[starts]] & (final < 0x80) & ~SPACE[final] & (size < 1000)
        words = self._are_words(data, starts, size) & (size < 1000) if self.simple else np.zeros(len(starts), bool)
        counts, order, parts = np.zeros(len(starts), np.int64), [], []
        for tokenizer, chosen, together in [(self.letters, words, 200), (self.tokenizer, joined & ~words, 20_000)]:
            chosen = np.flatnonzero(chosen)
            ends_of = np.cumsum(size[chosen])
            text, ids = data[gather(starts[chosen], size[chosen])].tobytes(), []
            bounds = [0, *ends_of[together - 1:-1:together].tolist(), len(text)]
            for a, b in zip(bounds[:-1], bounds[1:]):
                ids += tokenizer.encode_batch_fast([text[a:b].decode()], add_special_tokens=False)[0].ids
            encoded = np.array(ids, np.uint32)
            last = np.searchsorted(np.cumsum(self.bytes_of[encoded]), ends_of) + 1
            counts[chosen] = np.diff(last, prepend=0)
            order.append(chosen)
            parts.append(encoded)
        alone = np.flatnonzero(~joined & ~words)
        texts = [data[starts[i]:ends[i]].tobytes().decode() for i in alone]
        for i, one in zip(alone, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            counts[i] = len(one.ids)
            parts.append(np.array(one.ids, np.uint32))
        order = np.concatenate([*order, alone])
        begins = np.empty(len(starts), np.int64)
        begins[order] = len(self.ids) + np.concatenate([[0], np.cumsum(counts[order])[:-1]])
        self.starts, self.counts = np.append(self.starts, begins.astype(np.int32)), np.append(self.counts, counts.astype(np.int32))
        self.ids = np.concatenate([self.ids, *parts])

    def _are_words(self, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Which pieces are one space and then only letters, of ASCII or U+00C0 to U+00FF."""
        found = data[gather(starts, size)]
        firsts = np.cumsum(size) - size
        fits = LETTER[found]
        second = np.flatnonzero(found[:-1] == 0xC3) + 1
        second = second[ACCENTED[found[second]]]
        fits[second] = fits[second - 1] = True
        fits[firsts] = found[firsts] == 0x20
        return np.logical_and.reduceat(fits, firsts) & (size > 1)


@lru_cache(1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _write(tokenizer: str, end_id: int, shard_tokens: int):
    schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("part_start", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("planes", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, written, held = TaskContext.get().partitionId(), 0, 0, 0
        ids, tokens, counts = [], [], []

        def shard() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
            planes = WaveletMatrix.build(np.concatenate(tokens)).to_bytes()
            return pa.RecordBatch.from_pylist([{"part": part, "number": number, "part_start": written, "doc_ids": ids,
                                                "offsets": offsets.tolist(), "planes": planes}], schema)

        for batch in slices(batches, most_bytes=min(2 << 20, 2 * shard_tokens)):
            found, offsets = encoder(tokenizer).encode(batch.column(1))
            tokens.append(np.insert(found, offsets[1:], np.uint32(end_id)))
            counts.append(np.diff(offsets) + 1)
            ids += batch.column(0).to_pylist()
            held += len(tokens[-1])
            if held >= shard_tokens:
                yield shard()
                written, number, held = written + held, number + 1, 0
                ids, tokens, counts = [], [], []
        if ids:
            yield shard()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of every text, each followed by ``end_id``, in ascending id order.

    A shard is one file. Null and empty texts hold only ``end_id``; null ids come
    first, and rows that repeat an id stay side by side. Special tokens are neither
    added nor cut: their strings inside a text get the tokenizer's default treatment.
    """
    ship_package(docs.sparkSession)
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .withColumn("spread", F.xxhash64("text"))  # rows that share an id, or have none, fill several ranges
     .repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread", "text").select("doc_id", "text")
     .mapInArrow(_write(tokenizer, end_id, shard_tokens), SCHEMA)
     .write.option("maxRecordsPerFile", 1).parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            offsets = np.array(row["offsets"], np.int64)
            tokens = WaveletMatrix.from_bytes(row["planes"], int(offsets[-1])).values().astype("<u4")
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * len(row["doc_ids"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(offsets[:-1] + row["part_start"]), pa.array(np.diff(offsets)),
                pa.array([zlib.crc32(tokens[a:b].data) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64()),
            ], ["part", "doc_id", "start", "n_tokens", "ids_crc32"])
        release_memory()


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``, from the unpacked ids: ``doc_id, start``
    (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    ship_package(spark)
    shards = spark.read.schema(SCHEMA).parquet(path)
    # One row per written partition: few enough for one ordered running sum.
    parts = shards.groupBy("part").agg(F.sum(F.element_at("offsets", -1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    docs = shards.mapInArrow(_read, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return docs.join(parts, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def _search(spark: SparkSession, shards: DataFrame, work: Callable[[dict, WaveletMatrix, np.ndarray], dict], schema: str) -> DataFrame:
    """Columns that ``work`` returns for each shard, given its row, ids and document bounds."""
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"], np.int64)
                yield pa.RecordBatch.from_pydict(work(row, WaveletMatrix.from_bytes(row["planes"], int(offsets[-1])), offsets))
            release_memory()

    return shards.mapInArrow(run, schema)


def count_tokens(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the files at ``path``: ``token, occurrences``.
    One rank per token and file answers it; no file is unpacked."""
    wanted = np.unique(np.array(tokens, np.int64))

    def work(row, ids, offsets):
        return {"token": pa.array(wanted), "occurrences": pa.array(ids.rank(wanted, np.full(len(wanted), ids.size)))}

    found = _search(spark, spark.read.schema(SCHEMA).parquet(path), work, "token long, occurrences long")
    return found.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of ``token``: ``doc_id`` and ``place``, counted from 0 in the document."""

    def work(row, ids, offsets):
        at = ids.select(token)
        doc = np.searchsorted(offsets, at, side="right") - 1
        return {"doc_id": pa.array(row["doc_ids"], pa.int64()).take(pa.array(doc)), "place": pa.array(at - offsets[doc])}

    return _search(spark, spark.read.schema(SCHEMA).parquet(path), work, "doc_id long, place long")


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """``doc_id`` and ``ids`` (the end id included) of single documents, one row for each that has
    such an id. Only their own ids are read from the bit-planes of the files that hold them."""
    wanted = [int(i) for i in doc_ids]

    def work(row, ids, offsets):
        docs = np.flatnonzero(np.isin(np.array([-1 if i is None else i for i in row["doc_ids"]]), wanted)
                              & np.array([i is not None for i in row["doc_ids"]]))
        sizes = offsets[docs + 1] - offsets[docs]
        found = ids.access(gather(offsets[docs], sizes))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return {"doc_id": pa.array([row["doc_ids"][d] for d in docs], pa.int64()),
                "ids": pa.array([found[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.list_(pa.int64()))}

    shards = spark.read.schema(SCHEMA).parquet(path).where(F.arrays_overlap("doc_ids", F.lit(wanted).cast("array<bigint>")))
    return _search(spark, shards, work, "doc_id long, ids array<long>")


def tokenize_to_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write token files to a fresh shared folder and describe what they hold."""
    path = new_run_dir(docs.sparkSession, "tokens")
    write_token_files(docs, tokenizer, path, end_id)
    return describe_token_files(docs.sparkSession, path)
