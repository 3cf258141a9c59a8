"""Words of many texts at once, as hashes in numpy arrays.

Texts arrive as one Arrow string column. Its bytes already lie end to end, so
splitting into words and hashing them are a few array passes over the batch
rather than a Python step per word. Word characters are decided per UTF-8 byte,
which is exact as long as every separator is an ASCII character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([*range(0x09, 0x0E), 0x20])
#: Bytes hashed in one pass; keeps the working arrays inside the CPU cache.
SEGMENT = 1 << 18
BASE = 0x9E3779B97F4A7C15 | 5


class Words(NamedTuple):
    starts: np.ndarray  #: first byte of each word within ``data``
    ends: np.ndarray  #: byte after each word
    hashes: np.ndarray  #: 64-bit hash of each word
    offsets: np.ndarray  #: words of text i are ``offsets[i]:offsets[i + 1]``


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Give back to the system what this process has freed.

    Python workers live on between tasks beside the executor's own heap, and
    both of their allocators would otherwise keep the largest batch's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def slices(batches: Iterable[pa.RecordBatch], column: int = 1, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most_bytes`` of text each, or of one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        sums = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(sums, sums[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
        del batch, size
        release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(count: int, seed: int) -> np.ndarray:
    """``count`` fixed odd 64-bit constants."""
    x = np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(x * np.uint64(BASE)) | np.uint64(1)


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    with np.errstate(over="ignore"):
        up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(8)
def _byte_tables(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    values = constants(256, 1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return inside, values


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
    """Hashes of the byte runs ``starts[i]:ends[i]``, which ascend and do not overlap."""
    if values is None:
        values = _byte_tables(b"", False)[1]
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + SEGMENT, "right")))
        size = int(ends[j - 1] - at)
        up, down = _powers(max(SEGMENT, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[data[at:at + size]] * up[:size], out=sums[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        hashes[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(hashes)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE,
                fold_case: bool = False) -> Words:
    """Maximal runs of non-separator bytes within each text, with their hashes."""
    inside_table, values = _byte_tables(separators, fold_case)
    n = len(data)
    if n == 0:
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = inside_table[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    finals = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[finals] = inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, hash_runs(data, starts, ends, values), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per text, repeats included, and offsets.

    A text with fewer words, but not none, has its whole sequence as one run.
    """
    h, off = words.hashes, words.offsets
    counts = np.diff(off)
    weights = constants(size, 2)
    runs = np.maximum(counts - size + 1, 0)
    out_counts = np.where((counts > 0) & (runs == 0), 1, runs)
    out_off = np.concatenate([[0], np.cumsum(out_counts)])
    out = np.zeros(out_off[-1], np.uint64)
    if len(h) >= size:
        rolled = h[:len(h) - size + 1] * weights[0]
        for k in range(1, size):
            rolled += h[k:len(h) - size + 1 + k] * weights[k]
        keep = np.ones(len(rolled) + size, bool)  # run starts that stay inside their text
        for k in range(1, size):
            ends = off[1:] - k
            keep[ends[ends >= off[:-1]]] = False
        keep = keep[:len(rolled)]
        full = np.repeat(runs > 0, out_counts)
        out[full] = rolled[keep]
    for t in np.flatnonzero((counts > 0) & (runs == 0)):
        part = h[off[t]:off[t + 1]]
        out[out_off[t]] = (part * weights[:len(part)]).sum(dtype=np.uint64) + np.uint64(len(part))
    return mix(out), out_off
