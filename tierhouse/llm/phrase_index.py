"""An FM-index over the words of many documents.

The text is one sequence of word numbers with a 0 after each document. Its
Burrows-Wheeler transform, held in a wavelet matrix, finds all occurrences of a
phrase by backward search, and a sample of suffix positions tells where they are.
"""

from __future__ import annotations

import numpy as np

from tierhouse.llm.wavelet import WaveletMatrix

#: Every so many positions, one suffix position is kept.
SAMPLE = 16
#: Words compared at once when suffixes are sorted, if their numbers fit into 63 bits together.
PACKED = 3


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``codes`` in sorted order.

    Sorts by the first three words at once, or fewer in a large vocabulary; only suffixes
    that still tie are sorted again, by twice as many words each time.
    """
    n = len(codes)
    bits = int(codes.max(initial=0) + 1).bit_length()
    depth = max(1, min(PACKED, 63 // bits))
    padded = np.concatenate([codes.astype(np.int64) + 1, np.zeros(depth, np.int64)])
    keys = np.zeros(n, np.int64)
    for ahead in range(depth):
        keys = (keys << bits) | padded[ahead:n + ahead]
    order = np.argsort(keys)
    ordered = keys[order]
    fresh = np.ones(n, bool)
    fresh[1:] = ordered[1:] != ordered[:-1]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
    tied = np.flatnonzero(~(fresh & np.append(fresh[1:], True)))  # places in the order
    while len(tied):
        at = order[tied]
        group = rank[at]
        keys = group * (n + 1) + rank[np.minimum(at + depth, n)] + 1
        again = np.argsort(keys)
        at, keys = at[again], keys[again]
        order[tied] = at
        fresh = np.ones(len(tied), bool)
        fresh[1:] = keys[1:] != keys[:-1]
        rank[at] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        depth *= 2
    return order


class PhraseIndex:
    def __init__(self, vocabulary: np.ndarray, matrix: WaveletMatrix, smaller: np.ndarray,
                 marks: np.ndarray, samples: np.ndarray):
        """``vocabulary``: sorted word hashes, word k numbered k + 1. ``smaller``: words of
        the text numbered below k. ``marks``: sorted rows whose suffix position is in ``samples``."""
        self.vocabulary, self.matrix, self.smaller = vocabulary, matrix, smaller
        self.marks, self.samples = marks, samples

    @classmethod
    def build(cls, hashes: np.ndarray, offsets: np.ndarray) -> PhraseIndex:
        """``hashes``: word hashes of the documents, which begin at ``offsets``."""
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        text = np.insert(codes + 1, offsets[1:], 0)
        order = suffix_order(text)
        smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(vocabulary) + 1))])
        transform = text[order - 1].astype(np.uint32)
        # Document starts are sampled too, so no walk back leaves its document.
        marks = np.flatnonzero((order % SAMPLE == 0) | (transform == 0))
        return cls(vocabulary, WaveletMatrix.build(transform), smaller, marks, order[marks])

    def to_row(self) -> dict:
        counts = np.diff(self.smaller)
        return {"n": self.matrix.size, "vocabulary": self.vocabulary.tobytes(), "planes": self.matrix.to_bytes(),
                "counts": counts.astype("<u4").tobytes(), "marks": self.marks.astype("<u4").tobytes(),
                "samples": self.samples.astype("<u4").tobytes()}

    @classmethod
    def from_row(cls, row: dict) -> PhraseIndex:
        number = lambda name: np.frombuffer(row[name], "<u4").astype(np.int64)
        return cls(np.frombuffer(row["vocabulary"], np.uint64), WaveletMatrix.from_bytes(row["planes"], row["n"]),
                   np.concatenate([[0], np.cumsum(number("counts"))]), number("marks"), number("samples"))

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of phrases of equal length (rows of word hashes): phrase number and text position."""
        spot = np.minimum(np.searchsorted(self.vocabulary, phrases), len(self.vocabulary) - 1)
        known = np.flatnonzero((self.vocabulary[spot] == phrases).all(axis=1)) if len(self.vocabulary) else np.zeros(0, np.int64)
        codes = spot[known] + 1
        low, high = np.zeros(len(known), np.int64), np.full(len(known), self.matrix.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            c = codes[:, column]
            low, high = (self.smaller[c] + self.matrix.rank(c, x) for x in (low, high))
            alive = low < high
            known, codes, low, high = known[alive], codes[alive], low[alive], high[alive]
        counts = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum()) if len(counts) else low
        return np.repeat(known, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back through the text until a sampled one."""
        out = np.empty(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(rows):
            at = np.minimum(np.searchsorted(self.marks, rows), len(self.marks) - 1)
            hit = self.marks[at] == rows
            out[open_[hit]] = self.samples[at[hit]] + steps
            open_, rows = open_[~hit], rows[~hit]
            value, before = self.matrix.access_rank(rows)
            rows = self.smaller[value] + before
            steps += 1
        return out
