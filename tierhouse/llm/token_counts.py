"""Token counts per document, with huge documents encoded in overlapping chunks.

A tokenizer's memory, and more than that its time, grow with the text it is given
at once. A huge document is therefore encoded in chunks that overlap. Neighbours are
spliced where a word begins in their overlap: no piece of the model holds a space after
another character, so a token boundary stands there in the whole text's encoding too.
The splice is made only if both chunks have that boundary and the same tokens from there
to the end of the overlap; otherwise the overlap is widened, and then the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import slices

#: Characters of a chunk, and of the overlap tried first.
CHUNK, OVERLAP = 65_536, 256
SPACE = "\u2581"  # how the model writes a space


class Counter:
    """Counts tokens as the model's own library does for whole texts."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        numbers = range(self.model.vocab_size())
        pieces = [self.model.id_to_piece(i) for i in numbers]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("a piece of this model reaches over the start of a word, so no boundary is certain")
        self.bytes_of = np.array([1 if self.model.is_byte(i) else len(pieces[i].replace(SPACE, " ").encode()) for i in numbers])
        self.chunk, self.overlap = chunk, overlap

    def count(self, texts: list[str]) -> list[int]:
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self.count_spliced(t) for t in texts]

    def count_spliced(self, text: str) -> int:
        text = text.replace(SPACE, " ")  # the model takes them for the same
        total, begin, size = 0, 0, self.chunk
        while begin + size < len(text):
            splice = self._splice(text, begin, begin + size)
            if splice is None:
                size *= 2
            else:
                total, begin, size = total + splice[0], splice[1], self.chunk
        return total + len(self._encode(text, begin, len(text)))

    def _encode(self, text: str, begin: int, end: int) -> np.ndarray:
        """Ids of a chunk. The model puts a space before what it encodes; inside a
        text, that stands for the space at which the chunk begins."""
        if begin and begin + 1 == end:
            return np.array([self.model.piece_to_id(SPACE)])
        return np.array(self.model.encode(text[begin + (begin > 0):end]), np.int64)

    def _splice(self, text: str, begin: int, end: int) -> tuple[int, int] | None:
        """Tokens of this chunk before the place where the next one takes over, and that place."""
        left = self._encode(text, begin, end)
        starts = np.cumsum(self.bytes_of[left]) - self.bytes_of[left]
        overlap = self.overlap
        while overlap < end - begin:
            at = next((i for i in range(end - overlap, end - 1) if text[i] == " " != text[i - 1]), None)
            if at is not None:
                place = len(text[begin:at].encode()) + (begin == 0)
                tokens = int(np.searchsorted(starts, place))
                if tokens < len(left) and starts[tokens] == place and np.array_equal(left[tokens:], self._encode(text, at, end)):
                    return tokens, at
            overlap *= 2
        return None


@lru_cache(2)
def _counter(path: str, chunk: int) -> Counter:
    return Counter(path, chunk)


def _count(path: str, chunk: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pc.fill_null(batch.column(1), "")
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pc.binary_length(texts).cast(pa.int64()),
                pa.array(_counter(path, chunk).count(texts.to_pylist()), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, chunk: int = CHUNK,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model`` is the path of a sentencepiece BPE model that executors can read. No
    begin or end token is counted, and nothing is cut off. Null texts count as empty
    and have no tokens. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_count(model, chunk), "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
