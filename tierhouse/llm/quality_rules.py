"""Quality rules by distribution divergence.

A text is turned into two histograms: kinds of characters, and common words of
each language. They are compared with references, which are the same histograms
summed over all documents of a language, by the Jensen-Shannon distance. A text that
is far from every reference reads like none of the languages: tables, symbol noise,
shouted or endlessly repeated words. Short texts give too few counts to judge, so
each distance has a least length below which it is not used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import shingles, slices, split_words, text_bytes
from tierhouse.session import write_once

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in that is was for it with as his on be at by had not are but from or have an they which "
    "der die und den von das mit sich des auf für ist im dem nicht ein eine als auch es werden aus "
    "de la le et les un une du est pour que qui dans par plus pas au sur ne se ce il sont "
    "el en y los por las con una su para al lo como más pero sus o este sí porque").split()
SYMBOLS = b"#*$%&|<>"
WINDOW = 8
#: Least words, most percent of words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: Kinds of bytes: spaces, line breaks, lower case, upper case, digits, marks inside
#: sentences, other marks, symbols, beyond ASCII.
KINDS = 9
#: A text is judged by its characters from 200 bytes on, by its words from 60 words on.
LEAST_BYTES, LEAST_WORDS_JUDGED = 200, 60
#: A text of n bytes or words reads like its nearest language up to a distance of
#: the first number plus the second over the square root of n: short texts stray by chance.
FARTHEST_CHARACTERS, FARTHEST_WORDS = (0.2, 2.0), (0.2, 1.2)
#: A language with less text than this gives no reference, and its texts are not compared with others.
LEAST_REFERENCE_BYTES = 20_000
#: Running text, leaving out spaces: least share of lower case and letters beyond ASCII, most of symbols.
LEAST_LETTERS, MOST_SYMBOLS = 0.8, 0.05
#: Labels that name no language, and the least share of common words that texts under them need.
NO_LANGUAGE = {"", "unknown", "und", "unk", "none", "null", "n/a", "zxx", "mul", "mis"}
LEAST_COMMON = 0.15


def _kind_table() -> np.ndarray:
    out = np.full(256, 6, np.int64)
    for kind, members in enumerate((b" \t", b"\n\r", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                    b"0123456789", b".,;:'\"-()?", b"", SYMBOLS)):
        out[list(members)] = kind
    out[0x80:] = 8
    return out


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the common words, also capitalised, and which word each is."""
    names = COMMON_WORDS + [w.capitalize() for w in COMMON_WORDS]
    hashes = split_words(*text_bytes(pa.array(names))).hashes
    order = np.argsort(hashes)
    return hashes[order], order % len(COMMON_WORDS)


KIND, CONTINUATION = _kind_table(), (np.arange(256) & 0xC0) == 0x80
COMMON, COMMON_NUMBER = _common_hashes()
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def repeated_words(words, size: int = WINDOW) -> np.ndarray:
    """Per text: words inside windows of ``size`` words that occur twice or more in it."""
    hashes, off = shingles(words, size)
    text = np.repeat(np.arange(len(off) - 1), np.diff(off))
    _, which, seen = np.unique(hashes ^ (text.astype(np.uint64) << np.uint64(40)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(seen[which] > 1)
    first = words.offsets[text[again]] + again - off[text[again]]
    change = np.zeros(len(words.hashes) + size + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + size, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change)[:len(words.hashes)] > 0)])
    return np.diff(covered[words.offsets])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts per text, and the two histograms as matrices with a row per text."""
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    kinds = np.bincount(owner * KINDS + KIND[data], minlength=n * KINDS).reshape(n, KINDS)
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, words.starts, 1)
    np.add.at(inside, words.ends, -1)
    letters = np.cumsum(inside[:-1]).astype(bool) & ~CONTINUATION[data]
    spot = np.minimum(np.searchsorted(COMMON, words.hashes), len(COMMON) - 1)
    width = len(COMMON_WORDS) + 1
    number = np.where(COMMON[spot] == words.hashes, COMMON_NUMBER[spot], width - 1)
    counts = np.diff(words.offsets)
    common = np.bincount(np.repeat(np.arange(n), counts) * width + number, minlength=n * width).reshape(n, width)
    return {"n_words": counts, "word_chars": np.bincount(owner[letters], minlength=n), "n_symbols": kinds[:, 7],
            "n_dup_lines": np.array([repeated_lines(t or "") for t in texts.to_pylist()], np.int64),
            "n_repeat_words": repeated_words(words), "kinds": kinds, "common": common}


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of each row to its nearest reference."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    best = np.ones(len(p))
    for q in references / references.sum(axis=1, keepdims=True):
        middle = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            part = lambda x: np.where(x > 0, x * np.log2(x / middle), 0).sum(axis=1)
            best = np.minimum(best, np.sqrt(np.clip((part(p) + part(np.broadcast_to(q, p.shape))) / 2, 0, 1)))
    return best


def running_text(kinds: np.ndarray) -> np.ndarray:
    """Whether histograms of characters (last axis) are mostly letters with few symbols."""
    printed = np.maximum(kinds[..., 2:].sum(axis=-1), 1)
    return (kinds[..., 2] + kinds[..., 8] >= LEAST_LETTERS * printed) & (kinds[..., 7] <= MOST_SYMBOLS * printed)


def reads_like_language(label: str | None, kinds: np.ndarray, common: np.ndarray) -> bool:
    """Whether the summed histograms of a label can serve as a reference.

    They must be running text. Without the name of a language they must also have its
    common words, or be in a script to which the listed words don't apply.
    """
    if not running_text(kinds):
        return False
    named = (label or "").strip().lower() not in NO_LANGUAGE
    return bool(named or kinds[8] > kinds[2:].sum() / 2 or common[:-1].sum() >= LEAST_COMMON * common.sum())


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        m = measure(batch.column(1))
        lists = [pa.array(list(m[k]), pa.list_(pa.int64())) for k in ("kinds", "common")]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array(m[k], pa.int64()) for k in FEATURES), *lists],
                                         ["doc_id", "lang", *FEATURES, "kinds", "common"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _judge(references: dict[str, np.ndarray], known: set):
    """Distances of texts to the references; 0 for running text in a language too rare to have one."""
    strange = lambda label: label not in known and (label or "").strip().lower() not in NO_LANGUAGE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rare = np.array([strange(x) for x in batch.column("lang").to_pylist()]) & running_text(_matrix(batch.column("kinds")))
            far = [pa.array(np.where(rare, 0.0, distance(_matrix(batch.column(k)), references[k]))) for k in ("kinds", "common")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(batch.column(k) for k in FEATURES), *far,
                                              pa.array(_matrix(batch.column("kinds")).sum(axis=1))],
                                             ["doc_id", *FEATURES, "character_distance", "word_distance", "n_bytes"])

    return run


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Per row: ``doc_id``, the counts of the base rules, both distances and ``kept``.

    ``base_failed``: fewer than 20 words, or more than 30% of the words in repeated
    eight-word windows. ``kept``: the base rules hold and the text is near some language's
    reference by characters and by common words, as far as it is long enough to
    tell. References are summed over the rows of each label, and only sums that read like a
    language themselves count, so noise under a label of its own or none is no reference.
    Running text in a language too rare for a reference is judged by the base rules alone. Null and empty texts have no words and fail.
    """
    ship_package(docs.sparkSession)
    sums = ", ".join(f"{k} long" for k in FEATURES)
    measured = write_once(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
        .mapInArrow(_measure, f"doc_id long, lang string, {sums}, kinds array<long>, common array<long>"), "quality")
    widths = {"kinds": KINDS, "common": len(COMMON_WORDS) + 1}
    totals = measured.groupBy("lang").agg(*(F.sum(F.col(k)[i]).alias(f"{k}{i}") for k, n in widths.items() for i in range(n)))
    enough = sum(F.col(f"kinds{i}") for i in range(KINDS)) >= LEAST_REFERENCE_BYTES
    rows = totals.where(enough).collect()  # one row per language
    sums_of = lambda r: {k: np.array([r[f"{k}{i}"] for i in range(n)], float) for k, n in widths.items()}
    found = [x for r in rows if reads_like_language(r["lang"], **(x := sums_of(r)))]
    references = {k: np.array([x[k] for x in found]) for k in widths}
    if not found:  # too little text to know any language: nothing can be called far from it
        judged = measured.select("doc_id", *FEATURES, F.lit(0.0).alias("character_distance"), F.lit(0.0).alias("word_distance"), F.lit(0).cast("long").alias("n_bytes"))
    else:
        judged = measured.mapInArrow(_judge(references, {r["lang"] for r in rows}), f"doc_id long, {sums}, character_distance double, word_distance double, n_bytes long")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    within = lambda far, n, limit, least: (F.col(n) < least) | (F.col(far) <= limit[0] + limit[1] / F.sqrt(n))
    near = (within("character_distance", "n_bytes", FARTHEST_CHARACTERS, LEAST_BYTES)
            & within("word_distance", "n_words", FARTHEST_WORDS, LEAST_WORDS_JUDGED))
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & near).drop("n_bytes")
