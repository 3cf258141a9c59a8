"""Toxicity scores by weak supervision.

Many voters look at a text, each for one word stem: a short list of English insults,
and stems that turn up far more often in texts that people marked as toxic. A
generative model of the votes estimates how often each voter speaks up in toxic and in
clean texts, how reliable the human marks are, and how far voters repeat each other, so
that ten forms of one stem don't count as ten witnesses. Its posterior labels then train
a linear classifier over the same stems, which scores every text.

One Aho-Corasick pass finds all stems of a text. Mining and voting run where the rows
are; the driver gets one short list of stems and the distinct patterns of votes of a
bounded sample.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import slices
from tierhouse.session import write_once

INSULTS = ("clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic", "scum",
           "stupid", "trash", "ugly", "vermin", "worthless")
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that can become stems.
SHORTEST, LONGEST = 3, 8
#: Labelled rows used at most; beyond that, a hash of the id draws a sample of this size.
TRAINING_ROWS = 20_000
VOTERS = 600
#: Least log-likelihood ratio between a stem and the toxic label, and least ratio of its rates.
LEAST_EVIDENCE, LEAST_RATIO = 18.0, 8.0
TOXIC_FROM = 0.3


def stems(text: str) -> set[str]:
    return {w[:k] for w in set(WORD.findall(text.lower())) for k in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, column=0):
        seen = (Counter(), Counter())
        for text, toxic in zip(pc.fill_null(batch.column(0), "").to_pylist(), batch.column(1).to_pylist()):
            seen[toxic].update(stems(text))
        names = list(seen[1])
        both = {k: seen[0][k] for k in names} | seen[0]
        yield pa.RecordBatch.from_arrays([pa.array(list(both), pa.string()), pa.array([seen[1][k] for k in both], pa.int64()),
                                          pa.array(list(both.values()), pa.int64())], ["stem", "toxic", "clean"])


class Voters:
    """Finds which of the given stems begin a word of a text."""

    def __init__(self, names: list[str]):
        self.automaton = ahocorasick.Automaton()
        for i, name in enumerate(names):
            self.automaton.add_word(name, (i, len(name)))
        self.automaton.make_automaton()

    def vote(self, text: str) -> list[int]:
        text = text.lower()
        return sorted({i for end, (i, size) in self.automaton.iter(text) if end < size or not text[end - size].isalpha()})


def _votes(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(names)
        for batch in slices(batches, column=0):
            found = [voters.vote(t) for t in pc.fill_null(batch.column(0), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["votes", "toxic"])

    return run


def posterior_labels(votes: np.ndarray, marks: np.ndarray, weight: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Chance of each row to be toxic, from a latent-class model fitted by expectation maximisation.

    ``votes``: 0/1 matrix, rows by voters. ``marks``: the human label. ``weight``: how
    often the row occurs. A voter's say is divided by its summed correlation with all
    voters, so copies of one signal weigh as one.
    """
    total = weight.sum()
    share = weight @ votes / total
    centred = votes - share
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = (centred * weight[:, None]).T @ centred / total / np.outer(spread, spread)
    say = 1 / np.maximum(np.clip(correlation, 0, 1).sum(axis=1), 1)
    chance = np.where(marks > 0, 0.9, 0.02)
    for _ in range(rounds):
        toxic, clean = weight * chance, weight * (1 - chance)
        in_toxic = (toxic @ votes + 0.1) / (toxic.sum() + 1)
        in_clean = (clean @ votes + 0.01) / (clean.sum() + 1)
        # Marks are mostly right to begin with: as if a hundred had been checked.
        hit = (toxic @ marks + 95) / (toxic.sum() + 100)
        slip = (clean @ marks + 1) / (clean.sum() + 100)
        prior = (toxic.sum() + 1) / (total + 10)
        logit = (np.log(prior / (1 - prior)) + votes @ (say * np.log(in_toxic / in_clean))
                 + (1 - votes) @ (say * np.log((1 - in_toxic) / (1 - in_clean)))
                 + np.where(marks > 0, np.log(hit / slip), np.log((1 - hit) / (1 - slip))))
        chance = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return chance


def fit_linear(votes: np.ndarray, chance: np.ndarray, weight: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last coefficient is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    beta[-1] = -2.0
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (chance - p)) - ridge * beta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        beta += step * min(1, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return beta


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> tuple[list[str], np.ndarray]:
    """Stems and coefficients, learned from at most about ``rows`` labelled documents.

    ``labels`` has ``id_col`` and a 0/1 ``label_col``; rows with a null in either are left out.
    Without any labels, the list of insults alone decides.
    """
    ship_package(docs.sparkSession)
    marked = labels.where(f"`{id_col}` is not null and `{label_col}` in (0, 1)").groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).cast("int").alias("toxic"))
    share = min(1.0, rows / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = write_once(docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id")).join(drawn, "id")
                        .select("text", "toxic"), "labelled")
    size = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n, toxic = sum(size.values()), size.get(1, 0)
    names = list(INSULTS)
    if toxic and toxic < n:
        a, b = F.col("a"), F.col("b")
        part = lambda seen, of: seen * F.log(F.greatest(seen, F.lit(1e-9)) / of)
        expected = (a + b) * toxic / n
        evidence = 2 * (part(a, expected) + part(b, (a + b) - expected)
                        + part(toxic - a, toxic - expected) + part(n - toxic - b, n - toxic - (a + b) + expected))
        found = (sample.mapInArrow(_count_stems, "stem string, toxic long, clean long").groupBy("stem")
                 .agg(F.sum("toxic").cast("double").alias("a"), F.sum("clean").cast("double").alias("b"))
                 .where((a + 0.5) / toxic >= LEAST_RATIO * (b + 0.5) / (n - toxic))
                 .withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
                 .orderBy(F.desc("evidence"), "stem").limit(VOTERS).collect())
        names += [r["stem"] for r in found if r["stem"] not in INSULTS]
    patterns = sample.mapInArrow(_votes(names), "votes array<int>, toxic int").groupBy("votes", "toxic").count().collect()
    # What is known before any label: an insult alone is likely toxic, a text without any voter is not.
    known = [([i], 1, 3) for i in range(len(INSULTS))] + [([], 0, 50)]
    patterns = [(r["votes"], r["toxic"], r["count"]) for r in patterns] + known
    votes = np.zeros((len(patterns), len(names)), np.float64)
    for row, (voters, _, _) in enumerate(patterns):
        votes[row, voters] = 1
    marks, weight = (np.array([p[k] for p in patterns], float) for k in (1, 2))
    return names, fit_linear(votes, posterior_labels(votes, marks, weight), weight)


def _score(names: list[str], beta: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(names)
        for batch in slices(batches):
            logit = np.array([beta[-1] + beta[voters.vote(t)].sum() for t in pc.fill_null(batch.column(1), "").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))), pa.float64())],
                                             ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id, score`` (0 to 1) and ``predicted`` (1 from 0.3 on).

    The score depends on the text alone. Null and empty texts get the score of a text
    in which no voter speaks up; other columns are ignored.
    """
    names, beta = train(docs, labels, id_col=id_col, text_col=text_col)
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_score(names, beta), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows predicted toxic; all columns stay as they are."""
    names, beta = train(docs, labels, id_col=id_col, text_col=text_col)
    column = docs.columns.index(text_col)
    limit = np.log(TOXIC_FROM / (1 - TOXIC_FROM))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(names)
        for batch in slices(batches, column=column):
            clean = [beta[-1] + beta[voters.vote(t or "")].sum() < limit for t in batch.column(column).to_pylist()]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column | str) -> Column:
    """The quarter of all documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2, F.lit(False))
