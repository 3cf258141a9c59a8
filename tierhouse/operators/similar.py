"""Texts that differ by one character.

Two texts are one edit apart only if they agree once a character is left out of one of them or
of both. Each text is therefore listed under itself and everything it becomes without
one character, and only texts that meet under a common entry are compared. The
entries grow with the texts' length, not with the number of texts on the other side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(text: Column) -> Column:
    """Hashes of a text and of every text it becomes without one character."""
    places = F.sequence(F.lit(1), F.length(text))
    without = F.transform(F.when(F.length(text) > 0, places).otherwise(F.array().cast("array<int>")), lambda i: F.xxhash64(
        F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), without))


def one_edit_apart(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` that differ by exactly one
    character inserted, left out or replaced. Distinct texts; NULLs pair with nothing."""
    texts = lambda df, c: df.select(F.col(c)).where(F.col(c).isNotNull()).distinct().withColumn("_entry", F.explode(_entries(F.col(c))))
    met = texts(left, left_col).join(texts(right, right_col), "_entry").select(left_col, right_col)
    return met.where(F.levenshtein(left_col, right_col) == 1).distinct()
