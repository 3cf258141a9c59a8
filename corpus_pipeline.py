"""From raw documents to token files for training, in five stages.

Each stage takes all that the one before kept, and what it returns is written as
Parquet before the next begins, so a run can lose executors and still go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm.decontaminate import drop_contaminated
from tierhouse.llm.jobs import BYTE_MODEL, END_ID
from tierhouse.llm.near_duplicates import drop_near_duplicates
from tierhouse.llm.source_mixing import mixed
from tierhouse.llm.tables import read_table
from tierhouse.llm.token_files import tokenize_to_files
from tierhouse.llm.toxicity import drop_toxic, held_out
from tierhouse.session import write_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier calls toxic; held-out labels stay unseen."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, labels.where(~held_out("doc_id")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten or more consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold per document."""
    return tokenize_to_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_MODEL), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
