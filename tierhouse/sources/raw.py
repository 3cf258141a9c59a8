"""Access to raw tables kept as Parquet files in one folder.

A source folder holds ``<table>.parquet`` for each raw table (for example the
nightly export of the CRM and ERP extracts). Reads are lazy, so Catalyst
prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, table))


class RawTables:
    """Lazy accessors for every raw table of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, table)
