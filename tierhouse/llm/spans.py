"""Marked spans of texts: what the scans for secrets and personal data return."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.tables import ship_package
from tierhouse.llm.words import slices

Span = tuple[str, int, int]
KIND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def scan(docs: DataFrame, find: Callable[[str], list[Span]], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, spans`` per row, with ``find`` run over each whole text; null reads as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in find(t)]
                     for t in pc.fill_null(batch.column(1), "").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, KIND)], ["doc_id", "spans"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, spans array<struct<kind:string,start:long,end:long>>"))


def of_kinds(spans: str, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
