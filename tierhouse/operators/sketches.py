"""Approximate and sampled aggregates for very large histories.

- ``distinct_estimate``: HyperLogLog sketches per group (mergeable, so daily
  sketches can be stored and unioned for any period).
- ``relative_quantiles``: a DDSketch-style log histogram. Every value is
  mapped to bucket ``ceil(log_gamma |v|)``; the histogram has at most a few
  thousand buckets whatever the row count, and the estimate for a quantile
  is within ``alpha`` *relative* error of the exact value.
- ``frequent_items``: items whose share of rows reaches a threshold.
- ``bernoulli_sample``: independent per-row draws, reproducible by seed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group_cols: Sequence["str | Column"], value: str,
                      name: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL ``value``s per group.

    ``lg_config_k=16`` keeps 65,536 registers per group: a relative standard
    error near 0.4%, so a 3% bound holds with a wide margin.
    """
    return (df.groupBy(*group_cols)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_config_k)).cast("double").alias(name)))


def relative_quantiles(values: DataFrame, value: str, quantiles: Sequence[float],
                       alpha: float = 0.005) -> DataFrame:
    """Quantiles of a numeric column with relative value error <= ``alpha``.

    Each non-zero value goes to bucket ``(sign, ceil(log_gamma |v|))`` with
    ``gamma = (1 + alpha) / (1 - alpha)``; zeros get their own bucket.
    Buckets preserve value order, so the exact q-quantile (the smallest
    value v with at least q*N values <= v) lies in the first bucket whose
    running count reaches q*N, and that bucket's centre is within ``alpha``
    of it. The histogram has one row per bucket (bounded by the value range,
    not the row count), so the running count over it is safe in one task.
    """
    gamma = (1 + alpha) / (1 - alpha)
    x = F.col(value).cast("double")
    sign = F.signum(x).cast("int")
    index = F.when(x == 0, F.lit(0)).otherwise(F.ceil(F.log(F.abs(x)) / F.lit(math.log(gamma)))).cast("long")
    hist = (values.where(F.col(value).isNotNull())
            .groupBy(sign.alias("_s"), index.alias("_i")).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("_pos", F.col("_s") * F.col("_i")))
    w = Window.orderBy("_s", "_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.select("_s", "_i", "_pos", F.sum("_n").over(w).alias("_cum"),
                      F.sum("_n").over(Window.partitionBy()).alias("_total"))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in quantiles])).alias("quantile")
    first = F.min(F.struct("_s", "_pos", "_i"))
    picked = (cum.select(qs, "_s", "_pos", "_i", "_cum", "_total")
              .where(F.col("_cum") >= F.col("quantile") * F.col("_total"))
              .groupBy("quantile").agg(first.alias("_b")))
    centre = F.col("_b._s") * 2 * F.pow(F.lit(gamma), F.col("_b._i")) / (gamma + 1)
    return picked.select("quantile", centre.cast("double").alias(value))


def frequent_items(df: DataFrame, item: str, min_share: float, name: str = "share") -> DataFrame:
    """Items (NULL excluded) whose share of all rows is at least ``min_share``.

    Counts are a partial aggregate, so each task ships one count per item it
    saw; the total is a row count the Parquet footers answer.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{item} string, {name} double")
    counts = df.where(F.col(item).isNotNull()).groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_share * total))
            .select(item, (F.col("_n") / F.lit(float(total))).alias(name)))


def bernoulli_sample(files: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row of a file-based table independently with probability ``fraction``.

    The draw hashes the seed with the row's file and its position there, so
    exact repeats are drawn separately and the same seed gives the same rows
    however Spark splits the files. ``files`` must come straight from the
    reader, before any join or aggregate.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index")), F.lit(1 << 32))
    return files.where(draw < int(fraction * (1 << 32)))
