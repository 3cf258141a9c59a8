"""Learned models: held-out accuracy, coverage and a made-up series."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tierhouse import jobs


def test_segments_cover_each_buyer_once(spark, mid_dir):
    seg = jobs.customer_segments_kmeans(spark, mid_dir)
    rows = seg.collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    means = seg.groupBy("segment").agg(F.avg("revenue").alias("m")).orderBy("segment").collect()
    assert [r.m for r in means] == sorted((r.m for r in means), reverse=True)
