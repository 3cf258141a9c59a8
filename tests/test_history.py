"""Next/previous rows per key equal per-key windows, also when one key holds
most rows and is spread over many buckets. Rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierhouse.operators.history import close_intervals, with_neighbours


def _rows(spark):
    data = []
    for i in range(400):
        key = "hot" if i % 3 else (None if i % 17 == 0 else f"k{i % 11}")
        start = None if i % 29 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=i % 50)
        data.append((i, key, start, i * 10))
    return spark.createDataFrame(data, "id long, k string, start date, v long")


@pytest.mark.parametrize("partitions", [None, 1, 12])
def test_neighbours_match_windows(spark, partitions):
    df = _rows(spark)
    got = with_neighbours(df, "k", ["start", "id"], ["v"], want_next=True, want_prev=True,
                          partitions=partitions)
    w = Window.partitionBy("k").orderBy(F.col("start").asc_nulls_first(), "id")
    want = df.select("id", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p"),
                     F.lead("id").over(w).isNotNull().alias("hn"), F.lag("id").over(w).isNotNull().alias("hp"))
    g = {r.id: (r._next_v, r._prev_v, r._has_next, r._has_prev) for r in got.collect()}
    assert g == {r.id: (r.n, r.p, r.hn, r.hp) for r in want.collect()}


def test_bucketed_intervals_match(spark):
    df = _rows(spark).withColumn("end", F.lit(None).cast("date"))
    a = close_intervals(df, "k", "start", "end", ["id"], partitions=12)
    b = close_intervals(df, "k", "start", "end", ["id"])
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
