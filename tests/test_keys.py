"""Dense surrogate keys equal a global row_number under any bucketing."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierhouse.operators.keys import bucket_bounds, bucket_sql, numbered_sql, surrogate_key


def _rows(spark):
    # Made-up rows with NULLs, repeats and ties in the first order column.
    data = [(i % 7 if i % 11 else None, f"n{i % 5}" if i % 13 else None, i % 3) for i in range(300)]
    data += data[:20]
    return spark.createDataFrame(data, "a int, b string, c int")


@pytest.mark.parametrize("partitions", [None, 1, 8, 43])
def test_matches_global_row_number(spark, partitions):
    df = _rows(spark)
    order = ["a", "b", "c"]
    got = surrogate_key(df, order, "k", partitions=partitions)
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    want = df.withColumn("k", F.row_number().over(w))
    assert sorted(got.select("k", *order).collect()) == sorted(want.select("k", *order).collect())
    keys = [r.k for r in got.select("k").collect()]
    assert sorted(keys) == list(range(1, df.count() + 1))


def test_sql_numbering_matches(spark):
    df = _rows(spark)
    df.createOrReplaceTempView("key_rows")
    order = ["a", "b", "c"]
    bounds = bucket_bounds(df, order, rows_per_bucket=25)
    assert len(bounds) > 3
    sql = numbered_sql("SELECT * FROM key_rows", ["a", "b", "c"], order, "k",
                       bucket_sql(bounds, [df.schema[c] for c in order]))
    got = spark.sql(sql)
    want = surrogate_key(df, order, "k")
    assert sorted(got.collect()) == sorted(want.collect())


def test_plan_has_no_single_partition_exchange(spark, capsys):
    df = _rows(spark)
    keyed = surrogate_key(df, ["a", "b", "c"], "k", partitions=8)
    keyed.explain()
    plan = capsys.readouterr().out
    # Only the per-bucket offsets (one row per bucket) may be numbered in one partition.
    assert plan.count("SinglePartition") <= 1


def test_many_buckets_on_dimension_rows(spark, odd_dir):
    from tierhouse.plans import gold
    from tierhouse.plans.layers import Layers
    from tierhouse.plans.views import PRODUCT_ORDER

    layers = Layers(spark, odd_dir)
    rows = gold.dim_products_unkeyed(layers.products, layers.categories)
    one = surrogate_key(rows, PRODUCT_ORDER, "k")
    many = surrogate_key(rows, PRODUCT_ORDER, "k", partitions=20)
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
