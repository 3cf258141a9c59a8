"""Pairs of items bought together, with support, confidence and lift.

A pair can reach ``min_orders`` baskets only if both of its items do
(a-priori), so baskets are first reduced to their frequent items. Pairs are
then counted by a self-join on the basket id restricted to ``a < b`` and a
partial aggregate per pair; basket sizes are bounded by the number of
frequent items, and AQE splits a basket key that is very hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_pairs(lines: DataFrame, basket: str, item: str, min_orders: int = 10) -> DataFrame:
    baskets = lines.where(F.col(item).isNotNull()).select(F.col(basket).alias("_o"), F.col(item).alias("_i")) \
        .distinct()
    total = baskets.select("_o").distinct().count()
    support = baskets.groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
    frequent = support.where(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("_i"), "_i", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (a.join(b, (F.col("a._o") == F.col("b._o")) & (F.col("a._i") < F.col("b._i")))
             .groupBy(F.col("a._i").alias("product_a"), F.col("b._i").alias("product_b"))
             .agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    na = frequent.select(F.col("_i").alias("product_a"), F.col("_n").alias("_na"))
    nb = frequent.select(F.col("_i").alias("product_b"), F.col("_n").alias("_nb"))
    t = F.lit(float(total))
    together = F.col("orders_together").cast("double")
    return (pairs.join(na, "product_a").join(nb, "product_b")
            .select("product_a", "product_b", "orders_together",
                    (together / t).alias("support"),
                    (together / F.col("_na")).alias("confidence_ab"),
                    (together / F.col("_nb")).alias("confidence_ba"),
                    (together * t / (F.col("_na").cast("double") * F.col("_nb"))).alias("lift")))
