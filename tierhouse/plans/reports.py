"""Business reports over the star schema and silver sales.

Every report is a chain of partial (map-side) aggregates, so a customer or
product holding a large share of the lines is pre-combined in each task
before the shuffle. Dimension attributes are looked up through narrow
projections (key plus one or two columns) that AQE can broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierhouse.operators.keys import surrogate_key


def _with_product(fact: DataFrame, dim_products: DataFrame, *cols: str) -> DataFrame:
    p = dim_products.select(F.col("product_key").alias("_pk"), *cols)
    return fact.join(p, fact["product_key"] == p["_pk"], "left").drop("_pk")


def _with_customer(fact: DataFrame, dim_customers: DataFrame, *cols: str) -> DataFrame:
    c = dim_customers.select(F.col("customer_key").alias("_ck"), *cols)
    return fact.join(c, fact["customer_key"] == c["_ck"], "left").drop("_ck")


def monthly_sales_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    f = _with_product(fact.where(F.col("order_date").isNotNull()), dim_products, "category")
    return (f.groupBy(F.trunc("order_date", "month").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_number").alias("orders"),
                 F.sum("quantity").cast("long").alias("quantity"),
                 F.sum("sales_amount").cast("long").alias("revenue")))


def sales_by_country_year(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    f = _with_customer(fact.where(F.col("order_date").isNotNull()), dim_customers, "country")
    # Dealt out by order before any grouping: nearly every line starts a group of its own, so a
    # task that grouped all it scans would hold all of it. Two distinct counts copy every row
    # they see, so lines are first summed per order.
    lines = f.select(F.year("order_date").alias("year"), "country", "customer_key", "order_number", "sales_amount").repartition("order_number")
    orders = lines.groupBy("year", "country", "customer_key", "order_number").agg(F.sum("sales_amount").alias("amount"))
    return (orders.groupBy("year", "country")
            .agg(F.countDistinct("order_number").alias("orders"),
                 F.countDistinct("customer_key").alias("customers"),
                 F.sum("amount").cast("long").alias("revenue")))


def top_products_per_category(fact: DataFrame, dim_products: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest-revenue products per category.

    Revenue is aggregated per product first (one row per product), so the
    ranking window sees products, not lines; Spark also pushes the rank limit
    below the shuffle.
    """
    revenue = (fact.where(F.col("product_key").isNotNull()).groupBy("product_key")
               .agg(F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue")))
    ranked = _with_product(revenue, dim_products, "category", "product_number")
    w = Window.partitionBy("category").orderBy(F.col("revenue").desc(), F.col("product_key").asc())
    return (ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_key",
                    "product_number", "revenue"))


def customer_order_summary(fact: DataFrame) -> DataFrame:
    per = (fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key")
           .agg(F.countDistinct("order_number").alias("orders"), F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue"),
                F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")))
    return per.withColumn("avg_order_value", F.col("revenue").cast("double") / F.col("orders"))


def cohort_repeat_rate(silver_sales: DataFrame) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many bought in a later
    month: one row per customer (first and last order month), then one per
    cohort."""
    s = silver_sales.where((F.col("sls_cust_id") > 0) & F.col("sls_order_dt").isNotNull())
    month = F.trunc("sls_order_dt", "month")
    per = s.groupBy("sls_cust_id").agg(F.min(month).alias("first"), F.max(month).alias("last"))
    return (per.groupBy(F.col("first").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("last") > F.col("first")).alias("repeat_customers"))
            .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers")))


def shipping_lead_times(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    f = fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    f = _with_product(f, dim_products, "product_line")
    days = F.datediff("shipping_date", "order_date")
    return (f.groupBy("product_line")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(days).alias("avg_ship_days"),
                 F.max(days).cast("int").alias("max_ship_days"),
                 F.count_if(F.col("due_date") < F.col("shipping_date")).alias("late_lines")))


def revenue_concentration(silver_sales: DataFrame, top_share: float = 0.01) -> DataFrame:
    """Share of revenue held by the largest customer and by the top
    ``top_share`` of customers (ranked by revenue, ties by id).

    Customers are ranked with the distributed dense numbering, so no step
    moves all customers through one task.
    """
    per = (silver_sales.where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id")
           .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("long").alias("revenue"))
           .withColumn("_neg_revenue", -F.col("revenue")))
    ranked = surrogate_key(per, ["_neg_revenue", "sls_cust_id"], "_rank")
    customers = ranked.count()
    k = max(1, math.ceil(top_share * customers)) if customers else 0
    total = F.sum("revenue")
    top = F.max(F.when(F.col("_rank") == 1, F.col("sls_cust_id")))
    top_rev = F.sum(F.when(F.col("_rank") == 1, F.col("revenue")))
    top_k = F.sum(F.when(F.col("_rank") <= k, F.col("revenue")))
    out = ranked.agg(F.count(F.lit(1)).alias("customers"), total.cast("long").alias("total_revenue"),
                     top.alias("top_customer_id"), top_rev.alias("_top_rev"), top_k.alias("_top_k"))

    def share(c):
        return F.when(F.col("total_revenue") != 0, F.col(c) / F.col("total_revenue"))

    return out.select("customers", "total_revenue", "top_customer_id",
                      share("_top_rev").cast("double").alias("top_customer_share"),
                      share("_top_k").cast("double").alias("top_1pct_share"))


AGE_BANDS = [(25, "under 25"), (35, "25-34"), (45, "35-44"), (55, "45-54"), (65, "55-64")]


def completed_years(birth: str, on: str):
    """Whole years from ``birth`` to ``on``; a birthday on ``on`` counts."""
    b, o = F.col(birth), F.col(on)
    before_birthday = (F.month(o) < F.month(b)) | ((F.month(o) == F.month(b)) & (F.dayofmonth(o) < F.dayofmonth(b)))
    return F.year(o) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def sales_by_age_band(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    f = _with_customer(fact, dim_customers, "birthdate")
    age = completed_years("birthdate", "order_date")
    band = F.when(F.col("customer_key").isNull() | F.col("birthdate").isNull()
                  | F.col("order_date").isNull() | (age < 0), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    band = band.otherwise(F.lit("65+"))
    return (f.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("revenue")))


def basket_size_distribution(silver_sales: DataFrame) -> DataFrame:
    per = silver_sales.groupBy("sls_ord_num").agg(F.count(F.lit(1)).alias("basket_lines"),
                                                  F.sum("sls_sales").alias("_rev"))
    return (per.groupBy("basket_lines")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast("long").alias("revenue")))


def price_outliers(silver_sales: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Lines whose unit price deviates from the product's lower median price
    by more than ``tolerance`` times that median.

    The median is ``percentile_disc(0.5)``, a partial aggregate over the
    distinct prices of each product, so a best-selling product is combined
    map-side; the per-product medians are then joined back to the lines.
    """
    lines = silver_sales.where(F.col("sls_prd_key").isNotNull() & (F.col("sls_price") > 0))
    medians = (lines.groupBy("sls_prd_key")
               .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY sls_price)").cast("int")
                    .alias("median_price")))
    joined = lines.join(medians, "sls_prd_key")
    deviation = (F.col("sls_price") - F.col("median_price")).cast("double") / F.col("median_price")
    return (joined.where(F.abs(F.col("sls_price") - F.col("median_price")) > tolerance * F.col("median_price"))
            .select(F.col("sls_ord_num").alias("order_number"), "sls_prd_key",
                    F.col("sls_price").alias("price"), "median_price", deviation.alias("deviation")))
