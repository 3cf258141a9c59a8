"""Hand-worked cases for every cleansing rule and both profiles.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tierhouse.functions import cleanse
from tierhouse.operators.keys import key_violations
from tierhouse.plans import gold, silver

D = dt.date

# amount, qty, price -> amount out, batch price, event price
REPAIRS = [
    (20, 2, 10, 20, 10, 10.0), (None, 2, 10, 20, 10, 10.0), (-20, 2, 10, 20, 10, 10.0),
    (25, 2, 10, 20, 10, 10.0), (20, 2, -10, 20, 10, 10.0), (30, 2, -10, 20, 15, 15.0),
    (20, 2, 0, 0, 10, 10.0), (7, 2, None, 7, 3, 3.5), (-7, 2, None, None, -3, -3.5),
    (20, 0, None, 20, None, None), (20, 0, 10, 0, 10, 10.0), (20, None, 10, 20, 10, 10.0),
    (None, 2, None, None, None, None),
]


def _sales(spark, rows):
    return spark.createDataFrame(
        [("SO1", "P1", 1, 20240101, 20240102, 20240103, s, q, p) for s, q, p in rows],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")


def test_amount_and_price_repairs(spark):
    raw = _sales(spark, [r[:3] for r in REPAIRS])
    batch = silver.sales(raw, "batch").collect()
    event = silver.sales(raw, "event").collect()
    for case, b, e in zip(REPAIRS, batch, event):
        assert (b.sls_sales, b.sls_price) == (case[3], case[4]), case
        assert (e.sls_sales, e.sls_price) == (case[3], case[5]), case


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (1234,), (199901011,), (None,)], "d int")
    got = [r[0] for r in df.select(cleanse.parse_int_date("d")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None]
    for bad in (20231345, -1234567):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d int").select(cleanse.parse_int_date("d")).collect()
        lenient = spark.createDataFrame([(bad,)], "d int").select(cleanse.parse_int_date("d", strict=False))
        assert lenient.collect()[0][0] is None
    days = [D(2023, 12, 1) + dt.timedelta(days=n) for n in range(100)]
    numbers = spark.createDataFrame([(int(f"{d:%Y%m%d}"), d) for d in days] + [(99999999999999, None)], "d long, day date")
    assert all(r[0] == r[1] for r in numbers.select(cleanse.parse_int_date("d"), "day").collect())


def test_country_aliases_and_separators(spark):
    df = spark.createDataFrame([(" US ",), (" ",), (None,), ("France ",), ("de",), ("USA",), ("DE",)], "c string")
    got = [r[0] for r in df.select(cleanse.normalize_aliases("c", {"DE": "Germany", "US": "United States",
                                                                    "USA": "United States"}, "n/a")).collect()]
    assert got == ["United States", "n/a", "n/a", "France", "de", "United States", "Germany"]


def test_key_split_and_prefix(spark):
    df = spark.createDataFrame([("AB-CD-X-1",), ("AB",), (None,)], "k string")
    got = df.select(cleanse.split_category_id("k"), cleanse.split_product_number("k")).collect()
    assert [tuple(r) for r in got] == [("AB_CD", "X-1"), ("AB", ""), (None, None)]
    p = spark.createDataFrame([("NASNAS1",), ("XNAS1",), ("NAS",), (None,)], "c string")
    assert [r[0] for r in p.select(cleanse.strip_prefix("c", "NAS")).collect()] == ["NAS1", "XNAS1", "", None]


def test_future_birth_dates(spark):
    as_of = D(2026, 12, 31)
    df = spark.createDataFrame([(as_of,), (D(2027, 1, 1),), (D(1900, 1, 1),), (None,)], "b date")
    assert [r[0] for r in df.select(cleanse.null_after("b", as_of)).collect()] == [as_of, None, D(1900, 1, 1), None]


def test_whitespace_trims(spark):
    # Made-up padded codes: tab, no-break space, ideographic space.
    df = spark.createDataFrame([("\t f ",), ("　M ",), (" ",)], "g string")
    spaces = [r[0] for r in df.select(cleanse.decode_codes("g", {"F": "Female", "M": "Male"}, "n/a")).collect()]
    every = [r[0] for r in df.select(cleanse.decode_codes("g", {"F": "Female", "M": "Male"}, "n/a",
                                                          cleanse.trim_whitespace)).collect()]
    assert spaces == ["n/a", "n/a", "n/a"]
    assert every == ["Female", "Male", "n/a"]


def test_gender_fallback(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None), ("Unknown", "Female")],
                               "crm string, erp string")
    got = [r[0] for r in df.select(gold.resolved_gender("crm", "erp")).collect()]
    assert got == ["Male", "Female", "n/a", "Unknown"]


def test_key_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "cst_id long")
    assert sorted(map(tuple, key_violations(df, ["cst_id"]).collect()), key=repr) == sorted(
        [(1, 2), (None, 1)], key=repr)


def _customers(spark, rows):
    return spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                       "cst_marital_status string, cst_gndr string, cst_create_date date")


def test_latest_customer_rules(spark):
    raw = _customers(spark, [
        (1, "CU1", "a", "x", "S", "F", None), (1, "CU1", "b", "x", "M", "M", D(2020, 1, 1)),
        (2, "CU2", "lone", "x", "S", "F", None),
        (3, "CU3", "zed", "x", "S", "F", D(2021, 1, 1)), (3, "CU3", "amy", "x", "S", "F", D(2021, 1, 1)),
        (None, "XX1", "n1", "x", "S", "F", D(2020, 1, 1)), (None, "XX2", "n2", "x", "S", "F", D(2021, 1, 1)),
    ])
    batch = {r.cst_id: r for r in silver.customers(raw, "batch").collect()}
    assert set(batch) == {1, 2, 3}
    assert batch[1].cst_firstname == "b" and batch[1].cst_marital_status == "Married"
    assert batch[2].cst_firstname == "lone"
    assert batch[3].cst_firstname == "amy"
    event = silver.customers(raw, "event").collect()
    assert len(event) == 4 and [r.cst_key for r in event if r.cst_id is None] == ["XX2"]


def test_end_dates(spark):
    raw = spark.createDataFrame([
        (1, "AA-AA-X", "p", 1, "M", D(2020, 1, 1), None), (2, "AA-AA-X", "p", 1, "M", D(2020, 3, 1), None),
        (3, "BB-BB-Y", "p", 1, "M", D(2020, 1, 1), None), (4, "BB-BB-Y", "p", 1, "M", D(2020, 1, 1), None),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt date, prd_end_dt date").withColumn("prd_cost", F.col("prd_cost").cast("decimal(18,0)"))
    ends = {r.prd_id: r.prd_end_dt for r in silver.products(raw).collect()}
    assert ends == {1: D(2020, 2, 29), 2: None, 3: D(2019, 12, 31), 4: None}


def test_dimensions_multiply_and_fact_follows(spark):
    cust = silver.customers(_customers(spark, [(1, "CU1", "a", "b", "S", "F", D(2020, 1, 1))]))
    demo = spark.createDataFrame([("CU1", D(1990, 1, 1), "Female")], "cid string, bdate date, gen string")
    loc = spark.createDataFrame([("CU1", "Germany"), ("CU1", "France")], "cid string, country string")
    dim_c = gold.dim_customers(cust, demo, loc).collect()
    assert sorted(r.customer_key for r in dim_c) == [1, 2]
    raw_p = spark.createDataFrame([(1, "AA-AA-X", "p", 1, "M", D(2020, 1, 1), None),
                                   (2, "BB-BB-X", "q", 1, "R", D(2020, 1, 1), None)],
                                  "prd_id long, prd_key string, prd_nm string, prd_cost int, "
                                  "prd_line string, prd_start_dt date, prd_end_dt date") \
        .withColumn("prd_cost", F.col("prd_cost").cast("decimal(18,0)"))
    cats = spark.createDataFrame([("AA_AA", "c", "s", "Yes")], "id string, cat string, subcat string, maintenance string")
    dim_p = gold.dim_products(silver.products(raw_p), cats)
    sales = silver.sales(spark.createDataFrame(
        [("SO1", "X", 1, 20240101, 20240102, 20240103, 10, 1, 10)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"))
    fact = gold.fact_sales(sales, dim_p, gold.dim_customers(cust, demo, loc.limit(1)))
    assert fact.count() == 2
