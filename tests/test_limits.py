"""Made-up rows at the edges of what the jobs must take."""

import datetime as dt

from tierhouse.plans import checks, pipelines, silver
from tierhouse.session import new_run_dir


def test_birth_dates_up_to_the_run_date_survive(spark):
    today = dt.date.today()
    raw = spark.createDataFrame([("a", today - dt.timedelta(2), "F"), ("b", today + dt.timedelta(400), "F")], "cid string, bdate date, gen string")
    assert {r.cid: r.bdate for r in silver.demographics(raw).collect()} == {"a": today - dt.timedelta(2), "b": None}
    later = silver.demographics(raw, as_of=today + dt.timedelta(500)).collect()
    assert all(r.bdate is not None for r in later)


def test_exported_text_reads_back_unchanged(spark):
    rows = [(" x ", 1), ("", 2), (None, 3), ('a"b,c', 4), ("two\nlines", 5), ("\\", 6), ("\\\"", 7), ("#é ", 8), ("\t", 9), ("null", 10), ("a\r\nb", 11), ("\r", 12), ("\x00NULL", 13)]
    df = spark.createDataFrame(rows, "t string, n int")
    back = pipelines.read_export(spark, pipelines.export_csv(df, new_run_dir(spark, "test") + "/x"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == rows


def test_a_huge_amount_is_quarantined(spark):
    row = ("SO1", "P", 1, 20240101, 20240102, 20240103, 5, 2_000_000_000, 2_000_000_000)
    ddl = "sls_ord_num string, sls_prd_key string, sls_cust_id long, " + ", ".join(f"sls_{c} int" for c in ("order_dt", "ship_dt", "due_dt", "sales", "quantity", "price"))
    assert checks.quarantine_sales(spark.createDataFrame([row], ddl)).first().reasons == ["amount_invalid"]


def test_lookup_of_listed_keys(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (None, "z")], "cst_id long, v string")
    assert sorted(r.v for r in checks.lookup_keys(df, "cst_id", [1, 1, 7]).collect()) == ["x", "x", "z"]
    assert [r.v for r in checks.lookup_keys(df, "cst_id", []).collect()] == ["z"]
