"""Writes that must survive failures and replays, and cleaning of contacts.

Rows here are made up for the tests.
"""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tierhouse import jobs
from tierhouse import schemas as S
from tierhouse.operators.dedup import keep_latest
from tierhouse.plans import contacts, declared, merges, pipelines, silver, stable_keys, views
from tierhouse.sources.raw import RawTables
from tierhouse.sources.tables import Warehouse


def _wh(spark):
    root = tempfile.mkdtemp(prefix="wh-test-")
    return Warehouse(spark, root, name=f"t_{uuid.uuid4().hex[:8]}")


def test_failed_replace_keeps_previous_table(spark):
    wh = _wh(spark)
    wh.replace("silver", "t", spark.range(5))
    failing = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(Exception):
        wh.replace("silver", "t", failing)
    assert wh.read("silver", "t").count() == 5


def test_gold_is_published_together(spark, small_dir):
    wh = _wh(spark)
    pipelines.load_silver(spark, RawTables(spark, small_dir), wh)
    first = {r.table_name: r.rows_written for r in pipelines.build_gold(spark, wh).collect()}
    fact_before = wh.read("gold", "fact_sales").count()
    # Break silver sales so the fact fails after both dimensions were written.
    current = wh.current_version("silver", S.SALES)
    wh.publish_sql_view("silver", S.SALES, f"SELECT * FROM {current} "
                        "WHERE CAST(raise_error('made-up failure') AS BOOLEAN) IS NULL")
    with pytest.raises(Exception):
        pipelines.build_gold(spark, wh)
    assert wh.read("gold", "fact_sales").count() == fact_before == first["fact_sales"]
    assert wh.read("gold", "dim_customers").count() == first["dim_customers"]


def test_live_views_follow_silver(spark, small_dir):
    wh = _wh(spark)
    pipelines.load_silver(spark, RawTables(spark, small_dir), wh)
    counts = {r.view_name: r.rows for r in views.publish_gold_views(spark, wh).collect()}
    keys = [r.customer_key for r in wh.read("gold", "dim_customers").collect()]
    assert sorted(keys) == list(range(1, counts["dim_customers"] + 1))
    fewer = wh.read("silver", S.CUSTOMERS).where(F.col("cst_id") % 2 == 0)
    wh.replace("silver", S.CUSTOMERS, fewer)
    assert wh.read("gold", "dim_customers").count() < counts["dim_customers"]
    keys = [r.customer_key for r in wh.read("gold", "dim_customers").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


def test_batch_replay_adds_nothing(spark):
    wh = _wh(spark)
    wh.batch_table("bronze", "b", "x long")
    for _ in range(2):
        wh.write_batch("bronze", "b", spark.range(4).withColumnRenamed("id", "x"), 1)
        wh.write_batch("bronze", "b", spark.range(2).withColumnRenamed("id", "x"), 2)
    assert wh.read("bronze", "b").count() == 6


def test_batches_written_in_one_pass_replace_only_themselves(spark):
    wh = _wh(spark)
    wh.batch_table("bronze", "rows", "v long")
    wh.write_batches("bronze", "rows", spark.sql("select id as v, id % 3 as batch_id from range(9)"))
    wh.write_batches("bronze", "rows", spark.sql("select 100 + id as v, 1L as batch_id from range(2)"))
    assert sorted(map(tuple, wh.read("bronze", "rows").collect())) == [(0, 0), (2, 2), (3, 0), (5, 2), (6, 0), (8, 2), (100, 1), (101, 1)]


def test_a_state_table_keeps_its_number_of_buckets(spark):
    wh = _wh(spark)
    wh.bucketed_table("silver", "state", "id long", buckets=7)
    wh.bucketed_table("silver", "state", "id long")
    assert wh.bucket_count("silver", "state") == 7


def test_merges_are_idempotent_and_match_full_build(spark, small_dir):
    raw = RawTables(spark, small_dir)[S.CUSTOMERS]
    state = silver.latest_customers(raw.where(F.col("cst_create_date") < dt.date(2020, 1, 1)))
    once = merges.merge_latest_customers(state, raw)
    twice = merges.merge_latest_customers(once, raw)
    full = silver.latest_customers(raw)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    prods = RawTables(spark, small_dir)[S.PRODUCTS]
    history = silver.product_versions(prods.where(F.col("prd_start_dt") < dt.date(2020, 1, 1)))
    merged = merges.merge_product_history(history, prods.where(~(F.col("prd_start_dt") < dt.date(2020, 1, 1))
                                                               | F.col("prd_start_dt").isNull()))
    want = silver.product_versions(prods)
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_contact_cleaning_cases(spark):
    rows = [
        (1, "  Ann\t Lee  Smith ", " Ann@Example.COM ", "2023-02-28", None),
        (2, "Solo", None, " 20230105 ", None),
        (3, "   ", "x", "2023-02-30", None),
        (4, None, "y", "05/01/2023", None),
        (None, "No Id", "z", "2023-01-01", None),
        (5, "\tTab Name", "w", "2023-01-01 10:00", None),
    ]
    raw = spark.createDataFrame(rows, S.RAW_SCHEMAS[S.CONTACTS])
    cleaned = contacts.clean_contacts(raw)
    got = {r.customer_id: r for r in cleaned.clean.collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].first_name, got["1"].last_name, got["1"].email) == ("Ann", "Lee  Smith", "ann@example.com")
    assert got["1"].registration_date == dt.date(2023, 2, 28)
    assert (got["2"].first_name, got["2"].last_name, got["2"].registration_date) == ("Solo", None, dt.date(2023, 1, 5))
    reasons = sorted(((r.customer_id, r.reason) for r in cleaned.rejected.collect()), key=repr)
    assert (None, "customer_id_missing") in reasons and len(reasons) == 4


def test_dedupe_contacts_is_idempotent(spark, small_dir):
    once = jobs.dedupe_contacts(spark, small_dir)
    again = keep_latest(once.withColumn("ingestion_timestamp", F.lit(None).cast("timestamp_ntz")),
                                 ["customer_id"], contacts.LATEST_REGISTRATION).drop("ingestion_timestamp")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)


def test_lookup_keys(spark, small_dir):
    from tierhouse.plans.checks import lookup_keys

    raw = RawTables(spark, small_dir)[S.CUSTOMERS]
    some = [r.cst_id for r in raw.where(F.col("cst_id").isNotNull()).limit(3).collect()]
    by_list = lookup_keys(raw, "cst_id", some)
    by_frame = lookup_keys(raw, "cst_id", spark.createDataFrame([(k,) for k in some], "k long"))
    expected = raw.where(F.col("cst_id").isin(some) | F.col("cst_id").isNull()).count()
    assert by_list.count() == by_frame.count() == expected


def test_export_query_round_trip(spark, small_dir):
    wh = _wh(spark)
    pipelines.load_silver(spark, RawTables(spark, small_dir), wh)
    pipelines.build_gold(spark, wh)
    folder = tempfile.mkdtemp(prefix="export-") + "/monthly"
    sql = (f"SELECT p.category, count(*) AS lines FROM {wh.qualified('gold', 'fact_sales')} f "
           f"LEFT JOIN {wh.qualified('gold', 'dim_products')} p ON p.product_key = f.product_key GROUP BY 1")
    pipelines.export_query(spark, sql, folder)
    back = pipelines.read_export(spark, folder, spark.sql(sql).schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, spark.sql(sql).collect()), key=repr)


def test_bucketed_views_equal_materialised_gold(spark, odd_dir):
    wh = _wh(spark)
    pipelines.load_silver(spark, RawTables(spark, odd_dir), wh)
    pipelines.build_gold(spark, wh)
    materialised = {t: sorted(map(tuple, wh.read("gold", t).collect()), key=repr)
                    for t in ("dim_customers", "dim_products", "fact_sales")}
    views.publish_gold_views(spark, wh, rows_per_bucket=40)
    for t, rows in materialised.items():
        assert sorted(map(tuple, wh.read("gold", t).collect()), key=repr) == rows, t


def test_failed_silver_load_is_recorded_then_raised(spark, small_dir):
    wh = _wh(spark)
    raw = RawTables(spark, small_dir)

    class Broken:
        """Raw tables where the sales extract fails when read (made up for the test)."""

        def __getitem__(self, table):
            df = raw[table]
            if table == S.SALES:
                return df.where(F.raise_error(F.lit("made-up failure")).cast("boolean").isNull())
            return df

    with pytest.raises(RuntimeError):
        pipelines.load_silver(spark, Broken(), wh)
    report = {r.table_name: r.status for r in wh.read("silver", "load_report").collect()}
    assert report == {S.CUSTOMERS: "ok", S.PRODUCTS: "ok", S.SALES: "failed"}
    assert wh.read("silver", S.CUSTOMERS).count() > 0


def test_bucketed_state_merges_replay_safely(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    wh = _wh(spark)
    merges.prepare_customer_state(wh)
    merges.prepare_product_history(wh)
    for _ in range(2):
        merges.merge_customers_into_state(wh, raw[S.CUSTOMERS])
        merges.merge_products_into_history(wh, raw[S.PRODUCTS])
    got_c = wh.read("silver", S.CUSTOMERS).drop("dwh_create_date")
    want_c = silver.customers(raw[S.CUSTOMERS]).drop("dwh_create_date")
    assert sorted(map(tuple, got_c.collect()), key=repr) == sorted(map(tuple, want_c.collect()), key=repr)
    got_p = wh.read("silver", S.PRODUCTS).drop("dwh_create_date")
    want_p = silver.products(raw[S.PRODUCTS]).drop("dwh_create_date")
    assert sorted(map(tuple, got_p.collect()), key=repr) == sorted(map(tuple, want_p.collect()), key=repr)


def test_a_release_shows_all_its_tables_at_once(spark):
    wh = _wh(spark)
    for release in (1, 2):
        for table in ("a", "b"):
            wh.write_release("gold", table, spark.range(release), release)
            if release == 2:  # written, not published: readers keep the first release
                assert [wh.read("gold", t).count() for t in ("a", "b")] == [1, 1]
        wh.publish_release("gold", ["a", "b"], release)
    assert [wh.read("gold", t).count() for t in ("a", "b")] == [2, 2]


def test_a_crash_before_the_commit_keeps_old_buckets(spark):
    wh = _wh(spark)
    wh.bucketed_table("silver", "state", "id long")
    rows = spark.range(10).withColumn("key_bucket", (F.col("id") % 3).cast("int"))
    for _ in range(4):
        wh.overwrite_buckets("silver", "state", rows)
    # Made-up crash: the new rows of bucket 0 are written, their commit is not.
    rows.where("key_bucket = 0 AND id > 3").withColumn("version", F.lit(2**62)).write.insertInto(wh.qualified("silver", "state__buckets"))
    assert sorted(r.id for r in wh.read("silver", "state").collect()) == list(range(10))
    wh.overwrite_buckets("silver", "state", rows.where("id = 1"))
    assert sorted(r.id for r in wh.read("silver", "state").collect()) == [0, 1, 2, 3, 5, 6, 8, 9]


def test_declared_silver_refuses_rows_and_changed_types(spark):
    wh = _wh(spark)
    declared.create_tables(wh)
    schema = "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"
    rows = spark.createDataFrame([("A", "x", None, "Yes", None), ("B", "y" * 31, "z" * 31, "No", None)], schema)
    report = {r.column_name: (r.values_refused, r.rows_loaded) for r in declared.refresh_table(rows, S.CATEGORIES, wh).collect()}
    assert report == {"id": (0, 1), "cat": (1, 1), "subcat": (1, 1), "maintenance": (0, 1)}
    assert [r[declared.FAULTS] for r in wh.read("silver", f"{S.CATEGORIES}_refused").collect()] == [["cat", "subcat"]]
    with pytest.raises(TypeError):
        declared.refresh_table(rows.withColumn("cat", F.lit(1)), S.CATEGORIES, wh)
    declared.create_tables(wh)
    assert [r.id for r in wh.read("silver", S.CATEGORIES).collect()] == ["A"]
    declared.create_tables(wh, reset=True)
    assert wh.read("silver", S.CATEGORIES).count() == 0


def test_surrogate_keys_once_given_never_change(spark, odd_dir):
    wh = _wh(spark)
    raw = {t: RawTables(spark, odd_dir)[t] for t in S.SOURCE_ORDER}
    later = raw | {S.CUSTOMERS: raw[S.CUSTOMERS].where("cst_id % 2 = 1"), S.PRODUCTS: raw[S.PRODUCTS].where("prd_id % 2 = 1")}
    first, second, third = ({(r.dimension, r.natural_key): r.surrogate_key for r in stable_keys.refresh_gold(rows, wh).collect()}
                            for rows in (later, raw, raw))
    assert first.items() <= second.items() and second == third
    for dimension in ("customers", "products"):
        keys = sorted(k for (d, _), k in second.items() if d == dimension)
        assert keys == list(range(1, len(keys) + 1))
    assert wh.read("gold", "fact_sales").count() >= raw[S.SALES].count()
