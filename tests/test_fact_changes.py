"""The incrementally kept sales fact against full rebuilds."""

import datetime as dt
import random
import uuid
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import rows_of
from tierhouse import schemas as S
from tierhouse.plans import fact_changes, gold, silver
from tierhouse.sources.tables import Warehouse


def rebuilt(raw):
    """The fact over all of ``raw``, with ids in place of surrogate keys."""
    people = gold.dim_customers_unkeyed(silver.customers(raw[S.CUSTOMERS]), silver.demographics(raw[S.DEMOGRAPHICS]),
                                        silver.locations(raw[S.LOCATIONS])).withColumn("customer_key", F.col("customer_id"))
    goods = gold.dim_products_unkeyed(silver.products(raw[S.PRODUCTS]), silver.categories(raw[S.CATEGORIES])).withColumn("product_key", F.col("product_id"))
    return gold.fact_sales(silver.sales(raw[S.SALES]), goods, people)


def made_up_loads(rng, loads):
    """Few keys, so that every load touches sales of earlier ones; NULLs, repeats and late dimension rows included."""
    day = lambda: rng.choice([None, *(dt.date(2020, 1, 1) + dt.timedelta(days=d) for d in range(0, 900, 90))])
    maybe = lambda v: rng.choice([v, v, v, None])
    for _ in range(loads):
        yield {
            S.CUSTOMERS: [(maybe(rng.randrange(6)), maybe(f"CU{rng.randrange(4)}"), "a", "b", "M", "F", day()) for _ in range(rng.randrange(4))],
            S.PRODUCTS: [(rng.randrange(1000), maybe(f"{rng.choice(['AA-BB', 'CC-DD'])}-P{rng.randrange(4)}"), "n", Decimal(1), "M", day(), None)
                         for _ in range(rng.randrange(4))],
            S.SALES: [(f"SO{rng.randrange(5)}", maybe(f"P{rng.randrange(5)}"), maybe(rng.randrange(8)), 20230105, 20230106, 0, 10, 2, 5)
                      for _ in range(rng.randrange(9))],
            S.DEMOGRAPHICS: [(f"{rng.choice(['NAS', ''])}CU{rng.randrange(4)}", None, "F") for _ in range(rng.randrange(3))],
            S.LOCATIONS: [(f"C-U{rng.randrange(4)}", "DE") for _ in range(rng.randrange(3))],
            S.CATEGORIES: [(rng.choice(["AA_BB", "CC_DD"]), "c", "s", "Yes") for _ in range(rng.randrange(2))],
        }


def test_fact_equals_a_rebuild_after_every_load(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path), name=f"changes_{uuid.uuid4().hex[:8]}")
    so_far, written = {t: [] for t in S.SOURCE_ORDER}, []
    for number, load in enumerate(made_up_loads(random.Random(12), 5), 1):
        frames = {t: spark.createDataFrame(rows, S.RAW_SCHEMAS[t]) for t, rows in load.items() if rows}
        changes = fact_changes.apply_load(frames, wh, number).collect()
        assert all(c.copies_change for c in changes) and len({c[:-1] for c in changes}) == len(changes)
        for t, rows in load.items():
            so_far[t] += rows
        want = rows_of(map(tuple, rebuilt({t: spark.createDataFrame(rows, S.RAW_SCHEMAS[t]) for t, rows in so_far.items()}).collect()))
        assert rows_of(map(tuple, wh.read("gold", fact_changes.FACT).collect())) == want, number
        written.append((frames, changes))
    total = Counter()
    for _, changes in written:
        for c in changes:
            total[tuple(c[:-1])] += c.copies_change
    assert min(total.values()) >= 0 and sum(total.values()) == len(want)
    # A replay of any load, the last or an earlier one, changes nothing.
    for number in (5, 2):
        again = fact_changes.apply_load(written[number - 1][0], wh, number).collect()
        assert rows_of(map(tuple, again)) == rows_of(map(tuple, written[number - 1][1]))
        assert rows_of(map(tuple, wh.read("gold", fact_changes.FACT).collect())) == want


def test_kept_sales_without_a_change_are_dropped_before_the_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(fact_changes.JOIN_SETTINGS, "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold", "0")
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wh = Warehouse(spark, str(tmp_path), name=f"changes_{uuid.uuid4().hex[:8]}")
        so_far = {t: [] for t in S.SOURCE_ORDER}
        for number, load in enumerate(made_up_loads(random.Random(5), 2), 1):
            fact_changes.apply_load({t: spark.createDataFrame(rows, S.RAW_SCHEMAS[t]) for t, rows in load.items()}, wh, number)
            for t, rows in load.items():
                so_far[t] += rows
        want = rebuilt({t: spark.createDataFrame(rows, S.RAW_SCHEMAS[t]) for t, rows in so_far.items()}).collect()
        assert rows_of(map(tuple, wh.read("gold", fact_changes.FACT).collect())) == rows_of(map(tuple, want))
        kept = wh.read("bronze", f"load_{S.SALES}").where("batch_id < 2")
        changed = wh.read("silver", "customer_match_changes").where("batch_id = 2")
        with fact_changes._join_settings(spark):
            plan = kept.join(changed, kept["sls_cust_id"] == changed["key"])._jdf.queryExecution().optimizedPlan().toString()
        assert "might_contain" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
