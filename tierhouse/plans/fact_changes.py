"""The sales fact kept current from changes.

Each load brings new source rows. What it changes in the fact is worked out from signed
rows: ``copies_change`` counts fact rows that a load adds (positive) or takes away. The
fact joins sales with the current products and then with customers, both as left joins,
so its change has three parts:

* new sales, joined with both dimensions as they are after the load;
* earlier sales of products whose current versions changed, times that change;
* earlier sales of customers whose rows changed, times that change.

A sale without a match keeps one row with a NULL id. A key's first match therefore also
takes that row away.

Only changes are written, one partition for each load, and the published fact is a view that
sums them. Running a load again replaces its own partitions with equal rows. A load reads
only what came before it, so loads run in ascending order of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.functions.cleanse import split_category_id, split_product_number
from tierhouse.plans import silver
from tierhouse.session import write_once
from tierhouse.sources.tables import Warehouse

FACT = "fact_sales"
CHANGES = "fact_sales_changes"
FACT_COLUMNS = {"order_number": "string", "product_id": "bigint", "customer_id": "bigint", "order_date": "date", "shipping_date": "date",
                "due_date": "date", "sales_amount": "int", "quantity": "int", "price": "int"}
#: Sales columns as the fact names them.
LINE_COLUMNS = {"sls_ord_num": "order_number", "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
                "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"}

#: How Spark joins kept sales with a load's changes: once there are many sales, those without a match
#: are dropped by a Bloom filter before they are shuffled. The filter is built of small sides only. Its
#: 4 MB suit some millions of keys; with more it lets more sales through, and the join still decides.
JOIN_SETTINGS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "256MB",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64MB",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 25),
}


@contextmanager
def _join_settings(spark: SparkSession) -> Iterator[None]:
    """Statements run inside use :data:`JOIN_SETTINGS`; the session's own values come back afterwards."""
    before = {name: spark.conf.get(name) for name in JOIN_SETTINGS}
    try:
        for name, value in JOIN_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class _Loads:
    """Rows kept by load: all of a table's rows up to a load, or before it."""

    def __init__(self, wh: Warehouse, load_id: int):
        self.wh, self.load_id = wh, load_id

    def create(self, layer: str, table: str, columns: str) -> None:
        self.wh.batch_table(layer, table, columns)

    def write(self, layer: str, table: str, rows: DataFrame) -> None:
        self.create(layer, table, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields))
        self.wh.write_batch(layer, table, rows, self.load_id)

    def upto(self, layer: str, table: str) -> DataFrame:
        return self.wh.read(layer, table).where(F.col("batch_id") <= self.load_id)

    def before(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("batch_id") < self.load_id)

    def of_load(self, rows: DataFrame) -> DataFrame:
        return rows.where(F.col("batch_id") == self.load_id)


def _times(rows: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """``rows`` with ``copies`` multiplied by how many rows of ``other`` match, one at least."""
    found = other.groupBy(F.col(other_key).alias("_match")).agg(F.count("*").alias("_n"))
    return (rows.join(found, rows[key] == found["_match"], "left")
            .withColumn("copies", F.col("copies") * F.coalesce("_n", F.lit(1))).drop("_match", "_n"))


def customer_matches(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """``key, id, copies``: how many rows the customer dimension has for each customer id."""
    rows = silver.latest_customers(customers).select(F.col("cst_id").alias("key"), "cst_key", F.lit(1).cast("long").alias("copies"))
    rows = _times(_times(rows, "cst_key", demographics, "cid"), "cst_key", locations, "cid")
    return rows.select("key", F.col("key").alias("id"), "copies")


def product_matches(products: DataFrame, categories: DataFrame) -> DataFrame:
    """``key, id, copies``: the current versions of each product number, as often as the product dimension has them."""
    current = silver.product_versions(products).where("prd_end_dt is null")
    rows = current.select(F.col("prd_key").alias("key"), F.col("prd_id").alias("id"), "cat_id", F.lit(1).cast("long").alias("copies"))
    return _times(rows, "cat_id", categories, "id").groupBy("key", "id").agg(F.sum("copies").alias("copies"))


def match_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed difference of two sets of matches: ``key, id, copies, matched``.

    A key that gains its first match or loses its last one also changes the row that a left
    join gives in their absence; it has a NULL id and is not ``matched``.
    """
    both = (before.select("key", "id", F.col("copies").alias("was"), F.lit(0).cast("long").alias("now"))
            .unionByName(after.select("key", "id", F.lit(0).cast("long").alias("was"), F.col("copies").alias("now"))))
    both = both.groupBy("key", "id").agg(F.sum("was").alias("was"), F.sum("now").alias("now"))
    none = both.groupBy("key").agg(F.sum("was").alias("was"), F.sum("now").alias("now")).where("(was = 0) != (now = 0)")
    return (both.where("was != now").select("key", "id", (F.col("now") - F.col("was")).alias("copies"), F.lit(True).alias("matched"))
            .unionByName(none.select("key", F.lit(None).cast(both.schema["id"].dataType).alias("id"),
                                     F.when(F.col("now") == 0, 1).otherwise(-1).cast("long").alias("copies"), F.lit(False).alias("matched"))))


def _changed(loads: _Loads, table: str, touched: DataFrame, after: DataFrame) -> None:
    """Write how the matches of the ``touched`` keys differ from what all earlier loads left."""
    loads.create("silver", table, f"key {after.schema['key'].dataType.simpleString()}, id bigint, copies bigint, matched boolean")
    before = _state(loads.before(loads.upto("silver", table))).join(touched, "key", "left_semi")
    # Written aside first: Spark doesn't overwrite a partition of a table that the same statement reads.
    loads.write("silver", table, write_once(match_changes(before, after), "match-changes"))


def _change_customers(loads: _Loads) -> None:
    """Recount the customers that the load can touch: by their own rows, or by ERP rows with their number."""
    people, demo, loc = (loads.upto("bronze", f"load_{t}") for t in (S.CUSTOMERS, S.DEMOGRAPHICS, S.LOCATIONS))
    numbers = loads.of_load(demo).select("cid").union(loads.of_load(loc).select("cid")).distinct()
    touched = (loads.of_load(people).select(F.col("cst_id").alias("key"))
               .union(people.join(numbers, F.col("cst_key") == F.col("cid"), "left_semi").select("cst_id"))
               .where("key is not null").distinct())
    mine = people.join(touched, F.col("cst_id") == F.col("key"), "left_semi").drop("batch_id")
    _changed(loads, "customer_match_changes", touched, customer_matches(mine, demo, loc))


def _change_products(loads: _Loads) -> None:
    """Recount the products that the load can touch: by their own rows, or by rows of their category."""
    goods, cats = (loads.upto("bronze", f"load_{t}") for t in (S.PRODUCTS, S.CATEGORIES))
    tagged = goods.select("*", split_product_number("prd_key").alias("key"), split_category_id("prd_key").alias("category"))
    of_category = tagged.join(loads.of_load(cats).select("id").distinct(), F.col("category") == F.col("id"), "left_semi")
    touched = loads.of_load(tagged).select("key").union(of_category.select("key")).where("key is not null").distinct()
    mine = tagged.join(touched, "key", "left_semi").select(*S.RAW_SCHEMAS[S.PRODUCTS].fieldNames())
    _changed(loads, "product_match_changes", touched, product_matches(mine, cats))


def _state(changes: DataFrame) -> DataFrame:
    """All matches after some loads, from those loads' changes."""
    return changes.where("matched").groupBy("key", "id").agg(F.sum("copies").alias("copies")).where("copies != 0")


def _joined(lines: DataFrame, key: str, matches: DataFrame, name: str, how: str) -> DataFrame:
    found = matches.select(F.col("key").alias("_match"), F.col("id").alias(name), F.col("copies").alias("_n"))
    return (lines.join(found, lines[key] == found["_match"], how)
            .withColumn("copies", F.col("copies") * F.coalesce("_n", F.lit(1))).drop("_match", "_n"))


def apply_load(rows: Mapping[str, DataFrame], wh: Warehouse, load_id: int) -> DataFrame:
    """Take in one load of raw rows (table name to rows; a table may be missing) and
    apply its changes to the published fact; returns the changes.

    The changes are one row for each distinct fact row whose number of copies the load
    changes, with ``copies_change``, which is never 0. NULL equals NULL.
    """
    loads = _Loads(wh, load_id)
    raw = {t: rows[t].select(*S.RAW_SCHEMAS[t].fieldNames()) if t in rows else wh.spark.createDataFrame([], S.RAW_SCHEMAS[t])
           for t in S.SOURCE_ORDER}
    kept = {S.CUSTOMERS: raw[S.CUSTOMERS], S.PRODUCTS: raw[S.PRODUCTS], S.SALES: silver.sales(raw[S.SALES]).drop(silver.LOAD_TIME),
            S.DEMOGRAPHICS: silver.demographics(raw[S.DEMOGRAPHICS]).select("cid"), S.LOCATIONS: silver.locations(raw[S.LOCATIONS]).select("cid"),
            S.CATEGORIES: raw[S.CATEGORIES].select("id")}
    for table, some in kept.items():
        if table in rows:
            loads.write("bronze", f"load_{table}", some)
        else:
            loads.create("bronze", f"load_{table}", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in some.schema.fields))
    _change_customers(loads)
    _change_products(loads)

    people, goods = (loads.upto("silver", f"{t}_match_changes") for t in ("customer", "product"))
    lines = loads.upto("bronze", f"load_{S.SALES}").withColumn("copies", F.lit(1).cast("long"))
    new, old = loads.of_load(lines), loads.before(lines)
    product = lambda some, matches, how: _joined(some, "sls_prd_key", matches, "product_id", how)
    customer = lambda some, matches, how: _joined(some, "sls_cust_id", matches, "customer_id", how)
    parts = [customer(product(new, _state(goods), "left"), _state(people), "left"),
             customer(product(old, loads.of_load(goods), "inner"), _state(people), "left"),
             product(customer(old, loads.of_load(people), "inner"), _state(loads.before(goods)), "left")]
    changed = reduce(DataFrame.unionByName, parts).withColumnsRenamed(LINE_COLUMNS).groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies_change"))
    with _join_settings(changed.sparkSession):
        loads.write("gold", CHANGES, changed.where("copies_change != 0").select(
            *(F.col(c).cast(kind).alias(c) for c, kind in FACT_COLUMNS.items()), "copies_change"))
    publish_fact(wh)
    return loads.of_load(wh.read("gold", CHANGES)).drop("batch_id")


def publish_fact(wh: Warehouse) -> None:
    """Publish the fact as the sum of all changes, each row as often as it has copies."""
    columns = ", ".join(FACT_COLUMNS)
    wh.publish_sql_view("gold", FACT, f"SELECT {columns} FROM (SELECT {columns}, explode(sequence(1, copies)) AS copy FROM "
                                      f"(SELECT {columns}, sum(copies_change) AS copies FROM {wh.qualified('gold', CHANGES)} GROUP BY {columns}) "
                                      f"WHERE copies > 0)")
