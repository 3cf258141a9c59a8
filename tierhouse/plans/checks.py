"""Load-quality checks over raw, silver and gold tables.

Each check reads whole tables and returns a small report or the offending
rows. Key checks are partial aggregates (one count per key per task), so a
key holding a third of the rows costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.cleanse import parse_int_date, usable_int_date
from tierhouse.operators.candidate_keys import candidate_keys as keys_of
from tierhouse.operators.keys import key_violations
from tierhouse import schemas as S
from tierhouse.operators.quality import INT32, conform_schema, quarantine_split, rule_counts


def customer_key_violations(raw_customers: DataFrame) -> DataFrame:
    """Customer ids that repeat or are missing, with their raw row counts."""
    return key_violations(raw_customers, ["cst_id"])


def suspect_customer_rows(raw_customers: DataFrame) -> DataFrame:
    """Every raw row whose id repeats, plus every row without an id.

    The repeated ids are a partial aggregate; the rows are fetched with a
    semi join, which AQE broadcasts when the suspect list is small.
    """
    repeated = (raw_customers.where(F.col("cst_id").isNotNull())
                .groupBy("cst_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("cst_id"))
    with_id = raw_customers.join(repeated, "cst_id", "left_semi")
    return with_id.unionByName(raw_customers.where(F.col("cst_id").isNull())).select(*raw_customers.columns)


def gold_key_checks(dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Natural keys that repeat or are NULL in either dimension."""
    c = key_violations(dim_customers.select(F.col("customer_id").cast("string").alias("natural_key")),
                       ["natural_key"])
    p = key_violations(dim_products.select(F.col("product_number").alias("natural_key")), ["natural_key"])
    return (c.select(F.lit("dim_customers").alias("dimension"), "natural_key", "row_count")
            .unionByName(p.select(F.lit("dim_products").alias("dimension"), "natural_key", "row_count")))


def _date_rules(prefix: str = "sls_"):
    order, ship, due = (F.col(f"{prefix}{c}") for c in ("order_dt", "ship_dt", "due_dt"))
    ok_order, ok_ship, ok_due = (usable_int_date(c) for c in (order, ship, due))
    return order, ship, due, ok_order, ok_ship, ok_due


def sales_rules():
    """Quarantine rules for raw sales lines, in report order."""
    order, ship, due, ok_order, ok_ship, ok_due = _date_rules()
    cust, qty, price, amount = (F.col(c) for c in ("sls_cust_id", "sls_quantity", "sls_price", "sls_sales"))
    return [
        ("customer_missing", cust.isNull() | (cust <= 0)),
        ("order_date_invalid", ~ok_order),
        ("ship_date_invalid", ~ok_ship),
        ("due_date_invalid", ~ok_due),
        ("ship_before_order", ok_order & ok_ship & (ship < order)),
        ("quantity_invalid", qty.isNull() | (qty <= 0)),
        ("price_invalid", price.isNull() | (price <= 0)),
        ("amount_invalid", amount.isNull() | (amount <= 0)
         | (qty.isNotNull() & price.isNotNull() & (amount != qty.cast("long") * F.abs(price.cast("long"))))),
    ]


def quarantine_sales(raw_sales: DataFrame) -> DataFrame:
    return quarantine_split(raw_sales, sales_rules())


def write_zones(tagged: DataFrame, folder: str) -> DataFrame:
    """Write rows tagged with their ``zone`` to one subfolder per zone of the
    new ``folder``, in one pass, and return both zones as written."""
    tagged.write.partitionBy("zone").parquet(folder)
    return tagged.sparkSession.read.schema(tagged.schema).parquet(folder).select(*tagged.columns)


def reconcile_sales_layers(raw_sales: DataFrame, silver_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Per order month (NULL: no order date): lines and revenue in the raw,
    silver and gold layers, and the lines that repeated dimension rows add.

    Each layer is reduced to months before the three are put together.
    """
    def monthly(df: DataFrame, date: Column, amount: str, **sums: str) -> DataFrame:
        by_month = df.groupBy(F.trunc(date, "month").alias("order_month")).agg(
            F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(F.col(amount).cast("long")), F.lit(0)).alias("amount"))
        names = ("raw_lines", "fact_lines", "raw_sales", "silver_sales", "fact_sales")
        return by_month.select("order_month", *[(F.col(sums[n]) if n in sums else F.lit(0)).cast("long").alias(n) for n in names])

    parts = (monthly(raw_sales, parse_int_date("sls_order_dt"), "sls_sales", raw_lines="lines", raw_sales="amount")
             .unionByName(monthly(silver_sales, F.col("sls_order_dt"), "sls_sales", silver_sales="amount"))
             .unionByName(monthly(fact_sales, F.col("order_date"), "sales_amount", fact_lines="lines", fact_sales="amount")))
    total = parts.groupBy("order_month").agg(*[F.sum(c).alias(c) for c in parts.columns[1:]])
    return total.select("order_month", "raw_lines", "fact_lines", (F.col("fact_lines") - F.col("raw_lines")).alias("extra_lines"),
                        "raw_sales", "silver_sales", "fact_sales")


def sales_date_rules():
    order, ship, due, ok_order, ok_ship, ok_due = _date_rules()
    # Usable yyyyMMdd integers compare in date order.
    return [
        ("order_date_invalid", ~ok_order),
        ("ship_date_invalid", ~ok_ship),
        ("due_date_invalid", ~ok_due),
        ("ship_before_order", ok_order & ok_ship & (ship < order)),
        ("due_before_order", ok_order & ok_due & (due < order)),
        ("due_before_ship", ok_ship & ok_due & (due < ship)),
    ]


def sales_date_checks(raw_sales: DataFrame) -> DataFrame:
    return rule_counts(raw_sales, sales_date_rules())


def orphan_sales(silver_sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales lines whose product or customer finds no dimension row.

    The dimensions contribute distinct key lists only, so no sale multiplies.
    """
    products = dim_products.select(F.col("product_number").alias("_pn")).distinct() \
        .withColumn("_has_product", F.lit(True))
    customers = dim_customers.select(F.col("customer_id").alias("_cid")).distinct() \
        .withColumn("_has_customer", F.lit(True))
    joined = (silver_sales.join(products, silver_sales["sls_prd_key"] == products["_pn"], "left")
              .join(customers, silver_sales["sls_cust_id"] == customers["_cid"], "left"))
    out = joined.select(F.col("sls_ord_num").alias("order_number"), "sls_prd_key", "sls_cust_id",
                        F.col("_has_product").isNull().alias("missing_product"),
                        F.col("_has_customer").isNull().alias("missing_customer"))
    return out.where(F.col("missing_product") | F.col("missing_customer"))


def product_history_checks(raw_products: DataFrame) -> DataFrame:
    """Per whole product key: versions, open versions, end-before-start rows,
    missing starts and rows whose start date another row repeats.

    Two partial aggregates: by (key, start) and then by key.
    """
    per_start = raw_products.groupBy("prd_key", "prd_start_dt").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("prd_end_dt").isNull()).alias("_open"),
        F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")).alias("_ebs"))
    start = F.col("prd_start_dt")
    return per_start.groupBy("prd_key").agg(
        F.sum("_n").cast("long").alias("versions"),
        F.sum("_open").cast("long").alias("open_in_source"),
        F.sum("_ebs").cast("long").alias("end_before_start"),
        F.sum(F.when(start.isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_starts"),
        F.sum(F.when(start.isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)).cast("long")
        .alias("start_ties"))


def conform_customer_schema(raw_customers: DataFrame) -> DataFrame:
    """Raw customer rows held to the declared widths, the 32-bit id range and
    the columns silver requires; every row kept with its violations."""
    return conform_schema(raw_customers, S.CUSTOMER_WIDTHS, S.CUSTOMER_REQUIRED, {"cst_id": INT32})


def lookup_keys(df: DataFrame, key: str, keys, include_null: bool = True) -> DataFrame:
    """Full rows whose ``key`` is in ``keys`` (a Python list or a one-column
    DataFrame of keys), plus the rows with a NULL key when ``include_null``.

    A DataFrame of keys is matched by a semi join (broadcast by AQE when the
    list is small); a Python list becomes an ``isin`` filter that Parquet
    can push down.
    """
    nulls = df.where(F.col(key).isNull()) if include_null else None
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()
        hits = df.join(wanted, df[key] == wanted["_k"], "left_semi")
    else:
        hits = df.where(F.col(key).isin(list(keys)))
    return hits if nulls is None else hits.unionByName(nulls)


def code_value_profile(raw: "dict[str, DataFrame]") -> DataFrame:
    """Every distinct raw value of the coded columns, its row count and the
    label the batch rules give it: shows which codes arrive and where
    unknown ones end up. One partial aggregate per column."""
    from tierhouse import profiles as P
    from tierhouse.functions.cleanse import decode_codes, normalize_aliases

    columns = [
        (S.CUSTOMERS, "cst_marital_status", lambda c: decode_codes(c, P.MARITAL_STATUS, P.NOT_AVAILABLE)),
        (S.CUSTOMERS, "cst_gndr", lambda c: decode_codes(c, P.CRM_GENDER, P.NOT_AVAILABLE)),
        (S.PRODUCTS, "prd_line", lambda c: decode_codes(c, P.PRODUCT_LINES_BATCH, P.NOT_AVAILABLE)),
        (S.DEMOGRAPHICS, "gen", lambda c: decode_codes(c, P.ERP_GENDER, P.NOT_AVAILABLE)),
        (S.LOCATIONS, "country", lambda c: normalize_aliases(c, P.COUNTRY_ALIASES, P.NOT_AVAILABLE)),
    ]
    out = None
    for table, column, label in columns:
        counts = raw[table].groupBy(F.col(column).alias("raw_value")).agg(F.count(F.lit(1)).alias("rows"))
        part = counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                             "raw_value", "rows", label("raw_value").alias("label"))
        out = part if out is None else out.unionByName(part)
    return out


def candidate_keys(raw, tables) -> DataFrame:
    """``table_name, key_columns, column_count`` for every smallest identifying set of columns of each table."""
    found = [(t, ",".join(k), len(k)) for t in tables for k in keys_of(raw[t])]
    return raw[tables[0]].sparkSession.createDataFrame(found, "table_name string, key_columns string, column_count int")
