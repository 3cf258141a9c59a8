"""Silver models: cleansed copies of the six raw extracts.

Each model is a function from raw DataFrame(s) to the silver DataFrame under
a profile (``batch`` or ``event``, see :mod:`tierhouse.profiles`). Only the
customer model (latest row per id) and the product model (end dates rebuilt
per product key) shuffle; the other four are single ``select`` projections
that run map-only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.cleanse import (
    decode_codes,
    fill_null,
    normalize_aliases,
    null_after,
    parse_int_date,
    repair_amount,
    repair_price,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separator,
    trimmer,
)
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.history import close_intervals, with_neighbours
from tierhouse.profiles import COUNTRY_ALIASES, NOT_AVAILABLE, Profile, get_profile

LOAD_TIME = "dwh_create_date"

# Latest create date wins; undated rows lose.
CUSTOMER_ORDER = [("cst_create_date", "desc", "last")]


def stamp_load_time(df: DataFrame, at: "dt.datetime | None" = None) -> DataFrame:
    """Add the load timestamp (no time zone) to every row; one value per run."""
    at = at or dt.datetime.now().replace(microsecond=0)
    return df.withColumn(LOAD_TIME, F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"))


def latest_customers(raw: DataFrame, drop_null_ids: bool = True) -> DataFrame:
    """Newest raw row per ``cst_id`` (NULL ids one group unless dropped)."""
    rows = raw.where(F.col("cst_id").isNotNull()) if drop_null_ids else raw
    return keep_latest(rows, ["cst_id"], CUSTOMER_ORDER)


def customers(raw: DataFrame, profile: "str | Profile" = "batch", at=None) -> DataFrame:
    p = get_profile(profile)
    return cleanse_customers(latest_customers(raw, p.drop_null_customer_ids), p, at)


def cleansed_customer_values(p: Profile) -> list:
    """First name, last name, marital status and gender of raw customer rows, trimmed and decoded."""
    trim = trimmer(p.trim)
    return [trim("cst_firstname"), trim("cst_lastname"),
            decode_codes("cst_marital_status", p.marital_status_codes, p.customer_default, trim),
            decode_codes("cst_gndr", p.customer_gender_codes, p.customer_default, trim)]


def cleanse_customers(latest: DataFrame, profile: "str | Profile" = "batch", at=None) -> DataFrame:
    """Trim names and decode codes of already-deduplicated customer rows."""
    p = get_profile(profile)
    names = (("first_name", "last_name", "marital_status", "gender", "create_date")
             if p.business_names else
             ("cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date"))
    out = latest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        F.col("cst_key"),
        *(value.alias(name) for value, name in zip(cleansed_customer_values(p), names)),
        F.col("cst_create_date").alias(names[4]),
    )
    return stamp_load_time(out, at)


def product_versions(raw: DataFrame, profile: "str | Profile" = "batch") -> DataFrame:
    """Silver product columns plus ``_source_key`` (the whole raw key).

    End dates are rebuilt over the *unsplit* key before it is split, so two
    categories that share a product number keep separate histories.
    """
    p = get_profile(profile)
    line = decode_codes("prd_line", p.product_line_codes, p.product_line_default)
    cost = fill_null("prd_cost", 0)
    no_end = F.lit(None).cast("date").alias("prd_end_dt")
    if p.business_names:
        start = "start_date"
        cols = [
            F.col("prd_id").cast("long").alias("prd_id"),
            split_category_id("prd_key").alias("category_id"),
            split_product_number("prd_key").alias("product_key"),
            F.col("prd_nm").alias("product_name"),
            cost.cast("long").alias("cost"),
            line.alias("product_line"),
            F.col("prd_start_dt").cast("date").alias(start),
            no_end,
        ]
    else:
        start = "prd_start_dt"
        cols = [
            F.col("prd_id").cast("long").alias("prd_id"),
            split_category_id("prd_key").alias("cat_id"),
            split_product_number("prd_key").alias("prd_key"),
            F.col("prd_nm"),
            cost.cast("decimal(18,0)").alias("prd_cost"),
            line.alias("prd_line"),
            F.col("prd_start_dt").cast("date").alias(start),
            no_end,
        ]
    versions = raw.select(*cols, F.col("prd_key").alias("_source_key"))
    return close_intervals(versions, "_source_key", start, "prd_end_dt", ["prd_id"])


def products(raw: DataFrame, profile: "str | Profile" = "batch", at=None) -> DataFrame:
    return stamp_load_time(product_versions(raw, profile).drop("_source_key"), at)


def product_cost_changes(raw: DataFrame) -> DataFrame:
    """Cost of each product version against the previous version of the same
    whole raw key (batch rules; filled costs count as values)."""
    versions = with_neighbours(product_versions(raw, "batch"), "_source_key", ["prd_start_dt", "prd_id"],
                               ["prd_cost"], want_next=False, want_prev=True)
    return (versions.where(F.col("_has_prev"))
            .select("prd_id", F.col("prd_key").alias("product_number"), "cat_id", "prd_start_dt",
                    F.col("_prev_prd_cost").alias("previous_cost"), F.col("prd_cost").alias("cost"),
                    (F.col("prd_cost") - F.col("_prev_prd_cost")).cast("decimal(19,0)").alias("change")))


def sales(raw: DataFrame, profile: "str | Profile" = "batch", at=None, strict_dates: bool = True) -> DataFrame:
    """Dates parsed, amount and price repaired from the *original* values.

    No row is dropped and nothing shuffles. An eight-character date that is
    not a calendar date fails the job when ``strict_dates``.
    """
    p = get_profile(profile)
    s, q, pr = "sls_sales", "sls_quantity", "sls_price"
    amount = repair_amount(s, q, pr)
    price = repair_price(s, q, pr, p.price_division)
    sales_type = raw.schema[s].dataType.simpleString()
    if p.price_division == "integer":
        price = price.cast(raw.schema[pr].dataType.simpleString())
    out = raw.select(
        "sls_ord_num", "sls_prd_key", F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        amount.cast(sales_type).alias(s),
        F.col(q),
        price.alias(pr),
    )
    return stamp_load_time(out, at)


def demographics(raw: DataFrame, profile: "str | Profile" = "batch", as_of=None,
                 at=None) -> DataFrame:
    """Cleansed demographics; birth dates after ``as_of`` (default: the day of the run) are entry errors."""
    p = get_profile(profile)
    out = raw.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_codes("gen", p.erp_gender_codes, p.erp_gender_default, trimmer(p.trim)).alias("gen"),
    )
    return stamp_load_time(out, at)


def locations(raw: DataFrame, profile: "str | Profile" = "batch", at=None) -> DataFrame:
    p = get_profile(profile)
    country = normalize_aliases("country", COUNTRY_ALIASES, NOT_AVAILABLE, trimmer(p.trim))
    out = raw.select(strip_separator("cid", "-").alias("cid"),
                     country.alias("cntry" if p.business_names else "country"))
    return stamp_load_time(out, at)


def categories(raw: DataFrame, at=None) -> DataFrame:
    return stamp_load_time(raw.select("id", "cat", "subcat", "maintenance"), at)
