"""Contact feed: row-level cleaning, latest registration per customer, and a
versioned history of contact details.

Cleaning is one projection (no UDF): names are split with a regex split,
emails trimmed and lower-cased, dates parsed only from ``yyyy-MM-dd`` or
``yyyyMMdd``. Rows that cannot be used are returned separately with their
reason so the caller can log them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.cleanse import decode_codes
from tierhouse.operators.dedup import keep_latest
from tierhouse.operators.history import join_histories, with_neighbours
from tierhouse.operators.keys import surrogate_key
from tierhouse.profiles import BATCH

log = logging.getLogger(__name__)

CLEAN_COLUMNS = ["customer_id", "first_name", "last_name", "email", "registration_date", "ingestion_timestamp"]
OUTPUT_COLUMNS = CLEAN_COLUMNS[:-1]
# Latest registration wins; ties go to the smallest names, email, arrival time.
LATEST_REGISTRATION = [("registration_date", "desc", "last"), "first_name", "last_name", "email",
                       "ingestion_timestamp"]


@dataclass
class CleanedContacts:
    clean: DataFrame
    rejected: DataFrame


def registration_date(raw: str = "registration_date"):
    """Parse a registration date written ``yyyy-MM-dd`` or ``yyyyMMdd``
    (spaces at both ends allowed); anything else, impossible dates included,
    is NULL."""
    t = F.trim(F.col(raw))
    dashed = F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    compact = F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))
    return F.coalesce(dashed, compact)


def clean_contacts(raw: DataFrame) -> CleanedContacts:
    """Zero or one clean row per input row; unusable rows are set apart with
    a ``reason`` ('customer_id_missing' or 'registration_date_unusable')."""
    name = F.regexp_replace(F.col("full_name"), r"^[ \t]+|[ \t]+$", "")
    parts = F.split(F.when(name != "", name), r"[ \t]+", 2)
    reg = registration_date()
    tagged = raw.select(
        "*",
        F.when(F.col("customer_id").isNull(), F.lit("customer_id_missing"))
        .when(reg.isNull(), F.lit("registration_date_unusable")).alias("_reason"),
        F.col("customer_id").cast("string").alias("_customer_id"),
        parts.getItem(0).alias("_first_name"),
        F.when(F.size(parts) > 1, parts.getItem(1)).alias("_last_name"),
        F.lower(F.trim(F.col("email"))).alias("_email"),
        reg.alias("_registration_date"),
    )
    clean = tagged.where(F.col("_reason").isNull()).select(
        F.col("_customer_id").alias("customer_id"), F.col("_first_name").alias("first_name"),
        F.col("_last_name").alias("last_name"), F.col("_email").alias("email"),
        F.col("_registration_date").alias("registration_date"),
        F.col("ingestion_timestamp").cast("timestamp_ntz").alias("ingestion_timestamp"))
    rejected = tagged.where(F.col("_reason").isNotNull()).select(*raw.columns, F.col("_reason").alias("reason"))
    return CleanedContacts(clean, rejected)


def log_rejected(rejected: DataFrame, path: str) -> dict:
    """Append rejected rows to ``path`` and log the count per reason.

    The counts are gathered by an observation during the write, so logging
    costs no extra pass over the data.
    """
    from pyspark.sql import Observation

    obs = Observation("rejected_contacts")
    observed = rejected.observe(obs, F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("reason") == "customer_id_missing").alias("customer_id_missing"),
                                F.count_if(F.col("reason") == "registration_date_unusable")
                                .alias("registration_date_unusable"))
    observed.write.mode("append").parquet(path)
    counts = obs.get
    log.warning("dropped %s contact rows (%s); rows kept at %s", counts.get("rows"), counts, path)
    return counts


def latest_contacts(clean: DataFrame) -> DataFrame:
    """One row per customer: the latest registration (a partial aggregate,
    so a customer with very many rows is combined map-side)."""
    return keep_latest(clean.select(*CLEAN_COLUMNS), ["customer_id"], LATEST_REGISTRATION).select(*OUTPUT_COLUMNS)


def customer_history_joined(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """What CRM and contact feed had on record for each customer, period by period.

    CRM versions start on their create date, one per customer and date; contact versions
    are those of :func:`contact_history`, without those replaced the moment they begin.
    """
    dated = customers.where("cst_id is not null and cst_create_date is not null")
    crm = keep_latest(dated, ["cst_id", "cst_create_date"], []).select(
        F.col("cst_id").cast("long").alias("customer_id"), F.col("cst_create_date").cast("timestamp_ntz").alias("valid_from"),
        F.col("cst_key").alias("customer_number"),
        decode_codes("cst_marital_status", BATCH.marital_status_codes, BATCH.customer_default).alias("marital_status"))
    details = contact_history(clean).where("valid_to is null or valid_from < valid_to").select(
        F.col("customer_id").cast("long").alias("customer_id"), "valid_from", F.col("version").alias("contact_version"), "email")
    return join_histories(crm, details, "customer_id", "valid_from", "valid_to")


def contact_history(clean: DataFrame) -> DataFrame:
    """One row per version of a customer's (first name, last name, email).

    Rows order by arrival time (then names, email, registration date); a
    version starts at the first row and whenever the details differ from the
    previous row's, NULL equal to NULL. Neighbouring rows and version
    numbers come from skew-safe operators, so a customer with a very long
    history is spread over many tasks.
    """
    order = ["ingestion_timestamp", "first_name", "last_name", "email", "registration_date"]
    details = ["first_name", "last_name", "email"]
    rows = clean.where(F.col("ingestion_timestamp").isNotNull()).select("customer_id", *order)
    prev = with_neighbours(rows, "customer_id", order, details, want_next=False, want_prev=True)
    changed = None
    for c in details:
        differs = ~F.col(f"_prev_{c}").eqNullSafe(F.col(c))
        changed = differs if changed is None else (changed | differs)
    starts = prev.where(~F.col("_has_prev") | changed).select("customer_id", *order)
    # Version = global rank of the start minus the customer's first rank, plus one.
    ranked = surrogate_key(starts, ["customer_id", *order], "_g")
    first = ranked.groupBy("customer_id").agg(F.min("_g").alias("_g0"))
    versions = ranked.join(first, ranked["customer_id"].eqNullSafe(first["customer_id"])) \
        .select(ranked["*"], (F.col("_g") - F.col("_g0") + 1).cast("int").alias("version"))
    nxt = with_neighbours(versions, "customer_id", ["version"], ["ingestion_timestamp"])
    return nxt.select(
        "customer_id", "version", "first_name", "last_name", "email",
        F.col("ingestion_timestamp").alias("valid_from"),
        F.col("_next_ingestion_timestamp").alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"))
