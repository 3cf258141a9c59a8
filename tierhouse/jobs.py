"""One callable per named job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is a folder of raw tables stored as ``<table>.parquet`` (see
:mod:`tierhouse.sources.raw`). Jobs that write use a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back. Every job reads whole tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse import schemas as S
from tierhouse.operators import baskets, sketches
from tierhouse.plans import checks, contacts, declared, gold, identity, learning, pipelines, reports, silver, views
from tierhouse.plans.layers import Layers
from tierhouse.session import new_run_dir
from tierhouse.sources import routing
from tierhouse.sources.raw import RawTables, read_raw
from tierhouse.sources.tables import Warehouse
from tierhouse.streaming import events

# ---------------------------------------------------------------- silver


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers, batch rules: newest row per id, names trimmed, codes decoded."""
    return silver.customers(read_raw(spark, source_dir, S.CUSTOMERS), "batch")


def silver_customers_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed CRM customers, file-arrival rules: NULL ids kept as one group, 'Unknown' codes."""
    return silver.customers(read_raw(spark, source_dir, S.CUSTOMERS), "event")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history with every version, split keys, filled costs and rebuilt end dates."""
    return silver.products(read_raw(spark, source_dir, S.PRODUCTS), "batch")


def silver_products_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history under the file-arrival rules and business column names."""
    return silver.products(read_raw(spark, source_dir, S.PRODUCTS), "event")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with parsed dates and repaired amount and price (integer price)."""
    return silver.sales(read_raw(spark, source_dir, S.SALES), "batch")


def silver_sales_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines under the file-arrival rules (exact double price)."""
    return silver.sales(read_raw(spark, source_dir, S.SALES), "event")


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics: id prefix removed, future birth dates nulled, gender decoded."""
    return silver.demographics(read_raw(spark, source_dir, S.DEMOGRAPHICS), "batch")


def silver_demographics_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP demographics trimmed of all white space before decoding."""
    return silver.demographics(read_raw(spark, source_dir, S.DEMOGRAPHICS), "event")


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations: dashes removed from ids, country aliases and blanks normalised."""
    return silver.locations(read_raw(spark, source_dir, S.LOCATIONS), "batch")


def silver_locations_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP locations trimmed of all white space, country column named cntry."""
    return silver.locations(read_raw(spark, source_dir, S.LOCATIONS), "event")


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ERP category list copied to silver unchanged."""
    return silver.categories(read_raw(spark, source_dir, S.CATEGORIES))


def product_cost_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of each product version against the version before it."""
    return silver.product_cost_changes(read_raw(spark, source_dir, S.PRODUCTS))

# ---------------------------------------------------------------- gold


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold customer dimension with dense surrogate keys."""
    return Layers(spark, source_dir).dim_customers


def dim_customers_event(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension over the file-arrival customer rules."""
    layers = Layers(spark, source_dir, profile="event")
    return gold.dim_customers(layers.customers, layers.demographics, layers.locations)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold product dimension: current versions with their category, dense keys."""
    return Layers(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold sales fact with surrogate product and customer keys."""
    return Layers(spark, source_dir).fact_sales


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers joined to ERP demographics and locations, resolved gender beside ERP gender."""
    layers = Layers(spark, source_dir)
    return gold.customer_overview(layers.customers, layers.demographics, layers.locations)


def fact_sales_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales matched to the product version valid on the order date."""
    layers = Layers(spark, source_dir)
    return gold.fact_sales_point_in_time(layers.sales, layers.products)

# ---------------------------------------------------------------- checks


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids that repeat or are missing in the raw customer table."""
    return checks.customer_key_violations(read_raw(spark, source_dir, S.CUSTOMERS))


def drill_down_suspect_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows behind repeated customer ids, plus rows without an id."""
    return checks.suspect_customer_rows(read_raw(spark, source_dir, S.CUSTOMERS))


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The smallest sets of columns that identify a row in each raw table."""
    return checks.candidate_keys(RawTables(spark, source_dir), S.SOURCE_ORDER)


def gold_key_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys that repeat or are missing in the gold dimensions."""
    layers = Layers(spark, source_dir)
    return checks.gold_key_checks(gold.dim_customers_unkeyed(layers.customers, layers.demographics, layers.locations),
                                  gold.dim_products_unkeyed(layers.products, layers.categories))


def quarantine_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines written to a curated and a quarantine zone, with the reasons."""
    return checks.write_zones(checks.quarantine_sales(read_raw(spark, source_dir, S.SALES)), new_run_dir(spark, "sales-zones"))


def sales_date_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines breaking each date rule, one row per rule."""
    return checks.sales_date_checks(read_raw(spark, source_dir, S.SALES))


def reconcile_sales_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales in the raw, silver and gold layers side by side."""
    layers = Layers(spark, source_dir)
    return checks.reconcile_sales_layers(layers.raw[S.SALES], layers.sales, layers.fact_sales)


def orphan_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver sales lines whose product or customer has no dimension row."""
    layers = Layers(spark, source_dir)
    return checks.orphan_sales(layers.sales, gold.dim_products_unkeyed(layers.products, layers.categories),
                               gold.dim_customers_unkeyed(layers.customers, layers.demographics, layers.locations))


def conform_customer_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows with their violations of the declared schema."""
    return checks.conform_customer_schema(read_raw(spark, source_dir, S.CUSTOMERS))


def code_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw values of every coded column, their counts and decoded labels."""
    return checks.code_value_profile(RawTables(spark, source_dir))


def product_history_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product key: versions, open versions, bad end dates, missing and repeated starts."""
    return checks.product_history_checks(read_raw(spark, source_dir, S.PRODUCTS))

# ---------------------------------------------------------------- reports


def monthly_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly lines, orders, quantity and revenue per product category."""
    layers = Layers(spark, source_dir)
    return reports.monthly_sales_by_category(layers.fact_sales, layers.dim_products)


def sales_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly orders, buying customers and revenue per customer country."""
    layers = Layers(spark, source_dir)
    return reports.sales_by_country_year(layers.fact_sales, layers.dim_customers)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue products in each category."""
    layers = Layers(spark, source_dir)
    return reports.top_products_per_category(layers.fact_sales, layers.dim_products)


def customer_order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, revenue, first and last order and average order value per customer."""
    return reports.customer_order_summary(Layers(spark, source_dir).fact_sales)


def cohort_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many bought again later."""
    return reports.cohort_repeat_rate(Layers(spark, source_dir).sales)


def shipping_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead time and late lines per product line."""
    layers = Layers(spark, source_dir)
    return reports.shipping_lead_times(layers.fact_sales, layers.dim_products)


def revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue share of the largest customer and of the top one percent."""
    return reports.revenue_concentration(Layers(spark, source_dir).sales)


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue by customer age band on the order date."""
    layers = Layers(spark, source_dir)
    return reports.sales_by_age_band(layers.fact_sales, layers.dim_customers)


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue by number of lines per order."""
    return reports.basket_size_distribution(Layers(spark, source_dir).sales)

# ---------------------------------------------------------------- sketches and samples


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog)."""
    s = Layers(spark, source_dir).sales
    s = s.where(F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return sketches.distinct_estimate(s, [F.trunc("sls_order_dt", "month").alias("month")],
                                      "sls_cust_id", "est_customers")


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value within 0.5% relative error."""
    orders = (Layers(spark, source_dir).sales.groupBy("sls_ord_num")
              .agg(F.sum("sls_sales").alias("order_value")))
    return sketches.relative_quantiles(orders, "order_value", [0.5, 0.9, 0.99])


def heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least about one percent of all sales lines."""
    return sketches.frequent_items(Layers(spark, source_dir).sales, "sls_prd_key", 0.0095, "est_share")


def stratified_sales_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """A reproducible one-percent sample of silver sales lines, by order year."""
    # Cleansing is row by row and the share is the same in every year, so the raw rows can be drawn.
    drawn = sketches.bernoulli_sample(read_raw(spark, source_dir, S.SALES), 0.01, seed=20240101)
    s = silver.sales(drawn, "batch").drop("dwh_create_date")
    return s.select(F.year("sls_order_dt").alias("year"), *s.columns)

# ---------------------------------------------------------------- contacts


def _cleaned_contacts(spark: SparkSession, source_dir: str):
    """Clean contact rows; unusable rows are logged and written aside."""
    cleaned = contacts.clean_contacts(read_raw(spark, source_dir, S.CONTACTS))
    contacts.log_rejected(cleaned.rejected, new_run_dir(spark, "rejected-contacts"))
    return cleaned.clean


def clean_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned contact rows; unusable rows are logged and written aside."""
    return _cleaned_contacts(spark, source_dir)


def dedupe_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, stage, keep the latest registration per customer, publish."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), name=f"contacts_{uuid.uuid4().hex[:8]}")
    staging = wh.write_staging("silver", "contacts", _cleaned_contacts(spark, source_dir))
    published = wh.replace("silver", "contacts", contacts.latest_contacts(spark.table(staging)))
    wh.drop_staging(staging)
    return published


def contact_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per version of each customer's name and email, with validity."""
    cleaned = contacts.clean_contacts(read_raw(spark, source_dir, S.CONTACTS))
    return contacts.contact_history(cleaned.clean)


def customer_history_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM and contact details of each customer as they were on record, one row per period."""
    cleaned = contacts.clean_contacts(read_raw(spark, source_dir, S.CONTACTS))
    return contacts.customer_history_joined(read_raw(spark, source_dir, S.CUSTOMERS), cleaned.clean)

# ---------------------------------------------------------------- file arrivals and landed files


def route_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domain, target raw table and action for each landed object version."""
    return routing.route_files(read_raw(spark, source_dir, S.FILE_ARRIVALS))


def dedupe_file_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """First delivery of each file-arrival notification and its delivery count."""
    return events.dedupe_file_events(read_raw(spark, source_dir, S.FILE_ARRIVALS))


def arrival_lag_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per hour of finalisation: files, late files and largest notification lag."""
    return events.arrival_lag_hourly(events.dedupe_file_events(read_raw(spark, source_dir, S.FILE_ARRIVALS)))

# ---------------------------------------------------------------- pipelines


def _warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """A warehouse in a fresh folder under the shared folder, for one job run."""
    return Warehouse(spark, new_run_dir(spark, purpose), name=f"{purpose}_{uuid.uuid4().hex[:8]}")


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the six silver tables from the raw tables as bronze."""
    wh = _warehouse(spark, "silver_load")
    report = pipelines.load_silver(spark, RawTables(spark, source_dir), wh)
    return report.select("table_name", F.col("rows").alias("rows_written"), "status")


def refresh_declared_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the silver tables under their declared types and widths; rows that don't fit are set aside."""
    wh = _warehouse(spark, "declared_silver")
    declared.create_tables(wh)
    return declared.refresh(RawTables(spark, source_dir), wh)


def build_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, then write and publish the three gold tables together."""
    wh = _warehouse(spark, "gold_build")
    pipelines.load_silver(spark, RawTables(spark, source_dir), wh)
    return pipelines.build_gold(spark, wh)


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, then expose gold as live views over it."""
    wh = _warehouse(spark, "gold_views")
    pipelines.load_silver(spark, RawTables(spark, source_dir), wh)
    return views.publish_gold_views(spark, wh)


def export_fact_sales_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the sales fact as CSV with a header to a new results folder and
    return what reads back."""
    fact = Layers(spark, source_dir).fact_sales
    folder = pipelines.export_csv(fact, new_run_dir(spark, "results") + "/fact_sales")
    return pipelines.read_export(spark, folder, fact.schema)



EXPORT_STATEMENT = """
SELECT c.*, d.customer_key, d.country
FROM {customers} c LEFT JOIN {dimension} d ON d.customer_id = c.cst_id"""


def export_query(spark: SparkSession, source_dir: str, statement: str = EXPORT_STATEMENT) -> DataFrame:
    """Export any statement over ``{customers}`` (raw rows) and ``{dimension}`` (the
    customer dimension) as CSV to a new results folder, and return what reads back."""
    layers = Layers(spark, source_dir)
    result = spark.sql(statement, customers=layers.raw[S.CUSTOMERS], dimension=layers.dim_customers)
    folder = pipelines.export_csv(result, new_run_dir(spark, "results") + "/export")
    return pipelines.read_export(spark, folder, result.schema)


SUSPECT_IDS = (100000, 100003, 100017, 100017, 100042, 100171, 5)


def lookup_suspect_keys(spark: SparkSession, source_dir: str, ids=SUSPECT_IDS) -> DataFrame:
    """Full raw customer rows for a list of suspect ids, plus all rows without an id."""
    return checks.lookup_keys(read_raw(spark, source_dir, S.CUSTOMERS), "cst_id", [i for i in ids if i is not None])


# ---------------------------------------------------------------- graph, baskets, prices


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identifiers from CRM, ERP and contacts grouped into people or accounts."""
    return identity.identity_clusters(read_raw(spark, source_dir, S.CUSTOMERS),
                                      read_raw(spark, source_dir, S.DEMOGRAPHICS),
                                      read_raw(spark, source_dir, S.LOCATIONS),
                                      read_raw(spark, source_dir, S.CONTACTS))


def product_affinity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least ten orders, with lift."""
    return baskets.item_pairs(Layers(spark, source_dir).sales, "sls_ord_num", "sls_prd_key", min_orders=10)


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines priced more than half the product's median away from it."""
    return reports.price_outliers(Layers(spark, source_dir).sales)

# ---------------------------------------------------------------- models


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segments from recency, frequency and spend (k-means)."""
    layers = Layers(spark, source_dir)
    return learning.customer_segments(layers.sales, layers.customers).drop("features")


def ship_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out order lines with actual and predicted lead time in days."""
    layers = Layers(spark, source_dir)
    features = learning.ship_delay_features(layers.sales, layers.products, layers.categories,
                                            layers.customers, layers.locations)
    _, predictions = learning.ship_delay_model(features)
    return predictions.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "ship_days", "predicted_ship_days")


REPEAT_CUTOFF = dt.date(2026, 1, 1)


def repeat_purchase_model(spark: SparkSession, source_dir: str, cutoff: dt.date = REPEAT_CUTOFF) -> DataFrame:
    """Each customer's learned chance of ordering again on or after a date."""
    return learning.repeat_purchase_scores(read_raw(spark, source_dir, S.SALES), cutoff)


def monthly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next three months of quantity per product category."""
    layers = Layers(spark, source_dir)
    monthly = learning.monthly_category_demand(layers.sales, layers.products, layers.categories)
    return learning.demand_forecast(monthly)
