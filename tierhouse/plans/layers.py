"""Lazy silver and gold DataFrames over one source folder of raw tables.

Used by the reports and checks so that every job derives its inputs with the
same rules. Nothing is materialised here; each accessor returns a plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tierhouse import schemas as S
from tierhouse.plans import gold, silver
from tierhouse.sources.raw import RawTables


class Layers:
    def __init__(self, spark: SparkSession, source_dir: str, profile: str = "batch",
                 as_of=None):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.profile = profile
        self.as_of = as_of

    @cached_property
    def customers(self) -> DataFrame:
        return silver.customers(self.raw[S.CUSTOMERS], self.profile)

    @cached_property
    def products(self) -> DataFrame:
        return silver.products(self.raw[S.PRODUCTS], self.profile)

    @cached_property
    def sales(self) -> DataFrame:
        return silver.sales(self.raw[S.SALES], self.profile)

    @cached_property
    def demographics(self) -> DataFrame:
        # Gold always reads batch-rule demographics and locations.
        return silver.demographics(self.raw[S.DEMOGRAPHICS], "batch", self.as_of)

    @cached_property
    def locations(self) -> DataFrame:
        return silver.locations(self.raw[S.LOCATIONS], "batch")

    @cached_property
    def categories(self) -> DataFrame:
        return silver.categories(self.raw[S.CATEGORIES])

    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.dim_customers(self.customers, self.demographics, self.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.dim_products(self.products, self.categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.sales, self.dim_products, self.dim_customers)
