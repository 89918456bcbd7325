"""The warehouse model of one delivery of extracts, built lazily layer by layer."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline import settings
from ledgerline.functions import codes
from ledgerline.plans import gold, silver
from ledgerline.sources import extracts as ex


class SalesWarehouse:
    """Raw extracts, silver tables and gold star schema of one source folder.

    Each layer is a lazy DataFrame except the dimensions, whose dense keys are
    fixed once (checkpointed) so that the fact and every report agree on them.
    ``raw`` may replace any extract with a DataFrame, for example a bronze table.
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, *,
                 as_of: _dt.date = settings.DEFAULT_AS_OF,
                 loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT,
                 fmt: str = "parquet", raw: dict[str, DataFrame] | None = None,
                 maintenance_flags: Mapping[str, str] = codes.MAINTENANCE_FLAG):
        self.spark = spark
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.extracts = ex.Extracts(spark, source_dir, fmt) if source_dir else None
        self._raw = dict(raw or {})
        self.maintenance_flags = maintenance_flags

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if self.extracts is None:
                raise ValueError(f"no source for {table}")
            self._raw[table] = self.extracts.read(table)
        return self._raw[table]

    # silver
    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.cleanse_customers(self.raw(ex.CUSTOMERS), self.loaded_at)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.cleanse_products(self.raw(ex.PRODUCTS), self.loaded_at)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.cleanse_sales(self.raw(ex.SALES), self.loaded_at)

    @cached_property
    def silver_demographics(self) -> DataFrame:
        return silver.cleanse_demographics(self.raw(ex.DEMOGRAPHICS), self.as_of, self.loaded_at)

    @cached_property
    def silver_locations(self) -> DataFrame:
        return silver.cleanse_locations(self.raw(ex.LOCATIONS), self.loaded_at)

    @cached_property
    def silver_categories(self) -> DataFrame:
        return silver.cleanse_categories(self.raw(ex.CATEGORIES), self.loaded_at, self.maintenance_flags)

    def silver_tables(self) -> dict[str, DataFrame]:
        """The six silver tables, named after their source extracts."""
        return {ex.CUSTOMERS: self.silver_customers, ex.PRODUCTS: self.silver_products,
                ex.SALES: self.silver_sales, ex.DEMOGRAPHICS: self.silver_demographics,
                ex.LOCATIONS: self.silver_locations, ex.CATEGORIES: self.silver_categories}

    # gold
    @cached_property
    def dim_customers(self) -> DataFrame:
        return gold.build_dim_customers(self.silver_customers, self.silver_demographics,
                                        self.silver_locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return gold.build_dim_products(self.silver_products, self.silver_categories)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.build_fact_sales(self.silver_sales, self.dim_products, self.dim_customers)

    @classmethod
    def from_gold(cls, spark: SparkSession, dim_customers: DataFrame, dim_products: DataFrame,
                  fact_sales: DataFrame, as_of: _dt.date = settings.DEFAULT_AS_OF) -> "SalesWarehouse":
        """A model over already published gold tables, for reports that should
        not rebuild the dimensions."""
        wh = cls(spark, as_of=as_of)
        wh.dim_customers, wh.dim_products, wh.fact_sales = dim_customers, dim_products, fact_sales
        wh._published = True
        return wh

    def fact_with(self, product_cols: tuple[str, ...] = (),
                  customer_cols: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows carrying the named dimension attributes."""
        if getattr(self, "_published", False):
            return gold.attach_attributes(self.fact_sales, self.dim_products, self.dim_customers,
                                          tuple(product_cols), tuple(customer_cols))
        return gold.fact_with_attributes(self.silver_sales, self.dim_products, self.dim_customers,
                                         tuple(product_cols), tuple(customer_cols))

    def fact_by_product(self, product_cols: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows carrying the named product attributes, for reports that do not look at customers."""
        if getattr(self, "_published", False):
            return self.fact_with(product_cols).drop("customer_key")
        return gold.fact_by_product(self.silver_sales, self.dim_products, self.dim_customers, tuple(product_cols))

    def gold_tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}
