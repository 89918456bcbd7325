"""Silver and gold tables of one delivery folder, as queries.

Each function takes a session and the folder holding the six extracts and
returns the table as a DataFrame.  The ``*_SQL`` constants state the same
tables in DuckDB SQL over the raw extracts; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import sql_parts as sp
from ledgerline.plans.model import SalesWarehouse


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean row per CRM customer id."""
    return SalesWarehouse(spark, source_dir).silver_customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions with split keys and rebuilt validity end dates."""
    return SalesWarehouse(spark, source_dir).silver_products


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with checked dates and repaired measures."""
    return SalesWarehouse(spark, source_dir).silver_sales


def silver_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP birthdates and genders keyed like CRM customers."""
    return SalesWarehouse(spark, source_dir).silver_demographics


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """ERP countries keyed like CRM customers, names standardised."""
    return SalesWarehouse(spark, source_dir).silver_locations


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category lookup with trimmed names and decoded maintenance flag."""
    return SalesWarehouse(spark, source_dir).silver_categories


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with a dense surrogate key."""
    return SalesWarehouse(spark, source_dir).dim_customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-product dimension with a dense surrogate key."""
    return SalesWarehouse(spark, source_dir).dim_products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact with surrogate keys; orphans kept."""
    return SalesWarehouse(spark, source_dir).fact_sales


SILVER_CUSTOMERS_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_customers")
SILVER_PRODUCTS_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_products")
SILVER_SALES_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_sales")
SILVER_DEMOGRAPHICS_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_demographics")
SILVER_LOCATIONS_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_locations")
SILVER_CATEGORIES_SQL = sp.with_ctes(sp.SILVER, "SELECT * FROM silver_categories")
DIM_CUSTOMERS_SQL = sp.with_ctes(sp.GOLD, "SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = sp.with_ctes(sp.GOLD, "SELECT * FROM dim_products")
FACT_SALES_SQL = sp.with_ctes(sp.GOLD, "SELECT * FROM fact_sales")
