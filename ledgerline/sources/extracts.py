"""The six source extracts: declared schemas and readers.

The CRM sends customers, product versions and order lines; the ERP sends
birthdates, locations and the category lookup.  Extracts are read with their
declared schema and never inferred.  Parquet extracts are checked against it
column by column (position, name and type); CSV extracts are parsed with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType)

from ledgerline.sources import csv

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"
# The CRM's log of its delivery files; it says how orders arrived and is not loaded into the warehouse.
DELIVERIES = "crm_sales_deliveries"

TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

_TYPES: dict[str, DataType] = {"BIGINT": LongType(), "INT": IntegerType(),
                               "STRING": StringType(), "DATE": DateType()}


def schema_of(ddl: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` text (BIGINT, INT, STRING, DATE)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind.upper()], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    CUSTOMERS: schema_of(
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_marital_status STRING, cst_gndr STRING, cst_create_date STRING"),
    PRODUCTS: schema_of(
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt DATE, prd_end_dt DATE"),
    SALES: schema_of(
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt STRING, "
        "sls_ship_dt STRING, sls_due_dt STRING, sls_sales INT, sls_quantity INT, sls_price INT"),
    DEMOGRAPHICS: schema_of("cid STRING, bdate DATE, gen STRING"),
    LOCATIONS: schema_of("cid STRING, cntry STRING"),
    CATEGORIES: schema_of("id STRING, cat STRING, subcat STRING, maintenance STRING"),
    DELIVERIES: schema_of("delivery_id BIGINT, sls_ord_num STRING"),
}


class ExtractSchemaError(ValueError):
    """An extract does not match its declared schema."""

    def __init__(self, table: str, detail: str):
        super().__init__(f"extract {table}: {detail}")
        self.table = table


def extract_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Where an extract lives: ``<dir>/<table>.parquet`` or ``<dir>/<table>.csv``."""
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def check_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Bind columns by position to the declared schema, failing on any mismatch."""
    actual = df.schema.fields
    if len(actual) != len(schema.fields):
        raise ExtractSchemaError(table, f"expected {len(schema.fields)} columns, found {len(actual)}")
    for got, want in zip(actual, schema.fields):
        if got.dataType != want.dataType:
            raise ExtractSchemaError(
                table, f"column {want.name} should be {want.dataType.simpleString()}, "
                       f"found {got.name} {got.dataType.simpleString()}")
    return df.toDF(*schema.fieldNames())


def read_extract(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract file or folder with its declared schema."""
    schema = SCHEMAS[table]
    if fmt == "csv":
        return csv.read_typed_csv(spark, path, schema)
    if fmt != "parquet":
        raise ValueError(f"unsupported extract format {fmt!r}")
    try:
        df = spark.read.parquet(path)
    except Exception as exc:
        raise ExtractSchemaError(table, f"cannot read {path}: {exc}") from exc
    return check_schema(df, table, schema)


#: Where the extracts are: the folder of a delivery, or the path of each extract on its own.
Source = str | Mapping[str, str]


class Extracts:
    """The six extracts of one delivery."""

    def __init__(self, spark: SparkSession, source: Source, fmt: str = "parquet"):
        self.spark = spark
        self.source = source
        self.fmt = fmt

    def path(self, table: str) -> str:
        return extract_path(self.source, table, self.fmt) if isinstance(self.source, str) else self.source[table]

    def read(self, table: str) -> DataFrame:
        df = read_extract(self.spark, self.path(table), table, self.fmt)
        return spread(df) if table == SALES else df


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer splits than the session has cores.

    The order-line extract is the one large table; one big file holds one
    split per row group, which would leave every core but one idle.  Rows are
    dealt round-robin, which names no column, so column pruning still reaches
    the scan (Spark sorts each split first to keep a retried task's output
    identical).  A delivery of many files already has enough splits and is
    left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
