"""Warehouse jobs: date normalisation, layer loads, publication and the full refresh.

A warehouse lives under one root folder with one sub-folder per layer
(``bronze``, ``silver``, ``quality``, ``gold``).  Every load
writes all tables of its layer into a new run folder and then commits the
layer in one step (see ``ledgerline.sources.tables``), so a failed or stopped
load never leaves a layer half replaced, and rerunning a stopped refresh with
the same run id resumes after its last committed layer.  Row counts are taken
with ``DataFrame.observe`` while the data is written, never by a second scan.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerline import session, settings
from ledgerline.functions import codes, dates
from ledgerline.operators import ordering
from ledgerline.plans import checks, gold, sql_parts as sp, views
from ledgerline.plans.model import SalesWarehouse
from ledgerline.sources import csv, extracts as ex, tables

BRONZE, SILVER, GOLD, QUALITY = "bronze", "silver", "gold", "quality"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


class LoadError(RuntimeError):
    """A layer load failed; ``table`` names the extract or table at fault."""

    def __init__(self, layer: str, table: str, cause: Exception):
        super().__init__(f"{layer} load failed on {table}: {cause}")
        self.layer, self.table = layer, table


def layer_root(warehouse_root: str, layer: str) -> str:
    return f"{warehouse_root.rstrip('/')}/{layer}"


def read_layer(spark: SparkSession, warehouse_root: str, layer: str, table: str) -> DataFrame:
    """Read one table of the current committed run of a layer."""
    return tables.read_table(spark, layer_root(warehouse_root, layer), table)


def write_layer(layer: str, warehouse_root: str, run_id: str,
                frames: dict[str, DataFrame]) -> list[tuple[str, str, int, float]]:
    """Write every table of a layer into the run folder, then commit the layer.

    Returns (layer, table, rows, seconds) per table.  Any failure is raised as
    ``LoadError`` naming the table, and the layer keeps its previous run.
    """
    root = layer_root(warehouse_root, layer)
    base = tables.run_path(root, run_id)
    if not frames:
        return []
    # The tables of a layer are independent, so their write jobs are submitted
    # together and Spark runs their tasks side by side.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        futures = {name: pool.submit(_write_one, layer, name, df, f"{base}/{name}")
                   for name, df in frames.items()}
        report = []
        for name, future in futures.items():
            report += future.result()
    tables.commit(next(iter(frames.values())).sparkSession, root, run_id)
    return report


SETUP_RUN = "setup"


def empty_layer_tables(spark: SparkSession) -> dict[str, dict[str, DataFrame]]:
    """Empty bronze and silver tables with their typed schemas.

    Silver schemas are those the cleansing produces from empty extracts, so
    they can never drift from the code that fills them.
    """
    bronze = {t: spark.createDataFrame([], ex.SCHEMAS[t]) for t in ex.TABLES}
    model = SalesWarehouse(spark, raw=bronze)
    silver = {t: spark.createDataFrame([], df.schema) for t, df in (
        (ex.CUSTOMERS, model.silver_customers), (ex.PRODUCTS, silver_products_schema_source(model)),
        (ex.SALES, model.silver_sales), (ex.DEMOGRAPHICS, model.silver_demographics),
        (ex.LOCATIONS, model.silver_locations), (ex.CATEGORIES, model.silver_categories))}
    return {BRONZE: bronze, SILVER: silver}


def silver_products_schema_source(model: SalesWarehouse) -> DataFrame:
    """The silver product table built without the version-range step, which
    needs data to run; the columns and types are the same."""
    from ledgerline.plans import silver
    raw = model.raw(ex.PRODUCTS).withColumn("prd_end_dt", F.col("prd_start_dt"))
    return silver.cleanse_products_columns(raw, model.loaded_at)


LAYERS = (BRONZE, SILVER, QUALITY, GOLD)


def create_layer_roots(spark: SparkSession, warehouse_root: str) -> None:
    """Give every layer that has no commit log yet an empty one."""
    with ThreadPoolExecutor(max_workers=len(LAYERS)) as pool:
        list(pool.map(lambda layer: tables.create_table_root(spark, layer_root(warehouse_root, layer)), LAYERS))


def create_layers(spark: SparkSession, warehouse_root: str) -> None:
    """Set up every layer of a warehouse, and an empty typed table for each extract in bronze and silver.

    Tables that exist are kept with their rows; a missing one is added to the layer's current run.
    """
    create_layer_roots(spark, warehouse_root)

    def set_up(layer: str, frames: dict[str, DataFrame]) -> None:
        root = layer_root(warehouse_root, layer)
        run = tables.current_run(spark, root)
        if run is None:
            write_layer(layer, warehouse_root, SETUP_RUN, frames)
            return
        for name, empty in frames.items():
            if not tables.exists(spark, f"{tables.run_path(root, run)}/{name}"):
                empty.write.parquet(f"{tables.run_path(root, run)}/{name}")
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda item: set_up(*item), empty_layer_tables(spark).items()))


def layer_committed(spark: SparkSession, warehouse_root: str, layer: str, run_id: str) -> bool:
    return tables.current_run(spark, layer_root(warehouse_root, layer)) == run_id


# ------------------------------------------------------------ date normalisation

def normalized_sales_extract(raw_sales: DataFrame) -> DataFrame:
    """The sales extract with its three date texts rewritten as ISO text."""
    types = {f.name: f.dataType for f in raw_sales.schema.fields}
    rewritten = {c: F.date_format(dates.sales_date(c, types[c]), "yyyy-MM-dd")
                 for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")}
    return raw_sales.withColumns(rewritten)


def normalized_customer_extract(raw_customers: DataFrame) -> DataFrame:
    """The customer extract with its create date rewritten as ISO text."""
    dated = dates.parse_text_dates(raw_customers, {"cst_create_date": dates.day_first_or_iso_date})
    return dated.withColumn("cst_create_date", F.date_format("cst_create_date", "yyyy-MM-dd"))


def rewrite_extract_dates(spark: SparkSession, source_dir: str, target_dir: str,
                          fmt: str = "parquet") -> None:
    """Write the sales and customer extracts with ISO dates to ``target_dir``.

    The source files are never touched; running the job on its own output
    gives the same output, since ISO dates pass through unchanged.
    """
    src = ex.Extracts(spark, source_dir, fmt)
    outputs = {ex.SALES: normalized_sales_extract(src.read(ex.SALES)),
               ex.CUSTOMERS: normalized_customer_extract(src.read(ex.CUSTOMERS))}
    for table, df in outputs.items():
        path = ex.extract_path(target_dir, table, fmt)
        if fmt == "csv":
            csv.write_csv(df, path)
        else:
            df.write.mode("errorifexists").parquet(path)


def sales_with_typed_dates(normalized: DataFrame) -> DataFrame:
    return normalized.withColumns({c: F.to_date(c, "yyyy-MM-dd")
                                   for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")})


def normalize_extract_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rewrite the extract dates as ISO into a new folder; return the sales extract with dates."""
    target = session.scratch_path(spark, "normalized-extracts")
    rewrite_extract_dates(spark, source_dir, target)
    rewritten = ex.read_extract(spark, ex.extract_path(target, ex.SALES), ex.SALES)
    return sales_with_typed_dates(rewritten)


# ------------------------------------------------------------ layer loads

def load_bronze_layer(spark: SparkSession, source: ex.Source, warehouse_root: str, run_id: str,
                      fmt: str = "parquet", iso_dates: bool = False) -> list[tuple[str, str, int, float]]:
    """Load the six extracts as the bronze layer, all six or none.

    They are stored unchanged, or with the dates of sales and customers
    rewritten as ISO text if ``iso_dates`` is set."""
    src = ex.Extracts(spark, source, fmt)
    rewrite = {ex.SALES: normalized_sales_extract, ex.CUSTOMERS: normalized_customer_extract} if iso_dates else {}
    frames = {}
    for table in ex.TABLES:
        try:
            extract = src.read(table)
            frames[table] = rewrite[table](extract) if table in rewrite else extract
        except Exception as exc:
            raise LoadError(BRONZE, table, exc) from exc
    return write_layer(BRONZE, warehouse_root, run_id, frames)


def bronze_warehouse(spark: SparkSession, warehouse_root: str, as_of: _dt.date, loaded_at: _dt.datetime,
                     maintenance_flags: Mapping[str, str] = codes.MAINTENANCE_FLAG) -> SalesWarehouse:
    """The model over the committed bronze layer."""
    raw = {t: read_layer(spark, warehouse_root, BRONZE, t) for t in ex.TABLES}
    return SalesWarehouse(spark, as_of=as_of, loaded_at=loaded_at, raw=raw, maintenance_flags=maintenance_flags)


def load_silver_layer(spark: SparkSession, warehouse_root: str, run_id: str,
                      as_of: _dt.date = settings.DEFAULT_AS_OF,
                      loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT,
                      maintenance_flags: Mapping[str, str] = codes.MAINTENANCE_FLAG) -> list[tuple[str, str, int, float]]:
    """Rebuild the six silver tables from bronze with one load time, all or none, and point the silver views to them."""
    wh = bronze_warehouse(spark, warehouse_root, as_of, loaded_at, maintenance_flags)
    report = write_layer(SILVER, warehouse_root, run_id, wh.silver_tables())
    publish_silver_names(spark, warehouse_root)
    return report


def publish_silver_names(spark: SparkSession, warehouse_root: str) -> None:
    """Show the current silver tables as ``silver_<extract>``."""
    base = tables.table_path(spark, layer_root(warehouse_root, SILVER))
    for table in ex.TABLES:
        views.publish_files(spark, views.silver_view(table), f"{base}/{table}")


def silver_warehouse(spark: SparkSession, warehouse_root: str, as_of: _dt.date) -> SalesWarehouse:
    """A model whose silver tables are the committed silver layer."""
    wh = SalesWarehouse(spark, as_of=as_of)
    stored = {t: read_layer(spark, warehouse_root, SILVER, t) for t in ex.TABLES}
    wh.silver_customers = stored[ex.CUSTOMERS]
    wh.silver_products = stored[ex.PRODUCTS]
    wh.silver_sales = stored[ex.SALES]
    wh.silver_demographics = stored[ex.DEMOGRAPHICS]
    wh.silver_locations = stored[ex.LOCATIONS]
    wh.silver_categories = stored[ex.CATEGORIES]
    return wh


def write_quality_report(spark: SparkSession, warehouse_root: str, run_id: str,
                         as_of: _dt.date = settings.DEFAULT_AS_OF) -> list[tuple[str, str, int, float]]:
    """Store the counted silver quality checks of the run."""
    report = checks.silver_quality_report(silver_warehouse(spark, warehouse_root, as_of))
    return write_layer(QUALITY, warehouse_root, run_id, {"quality_report": report})


def publish_gold_layer(spark: SparkSession, warehouse_root: str, run_id: str,
                       as_of: _dt.date = settings.DEFAULT_AS_OF) -> list[tuple[str, str, int, float]]:
    """Store the dimensions and the fact built from the committed silver layer, and publish them under their names.

    The dimensions are written first and the fact is keyed from the written
    dimensions, so all three agree on surrogate keys.
    """
    wh = silver_warehouse(spark, warehouse_root, as_of)
    root = layer_root(warehouse_root, GOLD)
    base = tables.run_path(root, run_id)
    session.ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(lambda n=name, b=build: _write_one(GOLD, n, b(), f"{base}/{n}"))
                   for name, build in (("dim_customers", lambda: wh.dim_customers),
                                       ("dim_products", lambda: wh.dim_products))]
        report = [row for future in futures for row in future.result()]
    dim_c = spark.read.parquet(f"{base}/dim_customers")
    dim_p = spark.read.parquet(f"{base}/dim_products")
    fact = gold.build_fact_sales(wh.silver_sales, dim_p, dim_c)
    report += _write_one(GOLD, "fact_sales", fact, f"{base}/fact_sales")
    tables.commit(spark, root, run_id)
    for name in GOLD_TABLES:
        views.publish_files(spark, name, f"{base}/{name}")
    return report


def _write_one(layer: str, name: str, df: DataFrame, path: str) -> list[tuple[str, str, int, float]]:
    started = time.monotonic()
    try:
        observation = Observation(f"{layer}_{name}_{time.time_ns()}")
        df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows = int(observation.get["rows"])
    except Exception as exc:
        raise LoadError(layer, name, exc) from exc
    return [(layer, name, rows, time.monotonic() - started)]


# ------------------------------------------------------------ queries

_COUNTS = StructType([StructField("table_name", StringType()), StructField("rows", LongType())])
_LAYER_COUNTS = StructType([StructField("layer", StringType()), StructField("table_name", StringType()),
                            StructField("rows", LongType())])
_REPORT = StructType([StructField("layer", StringType()), StructField("table_name", StringType()),
                      StructField("rows", LongType()), StructField("seconds", DoubleType())])


def _counts(spark: SparkSession, report, name_col: str = "table_name") -> DataFrame:
    rows = [(table, rows) for _, table, rows, _ in report]
    return spark.createDataFrame(rows, _COUNTS).withColumnRenamed("table_name", name_col)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the six extracts as a bronze layer; one row per table with its rows."""
    root = session.scratch_path(spark, "warehouse")
    return _counts(spark, load_bronze_layer(spark, source_dir, root, tables.new_run_id()))


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze, then rebuild the silver layer; one row per silver table."""
    root, run_id = session.scratch_path(spark, "warehouse"), tables.new_run_id()
    load_bronze_layer(spark, source_dir, root, run_id)
    return _counts(spark, load_silver_layer(spark, root, run_id))


def publish_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load bronze and silver, then publish the gold tables; one row per object."""
    root, run_id = session.scratch_path(spark, "warehouse"), tables.new_run_id()
    load_bronze_layer(spark, source_dir, root, run_id)
    load_silver_layer(spark, root, run_id)
    return _counts(spark, publish_gold_layer(spark, root, run_id), "object_name")


def layer_setup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set up an empty warehouse, load bronze, set up again, and list the tables with their columns and rows."""
    root = session.scratch_path(spark, "warehouse")
    create_layers(spark, root)
    load_bronze_layer(spark, source_dir, root, tables.new_run_id())
    create_layers(spark, root)
    counts = stored_table_counts(spark, root, (BRONZE, SILVER))
    columns = [(layer, table, read_layer(spark, root, layer, table).columns) for layer in (BRONZE, SILVER) for table in ex.TABLES]
    listed = spark.createDataFrame(columns, "layer string, table_name string, columns array<string>")
    return listed.join(counts, ["layer", "table_name"]).select("layer", "table_name", "columns", "rows")


def load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and seconds per loaded bronze and silver table, plus layer totals."""
    root, run_id = session.scratch_path(spark, "warehouse"), tables.new_run_id()
    entries = []
    for layer, load in ((BRONZE, lambda: load_bronze_layer(spark, source_dir, root, run_id)),
                        (SILVER, lambda: load_silver_layer(spark, root, run_id))):
        started = time.monotonic()
        loaded = load()
        # Tables are written side by side, so a layer takes less than the sum of their times.
        entries += [*loaded, (layer, "*", sum(rows for _, _, rows, _ in loaded), time.monotonic() - started)]
    report = spark.createDataFrame(entries, _REPORT)
    write_layer("report", root, run_id, {"load_report": report})
    return read_layer(spark, root, "report", "load_report")


def refresh_warehouse(spark: SparkSession, source: ex.Source, warehouse_root: str, run_id: str,
                      as_of: _dt.date = settings.DEFAULT_AS_OF,
                      loaded_at: _dt.datetime = settings.DEFAULT_LOADED_AT, fmt: str = "parquet",
                      maintenance_flags: Mapping[str, str] = codes.MAINTENANCE_FLAG) -> DataFrame:
    """Run the whole warehouse: set up missing layers, load bronze with normalised dates, then
    silver, store the quality report and publish gold.  Layers already committed under
    ``run_id`` are skipped, so a stopped refresh resumes where it stopped.
    Returns one row per stored table with its layer and row count."""
    written = []
    create_layer_roots(spark, warehouse_root)
    if not layer_committed(spark, warehouse_root, BRONZE, run_id):
        written += load_bronze_layer(spark, source, warehouse_root, run_id, fmt, iso_dates=True)
    if not layer_committed(spark, warehouse_root, SILVER, run_id):
        written += load_silver_layer(spark, warehouse_root, run_id, as_of, loaded_at, maintenance_flags)
    if not layer_committed(spark, warehouse_root, QUALITY, run_id):
        write_quality_report(spark, warehouse_root, run_id, as_of)
    if not layer_committed(spark, warehouse_root, GOLD, run_id):
        written += publish_gold_layer(spark, warehouse_root, run_id, as_of)
    return table_counts(spark, warehouse_root, written)


def table_counts(spark: SparkSession, warehouse_root: str, written) -> DataFrame:
    """Rows per stored bronze, silver and gold table: the counts observed
    while this run wrote them, and stored counts for layers it skipped."""
    rows = [(layer, table, count) for layer, table, count, _ in written]
    done = {layer for layer, _, _ in rows}
    observed = spark.createDataFrame(rows, _LAYER_COUNTS)
    skipped = [layer for layer in (BRONZE, SILVER, GOLD) if layer not in done]
    if not skipped:
        return observed
    return observed.unionByName(stored_table_counts(spark, warehouse_root, skipped))


def published_warehouse(spark: SparkSession, warehouse_root: str,
                        as_of: _dt.date = settings.DEFAULT_AS_OF) -> SalesWarehouse:
    """The model over the committed gold layer; reports built on it read the
    stored dimensions and fact instead of rebuilding them."""
    gold_tables = {t: read_layer(spark, warehouse_root, GOLD, t) for t in GOLD_TABLES}
    return SalesWarehouse.from_gold(spark, gold_tables["dim_customers"], gold_tables["dim_products"],
                                    gold_tables["fact_sales"], as_of)


REPORTS = "reports"


def publish_report_tables(spark: SparkSession, warehouse_root: str, run_id: str,
                          as_of: _dt.date = settings.DEFAULT_AS_OF) -> list[tuple[str, str, int, float]]:
    """Store customer behaviour, product performance and the monthly trend,
    computed from the committed gold layer, as the ``reports`` layer."""
    from ledgerline.plans import reports
    wh = published_warehouse(spark, warehouse_root, as_of)
    frames = {"agg_customers": reports.customer_behaviour(wh.fact_sales, wh.dim_customers),
              "agg_products": reports.product_performance(wh.fact_sales, wh.dim_products),
              "agg_sales_monthly": reports.monthly_trend(wh.fact_sales)}
    tables.create_table_root(spark, layer_root(warehouse_root, REPORTS))
    return write_layer(REPORTS, warehouse_root, run_id, frames)


def stored_table_counts(spark: SparkSession, warehouse_root: str,
                        layers: tuple[str, ...] | list[str] = (BRONZE, SILVER, GOLD)) -> DataFrame:
    """Row counts of the stored tables of ``layers`` (parquet footers)."""
    out = None
    for layer, names in ((BRONZE, ex.TABLES), (SILVER, ex.TABLES), (GOLD, GOLD_TABLES)):
        if layer not in layers:
            continue
        for name in names:
            part = read_layer(spark, warehouse_root, layer, name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows")
            out = part if out is None else out.unionByName(part)
    return out


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse from raw extracts to gold in a fresh folder."""
    root = session.scratch_path(spark, "warehouse")
    return refresh_warehouse(spark, source_dir, root, tables.new_run_id())


def publish_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load silver, publish the gold views over it twice (views are replaced, not
    duplicated), and count the rows read through each."""
    root = session.scratch_path(spark, "warehouse")
    write_layer(SILVER, root, tables.new_run_id(), SalesWarehouse(spark, source_dir).silver_tables())
    publish_silver_names(spark, root)
    views.publish_live_gold(spark)
    views.publish_live_gold(spark)
    out = None
    for name in GOLD_TABLES:
        part = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV and return the files read back as text."""
    csv.write_csv(df, path)
    return csv.read_csv_text(df.sparkSession, path, df.columns)


def write_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver products written as headed CSV, read back as text."""
    products = SalesWarehouse(spark, source_dir).silver_products
    return export_csv(products, session.scratch_path(spark, "silver-products-csv"))


def collation_product_keys(spark: SparkSession, source_dir: str, collation: str = "UNICODE") -> DataFrame:
    """The product dimension numbered with product numbers in a locale collation
    (ICU ``UNICODE`` by default) rather than code point order."""
    wh = SalesWarehouse(spark, source_dir)
    current = gold.build_dim_products(wh.silver_products, wh.silver_categories).drop("product_key")
    return number_products_by_collation(current, collation)


def number_products_by_collation(products: DataFrame, collation: str = "UNICODE") -> DataFrame:
    """Dense product keys by start date, then product number and subcategory
    compared under ``collation``, then product id."""
    order = [F.col("start_date").asc_nulls_last(),
             F.collate(F.col("product_number"), collation).asc_nulls_first(),
             F.col("product_id").asc_nulls_first(),
             F.collate(F.col("subcategory"), collation).asc_nulls_first()]
    return ordering.assign_surrogate_key(products, "product_key", order)


# ------------------------------------------------------------ DuckDB statements of the same results

NORMALIZE_EXTRACT_DATES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, {sp.sales_date('sls_order_dt')} AS sls_order_dt,
  {sp.sales_date('sls_ship_dt')} AS sls_ship_dt, {sp.sales_date('sls_due_dt')} AS sls_due_dt,
  sls_sales, sls_quantity, sls_price
FROM crm_sales_details"""

LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ex.TABLES)

LOAD_SILVER_SQL = checks.TABLE_ROW_COUNTS_SQL

PUBLISH_GOLD_SQL = sp.with_ctes(sp.GOLD, """
SELECT 'dim_customers' AS object_name, count(*) AS rows FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales""")

PUBLISH_VIEWS_SQL = PUBLISH_GOLD_SQL.replace("object_name", "view_name")

WAREHOUSE_REFRESH_SQL = sp.with_ctes(sp.GOLD, "\nUNION ALL\n".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ex.TABLES]
    + [f"SELECT 'silver', '{t}', count(*) FROM {s}" for t, s in (
        (ex.CUSTOMERS, "silver_customers"), (ex.PRODUCTS, "silver_products"), (ex.SALES, "silver_sales"),
        (ex.DEMOGRAPHICS, "silver_demographics"), (ex.LOCATIONS, "silver_locations"),
        (ex.CATEGORIES, "silver_categories"))]
    + [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in GOLD_TABLES]))

WRITE_CSV_SQL = sp.with_ctes(sp.SILVER, """
SELECT CAST(prd_id AS VARCHAR) AS prd_id, cat_id, prd_key, prd_nm, CAST(prd_cost AS VARCHAR) AS prd_cost,
  prd_line, CAST(prd_start_dt AS VARCHAR) AS prd_start_dt, CAST(prd_end_dt AS VARCHAR) AS prd_end_dt,
  strftime(dwh_create_date, '%Y-%m-%d %H:%M:%S') AS dwh_create_date
FROM silver_products""")
