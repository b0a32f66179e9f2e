"""Named jobs over a tables folder.

Each function takes a session and the folder holding the landed raw tables and
the existing warehouse (see ``orderlake.sources.tables``) and returns the job's
result as a DataFrame. Jobs that must persist tables write them under the
shared folder of ``orderlake.session.shared_root`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.operators import generate
from orderlake.plans import (analytics, behaviour, customers, daily_quality, detail_star, erasure,
                             fingerprints, gold, incremental, incremental_gold, pipeline, quality,
                             reports, silver, warehouse)
from orderlake.session import new_run_dir
from orderlake.sources import bronze, files, tables


# Bronze --------------------------------------------------------------------

def bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Bronze orders as a plan over the raw records, not written."""
    return bronze.land_bronze_orders(tables.raw_orders(spark, tables_dir))


def bronze_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed Bronze order lines as a plan over the raw lines, not written."""
    return bronze.land_bronze_order_items(tables.raw_order_items(spark, tables_dir))


def _by_landing_day(spark: SparkSession, df: DataFrame, name: str, schema
                    ) -> DataFrame:
    """df written as a table partitioned by landing day, and read back."""
    root = f"{new_run_dir(spark, name)}/{name}"
    bronze.write_partitioned(df, root)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def land_bronze_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw orders: typed, one row per record, partitioned by landing day."""
    return _by_landing_day(spark, bronze_orders(spark, tables_dir), "bronze_orders",
                           schemas.BRONZE_ORDERS)


def land_bronze_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw order lines: typed, one row per line, partitioned by landing day."""
    return _by_landing_day(spark, bronze_order_items(spark, tables_dir), "bronze_order_items",
                           schemas.BRONZE_ORDER_ITEMS)


def land_bronze_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both raw tables by way of CSV snapshots, one per landing day.

    Returns the orders; they and the lines equal those landed without CSV.
    """
    run = new_run_dir(spark, "csv-landing")
    files.csv_sink(tables.raw_orders(spark, tables_dir), f"{run}/orders")
    files.csv_sink(tables.raw_order_items(spark, tables_dir), f"{run}/order_items")
    items = files.csv_scan(spark, f"{run}/order_items", schemas.RAW_ORDER_ITEMS)
    _by_landing_day(spark, bronze.land_bronze_order_items(items), "bronze_order_items",
                    schemas.BRONZE_ORDER_ITEMS)
    orders = files.csv_scan(spark, f"{run}/orders", schemas.RAW_ORDERS)
    return _by_landing_day(spark, bronze.land_bronze_orders(orders), "bronze_orders",
                           schemas.BRONZE_ORDERS)


CSV_ORDER_FIELDS = ["row_seq", "order_id", "order_ts", "customer_id", "region", "payment_method",
                    "order_status", "currency"]


def land_checked_csv_orders(spark: SparkSession, csv_dir: str) -> tuple[DataFrame, DataFrame]:
    """Land orders from CSV files without header, one folder per ingestion_date.

    Records with a wrong number of fields don't land. Returns Bronze orders and the
    quarantine of those records, both stored.
    """
    fields = StructType([schemas.RAW_ORDERS[name] for name in CSV_ORDER_FIELDS])
    good, broken = files.checked_csv_scan(spark, csv_dir, fields, schemas.RAW_ORDERS["ingestion_date"],
                                          header=False)
    landed = _by_landing_day(spark, bronze.land_bronze_orders(good), "bronze_orders",
                             schemas.BRONZE_ORDERS)
    return landed, _stored(broken, f"{new_run_dir(spark, 'quarantine')}/broken_records")


# Silver --------------------------------------------------------------------

def stored_silver_orders(spark: SparkSession, tables_dir: str,
                         columns: list[str] | None = None) -> DataFrame:
    """Silver orders, limited to columns, written once and read back.

    Line jobs join to this table and not to the deduplication itself: adaptive
    execution splits a hot order id only where both sides of a join are
    shuffled for that join.
    """
    path = f"{new_run_dir(spark, 'silver')}/orders"
    orders = silver.silver_orders(bronze_orders(spark, tables_dir), columns)
    orders.write.parquet(path)
    return spark.read.schema(orders.schema).parquet(path)


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders: the first valid record of each order, stored by landing day."""
    return _by_landing_day(spark, silver.silver_orders(bronze_orders(spark, tables_dir)),
                           "silver_orders", schemas.SILVER_ORDERS)


def _split_order_items(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean lines of clean orders, and the landed lines that Silver drops."""
    items = bronze_order_items(spark, tables_dir)
    orphans = silver.orphan_order_ids(items, stored_silver_orders(spark, tables_dir, ["order_id"]))
    return silver.split_order_items(
        items, _stored(orphans, f"{new_run_dir(spark, 'silver')}/orphan_order_ids"))


def silver_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines of clean orders, stored by landing day."""
    return _by_landing_day(spark, _split_order_items(spark, tables_dir)[0], "silver_order_items", schemas.BRONZE_ORDER_ITEMS)


def quarantine_bad_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order rows that Silver drops, with the reason."""
    return silver.quarantine_bad_orders(bronze_orders(spark, tables_dir))


def quarantine_bad_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order lines that Silver drops, with the reason."""
    return _split_order_items(spark, tables_dir)[1]


def landing_day_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and landing day, whether Silver and its quarantine hold exactly the landed rows."""
    row = ["row_seq", "order_id"]
    orders, items = bronze_orders(spark, tables_dir), bronze_order_items(spark, tables_dir)
    clean = stored_silver_orders(spark, tables_dir, [*row, fingerprints.DAY])
    return fingerprints.day_balance(
        "orders", orders, clean, silver.quarantine_bad_orders(orders), row).union(
        fingerprints.day_balance(
            "order_items", items, silver.silver_order_items(items, clean),
            silver.quarantine_bad_items(items, clean), [*row, "product_id"]))


# Gold ----------------------------------------------------------------------

def _gold_inputs(spark: SparkSession, tables_dir: str,
                 extra_order_columns: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Silver orders (limited to the columns Gold reads) and the enriched lines."""
    orders = stored_silver_orders(spark, tables_dir,
                                  gold.ORDER_COLUMNS_FOR_GOLD + list(extra_order_columns))
    lines = gold.enriched_order_lines(bronze_order_items(spark, tables_dir), orders)
    return orders, lines


def enriched_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines with order region, time, month and line revenue."""
    return _gold_inputs(spark, tables_dir)[1]


def orders_count_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders per region and month."""
    return gold.orders_count_by_region_month(silver.silver_orders(
        bronze_orders(spark, tables_dir), columns=gold.ORDER_COLUMNS_FOR_GOLD))


def sales_monthly_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region-month sales mart, written and read back."""
    return write_gold(spark, tables_dir, with_top_products=False)[0]


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_gold(spark: SparkSession, tables_dir: str, with_top_products: bool = True
               ) -> tuple[DataFrame, DataFrame | None]:
    """The sales mart and (optionally) the top-products mart, written and read back.

    Silver orders are computed once for both. Later steps read a few hundred
    mart rows and don't run Bronze to Gold again.
    """
    run = new_run_dir(spark, "gold")
    items = bronze_order_items(spark, tables_dir)
    lines = silver.clean_order_lines(items)
    if not with_top_products:
        orders = silver.silver_orders(bronze_orders(spark, tables_dir),
                                      columns=gold.ORDER_COLUMNS_FOR_GOLD)
        return _stored(gold.sales_monthly_by_region(lines, orders), f"{run}/sales"), None
    orders = stored_silver_orders(spark, tables_dir, gold.ORDER_COLUMNS_FOR_GOLD)
    return (_stored(gold.sales_monthly_by_region(lines, orders), f"{run}/sales"),
            _stored(gold.top_products_monthly(gold.enriched_order_lines(items, orders), k=10),
                    f"{run}/top_products"))


def product_month_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product and month, unranked."""
    return gold.product_month_sales(_gold_inputs(spark, tables_dir)[1])


def top_products_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly top-10 products by net revenue, ties kept, written and read back."""
    return _stored(gold.top_products_monthly(_gold_inputs(spark, tables_dir)[1], k=10),
                   f"{new_run_dir(spark, 'gold')}/top_products")


def top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly top-10 products by units sold, ties kept."""
    return gold.top_products_by_quantity(_gold_inputs(spark, tables_dir)[1], k=10)


def distinct_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar months present in the sales mart."""
    return sales_monthly_by_region(spark, tables_dir).select("year", "month").distinct()


def distinct_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region values present in the sales mart, as exact text."""
    return sales_monthly_by_region(spark, tables_dir).select("region").distinct()


# Warehouse -----------------------------------------------------------------

def loaded_warehouse(spark: SparkSession, tables_dir: str, with_top_products: bool = True,
                     check=None) -> dict[str, DataFrame]:
    """The warehouse tables after a load from the raw tables into a new folder.

    The existing warehouse is the starting state and stays as it is.
    """
    mart, top = write_gold(spark, tables_dir, with_top_products)
    return warehouse.load_warehouse(spark, tables.existing_warehouse(spark, tables_dir), mart, top,
                                    new_run_dir(spark, "warehouse"), check)


def load_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month dimension extended with the new mart's months."""
    return loaded_warehouse(spark, tables_dir, with_top_products=False)["dim_time"]


def load_dim_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The region dimension extended with the new mart's regions."""
    return loaded_warehouse(spark, tables_dir, with_top_products=False)["dim_region"]


def refresh_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt monthly sales fact."""
    return loaded_warehouse(spark, tables_dir, with_top_products=False)["fact_sales_monthly"]


def refresh_fact_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rebuilt monthly top-products fact."""
    return loaded_warehouse(spark, tables_dir)["fact_top_products_monthly"]


def _upsert_job(spark: SparkSession, tables_dir: str, name: str, new: DataFrame) -> DataFrame:
    """Publish the existing warehouse with new rows merged into one of its facts."""
    load = warehouse.new_load(spark, new_run_dir(spark, "upsert"))
    existing = tables.existing_warehouse(spark, tables_dir)
    merged = warehouse.upsert(existing[name], new, schemas.WAREHOUSE_KEYS[name])
    written = warehouse.write_tables(spark, existing | {name: merged}, load)
    warehouse.publish(spark, load)
    return written[name]


def upsert_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New sales rows merged into (a copy of) the existing sales fact table."""
    return _upsert_job(spark, tables_dir, "fact_sales_monthly",
                       refresh_fact_sales(spark, tables_dir))


def upsert_fact_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New top-products rows merged into (a copy of) the existing fact table."""
    return _upsert_job(spark, tables_dir, "fact_top_products_monthly",
                       refresh_fact_top_products(spark, tables_dir))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the star schema from the raw tables, check it, and count its rows."""
    return warehouse.warehouse_row_counts_long(
        loaded_warehouse(spark, tables_dir, check=warehouse.require_constraints))


def load_sales_detail_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load customer and product dimensions and the sales fact that refers to them."""
    run = new_run_dir(spark, "detail-star")
    existing = tables.existing_warehouse(spark, tables_dir)
    orders = stored_silver_orders(spark, tables_dir,
                                  ["order_id", "order_ts", "region", "customer_id"])
    lines = silver.clean_order_lines(bronze_order_items(spark, tables_dir))
    detail = _stored(detail_star.sales_detail(lines, orders), f"{run}/detail")
    dims = {"dim_time": warehouse.load_dim_time(existing["dim_time"], detail),
            "dim_region": warehouse.load_dim_region(existing["dim_region"], detail)}
    for name, source in [("customer", orders), ("product", detail)]:
        none_yet = spark.createDataFrame([], f"{name}_key bigint, {name}_id string")
        dims[f"dim_{name}"] = detail_star.number_values(
            source.select(f"{name}_id"), f"{name}_key", none_yet, f"{run}/new-{name}")
    dims = {name: _stored(dim, f"{run}/{name}") for name, dim in dims.items()}
    return _stored(detail_star.detail_fact(detail, dims), f"{run}/fact_sales_detail")


def create_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the four warehouse tables in a new namespace and fill them with
    the existing warehouse's rows; returns per table whether it was created and
    how many rows it holds."""
    run = new_run_dir(spark, "star-schema")
    root = f"{run}/tables"
    created = warehouse.create_star_schema(spark, root)
    load = warehouse.new_load(spark, root)
    warehouse.write_tables(spark, tables.existing_warehouse(spark, tables_dir), load)
    warehouse.publish(spark, load)
    namespace = "warehouse_" + run.rsplit("-", 1)[-1]
    warehouse.register_tables(spark, root, namespace)
    parts = [spark.table(f"{namespace}.{name}")
             .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), F.lit(created[name]).alias("created"),
                     "row_count")
             for name in warehouse.WAREHOUSE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constraint violations in the existing warehouse tables."""
    return warehouse.check_constraints(tables.existing_warehouse(spark, tables_dir))


# Reports -------------------------------------------------------------------

def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_month(loaded_warehouse(spark, tables_dir, with_top_products=False))


def revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_region(loaded_warehouse(spark, tables_dir, with_top_products=False))


def orders_items_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.orders_items_by_month(loaded_warehouse(spark, tables_dir, with_top_products=False))


def revenue_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_by_region_month(loaded_warehouse(spark, tables_dir, with_top_products=False))


def top_months_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_months_per_region(
        loaded_warehouse(spark, tables_dir, with_top_products=False), k=5)


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.mom_growth(loaded_warehouse(spark, tables_dir, with_top_products=False))


def aov_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aov_by_month(loaded_warehouse(spark, tables_dir, with_top_products=False))


def aov_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.aov_by_region(loaded_warehouse(spark, tables_dir, with_top_products=False))


# Checks on the existing warehouse ----------------------------------------------

def warehouse_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.warehouse_row_counts(tables.existing_warehouse(spark, tables_dir))


def missing_time_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = tables.existing_warehouse(spark, tables_dir)
    return quality.missing_time_dim(wh["fact_sales_monthly"], wh["dim_time"])


def missing_region_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = tables.existing_warehouse(spark, tables_dir)
    return quality.missing_region_dim(wh["fact_sales_monthly"], wh["dim_region"])


def negative_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_revenue(
        tables.existing_warehouse(spark, tables_dir)["fact_sales_monthly"])


def negative_aov(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_aov(
        tables.existing_warehouse(spark, tables_dir)["fact_sales_monthly"])


def negative_items_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_items_sold(
        tables.existing_warehouse(spark, tables_dir)["fact_sales_monthly"])


def negative_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_orders(
        tables.existing_warehouse(spark, tables_dir)["fact_sales_monthly"])


def orphan_fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_fact_rows(tables.existing_warehouse(spark, tables_dir))


# Profiles of the landed and clean data -----------------------------------------

def bronze_contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_contract_report(bronze_orders(spark, tables_dir),
                                          bronze_order_items(spark, tables_dir))


def null_rate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_rate_profile(bronze_orders(spark, tables_dir),
                                     bronze_order_items(spark, tables_dir))


def faults_by_landing_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values and broken rules per landing day, to find the day that brought them.

    They come from stored summaries, which take in a new landing without reading
    earlier ones.
    """
    root = f"{new_run_dir(spark, 'quality')}/summaries"
    orders = bronze_orders(spark, tables_dir)
    last = orders.agg(F.max("ingestion_date")).first()[0] or DEFAULT_LANDING_DAY
    daily_quality.add_landing(orders, bronze_order_items(spark, tables_dir), root, last)
    return daily_quality.stored_faults(spark, root)


def sampled_bronze_profile(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 42) -> DataFrame:
    return quality.sampled_null_profile(bronze_orders(spark, tables_dir),
                                        bronze_order_items(spark, tables_dir),
                                        fraction, seed)


def orphan_item_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = bronze_orders(spark, tables_dir)
    return quality.orphan_item_count(bronze_order_items(spark, tables_dir), orders,
                                     silver.silver_orders(orders, columns=["order_id"]))


def order_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_time_range(bronze_orders(spark, tables_dir))


def conflicting_duplicate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = bronze_orders(spark, tables_dir)
    return quality.conflicting_duplicate_orders(orders, _stored(
        quality.repeated_order_ids(orders), f"{new_run_dir(spark, 'quality')}/repeated_order_ids"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_profile(silver.silver_orders(
        bronze_orders(spark, tables_dir), columns=["order_id", "order_ts", "ingestion_date"]),
        late_days=7)


def status_breakdown_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = silver.silver_orders(bronze_orders(spark, tables_dir),
                                  columns=["order_id", "order_ts", "order_status"])
    lines = silver.clean_order_lines(bronze_order_items(spark, tables_dir))
    return quality.status_breakdown_by_month(orders, lines)


# Generated stand-in data and defect injection ----------------------------------

GENERATOR_SEED = 42


def generate_orders(spark: SparkSession, tables_dir: str, seed: int = GENERATOR_SEED,
                    n_orders: int | None = None) -> DataFrame:
    """Stand-in orders, as many as the distinct non-null order ids landed."""
    if n_orders is None:
        n_orders = (tables.raw_orders(spark, tables_dir)
                    .agg(F.count_distinct("order_id")).first()[0])
    return generate.generate_orders(spark, int(n_orders), seed)


def generate_order_items(spark: SparkSession, tables_dir: str,
                         seed: int = GENERATOR_SEED) -> DataFrame:
    """Stand-in lines for the stand-in orders."""
    return generate.generate_order_items(generate_orders(spark, tables_dir, seed), seed)


def inject_nulls(spark: SparkSession, tables_dir: str, seed: int = GENERATOR_SEED) -> DataFrame:
    return generate.inject_nulls(bronze_orders(spark, tables_dir).drop("order_ts_text"),
                                 seed)


def inject_duplicates(spark: SparkSession, tables_dir: str,
                      seed: int = GENERATOR_SEED) -> DataFrame:
    return generate.inject_duplicates(
        bronze_orders(spark, tables_dir).drop("order_ts_text"), seed)


def inject_bad_values(spark: SparkSession, tables_dir: str,
                      seed: int = GENERATOR_SEED) -> DataFrame:
    return generate.inject_bad_values(bronze_order_items(spark, tables_dir), seed)


def inject_orphans(spark: SparkSession, tables_dir: str, seed: int = GENERATOR_SEED) -> DataFrame:
    return generate.inject_orphans(bronze_order_items(spark, tables_dir), seed)


# Snapshots and incremental loads -------------------------------------------------

DEFAULT_LANDING_DAY = dt.date(2024, 6, 30)


def snapshot_scan_orders(spark: SparkSession, tables_dir: str,
                         day: dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Bronze orders of exactly one landing day; only that day is landed and read."""
    root = f"{new_run_dir(spark, 'bronze')}/orders"
    bronze.write_day(bronze_orders(spark, tables_dir), root, day)
    return bronze.snapshot_scan(spark, root, day)


def incremental_silver_orders(spark: SparkSession, tables_dir: str,
                              day: dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Silver orders brought up to ``day`` by merging that day's landing.

    No state is stored yet, so the job first builds it from the landings before
    ``day``. Later landings are never read.
    """
    run = new_run_dir(spark, "incremental")
    landed, state = bronze_orders(spark, tables_dir), f"{run}/silver/orders"
    incremental.write_silver_state(
        silver.silver_orders(landed.where(F.col("ingestion_date") < F.lit(day))), state)
    bronze.write_day(landed, f"{run}/bronze/orders", day)
    incremental.merge_landing_day(spark, f"{run}/bronze/orders", state, day)
    return incremental.read_silver_state(spark, state)


def incremental_sales_monthly(spark: SparkSession, tables_dir: str,
                              day: dt.date = DEFAULT_LANDING_DAY) -> DataFrame:
    """Rows of the sales mart that one landing day adds or changes.

    No state is stored yet, so the job first builds it from the landings before
    ``day``, as one landing. Later landings are never read.
    """
    run = new_run_dir(spark, "incremental")
    orders, items = bronze_orders(spark, tables_dir), bronze_order_items(spark, tables_dir)
    state, gold_root, landed = f"{run}/silver/orders", f"{run}/gold", F.col("ingestion_date")
    incremental.write_silver_state(silver.silver_orders(orders.where(landed < F.lit(day))), state)
    before = incremental.read_silver_state(spark, state)
    incremental_gold.add_landing(spark, items.where(landed < F.lit(day)), before, before, gold_root,
                                 day - dt.timedelta(days=1))
    incremental_gold.refresh_months(spark, gold_root, day - dt.timedelta(days=1))

    bronze.write_day(orders, f"{run}/bronze/orders", day)
    incremental.merge_landing_day(spark, f"{run}/bronze/orders", state, day)
    after = incremental.read_silver_state(spark, state)
    incremental_gold.add_landing(spark, items.where(landed == F.lit(day)), after,
                                 after.where(landed == F.lit(day)), gold_root, day)
    return incremental_gold.refresh_months(spark, gold_root, day)


def erase_customers(spark: SparkSession, tables_dir: str,
                    customer_ids: Sequence[str] = ("CUST-0000001",)) -> DataFrame:
    """Erase customers from stored Bronze and Silver orders; lists the days rewritten."""
    run = new_run_dir(spark, "erasure")
    landed = bronze_orders(spark, tables_dir)
    stored = {"bronze_orders": (landed, schemas.BRONZE_ORDERS),
              "silver_orders": (silver.silver_orders(landed), schemas.SILVER_ORDERS)}
    reports = []
    for name, (orders, schema) in stored.items():
        bronze.write_partitioned(orders, f"{run}/{name}")
        reports.append(erasure.erase_customers(spark, f"{run}/{name}", schema, customer_ids,
                                               f"{run}/{name}-work").withColumn("table_name", F.lit(name)))
    return reports[0].unionByName(reports[1]).select(
        "table_name", "ingestion_date", "rows_erased", "rows_total")


def replay_snapshot_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month dimension as one load per landing day would have built it."""
    first = incremental.month_first_load_dates(bronze_orders(spark, tables_dir),
                                               bronze_order_items(spark, tables_dir))
    existing = tables.existing_warehouse(spark, tables_dir)["dim_time"]
    return incremental.replay_dim_time(existing, first)


# The whole batch ------------------------------------------------------------------

def end_to_end_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land, clean, aggregate, load and validate in one job; report the counts."""
    root = new_run_dir(spark, "batch")
    pipeline.run_batch(spark, tables_dir, root)
    return pipeline.batch_report(spark, root)


def stage_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, units and net revenue per stage, as recorded by each stage's write."""
    root = new_run_dir(spark, "batch")
    pipeline.run_batch(spark, tables_dir, root)
    return pipeline.stage_counts(spark, root)


def rerun_after_stop(spark: SparkSession, tables_dir: str,
                     stop_after: str = "silver") -> DataFrame:
    """Stop a run after a stage, resume it, and compare with a clean run.

    Returns per written table its row count and whether its content equals
    the clean run's (row count and two order-free content hashes). The two runs
    share nothing and go side by side, so one uses the cores that the other leaves
    idle while it lists folders, commits files or waits for its last tasks.
    """
    resumed, clean = new_run_dir(spark, "resumed"), new_run_dir(spark, "clean")

    def stop_and_resume() -> None:
        try:
            pipeline.run_batch(spark, tables_dir, resumed, stop_after=stop_after)
        except pipeline.StopRequested:
            pass
        pipeline.run_batch(spark, tables_dir, resumed)

    with ThreadPoolExecutor(max_workers=2) as pool:
        runs = [pool.submit(stop_and_resume),
                pool.submit(pipeline.run_batch, spark, tables_dir, clean)]
        for run in runs:
            run.result()
    a = pipeline.table_fingerprints(spark, resumed)
    b = pipeline.table_fingerprints(spark, clean).select(
        "table_name", *[F.col(c).alias(f"clean_{c}") for c in ["row_count", "hash_a", "hash_b"]])
    same = ((F.col("row_count") == F.col("clean_row_count"))
            & (F.col("hash_a") == F.col("clean_hash_a"))
            & (F.col("hash_b") == F.col("clean_hash_b")))
    return a.join(b, "table_name", "full").select(
        "table_name", "row_count", F.coalesce(same, F.lit(False)).alias("same_as_clean_run"))


def approx_orders_count_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clean orders per region and month, estimated with bounded error."""
    orders = silver.silver_orders(bronze_orders(spark, tables_dir),
                                  columns=gold.ORDER_COLUMNS_FOR_GOLD)
    return gold.approx_orders_count_by_region_month(orders)


# Analytics ------------------------------------------------------------------------

def approx_top_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each month's k highest-revenue products, computed in bounded task memory."""
    return analytics.approx_top_products(_gold_inputs(spark, tables_dir)[1], k)


def revenue_forecast_next_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's net revenue per region from the region's monthly trend."""
    return analytics.revenue_forecast_next_month(sales_monthly_by_region(spark, tables_dir))


def return_risk_classifier(spark: SparkSession, tables_dir: str, seed: int = GENERATOR_SEED
                           ) -> DataFrame:
    """Risk of cancellation or return per clean order, with the held-out AUC."""
    orders, lines = _gold_inputs(spark, tables_dir, extra_order_columns=(
        "payment_method", "order_status", "ingestion_date"))
    scored, auc = analytics.train_return_risk(analytics.order_features(orders, lines), seed)
    return scored.withColumn("test_auc", F.lit(auc))


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and net revenue per payment method and month, with order shares."""
    orders = silver.silver_orders(bronze_orders(spark, tables_dir),
                                  columns=["order_id", "order_ts", "payment_method"])
    lines = silver.clean_order_lines(bronze_order_items(spark, tables_dir))
    return gold.payment_mix_by_month(lines, orders)


def customer_retention_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-order month's customers who order again in later months."""
    return behaviour.customer_retention_by_cohort(silver.silver_orders(
        bronze_orders(spark, tables_dir), columns=["order_id", "order_ts", "customer_id"]))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's recency, frequency and revenue, each rated from 1 to 5."""
    run = new_run_dir(spark, "customers")
    orders = silver.silver_orders(bronze_orders(spark, tables_dir),
                                  columns=["order_id", "order_ts", "customer_id"])
    lines = silver.clean_order_lines(bronze_order_items(spark, tables_dir))
    return customers.score_customers(
        _stored(customers.customer_totals(orders, lines), f"{run}/totals"), f"{run}/counts")


def settled_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region-month's net revenue by the final status of its orders."""
    return customers.settled_sales_monthly(
        silver.silver_orders(bronze_orders(spark, tables_dir), columns=gold.ORDER_COLUMNS_FOR_GOLD),
        silver.clean_order_lines(bronze_order_items(spark, tables_dir)),
        tables.order_outcomes(spark, tables_dir))


def month_close_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each month's net revenue changed after month end through late landings."""
    return behaviour.month_close_restatement(
        silver.clean_order_lines(bronze_order_items(spark, tables_dir)),
        stored_silver_orders(spark, tables_dir, ["order_id", "order_ts", "ingestion_date"]))


def products_bought_together(spark: SparkSession, tables_dir: str,
                             min_orders: int = 2) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return behaviour.products_bought_together(silver_order_items(spark, tables_dir), min_orders)


def region_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region texts that are not canonical names, with their likely canonical name."""
    return quality.region_variants(silver.silver_orders(bronze_orders(spark, tables_dir),
                                                        columns=["order_id", "region"]))
