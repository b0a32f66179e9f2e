"""Star-schema load: dimensions with stable surrogate keys, refreshed facts.

Dimensions only grow: an existing member keeps its id, and members first seen
in the new sales mart get the next ids without gaps, in natural-key order.
Facts hold only the latest load and are rebuilt in full from the marts. A fact
row whose natural key has no dimension member fails the job, so nothing is
published from an inconsistent build.

The dimension and fact tables are small (one row per month, region or
region-month); the joins that resolve keys are left to adaptive execution,
which broadcasts a dimension once its measured size is under the broadcast
threshold and otherwise keeps a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions import round_money, safe_ratio
from orderlake.operators.joins import null_or_missing_in, require_match
from orderlake.sources.tables import create_marker, names_in

WAREHOUSE_TABLES = ["dim_time", "dim_region", "fact_sales_monthly",
                    "fact_top_products_monthly"]
PUBLISHED = "_PUBLISHED"


def extend_dimension(existing: DataFrame, candidates: DataFrame, id_col: str,
                     natural_key: Sequence[str]) -> DataFrame:
    """existing plus one row per natural key of candidates that it lacks.

    New ids continue from the largest existing id (0 for an empty dimension)
    in ascending natural-key order. The numbering window runs in a single task,
    which is sound because it only sees the new members of a dimension (months
    or region names), never fact rows.
    """
    key = list(natural_key)
    new = (candidates.select(*key).distinct()
           .join(existing.select(*key), key, "left_anti"))
    base = F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0))
    numbered = new.withColumn(
        id_col, (base + F.row_number().over(Window.orderBy(*key))).cast("int"))
    return existing.unionByName(numbered.select(*existing.columns))


def load_dim_time(existing: DataFrame, sales_mart: DataFrame) -> DataFrame:
    """The month dimension extended with the mart's months."""
    return extend_dimension(existing.select("time_id", "year", "month"), sales_mart,
                            "time_id", ["year", "month"])


def load_dim_region(existing: DataFrame, sales_mart: DataFrame) -> DataFrame:
    """The region dimension extended with the mart's regions, as exact text.

    Spark orders strings by their UTF-8 bytes, which is code point order.
    """
    return extend_dimension(existing.select("region_id", "region"), sales_mart,
                            "region_id", ["region"])


def refresh_fact_sales(sales_mart: DataFrame, dim_time: DataFrame,
                       dim_region: DataFrame) -> DataFrame:
    """The sales fact: mart rows with surrogate keys and warehouse money."""
    keyed = (sales_mart
             .join(dim_time.select("time_id", "year", "month"), ["year", "month"], "left")
             .join(dim_region.select("region_id", "region"), ["region"], "left"))
    return keyed.select(
        require_match("time_id", "sales fact: month missing from dim_time").alias("time_id"),
        require_match("region_id", "sales fact: region missing from dim_region")
        .alias("region_id"),
        F.col("orders_count").cast("bigint"),
        F.col("items_sold").cast("bigint"),
        round_money("gross_revenue").alias("gross_revenue"),
        round_money("net_revenue").alias("net_revenue"),
        round_money(safe_ratio("net_revenue", "orders_count")).alias("aov_net"),
    )


def refresh_fact_top_products(top_products: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The top-products fact: mart rows with month ids and rounded revenue.

    The rank is copied; it was decided on unrounded revenue.
    """
    keyed = top_products.join(dim_time.select("time_id", "year", "month"),
                              ["year", "month"], "left")
    return keyed.select(
        require_match("time_id", "top-products fact: month missing from dim_time")
        .alias("time_id"),
        "product_id",
        F.col("items_sold").cast("bigint"),
        round_money("net_revenue").alias("net_revenue"),
        F.col("rank_by_net_revenue").cast("int"),
    )


def upsert(existing: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Existing rows whose key no new row has, plus every new row.

    Equivalent to MERGE ... WHEN MATCHED UPDATE WHEN NOT MATCHED INSERT for
    tables that support no MERGE: applying the same rows twice changes nothing.
    """
    key = list(key)
    kept = existing.join(new.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(new.select(*existing.columns))


def upsert_fact_sales(existing: DataFrame, new: DataFrame) -> DataFrame:
    return upsert(existing, new, ["time_id", "region_id"])


def upsert_fact_top_products(existing: DataFrame, new: DataFrame) -> DataFrame:
    return upsert(existing, new, ["time_id", "product_id"])


# Constraint checks ---------------------------------------------------------

def _count_rows(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _any_null(df: DataFrame) -> F.Column:
    cond = F.lit(False)
    for c in df.columns:
        cond = cond | F.col(c).isNull()
    return cond


def _repeated_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the warehouse rules, one row per (table_name, rule).

    not_null and unique_key for all four tables, unique_natural_key for the
    two dimensions, fk_time for both facts and fk_region for the sales fact:
    thirteen rows, zero counts included.
    """
    parts = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        parts.append(_count_rows(df.where(_any_null(df)), name, "not_null"))
        parts.append(_count_rows(_repeated_values(df, schemas.WAREHOUSE_KEYS[name]),
                                 name, "unique_key"))
        if name in schemas.WAREHOUSE_NATURAL_KEYS:
            parts.append(_count_rows(
                _repeated_values(df, schemas.WAREHOUSE_NATURAL_KEYS[name]),
                name, "unique_natural_key"))
    for name in ["fact_sales_monthly", "fact_top_products_monthly"]:
        parts.append(_count_rows(
            null_or_missing_in(tables[name].select("time_id"), tables["dim_time"], "time_id"),
            name, "fk_time"))
    parts.append(_count_rows(
        null_or_missing_in(tables["fact_sales_monthly"].select("region_id"),
                           tables["dim_region"], "region_id"),
        "fact_sales_monthly", "fk_region"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class ConstraintViolation(RuntimeError):
    """Raised when a warehouse build breaks a key or reference rule."""


def raise_on_violations(report: DataFrame) -> None:
    """Fail when any rule of a check_constraints report has violations.

    The report has thirteen rows, so bringing it to the driver is cheap.
    """
    broken = [r for r in report.where(F.col("violations") > 0).collect()]
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise ConstraintViolation(f"warehouse constraints violated: {detail}")


# Publishing ----------------------------------------------------------------
#
# Every load writes its tables to a folder of its own, <root>/load-<number>, and
# publishes them with a marker file as its last step. Readers take the newest
# load that has the marker, so they never see a load that is still running or
# was stopped, and the ids of a stopped load are never taken for existing ones.
# Older loads stay for readers that still use them.

def published_load(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published load under root, None before the first."""
    for name in sorted(_loads(spark, root), reverse=True):
        if PUBLISHED in names_in(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def _loads(spark: SparkSession, root: str) -> list[str]:
    return [name for name in names_in(spark, root) if name.startswith("load-")]


def new_load(spark: SparkSession, root: str) -> str:
    """Folder for the next load: the number after the largest taken so far."""
    taken = [int(name.removeprefix("load-")) for name in _loads(spark, root)]
    return f"{root}/load-{max(taken, default=0) + 1:08d}"


def write_tables(spark: SparkSession, tables: dict[str, DataFrame],
                 load: str) -> dict[str, DataFrame]:
    """Write tables side by side into a load and return them read back."""
    _run_all([lambda n=name: tables[n].write.parquet(f"{load}/{n}") for name in tables])
    return _read_tables(spark, load, tables)


def publish(spark: SparkSession, load: str) -> None:
    create_marker(spark, f"{load}/{PUBLISHED}")


def _read_tables(spark: SparkSession, load: str, names) -> dict[str, DataFrame]:
    return {name: spark.read.schema(schemas.WAREHOUSE_SCHEMAS[name]).parquet(f"{load}/{name}")
            for name in names}


def read_warehouse(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the newest published load under root."""
    load = published_load(spark, root)
    if load is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    return _read_tables(spark, load, [n for n in WAREHOUSE_TABLES if n in names_in(spark, load)])


def create_star_schema(spark: SparkSession, root: str) -> dict[str, bool]:
    """Publish the four tables, empty, where root holds no warehouse yet.

    Returns, per table, whether it was created by this call. Existing tables
    are never touched.
    """
    absent = published_load(spark, root) is None
    if absent:
        load = new_load(spark, root)
        write_tables(spark, {name: spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name])
                             for name in WAREHOUSE_TABLES}, load)
        publish(spark, load)
    return dict.fromkeys(WAREHOUSE_TABLES, absent)


def register_tables(spark: SparkSession, root: str, namespace: str) -> None:
    """Expose the newest published tables in the catalog as namespace.<table>."""
    load = published_load(spark, root)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    for name in WAREHOUSE_TABLES:
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                            for f in schemas.WAREHOUSE_SCHEMAS[name].fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {namespace}.{name} ({columns}) "
                  f"USING parquet LOCATION '{load}/{name}'")
        spark.sql(f"ALTER TABLE {namespace}.{name} SET LOCATION '{load}/{name}'")
        spark.sql(f"REFRESH TABLE {namespace}.{name}")


def load_warehouse(spark: SparkSession, existing: dict[str, DataFrame],
                   sales_mart: DataFrame, top_products: DataFrame | None, root: str,
                   check: Callable[[dict[str, DataFrame]], None] | None = None
                   ) -> dict[str, DataFrame]:
    """Extend both dimensions, rebuild the facts, and publish them under root.

    Dimensions are written before the facts that refer to them; without
    top_products only the sales fact is built. A failed key lookup, or a check
    that raises on the written tables, stops the load before it is published.
    Running it again with the published warehouse as existing state gives the
    same rows. Returns the published tables.
    """
    load = new_load(spark, root)
    tables = write_tables(spark, {"dim_time": load_dim_time(existing["dim_time"], sales_mart),
                                  "dim_region": load_dim_region(existing["dim_region"],
                                                                sales_mart)}, load)
    facts = {"fact_sales_monthly": refresh_fact_sales(sales_mart, tables["dim_time"],
                                                      tables["dim_region"])}
    if top_products is not None:
        facts["fact_top_products_monthly"] = refresh_fact_top_products(top_products,
                                                                       tables["dim_time"])
    tables |= write_tables(spark, facts, load)
    if check is not None:
        check(tables)
    publish(spark, load)
    return tables


def require_constraints(tables: dict[str, DataFrame]) -> None:
    """Fail when the tables break a key or reference rule."""
    raise_on_violations(check_constraints(tables))


def _run_all(writes) -> None:
    """Run independent write jobs concurrently; Spark schedules them side by side."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def warehouse_row_counts_long(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
             for name, t in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the load, over the raw and existing warehouse
# tables. Decimal quotients are rounded with integer arithmetic, since DuckDB
# divides decimals as doubles.

def rounded_quotient_sql(num: str, den: str) -> str:
    """round(num / den) half away from zero for integer num and den > 0."""
    return f"(sign({num}) * ((2 * abs({num}) + ({den})) // (2 * ({den}))))"


def _mart_sql() -> str:
    from orderlake.plans.gold import SALES_MONTHLY_BY_REGION_SQL
    return SALES_MONTHLY_BY_REGION_SQL


def _top_sql() -> str:
    from orderlake.plans.gold import TOP_PRODUCTS_MONTHLY_SQL
    return TOP_PRODUCTS_MONTHLY_SQL


LOAD_DIM_TIME_SQL = f"""
WITH mart AS ({_mart_sql()}),
new AS (SELECT DISTINCT year, month FROM mart EXCEPT SELECT year, month FROM wh_dim_time)
SELECT time_id, year, month FROM wh_dim_time
UNION ALL
SELECT CAST((SELECT coalesce(max(time_id), 0) FROM wh_dim_time)
            + row_number() OVER (ORDER BY year, month) AS INTEGER) AS time_id, year, month
FROM new
"""

LOAD_DIM_REGION_SQL = f"""
WITH mart AS ({_mart_sql()}),
new AS (SELECT DISTINCT region FROM mart EXCEPT SELECT region FROM wh_dim_region)
SELECT region_id, region FROM wh_dim_region
UNION ALL
SELECT CAST((SELECT coalesce(max(region_id), 0) FROM wh_dim_region)
            + row_number() OVER (ORDER BY region) AS INTEGER) AS region_id, region
FROM new
"""

REFRESH_FACT_SALES_SQL = f"""
WITH mart AS ({_mart_sql()}),
dim_time AS ({LOAD_DIM_TIME_SQL}),
dim_region AS ({LOAD_DIM_REGION_SQL})
SELECT t.time_id, r.region_id, m.orders_count, m.items_sold,
       CAST(round(m.gross_revenue, 2) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(round(m.net_revenue, 2) AS DECIMAL(18,2)) AS net_revenue,
       CAST(CAST({rounded_quotient_sql('CAST(m.net_revenue * 10000 AS HUGEINT)',
                                  'm.orders_count * 100')}
                     AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS aov_net
FROM mart m JOIN dim_time t USING (year, month) JOIN dim_region r USING (region)
"""

REFRESH_FACT_TOP_PRODUCTS_SQL = f"""
WITH top AS ({_top_sql()}),
dim_time AS ({LOAD_DIM_TIME_SQL})
SELECT t.time_id, p.product_id, p.items_sold,
       CAST(round(p.net_revenue, 2) AS DECIMAL(18,2)) AS net_revenue,
       p.rank_by_net_revenue
FROM top p JOIN dim_time t USING (year, month)
"""

UPSERT_FACT_SALES_SQL = f"""
WITH new AS ({REFRESH_FACT_SALES_SQL})
SELECT * FROM wh_fact_sales_monthly e
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.time_id = e.time_id AND n.region_id = e.region_id)
UNION ALL
SELECT * FROM new
"""

UPSERT_FACT_TOP_PRODUCTS_SQL = f"""
WITH new AS ({REFRESH_FACT_TOP_PRODUCTS_SQL})
SELECT * FROM wh_fact_top_products_monthly e
WHERE NOT EXISTS (SELECT 1 FROM new n WHERE n.time_id = e.time_id
                  AND n.product_id = e.product_id)
UNION ALL
SELECT * FROM new
"""

LOAD_WAREHOUSE_SQL = f"""
SELECT 'dim_time' AS table_name, count(*) AS row_count FROM ({LOAD_DIM_TIME_SQL})
UNION ALL SELECT 'dim_region', count(*) FROM ({LOAD_DIM_REGION_SQL})
UNION ALL SELECT 'fact_sales_monthly', count(*) FROM ({REFRESH_FACT_SALES_SQL})
UNION ALL SELECT 'fact_top_products_monthly', count(*) FROM ({REFRESH_FACT_TOP_PRODUCTS_SQL})
"""


def _check_sql(table: str, name: str, key: list[str], natural: list[str] | None,
               cols: list[str]) -> list[str]:
    any_null = " OR ".join(f"{c} IS NULL" for c in cols)
    k = ", ".join(key)
    rows = [
        f"SELECT '{name}' AS table_name, 'not_null' AS rule, count(*) AS violations "
        f"FROM {table} WHERE {any_null}",
        f"SELECT '{name}', 'unique_key', count(*) FROM "
        f"(SELECT {k} FROM {table} GROUP BY {k} HAVING count(*) > 1)",
    ]
    if natural:
        n = ", ".join(natural)
        rows.append(f"SELECT '{name}', 'unique_natural_key', count(*) FROM "
                    f"(SELECT {n} FROM {table} GROUP BY {n} HAVING count(*) > 1)")
    return rows


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    _check_sql("wh_dim_time", "dim_time", ["time_id"], ["year", "month"],
               ["time_id", "year", "month"])
    + _check_sql("wh_dim_region", "dim_region", ["region_id"], ["region"],
                 ["region_id", "region"])
    + _check_sql("wh_fact_sales_monthly", "fact_sales_monthly", ["time_id", "region_id"], None,
                 ["time_id", "region_id", "orders_count", "items_sold", "gross_revenue",
                  "net_revenue", "aov_net"])
    + _check_sql("wh_fact_top_products_monthly", "fact_top_products_monthly",
                 ["time_id", "product_id"], None,
                 ["time_id", "product_id", "items_sold", "net_revenue",
                  "rank_by_net_revenue"])
    + ["SELECT 'fact_sales_monthly', 'fk_time', count(*) FROM wh_fact_sales_monthly f "
       "WHERE f.time_id IS NULL OR f.time_id NOT IN (SELECT time_id FROM wh_dim_time)",
       "SELECT 'fact_top_products_monthly', 'fk_time', count(*) FROM "
       "wh_fact_top_products_monthly f "
       "WHERE f.time_id IS NULL OR f.time_id NOT IN (SELECT time_id FROM wh_dim_time)",
       "SELECT 'fact_sales_monthly', 'fk_region', count(*) FROM wh_fact_sales_monthly f "
       "WHERE f.region_id IS NULL OR f.region_id NOT IN (SELECT region_id FROM wh_dim_region)"])
