"""KPI reports over the loaded warehouse.

Reports read the monthly sales fact joined to its dimensions (a star join)
and sum the already rounded money cells, as a BI tool over the warehouse
would. Inputs are one row per region-month, so every report is small; the
month-over-month window runs in one task because it sees one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import safe_ratio

MONEY_SUM = "decimal(28,2)"


def star_join(wh: dict[str, DataFrame]) -> DataFrame:
    """Sales fact rows with their year, month and region (inner joins)."""
    return _month_fact(wh).join(wh["dim_region"], "region_id", "inner")


def _month_fact(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["fact_sales_monthly"].join(wh["dim_time"], "time_id", "inner")


def _region_fact(wh: dict[str, DataFrame]) -> DataFrame:
    return wh["fact_sales_monthly"].join(wh["dim_region"], "region_id", "inner")


def revenue_by_month(wh: dict[str, DataFrame]) -> DataFrame:
    return (_month_fact(wh).groupBy("year", "month")
            .agg(F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"))
            .orderBy("year", "month"))


def revenue_by_region(wh: dict[str, DataFrame]) -> DataFrame:
    return (_region_fact(wh).groupBy("region")
            .agg(F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"))
            .orderBy(F.col("net_revenue").desc()))


def orders_items_by_month(wh: dict[str, DataFrame]) -> DataFrame:
    return (_month_fact(wh).groupBy("year", "month")
            .agg(F.sum("orders_count").cast("bigint").alias("orders_count"),
                 F.sum("items_sold").cast("bigint").alias("items_sold"))
            .orderBy("year", "month"))


def revenue_by_region_month(wh: dict[str, DataFrame]) -> DataFrame:
    return (star_join(wh).groupBy("region", "year", "month")
            .agg(F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"))
            .orderBy("year", "month"))


def top_months_per_region(wh: dict[str, DataFrame], k: int = 5) -> DataFrame:
    """Each region's k months with the highest net revenue.

    Ties are broken by year and month, so exactly min(k, months) rows per
    region are kept; output is ordered by region, then position.
    """
    w = Window.partitionBy("region").orderBy(F.col("net_revenue").desc(), "year", "month")
    ranked = revenue_by_region_month(wh).withColumn("position", F.row_number().over(w))
    return (ranked.where(F.col("position") <= k)
                  .orderBy("region", "position")
                  .select("region", "year", "month", "net_revenue"))


def mom_growth(wh: dict[str, DataFrame]) -> DataFrame:
    """Net revenue against the previous month that has revenue.

    The growth rate is a fraction rounded half away from zero to 4 places,
    null on the first month or when the previous revenue is 0. The operands are
    narrowed to decimal(18,2) so the quotient keeps 19 exact decimal places.
    """
    w = Window.orderBy("year", "month")
    monthly = revenue_by_month(wh).withColumn(
        "prev_month_revenue", F.lag("net_revenue").over(w))
    cur = F.col("net_revenue").cast("decimal(18,2)")
    prev = F.col("prev_month_revenue").cast("decimal(18,2)")
    rate = F.when(prev != 0, F.round(safe_ratio(cur - prev, prev), 4))
    return (monthly.select(
                "year", "month", "net_revenue",
                F.col("prev_month_revenue").cast(MONEY_SUM).alias("prev_month_revenue"),
                rate.cast("decimal(20,4)").alias("mom_growth_rate"))
            .orderBy("year", "month"))


def _aov(df: DataFrame, keys: list[str]) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        F.sum("orders_count").cast("bigint").alias("orders_count"))
    return agg.withColumn(
        "aov_net",
        F.when(F.col("orders_count") != 0,
               safe_ratio(F.col("net_revenue").cast("decimal(18,2)"),
                          F.col("orders_count"))).cast("double"))


def aov_by_month(wh: dict[str, DataFrame]) -> DataFrame:
    """Total net revenue over total orders per month (not a mean of cells)."""
    return _aov(_month_fact(wh), ["year", "month"]).orderBy("year", "month")


def aov_by_region(wh: dict[str, DataFrame]) -> DataFrame:
    """Total net revenue over total orders per region."""
    return _aov(_region_fact(wh), ["region"])


# Reference SQL (DuckDB) for the reports, over the warehouse as the load
# builds it from the raw tables.

def _loaded_sql() -> str:
    from orderlake.plans.warehouse import (LOAD_DIM_REGION_SQL, LOAD_DIM_TIME_SQL,
                                           REFRESH_FACT_SALES_SQL)
    return (f"dim_time AS ({LOAD_DIM_TIME_SQL}), dim_region AS ({LOAD_DIM_REGION_SQL}), "
            f"fact AS ({REFRESH_FACT_SALES_SQL})")


def _quotient(num: str, den: str) -> str:
    from orderlake.plans.warehouse import rounded_quotient_sql
    return rounded_quotient_sql(num, den)


REVENUE_BY_MONTH_SQL = f"""
WITH {_loaded_sql()}
SELECT t.year, t.month, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM fact f JOIN dim_time t USING (time_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_BY_REGION_SQL = f"""
WITH {_loaded_sql()}
SELECT r.region, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM fact f JOIN dim_region r USING (region_id) GROUP BY 1 ORDER BY 2 DESC
"""

ORDERS_ITEMS_BY_MONTH_SQL = f"""
WITH {_loaded_sql()}
SELECT t.year, t.month, sum(f.orders_count) AS orders_count, sum(f.items_sold) AS items_sold
FROM fact f JOIN dim_time t USING (time_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

REVENUE_BY_REGION_MONTH_SQL = f"""
WITH {_loaded_sql()}
SELECT r.region, t.year, t.month, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue
FROM fact f JOIN dim_region r USING (region_id) JOIN dim_time t USING (time_id)
GROUP BY 1, 2, 3 ORDER BY 2, 3
"""

TOP_MONTHS_PER_REGION_SQL = f"""
WITH rm AS ({REVENUE_BY_REGION_MONTH_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region
                                        ORDER BY net_revenue DESC, year, month) AS rn FROM rm)
SELECT region, year, month, net_revenue FROM ranked WHERE rn <= 5 ORDER BY region, rn
"""

MOM_GROWTH_SQL = f"""
WITH monthly AS ({REVENUE_BY_MONTH_SQL}),
prev AS (SELECT year, month, net_revenue,
                lag(net_revenue) OVER (ORDER BY year, month) AS prev_month_revenue
         FROM monthly),
cents AS (SELECT *, CAST(net_revenue * 100 AS HUGEINT) AS c,
                    CAST(prev_month_revenue * 100 AS HUGEINT) AS p FROM prev)
SELECT year, month, net_revenue, prev_month_revenue,
       CASE WHEN p IS NULL OR p = 0 THEN NULL
            ELSE CAST(CAST({_quotient('(c - p) * 10000 * sign(p)', 'abs(p)')}
                           AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(20,4)) END AS mom_growth_rate
FROM cents ORDER BY year, month
"""

AOV_BY_MONTH_SQL = f"""
WITH {_loaded_sql()}
SELECT t.year, t.month, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       sum(f.orders_count) AS orders_count,
       CASE WHEN sum(f.orders_count) = 0 THEN NULL
            ELSE CAST(sum(f.net_revenue) AS DOUBLE) / sum(f.orders_count) END AS aov_net
FROM fact f JOIN dim_time t USING (time_id) GROUP BY 1, 2 ORDER BY 1, 2
"""

AOV_BY_REGION_SQL = f"""
WITH {_loaded_sql()}
SELECT r.region, CAST(sum(f.net_revenue) AS DECIMAL(28,2)) AS net_revenue,
       sum(f.orders_count) AS orders_count,
       CASE WHEN sum(f.orders_count) = 0 THEN NULL
            ELSE CAST(sum(f.net_revenue) AS DOUBLE) / sum(f.orders_count) END AS aov_net
FROM fact f JOIN dim_region r USING (region_id) GROUP BY 1
"""
