"""Forward-looking analytics on the marts: best sellers within a memory bound,
a next-month revenue forecast, and a return-risk model.

All three are Spark jobs over the clean lines or the sales mart: the
forecast is a per-region least-squares trend computed with aggregate
functions, and the classifier is a Spark ML pipeline trained on a
deterministic hash split of the clean orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import uniform
from orderlake.plans.gold import product_month_sales, with_year_month
from orderlake.session import new_run_dir

# -- best sellers ---------------------------------------------------------------


def approx_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """Each month's k highest-revenue products, min(k, products) rows per month.

    Memory stays bounded per task: revenue is summed per (product, month) by
    Spark's spillable hash aggregation, partially before the shuffle, and the
    rank filter lets Spark keep only the leading rows of each month inside
    every task (a group limit) before the ranking shuffle. The revenue is
    therefore exact (zero error); ties at the cut-off are broken by product id
    so that exactly min(k, products) rows are returned.
    """
    pms = product_month_sales(lines).select("product_id", "year", "month", "net_revenue")
    w = Window.partitionBy("year", "month").orderBy(F.col("net_revenue").desc(), "product_id")
    return (pms.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= k)
            .select("product_id", "year", "month",
                    F.col("net_revenue").cast("double").alias("est_net_revenue")))


# -- forecast -------------------------------------------------------------------


def revenue_forecast_next_month(sales_mart: DataFrame) -> DataFrame:
    """Next month's net revenue per region from a least-squares linear trend.

    The month index is year * 12 + month; slope and intercept come from
    covariance and variance aggregates per region, so the fit is one pass
    over one row per region-month. All regions are forecast for the same month,
    the one after the last month with sales anywhere. A single month of history
    has no slope, so its revenue is carried on.
    """
    monthly = sales_mart.select(
        "region", (F.col("year") * 12 + F.col("month") - 1).alias("t"),
        F.col("net_revenue").cast("double").alias("y"))
    fit = monthly.groupBy("region").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("t").alias("last_t"), F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"),
        F.covar_pop("t", "y").alias("cov_ty"), F.var_pop("t").alias("var_t"))
    slope = F.when(F.col("var_t") > 0, F.col("cov_ty") / F.col("var_t")).otherwise(F.lit(0.0))
    # One row per region, so the window over all of them is small.
    next_t = F.max("last_t").over(Window.partitionBy()) + 1
    forecast = F.col("mean_y") + slope * (F.col("next_t") - F.col("mean_t"))
    return fit.withColumn("next_t", next_t).select(
        "region",
        (F.floor(F.col("next_t") / 12)).cast("int").alias("year"),
        (F.pmod(F.col("next_t"), F.lit(12)) + 1).cast("int").alias("month"),
        forecast.alias("forecast_net_revenue"),
        slope.alias("monthly_trend"),
        F.col("history_months").cast("bigint"),
        F.lit("linear_trend").alias("method"))


def forecast_backtest(sales_mart: DataFrame) -> DataFrame:
    """Forecast the last month with sales from the months before it.

    Returns region, actual and forecast revenue and the absolute percentage
    error, to assess the forecaster on held-out data.
    """
    last = sales_mart.agg(F.max(F.struct("year", "month")).alias("_last"))
    marked = sales_mart.join(F.broadcast(last)).withColumn(
        "_held_out", F.struct("year", "month") == F.col("_last"))
    held_out = marked.where("_held_out").select(
        "region", "year", "month", F.col("net_revenue").cast("double").alias("actual"))
    predicted = revenue_forecast_next_month(marked.where("not _held_out")).select(
        "region", F.col("forecast_net_revenue").alias("forecast"))
    return held_out.join(predicted, "region").withColumn(
        "abs_pct_error", F.abs(F.col("forecast") - F.col("actual")) / F.abs(F.col("actual")))


# -- return risk ----------------------------------------------------------------

RISK_STATUSES = ("Cancelled", "Returned")
CATEGORICAL = ["region", "payment_method"]
# Region texts as landed have no bound, so others than these share one category.
REGIONS = ("East", "North", "South", "West", "Unknown")
NUMERIC = ["n_lines", "items", "gross", "net", "avg_discount", "delay_days", "order_hour",
           "order_weekday"]


def order_features(silver: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per clean order: label, categories and numeric features."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("items"),
        F.sum("gross").cast("double").alias("gross"),
        F.coalesce(F.sum("net"), F.lit(0)).cast("double").alias("net"),
        F.avg("discount_pct").cast("double").alias("avg_discount"))
    orders = with_year_month(silver).select(
        "order_id", "region", "payment_method", "order_status",
        F.datediff("ingestion_date", F.to_date("order_ts")).cast("double").alias("delay_days"),
        F.hour("order_ts").cast("double").alias("order_hour"),
        F.dayofweek("order_ts").cast("double").alias("order_weekday"))
    joined = orders.join(per_order, "order_id", "left").fillna(0.0, subset=NUMERIC).withColumn(
        "region", F.when(F.col("region").isin(*REGIONS), F.col("region")).otherwise("other"))
    at_risk = F.coalesce(F.col("order_status").isin(*RISK_STATUSES), F.lit(False))
    return joined.withColumn("label", at_risk.cast("double"))


def split_column(seed: int, test_fraction: float) -> F.Column:
    """'test' for a seeded hash share of orders, else 'train' (split-stable)."""
    return F.when(uniform(seed, "split", "order_id") < test_fraction, "test").otherwise("train")


def train_return_risk(features: DataFrame, seed: int = 42, test_fraction: float = 0.2,
                      reg_param: float = 0.01) -> tuple[DataFrame, float]:
    """Fit a logistic model on the train split; score every order.

    Returns (order_id, split, label, risk_score) for every order and the area
    under the ROC curve on the held-out split. Training and scoring pass over the
    features several times, so they are stored first and computed only once.
    """
    spark, run = features.sparkSession, new_run_dir(features.sparkSession, "return-risk")
    features.withColumn("split", split_column(seed, test_fraction)).write.parquet(f"{run}/features")
    data = spark.read.parquet(f"{run}/features")
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC,
                                outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[indexer, encoder, assembler,
                             LogisticRegression(regParam=reg_param, maxIter=50)]).fit(
        data.where(F.col("split") == "train"))
    # A fitted model keeps its training summary, and with it the session, which
    # tasks can't take along. The stored model has none.
    model.write().save(f"{run}/model")
    scored = PipelineModel.load(f"{run}/model").transform(data).withColumn(
        "risk_score", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label") \
        .evaluate(scored.where(F.col("split") == "test"))
    return scored.select("order_id", "split", "label", "risk_score"), float(auc)



def _top_sql() -> str:
    from orderlake.plans.gold import PRODUCT_MONTH_SALES_SQL
    return PRODUCT_MONTH_SALES_SQL


# Reference SQL (DuckDB): the exact top-k with the same tie-break.
APPROX_TOP_PRODUCTS_SQL = f"""
WITH pms AS ({_top_sql()}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, month
                                        ORDER BY net_revenue DESC, product_id) AS pos FROM pms)
SELECT product_id, year, month, CAST(net_revenue AS DOUBLE) AS est_net_revenue
FROM ranked WHERE pos <= 10
"""
