"""How likely each customer is to buy again within 90 days, learned from earlier periods."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.lake import stored

PERIOD = timedelta(days=90)
FEATURES = ["since_last", "since_first", "days_bought", "recent_days", "pace"]


def purchase_habits(days: DataFrame, at: date) -> DataFrame:
    """What ``days`` (customer_id_hash, sale_date; distinct) before ``at`` tell about each customer, and whether they bought in the period from ``at``."""
    before = F.col("sale_date") < F.lit(at)
    ago = lambda of: F.datediff(F.lit(at), of(F.when(before, F.col("sale_date")))).cast("double")
    habits = days.where(F.col("sale_date") < F.lit(at + PERIOD)).groupBy("customer_id_hash").agg(
        ago(F.max).alias("last"), ago(F.min).alias("first"), F.count_if(before).alias("n"),
        F.count_if(before & (F.col("sale_date") >= F.lit(at - PERIOD))).alias("recent"), F.count_if(~before).alias("later"))
    return habits.where("n > 0").select(
        "customer_id_hash", F.log("last").alias("since_last"), F.log("first").alias("since_first"), F.log("n").alias("days_bought"),
        F.log1p("recent").alias("recent_days"), (F.col("last") * F.col("n") / (F.col("first") + 1)).alias("pace"), (F.col("later") > 0).alias("bought"))


def forecast(known: DataFrame, asked: DataFrame) -> DataFrame:
    """(customer_id_hash, bought, forecast): the probability for each row of ``asked``, from a logistic model fitted to ``known``.

    Where ``known`` holds no buyer or nobody else, there is nothing to tell them apart by: all get
    the share of buyers, counted with one more of either kind.
    """
    n, buyers = known.agg(F.count(F.lit(1)), F.count_if("bought")).first()
    if not 0 < buyers < n:
        return asked.select("customer_id_hash", "bought", F.lit((buyers + 1) / (n + 2)).alias("forecast"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="label", regParam=0.001).fit(vectors.transform(known.withColumn("label", F.col("bought").cast("double"))))
    likely: Column = vector_to_array("probability")[1]
    return model.transform(vectors.transform(asked)).select("customer_id_hash", "bought", likely.alias("forecast"))


def repeat_purchases(sales: DataFrame) -> DataFrame:
    """``customer_id_hash, test_bought, test_forecast, next_forecast`` for every customer in ``sales``.

    The test covers the last 90 days and uses only what was known before them; both of its columns are
    null for customers who are new since. ``next_forecast`` is for the 90 days after the last sale.
    """
    days = stored(sales.select("customer_id_hash", "sale_date").distinct(), "purchase-days")
    last = days.agg(F.max("sale_date")).first()[0]
    if last is None:
        return days.selectExpr("customer_id_hash", "false AS test_bought", "0D AS test_forecast", "0D AS next_forecast")
    end = last + timedelta(days=1)
    trained, tested, latest = (purchase_habits(days, at) for at in (end - 2 * PERIOD, end - PERIOD, end))
    test = forecast(trained, tested).select("customer_id_hash", F.col("bought").alias("test_bought"), F.col("forecast").alias("test_forecast"))
    return forecast(tested, latest).select("customer_id_hash", F.col("forecast").alias("next_forecast")).join(test, "customer_id_hash", "left").select(
        "customer_id_hash", "test_bought", "test_forecast", "next_forecast")
