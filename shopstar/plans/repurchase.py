"""Who will order again: a logistic model of each customer's chance in the coming half-year.

The model learns from customers as they stood half a year earlier and from what they did
since, so no input is later than the date that a customer is scored for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.sources.sinks import ensure_checkpoint_dir

INPUTS = ["log_orders", "log_rate", "recency", "log_spent"]


def half_year_after(day: dt.date) -> dt.date:
    return dt.date(day.year + (day.month > 6), (day.month + 5) % 12 + 1, day.day)


def customers_as_of(sales: DataFrame, day: dt.date) -> DataFrame:
    """Each customer's inputs from sales before ``day``, and whether they order in the half-year from then on.

    One aggregate over the sales; customers without an earlier sale are left out.
    """
    earlier = F.col("order_date") < F.lit(day)
    later = ~earlier & (F.col("order_date") < F.lit(half_year_after(day)))
    rows = (sales.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.countDistinct(F.when(earlier, F.col("order_id"))).alias("orders"), F.min(F.when(earlier, F.col("order_date"))).alias("first"),
                 F.max(F.when(earlier, F.col("order_date"))).alias("last"), F.sum(F.when(earlier, F.col("sales"))).cast("double").alias("spent"),
                 F.max(later).alias("repurchased"))
            .filter("first IS NOT NULL"))
    years = (F.datediff(F.lit(day), "first") + 90) / 365.0
    return rows.select("customer_id", "repurchased", F.log1p(F.col("orders").cast("double")).alias("log_orders"), F.log(F.col("orders") / years).alias("log_rate"),
                       (F.datediff(F.lit(day), "last") / 365.0).alias("recency"), F.log1p(F.greatest("spent", F.lit(0.0))).alias("log_spent"))


def fit(sales: DataFrame, day: dt.date) -> PipelineModel:
    """Learn who of the customers known by ``day`` ordered in the half-year that followed.

    Learning reads its rows many times, so they are stored first.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    rows = customers_as_of(sales, day).withColumn("label", F.col("repurchased").cast("double")).checkpoint()
    model = LogisticRegression(regParam=0.001, maxIter=50)
    return Pipeline(stages=[VectorAssembler(inputCols=INPUTS, outputCol="features"), model]).fit(rows)


def predictions(sales: DataFrame, day: dt.date, model_path: str) -> DataFrame:
    """Score every customer known by ``day`` with the saved model, beside what they did afterwards."""
    scored = PipelineModel.load(model_path).transform(customers_as_of(sales, day))
    # With one outcome alone in its training the model knows one class and has one probability.
    chance = vector_to_array("probability")
    return scored.select("customer_id", F.coalesce(F.get(chance, F.lit(1)), F.lit(0.0)).alias("repurchase_probability"), "repurchased")
