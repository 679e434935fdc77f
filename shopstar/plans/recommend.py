"""Products for upselling: what customers of similar taste buy and this customer has not bought yet.

The model groups customers by what they buy and ranks all products within each group. It is
saved as a fitted pipeline, which finds a customer's group, beside the groups' rankings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.numbering import running_total
from shopstar.plans.dashboard import top_n_per_group
from shopstar.sources.sinks import write_table

#: Products fall into so many shelves by their id; a customer's taste is the number bought from each.
SHELVES = 64
#: A group's own ranking counts as much as the overall one once it has so many buyers per product.
SHARED_BUYERS = 200


def purchases(sales: DataFrame) -> DataFrame:
    """Each customer's products, once each; guests are left out."""
    return sales.filter(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def tastes(bought: DataFrame) -> DataFrame:
    """One row per customer: how many different products of each shelf they bought, and of all."""
    shelf = F.pmod(F.xxhash64("product_id"), F.lit(SHELVES))
    return bought.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("products"), *(F.count_if(shelf == i).alias(f"shelf_{i}") for i in range(SHELVES)))


def fit(bought: DataFrame, path: str, groups: int = 8, seed: int = 7) -> None:
    """Learn customer groups and their product rankings from ``purchases`` and save both under ``path``."""
    customers = tastes(bought)
    shelves = VectorAssembler(inputCols=[f"shelf_{i}" for i in range(SHELVES)], outputCol="counts")
    stages = [shelves, Normalizer(inputCol="counts", outputCol="taste"),
              KMeans(k=groups, seed=seed, featuresCol="taste", predictionCol="customer_group")]
    model = Pipeline(stages=stages).fit(customers)
    model.write().overwrite().save(f"{path}/groups")
    write_table(rankings(bought.join(model.transform(customers).select("customer_id", "customer_group"), "customer_id"), groups), f"{path}/rankings")


def rankings(bought: DataFrame, groups: int) -> DataFrame:
    """Every product's place in every group, by the group's buyers and, while these are few, by all buyers."""
    counts = bought.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("buyers"), *(F.count_if(F.col("customer_group") == g).alias(f"in_{g}") for g in range(groups)))
    each = F.explode(F.array(*(F.struct(F.lit(g).alias("customer_group"), F.col(f"in_{g}").alias("own")) for g in range(groups))))
    rows = counts.select("product_id", "buyers", each.alias("_g")).select("product_id", "buyers", "_g.*")
    sizes = bought.groupBy("customer_group").agg(F.countDistinct("customer_id").alias("size"))
    everyone = F.sum("size").over(Window.partitionBy())
    rows = rows.join(F.broadcast(sizes.withColumn("everyone", everyone)), "customer_group")  # one row per group
    score = F.col("own") + SHARED_BUYERS * F.col("buyers") / F.col("everyone")
    placed = running_total(rows.select("customer_group", "product_id", score.alias("score")),
                           [F.col("customer_group"), F.col("score").desc(), F.col("product_id")], F.lit(1), "_place")
    starts = placed.groupBy("customer_group").agg(F.min("_place").alias("_start"))
    return (placed.join(F.broadcast(starts), "customer_group")  # one row per group
            .select("customer_group", (F.col("_place") - F.col("_start") + 1).alias("place"), "product_id"))


def recommendations(bought: DataFrame, path: str, n: int = 5) -> DataFrame:
    """The first ``n`` products of each customer's group ranking that the customer has not bought.

    Of the first ``n`` + k products, a customer with k products has bought k at most. So only as
    many are looked up, and all lookups together are as many as the purchases plus ``n`` each.
    """
    grouped = PipelineModel.load(f"{path}/groups").transform(tastes(bought))
    places = F.explode(F.sequence(F.lit(1).cast("long"), F.col("products") + n))
    ranked = bought.sparkSession.read.parquet(f"{path}/rankings")
    offered = (grouped.select("customer_id", "customer_group", places.alias("place")).join(ranked, ["customer_group", "place"])
               .join(bought, ["customer_id", "product_id"], "left_anti"))
    return top_n_per_group(offered, ["customer_id"], [F.col("place")], n, "product_id").select("customer_id", "rank", "product_id")
