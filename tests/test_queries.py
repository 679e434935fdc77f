"""Queries without a fixed SQL answer: checked by brute force, bounds and round trips."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstar import queries
from shopstar.plans import quality
from shopstar.streaming import jobs
from shopstar.warehouse import Warehouse


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_approximate_kpis_within_five_percent(spark, small):
    exact = queries.kpi_cards(spark, small).first()
    approx = queries.kpi_cards_approx(spark, small).first()
    assert approx.revenue == exact.revenue
    assert abs(approx.orders_estimate - exact.orders) <= 0.05 * exact.orders
    assert abs(approx.customers_estimate - exact.customers) <= 0.05 * exact.customers


def test_approximate_quantiles_within_rank_bound(spark, small):
    values = sorted(float(v) for v in queries.customer_lifetime_value(spark, small).toPandas()["lifetime_value"])
    n = len(values)
    for r in queries.clv_quantiles_approx(spark, small).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == float(r.value)]
        assert r.customers == n
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_top_n_per_group_ranks_once_after_an_early_cut(spark):
    from shopstar.plans.dashboard import top_n_per_group
    rows = spark.range(1000).select((F.col("id") % 3).alias("region"), "id", (F.col("id") % 50).alias("revenue"))
    top = top_n_per_group(rows, ["region"], [F.col("revenue").desc()], 4, "id")
    expected = {(g, i, k + 1) for g in range(3) for k, i in enumerate(sorted(range(g, 1000, 3), key=lambda i: (-(i % 50), i))[:4])}
    assert {(r["region"], r["id"], r["rank"]) for r in top.collect()} == expected
    plan = top._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Window [") == 1 and "WindowGroupLimit" in plan


def test_copies_of_sales_meet_by_order_in_one_shuffle(spark, small):
    orders = Warehouse(spark, small).clean_rows.groupBy("order_id").count()
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == plan.count("Exchange") == 1
    assert "Aggregate" not in plan[plan.index("Exchange"):]


def test_quality_report_goes_through_raw_and_clean_sales_once_each(spark, small):
    w = Warehouse(spark, small)
    report = quality.quality_report(w.raw, w.clean_rows, w.versions, w.customers_filled, w.products_filled, [])
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert sum("loaded_at" in line or "ship_mode" in line for line in plan.splitlines() if "Relation [" in line) == 2


def test_sales_stream_restarts_without_loss_or_doubles(spark, small, scratch):
    raw = spark.read.parquet(f"{small}/sales_fact.parquet")
    src = f"{scratch}/stream_src"
    # Split the table into load-ordered files: the first run sees three, the restart the rest.
    staged = raw.withColumn("_part", F.ntile(6).over(__import__("pyspark.sql", fromlist=["Window"])
                                                     .Window.orderBy("loaded_at")))
    parts = sorted(r[0] for r in staged.select("_part").distinct().collect())
    root = f"{scratch}/stream"
    w = Warehouse(spark, small)
    for i, p in enumerate(parts):
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part={p:02d}")
        if i == 2:
            jobs.run_sales_stream(spark, f"{src}/*", w, root, monthly=True, summary=True)
    jobs.run_sales_stream(spark, f"{src}/*", w, root, monthly=True, summary=True)
    fact = jobs.read_stream_fact(spark, root)
    expected = queries.sales_fact_clean(spark, small)
    assert _multiset(fact, expected.columns) == _multiset(expected, expected.columns)
    monthly = jobs.read_stream_monthly(spark, root).toPandas().set_index("month").sort_index()
    direct = queries.monthly_sales(spark, small).toPandas().set_index("month").sort_index()
    direct = direct[direct["lines"] > 0]
    assert (monthly["orders"] == direct["orders"]).all() and (monthly["lines"] == direct["lines"]).all()
    summary = jobs.read_latest(spark, f"{root}/summary")
    summary_expected = queries.customer_transactions_clean(spark, small)
    assert _multiset(summary, summary_expected.columns) == _multiset(summary_expected, summary_expected.columns)


def test_change_stream_gives_the_batch_history(spark, small, scratch):
    src = f"{scratch}/changes_src"
    feed = spark.read.parquet(f"{small}/customer_changes.parquet")
    from pyspark.sql import Window
    staged = feed.withColumn("_part", F.ntile(4).over(Window.orderBy("recorded_at", "change_id")))
    for p in range(1, 5):
        staged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/part={p}")
    root = f"{scratch}/changes"
    jobs.run_changes_stream(spark, f"{src}/*", spark.read.parquet(f"{small}/customer_dimension.parquet"), root)
    got = jobs.read_latest(spark, f"{root}/history")
    expected = queries.customer_dimension_scd2(spark, small)
    cols = [c for c in expected.columns if c != "customer_sk"]
    assert _multiset(got, cols) == _multiset(expected, cols)
    keys = [r.customer_sk for r in got.collect()]
    assert None not in keys and len(keys) == len(set(keys))
