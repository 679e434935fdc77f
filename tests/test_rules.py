"""Rules checked on small rows built here, including odd ones (copies, nulls, ties, late rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopstar.operators.cleaning import clean_sales_rows
from shopstar.operators.dimensions import build_customer_history, merge_history
from shopstar.operators.numbering import add_dense_key, running_total
from shopstar.sources.tables import RAW_SCHEMAS

D = dt.date
T = dt.datetime


def _sale(order="ORD-1", day=D(2024, 1, 5), cust="CUST-1", disc=Decimal("0.1000"), ship="First Class",
          loaded=T(2024, 1, 6, 8, 0), sales=Decimal("10.00"), profit=Decimal("1.00")):
    return (order, day, cust, "PROD-1", "GEO-1", None, 1, sales, profit, disc, ship, loaded)


def test_duplicate_rule_keeps_earliest_load_and_fills_without_merging(spark):
    rows = [
        _sale(),                                     # original
        _sale(),                                     # exact copy
        _sale(loaded=T(2024, 3, 1)),                 # re-sent later: same record
        _sale(order="ORD-2", disc=Decimal("0")),     # zero discount
        _sale(order="ORD-2", disc=None),             # its copy whose discount was lost
        _sale(order="ORD-3", cust=None, ship=None),  # guest line, ship mode missing
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["sales_fact"])
    out = clean_sales_rows(df).orderBy("order_id", "loaded_at").collect()
    assert [r.order_id for r in out] == ["ORD-1", "ORD-2", "ORD-2", "ORD-3"]
    assert out[0].loaded_at == T(2024, 1, 6, 8, 0)
    assert [r.discount for r in out[1:3]] == [Decimal("0.0000"), Decimal("0.0000")]
    assert out[3].ship_mode == "Standard Class"


CUSTOMERS = [
    ("CUST-1", "Ann", "Consumer", None, D(2021, 1, 1)),
    ("CUST-2", "Bob", None, "bob@x.example", D(2022, 6, 1)),
]
# Made-up change feed for the test.
CHANGES = [
    (1, "CUST-1", "Corporate", D(2022, 1, 1), T(2022, 1, 2)),
    (1, "CUST-1", "Corporate", D(2022, 1, 1), T(2022, 1, 2)),     # redelivered copy
    (2, "CUST-1", "Corporate", D(2022, 3, 1), T(2022, 3, 2)),     # no-op
    (3, "CUST-1", "Home Office", D(2023, 1, 1), T(2023, 1, 2)),
    (4, "CUST-1", "Small Business", D(2023, 1, 1), T(2023, 2, 1)),  # later correction, same date
    (5, "CUST-2", "Corporate", D(2022, 6, 1), T(2022, 6, 2)),     # on signup day: rejected
    (6, "CUST-9", "Corporate", D(2022, 6, 1), T(2022, 6, 2)),     # unknown customer: rejected
]


def _history(spark, changes=CHANGES):
    customers = spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["customer_dimension"])
    feed = spark.createDataFrame(changes, RAW_SCHEMAS["customer_changes"])
    return build_customer_history(customers, feed)


def test_type2_history_rules(spark):
    history, rejects = _history(spark)
    rows = [tuple(r) for r in history.orderBy("customer_sk").collect()]
    assert rows == [
        (1, "CUST-1", "Ann", "Consumer", "not_provided@unknown.com", D(2021, 1, 1), D(2021, 1, 1), D(2022, 1, 1),
         False, 1),
        (2, "CUST-1", "Ann", "Corporate", "not_provided@unknown.com", D(2021, 1, 1), D(2022, 1, 1), D(2023, 1, 1),
         False, 2),
        (3, "CUST-1", "Ann", "Small Business", "not_provided@unknown.com", D(2021, 1, 1), D(2023, 1, 1),
         D(9999, 12, 31), True, 3),
        (4, "CUST-2", "Bob", "Unknown", "bob@x.example", D(2022, 6, 1), D(2022, 6, 1), D(9999, 12, 31), True, 1),
    ]
    assert sorted((r.change_id, r.reason) for r in rejects.collect()) == [
        (5, "before_signup"), (6, "unknown_customer")]


def test_merge_keeps_keys_and_numbers_new_rows_after_the_maximum(spark):
    first, _ = _history(spark, [c for c in CHANGES if c[0] in (1, 2)])
    first = first.cache()
    assert first.count() == 3
    customers = spark.createDataFrame(CUSTOMERS, RAW_SCHEMAS["customer_dimension"])
    feed = spark.createDataFrame(CHANGES, RAW_SCHEMAS["customer_changes"])
    touched = feed.filter(F.col("change_id") >= 3).select("customer_id")
    merged = merge_history(first, customers, feed, touched)
    full, _ = _history(spark)
    cols = [c for c in full.columns if c != "customer_sk"]
    assert sorted(tuple(r) for r in merged.select(cols).collect()) == sorted(
        tuple(r) for r in full.select(cols).collect())
    keys = {(r.customer_id, r.effective_start_date): r.customer_sk for r in merged.collect()}
    old = {(r.customer_id, r.effective_start_date): r.customer_sk for r in first.collect()}
    for k, v in old.items():
        if k in keys:
            assert keys[k] == v
    assert keys[("CUST-1", D(2023, 1, 1))] == 4


def test_range_partitioned_numbering_matches_single_task_numbering(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    big = add_dense_key(df, "k", ["v"], ranges=7)
    assert [r.k for r in big.orderBy("v").collect()] == list(range(1, 5001))
    tot = running_total(df.withColumn("w", F.col("v") % 3), ["v"], "w", "rt", inclusive=False,
                        ranges=5).orderBy("v").toPandas()
    expect = np.concatenate([[0], np.cumsum((np.arange(5000) % 3))[:-1]])
    assert (tot["rt"].to_numpy() == expect).all()


def _brute_level(y):
    best = None
    for k in range(1, 20):
        a = k / 20
        lv, sse = y[0], 0.0
        for t in range(1, len(y)):
            sse += (y[t] - lv) ** 2
            lv = a * y[t] + (1 - a) * lv
        if best is None or sse < best[1] * (1 - 1e-9):
            best = (a, sse, lv)
    return best


def test_lod_operators_and_filter_order(spark):
    from shopstar.plans.lod import lod_exclude, lod_fixed, lod_include, view
    rows = spark.createDataFrame(
        [("A", "N", "c1", 2022, 10.0), ("A", "S", "c1", 2023, 30.0), ("B", "N", "c2", 2023, 5.0),
         ("B", None, "c3", 2021, 7.0)],
        "category string, region string, customer string, year int, sales double")
    fixed = {r.customer: r.total for r in lod_fixed(rows, ["customer"], {"total": F.sum("sales")}).collect()}
    assert fixed == {"c1": 40.0, "c2": 5.0, "c3": 7.0}
    inc = {r.category: r.avg for r in lod_include(rows, ["category"], ["region"], {"r": F.sum("sales")},
                                                  {"avg": F.avg("r")}).collect()}
    assert inc == {"A": 20.0, "B": 6.0}
    exc = lod_exclude(rows, ["category", "region"], ["category"], {"m": F.avg("sales")}).collect()
    assert sorted((r.category, r.region, r.m) for r in exc if r.region) == [("A", "N", 7.5), ("A", "S", 30.0),
                                                                           ("B", "N", 7.5)]
    total = lod_exclude(rows, ["category"], ["category"], {"m": F.sum("sales")}).collect()
    assert {r.m for r in total} == {52.0}
    # The context filter changes the FIXED value; the dimension filter does not.
    out = view(rows, ["customer", "first_year"], {"s": F.sum("sales")}, context_filter=F.col("year") >= 2022,
               fixed={"first_year": (["customer"], F.min("year"))}, dimension_filter=F.col("year") == 2023,
               measure_filter=F.col("s") > 6).collect()
    assert sorted(tuple(r) for r in out) == [("c1", 2022, 30.0)]


def test_campaign_lift_pairs_cells_null_safely(spark):
    from shopstar.plans.dashboard import campaign_lift
    rows = spark.createDataFrame([
        ("o1", D(2024, 1, 5), "East", None, Decimal("100.00")),
        ("e1", D(2024, 1, 9), "East", "C1", Decimal("300.00")),
        ("o2", D(2024, 1, 3), None, None, Decimal("25.00")),
        ("e2", D(2024, 1, 7), None, "C1", Decimal("50.00")),
        ("e3", D(2024, 2, 1), "West", "C1", Decimal("80.00")),
        ("u1", D(2024, 1, 2), "East", "CX", Decimal("10.00")),
    ], "order_id string, order_date date, region string, campaign_id string, sales decimal(18,2)")
    campaigns = spark.createDataFrame([("C1", "Email")], "campaign_id string, campaign_type string")
    got = {r.campaign_type: r for r in campaign_lift(rows, campaigns).collect()}
    assert set(got) == {"Email", None}
    email = got["Email"]
    assert (email.cells, email.matched_cells, email.orders, email.matched_orders) == (3, 2, 3, 2)
    assert (email.revenue, email.matched_revenue, email.organic_revenue) == (430, 350, 125)
    assert email.avg_order_value == pytest.approx(175.0)
    assert email.organic_avg_order_value == pytest.approx(62.5)
    assert email.aov_lift == pytest.approx(1.8)
    assert email.revenue_vs_organic == pytest.approx(2.8)
    unknown = got[None]
    assert (unknown.cells, unknown.matched_cells, unknown.revenue, unknown.organic_revenue) == (1, 1, 10, 100)
    assert unknown.aov_lift == pytest.approx(-0.9)
