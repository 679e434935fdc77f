"""The dashboards' tables against the single queries, and recommendations against simple popularity."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shopstar import queries
from shopstar.plans import recommend
from shopstar.warehouse import Warehouse


def _hit_share(offers, later):
    return sum(bool(set(offers[c]) & later[c]) for c in later) / len(later)


def test_recommendations_reach_as_many_as_popularity(spark, data_root):
    source = f"{data_root}/sf0.01"
    offers = defaultdict(list)
    for r in queries.product_recommendations(spark, source).orderBy("customer_id", "rank").collect():
        offers[r.customer_id].append(r.product_id)
        assert r.rank == len(offers[r.customer_id])
    bought, later = defaultdict(set), defaultdict(set)
    day = F.col("order_date") < "2025-07-01"
    for c, p, early in Warehouse(spark, source).clean_rows.filter("customer_id IS NOT NULL").select("customer_id", "product_id", day).distinct().collect():
        (bought if early else later)[c].add(p)
    buyers = Counter(p for products in bought.values() for p in products)
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    popular = {c: [p for p in ranked if p not in products][:5] for c, products in bought.items()}
    assert set(offers) == {c for c, products in popular.items() if products}
    for c, products in offers.items():
        assert len(set(products)) == len(products) == len(popular[c])
        assert not set(products) & bought[c] and set(products) <= set(buyers)
    new = {c: (later[c] & set(buyers)) - bought[c] for c in offers if c in later}
    new = {c: products for c, products in new.items() if products}
    assert len(new) >= 500
    assert _hit_share(offers, new) >= _hit_share(popular, new) - 0.03


def test_recommendations_follow_taste(spark, scratch):
    # Made-up customers of two tastes: each buys five of the ten products of one kind.
    rows = [(f"{kind}{c}", f"{kind}-{(c + i * i) % 10}") for kind in ("tea", "ink") for c in range(400) for i in range(4)]
    bought = recommend.purchases(spark.createDataFrame(rows, "customer_id string, product_id string")).checkpoint()
    recommend.fit(bought, f"{scratch}/tastes", groups=2)
    got = recommend.recommendations(bought, f"{scratch}/tastes", n=3).collect()
    assert len(got) == 800 * 3
    assert all(r.product_id[:3] == r.customer_id[:3] for r in got)
