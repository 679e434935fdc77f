"""The warehouse refresh against a full build, the repurchase model against simple rankings, and product pairs."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopstar import queries
from shopstar.plans import refresh, repurchase
from shopstar.warehouse import Warehouse


def _rows(df, without=()):
    return Counter(tuple(r) for r in df.select(*[c for c in df.columns if c not in without]).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshed_tables_equal_a_full_build(spark, data_root, scratch, folder, monkeypatch):
    w, root = Warehouse(spark, f"{data_root}/{folder}"), f"{scratch}/refreshed-{folder}"
    refresh.start(w, root, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
    before = {name: df.toPandas() for name, df in refresh.tables(spark, root).items()}

    def stop(*_):
        raise RuntimeError("stopped before the commit")

    with monkeypatch.context() as broken:
        broken.setattr(refresh, "commit", stop)
        with pytest.raises(RuntimeError):
            refresh.refresh(w, root)
    assert refresh.current_state(spark, root) == 1
    refresh.refresh(w, root)
    refresh.refresh(w, root)  # nothing new: stays as it is
    assert refresh.current_state(spark, root) == 2
    after = refresh.tables(spark, root)
    for name, full in (("sales_fact_clean", w.clean_sales), ("customer_dimension_scd2", w.customer_history), ("customer_transactions_clean", w.customer_summary)):
        assert _rows(after[name].select(*full.columns), ["customer_sk"]) == _rows(full, ["customer_sk"]), name
    history = after["customer_dimension_scd2"].toPandas()
    keys = history.set_index(["customer_id", "effective_start_date"])["customer_sk"]
    old = before["customer_dimension_scd2"].set_index(["customer_id", "effective_start_date"])["customer_sk"]
    kept = old.index.intersection(keys.index)
    assert (keys[kept] == old[kept]).all()
    new = history[~history.set_index(["customer_id", "effective_start_date"]).index.isin(old.index)].sort_values(["customer_id", "version"])
    assert new["customer_sk"].tolist() == list(range(old.max() + 1, old.max() + 1 + len(new)))
    current = history[history["is_current"]].set_index("customer_id")["customer_sk"].to_dict()
    for name in ("sales_fact_clean", "customer_transactions_clean"):
        found = after[name].select("customer_id", "customer_sk").distinct().collect()
        assert all(r.customer_sk == current.get(r.customer_id) for r in found)
    report = {r.table_name: r for r in refresh.last_changes(spark, root).collect()}
    for name, table in before.items():
        r = report[name]
        assert (r.rows_before, r.rows_after) == (len(table), after[name].count())
        assert r.rows_before + r.rows_added - r.rows_removed == r.rows_after
    assert report["sales_fact_clean"].rows_removed == 0 and report["sales_fact_clean"].rows_added > 0


def _area(score, label):
    order = np.argsort(score, kind="stable")
    values, place = np.unique(score[order], return_inverse=True)
    ends = np.cumsum(np.bincount(place))
    rank = np.empty(len(score))
    rank[order] = ((ends - np.bincount(place) + 1 + ends) / 2)[place]
    good = label.sum()
    return (rank[label].sum() - good * (good + 1) / 2) / (good * (len(label) - good))


def test_repurchase_model_ranks_as_well_as_order_counts(spark, data_root, scratch):
    source = f"{data_root}/sf0.01"
    got = queries.repurchase_prediction(spark, source).toPandas().set_index("customer_id").sort_index()
    sales = Warehouse(spark, source).clean_rows
    known = sales.filter(F.col("customer_id").isNotNull() & (F.col("order_date") < "2025-07-01"))
    counts = known.groupBy("customer_id").agg(F.countDistinct("order_id").alias("n")).toPandas().set_index("customer_id").sort_index()
    assert got.index.equals(counts.index)
    chance, label = got["repurchase_probability"].to_numpy(), got["repurchased"].to_numpy(bool)
    assert ((chance >= 0) & (chance <= 1)).all()
    assert _area(chance, label) >= _area(counts["n"].to_numpy(), label) - 0.02
    assert abs(chance.mean() - label.mean()) <= 0.10


def test_half_years():
    assert [repurchase.half_year_after(dt.date(2025, m, 1)) for m in (1, 7)] == [dt.date(2025, 7, 1), dt.date(2026, 1, 1)]
