"""Steps over all sales do their work once, and never gather a very large account in one task."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest

from shopstar import queries
from shopstar.operators import cleaning
from shopstar.plans import dashboard, refresh, repurchase
from shopstar.sources.tables import stored_bytes, table_path
from shopstar.streaming import jobs
from shopstar.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture
def sales(spark, data_root):
    return Warehouse(spark, f"{data_root}/sf0.001").clean_rows


def test_drill_down_counts_items_once_per_level_without_copying_sales(spark):
    day, one = dt.date, Decimal("1.00")
    rows = spark.createDataFrame(
        [("A", "x", day(2024, 1, 1), one, one), ("A", "x", day(2024, 2, 1), one, one), ("B", "x", day(2024, 2, 2), one, one),
         ("B", None, day(2024, 5, 1), one, one), ("C", "y", day(2025, 1, 1), one, one), ("D", None, None, one, one)],
        "order_id string, customer_id string, order_date date, sales decimal(18,2), profit decimal(18,2)")
    out = dashboard.calendar_drill_down(rows)
    found = {(r.level, r.year, r.quarter, r.month): (r.revenue, r.orders, r.customers) for r in out.collect()}
    assert found[0, None, None, None] == (6, 4, 2)
    assert found[1, 2024, None, None] == (4, 2, 1) and found[1, None, None, None] == (1, 1, 0)
    assert found[2, 2024, 1, None] == (3, 2, 1) and found[2, 2024, 2, None] == (1, 1, 0)
    assert found[3, 2024, 2, 5] == (1, 1, 0) and found[3, 2024, 1, 2] == (2, 2, 1)
    assert all(re.match(r"[\s:+|-]*(Union|Aggregate)", below.split("\n", 1)[1]) for below in _plan(out).split("Expand ")[1:])


def test_repurchase_model_learns_from_stored_rows(sales, monkeypatch):
    given = []
    monkeypatch.setattr(repurchase.Pipeline, "fit", lambda self, rows: given.append(rows))
    repurchase.fit(sales, dt.date(2025, 1, 1))
    assert "order_id" not in _plan(given[0])


def test_sales_with_customer_keys_as_of_their_date_meet_customers_once(spark, data_root):
    assert not re.search(r"Filter .*is_current", _plan(queries.sales_as_of_customer_keys(spark, f"{data_root}/sf0.001")))


@pytest.mark.parametrize("module", [jobs, refresh])
def test_customer_summaries_are_picked_after_sales_are_summed(spark, data_root, tmp_path, monkeypatch, module):
    given, summarise = [], module.summarise_customers
    monkeypatch.setattr(module, "summarise_customers", lambda sales, *rest: given.append(_plan(sales)) or summarise(sales, *rest))
    w, root = Warehouse(spark, f"{data_root}/sf0.001"), str(tmp_path / "root")
    if module is jobs:
        jobs.run_sales_stream(spark, table_path(w.source_dir, "sales_fact"), w, root, summary=True)
    else:
        refresh.start(w, root, queries.REFRESH_FROM)
        refresh.refresh(w, root)
    assert given and not any("LeftSemi" in plan for plan in given)


def test_warehouse_build_sums_customers_from_the_written_sales(spark, data_root, monkeypatch):
    given, summarise = [], queries.summarise_customers
    monkeypatch.setattr(queries, "summarise_customers", lambda sales, *rest: given.append(_plan(sales)) or summarise(sales, *rest))
    queries.warehouse_build(spark, f"{data_root}/sf0.001")
    assert len(given) == 1 and "Aggregate" not in given[0]


def test_large_sales_get_more_tasks_than_the_session_asks_for(spark, data_root, monkeypatch):
    raw = Warehouse(spark, f"{data_root}/sf0.01").raw["sales_fact"]
    usual = cleaning.dedup_sales(raw)
    monkeypatch.setattr(cleaning, "TASK_BYTES", stored_bytes(raw) // 20)
    found = cleaning.dedup_sales(raw)
    assert found.rdd.getNumPartitions() >= 20
    assert found.exceptAll(usual).count() == 0 == usual.exceptAll(found).count()


def test_streamed_sales_are_dealt_by_their_size(spark, data_root, tmp_path, monkeypatch):
    w, given, by_order = Warehouse(spark, f"{data_root}/sf0.001"), [], jobs.sales_by_order
    monkeypatch.setattr(jobs, "sales_by_order", lambda sales, stored: given.append(stored) or by_order(sales, stored))
    jobs.run_sales_stream(spark, table_path(w.source_dir, "sales_fact"), w, str(tmp_path / "root"))
    assert given == [stored_bytes(w.raw["sales_fact"])] and given[0] > 0
