"""Refresh of a built warehouse: new sales and segment changes go into the tables that exist.

The tables that a refresh changes (fact, customer history, customer summary) live together in
numbered states under one folder. A refresh writes the next state beside the current one and
then commits it with an empty marker file, so readers switch from all old tables to all new
ones at once. If it stops before that, the current state still holds, and the next refresh
writes the same state again. A refresh without new rows leaves the tables as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.operators.cleaning import clean_sales_rows
from shopstar.operators.dimensions import build_customer_history, merge_history
from shopstar.operators.lookups import lookup
from shopstar.plans.loads import commit, committed
from shopstar.sources.sinks import write_table
from shopstar.warehouse import CLEAN_SALES_COLUMNS, Warehouse, key_sales, summarise_customers

#: Columns by which rows of the two states are the same row; a sale may change in its customer key alone.
ROW_KEYS = {
    "sales_fact_clean": [c for c in CLEAN_SALES_COLUMNS if c != "customer_sk"],
    "customer_dimension_scd2": ["customer_id", "effective_start_date"],
    "customer_transactions_clean": ["customer_id"],
}
CHANGES_SCHEMA = ("table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, "
                  "rows_removed bigint, rows_after bigint")


def current_state(spark: SparkSession, root: str) -> int:
    """Number of the newest committed state."""
    return max(map(int, committed(spark, f"{root}/commits")))


def tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The refreshed tables as they are now."""
    state = current_state(spark, root)
    return {name: spark.read.parquet(f"{root}/state={state}/{name}") for name in ROW_KEYS}


def _commit_state(w: Warehouse, root: str, state: int, fact: DataFrame, history: DataFrame, summary_of, until: dt.datetime) -> None:
    """Write all tables of a state, then the marker that makes them current."""
    folder = f"{root}/state={state}"
    history = write_table(history, f"{folder}/customer_dimension_scd2")
    fact = write_table(fact(history), f"{folder}/sales_fact_clean")
    write_table(summary_of(fact, history.filter("is_current")), f"{folder}/customer_transactions_clean")
    write_table(w.spark.createDataFrame([(until,)], "until timestamp"), f"{folder}/loaded")
    commit(w.spark, f"{root}/commits", str(state))


def start(w: Warehouse, root: str, until: dt.datetime) -> None:
    """Build the tables anew from what had arrived before ``until``; the state follows any earlier ones."""
    sales = clean_sales_rows(w.raw["sales_fact"].filter(F.col("loaded_at") < F.lit(until)))
    history, _ = build_customer_history(w.raw["customer_dimension"], w.raw["customer_changes"].filter(F.col("recorded_at") < F.lit(until)))
    state = max(map(int, committed(w.spark, f"{root}/commits")), default=0) + 1
    _commit_state(w, root, state, lambda written: key_sales(sales, written.filter("is_current"), w.products, w.geographies, w.campaigns),
                  history, summarise_customers, until)


def new_sales(sales: DataFrame, since: dt.datetime) -> DataFrame:
    """Clean rows of the sales that arrived from ``since`` on, without copies of earlier ones.

    Copies are found among raw rows, as filled values would make different records equal.
    """
    keys = [c for c in sales.columns if c != "loaded_at"]
    earlier = sales.filter(F.col("loaded_at") < F.lit(since)).select(*keys)
    arrived = sales.filter(F.col("loaded_at") >= F.lit(since))
    return clean_sales_rows(arrived.join(earlier, [arrived[c].eqNullSafe(earlier[c]) for c in keys], "left_anti"))


def refresh(w: Warehouse, root: str) -> None:
    """Bring the tables up to date with everything that has arrived since their state was made.

    Versions that exist keep their keys and new ones are numbered after the largest. Earlier
    sales follow their customer's current version. Only customers with new sales or a new
    version get a new summary.
    """
    spark = w.spark
    state = current_state(spark, root)
    now = tables(spark, root)
    since = spark.read.parquet(f"{root}/state={state}/loaded").first()[0]
    newest = [w.raw["sales_fact"].agg(F.max("loaded_at")).first()[0], w.raw["customer_changes"].agg(F.max("recorded_at")).first()[0]]
    until = max(since, *(t + dt.timedelta(microseconds=1) for t in newest if t is not None))
    if until == since:
        return
    arrived = new_sales(w.raw["sales_fact"], since)
    changes = w.raw["customer_changes"]
    touched = changes.filter(F.col("recorded_at") >= F.lit(since)).select("customer_id").distinct()
    history = merge_history(now["customer_dimension_scd2"], w.raw["customer_dimension"], changes, touched)

    def fact(written: DataFrame) -> DataFrame:
        current = written.filter("is_current")
        kept = lookup(now["sales_fact_clean"].drop("customer_sk"), current, "customer_id", ["customer_sk"])
        return kept.select(*CLEAN_SALES_COLUMNS).unionByName(key_sales(arrived, current, w.products, w.geographies, w.campaigns))

    def summary(written: DataFrame, current: DataFrame) -> DataFrame:
        renewed = written.filter(F.col("loaded_at") >= F.lit(since)).select("customer_id").union(touched).distinct()
        old = now["customer_transactions_clean"].join(renewed, "customer_id", "left_anti")
        # Sales picked by customer would put all of a very large account into one task; summaries are small.
        return old.unionByName(summarise_customers(written, current).join(renewed, "customer_id", "left_semi"))

    _commit_state(w, root, state + 1, fact, history, summary, until)


def differences(before: DataFrame, after: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows added, changed, removed and in all between two states of a table, from one aggregate.

    Rows are matched by ``keys``; where several share them, as many are kept as both sides have.
    """
    rest = F.struct(*(c for c in before.columns if c not in keys)).alias("row")
    sides = before.select(*keys, rest, F.lit(False).alias("later")).union(after.select(*keys, rest, F.lit(True)))
    later = F.col("later")
    # Few rows have the same keys, so they are moved as they are, before any are combined.
    rows = sides.repartition(keys[0]).groupBy(*keys).agg(
        F.count_if(~later).alias("b"), F.count_if(later).alias("a"),
        F.max(F.when(~later, F.col("row"))).alias("old"), F.max(F.when(later, F.col("row"))).alias("new"))
    both = F.least("b", "a")
    return (rows.agg(F.sum("b").alias("b"), F.sum(F.col("a") - both).alias("added"),
                     F.sum(F.when(~F.col("old").eqNullSafe(F.col("new")), both).otherwise(0)).alias("changed"),
                     F.sum(F.col("b") - both).alias("removed"), F.sum("a").alias("a"))
            .select(F.lit(name).alias("table_name"), *(F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in (
                ("b", "rows_before"), ("added", "rows_added"), ("changed", "rows_changed"), ("removed", "rows_removed"), ("a", "rows_after")))))


def last_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the last refresh changed in each table."""
    state = current_state(spark, root)
    result = spark.createDataFrame([], CHANGES_SCHEMA)
    for name, keys in ROW_KEYS.items():
        before, after = (spark.read.parquet(f"{root}/state={n}/{name}") for n in (state - 1, state))
        result = result.union(differences(before, after.select(*before.columns), keys, name))
    return result
