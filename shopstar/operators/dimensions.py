"""Dimension maintenance: dense surrogate keys and the type-2 customer history.

The history is built in one pass keyed by customer: version-1 rows from the
customer dimension and accepted segment changes are unioned, shuffled once by
``customer_id`` and laid out per customer with window functions (``lag`` finds
no-op changes, ``lead`` closes each version).  A customer has a handful of rows at
most, so no window partition grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar.operators.cleaning import clean_customers
from shopstar.operators.numbering import add_dense_key, running_total

# Open end of the version in force; kept as a DATE, never a timestamp.
OPEN_END = dt.date(9999, 12, 31)

HISTORY_COLUMNS = [
    "customer_sk", "customer_id", "customer_name", "segment", "email", "signup_date",
    "effective_start_date", "effective_end_date", "is_current", "version",
]
REJECT_COLUMNS = ["change_id", "customer_id", "segment", "change_date", "recorded_at", "reason"]


def key_dimension(df: DataFrame, key: str, order_by: list[str], fixed_size: bool = False) -> DataFrame:
    """Give every row a dense ``bigint`` key 1..N in ``order_by`` order, as the first column.

    ``fixed_size`` says that the table never grows, so that one task can number it.
    """
    return add_dense_key(df, key, order_by, fixed_size=fixed_size)


def screen_changes(customers: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the change feed into (accepted, rejected) changes.

    Redelivered copies of a ``change_id`` count once.  A change is rejected when its
    customer is not in ``customers`` (exact text match), or when it is dated on or
    before the customer's signup.  Of several accepted changes for one customer and
    day, the one recorded last (then the highest ``change_id``) is kept.  Accepted
    rows are ``customer_id, change_date, segment, change_id``; rejects carry the
    change's own columns and a ``reason``.
    """
    once = changes.dropDuplicates(["change_id"])
    known = customers.select("customer_id", "signup_date", F.lit(True).alias("_known"))
    screened = once.join(known, "customer_id", "left").withColumn(
        "reason",
        F.when(F.col("_known").isNull(), F.lit("unknown_customer"))
         .when(F.col("change_date") <= F.col("signup_date"), F.lit("before_signup")))
    rejects = screened.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    latest = (screened.filter(F.col("reason").isNull())
              .groupBy("customer_id", "change_date")
              .agg(F.max(F.struct("recorded_at", "change_id", "segment")).alias("_c"))
              .select("customer_id", "change_date",
                      F.col("_c.segment").alias("segment"), F.col("_c.change_id").alias("change_id")))
    return latest, rejects


def accepted_change_ids(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct ``change_id`` of changes that pass the screen (no-ops and superseded included)."""
    once = changes.dropDuplicates(["change_id"])
    known = customers.select("customer_id", "signup_date")
    return (once.join(known, "customer_id", "inner")
                .filter(F.col("change_date") > F.col("signup_date"))
                .select("change_id"))


def history_versions(customers: DataFrame, accepted: DataFrame) -> DataFrame:
    """Type-2 versions (every history column but the key) from filled customers and accepted changes.

    Version 1 starts on ``signup_date``.  In date order, a change equal to the
    segment then in force is dropped; every other change closes the version in force
    on its date and opens the next one with all other columns carried over.
    Intervals are half-open and the open end is 9999-12-31.
    """
    first = customers.select(
        "customer_id", F.col("signup_date").alias("effective_start_date"), "segment",
        "customer_name", "email", "signup_date")
    later = accepted.select(
        "customer_id", F.col("change_date").alias("effective_start_date"), "segment",
        F.lit(None).cast("string").alias("customer_name"), F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("date").alias("signup_date"))
    events = first.unionByName(later)
    by_date = Window.partitionBy("customer_id").orderBy("effective_start_date")
    whole = by_date.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    laid = (events
            .withColumn("_prev", F.lag("segment").over(by_date))
            .withColumn("_base", F.first(F.struct("customer_name", "email", "signup_date"),
                                         ignorenulls=False).over(whole))
            .filter(F.col("_prev").isNull() | ~F.col("segment").eqNullSafe(F.col("_prev"))))
    return (laid
            .withColumn("version", F.row_number().over(by_date).cast("int"))
            .withColumn("effective_end_date",
                        F.lead("effective_start_date", 1, OPEN_END).over(by_date))
            .select("customer_id", F.col("_base.customer_name").alias("customer_name"), "segment",
                    F.col("_base.email").alias("email"), F.col("_base.signup_date").alias("signup_date"),
                    "effective_start_date", "effective_end_date",
                    (F.col("effective_end_date") == F.lit(OPEN_END)).alias("is_current"),
                    "version"))


def build_customer_history(customer_dimension: DataFrame,
                           customer_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Type-2 customer history with dense ``customer_sk`` by (customer_id, version), and the rejects."""
    customers = clean_customers(customer_dimension)
    accepted, rejects = screen_changes(customers, customer_changes)
    versions = history_versions(customers, accepted)
    return key_dimension(versions, "customer_sk", ["customer_id", "version"]), rejects


def merge_history(history: DataFrame, customer_dimension: DataFrame,
                  changes_so_far: DataFrame, touched: DataFrame) -> DataFrame:
    """Merge changes into an existing keyed history, rebuilding only the touched customers.

    ``changes_so_far`` holds every change received up to now (earlier and new);
    ``touched`` is the distinct ``customer_id`` of the new ones.  Those customers'
    versions are rebuilt from all their changes, so a late change splits the
    version in force on its date and a later same-date correction rewrites it.  A
    rebuilt row whose (customer_id, effective_start_date) already existed keeps its
    key; other rows get ``M+1, M+2, ...`` in (customer_id, version) order, where M is
    the largest existing key.  Untouched customers keep their rows unchanged.
    """
    touched = touched.select("customer_id").distinct()
    customers = clean_customers(customer_dimension).join(touched, "customer_id", "left_semi")
    accepted, _ = screen_changes(customers, changes_so_far.join(touched, "customer_id", "left_semi"))
    rebuilt = history_versions(customers, accepted)
    old_keys = history.select("customer_id", "effective_start_date", "customer_sk")
    kept = rebuilt.join(old_keys, ["customer_id", "effective_start_date"], "left")
    max_key = history.agg(F.max("customer_sk")).first()[0] or 0
    fresh = kept.filter(F.col("customer_sk").isNull()).drop("customer_sk")
    fresh = running_total(fresh, ["customer_id", "version"], F.lit(1), "_seq")
    fresh = fresh.withColumn("customer_sk", (F.lit(max_key) + F.col("_seq")).cast("long")).drop("_seq")
    untouched = history.join(touched, "customer_id", "left_anti")
    return (untouched.select(*HISTORY_COLUMNS)
            .unionByName(kept.filter(F.col("customer_sk").isNotNull()).select(*HISTORY_COLUMNS))
            .unionByName(fresh.select(*HISTORY_COLUMNS)))
