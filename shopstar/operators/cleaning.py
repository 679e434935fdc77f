"""Row-level cleaning: duplicate removal and missing-value fills.

Duplicate removal is a hash aggregate over the compared columns, so no task ever holds
more than one group per distinct row.  Grouping treats nulls as equal, which is what "nulls equal to nulls"
means for copies of the same record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.sources.tables import stored_bytes

# Default values written into missing fields by the warehouse build.
SALES_FILLS: dict[str, object] = {"discount": 0, "ship_mode": "Standard Class"}
CUSTOMER_FILLS: dict[str, object] = {"segment": "Unknown", "email": "not_provided@unknown.com"}
PRODUCT_FILLS: dict[str, object] = {"sub_category": "Uncategorized"}

#: Stored sales for each task that removes copies; their rows take some forty times as much memory there.
TASK_BYTES = 16 << 20


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column (nulls equal), keeping one copy of each."""
    return df.dropDuplicates()


def dedup_ignoring(df: DataFrame, ignore: str = "loaded_at", keep: str = "min") -> DataFrame:
    """Collapse rows equal in every column except ``ignore`` into one row.

    The surviving row carries the smallest (``keep="min"``) or largest value of
    ``ignore`` among its copies, e.g. the earliest load time of a re-sent record.
    Column order is preserved.
    """
    keys = [c for c in df.columns if c != ignore]
    pick = F.min if keep == "min" else F.max
    return df.groupBy(*keys).agg(pick(ignore).alias(ignore)).select(*df.columns)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order_by`` order (deterministic, unlike ``dropDuplicates``)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with fixed defaults; only the named columns that exist are touched.

    Nothing else is recomputed: filling a missing discount does not change sales or profit.
    Decimal columns keep their type.
    """
    present = {c: v for c, v in defaults.items() if c in df.columns}
    if not present:
        return df
    exprs = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in present.items()}
    return df.withColumns(exprs)


def sales_by_order(sales: DataFrame, stored: int | None = None) -> DataFrame:
    """Sales with all lines of an order in one task, where copies of a line meet.

    Hardly any line has a copy, so combining them before the shuffle would fill each task's
    memory with all it reads and save nothing. Later steps by order need no other shuffle.
    Large inputs get more tasks than the session's number, so that none holds more as sales grow.
    ``stored`` is the size of the input in bytes, if its files don't tell.
    """
    tasks = -(-(stored_bytes(sales) if stored is None else stored) // TASK_BYTES)
    if tasks > int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return sales.repartition(tasks, "order_id")
    return sales.repartition("order_id")


def dedup_sales(sales: DataFrame) -> DataFrame:
    """One row per sales record, with its earliest load time."""
    return dedup_ignoring(sales_by_order(sales), "loaded_at", "min")


def clean_sales_rows(sales: DataFrame) -> DataFrame:
    """Raw sales to clean sales rows: one row per record (earliest load), then fills.

    Rows that become equal only after filling all stay; filling never deduplicates.
    """
    return fill_missing(dedup_sales(sales), SALES_FILLS)


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customer dimension with missing segment and email filled."""
    return fill_missing(customers, CUSTOMER_FILLS)


def clean_products(products: DataFrame) -> DataFrame:
    """Product dimension with missing sub-category filled."""
    return fill_missing(products, PRODUCT_FILLS)
