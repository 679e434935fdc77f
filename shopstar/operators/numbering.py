"""Global ordinal numbering without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` moves every row to a single task.
That is right only for tables that never grow, which the caller names with
``fixed_size``.  Every other table is range-partitioned on the ordering, materialised
once (so the partition boundaries are fixed), totals are computed per range
partition, and each row adds the running total of the partitions before it to its
running total within its own partition.  Equal ordering values always land in the
same range partition, so ties are never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstar.sources.sinks import ensure_checkpoint_dir


def running_total(df: DataFrame, order_by: list[Column | str], weight: Column | str,
                  name: str, inclusive: bool = True,
                  fixed_size: bool = False, ranges: int | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` in ``order_by`` order over the whole table.

    ``order_by`` must order rows totally (unique values) for the result to be
    deterministic.  With ``inclusive=False`` the row's own weight is left out, which
    turns a per-value count into "how many rows sort strictly before this value".
    ``ranges`` is the number of range partitions; it defaults to the session's shuffle
    partitions.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    frame_end = Window.currentRow if inclusive else -1
    if fixed_size:
        win = Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, frame_end)
        return df.withColumn(name, F.coalesce(F.sum(w).over(win), F.lit(0)).cast("long"))

    ensure_checkpoint_dir(df.sparkSession)
    parts = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = (df.withColumn("_w", w.cast("long"))
                .repartitionByRange(parts, *order_by)
                .withColumn("_range", F.spark_partition_id())
                .checkpoint(eager=True))
    totals = staged.groupBy("_range").agg(F.sum("_w").alias("_range_total"))
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(F.sum("_range_total").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_range", "_offset")
    within = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, frame_end)
    return (staged.join(F.broadcast(offsets), "_range")
                  .withColumn(name, (F.col("_offset")
                                     + F.coalesce(F.sum("_w").over(within), F.lit(0))).cast("long"))
                  .drop("_w", "_range", "_offset"))


def add_dense_key(df: DataFrame, name: str, order_by: list[str], start: int = 1,
                  first: bool = True, **kwargs) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_by`` order as a ``bigint`` key.

    ``order_by`` must identify rows uniquely (a business key, or key plus version).
    The key becomes the first column unless ``first`` is false.
    """
    numbered = running_total(df, order_by, F.lit(1), "_seq", inclusive=True, **kwargs)
    numbered = numbered.withColumn(name, (F.col("_seq") + F.lit(start - 1)).cast("long")).drop("_seq")
    if first:
        return numbered.select(name, *df.columns)
    return numbered.select(*df.columns, name)


def strictly_before(df: DataFrame, value: str, name: str, descending: bool = False, **kwargs) -> DataFrame:
    """Each distinct ``value`` with ``name``: how many rows have a strictly smaller one (larger if descending).

    Rows are first reduced to one row per distinct value with its count, so the
    ordering work is over distinct values only.  Null values are left out.
    """
    per_value = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    return running_total(per_value, [order], "_n", name, inclusive=False, **kwargs).select(value, name)
