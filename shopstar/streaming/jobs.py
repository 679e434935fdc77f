"""Streaming ingest of raw sales and of the customer change feed.

Sales: each micro-batch keeps one copy of every record (the earliest ``loaded_at``),
drops records already written by earlier micro-batches, fills and keys the rest,
and writes them to the fact under its own ``batch_id`` partition.  Copies of a
record share their order date, so the comparison with earlier micro-batches reads
only the fact partitions of the batch's order months.  Late rows are never dropped:
there is no watermark, the fact itself is the memory of what was seen.

Monthly KPIs and the customer summary are derived tables refreshed for what a
micro-batch touched: its order months (distinct counts cannot be added up, so the
touched months are recomputed from the fact) and its customers (their summary rows
are recomputed and merged into a new snapshot of the summary table).

Changes: each micro-batch is appended to a change log, and the customers it
touches have their history rebuilt from every change seen so far and merged into a
new snapshot of the history, keeping the surrogate keys of unchanged versions.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstar.operators.cleaning import SALES_FILLS, clean_customers, fill_missing, sales_by_order
from shopstar.operators.dimensions import build_customer_history, merge_history
from shopstar.sources.sinks import output_root
from shopstar.sources.tables import RAW_SCHEMAS, read_table, stored_bytes, table_path
from shopstar.warehouse import CLEAN_SALES_COLUMNS, Warehouse, key_sales, summarise_customers


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete snapshots (``batch=<id>`` with a ``_SUCCESS`` marker) in ``folder``."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    ids = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("batch=") and fs.exists(st.getPath().suffix("/_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def _snapshot_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch={batch_id}"


def _latest_before(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    earlier = [i for i in _snapshots(spark, folder) if i < batch_id]
    return _snapshot_path(folder, earlier[-1]) if earlier else None


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete snapshot in ``folder``."""
    ids = _snapshots(spark, folder)
    if not ids:
        raise FileNotFoundError(f"no complete snapshot under {folder}")
    return spark.read.parquet(_snapshot_path(folder, ids[-1]))


def _stream_source(spark: SparkSession, path: str, table: str, files_per_trigger: int) -> DataFrame:
    """Stream the Parquet files of ``path`` (a folder, or one file) with the table's declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
    if path.rstrip("/").endswith(".parquet") and not _is_dir(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path.rstrip("/"))).parquet(
            os.path.dirname(path.rstrip("/")))
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    """Run ``process`` over every available micro-batch, then stop."""
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---------------------------------------------------------------------------
# Sales.

#: Most that Spark usually puts into one input split.
SPLIT_BYTES = 128 << 20
MONTHLY_COLUMNS = ["month", "revenue", "profit", "orders", "customers", "lines", "avg_order_value"]


def _stage_dimensions(w: Warehouse, root: str) -> dict[str, DataFrame]:
    """Write the keyed lookups once, so every micro-batch reads small stored tables."""
    spark = w.spark
    out = {}
    for name, df, cols in [
        ("customers", w.current_customers, ["customer_sk", "customer_id"]),
        ("products", w.products, ["product_sk", "product_id"]),
        ("geographies", w.geographies, ["geography_sk", "geography_id"]),
        ("campaigns", w.campaigns, ["campaign_sk", "campaign_id"]),
    ]:
        path = f"{root}/lookups/{name}"
        if not _exists(spark, f"{path}/_SUCCESS"):
            df.select(*cols).write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def _monthly_kpis(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("sales").alias("revenue"), F.sum("profit").alias("profit"),
                 F.countDistinct("order_id").alias("orders"),
                 F.countDistinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("lines"))
            .withColumn("avg_order_value", F.try_divide(F.col("revenue").cast("double"),
                                                        F.col("orders").cast("double"))))


def run_sales_stream(spark: SparkSession, source_path: str, w: Warehouse, root: str,
                     monthly: bool = False, summary: bool = False, files_per_trigger: int = 1000) -> None:
    """Stream raw sales from ``source_path`` into the clean fact under ``root``.

    ``monthly`` also maintains ``root``/monthly and ``summary`` the customer summary
    snapshots in ``root``/summary.  Progress is saved in ``root``/checkpoint; calling
    again with the same ``root`` resumes after the last committed micro-batch.
    """
    dims = _stage_dimensions(w, root)
    fact_path = f"{root}/fact"
    keys = [c for c in RAW_SCHEMAS["sales_fact"].fieldNames() if c != "loaded_at"]
    source_bytes = stored_bytes(spark.read.schema(RAW_SCHEMAS["sales_fact"]).parquet(source_path))

    def process(batch: DataFrame, batch_id: int) -> None:
        stored = min(source_bytes, batch.rdd.getNumPartitions() * SPLIT_BYTES)  # a micro-batch may be a small part of the source
        fresh = (sales_by_order(batch, stored).groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at"))
                 .withColumn("order_month", F.year("order_date") * 100 + F.month("order_date"))
                 .cache())
        months = [r[0] for r in fresh.select("order_month").distinct().collect()]
        if not months:
            fresh.unpersist()
            return
        kept = fresh
        if _exists(spark, fact_path):
            stored = T.StructType([*fresh.schema, *(T.StructField(f"_raw_{c}", fresh.schema[c].dataType) for c in SALES_FILLS),
                                   T.StructField("batch_id", T.LongType())])
            seen = (spark.read.schema(stored).parquet(fact_path)  # a stopped first write leaves no data files
                    .filter((F.col("batch_id") != F.lit(batch_id)) & F.col("order_month").isin(months))
                    .select(*[F.col(f"_raw_{c}").alias(c) if c in SALES_FILLS else F.col(c) for c in keys]))
            kept = fresh.join(seen, [fresh[c].eqNullSafe(seen[c]) for c in keys], "left_anti")
        raw_kept = kept.select("*", *[F.col(c).alias(f"_raw_{c}") for c in SALES_FILLS])
        out = _fill_and_key(raw_kept, dims)
        out = out.withColumn("batch_id", F.lit(batch_id))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "order_month").parquet(fact_path))
        fresh.unpersist()
        fact = spark.read.parquet(fact_path)
        if monthly:
            touched = _monthly_kpis(fact.filter(F.col("order_month").isin(months)))
            (touched.withColumn("order_month", F.year("month") * 100 + F.month("month"))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("order_month").parquet(f"{root}/monthly"))
        if summary:
            folder = f"{root}/summary"
            customers = (batch.filter(F.col("customer_id").isNotNull())
                         .select("customer_id").distinct())
            # Sales picked by customer would put all of a very large account into one task; summaries are small.
            fresh_rows = summarise_customers(fact, dims["customers"]).join(customers, "customer_id", "left_semi")
            prev = _latest_before(spark, folder, batch_id)
            merged = fresh_rows
            if prev is not None:
                merged = (spark.read.parquet(prev).join(customers, "customer_id", "left_anti")
                          .unionByName(fresh_rows))
            merged.write.mode("overwrite").parquet(_snapshot_path(folder, batch_id))

    _run(_stream_source(spark, source_path, "sales_fact", files_per_trigger), process, f"{root}/checkpoint")


def _fill_and_key(raw_kept: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fill and key the kept rows, carrying the raw fill columns and the order month along."""
    carried = ["order_month", *[f"_raw_{c}" for c in SALES_FILLS]]
    keyed = key_sales(fill_missing(raw_kept, SALES_FILLS), dims["customers"], dims["products"],
                      dims["geographies"], dims["campaigns"], carry=carried)
    return keyed


def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{output_root(spark, source_dir)}/streams/{name}"


def read_stream_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/fact").select(*CLEAN_SALES_COLUMNS)


def read_stream_monthly(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/monthly").select(*MONTHLY_COLUMNS)


def sales_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the raw sales table into a fresh clean fact; return the fact once all rows have streamed."""
    root = _stream_root(spark, source_dir, "sales")
    run_sales_stream(spark, table_path(source_dir, "sales_fact"), Warehouse(spark, source_dir), root)
    return read_stream_fact(spark, root)


def stream_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly KPIs maintained from the sales stream; the table once all rows have streamed."""
    root = _stream_root(spark, source_dir, "monthly")
    run_sales_stream(spark, table_path(source_dir, "sales_fact"), Warehouse(spark, source_dir), root,
                     monthly=True)
    return read_stream_monthly(spark, root)


def stream_customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer summary upserted from the sales stream; the latest snapshot once all rows have streamed."""
    root = _stream_root(spark, source_dir, "summary")
    run_sales_stream(spark, table_path(source_dir, "sales_fact"), Warehouse(spark, source_dir), root,
                     summary=True)
    return read_latest(spark, f"{root}/summary")


# ---------------------------------------------------------------------------
# Customer change feed.

def run_changes_stream(spark: SparkSession, source_path: str, customer_dimension: DataFrame, root: str,
                       files_per_trigger: int = 1000) -> None:
    """Stream segment changes from ``source_path`` into history snapshots under ``root``/history."""
    history_dir, log = f"{root}/history", f"{root}/changes"
    customers = clean_customers(customer_dimension)
    if not _snapshots(spark, history_dir):
        empty = spark.createDataFrame([], RAW_SCHEMAS["customer_changes"])
        base, _ = build_customer_history(customer_dimension, empty)
        base.write.mode("overwrite").parquet(_snapshot_path(history_dir, -1))

    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(log))
        so_far = spark.read.parquet(log).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = batch.select("customer_id").distinct()
        prev = spark.read.parquet(_latest_before(spark, history_dir, batch_id))
        merged = merge_history(prev, customers, so_far, touched)
        merged.write.mode("overwrite").parquet(_snapshot_path(history_dir, batch_id))

    _run(_stream_source(spark, source_path, "customer_changes", files_per_trigger), process,
         f"{root}/checkpoint")


def customer_changes_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the change feed as a stream to a fresh history; the latest snapshot after the whole feed."""
    root = _stream_root(spark, source_dir, "history")
    run_changes_stream(spark, table_path(source_dir, "customer_changes"),
                       read_table(spark, source_dir, "customer_dimension"), root)
    return read_latest(spark, f"{root}/history")
