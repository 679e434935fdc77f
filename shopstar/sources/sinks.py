"""Writing warehouse tables, extracts and quality reports.

Every table write replaces earlier output at its path (Spark's ``overwrite`` save
mode), so a build that stopped part-way is repaired by running it again and no row
is ever doubled.  Writers return the table read back from storage, so callers see
exactly what was persisted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _shared_base(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output tables.

    Uses ``spark.checkpoint.dir`` when the session names one, else the SQL warehouse
    folder, which on a cluster points at shared storage.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the warehouse built from ``source_dir``.

    Each source folder gets its own subfolder, so builds of different inputs never
    overwrite each other's tables.
    """
    src = os.path.abspath(source_dir.rstrip("/"))
    tag = f"{os.path.basename(src)}-{hashlib.sha1(src.encode()).hexdigest()[:10]}"
    return f"{_shared_base(spark)}/shopstar-warehouse/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: keep the session's folder, or use the shared base."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(conf_dir or f"{_shared_base(spark)}/shopstar-checkpoints")


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier output, and return it read back."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_partitioned(df: DataFrame, path: str, partition_col: str,
                      expr, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` partitioned by a derived column (e.g. order year) and read it back.

    Rows are first clustered by the partition value, so each task writes few files; a large
    partition is split over several tasks.
    """
    staged = df.withColumn(partition_col, expr).hint("rebalance", F.col(partition_col))
    return write_table(staged, path, fmt, [partition_col])


def create_extract(df: DataFrame, path: str, where=None, columns=None,
                   fmt: str = "parquet") -> DataFrame:
    """Snapshot ``df`` as a columnar extract, applying the extract filter at creation.

    Later reads see the data as it was when the extract was made; calling this again
    refreshes it from the current source and replaces the old snapshot.
    """
    snap = df if where is None else df.filter(where)
    if columns:
        snap = snap.select(*columns)
    return write_table(snap, path, fmt)


def open_source(spark: SparkSession, source: DataFrame | str, mode: str = "live",
                extract_path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Open a data source live (read as it is now) or from its last extract snapshot."""
    if mode == "extract":
        if extract_path is None:
            raise ValueError("extract mode needs extract_path")
        return spark.read.format(fmt).load(extract_path)
    if mode != "live":
        raise ValueError(f"unknown source mode {mode!r}")
    if isinstance(source, str):
        return spark.read.format(fmt).load(source)
    return source


def write_quality_report(metrics: DataFrame, path: str, generated_at: dt.datetime,
                         fmt: str = "parquet") -> DataFrame:
    """Append quality metrics with their generation time to the report table; return this run's rows."""
    run_id = uuid.uuid4().hex
    stamped = metrics.withColumn("generated_at", F.lit(generated_at)).withColumn("run_id", F.lit(run_id))
    stamped.write.mode("append").format(fmt).save(path)
    return metrics.sparkSession.read.schema(stamped.schema).format(fmt).load(path).filter(F.col("run_id") == run_id)
