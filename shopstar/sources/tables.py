"""Declared schemas of the seven raw warehouse inputs and their loaders.

Schemas are declared rather than inferred, so a file that drifts from the contract
fails at the scan instead of silently changing types downstream.  Money is
``decimal(18,2)`` and discounts ``decimal(5,4)`` so sums are exact and do not depend
on how the input happens to be partitioned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "sales_fact": _schema(
        ("order_id", T.StringType()),
        ("order_date", T.DateType()),
        ("customer_id", T.StringType()),
        ("product_id", T.StringType()),
        ("geography_id", T.StringType()),
        ("campaign_id", T.StringType()),
        ("quantity", T.LongType()),
        ("sales", MONEY),
        ("profit", MONEY),
        ("discount", RATE),
        ("ship_mode", T.StringType()),
        ("loaded_at", T.TimestampType()),
    ),
    "customer_dimension": _schema(
        ("customer_id", T.StringType()),
        ("customer_name", T.StringType()),
        ("segment", T.StringType()),
        ("email", T.StringType()),
        ("signup_date", T.DateType()),
    ),
    "customer_changes": _schema(
        ("change_id", T.LongType()),
        ("customer_id", T.StringType()),
        ("segment", T.StringType()),
        ("change_date", T.DateType()),
        ("recorded_at", T.TimestampType()),
    ),
    "product_dimension": _schema(
        ("product_id", T.StringType()),
        ("product_name", T.StringType()),
        ("category", T.StringType()),
        ("sub_category", T.StringType()),
        ("price", MONEY),
    ),
    "geography_dimension": _schema(
        ("geography_id", T.StringType()),
        ("country", T.StringType()),
        ("region", T.StringType()),
        ("state", T.StringType()),
        ("city", T.StringType()),
    ),
    "time_dimension": _schema(
        ("time_id", T.IntegerType()),
        ("calendar_date", T.DateType()),
        ("month", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("year", T.IntegerType()),
    ),
    "marketing_dimension": _schema(
        ("campaign_id", T.StringType()),
        ("campaign_name", T.StringType()),
        ("campaign_type", T.StringType()),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

#: Periods in which campaigns ran; kept beside the warehouse's inputs, not loaded into it.
FLIGHT_SCHEMA = _schema(
    ("flight_id", T.LongType()),
    ("campaign_id", T.StringType()),
    ("start_date", T.DateType()),
    ("end_date", T.DateType()),
)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``: a ``<name>.<fmt>`` file or folder."""
    return os.path.join(root, f"{name}.{fmt}")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema (Parquet or CSV with a header)."""
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(table_path(root, name, fmt))


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that a table is read from; 0 if it comes from no files."""
    jvm, conf = df.sparkSession._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def load_raw_tables(spark: SparkSession, root: str, names: tuple[str, ...] | None = None,
                    fmt: str = "parquet") -> dict[str, DataFrame]:
    """Lazily open the raw tables; nothing is read until an action runs."""
    return {n: read_table(spark, root, n, fmt) for n in (names or RAW_TABLES)}
