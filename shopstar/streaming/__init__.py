"""Structured Streaming jobs that keep the warehouse current as raw rows arrive.

Each job reads its raw table with ``readStream`` and does its work in
``foreachBatch``.  Every micro-batch writes only to partitions or snapshot folders
named after its batch id, replacing them if they exist, so a micro-batch that is
replayed after a stop (Spark replays the last uncommitted batch from the
checkpoint) rewrites exactly what it wrote before: no row is lost or doubled.
"""

from shopstar.streaming.jobs import (
    customer_changes_stream_merge,
    run_changes_stream,
    run_sales_stream,
    sales_stream_ingest,
    stream_customer_summary,
    stream_monthly_kpis,
)

__all__ = [
    "customer_changes_stream_merge",
    "run_changes_stream",
    "run_sales_stream",
    "sales_stream_ingest",
    "stream_customer_summary",
    "stream_monthly_kpis",
]
