"""Reading raw tables with declared schemas, and writing warehouse outputs."""

from shopstar.sources.tables import RAW_SCHEMAS, RAW_TABLES, load_raw_tables, read_table
from shopstar.sources.sinks import (
    create_extract,
    open_source,
    output_root,
    write_partitioned,
    write_quality_report,
    write_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "create_extract",
    "load_raw_tables",
    "open_source",
    "output_root",
    "read_table",
    "write_partitioned",
    "write_quality_report",
    "write_table",
]
