"""Sources and sinks: landed Parquet tables, headed CSV feeds under declared contracts,
wide day-column files, hand-kept lookups, and CSV extracts."""
from panelkit.sources.feeds import (
    HOSPITAL_DAILY,
    limit_rows,
    read_feed,
    read_lookup,
    read_table,
    read_wide,
    table_path,
    typed,
)
from panelkit.sources.sinks import cut_lineage, run_dir, shared_dir, write_extract, write_table

__all__ = [
    "HOSPITAL_DAILY",
    "cut_lineage",
    "limit_rows",
    "read_feed",
    "read_lookup",
    "read_table",
    "read_wide",
    "run_dir",
    "shared_dir",
    "table_path",
    "typed",
    "write_extract",
    "write_table",
]
