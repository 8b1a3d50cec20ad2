"""Inputs, table writes, keyed upserts and job workspaces."""

from signalyard.sources.tables import (
    append_rows,
    create_table,
    merged_columns,
    overwrite_with_schema_merge,
    read_csv,
    read_input,
    read_table,
    table_exists,
    table_path,
)
from signalyard.sources.upsert import latest_per_key, replace_matching, upsert_latest, upsert_partitions
from signalyard.sources.workspace import checkpoint_root, ensure_checkpoint_dir, new_run_database, new_run_dir

__all__ = [
    "append_rows",
    "checkpoint_root",
    "create_table",
    "ensure_checkpoint_dir",
    "latest_per_key",
    "merged_columns",
    "new_run_database",
    "new_run_dir",
    "overwrite_with_schema_merge",
    "read_csv",
    "read_input",
    "read_table",
    "replace_matching",
    "table_exists",
    "table_path",
    "upsert_latest",
    "upsert_partitions",
]
