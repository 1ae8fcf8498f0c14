"""Sources and sinks: declared schemas, enforced reads, Parquet and CSV writers."""

from shoplens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from shoplens.sources.sinks import (
    ensure_checkpoint_dir,
    materialize,
    new_run_dir,
    publish,
    published,
    read_back,
    storage_root,
    write_csv,
    write_parquet,
    write_tables,
)
from shoplens.sources.tables import Catalog, SchemaMismatch, enforce_schema, load_tables, read_table, table_path

__all__ = [
    "RAW_SCHEMAS", "RAW_TABLES", "Catalog", "SchemaMismatch", "enforce_schema", "load_tables",
    "read_table", "table_path", "ensure_checkpoint_dir", "new_run_dir", "read_back",
    "storage_root", "write_csv", "write_parquet", "materialize", "write_tables", "publish", "published",
]
