"""Reading the raw inputs, storing tables, and writing the CSV export."""

from pricewise.sources.raw import read_raw_table, read_raw_tables, SchemaMismatch
from pricewise.sources.store import TableStore, storage_root
from pricewise.sources.export import write_csv, read_csv

__all__ = [
    "read_raw_table", "read_raw_tables", "SchemaMismatch", "TableStore", "storage_root",
    "write_csv", "read_csv",
]
