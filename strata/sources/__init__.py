"""Landing-folder readers (batch, incremental, by path) and table registration."""
from strata.sources.files import (
    all_text,
    file_inventory,
    file_listing,
    infer_schema,
    misfits,
    read_csv,
    read_files,
    schema_table,
    stored_schema,
    stream_files,
)

__all__ = [
    "all_text",
    "file_inventory",
    "file_listing",
    "infer_schema",
    "misfits",
    "read_csv",
    "read_files",
    "schema_table",
    "stored_schema",
    "stream_files",
]
