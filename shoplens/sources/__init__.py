"""Reading raw shop tables and lookups, and writing model outputs."""

from shoplens.sources.readers import load_lookup, read_source, read_sources, validate_source_schemas
from shoplens.sources.schemas import SOURCE_SCHEMAS
from shoplens.sources.writers import partitioned_write, run_folder, storage_root

__all__ = [
    "SOURCE_SCHEMAS",
    "load_lookup",
    "partitioned_write",
    "read_source",
    "read_sources",
    "run_folder",
    "storage_root",
    "validate_source_schemas",
]
