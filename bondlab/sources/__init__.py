"""Source readers and sinks."""

from bondlab.sources.schemas import QUOTE_FIELDS, SCHEMAS
from bondlab.sources.tables import (BondTables, SchemaMismatch, read_lookup, read_table,
                                   register_views, validate_schema)
from bondlab.sources.sinks import (export_csv, overwrite_table, replace_partitions,
                                   table_exists, write_report_bundle)

__all__ = ["QUOTE_FIELDS", "SCHEMAS", "BondTables", "SchemaMismatch", "read_lookup", "read_table", "register_views",
           "validate_schema", "export_csv", "overwrite_table", "replace_partitions",
           "table_exists", "write_report_bundle"]
