"""Reading, writing and ingesting tables."""

from starforge.sources.sinks import lookup_table, store, write_table
from starforge.sources.tables import SCHEMAS, Tables, read_table, schema_of

__all__ = ["SCHEMAS", "Tables", "lookup_table", "read_table", "schema_of", "store", "write_table"]
