"""Reading the shop's raw tables with declared schemas."""

from salewatch.sources.tables import SCHEMAS, TABLE_NAMES, SchemaMismatch, ShopTables, read_table

__all__ = ["SCHEMAS", "TABLE_NAMES", "SchemaMismatch", "ShopTables", "read_table"]
