"""Reading and writing the retail tables."""

from shopledger.sources.tables import (LINE_COLUMNS, catalog_listings, read_table, retail_lines,
                                       store_geography, table_path)

__all__ = ["LINE_COLUMNS", "catalog_listings", "read_table", "retail_lines", "store_geography",
           "table_path"]
