"""Reading and writing tables: Parquet lake tables, CSV dialects, catalog tables, JDBC."""
