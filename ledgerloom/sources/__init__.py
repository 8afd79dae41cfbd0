"""Reading and writing tables: declared schemas, folders of Parquet tables,
catalog names and bindings, foreign catalogs, and staged table writes."""
