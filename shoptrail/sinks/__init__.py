"""Output sinks: Parquet tables, keyed stores, relational databases and the console."""
