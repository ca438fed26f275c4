"""Data sources: Parquet directories, catalog tables, file and Kafka streams, and replayed archives."""
