"""Readers and writers at the edges: Parquet tables, the topic (Kafka or files), JDBC."""
