"""Readers and writers: the given Parquet tables, topic folders and Kafka."""
