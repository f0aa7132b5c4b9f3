"""logtide: a Spark-native pipeline for HTTP access logs.

Raw log lines from several services arrive on message topics. logtide parses
them into records, carries them between topics as bare Avro datums, validates
and types them, loads them into a date-partitioned point table, and answers
traffic questions over the result, in batch and with Structured Streaming.
Every step is a ``DataFrame -> DataFrame`` function, so the same code serves
bounded replays and live streams.
"""

__version__ = "0.1.0"
