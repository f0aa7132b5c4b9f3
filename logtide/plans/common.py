"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.sources.tables import read_table
from logtide.sources.topics import scan_messages


def spread(df: DataFrame) -> DataFrame:
    """Make sure per-row work can use every core.

    A large table arrives in many splits and is left alone; a file with a
    single row group arrives as one split, and parsing it in one task would
    leave the cluster idle, so it is spread round-robin first (no key, no
    skew)."""
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def raw_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The raw topics' messages (topic, partition, offset, broker_time, key, value)."""
    return spread(scan_messages(read_table(spark, tables, "raw_messages")))


def avro_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The encoded topics' messages, same columns as ``raw_messages``."""
    return spread(scan_messages(read_table(spark, tables, "avro_messages")))


def stored_points(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "stored_points")


def consumer_offsets(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "consumer_offsets")


def route_catalog(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "route_catalog")


def client_labels(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "client_labels")
