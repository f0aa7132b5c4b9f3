"""Replay-safe table writes for micro-batches.

Every micro-batch writes into partitions that include its ``batch_id`` with
dynamic partition overwrite, so writing the same batch again replaces what
the first attempt wrote instead of adding to it. The ingestion instant of a
batch is recorded in a small ledger before its data is written, so a retried
batch reuses the instant (and hence the same date partitions).
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.schema import MESSAGE_KEY
from logtide.session import checkpoint_root

# What tells which messages a sink's table holds.
WRITTEN_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("batch_id", T.LongType()),
])
# A file's greatest number of rows.
FILE_ROWS = 1_000_000
LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("time", T.TimestampType())])


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str], rebalance: bool = True) -> None:
    """Write ``df`` replacing only the partitions it touches.

    A rebalance on the partition columns lets adaptive execution give each
    table partition few writers (few files) while splitting a skewed one. As
    narrow rows take few bytes, files also end after ``FILE_ROWS`` rows, so that
    readers can share them out. Without ``rebalance`` no row is shuffled, and each
    task writes a file for every partition that it has rows of; this suits a copy
    of a table, which lies in large files or by these partitions already."""
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", FILE_ROWS)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def batch_time(spark: SparkSession, table_path: str, batch_id: int):
    """The ingestion instant of ``batch_id`` for the table at ``table_path``:
    the recorded one on a retry, else the current instant, recorded now."""
    ledger = os.path.join(table_path, "_batches")
    entry = os.path.join(ledger, f"batch_id={batch_id}")
    rows = read_table_or_empty(spark, entry, T.StructType([T.StructField("time", T.TimestampType())])).collect()
    if rows:
        return rows[0]["time"]
    now = spark.range(1).select(F.current_timestamp().alias("time"))
    now.write.mode("overwrite").parquet(entry)
    return spark.read.parquet(entry).first()["time"]


def unseen_messages(batch: DataFrame, paths: list[str], batch_id: int) -> DataFrame:
    """One row for each message of ``batch`` that no other batch has written to
    the tables at ``paths``.

    Copies of a message can come at any distance, so nothing is forgotten by
    time. Only the offsets that the batch spans are looked up, as plain bounds
    that Parquet files are skipped by. What an earlier attempt at this batch
    wrote doesn't count, since this attempt replaces it."""
    spark = batch.sparkSession
    spans = batch.groupBy("topic", "partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high")).collect()
    distinct = batch.dropDuplicates(MESSAGE_KEY)
    if not spans:
        return distinct
    within = reduce(or_, [
        F.col("topic").isin(*both_names(s["topic"])) & (F.col("partition") == s["partition"]) & F.col("offset").between(s["low"], s["high"])
        for s in spans
    ])
    written = reduce(DataFrame.unionByName, [read_table_or_empty(spark, p, WRITTEN_SCHEMA).select(*WRITTEN_SCHEMA.names) for p in paths]) \
        .where(F.col("batch_id") != batch_id) \
        .where(F.col("offset").between(min(s["low"] for s in spans), max(s["high"] for s in spans)) & within) \
        .select(plain_topic(F.col("topic")).alias("source"), "partition", "offset")
    # An old copy makes the span long, so only keys that the batch has are kept.
    own = distinct.select(plain_topic(F.col("topic")).alias("source"), "partition", "offset")
    written = written.join(own, ["source", "partition", "offset"], "left_semi")
    # Few keys remain. Writing them down keeps the batch's plan free of the
    # tables that the batch is about to write.
    checkpoint_root(spark)
    written = written.checkpoint()
    return distinct.withColumn("source", plain_topic(F.col("topic"))) \
        .join(written, ["source", "partition", "offset"], "left_anti").select(batch.columns)


def plain_topic(topic: F.Column) -> F.Column:
    """The raw topic's name, for itself and for its encoded topic."""
    return F.regexp_replace(topic, "_avro$", "")


def both_names(topic: str) -> list[str]:
    """The names of a raw topic and its encoded topic, given either."""
    plain = topic.removesuffix("_avro")
    return [plain, f"{plain}_avro"]


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table written by these sinks with a fixed schema; a
    table that was never written, or holds no rows yet, reads as empty."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder that the caller made, and tell whether it was there."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
