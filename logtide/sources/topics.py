"""Topic scans and topic sinks.

A topic is read either from Kafka (``format("kafka")``, when the connector is
on the classpath) or from a *topic folder*: Parquet files with the message
columns, partitioned by ``topic``. Both backends return the same fixed
columns, with the broker timestamp renamed to ``broker_time`` so it cannot
collide with the log record's own ``timestamp`` field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.schema import MESSAGE_SCHEMA

# Up to so many files are told apart by a condition, more by a join.
NAMED_FILES = 10_000

SCAN_COLUMNS = ["topic", "partition", "offset", "broker_time", "key", "value"]


def scan_messages(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Fixed message columns of a topic table: topic, partition, offset,
    broker_time, key, value (timestamp_type dropped), optionally restricted to
    some topics. The topic filter reaches the Parquet scan (and prunes topic
    directories of a topic folder)."""
    df = messages
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    return df.select(
        F.col("topic").cast("string"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.col("timestamp").cast("timestamp").alias("broker_time"),
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
    )


def read_topic_files(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    stream: bool = False,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read topic messages stored as Parquet (a table file, or a folder
    partitioned by topic), as a bounded batch or as a file stream. The schema
    is fixed, never inferred, so batch and stream readers agree."""
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return scan_messages(reader.parquet(path), topics)


def follow_topic_files(spark: SparkSession, path: str, start: str, topics: list[str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages that reach a topic folder from now on, as a Kafka
    stream does that starts at the latest offset.

    The files that are there at the first call are noted in the folder ``start``
    and passed over; later calls with the same ``start`` go on from the same
    point. Like the stream's checkpoint, it must outlive the stream."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(start, "_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        present = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(F.col("_metadata.file_path").alias("file"))
        present.distinct().write.mode("overwrite").parquet(start)
    present = spark.read.schema("file string").parquet(start)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(path)
    if present.count() <= NAMED_FILES:  # as a condition on names, it keeps files from being opened
        fresh = stream.where(~F.col("_metadata.file_path").isin([row.file for row in present.collect()]))
    else:
        fresh = stream.withColumn("file", F.col("_metadata.file_path")).join(present, "file", "left_anti")
    return scan_messages(fresh, topics)


def kafka_source(bootstrap_servers: str, topics: list[str], start: str, **options: str) -> dict[str, str]:
    """Options of a Kafka source: ``start`` is 'earliest', 'latest' or Kafka's JSON form."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics), "startingOffsets": start, **options}


def read_kafka_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    stream: bool = True,
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics (needs the spark-sql-kafka connector).

    ``starting_offsets`` is 'earliest', 'latest' or Kafka's JSON form; other
    options pass through (prefix consumer settings with ``kafka.``)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**kafka_source(bootstrap_servers, topics, starting_offsets, **options)).load()
    return scan_messages(df.withColumnRenamed("timestampType", "timestamp_type"))


def write_kafka(df: DataFrame, bootstrap_servers: str, **options: str) -> None:
    """Append (topic, value) rows to Kafka; no key is set."""
    (
        df.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(**options)
        .save()
    )


def assign_offsets(records: DataFrame, partitions: int, base: DataFrame | None = None, by: list[str] | None = None,
                   largest: int = 1 << 16) -> DataFrame:
    """Give (topic, value) rows a partition and a dense offset per
    (topic, partition), continuing after the offsets already in ``base``.

    The partition is a hash of the columns ``by`` (default: the value), so the
    choice is the same on every run. Columns that tell equal payloads apart, such
    as where they come from, spread them over partitions and tasks. No task
    numbers a whole topic partition: its rows are dealt into buckets of about
    ``largest`` rows, numbered inside each bucket, and shifted by the sizes of
    the earlier buckets. Those sizes, a row for each bucket, are broadcast. Rows
    that are equal in ``by`` are interchangeable, so a retried task gives the
    same messages."""
    by = by or ["value"]
    buckets = 1 + records.count() // (partitions * largest)
    df = records.withColumn("__order", F.xxhash64("topic", *by)).withColumn("__bucket", F.pmod(F.xxhash64(*by, F.lit(1)), F.lit(buckets)))
    df = df.withColumn("partition", F.pmod("__order", F.lit(partitions)).cast("int"))
    local = Window.partitionBy("topic", "partition", "__bucket").orderBy("__order", "value")
    sizes = df.groupBy("topic", "partition", "__bucket").agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy("topic", "partition").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("__shift", F.coalesce(F.sum("__size").over(before), F.lit(0)).cast("bigint"))
    if base is not None:
        ends = base.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("__next"))
        sizes = sizes.join(ends, ["topic", "partition"], "left").withColumn(
            "__shift", F.col("__shift") + F.coalesce(F.col("__next"), F.lit(0)).cast("bigint")
        )
    df = df.withColumn("__local", F.row_number().over(local) - 1)
    df = df.join(F.broadcast(sizes.select("topic", "partition", "__bucket", "__shift")), ["topic", "partition", "__bucket"])
    return df.withColumn("offset", (F.col("__shift") + F.col("__local")).cast("bigint")).drop("__bucket", "__local", "__shift", "__order")


def append_topic_folder(df: DataFrame, path: str, broker_time=None) -> None:
    """Append messages (topic, partition, offset, value) to a topic folder
    partitioned by topic; ``key`` is never written."""
    ts = F.current_timestamp() if broker_time is None else F.lit(broker_time).cast("timestamp")
    (
        df.select(
            F.col("partition").cast("int"),
            F.col("offset").cast("bigint"),
            ts.alias("timestamp"),
            F.lit(0).alias("timestamp_type"),
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary"),
            F.col("topic").cast("string"),
        )
        .write.mode("append")
        .partitionBy("topic")
        .parquet(path)
    )
