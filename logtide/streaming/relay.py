"""Relay live topics: each new raw line, encoded, to its service's encoded topic.

The relay publishes to a target, which assigns partitions and offsets: a topic
folder, or Kafka. Which source messages it has dealt with is kept beside the
rejects, so copies in later batches and batches that are tried again publish
nothing twice. Kafka has no way to take back what a failed batch sent, so there
a retry can repeat messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.schema import MESSAGE_KEY
from logtide.sources.topics import assign_offsets, write_kafka
from logtide.streaming.pipelines import release, transcode
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty, unseen_messages

#: Publishes records (topic, value, and where they come from) of a numbered batch.
Target = Callable[[DataFrame, int], None]


def folder_target(path: str, partitions: int = 3) -> Target:
    """A topic folder. Offsets go on from batch to batch: the last one that each
    batch gave is noted in the folder, so that no batch reads its messages."""

    def publish(records: DataFrame, batch_id: int) -> None:
        ledger = f"{path}/_ends"
        ends = read_table_or_empty(records.sparkSession, ledger, "topic string, partition int, offset long, batch_id long")
        numbered = assign_offsets(records, partitions, base=ends.where(F.col("batch_id") < batch_id), by=["partition", "offset"]) \
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        message = numbered.select("partition", "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"),
                                  F.lit(None).cast("binary").alias("key"), "value", "topic", "batch_id")
        overwrite_partitions(message, path, ["topic", "batch_id"])
        overwrite_partitions(numbered.groupBy("topic", "partition", "batch_id").agg(F.max("offset").alias("offset")), ledger, ["batch_id"])

    return publish


def kafka_target(bootstrap_servers: str, **options: str) -> Target:
    """The topics of a Kafka cluster (needs the spark-sql-kafka connector)."""
    return lambda records, batch_id: write_kafka(records, bootstrap_servers, **options)


def start_relay(messages: DataFrame, target: Target, folder: str, name: str = "relay", available_now: bool = True) -> StreamingQuery:
    """Start relaying a stream of raw messages. ``folder`` holds the checkpoint,
    the rejects with their reasons, and the keys of published messages; a relay
    started again with the same folder goes on where it stopped."""
    published, rejects = f"{folder}/published", f"{folder}/rejects"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held: list = []
        encoded, rejected = transcode(unseen_messages(batch, [published, rejects], batch_id), held=held)
        number = F.lit(batch_id).cast("long").alias("batch_id")
        target(encoded, batch_id)
        overwrite_partitions(rejected.select("*", number), rejects, ["batch_id"])
        overwrite_partitions(encoded.select(*MESSAGE_KEY, number), published, ["batch_id"])
        release(held)

    writer = messages.writeStream.queryName(name).option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
