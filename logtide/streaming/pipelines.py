"""The ingest pipeline: raw lines -> encoded records -> points.

Each stage is a batch function of a DataFrame of messages, used unchanged by
bounded runs and by ``foreachBatch`` of a stream:

* ``transcode``: parse each raw line, encode the seven strings as a bare
  Avro datum on ``<topic>_avro``; null and unparsable payloads are rejects.
* ``load``: decode and type encoded messages into points; undecodable and
  untypable records are rejects.
* ``ingest``: both at once (the datum need not be materialised, since
  decoding it gives back exactly the parsed strings).

Streams read topic folders (or Kafka), drop copies of messages that their
tables already hold, and write through replay-safe sinks; every query has its
own checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import utc_date
from logtide.operators.offsets import encoded_topic
from logtide.operators.parse import parse_messages
from logtide.operators.validate import raw_reject_reason, with_types
from logtide.operators.wire import classify_encoded, encoded_value, service_of
from logtide.schema import MEASUREMENT, POINT_COLUMNS, REJECT_COLUMNS
from logtide.streaming.sinks import batch_time, overwrite_partitions, unseen_messages


def _fail_on(reason: F.Column) -> F.Column:
    return F.when(
        reason.isNotNull(),
        F.raise_error(F.concat(F.lit("rejected message: "), reason)),
    )


def _shared(df: DataFrame, held: list | None) -> DataFrame:
    """Persist a classified batch that feeds two outputs, so it is parsed once
    and the split filters are not copied into the parse; the caller releases
    what ``held`` collects after writing."""
    if held is None:
        return df
    df = df.persist()
    held.append(df)
    return df


def release(held: list) -> None:
    for df in held:
        df.unpersist()
    held.clear()


def transcode(messages: DataFrame, on_error: str = "quarantine", held: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(encoded, rejects) of raw messages (already one row per key).

    encoded: topic + '_avro', partition, offset, value (the datum).
    rejects: topic, partition, offset, value, reject_reason ('null_payload'
    or 'no_match'). With ``on_error='fail'`` the first reject stops the job."""
    parsed = parse_messages(messages)
    reason = F.when(F.col("value").isNull(), "null_payload").when(~F.col("matched"), "no_match")
    parsed = parsed.withColumn("reject_reason", reason)
    if on_error == "fail":
        parsed = parsed.withColumn("reject_reason", F.coalesce(_fail_on(F.col("reject_reason")), F.col("reject_reason")))
    parsed = _shared(parsed, held)
    encoded = parsed.filter(F.col("reject_reason").isNull()).select(
        encoded_topic(F.col("topic")).alias("topic"), "partition", "offset", encoded_value().alias("value")
    )
    rejects = parsed.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return encoded, rejects


def _points(df: DataFrame, time, batch_id, service: F.Column, topic: F.Column) -> DataFrame:
    t = F.lit(time).cast("timestamp")
    return df.select(
        F.lit(MEASUREMENT).alias("measurement"),
        t.alias("time"),
        "ip",
        F.col("event_ns").alias("timestamp"),
        "method", "url", "http_version", "status",
        F.col("byte_value").alias("byte"),
        service.alias("service"),
        "event_time",
        topic.alias("topic"),
        "partition", "offset",
        utc_date(t).alias("date"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )


def load(messages: DataFrame, time, batch_id: int, held: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(points, rejects) of encoded messages (already one row per key)."""
    classified = _shared(classify_encoded(messages), held)
    points = _points(
        classified.filter(F.col("reject_reason").isNull()), time, batch_id, service_of("topic"), F.col("topic")
    )
    rejects = classified.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return points, rejects


def ingest(messages: DataFrame, time, batch_id: int, held: list | None = None) -> tuple[DataFrame, DataFrame]:
    """(points, rejects) of raw messages, parse to point in one pass."""
    classified = with_types(parse_messages(messages)).withColumn("reject_reason", raw_reject_reason())
    classified = _shared(classified, held)
    points = _points(
        classified.filter(F.col("reject_reason").isNull()), time, batch_id, F.col("topic"), encoded_topic(F.col("topic"))
    )
    rejects = classified.filter(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)
    return points, rejects


def write_transcoded(encoded: DataFrame, rejects: DataFrame, out_path: str, reject_path: str, batch_id: int) -> None:
    """Write one batch's encoded rows (by topic) and rejects, replay-safe."""
    overwrite_partitions(
        encoded.withColumn("timestamp", F.current_timestamp()).withColumn("timestamp_type", F.lit(0))
        .withColumn("key", F.lit(None).cast("binary")).withColumn("batch_id", F.lit(batch_id).cast("bigint")),
        out_path, ["topic", "batch_id"],
    )
    overwrite_partitions(rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")), reject_path, ["batch_id"])


def write_loaded(points: DataFrame, rejects: DataFrame, points_path: str, reject_path: str, batch_id: int) -> None:
    """Write one batch's points (by date and batch_id) and rejects."""
    overwrite_partitions(points.select(*POINT_COLUMNS), points_path, ["date", "batch_id"])
    overwrite_partitions(rejects.withColumn("batch_id", F.lit(batch_id).cast("bigint")), reject_path, ["batch_id"])


def start_transcode(
    messages: DataFrame,
    out_path: str,
    reject_path: str,
    checkpoint: str,
    name: str = "transcode",
    on_error: str = "quarantine",
    available_now: bool = True,
):
    """Start the transcode stream from a streaming DataFrame of raw messages."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        held: list = []
        encoded, rejects = transcode(unseen_messages(batch, [out_path, reject_path], batch_id), on_error, held)
        write_transcoded(encoded, rejects, out_path, reject_path, batch_id)
        release(held)

    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_load(
    messages: DataFrame,
    points_path: str,
    reject_path: str,
    checkpoint: str,
    name: str = "load",
    available_now: bool = True,
    raw: bool = False,
):
    """Start the load stream from encoded messages (or raw ones when ``raw``,
    which fuses transcode and load)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        time = batch_time(spark, points_path, batch_id)
        held: list = []
        fresh = unseen_messages(batch, [points_path, reject_path], batch_id)
        points, rejects = (ingest if raw else load)(fresh, time, batch_id, held)
        write_loaded(points, rejects, points_path, reject_path, batch_id)
        release(held)

    writer = messages.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_bounded(spark: SparkSession, start, *args, **kwargs) -> None:
    """Run a stream over everything available now and wait for it."""
    query = start(*args, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def folder(root: str, name: str) -> str:
    return os.path.join(root, name)
