"""Jobs over topics, consumer commits and the point table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import epoch_ns_to_timestamp, floor_timestamp, instant, utc_date
from logtide.operators import offsets, points
from logtide.operators.messages import count_copies, distinct_messages
from logtide.operators.validate import accepted_requests, classify_raw
from logtide.operators.wire import classify_encoded
from logtide.plans.common import avro_messages, consumer_offsets, raw_messages, stored_points
from logtide.schema import LOADER_GROUP, POINT_COLUMNS, POINT_SCHEMA, SERVICES
from logtide.session import work_folder
from logtide.sources.topics import append_topic_folder, assign_offsets, read_topic_files
from logtide.streaming.pipelines import load
from logtide.streaming.sinks import overwrite_partitions
from logtide.streaming.versions import VersionedPoints

KEY = ["topic", "partition", "offset"]


def _days(n: int):
    return F.make_dt_interval(F.lit(n))


DEFAULT_AS_OF = "2026-03-09T00:00:00Z"
TOPIC_PARTITIONS = 3


def raw_topic_scan_job(spark: SparkSession, tables: str, topics: list[str] = SERVICES) -> DataFrame:
    """The services' raw messages with the fixed message columns (broker_time
    renamed), from the earliest on. ``follow_topic_files`` starts at the latest."""
    return raw_messages(spark, tables).filter(F.col("topic").isin(topics))


def encoded_topic_scan_job(spark: SparkSession, tables: str, start: str = "earliest") -> DataFrame:
    """Encoded topic messages from the earliest retained offset, or from the
    loader group's committed positions."""
    df = avro_messages(spark, tables)
    if start == "earliest":
        return df
    if start != "committed":
        raise ValueError("start must be 'earliest' or 'committed'")
    return offsets.from_committed(df, consumer_offsets(spark, tables), F.lit(LOADER_GROUP))


def committed_offsets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each consumer group's current position per topic partition."""
    return offsets.committed_offsets(consumer_offsets(spark, tables))


def consumer_lag_job(spark: SparkSession, tables: str) -> DataFrame:
    """How far each group trails the end of each partition it reads."""
    return offsets.consumer_lag(raw_messages(spark, tables), avro_messages(spark, tables), consumer_offsets(spark, tables))


def dedupe_replayed_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    """One row per raw message with the number of replayed copies."""
    return count_copies(raw_messages(spark, tables))


def partition_offset_gaps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Missing offset ranges inside every topic partition of both tables."""
    keys = raw_messages(spark, tables).select(*KEY).unionByName(avro_messages(spark, tables).select(*KEY))
    return offsets.offset_gaps(keys)


def producer_retry_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Payloads sent more than once at different offsets of a topic."""
    return offsets.retry_duplicates(raw_messages(spark, tables))


def message_retention_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Raw messages inside the one-day topic retention as of ``as_of``."""
    df = raw_messages(spark, tables)
    return points.retain_since(df, "broker_time", instant(as_of) - _days(1)).select(*KEY, "broker_time", "value")


def point_retention_job(spark: SparkSession, tables: str, as_of: str = "2026-03-03T00:00:00Z") -> DataFrame:
    """Stored points inside the one-week retention as of ``as_of``."""
    return points.retain_since(stored_points(spark, tables), "time", instant(as_of) - _days(7))


def latest_points_job(spark: SparkSession, tables: str) -> DataFrame:
    """One stored point per message key, the last one written."""
    return points.latest_points(stored_points(spark, tables))


def render_timestamps_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored event times rendered in both producer styles."""
    return points.render_timestamps(stored_points(spark, tables))


def render_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored points rendered back into access-log lines."""
    return points.render_lines(stored_points(spark, tables))


def reload_points_upsert_job(spark: SparkSession, tables: str, now: str = DEFAULT_AS_OF, batch_id: int = 0) -> DataFrame:
    """The point table after merging freshly loaded points by message key. It is
    copied first; the merge then writes only the dates that it changes."""
    stored, table = stored_points(spark, tables), VersionedPoints(spark, work_folder(spark, "points"))
    table.replace(stored, stored.select("date").distinct(), rebalance=False)
    fresh, _ = load(distinct_messages(avro_messages(spark, tables)), _literal_time(spark, now), batch_id)
    table.merge(fresh)
    return table.read()


def _literal_time(spark: SparkSession, text: str):
    return spark.range(1).select(instant(text).alias("t")).first()["t"]


def point_sink_job(spark: SparkSession, tables: str) -> DataFrame:
    """Point batches written twice to a date/batch-partitioned folder; the
    second write replaces the first, so the folder holds each row once."""
    batches = stored_points(spark, tables).filter(F.col("batch_id").isNotNull())
    out = work_folder(spark, "point-sink")
    for _ in range(2):
        overwrite_partitions(batches.select(*POINT_COLUMNS), out, ["date", "batch_id"])
    return spark.read.schema(POINT_SCHEMA).parquet(out).select(*POINT_COLUMNS)


def topic_sink_job(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded records appended to a fresh topic folder with dense offsets,
    then scanned back."""
    records = avro_messages(spark, tables).filter(F.col("value").isNotNull()).select(*KEY, "value")
    out = work_folder(spark, "topics")
    append_topic_folder(assign_offsets(records, TOPIC_PARTITIONS, by=["partition", "offset"]), out)
    return read_topic_files(spark, out).select(*KEY, "value")


def publish_topics_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stored points published to the raw service topics as log lines."""
    pts = stored_points(spark, tables).filter(F.col("service").isNotNull())
    records = pts.select(F.col("service").alias("topic"), F.encode(points.render_line(), "UTF-8").alias("value"), "time", "offset")
    out = work_folder(spark, "topics")
    append_topic_folder(assign_offsets(records, TOPIC_PARTITIONS, by=["value", "time", "offset"]), out)
    return read_topic_files(spark, out).select(*KEY, "value")


def reject_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages per topic, broker hour and reason, with their share."""
    raw = classify_raw(raw_messages(spark, tables)).select(*KEY, "broker_time", "reject_reason")
    enc = classify_encoded(distinct_messages(avro_messages(spark, tables).select(*KEY, "broker_time", "value")))
    enc = enc.select(*KEY, "broker_time", "reject_reason")
    all_msgs = distinct_messages(raw).unionByName(enc)
    counts = all_msgs.groupBy("topic", floor_timestamp(F.col("broker_time"), 3600).alias("hour"), "reject_reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
    from pyspark.sql import Window

    total = F.sum("messages").over(Window.partitionBy("topic", "hour"))
    return counts.withColumn("share", F.col("messages") / total).filter(F.col("reject_reason").isNotNull())


def client_first_last_seen_job(spark: SparkSession, tables: str) -> DataFrame:
    """Client dimension merged from stored points and this week's requests,
    written to a new folder and read back."""
    stored = stored_points(spark, tables).select(
        "ip", epoch_ns_to_timestamp(F.col("timestamp")).alias("seen"), F.lit(1).alias("s"), F.lit(0).alias("n")
    )
    fresh = accepted_requests(raw_messages(spark, tables), columns=["ip", "event_time"]).select(
        "ip", F.col("event_time").alias("seen"), F.lit(0).alias("s"), F.lit(1).alias("n")
    )
    clients = stored.unionByName(fresh).groupBy("ip").agg(
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"),
        F.sum("s").cast("bigint").alias("stored_requests"), F.sum("n").cast("bigint").alias("new_requests"),
    ).withColumn("is_new", F.col("stored_requests") == 0)
    out = work_folder(spark, "clients")
    clients.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def new_clients_daily_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clients first seen each day that the point table never saw."""
    known = stored_points(spark, tables).select("ip").distinct()
    req = accepted_requests(raw_messages(spark, tables), columns=["ip", "event_time"])
    # Collapse requests to one row per client first (partial aggregation
    # absorbs a hot client), then drop the known clients.
    per_ip = req.groupBy("ip").agg(F.min("event_time").alias("first"), F.count(F.lit(1)).alias("n"))
    per_ip = per_ip.join(known, "ip", "left_anti")
    return per_ip.groupBy(utc_date(F.col("first")).alias("first_day")).agg(
        F.count(F.lit(1)).alias("new_clients"), F.sum("n").cast("bigint").alias("new_client_requests")
    )


def load_reconciliation_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per encoded partition: accepted messages vs stored points."""
    fields = ["ip", "timestamp", "method", "url", "http_version", "status", "byte"]
    enc = distinct_messages(avro_messages(spark, tables).select(*KEY, "value"))
    lowest = enc.groupBy("topic", "partition").agg(F.min("offset").alias("__lowest"))
    classified = classify_encoded(enc).filter(F.col("reject_reason").isNull())
    msgs = classified.select(
        *KEY, F.struct(
            "ip", F.col("event_ns").alias("timestamp"), "method", "url", "http_version", "status",
            F.col("byte_value").alias("byte"),
        ).alias("m")
    )
    pts = points.latest_points(stored_points(spark, tables)).select(*KEY, F.struct(*fields).alias("p"))
    both = msgs.join(pts, KEY, "full_outer").join(lowest, ["topic", "partition"], "left")
    return both.groupBy("topic", "partition").agg(
        F.count("m").alias("accepted"),
        F.count("p").alias("stored"),
        F.count(F.when(F.col("m").isNotNull() & F.col("p").isNotNull(), 1)).alias("loaded"),
        F.count(F.when(F.col("m").isNotNull() & F.col("p").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("m").isNotNull() & F.col("p").isNotNull() & ~F.col("m").eqNullSafe(F.col("p")), 1)).alias("differing"),
        F.count(F.when(F.col("p").isNotNull() & (F.col("__lowest").isNull() | (F.col("offset") < F.col("__lowest"))), 1)).alias("expired"),
    )
