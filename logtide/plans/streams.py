"""Streaming jobs run as bounded replays over the tables folder.

Each job opens the table as a file stream (fixed schema), runs the query
with ``availableNow`` into a new folder under the checkpoint root with its
own named checkpoint, waits, and returns what the sink holds. The same
``start_*`` functions serve live Kafka or topic-folder streams.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators import offsets
from logtide.operators.messages import distinct_messages
from logtide.operators.offsets import encoded_topic, from_committed, next_commits, transcoder_group
from logtide.plans.common import avro_messages, consumer_offsets, raw_messages
from logtide.schema import LOADER_GROUP, MESSAGE_SCHEMA, POINT_COLUMNS, POINT_SCHEMA, REJECT_SCHEMA, SERVICES
from logtide.session import work_folder
from logtide.sources.tables import stream_table
from logtide.sources.topics import scan_messages
from logtide.streaming import live
from logtide.streaming.pipelines import load, release, run_bounded, start_load, start_transcode, transcode, write_loaded, write_transcoded
from logtide.streaming.sinks import batch_time, read_table_or_empty
from logtide.streaming.timings import read_timed_requests, start_timed_requests

KEY = ["topic", "partition", "offset"]


def _stream(spark: SparkSession, tables: str, name: str, topics: list[str] | None = None) -> DataFrame:
    return scan_messages(stream_table(spark, tables, name, MESSAGE_SCHEMA), topics)


TIMING_SCHEMA = "topic string, partition long, offset long, reported_at timestamp, duration_us long"
ENCODED_OUTPUT_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
     T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType())]
)
REJECT_OUTPUT_SCHEMA = T.StructType(REJECT_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def _encoded_output(spark: SparkSession, path: str) -> DataFrame:
    return read_table_or_empty(spark, path, ENCODED_OUTPUT_SCHEMA).select(*KEY, "value")


def transcode_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw topics streamed into per-service encoded topics; rejects quarantined."""
    root = work_folder(spark, "transcode")
    out, rejects, ck = (os.path.join(root, p) for p in ("topics", "rejects", "checkpoint"))
    run_bounded(spark, start_transcode, _stream(spark, tables, "raw_messages"), out, rejects, ck, name="transcode")
    return _encoded_output(spark, out)


def load_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded topics streamed into the point table; rejects kept."""
    root = work_folder(spark, "load")
    pts, rejects, ck = (os.path.join(root, p) for p in ("points", "rejects", "checkpoint"))
    run_bounded(spark, start_load, _stream(spark, tables, "avro_messages"), pts, rejects, ck, name="load")
    return read_table_or_empty(spark, pts, POINT_SCHEMA).select(*POINT_COLUMNS)


def ingest_end_to_end_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw topics carried to points in one streaming job."""
    root = work_folder(spark, "ingest")
    pts, rejects, ck = (os.path.join(root, p) for p in ("points", "rejects", "checkpoint"))
    run_bounded(spark, start_load, _stream(spark, tables, "raw_messages"), pts, rejects, ck, name="ingest", raw=True)
    return read_table_or_empty(spark, pts, POINT_SCHEMA).select(*POINT_COLUMNS)


def resume_transcode_job(spark: SparkSession, tables: str) -> DataFrame:
    """Transcode only raw messages at or after each partition's committed
    position, then commit the new positions."""
    root = work_folder(spark, "resume-transcode")
    raw = raw_messages(spark, tables)
    todo = distinct_messages(from_committed(raw, consumer_offsets(spark, tables), transcoder_group(F.col("topic"))))
    held: list = []
    encoded, rejects = transcode(todo, held=held)
    out, rej = os.path.join(root, "topics"), os.path.join(root, "rejects")
    write_transcoded(encoded, rejects, out, rej, 0)
    release(held)
    done = read_table_or_empty(spark, out, ENCODED_OUTPUT_SCHEMA).select(
        F.regexp_replace("topic", "_avro$", "").alias("topic"), "partition", "offset"
    ).unionByName(read_table_or_empty(spark, rej, REJECT_OUTPUT_SCHEMA).select("topic", "partition", "offset"))
    now = spark.range(1).select(F.current_timestamp()).first()[0]
    next_commits(done, transcoder_group(F.col("topic")), now).write.mode("append").parquet(os.path.join(root, "commits"))
    return _encoded_output(spark, out)


def resume_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """Load only encoded messages at or after the loader's committed
    positions, write points and rejects, then commit."""
    root = work_folder(spark, "resume-load")
    todo = distinct_messages(from_committed(avro_messages(spark, tables), consumer_offsets(spark, tables), F.lit(LOADER_GROUP)))
    pts, rej = os.path.join(root, "points"), os.path.join(root, "rejects")
    time = batch_time(spark, pts, 0)
    held: list = []
    points, rejects = load(todo, time, 0, held)
    write_loaded(points, rejects, pts, rej, 0)
    release(held)
    done = read_table_or_empty(spark, pts, POINT_SCHEMA).select("topic", "partition", "offset").unionByName(
        read_table_or_empty(spark, rej, REJECT_OUTPUT_SCHEMA).select("topic", "partition", "offset")
    )
    next_commits(done, F.lit(LOADER_GROUP), time).write.mode("append").parquet(os.path.join(root, "commits"))
    return read_table_or_empty(spark, pts, POINT_SCHEMA).select(*POINT_COLUMNS)


def route_services_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each service's raw topic transcoded by its own query (own checkpoint,
    can fail alone) into its own encoded topic; per-route counts."""
    root = work_folder(spark, "routes")
    places = {service: os.path.join(root, service) for service in SERVICES}
    running = {
        service: start_transcode(_stream(spark, tables, "raw_messages", [service]), f"{base}/topics", f"{base}/rejects",
                                 f"{base}/checkpoint", name=f"transcode-{service}")
        for service, base in places.items()
    }
    wait_for_all(running)
    sources = distinct_messages(raw_messages(spark, tables)).groupBy("topic").agg(F.count("*").alias("messages"))
    counts = [
        read_table_or_empty(spark, f"{base}/{kind}", schema).agg(F.count("*").alias("n"))
        .select(F.lit(service).alias("source_topic"), F.lit(column).alias("part"), "n")
        for service, base in places.items()
        for kind, schema, column in (("topics", ENCODED_OUTPUT_SCHEMA, "encoded"), ("rejects", REJECT_OUTPUT_SCHEMA, "rejected"))
    ]
    written = reduce(DataFrame.unionByName, counts).groupBy("source_topic").pivot("part", ["encoded", "rejected"]).agg(F.sum("n"))
    return written.join(sources.withColumnRenamed("topic", "source_topic"), "source_topic", "left").select(
        "source_topic", F.concat("source_topic", F.lit("_avro")).alias("target_topic"),
        F.coalesce("messages", F.lit(0).cast("bigint")).alias("messages"), "encoded", "rejected",
    )


def wait_for_all(running: dict) -> None:
    """Wait for every named query; only then report those that failed."""
    failed = {}
    for name, query in running.items():
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            failed[name] = error
    if failed:
        raise RuntimeError(f"routes failed: {failed}")


def timed_requests_stream_job(spark: SparkSession, tables: str, wait: str = "10 minutes") -> DataFrame:
    """Requests and their response times, read as two streams."""
    root = work_folder(spark, "timed-requests")
    timings = stream_table(spark, tables, "request_timings", TIMING_SCHEMA)
    start_timed_requests(_stream(spark, tables, "raw_messages"), timings, root, wait).awaitTermination()
    return read_timed_requests(spark, root)


def _run_windows(spark: SparkSession, tables: str, name: str, build, key_names, value_names, extra=None):
    """Run an append-mode windowed aggregation over the raw stream; return
    (closed windows, still-open windows) as DataFrames of the same columns."""
    root = work_folder(spark, name)
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    requests = live.stream_requests(_stream(spark, tables, "raw_messages"), extra=extra)
    agg = build(requests)
    q = (
        agg.writeStream.queryName(name).outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    closed = read_table_or_empty(spark, out, agg.schema)
    still_open = live.open_windows(spark, ck, key_names, value_names)
    return closed, still_open


def windowed_counts_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-service requests, bytes and errors in one-minute event windows."""
    closed, still_open = _run_windows(
        spark, tables, "windowed-counts", live.windowed_counts, ["service", "window"], ["requests", "bytes", "errors"]
    )
    cols = ["service", F.col("window.start").alias("window_start"), "requests", "bytes", "errors"]
    return closed.select(*cols).unionByName(still_open.select(*cols))


def sliding_rates_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per-service request rates over five-minute windows sliding by a minute."""
    closed, still_open = _run_windows(
        spark, tables, "sliding-rates", live.sliding_counts, ["service", "window"], ["requests"]
    )
    cols = ["service", F.col("window.start").alias("window_start"), "requests", (F.col("requests") / 300.0).alias("rate_per_second")]
    return closed.select(*cols).unionByName(still_open.select(*cols))


def error_alerts_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Append-only alerts for minutes with many, and mostly, server errors."""
    closed, still_open = _run_windows(
        spark, tables, "error-alerts", lambda requests: live.alerts(live.error_windows(requests)), ["service", "window"], ["requests", "server_errors"]
    )
    return closed.unionByName(live.alerts(still_open))


def sessions_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Client sessions with a thirty-minute gap, emitted once each closes."""
    root = work_folder(spark, "sessions")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    requests = live.stream_requests(_stream(spark, tables, "raw_messages"))
    q = (
        live.sessions(requests).writeStream.queryName("sessions").outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    cols = ["ip", F.col("session.start").alias("session_start"), "session_end", "requests"]
    closed = spark.read.parquet(out).select(*cols)
    state = spark.read.format("statestore").load(ck)
    return closed.unionByName(_open_sessions(state))


def _open_sessions(state: DataFrame) -> DataFrame:
    value = state.schema["value"].dataType
    names = value.fieldNames()
    # Session state rows carry the grouping key, the session window and the
    # aggregation buffers (count, then max) in their value.
    v = F.col("value")
    return state.select(
        v[names[0]].alias("ip"), v[names[1]]["start"].alias("session_start"),
        v[names[3]].alias("session_end"), v[names[2]].alias("requests"),
    )


def dedup_payloads_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw messages with replayed copies removed, state bounded by a one-hour
    watermark on broker time."""
    root = work_folder(spark, "dedup")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    stream = _stream(spark, tables, "raw_messages").select(*KEY, "broker_time", "value")
    deduped = stream.withWatermark("broker_time", "1 hour").dropDuplicatesWithinWatermark(KEY)
    q = (
        deduped.writeStream.queryName("dedup").outputMode("append").format("parquet")
        .option("path", out).option("checkpointLocation", ck).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select(*KEY, "broker_time", "value")


def live_service_totals_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Running per-service totals in complete mode, replaced per micro-batch."""
    root = work_folder(spark, "totals")
    out, ck = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    raw = _stream(spark, tables, "raw_messages")
    requests = live.stream_requests(raw, watermark=None)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    q = (
        live.service_totals(requests).writeStream.queryName("totals").outputMode("complete")
        .option("checkpointLocation", ck).foreachBatch(replace).trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(out).select("service", "requests", "bytes", "errors")


def late_drop_audit_stream_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per service and hour, requests a two-hour watermark would drop."""
    from logtide.operators.validate import accepted_requests

    requests = accepted_requests(raw_messages(spark, tables), extra=["broker_time"], columns=["service", "event_time"])
    return live.late_drops(requests)
