"""Requests joined with response times that arrive on a stream of their own.

Either stream may be ahead, by any time. So both are one stream of facts about
messages, and the state has what is known of each message: its request, and the
response times reported for it. A request is given out as soon as it is there,
without a response time if need be, and again when a better one is known. The
last version counts, so the result doesn't depend on how the facts came."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.operators.parse import parse_messages
from logtide.operators.validate import raw_reject_code, with_types
from logtide.schema import MESSAGE_KEY
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty

REQUEST = "struct<code:int,broker_time:timestamp,event_time:timestamp,url:string,status:string>"
TIMING = "struct<reported_at:timestamp,duration_us:bigint>"
TIMED = "topic string, partition int, offset long, service string, event_time timestamp, url string, status string, duration_us long"


def timed_requests(messages: DataFrame, timings: DataFrame, wait: str = "10 minutes") -> DataFrame:
    """The requests in both streams' groups, one row for each accepted message.

    ``messages`` are raw ones and ``timings`` (topic, partition, offset,
    reported_at, duration_us). A response time counts if it was reported within
    ``wait`` of the broker time. Of several the last one counts, of equally late
    ones the longest. Null and negative ones, repeats, and response times of
    messages that never come change nothing."""
    parsed = with_types(parse_messages(messages)).withColumn("code", raw_reject_code())
    request = F.struct("code", "broker_time", "event_time", "url", "status").cast(REQUEST)
    requests = parsed.select(*MESSAGE_KEY, request.alias("request"), F.lit(None).cast(TIMING).alias("timing"))
    reports = timings.where("duration_us >= 0").select(
        "topic", F.col("partition").cast("int"), "offset", F.lit(None).cast(REQUEST).alias("request"), F.struct("reported_at", "duration_us").cast(TIMING).alias("timing"))
    known = requests.unionByName(reports).groupBy(*MESSAGE_KEY).agg(F.max("request").alias("request"), F.collect_set("timing").alias("timings"))
    begin = F.col("request.broker_time")
    due = F.array_max(F.filter("timings", lambda t: t["reported_at"].between(begin, begin + F.expr(f"INTERVAL {wait}"))))
    # Rejected messages go only here: a filter further down would copy the parser into itself.
    return known.where("request.code = 0").select(
        *MESSAGE_KEY, F.col("topic").alias("service"), "request.event_time", "request.url", "request.status", due["duration_us"].alias("duration_us"))


def start_timed_requests(messages: DataFrame, timings: DataFrame, folder: str, wait: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Keep the timed requests in ``folder`` up to date. The state has a row for
    each message, and lives as long as the checkpoint there."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{folder}/versions", ["batch_id"])

    writer = timed_requests(messages, timings, wait).writeStream.queryName("timed-requests").outputMode("update") \
        .option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each_batch)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_timed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The last version of every request."""
    versions = read_table_or_empty(spark, f"{folder}/versions", f"{TIMED}, batch_id long")
    own = [c for c in versions.columns if c not in (*MESSAGE_KEY, "batch_id")]
    return versions.groupBy(*MESSAGE_KEY).agg(F.max_by(F.struct(*own), "batch_id").alias("last")).select(*MESSAGE_KEY, "last.*")
