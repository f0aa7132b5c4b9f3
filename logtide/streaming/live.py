"""Live reports over the raw topics with Structured Streaming.

Requests are parsed and typed as in batch, then deduplicated within a
watermark on event time (copies of a message are identical, so they share
their event time), which bounds both the deduplication state and the window
state. Windowed reports emit in append mode once the watermark closes a
window. A bounded replay ends with some windows still open; ``open_windows``
reads them from the query's state store so the replay's final result is
complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.numbers import is_error, is_server_error
from logtide.operators.validate import classify_raw, typed_columns
from logtide.schema import MESSAGE_KEY

EVENT_WATERMARK = "2 hours"


def stream_requests(messages: DataFrame, watermark: str | None = EVENT_WATERMARK, extra: list[str] | None = None) -> DataFrame:
    """Accepted typed requests of a message stream, one per message key.

    Without a watermark nothing is ever too late, and the state keeps the key of
    every message."""
    classified = classify_raw(messages)
    # Unfolded from one value, so that filters on its fields stay above it and
    # each line is parsed once.
    record = F.struct(*typed_columns(classified), *[F.col(c) for c in (extra or [])], "reject_reason")
    typed = classified.select(F.inline(F.array(record))).filter(F.col("reject_reason").isNull()).drop("reject_reason")
    if watermark is None:
        return typed.dropDuplicates(MESSAGE_KEY)
    return typed.withWatermark("event_time", watermark).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def windowed_counts(requests: DataFrame, length: str = "1 minute") -> DataFrame:
    """Requests, bytes and errors per service and tumbling window."""
    return requests.groupBy("service", F.window("event_time", length).alias("window")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("byte").alias("bytes"),
        F.sum(is_error(F.col("status")).cast("bigint")).alias("errors"),
    )


def sliding_counts(requests: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Requests per service over sliding windows."""
    return requests.groupBy("service", F.window("event_time", length, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("requests")
    )


def error_windows(requests: DataFrame, length: str = "1 minute") -> DataFrame:
    """Requests and server errors per service and tumbling window."""
    return requests.groupBy("service", F.window("event_time", length).alias("window")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(is_server_error(F.col("status")).cast("bigint")).alias("server_errors"),
    )


def alerts(windows: DataFrame, min_errors: int = 5, min_share: float = 0.2) -> DataFrame:
    """Windows whose server errors are both numerous and a large share."""
    share = F.col("server_errors") / F.col("requests")
    return windows.filter((F.col("server_errors") >= min_errors) & (share >= min_share)).select(
        "service", F.col("window.start").alias("window_start"), "requests", "server_errors", share.alias("error_share")
    )


# Spark joins two session windows that touch, so requests exactly one gap
# apart would merge; a gap one microsecond shorter makes a pause of 30
# minutes or more start a new session.
SESSION_GAP = "29 minutes 59 seconds 999999 microseconds"


def sessions(requests: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Client sessions by inactivity gap, emitted when they close."""
    return requests.groupBy("ip", F.session_window("event_time", gap).alias("session")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("event_time").alias("session_end"),
    )


def service_totals(requests: DataFrame) -> DataFrame:
    """Running totals per service (complete output mode)."""
    return requests.groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("byte").alias("bytes"),
        F.sum(is_error(F.col("status")).cast("bigint")).alias("errors"),
    )


def open_windows(spark: SparkSession, checkpoint: str, key_names: list[str], value_names: list[str]) -> DataFrame:
    """Groups still held in the state of a checkpointed aggregation, as
    rows of ``key_names`` + ``value_names`` (state key and value fields, in
    order). For count and sum aggregates the state values are the results."""
    state = spark.read.format("statestore").load(checkpoint)

    def renamed(col: str, names: list[str]) -> F.Column:
        # Buffer fields may share a name (two sums); a struct cast renames by position.
        fields = state.schema[col].dataType.fields
        ddl = ",".join(f"`{n}`:{f.dataType.simpleString()}" for f, n in zip(fields, names))
        return F.col(col).cast(f"struct<{ddl}>")

    return state.select(renamed("key", key_names).alias("k"), renamed("value", value_names).alias("v")).select("k.*", "v.*")


def late_drops(requests: DataFrame, delay_seconds: int = 7200, bucket_seconds: int = 1) -> DataFrame:
    """Requests a watermarked stream drops as too late, per service and hour.

    The running watermark of a request is the greatest event time among
    requests with a strictly earlier broker timestamp, minus the delay. It is
    computed without ordering the whole stream in one task: requests are
    bucketed by broker time; a prefix maximum runs over one row per bucket,
    and inside each bucket a window adds the earlier requests of the bucket."""
    from pyspark.sql import Window

    from logtide.functions.timefmt import MICROS_PER_SECOND, floor_div, floor_timestamp

    df = requests.withColumn("__b", F.unix_micros("broker_time")).withColumn("__e", F.unix_micros("event_time"))
    df = df.withColumn("__bucket", floor_div(F.col("__b"), bucket_seconds * MICROS_PER_SECOND))
    per_bucket = df.groupBy("__bucket").agg(F.max("__e").alias("__bucket_max"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__prior_max", F.max("__bucket_max").over(before)).select("__bucket", "__prior_max")
    inside = Window.partitionBy("__bucket").orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__inner_max", F.max("__e").over(inside)).join(per_bucket, "__bucket")
    mark = F.greatest(F.col("__prior_max"), F.col("__inner_max")) - F.lit(delay_seconds * MICROS_PER_SECOND)
    late = df.withColumn("__mark", mark).filter(F.col("__e") < F.col("__mark"))
    return late.groupBy("service", floor_timestamp(F.col("event_time"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("late"),
        F.max((F.col("__mark") - F.col("__e")) / F.lit(MICROS_PER_SECOND)).alias("max_lateness_seconds"),
    )
