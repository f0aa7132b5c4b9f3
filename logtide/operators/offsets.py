"""Consumer positions, lag and offset bookkeeping of topic partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefmt import floor_div
from logtide.schema import ENCODED_SUFFIX, LOADER_GROUP, TRANSCODER_GROUP_PREFIX

POSITION_KEY = ["group_id", "topic", "partition"]

# Offsets are bucketed by this many per (topic, partition) so that gap finding
# never orders a whole partition in one task.
OFFSET_BUCKET = 1 << 20

# Largest position table broadcast to message scans (groups x partitions).
MAX_BROADCAST_POSITIONS = 1_000_000

# Up to so many positions become a condition of the scan; more are joined.
MAX_LITERAL_POSITIONS = 300


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Current position per (group, topic, partition): the latest commit
    (greatest commit_time, then greatest offset), the number of distinct
    commits, and whether the group ever went back to a lower offset."""
    distinct = commits.dropDuplicates()
    t = F.unix_micros("commit_time")
    earlier = Window.partitionBy(*POSITION_KEY).orderBy(t).rangeBetween(Window.unboundedPreceding, -1)
    flagged = distinct.withColumn("__went_back", F.max("committed_offset").over(earlier) > F.col("committed_offset"))
    return flagged.groupBy(*POSITION_KEY).agg(
        F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset")).alias("__latest"),
        F.count(F.lit(1)).alias("commits"),
        F.coalesce(F.max("__went_back"), F.lit(False)).alias("went_back"),
    ).select(
        *POSITION_KEY,
        F.col("__latest.committed_offset").alias("committed_offset"),
        F.col("__latest.commit_time").alias("commit_time"),
        "commits",
        "went_back",
    )


def latest_positions(commits: DataFrame, group_ids: list[str] | None = None) -> DataFrame:
    """(group_id, topic, partition, committed_offset) of the latest commits."""
    df = commits
    if group_ids is not None:
        df = df.filter(F.col("group_id").isin(group_ids))
    return committed_offsets(df).select(*POSITION_KEY, "committed_offset")


def _sized(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df


def transcoder_group(topic):
    return F.concat(F.lit(TRANSCODER_GROUP_PREFIX), topic)


def from_committed(messages: DataFrame, commits: DataFrame, group: F.Column) -> DataFrame:
    """Messages at or after the latest commit of ``group`` (a column of the
    messages, e.g. the transcoder group of their topic) for their partition;
    a partition without a commit is read whole."""
    own = latest_positions(commits).where(F.col("group_id") == group)
    few = own.limit(MAX_LITERAL_POSITIONS + 1).collect()
    if len(few) <= MAX_LITERAL_POSITIONS:
        return messages.where(at_or_after([(p["topic"], p["partition"], p["committed_offset"]) for p in few]))
    positions = _sized(
        latest_positions(commits).select(
            F.col("group_id").alias("__g"), F.col("topic").alias("__t"), F.col("partition").alias("__p"),
            F.col("committed_offset").alias("__start"),
        ),
        MAX_BROADCAST_POSITIONS,
    )
    df = messages.withColumn("__group", group)
    joined = df.join(
        positions,
        (F.col("__group") == F.col("__g")) & (F.col("topic") == F.col("__t")) & (F.col("partition") == F.col("__p")),
        "left",
    )
    return joined.filter(F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))).drop(
        "__group", "__g", "__t", "__p", "__start"
    )


def at_or_after(starts: list[tuple[str, int, int]]) -> F.Column:
    """Condition on messages: at or after the offset given for their topic and
    partition, if there is one. As it has plain values only, it reaches the scan,
    which skips files and row groups of earlier offsets."""
    known, due = F.lit(False), F.lit(False)
    for topic, partition, start in starts:
        here = (F.col("topic") == topic) & (F.col("partition") == partition)
        known, due = known | here, due | (here & (F.col("offset") >= start))
    return due | ~known


def next_commits(processed: DataFrame, group: F.Column, commit_time) -> DataFrame:
    """Commit rows placing each partition's position one past the highest
    offset processed."""
    return processed.groupBy(group.alias("group_id"), "topic", "partition").agg(
        (F.max("offset") + 1).alias("committed_offset")
    ).select(
        "group_id", "topic", "partition", "committed_offset",
        F.lit(commit_time).cast("timestamp").alias("commit_time"), F.lit(None).cast("string").alias("metadata"),
    )


def consumer_lag(raw: DataFrame, encoded: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) present in the data: end offset, current
    position, pending messages at or after it, and lag."""
    msgs = raw.select(transcoder_group(F.col("topic")).alias("group_id"), "topic", "partition", "offset").unionByName(
        encoded.select(F.lit(LOADER_GROUP).alias("group_id"), "topic", "partition", "offset")
    ).dropDuplicates(["group_id", "topic", "partition", "offset"])
    positions = _sized(latest_positions(commits), MAX_BROADCAST_POSITIONS)
    joined = msgs.join(positions, POSITION_KEY, "left")
    return joined.groupBy(*POSITION_KEY).agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
        F.count(F.when(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")), 1)).alias("pending"),
    ).withColumn("lag", F.col("end_offset") - F.col("committed_offset"))


def offset_gaps(keys: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each (topic,
    partition)'s present range. Offsets are ordered per bucket, and only one
    summary row per bucket is ordered per partition to find gaps that cross
    bucket edges."""
    df = keys.select("topic", "partition", "offset").distinct()
    df = df.withColumn("__b", floor_div(F.col("offset"), bucket))
    in_bucket = Window.partitionBy("topic", "partition", "__b").orderBy("offset")
    inner = df.withColumn("__prev", F.lag("offset").over(in_bucket)).filter(
        F.col("__prev").isNotNull() & (F.col("offset") - F.col("__prev") > 1)
    ).select("topic", "partition", (F.col("__prev") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"))
    buckets = df.groupBy("topic", "partition", "__b").agg(F.min("offset").alias("__lo"), F.max("offset").alias("__hi"))
    across = Window.partitionBy("topic", "partition").orderBy("__b")
    edges = buckets.withColumn("__prev_hi", F.lag("__hi").over(across)).filter(
        F.col("__prev_hi").isNotNull() & (F.col("__lo") - F.col("__prev_hi") > 1)
    ).select("topic", "partition", (F.col("__prev_hi") + 1).alias("first_missing"), (F.col("__lo") - 1).alias("last_missing"))
    return inner.unionByName(edges).withColumn("missing", F.col("last_missing") - F.col("first_missing") + 1)


def retry_duplicates(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more distinct messages of a topic."""
    df = messages.filter(F.col("value").isNotNull() & (F.octet_length("value") > 0)).select(
        "topic", "partition", "offset", "broker_time", "value"
    ).distinct()
    return df.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("partition").cast("int").alias("partitions"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    ).filter(F.col("messages") >= 2)


def encoded_topic(topic):
    return F.concat(topic, F.lit(ENCODED_SUFFIX))
