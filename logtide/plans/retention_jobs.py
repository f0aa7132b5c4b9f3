"""Jobs that delete what is past its retention. Each works on a copy of its
tables, as the tables folder belongs to others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import instant
from logtide.operators.offsets import latest_positions, transcoder_group
from logtide.plans.common import consumer_offsets, spread, stored_points
from logtide.schema import LOADER_GROUP, MESSAGE_SCHEMA
from logtide.sources.tables import read_table
from logtide.streaming.retention import DAY, HOUR, ExpiringTable, HourlyHistory, partition_losses

DEFAULT_AS_OF = "2026-03-09T00:00:00Z"


def micros_before(spark: SparkSession, as_of: str, days: int) -> int:
    return spark.range(1).select(F.unix_micros(instant(as_of))).first()[0] - days * DAY * 1_000_000


def topic_copy(spark: SparkSession, tables: str, names: list[str]) -> ExpiringTable:
    columns = [F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]
    messages = [spread(read_table(spark, tables, name)).select(columns) for name in names]
    return ExpiringTable(reduce(DataFrame.unionByName, messages), "timestamp", "topics", HOUR)


def topic_expiry_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Topic messages older than a day deleted; what is left of each partition,
    and what its consumer group lost unread."""
    topics, boundary = topic_copy(spark, tables, ["raw_messages", "avro_messages"]), micros_before(spark, as_of, 1)
    group = F.when(F.col("topic").endswith("_avro"), F.lit(LOADER_GROUP)).otherwise(transcoder_group(F.col("topic")))
    report = partition_losses(topics.read().withColumn("group_id", group), latest_positions(consumer_offsets(spark, tables)), boundary)
    rows = report.collect()  # one for each partition, before the messages go
    topics.expire(boundary)
    return spark.createDataFrame(rows, report.schema)


def archive_expired_points_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Points past their week summed up by hour, then deleted."""
    history = HourlyHistory(ExpiringTable(stored_points(spark, tables), "time", "points"))
    history.archive(micros_before(spark, as_of, 7))
    return history.read()


def expire_retention_job(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """A week of points and a day of messages kept, the rest deleted: how many
    rows of each table are left and how many went."""
    kept = {"stored_points": (ExpiringTable(stored_points(spark, tables), "time", "points"), 7)}
    kept |= {name: (topic_copy(spark, tables, [name]), 1) for name in ("raw_messages", "avro_messages")}
    rows = []
    for name, (table, days) in kept.items():
        before = table.read().count()
        table.expire(micros_before(spark, as_of, days))
        left = table.read().count()
        rows.append((name, left, before - left))
    return spark.createDataFrame(rows, "target string, kept long, dropped long")
