"""Ingest runs that start where the last one stopped.

A run reads each partition from its saved position on, writes points and rejects
to tables that all runs share, and only then saves how far it came. A run that
fails in between has saved nothing; the next one has the same number and
replaces what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.operators.messages import distinct_messages
from logtide.operators.offsets import at_or_after, latest_positions
from logtide.streaming.pipelines import ingest, release, write_loaded
from logtide.streaming.sinks import WRITTEN_SCHEMA, batch_time, overwrite_partitions, plain_topic, read_table_or_empty

COMMITS = "group_id string, topic string, partition int, committed_offset long, commit_time timestamp, run long"


def ingest_run(messages: DataFrame, beginnings: DataFrame, folder: str, group: str) -> DataFrame:
    """Carry the raw ``messages`` that are new to ``group`` to points.

    ``beginnings`` (topic, partition, offset) lists the partitions and where each
    begins, for those without a saved position. Points, rejects and positions are
    in ``folder``. Returns a row for each partition: run, topic, partition,
    start_offset, end_offset (the saved position), points, rejects. A partition
    with nothing new keeps its position."""
    spark = messages.sparkSession
    points_path, rejects_path, commits_path = f"{folder}/points", f"{folder}/rejects", f"{folder}/positions"
    commits = read_table_or_empty(spark, commits_path, COMMITS).where(F.col("group_id") == group)
    run = (commits.agg(F.max("run")).first()[0] or 0) + 1
    saved = latest_positions(commits).select("topic", "partition", "committed_offset")
    # A row for each partition.
    starts = [tuple(r) for r in beginnings.join(saved, ["topic", "partition"], "left")
              .select("topic", "partition", F.coalesce("committed_offset", "offset").alias("start_offset")).collect()]
    held: list = []
    time = batch_time(spark, points_path, run)
    points, rejects = ingest(distinct_messages(messages.where(at_or_after(starts))), time, run, held)
    write_loaded(points, rejects, points_path, rejects_path, run)
    release(held)

    def counted(path: str, name: str) -> DataFrame:
        table = read_table_or_empty(spark, path, WRITTEN_SCHEMA).where(F.col("batch_id") == run)
        return table.groupBy(plain_topic(F.col("topic")).alias("topic"), "partition").agg(F.count("*").alias(name), F.max("offset").alias(f"last_{name}"))

    report = spark.createDataFrame(starts, "topic string, partition int, start_offset long") \
        .join(counted(points_path, "points"), ["topic", "partition"], "left") \
        .join(counted(rejects_path, "rejects"), ["topic", "partition"], "left") \
        .select(F.lit(run).cast("int").alias("run"), "topic", "partition", "start_offset",
                F.coalesce(F.greatest("last_points", "last_rejects") + 1, "start_offset").alias("end_offset"),
                F.coalesce("points", F.lit(0)).alias("points"), F.coalesce("rejects", F.lit(0)).alias("rejects"))
    rows = report.collect()
    report = spark.createDataFrame(rows, report.schema)
    overwrite_partitions(report.select(F.lit(group).alias("group_id"), "topic", "partition", F.col("end_offset").alias("committed_offset"),
                                       F.lit(time).cast("timestamp").alias("commit_time"), F.col("run").cast("long")), commits_path, ["run"])
    return report
