"""Requests and points as text for other systems, in an order that no single
task has to make."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefmt import SEOUL_OFFSET_SECONDS, offset_date
from logtide.operators.parse import parse_messages
from logtide.operators.validate import raw_reject_code, with_types
from logtide.schema import MESSAGE_KEY

# Copies of a line are unfolded in lots of this size.
LOT = 1 << 20


def access_log_lines(messages: DataFrame) -> DataFrame:
    """(file, event_ns, partition, offset, line) of each accepted message: the log
    file of its service and Seoul day, and its fields as they came."""
    line = F.concat("ip", F.lit(" - - ["), "timestamp", F.lit('] "'), "method", F.lit(" "), "url", F.lit(" HTTP/"), "http_version", F.lit('" '),
                    "status", F.lit(" "), "byte")
    day = F.date_format(offset_date(F.col("event_time"), SEOUL_OFFSET_SECONDS), "yyyyMMdd")
    lines = with_types(parse_messages(messages)).select(
        *MESSAGE_KEY, "event_ns", F.concat("topic", F.lit("_access_log_"), day, F.lit(".log")).alias("file"), line.alias("line"), raw_reject_code().alias("code"))
    # As an aggregate, the check stays above the shuffle and no line is parsed twice.
    return lines.groupBy(*MESSAGE_KEY, "event_ns", "file", "line").agg(F.min("code").alias("code")).where("code = 0") \
        .select("file", "event_ns", "partition", "offset", "line")


def number_lines(lines: DataFrame, folder: str) -> DataFrame:
    """(file, line_no, line): ``lines`` numbered from 1 in each file, by event_ns,
    partition and offset. ``folder`` is new and keeps them.

    Lines are dealt by ranges of their order, so a file of any size is shared out,
    and only the ranges' counts (one for each range and file) are added up."""
    order = ["file", "event_ns", "partition", "offset"]
    placed = lines.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    placed = lines.sparkSession.read.parquet(folder).withColumn("range", F.shiftright("place", 33))
    earlier = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("file", "range").agg(F.min("place").alias("first"), F.count("*").alias("n")) \
        .select("file", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return placed.join(F.broadcast(ranges), ["file", "range"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def write_log_files(numbered: DataFrame, folder: str) -> None:
    """Write each file as a folder of its name, in pieces whose names sort in line
    order. Files that are there already are replaced, others stay."""
    order = ["file", "line_no"]
    numbered.repartitionByRange(*order).sortWithinPartitions(*order).select("file", "line") \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").text(folder)


def _escaped(name: str, signs: str) -> Column:
    """The text with a backslash before each of the signs (a backslash comes first)."""
    text = F.col(name)
    for sign in signs:
        text = F.replace(text, F.lit(sign), F.lit("\\" + sign))
    return text


def _quoted(name: str) -> Column:
    return F.concat(F.lit(f'{name}="'), _escaped(name, '\\"'), F.lit('"'))


def _whole(name: str) -> Column:
    return F.concat(F.lit(f"{name}="), F.col(name).cast("string"), F.lit("i"))


def ranged_lines(points: DataFrame) -> DataFrame:
    """(text, n, before, lead, range): each point's write line without its time, in
    ranges by time and text. ``n`` points have the line, ``before`` come before it in
    its range, and ``lead`` is the greatest (time - before) so far. Lines are
    shuffled once."""

    def count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(["time", "text"]).aggregate([([], "count_all")])
            yield from counted.select(["time", "text", "count_all"]).rename_columns(["time", "text", "n"]).to_batches()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, lead = 0, np.iinfo(np.int64).min
        for batch in batches:
            if batch.num_rows:
                time, n = (batch.column(c).to_numpy() for c in ("time", "n"))
                ends = before + np.cumsum(n)
                leads = np.maximum(np.maximum.accumulate(time - (ends - n)), lead)
                yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("n"), pa.array(ends - n), pa.array(leads)], ["text", "n", "before", "lead"])
                before, lead = ends[-1], leads[-1]

    fields = F.concat_ws(",", _whole("byte"), *[_quoted(c) for c in ("http_version", "ip", "method", "status")], _whole("timestamp"), _quoted("url"))
    text = F.concat(_escaped("measurement", ", "), F.lit(" "), fields, F.lit(" "))
    # Equal lines of a batch are counted first, so a line that is repeated very often fills no range.
    return points.select((F.unix_micros("time") * 1000).alias("time"), text.alias("text")).mapInArrow(count_copies, "time long, text string, n long") \
        .repartitionByRange("time", "text").sortWithinPartitions("time", "text") \
        .mapInArrow(add_up, "text string, n long, before long, lead long").withColumn("range", F.spark_partition_id())


def store_lines(points: DataFrame, folder: str) -> DataFrame:
    """(store_time, line): each point as a write line of a time-series store that
    keeps one point for each measurement and time. ``folder`` is new and keeps the
    lines without their times.

    Points are taken in order of time and text. Each gets its own time in
    nanoseconds, or the one after the previous point's if that is later. A null
    field is left out; time and measurement are never null.

    With k points before it, a point's store time is k plus the greatest
    (time - points before) so far. Ranges of points work out both for themselves,
    and one row for each range links them."""
    ranged_lines(points).write.option("compression", "zstd").parquet(folder)
    placed = points.sparkSession.read.parquet(folder)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy("range").agg(F.sum("n").alias("n"), F.max("lead").alias("last")) \
        .withColumn("shift", F.coalesce(F.sum("n").over(earlier), F.lit(0))) \
        .select("range", "shift", F.max(F.col("last") - F.col("shift")).over(earlier).alias("reached"))
    first = F.col("shift") + F.col("before") + F.greatest("reached", F.col("lead") - F.col("shift"))
    timed = placed.join(F.broadcast(ranges), "range").select("text", first.alias("first"), (first + F.col("n") - 1).alias("last"))
    lots = timed.select("text", "last", F.explode(F.sequence("first", "last", F.lit(LOT).cast("long"))).alias("first"))
    return lots.select(F.explode(F.sequence("first", F.least("last", F.col("first") + LOT - 1))).alias("store_time"), "text") \
        .select("store_time", F.concat("text", F.col("store_time").cast("string")).alias("line"))
