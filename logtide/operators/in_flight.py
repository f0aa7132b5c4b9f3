"""How many requests are in progress at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefmt import NANOS_PER_SECOND, floor_div

LATEST = (1 << 63) - 1


def _joined(spans: DataFrame, width: int) -> DataFrame:
    """Spans of time put together into spans of ``width`` nanoseconds. Each has
    the requests started in it, the change it makes (net), and the highest level
    in it (peak) as seen from the level just before it."""
    start = (floor_div(F.col("at"), width) * width).alias("start")
    before = Window.partitionBy("service", "start").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    levels = spans.select("*", start).withColumn("level", F.coalesce(F.sum("net").over(before), F.lit(0)))
    # Until its first change, a span keeps the level from before.
    untouched = F.when(F.min("at") > F.col("start"), F.lit(0))
    return levels.groupBy("service", "start").agg(
        F.sum("started").alias("started"), F.sum("net").alias("net"), F.greatest(F.max(F.col("level") + F.col("peak")), untouched).alias("peak")
    ).withColumnRenamed("start", "at")


def requests_in_flight(requests: DataFrame) -> DataFrame:
    """(service, minute, started, peak) of each minute in which a request starts.

    ``requests`` has service, timestamp (epoch ns) and duration_us. A request is in
    progress from its start until its duration has passed, end excluded. Instants
    are joined to milliseconds, seconds and minutes, so a busy minute is shared out;
    only minutes are put in order over the whole time."""
    end = F.coalesce(F.try_add("timestamp", F.try_multiply("duration_us", F.lit(1000))), F.lit(LATEST))
    changes = requests.select("service", F.explode(F.array(
        F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("net")),
        F.struct(end.alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("net")))).alias("change")).select("service", "change.*")
    spans = changes.groupBy("service", "at").agg(F.sum("started").alias("started"), F.sum("net").alias("net")).withColumn("peak", F.col("net"))
    for width in (NANOS_PER_SECOND // 1000, NANOS_PER_SECOND, 60 * NANOS_PER_SECOND):
        spans = _joined(spans, width)
    before = Window.partitionBy("service").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.coalesce(F.sum("net").over(before), F.lit(0)) + F.col("peak")
    return spans.withColumn("peak", peak).where("started > 0") \
        .select("service", F.timestamp_micros(floor_div(F.col("at"), 1000)).alias("minute"), "started", "peak")
