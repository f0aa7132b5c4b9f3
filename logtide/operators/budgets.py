"""Routes held against their budgets for response time and size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.routes import match_routes
from logtide.schema import MESSAGE_KEY
from logtide.session import checkpoint_root


def response_times(timings: DataFrame) -> DataFrame:
    """(topic, partition, offset, duration_us): the last valid report of each
    message, of equally late ones the longest."""
    last = F.max(F.struct("reported_at", "duration_us"))
    return timings.where("duration_us >= 0").groupBy("topic", F.col("partition").cast("int").alias("partition"), "offset") \
        .agg(last.alias("last")).select(*MESSAGE_KEY, "last.duration_us")


def exact_percentile(counts: DataFrame, key: str, percent: int) -> DataFrame:
    """(``key``, value): the smallest value that at least ``percent`` percent of
    each key's values don't exceed. ``counts`` has ``key``, value (0 or more) and
    n, how often it occurs.

    The value is found sixteen bits at a time, from the highest on, so no task
    orders more than 65,536 sums of a key, however many values it has."""
    found = counts.groupBy(key).agg(F.expr(f"(sum(n) * {percent} + 99) div 100").alias("rank")).withColumn("high", F.lit(0).cast("long"))
    for shift in (48, 32, 16, 0):
        above = F.shiftright("value", shift + 16) if shift < 48 else F.lit(0).cast("long")
        order = Window.partitionBy(key).orderBy("part")
        sums = counts.withColumn("high", above).join(F.broadcast(found), [key, "high"]) \
            .groupBy(key, "rank", F.shiftright("value", shift).alias("part")).agg(F.sum("n").alias("n")) \
            .withColumn("reached", F.sum("n").over(order))
        found = sums.where("reached >= rank").groupBy(key).agg(F.min(F.struct("part", F.expr("rank - reached + n").alias("rank"))).alias("first")) \
            .select(key, F.col("first.rank").alias("rank"), F.col("first.part").alias("high"))
    return found.select(key, F.col("high").alias("value"))


def budget_report(requests: DataFrame, catalog: DataFrame, timings: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row for each budget: route_id, requests, timed, slow, oversized,
    violations and p95_us. A value equal to its budget is within it, and a null
    budget is never exceeded. ``budgets`` has a row for each route."""
    checkpoint_root(requests.sparkSession)
    matched = match_routes(requests, catalog).where("route_id is not null").select(*MESSAGE_KEY, "route_id", "byte")
    timed = matched.join(response_times(timings), MESSAGE_KEY, "left").join(F.broadcast(budgets), "route_id")
    slow = F.coalesce(F.col("duration_us") > F.col("max_duration_us"), F.lit(False))
    large = F.coalesce(F.col("byte") > F.col("max_bytes"), F.lit(False))
    # Equal durations of a route are counted first. What is left feeds both the sums and the percentile.
    counts = timed.groupBy("route_id", F.col("duration_us").alias("value")).agg(
        F.count("*").alias("n"), F.count_if(slow).alias("slow"), F.count_if(large).alias("oversized"), F.count_if(slow | large).alias("violations")).checkpoint()
    sums = counts.groupBy("route_id").agg(F.sum("n").alias("requests"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("timed"),
                                          *[F.sum(c).alias(c) for c in ("slow", "oversized", "violations")])
    p95 = exact_percentile(counts.where("value is not null").select("route_id", "value", "n"), "route_id", 95)
    return budgets.select("route_id").join(sums, "route_id", "left").join(p95, "route_id", "left").select(
        "route_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("requests", "timed", "slow", "oversized", "violations")],
        F.col("value").alias("p95_us"))
