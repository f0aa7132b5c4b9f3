"""Seeded synthetic access-log traffic, generated as a distributed job.

Every random draw is a hash of (seed, row id, field name) mapped to [0, 1),
so a row's values do not depend on how the rows are partitioned. Route lists
come from the route catalog (a small dimension, grouped per service and
broadcast).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import MICROS_PER_SECOND, NANOS_PER_SECOND, instant, render_seoul, render_utc_micros
from logtide.schema import SERVICES

# Methods of the uniform profile.
UNIFORM_METHODS = ["GET", "POST", "PUT", "DELETE", "PATCH", "HEAD", "OPTIONS"]
# Statuses of the uniform profile.
UNIFORM_STATUSES = ["200", "201", "301", "400", "403", "404", "500"]
# Weighted profile: method shares.
WEIGHTED_METHODS = [("GET", 0.7), ("POST", 0.1), ("PUT", 0.1), ("DELETE", 0.1)]
# Weighted profile: status shares.
WEIGHTED_STATUSES = [("200", 0.80), ("201", 0.04), ("403", 0.05), ("404", 0.05), ("500", 0.02), ("301", 0.04)]
# Byte counts: uniform profile range, weighted profile normal mean and s.d.
UNIFORM_BYTES = (5000, 5999)
WEIGHTED_BYTES = (5000.0, 50.0)
HOST_SUFFIX = ".shopfront.test"
ID_DIGITS = 7

_TWO_53 = float(1 << 53)


def draw(seed: int, row: Column, field: str) -> Column:
    """A uniform draw in [0, 1) from (seed, row id, field)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), row, F.lit(field))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def pick_uniform(values: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def pick_weighted(choices: list[tuple[str, float]], u: Column) -> Column:
    """First choice whose cumulative share exceeds u (the last one otherwise)."""
    total = sum(w for _, w in choices)
    expr = None
    acc = 0.0
    for value, weight in choices[:-1]:
        acc += weight / total
        expr = (F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def _ipv4(seed: int, row: Column) -> Column:
    octets = [F.floor(draw(seed, row, f"ip{i}") * 256).cast("int").cast("string") for i in range(4)]
    return F.concat_ws(".", *octets)


def _fill_ids(path: Column, seed: int, row: Column) -> Column:
    digits = (F.floor(draw(seed, row, "id") * (10 ** ID_DIGITS - 1)) + 1).cast("bigint").cast("string")
    return F.replace(path, F.lit("{id}"), digits)


def _rows(spark: SparkSession, n: int) -> DataFrame:
    services = F.array(*[F.lit(s) for s in SERVICES])
    return spark.range(0, len(SERVICES) * n).select(
        F.col("id").alias("row_id"), F.element_at(services, (F.col("id") / n).cast("int") + 1).alias("service")
    )


def _routes(catalog: DataFrame, positive_weight_only: bool) -> DataFrame:
    df = catalog.filter(F.col("weight") > 0) if positive_weight_only else catalog
    return F.broadcast(
        df.groupBy(F.col("service").alias("__svc")).agg(
            F.array_sort(F.collect_list(F.struct("route_id", "path", "query", "weight"))).alias("__routes")
        )
    )


def _with_routes(rows: DataFrame, catalog: DataFrame, positive_weight_only: bool) -> DataFrame:
    return rows.join(_routes(catalog, positive_weight_only), F.col("service") == F.col("__svc"), "left")


def _pick_route(seed: int, row: Column, weighted: bool) -> Column:
    routes = F.col("__routes")
    u = draw(seed, row, "route")
    if not weighted:
        return F.element_at(routes, (F.floor(u * F.size(routes)) + 1).cast("int"))
    total = F.aggregate(routes, F.lit(0.0), lambda acc, r: acc + r["weight"])
    cum = F.transform(
        routes, lambda r, i: F.struct(r.alias("r"), F.aggregate(F.slice(routes, 1, i + 1), F.lit(0.0), lambda a, x: a + x["weight"]).alias("c"))
    )
    target = u * total
    chosen = F.filter(cum, lambda e: e["c"] > target)
    return F.coalesce(F.element_at(chosen, 1)["r"], F.element_at(routes, -1))


def _instant_ns(seed: int, row: Column, start: str, span_seconds: int, unit_micros: int) -> Column:
    start_micros = F.unix_micros(instant(start))
    offset = F.floor(draw(seed, row, "time") * (span_seconds * MICROS_PER_SECOND // unit_micros)).cast("bigint") * unit_micros
    return (start_micros + offset) * F.lit(1000)


def uniform_records(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int,
    start: str = "2026-03-02T00:00:00Z", span_seconds: int = 7 * 86400,
) -> DataFrame:
    """3n records in the uniform profile, n per service."""
    row = F.col("row_id")
    df = _with_routes(_rows(spark, n), catalog, positive_weight_only=True)
    route = _pick_route(seed, row, weighted=False)
    ns = _instant_ns(seed, row, start, span_seconds, MICROS_PER_SECOND)
    lo, hi = UNIFORM_BYTES
    return df.select(
        "row_id", "service",
        _ipv4(seed, row).alias("ip"),
        render_seoul(ns).alias("timestamp"),
        pick_uniform(UNIFORM_METHODS, draw(seed, row, "method")).alias("method"),
        F.concat(F.lit("https://"), F.col("service"), F.lit(HOST_SUFFIX), _fill_ids(route["path"], seed, row)).alias("url"),
        F.lit("1.1").alias("http_version"),
        pick_uniform(UNIFORM_STATUSES, draw(seed, row, "status")).alias("status"),
        (F.floor(draw(seed, row, "byte") * (hi - lo + 1)) + lo).cast("bigint").cast("string").alias("byte"),
    )


def weighted_records(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int,
    start: str = "2026-03-02T00:00:00Z", span_seconds: int = 7 * 86400,
) -> DataFrame:
    """3n records in the weighted profile, n per service."""
    row = F.col("row_id")
    df = _with_routes(_rows(spark, n), catalog, positive_weight_only=False)
    route = _pick_route(seed, row, weighted=False)
    path = _fill_ids(route["path"], seed, row)
    url = F.when(route["query"].isNotNull(), F.concat(path, F.lit("?"), route["query"])).otherwise(path)
    ns = _instant_ns(seed, row, start, span_seconds, 1)
    mean, sd = WEIGHTED_BYTES
    u1 = F.lit(1.0) - draw(seed, row, "byte1")
    u2 = draw(seed, row, "byte2")
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return df.select(
        "row_id", "service",
        _ipv4(seed, row).alias("ip"),
        render_utc_micros(ns).alias("timestamp"),
        pick_weighted(WEIGHTED_METHODS, draw(seed, row, "method")).alias("method"),
        url.alias("url"),
        F.lit("1.1").alias("http_version"),
        pick_weighted(WEIGHTED_STATUSES, draw(seed, row, "status")).alias("status"),
        (F.lit(mean) + F.lit(sd) * normal).cast("bigint").cast("string").alias("byte"),
    )


def render_record_line(df: DataFrame) -> Column:
    """The log line of a record (always HTTP/1.1, final newline)."""
    return F.concat(
        F.col("ip"), F.lit(" - - ["), F.col("timestamp"), F.lit('] "'), F.col("method"), F.lit(" "),
        F.col("url"), F.lit(' HTTP/1.1" '), F.col("status"), F.lit(" "), F.col("byte"), F.lit("\n"),
    )


def synthetic_messages(
    spark: SparkSession, catalog: DataFrame, n: int, seed: int, partitions: int = 3,
    start: str = "2026-03-02T00:00:00Z", span_seconds: int = 7 * 86400,
) -> DataFrame:
    """3n raw topic messages (topic, partition, offset, value) in the uniform
    profile with routes drawn by catalog weight; dense offsets from 0 per
    partition, derived from the row id (no shuffle needed)."""
    row = F.col("row_id")
    df = _with_routes(_rows(spark, n), catalog, positive_weight_only=True)
    route = _pick_route(seed, row, weighted=True)
    ns = _instant_ns(seed, row, start, span_seconds, MICROS_PER_SECOND)
    lo, hi = UNIFORM_BYTES
    rec = df.select(
        "row_id", "service",
        _ipv4(seed, row).alias("ip"),
        render_seoul(ns).alias("timestamp"),
        pick_uniform(UNIFORM_METHODS, draw(seed, row, "method")).alias("method"),
        F.concat(F.lit("https://"), F.col("service"), F.lit(HOST_SUFFIX), _fill_ids(route["path"], seed, row)).alias("url"),
        pick_uniform(UNIFORM_STATUSES, draw(seed, row, "status")).alias("status"),
        (F.floor(draw(seed, row, "byte") * (hi - lo + 1)) + lo).cast("bigint").cast("string").alias("byte"),
    )
    local = F.col("row_id") - (F.col("row_id") / n).cast("bigint") * n
    return rec.select(
        F.col("service").alias("topic"),
        F.pmod(local, F.lit(partitions)).cast("int").alias("partition"),
        (local / partitions).cast("bigint").alias("offset"),
        F.encode(render_record_line(rec), "UTF-8").alias("value"),
    )


__all__ = ["NANOS_PER_SECOND", "synthetic_messages", "uniform_records", "weighted_records"]
