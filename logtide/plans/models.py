"""Synthetic traffic, estimates, samples, models and alerting jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import is_error, is_server_error
from logtide.functions.timefmt import MICROS_PER_SECOND, floor_timestamp
from logtide.operators import learning, synth, traffic
from logtide.operators.validate import accepted_requests
from logtide.plans.common import client_labels, raw_messages, route_catalog
from logtide.session import checkpoint_root, work_folder
from logtide.sources.topics import append_topic_folder, read_topic_files
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty

DEFAULT_SEED = 7

# Clients that the sketch of frequent items keeps count of.
TRACKED_CLIENTS = 10_000


def _per_service_volume(spark: SparkSession, tables: str) -> int:
    """Messages per service of the raw topics: the synthetic volume that
    matches the tables' scale."""
    total = raw_messages(spark, tables).count()
    return max(1, -(-total // 3))


def synth_uniform_job(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Uniform-profile synthetic records, n per service (default: the raw
    topics' volume per service)."""
    n = n or _per_service_volume(spark, tables)
    return synth.uniform_records(spark, route_catalog(spark, tables), n, seed)


def synth_weighted_job(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Weighted-profile synthetic records, n per service."""
    n = n or _per_service_volume(spark, tables)
    return synth.weighted_records(spark, route_catalog(spark, tables), n, seed)


def publish_synthetic_traffic_job(spark: SparkSession, tables: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic lines appended to raw topic folders, then scanned back."""
    n = n or _per_service_volume(spark, tables)
    msgs = synth.synthetic_messages(spark, route_catalog(spark, tables), n, seed)
    out = work_folder(spark, "synthetic-topics")
    append_topic_folder(msgs, out)
    return read_topic_files(spark, out).select("topic", "partition", "offset", "value")


def _accepted(spark: SparkSession, tables: str, extra=None, columns=None) -> DataFrame:
    return accepted_requests(raw_messages(spark, tables), extra=extra, columns=columns)


def approx_distinct_clients_job(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per service and hour."""
    return _accepted(spark, tables, columns=["service", "event_time", "ip"]).groupBy(
        "service", floor_timestamp(F.col("event_time"), 3600).alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd=0.01).cast("double").alias("clients_estimate"),
    )


def approx_byte_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    """Median and tail byte counts per service from a quantile sketch."""
    q = F.percentile_approx("byte", [0.5, 0.95, 0.99], 10_000)
    return _accepted(spark, tables, columns=["service", "byte"]).groupBy("service").agg(
        F.count(F.lit(1)).alias("requests"), q.alias("q")
    ).select(
        "service", "requests",
        F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p95"), F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitters_job(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Clients with at least ``share`` of all requests, from a sketch of frequent
    items: its memory is fixed, and counts are off by a few parts in ten thousand
    of all requests at most. The report's threshold sits between share/2 and
    share, so every client at ``share`` is reported and none under share/2."""
    top = F.expr(f"approx_top_k(ip, {int(2 / share)}, {TRACKED_CLIENTS})")
    found = _accepted(spark, tables, columns=["ip"]).agg(F.count("*").alias("total"), top.alias("top"))
    return found.select("total", F.explode("top").alias("client")).where(F.col("client.count") >= F.col("total") * (0.75 * share)) \
        .select(F.col("client.item").alias("ip"), F.col("client.count").alias("est_requests"))


def sample_requests_job(spark: SparkSession, tables: str, fraction: float = 0.01, seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible Bernoulli sample of accepted requests, decided by a hash
    of the seed and the message key."""
    req = _accepted(spark, tables, columns=["service", "ip", "timestamp", "method", "url", "status", "byte"])
    u = synth.draw(seed, F.struct("topic", "partition", "offset").cast("string"), "sample")
    return req.filter(u < fraction).select(
        "topic", "partition", "offset", "service", "ip", "timestamp", "method", "url", "status", "byte"
    )


def client_kmeans_job(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Clients clustered by standardised behaviour features."""
    checkpoint_root(spark)
    feats = learning.client_features(_accepted(spark, tables, columns=["ip", "url", "status"]), route_catalog(spark, tables))
    feats = learning.standardise(feats.checkpoint(), learning.FEATURES)
    return learning.kmeans(feats, learning.FEATURES, k, lambda df: df.checkpoint()).select(
        "ip", *learning.FEATURES, F.col("cluster").cast("int")
    )


def scanner_classifier_job(spark: SparkSession, tables: str) -> DataFrame:
    """Scanner score of every client, learned from analyst labels."""
    checkpoint_root(spark)
    req = _accepted(spark, tables, columns=["service", "ip", "url", "status", "method"])
    feats = learning.scanner_features(req, route_catalog(spark, tables)).checkpoint()
    return learning.score_scanners(feats, client_labels(spark, tables))


def traffic_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """Next-day hourly request forecast per service from the week's history."""
    return learning.hourly_forecast(_accepted(spark, tables, ["broker_time"], columns=["service", "event_time"]))


def traffic_spike_zscore_job(spark: SparkSession, tables: str) -> DataFrame:
    """Five-minute buckets whose server errors jump over the previous hour."""
    req = _accepted(spark, tables, columns=["service", "event_time", "status"])
    bucket = floor_timestamp(F.col("event_time"), 300)
    counts = req.groupBy("service", bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_server_error(F.col("status")), 1)).alias("server_errors"),
    )
    return error_spikes(counts)


def error_spikes(counts: DataFrame) -> DataFrame:
    """Five-minute buckets (service, bucket_start, requests, server_errors) with
    at least five server errors, more than three standard deviations above the
    twelve buckets before.

    A bucket without requests has no row and counts as zero errors: it adds
    nothing to the sums that mean and deviation are computed from. The first
    hour of a service has no baseline."""
    service = Window.partitionBy("service")
    before = service.orderBy(F.unix_seconds("bucket_start")).rangeBetween(-3600, -300)
    x = F.col("server_errors")
    sums = counts.withColumn("first", F.min("bucket_start").over(service)) \
        .withColumn("total", F.coalesce(F.sum(x).over(before), F.lit(0))) \
        .withColumn("squares", F.coalesce(F.sum(x * x).over(before), F.lit(0)))
    return sums.where(F.unix_seconds("bucket_start") - F.unix_seconds("first") >= 3600) \
        .withColumn("baseline_mean", F.col("total") / 12) \
        .withColumn("baseline_sd", F.sqrt(12 * F.col("squares") - F.col("total") * F.col("total")) / 12) \
        .where((F.col("baseline_sd") > 0) & (x >= 5)) \
        .withColumn("z", (x - F.col("baseline_mean")) / F.col("baseline_sd")).where("z > 3") \
        .select("service", "bucket_start", "requests", "server_errors", "baseline_mean", "baseline_sd", "z")


def merge_into_rollup(requests: DataFrame, folder: str, delivery: int = 0) -> DataFrame:
    """Merge requests into the hourly rollup kept in ``folder`` and return it.

    A batch is all that arrived in one hour of broker time. What it adds to each
    (service, hour) is kept in a partition of its own, so merging a batch again
    replaces its part instead of counting it twice, and late requests add to the
    hours they belong to. If an hour arrives in several deliveries, each has its
    own number. The rollup is the sum of all parts."""
    parts, table = os.path.join(folder, "parts"), os.path.join(folder, "table")
    added = requests.groupBy(
        F.lit(delivery).alias("delivery"), F.floor(F.unix_seconds("broker_time") / 3600).alias("batch"), "service", floor_timestamp(F.col("event_time"), 3600).alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("byte").alias("bytes"),
        F.count(F.when(is_error(F.col("status")), 1)).alias("errors"), F.max("broker_time").alias("last_arrival"),
    )
    overwrite_partitions(added, parts, ["delivery", "batch"])
    rollup = read_table_or_empty(requests.sparkSession, parts, added.schema).groupBy("service", "hour").agg(
        *[F.sum(c).alias(c) for c in ("requests", "bytes", "errors")], F.max("last_arrival").alias("last_arrival"))
    rollup.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(table)
    return requests.sparkSession.read.schema(rollup.schema).parquet(table)


def hourly_rollup_upsert_job(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly rollup after merging every broker-hour batch."""
    requests = _accepted(spark, tables, ["broker_time"], columns=["service", "event_time", "byte", "status"])
    return merge_into_rollup(requests, work_folder(spark, "rollup"))
