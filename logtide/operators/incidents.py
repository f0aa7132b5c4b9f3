"""Incidents: stretches of time in which a service answers with server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import is_server_error
from logtide.functions.timefmt import floor_timestamp
from logtide.functions.urls import url_path

#: Seconds in a bucket, and between the starts of two bad buckets of an incident at most.
BUCKET, APART = 300, 900


def incident_spans(buckets: DataFrame, min_errors: int, share: int = 20) -> DataFrame:
    """(service, started, ended) from (service, bucket, requests, errors). A
    bucket is bad with at least ``min_errors`` errors that are ``share`` percent
    of its requests. There is a row for each service and bucket at most, so a
    service's buckets can be put in order in one place."""
    order = Window.partitionBy("service").orderBy("bucket")
    before = F.unix_seconds(F.lag("bucket").over(order))
    bad = buckets.where((F.col("errors") >= min_errors) & (F.col("errors") * 100 >= F.col("requests") * share))
    begins = F.coalesce(F.unix_seconds("bucket") - before > APART, F.lit(True)).cast("int")
    return bad.withColumn("begins", begins).withColumn("incident", F.sum("begins").over(order)).groupBy("service", "incident").agg(
        F.min("bucket").alias("started"), F.timestamp_seconds(F.max(F.unix_seconds("bucket")) + BUCKET).alias("ended")).drop("incident")


def incident_timeline(requests: DataFrame, min_errors: int = 5) -> DataFrame:
    """One row for each incident of the accepted ``requests``: service, started,
    ended, requests, server_errors, clients that met one, and worst_path.

    An incident begins and ends with a bucket, so requests find theirs by equal
    buckets, not by comparing each with every incident."""
    rows = requests.select("service", "ip", url_path(F.col("url")).alias("path"), is_server_error(F.col("status")).alias("error"),
                           floor_timestamp(F.col("event_time"), BUCKET).alias("bucket"))
    buckets = rows.groupBy("service", "bucket").agg(F.count("*").alias("requests"), F.count_if("error").alias("errors"))
    step = F.make_dt_interval(secs=F.lit(BUCKET))
    spans = incident_spans(buckets, min_errors).withColumn("bucket", F.explode(F.sequence("started", F.col("ended") - step, step)))
    during, key = rows.join(spans, ["service", "bucket"]), ["service", "started", "ended"]
    # Requests with the same path and client are counted before they are brought together.
    counted = during.groupBy(*key, "path", "ip").agg(F.count("*").alias("n"), F.count_if("error").alias("errors"))
    paths = counted.groupBy(*key, "path").agg(F.sum("n").alias("n"), F.sum("errors").alias("errors"))
    clients = counted.where("errors > 0").select(*key, "ip").distinct().groupBy(*key).agg(F.count("*").alias("clients"))
    return paths.groupBy(*key).agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("server_errors"), F.min_by("path", F.struct(-F.col("errors"), "path")).alias("worst_path")
    ).join(clients, key, "left").select(*key, "requests", "server_errors", F.coalesce("clients", F.lit(0)).alias("clients"), "worst_path")
