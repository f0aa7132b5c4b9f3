"""Jobs for the review of traffic: incidents, budgets, load, clients' main hosts and
return visits, and rejected lines that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import epoch_ns_to_timestamp, utc_date
from logtide.operators import budgets, client_hosts, incidents
from logtide.operators.cohorts import cohort_retention
from logtide.operators.in_flight import requests_in_flight
from logtide.operators.messages import distinct_messages
from logtide.operators.points import latest_points
from logtide.operators.recovery import with_repairs
from logtide.operators.validate import TYPED_COLUMNS, accepted_requests, classify_raw
from logtide.plans.common import raw_messages, route_catalog, stored_points
from logtide.schema import MESSAGE_KEY, REJECT_COLUMNS, REJECT_SCHEMA
from logtide.session import work_folder
from logtide.sources.tables import read_table


def incident_timeline_job(spark: SparkSession, tables: str, min_errors: int = 5) -> DataFrame:
    """Bursts of server errors as incidents."""
    requests = accepted_requests(raw_messages(spark, tables), columns=["service", "ip", "url", "status", "event_time"])
    return incidents.incident_timeline(requests, min_errors)


def route_latency_budget_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each budgeted route's requests, violations and slowest times."""
    requests = accepted_requests(raw_messages(spark, tables), columns=["service", "url", "byte"])
    return budgets.budget_report(requests, route_catalog(spark, tables), read_table(spark, tables, "request_timings"), read_table(spark, tables, "route_budgets"))


def requests_in_flight_job(spark: SparkSession, tables: str) -> DataFrame:
    """The most requests that each service had in progress at once, by minute."""
    requests = accepted_requests(raw_messages(spark, tables), columns=["service", "timestamp"])
    return requests_in_flight(requests.join(budgets.response_times(read_table(spark, tables, "request_timings")), MESSAGE_KEY))


def cohort_retention_job(spark: SparkSession, tables: str) -> DataFrame:
    """The share of each day's new clients that was seen again on later days."""
    day = utc_date(epoch_ns_to_timestamp(F.col("timestamp"))).alias("date")
    requests = accepted_requests(raw_messages(spark, tables), columns=["ip", "timestamp"])
    return cohort_retention(requests.select("ip", day).unionByName(stored_points(spark, tables).select("ip", day)))


def client_dimension_scd_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every client's main host over time, merged week by week."""
    columns, stored = ["ip", "url", F.col("timestamp").alias("event_ns")], stored_points(spark, tables)
    keyless = F.concat(*[F.col(k).cast("string") for k in MESSAGE_KEY]).isNull()
    requests = accepted_requests(raw_messages(spark, tables), columns=["ip", "url", "timestamp"]).select(columns) \
        .unionByName(latest_points(stored).select(columns)).unionByName(stored.where(keyless).select(columns))
    root = work_folder(spark, "client-hosts")
    client_hosts.main_hosts(requests).write.partitionBy("week").parquet(f"{root}/weeks")
    hosts = spark.read.schema("ip string, main_host string, week date").parquet(f"{root}/weeks")
    dimension = client_hosts.ClientHosts(spark, f"{root}/dimension")
    for row in hosts.select("week").distinct().orderBy("week").collect():
        dimension.merge(hosts.where(F.col("week") == F.lit(row.week)), row.week)
    return dimension.read().select("ip", "version", "main_host", "valid_from", "valid_to")


def recover_rejected_messages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected lines repaired and typed. The quarantine is a table with two
    parts, recovered and not; the next run reads only what wasn't."""
    root = work_folder(spark, "quarantine")
    rejects = classify_raw(raw_messages(spark, tables)).select(*REJECT_COLUMNS)
    # Written first: a filter on parsed fields would copy the parser into itself.
    distinct_messages(rejects).write.partitionBy("reject_reason").parquet(f"{root}/messages")
    waiting = spark.read.schema(REJECT_SCHEMA).parquet(f"{root}/messages").where("reject_reason is not null")
    judged = with_repairs(waiting)
    judged.write.partitionBy("recovered").parquet(f"{root}/judged")
    return spark.read.schema(judged.schema).parquet(f"{root}/judged").where("recovered").select(TYPED_COLUMNS)
