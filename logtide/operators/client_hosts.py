"""A client dimension that keeps its history: which host each client mainly used.

A version holds from the week in which it began until the next one begins. Weeks
are merged one by one. Closed versions are written once, in the partition of the
week that closed them; only the current ones are written anew."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import NANOS_PER_SECOND, floor_div
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty

VERSION = "ip string, version int, main_host string, valid_from date, valid_to date, merged date"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def week_of(event_ns: Column) -> Column:
    """Monday of the UTC week of an instant in epoch nanoseconds."""
    day = floor_div(event_ns, 86_400 * NANOS_PER_SECOND)
    return F.date_add(F.lit("1970-01-01").cast("date"), (day - F.pmod(day + 3, F.lit(7))).cast("int"))


def main_hosts(requests: DataFrame) -> DataFrame:
    """(ip, week, main_host) from requests (ip, url, event_ns): the host with most
    requests, of equal ones the first by name. URLs without a host don't count."""
    host = F.translate(F.regexp_extract("url", "://([^/]*)", 1), CAPITALS, SMALL)
    counts = requests.where(F.contains("url", F.lit("://"))).groupBy("ip", week_of(F.col("event_ns")).alias("week"), host.alias("host")).count()
    return counts.groupBy("ip", "week").agg(F.min_by("host", F.struct(-F.col("count"), "host")).alias("main_host"))


class ClientHosts:
    """The dimension in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.open, self.closed = spark, f"{folder}/current", f"{folder}/closed"

    def current(self) -> DataFrame:
        versions = read_table_or_empty(self.spark, self.open, VERSION)
        return versions.where(F.col("merged") == F.lit(self.last()))

    def last(self) -> dt.date | None:
        """The week merged last."""
        return read_table_or_empty(self.spark, self.open, VERSION).agg(F.max("merged")).first()[0]

    def merge(self, hosts: DataFrame, week: dt.date) -> None:
        """Merge the main hosts (ip, main_host) of ``week``. A week that was
        merged already, or lies before one that was, changes nothing. The new
        current versions are written last and make the merge valid: if it is
        stopped before, it can be repeated."""
        if (last := self.last()) is not None and week <= last:
            return
        seen = hosts.select("ip", F.col("main_host").alias("host"))
        both = self.current().join(seen, "ip", "full_outer").withColumn("changed", F.col("main_host").isNotNull() & (F.col("host") != F.col("main_host")))
        both = both.withColumn("changed", F.coalesce("changed", F.lit(False)))
        now, fresh = F.lit(week), F.col("changed") | F.col("version").isNull()
        overwrite_partitions(both.where("changed").select("ip", "version", "main_host", "valid_from", now.alias("valid_to"), now.alias("merged")), self.closed, ["merged"])
        overwrite_partitions(both.select(
            "ip", F.when(fresh, F.coalesce("version", F.lit(0)) + 1).otherwise(F.col("version")).alias("version"),
            F.when(fresh, F.col("host")).otherwise(F.col("main_host")).alias("main_host"), F.when(fresh, now).otherwise(F.col("valid_from")).alias("valid_from"),
            F.lit(None).cast("date").alias("valid_to"), now.alias("merged")), self.open, ["merged"])

    def read(self) -> DataFrame:
        """All versions that merges have made valid."""
        closed = read_table_or_empty(self.spark, self.closed, VERSION).where(F.col("merged") <= F.lit(self.last()))
        return self.current().unionByName(closed).drop("merged")
