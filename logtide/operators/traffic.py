"""Traffic reports over accepted requests (typed records, one per message).

All of them are hash aggregations with map-side partial aggregation, so a
hot client or service collapses to one partial row per task before the
shuffle; rankings use window group limits or ordered takes, never a global
sort of raw requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.numbers import is_error, is_server_error, status_between
from logtide.functions.timefmt import MICROS_PER_SECOND, floor_div, floor_timestamp, offset_date, utc_date
from logtide.functions.urls import url_path


def count_all() -> Column:
    return F.count(F.lit(1))


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def service_summary(requests: DataFrame) -> DataFrame:
    """Per service: requests, bytes (null if the sum is beyond a long), errors
    (status >= 400), distinct clients."""
    return requests.groupBy("service").agg(
        count_all().alias("requests"),
        F.try_sum("byte").alias("bytes"),
        count_if(is_error(F.col("status"))).alias("errors"),
        F.countDistinct("ip").alias("clients"),
    )


def requests_per_minute(requests: DataFrame) -> DataFrame:
    """Requests and bytes per service per UTC minute of event time."""
    return requests.groupBy("service", floor_timestamp(F.col("event_time"), 60).alias("minute")).agg(
        count_all().alias("requests"), F.sum("byte").cast("bigint").alias("bytes")
    )


def status_mix_hourly(requests: DataFrame) -> DataFrame:
    """Per service, hour and status: requests and share of the hour."""
    counts = requests.groupBy("service", floor_timestamp(F.col("event_time"), 3600).alias("hour"), "status").agg(
        count_all().alias("requests")
    )
    hour_total = F.sum("requests").over(Window.partitionBy("service", "hour"))
    return counts.withColumn("share", F.col("requests") / hour_total)


def error_rate_hourly(requests: DataFrame) -> DataFrame:
    """Per service and hour: client (4xx) and server (5xx+) error rates."""
    s = F.col("status")
    return (
        requests.groupBy("service", floor_timestamp(F.col("event_time"), 3600).alias("hour"))
        .agg(
            count_all().alias("requests"),
            count_if(status_between(s, 400, 499)).alias("client_errors"),
            count_if(is_server_error(s)).alias("server_errors"),
        )
        .withColumn("error_rate", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))
    )


def top_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """Each service's k most requested paths (ties by path, byte order)."""
    counts = requests.groupBy("service", url_path(F.col("url")).alias("path")).agg(
        count_all().alias("requests"), F.sum("byte").cast("bigint").alias("bytes")
    )
    order = Window.partitionBy("service").orderBy(F.desc("requests"), F.asc("path"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("service", F.col("rank").cast("int"), "path", "requests", "bytes")
    )


def top_clients(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest client addresses over all services, with their share of
    all accepted requests (a scalar subquery, not a join)."""
    per_ip = requests.groupBy("ip").agg(
        count_all().alias("requests"),
        F.sum("byte").cast("bigint").alias("bytes"),
        F.countDistinct("service").cast("int").alias("services"),
        count_if(is_error(F.col("status"))).alias("errors"),
    )
    top = per_ip.orderBy(F.desc("requests"), F.asc("ip")).limit(k)
    total = requests.agg(count_all()).scalar()
    order = Window.orderBy(F.desc("requests"), F.asc("ip"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "ip", "requests", "bytes", "services", "errors",
        (F.col("requests") / total).alias("share"),
    )


def method_mix(requests: DataFrame) -> DataFrame:
    """Requests and bytes per service and upper-cased method."""
    return requests.groupBy("service", F.upper("method").alias("method")).agg(
        count_all().alias("requests"), F.sum("byte").cast("bigint").alias("bytes")
    )


def hot_client_share(requests: DataFrame) -> DataFrame:
    """Per service and UTC day: the busiest client and its share of requests."""
    per_ip = requests.groupBy("service", utc_date(F.col("event_time")).alias("day"), "ip").agg(count_all().alias("n"))
    return (
        per_ip.groupBy("service", "day")
        .agg(
            F.min_by(F.struct("n", "ip"), F.struct((-F.col("n")).alias("neg"), F.col("ip"))).alias("__top"),
            F.sum("n").cast("bigint").alias("requests"),
        )
        .select(
            "service", "day", F.col("__top.ip").alias("top_ip"), F.col("__top.n").alias("top_requests"),
            "requests", (F.col("__top.n") / F.col("requests")).alias("share"),
        )
    )


def bytes_histogram(requests: DataFrame, width: int = 100) -> DataFrame:
    """Requests per service in fixed-width byte-count bins."""
    bin_start = floor_div(F.col("byte"), width) * F.lit(width)
    return requests.groupBy("service", bin_start.cast("bigint").alias("bin_start")).agg(count_all().alias("requests"))


SEOUL_OFFSET = 9 * 3600


def seoul_daily_counts(requests: DataFrame) -> DataFrame:
    """Per service and Seoul calendar day: requests, bytes, clients, errors."""
    return requests.groupBy("service", offset_date(F.col("event_time"), SEOUL_OFFSET).alias("day")).agg(
        count_all().alias("requests"),
        F.sum("byte").cast("bigint").alias("bytes"),
        F.countDistinct("ip").alias("clients"),
        count_if(is_error(F.col("status"))).alias("errors"),
    )


def status_cube(requests: DataFrame) -> DataFrame:
    """Requests and bytes over every grouping of service, method and status
    class; ``level`` is the bitmask of left-out dimensions (4, 2, 1)."""
    status_class = F.when(F.col("status").rlike(r"\A[0-9]{3}\z"), F.concat(F.substring("status", 1, 1), F.lit("xx"))).otherwise("other")
    df = requests.select("service", F.upper("method").alias("method"), status_class.alias("status_class"), "byte")
    return df.cube("service", "method", "status_class").agg(
        F.grouping_id().cast("int").alias("level"), count_all().alias("requests"), F.sum("byte").cast("bigint").alias("bytes")
    ).select("level", "service", "method", "status_class", "requests", "bytes")


def subnet_traffic(requests: DataFrame) -> DataFrame:
    """Traffic per client /24 network (first three groups of the address)."""
    subnet = F.concat(F.regexp_extract("ip", r"\A([^.]*\.[^.]*\.[^.]*)\.", 1), F.lit(".0/24"))
    return requests.groupBy(subnet.alias("subnet")).agg(
        count_all().alias("requests"),
        F.countDistinct("ip").alias("clients"),
        F.sum("byte").cast("bigint").alias("bytes"),
        count_if(is_error(F.col("status"))).alias("errors"),
    )


def peak_second_rate(requests: DataFrame) -> DataFrame:
    """Each service's busiest event-time second (earliest on ties) and its
    mean requests per second between its first and last second."""
    per_second = requests.groupBy("service", floor_timestamp(F.col("event_time"), 1).alias("second")).agg(
        count_all().alias("n")
    )
    return per_second.groupBy("service").agg(
        F.max(F.struct(F.col("n"), (-F.unix_micros("second")).alias("neg"), F.col("second"))).alias("__peak"),
        F.sum("n").alias("__total"),
        F.min("second").alias("__first"),
        F.max("second").alias("__last"),
    ).select(
        "service",
        F.col("__peak.second").alias("second"),
        F.col("__peak.n").alias("requests"),
        (
            F.col("__total")
            / ((F.unix_micros("__last") - F.unix_micros("__first")) / F.lit(MICROS_PER_SECOND) + F.lit(1))
        ).alias("mean_per_second"),
    )


def rate_limit_violations(requests: DataFrame, limit: int = 60) -> DataFrame:
    """(ip, minute) pairs with more than ``limit`` requests over all services."""
    return (
        requests.groupBy("ip", floor_timestamp(F.col("event_time"), 60).alias("minute"))
        .agg(
            count_all().alias("requests"),
            F.countDistinct("service").cast("int").alias("services"),
            count_if(is_error(F.col("status"))).alias("errors"),
        )
        .filter(F.col("requests") > limit)
    )


def delay_seconds(arrival: Column, event: Column) -> Column:
    """arrival - event in seconds, microsecond precision."""
    return (F.unix_micros(arrival) - F.unix_micros(event)) / F.lit(MICROS_PER_SECOND)


def late_arrivals(requests: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Requests that reached the topic more than ``threshold`` after they happened."""
    delay = delay_seconds(F.col("broker_time"), F.col("event_time"))
    return requests.select(
        "topic", "partition", "offset", "event_time", "broker_time", delay.alias("delay_seconds")
    ).filter(F.col("delay_seconds") > threshold_seconds)


def ingestion_delay_stats(requests: DataFrame, late_seconds: float = 600.0) -> DataFrame:
    """Per service and broker hour: delay min, max, mean and late count."""
    df = requests.select(
        "service",
        floor_timestamp(F.col("broker_time"), 3600).alias("hour"),
        delay_seconds(F.col("broker_time"), F.col("event_time")).alias("delay"),
    )
    return df.groupBy("service", "hour").agg(
        count_all().alias("requests"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.avg("delay").alias("mean_delay"),
        count_if(F.col("delay") > late_seconds).alias("late"),
    )
