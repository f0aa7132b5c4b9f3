"""Dashboard and analysis jobs over accepted requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import routes, sessions, traffic
from logtide.operators.validate import accepted_requests
from logtide.plans.common import raw_messages, route_catalog
from logtide.session import checkpoint_root


def _accepted(
    spark: SparkSession, tables: str, extra: list[str] | None = None, columns: list[str] | None = None
) -> DataFrame:
    return accepted_requests(raw_messages(spark, tables), extra=extra, columns=columns)


# Typed fields the route reports read.
ROUTE_COLUMNS = ["service", "url", "ip", "status"]


def service_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per service: requests, bytes served, errors and distinct clients."""
    return traffic.service_summary(_accepted(spark, tables, columns=["service", "ip", "byte", "status"]))


def requests_per_minute_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and bytes per service per event-time minute."""
    return traffic.requests_per_minute(_accepted(spark, tables, columns=["service", "event_time", "byte"]))


def status_mix_hourly_job(spark: SparkSession, tables: str) -> DataFrame:
    """Status-code mix per service and hour, as counts and shares."""
    return traffic.status_mix_hourly(_accepted(spark, tables, columns=["service", "event_time", "status"]))


def error_rate_hourly_job(spark: SparkSession, tables: str) -> DataFrame:
    """Client and server error rates per service and hour."""
    return traffic.error_rate_hourly(_accepted(spark, tables, columns=["service", "event_time", "status"]))


def top_urls_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each service's ten most requested paths."""
    return traffic.top_paths(_accepted(spark, tables, columns=["service", "url", "byte"]), 10)


def top_clients_job(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty busiest client addresses."""
    return traffic.top_clients(_accepted(spark, tables, columns=["service", "ip", "byte", "status"]), 20)


def method_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per service and HTTP method, case ignored."""
    return traffic.method_mix(_accepted(spark, tables, columns=["service", "method", "byte"]))


def hot_client_share_job(spark: SparkSession, tables: str) -> DataFrame:
    """Share of the busiest client per service and day."""
    return traffic.hot_client_share(_accepted(spark, tables, columns=["service", "event_time", "ip"]))


def bytes_histogram_job(spark: SparkSession, tables: str, width: int = 100) -> DataFrame:
    """Response-size histogram per service."""
    return traffic.bytes_histogram(_accepted(spark, tables, columns=["service", "byte"]), width)


def seoul_daily_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Daily traffic per service by Seoul calendar date."""
    return traffic.seoul_daily_counts(_accepted(spark, tables, columns=["service", "event_time", "byte", "ip", "status"]))


def status_cube_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cube of requests over service, method and status class."""
    return traffic.status_cube(_accepted(spark, tables, columns=["service", "method", "status", "byte"]))


def subnet_traffic_job(spark: SparkSession, tables: str) -> DataFrame:
    """Traffic per client /24 network."""
    return traffic.subnet_traffic(_accepted(spark, tables, columns=["ip", "byte", "status"]))


def peak_second_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    """Busiest event-time second per service."""
    return traffic.peak_second_rate(_accepted(spark, tables, columns=["service", "event_time"]))


def rate_limit_violations_job(spark: SparkSession, tables: str, limit: int = 60) -> DataFrame:
    """Clients over ``limit`` requests in a minute."""
    return traffic.rate_limit_violations(_accepted(spark, tables, columns=["ip", "event_time", "service", "status"]), limit)


def late_arrivals_job(spark: SparkSession, tables: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Accepted requests that reached the topic long after they happened."""
    return traffic.late_arrivals(_accepted(spark, tables, ["broker_time"], columns=["event_time"]), threshold_seconds)


def ingestion_delay_stats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Delay from event to topic per service and arrival hour."""
    return traffic.ingestion_delay_stats(_accepted(spark, tables, ["broker_time"], columns=["service", "event_time"]))


def route_hits_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per catalog route, and those matching none."""
    return routes.route_hits(_accepted(spark, tables, columns=ROUTE_COLUMNS), route_catalog(spark, tables))


def unknown_routes_job(spark: SparkSession, tables: str) -> DataFrame:
    """Requested paths that match no catalog route."""
    return routes.unknown_routes(_accepted(spark, tables, columns=ROUTE_COLUMNS), route_catalog(spark, tables))


def query_param_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Query parameter usage per service."""
    return routes.query_param_counts(_accepted(spark, tables, columns=["service", "url"]))


def probe_scanners_job(spark: SparkSession, tables: str) -> DataFrame:
    """Clients requesting vulnerability-scanner probe paths."""
    return routes.probe_scanners(_accepted(spark, tables, columns=ROUTE_COLUMNS + ["event_time"]), route_catalog(spark, tables))


def _session_input(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted requests projected for sessionization and written once to the
    checkpoint folder: the chunk ordering, the chunk summaries and the
    segment join all read it, so the parse is not repeated per branch."""
    checkpoint_root(spark)
    cols = ["topic", "partition", "offset", "service", "ip", "event_time", "url"]
    return _accepted(spark, tables, columns=cols).select(*cols).checkpoint()


def client_sessions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Client sessions split by thirty minutes of inactivity."""
    return sessions.client_sessions(_session_input(spark, tables))


def page_transitions_job(spark: SparkSession, tables: str) -> DataFrame:
    """Navigation graph: moves between pages within sessions."""
    return sessions.page_transitions(_session_input(spark, tables))


def route_rank_job(spark: SparkSession, tables: str) -> DataFrame:
    """Stationary navigation share of each page (PageRank on transitions)."""
    transitions = sessions.page_transitions(_session_input(spark, tables))
    return sessions.page_rank(transitions, lambda df: df.checkpoint())
