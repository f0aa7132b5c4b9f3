"""Matching requests to the route catalog.

The catalog is a small dimension table. It is grouped by (service,
normalised path) into candidate lists, broadcast behind a row-count check,
and joined to requests on that equi key, so each request meets only the few
routes that could match and the match is picked inside the row: no regex is
compiled per route and no shuffle of requests is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.urls import url_path, url_query
from logtide.operators.traffic import count_all

# Largest candidate table that is broadcast; beyond it a shuffle join is used.
MAX_BROADCAST_ROUTES = 100_000

# An all-digit path segment, and the placeholder a route uses for it.
_DIGIT_SEGMENT = r"/[0-9]+(?=/|\z)"
ID_PLACEHOLDER = "{id}"


def normalise_path(path: Column) -> Column:
    """Path with every all-digit segment replaced by '{id}' (the join key)."""
    return F.regexp_replace(path, _DIGIT_SEGMENT, "/" + ID_PLACEHOLDER)


def segments_match(path: Column, route_path: Column) -> Column:
    """Exact match, segment by segment, where '{id}' takes one segment of
    ASCII digits and every other segment must be equal."""
    req = F.split(path, "/")
    route = F.split(route_path, "/")
    same = F.zip_with(
        req, route,
        lambda p, r: F.when(r == ID_PLACEHOLDER, p.rlike(r"\A[0-9]+\z")).otherwise(p == r),
    )
    return (F.size(req) == F.size(route)) & F.forall(same, lambda ok: F.coalesce(ok, F.lit(False)))


def query_matches(query: Column, route_query: Column) -> Column:
    """A null route query matches any query; 'name=' needs a ``name``
    parameter with any value; 'name=value' needs that exact pair among the
    '&'-separated parameters."""
    params = F.split(F.coalesce(query, F.lit("")), "&")
    name = F.substring_index(route_query, "=", 1)
    with_name = F.exists(params, lambda p: (p == name) | p.startswith(F.concat(name, F.lit("="))))
    with_pair = F.array_contains(params, route_query)
    return route_query.isNull() | F.when(route_query.endswith("="), with_name).otherwise(with_pair)


def route_candidates(catalog: DataFrame) -> DataFrame:
    """(service, path key) -> candidate routes, best first: routes with a
    query before those without, then by route_id."""
    return catalog.groupBy(
        F.col("service").alias("__r_service"), normalise_path(F.col("path")).alias("__r_key")
    ).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("query").isNull().alias("no_query"),
                    F.col("route_id"), F.col("path"), F.col("query"),
                )
            )
        ).alias("__routes")
    )


def _sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    return F.broadcast(df) if df.count() <= max_rows else df


def match_routes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with ``path``, ``query`` and ``route_id`` of the best route of
    their own service (null when none matches)."""
    req = requests.withColumn("path", url_path(F.col("url"))).withColumn("query", url_query(F.col("url")))
    cands = _sized_broadcast(route_candidates(catalog), MAX_BROADCAST_ROUTES)
    joined = req.join(
        cands,
        (F.col("service") == F.col("__r_service")) & (normalise_path(F.col("path")) == F.col("__r_key")),
        "left",
    )
    path, query = F.col("path"), F.col("query")
    hits = F.filter(
        F.coalesce(F.col("__routes"), F.array().cast("array<struct<no_query:boolean,route_id:bigint,path:string,query:string>>")),
        lambda r: segments_match(path, r["path"]) & query_matches(query, r["query"]),
    )
    return joined.withColumn("route_id", F.try_element_at(hits, F.lit(1))["route_id"]).drop("__r_service", "__r_key", "__routes")


def route_hits(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests and distinct clients per catalog route (zero counts kept),
    plus one row with a null route_id for requests matching no route."""
    matched = match_routes(requests, catalog)
    counts = matched.groupBy("route_id").agg(count_all().alias("requests"), F.countDistinct("ip").alias("clients"))
    ids = catalog.select("route_id").distinct()
    known = ids.join(counts, "route_id", "left").select(
        "route_id",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("clients", F.lit(0)).cast("bigint").alias("clients"),
    )
    unknown = counts.filter(F.col("route_id").isNull())
    return known.unionByName(unknown)


def unknown_routes(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per service and path, requests that match no catalog route."""
    matched = match_routes(requests, catalog).filter(F.col("route_id").isNull())
    return matched.groupBy("service", "path").agg(
        count_all().alias("requests"),
        F.countDistinct("ip").alias("clients"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )


def query_param_counts(requests: DataFrame) -> DataFrame:
    """Per service and query parameter name: requests using it and the
    number of distinct raw values."""
    q = url_query(F.col("url"))
    params = requests.select(
        "service", "topic", "partition", "offset", F.explode(F.split(q, "&")).alias("param")
    ).filter(F.col("param") != "")
    params = params.select(
        "service", "topic", "partition", "offset",
        F.substring_index("param", "=", 1).alias("name"),
        F.when(F.instr("param", "=") > 0, F.expr("substr(param, instr(param, '=') + 1)")).otherwise(F.lit("")).alias("value"),
    )
    per_request = params.groupBy("service", "name").agg(
        F.countDistinct("topic", "partition", "offset").alias("requests"),
        F.countDistinct("value").alias("distinct_values"),
    )
    return per_request


def probe_paths(catalog: DataFrame) -> DataFrame:
    """Distinct paths of routes of kind 'probe', on any service."""
    return catalog.filter(F.col("kind") == "probe").select(F.col("path").alias("__probe_path")).distinct()


def with_probe_flag(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with ``path`` and ``is_probe`` (path equals a probe route's)."""
    req = requests.withColumn("path", url_path(F.col("url")))
    probes = _sized_broadcast(probe_paths(catalog), MAX_BROADCAST_ROUTES)
    return req.join(probes, F.col("path") == F.col("__probe_path"), "left").withColumn(
        "is_probe", F.col("__probe_path").isNotNull()
    ).drop("__probe_path")


def probe_scanners(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clients that requested probe paths, with their activity span."""
    flagged = with_probe_flag(requests, catalog)
    per_ip = flagged.groupBy("ip").agg(
        F.count(F.when(F.col("is_probe"), 1)).alias("probe_requests"),
        count_all().alias("requests"),
        F.countDistinct(F.when(F.col("is_probe"), F.col("path"))).cast("int").alias("probe_paths"),
        F.count(F.when(F.col("status") == "404", 1)).alias("not_found"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return per_ip.filter(F.col("probe_requests") > 0)
