"""Client sessions and navigation, without funnelling a client into one task.

A session is a run of one client's requests (ordered by event time, then
topic, partition, offset) with gaps below 30 minutes. A single client may
send a large share of all traffic, so ordering work is split by (client,
time chunk): each chunk is ordered on its own, and only a per-chunk summary
(last request) is ordered per client to stitch chunks together.
The per-client tables that remain are one row per chunk or per session
segment, never one row per request.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.timefmt import MICROS_PER_SECOND, floor_div
from logtide.functions.urls import url_path
from logtide.operators.traffic import count_all

GAP_SECONDS = 30 * 60
# Ordering is split into chunks of this much event time per client, so even a
# client sending a large share of all traffic is ordered in many small tasks.
CHUNK_SECONDS = 600
ORDER = ["__t", "topic", "partition", "offset"]


def with_previous(requests: DataFrame, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Requests (ip, event_time, topic, partition, offset, service, url ...)
    with ``__t`` (event micros), ``__chunk`` and the client's previous
    request in global order: ``__prev_t``, ``__prev_service``, ``__prev_path``."""
    df = requests.withColumn("__t", F.unix_micros("event_time")).withColumn("path", url_path(F.col("url")))
    df = df.withColumn("__chunk", floor_div(F.col("__t"), chunk_seconds * MICROS_PER_SECOND))
    in_chunk = Window.partitionBy("ip", "__chunk").orderBy(*ORDER)
    prev = F.lag(F.struct(F.col("__t").alias("t"), "service", "path")).over(in_chunk)
    df = df.withColumn("__prev", prev)
    order_key = F.struct(*[F.col(c) for c in ORDER])
    chunks = df.groupBy("ip", "__chunk").agg(
        F.max_by(F.struct(F.col("__t").alias("t"), "service", "path"), order_key).alias("__last")
    )
    chunk_order = Window.partitionBy("ip").orderBy("__chunk")
    chunks = chunks.select("ip", "__chunk", F.lag("__last").over(chunk_order).alias("__chunk_prev"))
    df = df.join(chunks, ["ip", "__chunk"], "left")
    p = F.coalesce(F.col("__prev"), F.col("__chunk_prev"))
    return (
        df.withColumn("__prev_t", p["t"])
        .withColumn("__prev_service", p["service"])
        .withColumn("__prev_path", p["path"])
        .drop("__prev", "__chunk_prev")
    )


def assign_sessions(requests: DataFrame, gap_seconds: int = GAP_SECONDS, chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Requests with ``session_start``, the first event time of their session."""
    gap = gap_seconds * MICROS_PER_SECOND
    df = with_previous(requests, chunk_seconds)
    df = df.withColumn("__start", F.col("__prev_t").isNull() | ((F.col("__t") - F.col("__prev_t")) >= gap))
    in_chunk = Window.partitionBy("ip", "__chunk").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__seg", F.sum(F.col("__start").cast("int")).over(in_chunk))
    segments = df.groupBy("ip", "__chunk", "__seg").agg(F.min("__t").alias("__seg_first"))
    seg_order = Window.partitionBy("ip").orderBy("__chunk", "__seg").rowsBetween(Window.unboundedPreceding, 0)
    # A segment opens a session unless it continues the previous chunk's (seg 0).
    opens = F.when(F.col("__seg") > 0, F.col("__seg_first"))
    segments = segments.withColumn("__session_t", F.max(opens).over(seg_order)).select(
        "ip", "__chunk", "__seg", "__session_t"
    )
    df = df.join(segments, ["ip", "__chunk", "__seg"])
    return df.withColumn("session_start", F.timestamp_micros("__session_t"))


def client_sessions(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """One row per session: ip, start, end, requests, distinct services and paths."""
    df = assign_sessions(requests, gap_seconds)
    return df.groupBy("ip", "session_start").agg(
        F.max("event_time").alias("session_end"),
        count_all().alias("requests"),
        F.countDistinct("service").cast("int").alias("services"),
        F.countDistinct("path").alias("paths"),
    )


def page_transitions(requests: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Counts of moves from one (service, path) to the next within sessions."""
    gap = gap_seconds * MICROS_PER_SECOND
    df = with_previous(requests)
    moves = df.filter(F.col("__prev_t").isNotNull() & ((F.col("__t") - F.col("__prev_t")) < gap))
    return moves.groupBy(
        F.col("__prev_service").alias("from_service"),
        F.col("__prev_path").alias("from_path"),
        F.col("service").alias("to_service"),
        F.col("path").alias("to_path"),
    ).agg(count_all().alias("transitions"))


def page_rank(transitions: DataFrame, checkpoint: Callable[[DataFrame], DataFrame], damping: float = 0.85, tolerance: float = 1e-10,
              checkpoint_every: int = 10) -> DataFrame:
    """Stationary rank of the (service, path) nodes of the transition graph.

    Jumps and the mass of nodes without a way out are both spread evenly over all
    nodes, so the ranks are, up to a factor, the solution of
    x(v) = 1/N + damping * (sum over a of x(a) w(a,v)/out(a)). The rest of that
    series shrinks by ``damping`` in each round, which tells how many rounds
    bring the total error below ``tolerance``. A round is one join and one
    aggregation that use the last ranks once, so its plan grows by a constant
    step until ``checkpoint`` cuts it."""
    def node(service: str, path: str) -> Column:
        return F.struct(F.col(service).alias("service"), F.col(path).alias("path"))

    # Nodes and edges come from the same transitions, which are worked out once.
    moves = checkpoint(transitions.select(node("from_service", "from_path").alias("node"), node("to_service", "to_path").alias("to"), "transitions"))
    out = moves.groupBy("node").agg(F.sum("transitions").alias("out"))
    shares = moves.join(out, "node").select("node", "to", (damping * F.col("transitions") / F.col("out")).alias("share"))
    nodes = checkpoint(moves.select("node").union(moves.select("to")).distinct())
    count = nodes.count()
    if not count:
        return nodes.select("node.service", "node.path", F.lit(0.0).alias("rank"))
    # An edge of no weight from each node to itself keeps nodes that nothing leads to.
    # Edges lie by node, so that a round's join moves the ranks alone.
    edges = checkpoint(shares.unionByName(nodes.select("node", F.col("node").alias("to"), F.lit(0.0).alias("share"))).repartition("node"))
    ranks = nodes.select("node", F.lit(1.0 / count).alias("rank"))
    for done in range(1, 1 + ceil(log(tolerance * (1 - damping)) / log(damping))):
        ranks = edges.join(ranks, "node").groupBy(F.col("to").alias("node")) \
            .agg((F.sum(F.col("rank") * F.col("share")) + 1.0 / count).alias("rank"))
        if done % checkpoint_every == 0:
            ranks = checkpoint(ranks)
    ranks = checkpoint(ranks)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node.service", "node.path", (F.col("rank") / total).alias("rank"))
