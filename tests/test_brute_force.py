"""Jobs compared with a brute-force Python pass over the same small tables."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logtide.operators import sessions
from logtide.operators.validate import accepted_requests
from logtide.plans import ingest, reports
from logtide.plans.common import raw_messages
from tests.compare import normalise, spark_rows
from tests.conftest import tables_dir
from tests.plain_python import accepted

TYPED = ["topic", "partition", "offset", "service", "ip", "timestamp", "method", "url", "http_version", "status", "byte"]


def python_accepted(folder):
    t = pq.read_table(os.path.join(folder, "raw_messages.parquet"), columns=["topic", "partition", "offset", "value"])
    return accepted(zip(*[t.column(c).to_pylist() for c in ["topic", "partition", "offset", "value"]]))


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_typed_records(spark, folder_name):
    folder = tables_dir(folder_name)
    got = normalise(spark_rows(ingest.typed_records_job(spark, folder), TYPED))
    want = normalise(python_accepted(folder))
    assert got == want


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_service_summary(spark, folder_name):
    folder = tables_dir(folder_name)
    rows = python_accepted(folder)
    want = {}
    for r in rows:
        svc, ip, status, b = r[3], r[4], r[9], r[10]
        s = want.setdefault(svc, [0, 0, 0, set()])
        s[0] += 1
        s[1] += b
        s[2] += int(int(status) >= 400)
        s[3].add(ip)
    want = {k: (v[0], v[1], v[2], len(v[3])) for k, v in want.items()}
    got = {r.service: (r.requests, r.bytes, r.errors, r.clients) for r in reports.service_summary_job(spark, folder).collect()}
    assert got == want


def python_sessions(rows, gap_us=30 * 60 * 10**6):
    by_ip = defaultdict(list)
    for r in rows:
        by_ip[r[4]].append((r[5] // 1000, r[0], r[1], r[2]))
    out = Counter()
    for ip, reqs in by_ip.items():
        reqs.sort()
        start = prev = reqs[0][0]
        n = 0
        for t, *_ in reqs:
            if t - prev >= gap_us:
                out[(ip, start, prev, n)] += 1
                start, n = t, 0
            n += 1
            prev = t
        out[(ip, start, prev, n)] += 1
    return out


@pytest.mark.parametrize("chunk_seconds", [60, 3600])
def test_sessions_stitch_across_chunks(spark, chunk_seconds):
    folder = tables_dir("sf0.001")
    req = accepted_requests(raw_messages(spark, folder))
    df = sessions.assign_sessions(req, chunk_seconds=chunk_seconds)
    got = df.groupBy("ip", "session_start").agg({"event_time": "max", "*": "count"}).collect()
    got = Counter(
        (r["ip"], int(r["session_start"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 10**6),
         int(r["max(event_time)"].replace(tzinfo=__import__("datetime").timezone.utc).timestamp() * 10**6), r["count(1)"])
        for r in got
    )
    assert got == python_sessions(python_accepted(folder))
