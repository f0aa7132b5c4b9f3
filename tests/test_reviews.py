"""Incidents, budgets, main hosts and repaired lines against results written by
hand. All requests and log lines are made up."""

import datetime as dt
import random

from logtide.operators.budgets import exact_percentile
from logtide.operators.client_hosts import ClientHosts, main_hosts
from logtide.operators.incidents import incident_timeline
from logtide.operators.recovery import with_repairs
from logtide.schema import REJECT_SCHEMA

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
REQUEST = "service string, event_time timestamp, ip string, url string, status string"


def requests(*parts):
    """(service, minute, number, status, path)"""
    return [(s, NOON + dt.timedelta(minutes=m), f"10.0.0.{i}", f"https://x.test{path}", status) for s, m, n, status, path in parts for i in range(n)]


def minutes(row):
    return [round((t.replace(tzinfo=dt.timezone.utc) - NOON).total_seconds() / 60) if t.tzinfo is None else round((t - NOON).total_seconds() / 60) for t in (row.started, row.ended)]


def test_incidents_join_buckets_up_to_fifteen_minutes_apart(spark):
    rows = requests(("a", 0, 5, "500", "/b"), ("a", 4, 1, "503", "/a"), ("a", 7, 30, "200", "/c"), ("a", 15, 5, "502", "/a"), ("a", 19, 20, "200", "/ok"),
                    ("a", 35, 5, "500", "/z"), ("b", 15, 4, "500", "/z"), ("b", 30, 5, "500", "/z"), ("b", 31, 21, "200", "/z"))
    found = incident_timeline(spark.createDataFrame(rows, REQUEST)).collect()
    got = sorted((r.service, *minutes(r), r.requests, r.server_errors, r.clients, r.worst_path) for r in found)
    # The bucket at 30 has 5 errors in 26 requests, under a fifth; the one at 35 starts 20 minutes after the one before.
    assert got == [("a", 0, 20, 61, 11, 5, "/a"), ("a", 35, 40, 5, 5, 5, "/z")]
    assert incident_timeline(spark.createDataFrame(rows, REQUEST), 12).count() == 0


def test_percentile_of_values_of_any_size(spark):
    rng = random.Random(6)
    values = {k: [rng.choice([0, 1, 65_535, 65_536, rng.randrange(10**6), 2**62 + rng.randrange(99)]) for _ in range(n)] for k, n in ((1, 1), (2, 20), (3, 21), (4, 997))}
    counts = spark.createDataFrame([(k, v, 1) for k, vs in values.items() for v in vs], "k long, value long, n long").groupBy("k", "value").sum("n").withColumnRenamed("sum(n)", "n")
    got = {r.k: r.value for r in exact_percentile(counts, "k", 95).collect()}
    assert got == {k: sorted(vs)[-(-95 * len(vs) // 100) - 1] for k, vs in values.items()}


def test_weeks_merged_again_change_nothing(spark, tmp_path):
    monday = dt.date(2026, 3, 2)
    weeks = [monday + dt.timedelta(days=7 * i) for i in range(4)]
    hosts = [[("x", "a"), ("y", "a")], [("x", "a")], [("x", "b"), ("z", "c")], [("x", "a"), ("y", "a")]]
    dimension = ClientHosts(spark, str(tmp_path))
    for week, rows in zip(weeks, hosts):
        dimension.merge(spark.createDataFrame(rows, "ip string, main_host string"), week)
        dimension.merge(spark.createDataFrame([("x", "other")], "ip string, main_host string"), weeks[0])
    assert sorted(map(tuple, dimension.read().collect()), key=lambda r: r[:2]) == [
        ("x", 1, "a", weeks[0], weeks[2]), ("x", 2, "b", weeks[2], weeks[3]), ("x", 3, "a", weeks[3], None), ("y", 1, "a", weeks[0], None), ("z", 1, "c", weeks[2], None)]


def test_main_host_of_a_week(spark):
    sunday, monday = (int(dt.datetime(2026, 3, d, h, tzinfo=dt.timezone.utc).timestamp()) * 10**9 for d, h in ((8, 23), (9, 0)))
    rows = [("x", "https://B.test/1", sunday), ("x", "https://a.test", sunday), ("x", "/relative", sunday), ("x", "http://c.test/?u=://d/", monday), ("x", "http://c.test/", -1)]
    got = sorted((str(r.week), r.main_host) for r in main_hosts(spark.createDataFrame(rows, "ip string, url string, event_ns long")).collect())
    assert got == [("1969-12-29", "c.test"), ("2026-03-02", "a.test"), ("2026-03-09", "c.test")]


def test_repaired_lines(spark):
    line = '192.0.2.1 - {} [{}] "GET {} HTTP/{}" 200 {}'
    good = "2026-03-05T12:00:00Z"
    cases = [
        (line.format("ann", good, "/a", "2", "-") + ' "https://r/" "Agent 1"\r\n ', ("/a", "2", 0, 0)),
        (line.format("-", "05/Mar/2026:21:00:00 +0900", "https://x/a", "1.1", "5"), ("https://x/a", "1.1", 5, 0)),
        ('{"log": "' + line.format("-", good, "/w", "1.1", "5").replace('"', '\\"') + '\\n"}', ("/w", "1.1", 5, -9)),
        ('{"log": "' + line.format("-", "2026-03-05T12:00:00+00:00", "/w", "1.1", "5").replace('"', '\\"') + '"}', ("/w", "1.1", 5, 0)),
        (line.format("-", "30/Feb/2026:21:00:00 +0900", "/a", "1.1", "5"), None),
        (line.format("-", "05/mar/2026:21:00:00 +0900", "/a", "1.1", "5"), None),
        (line.format("-", good, "/a", "1.1", "9" * 20), None),
        (line.format("-", good, "/a", "1.1", "5") + ' "only referer"', None),
        (line.format("a b", good, "/a", "1.1", "5"), None), ("", None), (None, None),
    ]
    rows = [("user", 0, i, None if text is None else bytearray(text, "utf8"), "no_match") for i, (text, _) in enumerate(cases)]
    found = {r.offset: r for r in with_repairs(spark.createDataFrame(rows, REJECT_SCHEMA)).collect()}
    for i, (_, expected) in enumerate(cases):
        r = found[i]
        got = (r.url, r.http_version, r.byte, round((r.timestamp / 10**9 - NOON.timestamp()) / 3600)) if r.recovered else None
        assert got == expected, cases[i]
