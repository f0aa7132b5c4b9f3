"""Streamed reports over a table that is a folder of several files, as large
tables are. The requests are made up for the tests."""

import datetime as dt

import pytest

from logtide.plans import streams
from logtide.schema import MESSAGE_SCHEMA

NOON = dt.datetime(2026, 3, 5, 12)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Six failed requests in six seconds, in two files that share one message."""
    folder = str(tmp_path_factory.mktemp("tables"))
    line = '192.0.2.1 - - [2026-03-05T12:00:0{}Z] "GET https://user.shopfront.test/ HTTP/1.1" 500 5000\n'
    for offsets in (range(4), range(3, 6)):
        rows = [("user", 0, o, (NOON + dt.timedelta(seconds=o)).replace(tzinfo=dt.timezone.utc), 0, None, bytearray(line.format(o), "ascii")) for o in offsets]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/raw_messages.parquet")
    return folder


def seen(df, *columns):
    texts = [f"date_format({c}, 'HH:mm:ss') {c}" if t == "timestamp" else c for c, t in df.dtypes if c in columns]
    return sorted(tuple(r) for r in df.selectExpr(texts).collect())


def test_deduplicated_messages(spark, tables):
    assert seen(streams.dedup_payloads_stream_job(spark, tables), "topic", "partition", "offset") == [("user", 0, o) for o in range(6)]


def test_error_alerts(spark, tables):
    alerts = streams.error_alerts_stream_job(spark, tables)
    assert seen(alerts, *alerts.columns) == [("user", "12:00:00", 6, 6, 1.0)]


def test_service_totals(spark, tables):
    totals = streams.live_service_totals_stream_job(spark, tables)
    assert seen(totals, *totals.columns) == [("user", 6, 30_000, 6)]


def test_sessions(spark, tables):
    sessions = streams.sessions_stream_job(spark, tables)
    assert seen(sessions, *sessions.columns) == [("192.0.2.1", "12:00:00", "12:00:05", 6)]


def test_sliding_rates(spark, tables):
    rates = streams.sliding_rates_stream_job(spark, tables)
    assert seen(rates, *rates.columns) == [("user", f"{minute}:00", 6, 0.02) for minute in ("11:56", "11:57", "11:58", "11:59", "12:00")]


def test_windowed_counts(spark, tables):
    counts = streams.windowed_counts_stream_job(spark, tables)
    assert seen(counts, *counts.columns) == [("user", "12:00:00", 6, 30_000, 6)]
