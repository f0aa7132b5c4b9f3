"""Expiry of topics and points, on small tables made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from logtide.schema import MESSAGE_SCHEMA, POINT_SCHEMA
from logtide.streaming.retention import HOUR, ExpiringTable, HourlyHistory, partition_losses
from tests.compare import normalise

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)


def micros(hours):
    return int((NOON + dt.timedelta(hours=hours)).timestamp()) * 1_000_000


def messages(spark, rows):
    return spark.createDataFrame([(t, 0, o, NOON + dt.timedelta(hours=h), 0, None, bytearray(b"x")) for t, o, h in rows], MESSAGE_SCHEMA)


def slices(table):
    return sorted(n for n in os.listdir(table.folder.removeprefix("file:")) if n.startswith("slice="))


def test_scan_returns_exactly_what_is_left_and_expiring_again_deletes_nothing(spark):
    table = ExpiringTable(messages(spark, [("user", 1, -3), ("user", 2, -1.5), ("user", 3, -1.25), ("user", 3, -1.25), ("user", 4, 0)]), "timestamp", "t", HOUR)
    stream = table.read(stream=True)
    assert table.expire(micros(-1.4)) == 1
    assert sorted(r.offset for r in table.read().collect()) == [3, 3, 4]
    left = slices(table)
    assert table.expire(micros(-1.4)) == 0 and table.expire(micros(-5)) == 0 and slices(table) == left
    assert sorted(r.offset for r in table.read().collect()) == [3, 3, 4]
    # A stream that was opened before reads what is there.
    query = stream.writeStream.format("memory").queryName("left").trigger(availableNow=True).start()
    query.awaitTermination()
    assert {3, 4} <= {r.offset for r in spark.table("left").collect()}
    table.expire(micros(9))
    assert table.read().count() == 0 and not slices(table)


def test_losses_of_a_group(spark):
    rows = messages(spark, [("a", 1, -3), ("a", 2, -2), ("a", 2, -2), ("a", 3, 0), ("b", 7, -9)]).withColumn("group_id", F.concat(F.lit("g-"), "topic"))
    positions = spark.createDataFrame([("g-a", "a", 0, 2)], "group_id string, topic string, partition int, committed_offset long")
    got = {r.topic: tuple(r)[2:] for r in partition_losses(rows, positions, micros(-1)).collect()}
    assert got == {"a": (1, 2, 3, 1), "b": (0, 1, None, 1)}


def points(spark):
    """(service, url, status, bytes, offset, hours): legacy points have no offset."""
    rows = [("user", "u", "200", 5, 1, -50), ("user", "u", "404", 7, 1, -20), ("user", "u", "0500", 1, 2, -50), (None, "https://post.x/y", "9" * 30, 2, None, -50),
            (None, "https://post.x/y", "9" * 30, 2, None, -50), (None, "none", "20x", 3, None, -49.5), ("mail", "u", "399", 4, 3, -1), ("mail", "u", "500", 4, 4, -21)]
    full = [dict(measurement="m", time=NOON + dt.timedelta(hours=h), url=u, status=s, byte=b, service=v, offset=o, topic=o and "t", partition=o and 0, batch_id=o)
            for v, u, s, b, o, h in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in POINT_SCHEMA.names) for r in full], POINT_SCHEMA)


def test_history_of_expired_points(spark):
    def stepwise(*boundaries):
        history = HourlyHistory(ExpiringTable(points(spark), "time", "p"))
        for hours in boundaries:
            history.archive(micros(hours))
        return sorted((r.service or "", int((r.hour - dt.datetime(2026, 3, 5, 12)).total_seconds() // 3600) if r.hour.tzinfo is None else 0, r.requests, int(r.bytes), r.errors)
                      for r in history.read().collect()), normalise(history.points.read().collect())

    at_once, left = stepwise(-10)
    # The copy stored twice counts once, in the hour of its last copy.
    assert [r[2:] for r in at_once] == [(1, 3, 0), (1, 4, 1), (2, 4, 2), (1, 1, 1), (1, 7, 1)]
    assert sum(left.values()) == 1
    assert stepwise(-49.75, -30, -30, -10) == (at_once, left) and stepwise(-10, -10, -40) == (at_once, left)


def test_history_after_a_crash_between_its_steps(spark):
    whole = HourlyHistory(ExpiringTable(points(spark), "time", "p"))
    whole.archive(micros(-10))
    stopped = HourlyHistory(ExpiringTable(points(spark), "time", "p"))
    expire, stopped.points.expire = stopped.points.expire, lambda boundary: None
    stopped.archive(micros(-30))  # sums written, boundary not noted
    assert stopped.read().count() == 0 and stopped.points.read().count() == 8
    stopped.points.expire = expire
    stopped.archive(micros(-10))
    assert normalise(stopped.read().collect()) == normalise(whole.read().collect())
