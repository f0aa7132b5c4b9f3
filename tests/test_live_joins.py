"""Relays, ingest runs and timed requests, whatever way their input arrives. All
log lines are made up for the tests."""

import datetime as dt
import random

import pytest

from logtide.operators.offsets import at_or_after
from logtide.schema import MESSAGE_SCHEMA
from logtide.sources.topics import follow_topic_files, kafka_source, read_topic_files, scan_messages
from logtide.streaming.relay import folder_target, kafka_target, start_relay
from logtide.streaming.runs import ingest_run
from logtide.streaming.timings import read_timed_requests, start_timed_requests

NOON = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
LINE = '192.0.2.1 - - [2026-03-05T12:00:00Z] "GET https://user.shop.test/{} HTTP/1.1" 200 50\n'
TIMING = "topic string, partition long, offset long, reported_at timestamp, duration_us long"


def messages(spark, offsets):
    """Every seventh one is no log line, and 3 and 4 have the same payload."""
    rows = [("user", o % 2, o, NOON + dt.timedelta(seconds=o), 0, None, bytearray(b"junk" if o % 7 == 0 else LINE.format(3 if o == 4 else o).encode())) for o in offsets]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1)


def test_relay_starts_at_the_end_and_repeats_nothing(spark, tmp_path):
    live, target, folder = f"{tmp_path}/live", f"{tmp_path}/encoded", f"{tmp_path}/relay"
    messages(spark, range(1, 3)).write.parquet(live)
    # A smaller offset can arrive later; copies come within a batch and across batches.
    for arriving in ([], [3, 4, 5, 5], [0, 4, 6, 7], [2], [8]):
        if arriving:
            messages(spark, arriving).write.mode("append").parquet(live)
        start_relay(follow_topic_files(spark, live, f"{tmp_path}/start", max_files_per_trigger=1), folder_target(target, 2), folder).awaitTermination()
    rows = read_topic_files(spark, target).collect()
    assert len({(r.topic, r.partition, r.offset) for r in rows}) == len(rows)
    paths = sorted(bytes(r.value).split(b"shop.test/")[1][:1] for r in rows)
    assert paths == [b"2", b"3", b"3", b"5", b"6", b"8"] and {r.topic for r in rows} == {"user_avro"}
    for partition in (0, 1):  # dense across batches
        offsets = sorted(r.offset for r in rows if r.partition == partition)
        assert offsets == list(range(len(offsets)))
    assert sorted(r.offset for r in spark.read.parquet(f"{folder}/rejects").collect()) == [0, 7]


def test_batch_tried_again_replaces_what_it_published(spark, tmp_path):
    publish = folder_target(f"{tmp_path}/t", 2)
    records = [spark.createDataFrame([("a", 0, 10 * b + i, bytearray(b"same")) for i in range(5)], "topic string, partition int, offset long, value binary") for b in (0, 1)]
    for batch in (0, 1, 1):
        publish(records[batch], batch)
    rows = [(r.partition, r.offset) for r in read_topic_files(spark, f"{tmp_path}/t").collect()]
    assert len(rows) == len(set(rows)) == 10


def test_kafka_options(spark):
    assert kafka_source("b:9092", ["user", "post"], "latest", maxOffsetsPerTrigger="5") == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "user,post", "startingOffsets": "latest", "maxOffsetsPerTrigger": "5"}
    with pytest.raises(Exception, match="(?i)kafka"):  # the connector isn't installed here
        kafka_target("b:9092")(spark.createDataFrame([("a", bytearray(b"x"))], "topic string, value binary"), 0)


def test_runs_go_on_where_the_last_one_stopped(spark, tmp_path):
    folder = f"{tmp_path}/runs"
    begin = spark.createDataFrame([("user", 0, 2), ("user", 1, 1), ("mail", 0, 5)], "topic string, partition int, offset long")
    reports = [{(r.topic, r.partition): tuple(r)[3:] for r in ingest_run(scan_messages(messages(spark, offsets)), begin, folder, "g").collect()}
               for offsets in ([1, 2, 3, 4, 4, 7], [1, 2, 3, 4, 7], range(1, 12))]
    assert reports[0] == {("user", 0): (2, 5, 2, 0), ("user", 1): (1, 8, 2, 1), ("mail", 0): (5, 5, 0, 0)}
    assert reports[1] == {("user", 0): (5, 5, 0, 0), ("user", 1): (8, 8, 0, 0), ("mail", 0): (5, 5, 0, 0)}
    assert reports[2] == {("user", 0): (5, 11, 3, 0), ("user", 1): (8, 12, 2, 0), ("mail", 0): (5, 5, 0, 0)}
    assert sorted(r.offset for r in spark.read.parquet(f"{folder}/points").collect()) == [1, 2, 3, 4, 6, 8, 9, 10, 11]


def test_run_that_fails_before_saving_is_made_up_for(spark, tmp_path, monkeypatch):
    from logtide.streaming import runs

    begin = spark.createDataFrame([("user", 0, 0), ("user", 1, 0)], "topic string, partition int, offset long")
    save = runs.overwrite_partitions

    def fail(*_):
        raise OSError("no space")

    monkeypatch.setattr(runs, "overwrite_partitions", fail)
    with pytest.raises(OSError):
        ingest_run(scan_messages(messages(spark, range(5))), begin, str(tmp_path), "g")
    monkeypatch.setattr(runs, "overwrite_partitions", save)
    assert {r.run for r in ingest_run(scan_messages(messages(spark, range(6))), begin, str(tmp_path), "g").collect()} == {1}
    assert sorted(r.offset for r in spark.read.parquet(f"{tmp_path}/points").collect()) == [1, 2, 3, 4, 5]


def test_start_positions_reach_the_scan(spark, tmp_path):
    messages(spark, range(10)).write.parquet(f"{tmp_path}/m")
    found = spark.read.parquet(f"{tmp_path}/m").where(at_or_after([("user", 0, 4), ("mail", 0, 0)]))
    assert sorted(r.offset for r in found.collect()) == [1, 3, 4, 5, 6, 7, 8, 9]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset,4)" in plan.split("PushedFilters")[1]


@pytest.mark.parametrize("seed", range(3))
def test_timed_requests_in_any_order_and_batches(spark, tmp_path, seed):
    def report(offset, seconds, duration):
        return ("user", offset % 2, offset, NOON + dt.timedelta(seconds=offset + seconds), duration)

    timings = [report(1, 5, 10), report(1, 5, 30), report(1, 4, 99), report(2, 600, 20), report(3, 601, 7), report(4, -1, 7), report(5, 1, -1), report(5, 1, None),
               report(6, 2, 60), report(6, 2, 60), report(99, 1, 5)]
    expected = {1: 30, 2: 20, 3: None, 4: None, 5: None, 6: 60}
    rng = random.Random(seed)
    facts = [("raw", o) for o in [1, 2, 3, 4, 5, 6, 6, 0]] + [("timings", t) for t in timings]
    rng.shuffle(facts)
    for name, schema in (("raw", MESSAGE_SCHEMA), ("timings", TIMING)):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{tmp_path}/{name}")
    for at in range(0, len(facts), 7):  # the stream is started again for each part
        part = facts[at : at + 7]
        for name, frame in (("raw", lambda own: messages(spark, own)), ("timings", lambda own: spark.createDataFrame(own, TIMING))):
            if own := [f[1] for f in part if f[0] == name]:
                frame(own).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}")
        start_timed_requests(read_topic_files(spark, f"{tmp_path}/raw", stream=True, max_files_per_trigger=1),
                             spark.readStream.schema(TIMING).parquet(f"{tmp_path}/timings"), f"{tmp_path}/out").awaitTermination()
    rows = read_timed_requests(spark, f"{tmp_path}/out").collect()
    assert len(rows) == 6 and {r.offset: r.duration_us for r in rows} == expected
