"""Streams against batch results, restarts and replayed batches."""

import os
import tempfile

from pyspark.sql import functions as F

from logtide.functions.timefmt import floor_div
from logtide.operators.messages import distinct_messages
from logtide.plans.common import raw_messages
from logtide.schema import MESSAGE_SCHEMA, POINT_COLUMNS
from logtide.sources.topics import read_topic_files
from logtide.streaming.pipelines import ingest, run_bounded, start_load, start_transcode, transcode, write_loaded
from logtide.streaming.sinks import overwrite_partitions, unseen_messages
from tests.compare import normalise, spark_rows
from tests.conftest import tables_dir


def _split_input(spark, folder, out):
    raw = spark.read.schema(MESSAGE_SCHEMA).parquet(os.path.join(folder, "raw_messages.parquet"))
    # Later files carry later broker times, as a topic's appended data does.
    cut = raw.selectExpr("percentile_approx(timestamp, 0.9)").first()[0]
    first = raw.filter(F.col("timestamp") < F.lit(cut))
    second = raw.filter(F.col("timestamp") >= F.lit(cut))
    first.coalesce(1).write.parquet(os.path.join(out, "part1"))
    second.coalesce(1).write.parquet(os.path.join(out, "part2"))


def test_transcode_stream_restart_equals_batch(spark):
    folder = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    _split_input(spark, folder, os.path.join(work, "staged"))
    source = os.path.join(work, "source")
    os.makedirs(source)
    topics, rejects, ck = (os.path.join(work, p) for p in ("topics", "rejects", "ck"))

    def run_once():
        stream = read_topic_files(spark, source, stream=True, max_files_per_trigger=1)
        run_bounded(spark, start_transcode, stream, topics, rejects, ck)

    def publish(part):
        staged = os.path.join(work, "staged", part)
        for name in os.listdir(staged):
            if name.endswith(".parquet"):
                os.rename(os.path.join(staged, name), os.path.join(source, f"{part}-{name}"))

    # First run sees one file; the restart from the checkpoint sees only the new one.
    publish("part1")
    run_once()
    publish("part2")
    run_once()

    encoded, rejected = transcode(distinct_messages(raw_messages(spark, folder)))
    got = normalise(spark_rows(spark.read.parquet(topics), ["topic", "partition", "offset", "value"]))
    assert got == normalise(spark_rows(encoded, ["topic", "partition", "offset", "value"]))
    got_rej = normalise(spark_rows(spark.read.parquet(rejects), ["topic", "partition", "offset", "reject_reason"]))
    assert got_rej == normalise(spark_rows(rejected, ["topic", "partition", "offset", "reject_reason"]))


def test_replayed_batch_adds_no_rows(spark):
    folder = tables_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="replay-test-")
    pts, rej = os.path.join(work, "points"), os.path.join(work, "rejects")
    msgs = distinct_messages(raw_messages(spark, folder))
    t = spark.range(1).select(F.current_timestamp()).first()[0]
    for _ in range(2):
        points, rejects = ingest(msgs, t, 5)
        write_loaded(points, rejects, pts, rej, 5)
    points, rejects = ingest(msgs, t, 5)
    assert spark.read.parquet(pts).count() == points.count()
    assert spark.read.parquet(rej).count() == rejects.count()
    got = normalise(spark_rows(spark.read.parquet(pts).select(*POINT_COLUMNS)))
    assert got == normalise(spark_rows(points.select(*POINT_COLUMNS)))


def test_fail_mode_stops_at_first_bad_line(spark):
    import pytest

    folder = tables_dir("sf0.001")
    msgs = distinct_messages(raw_messages(spark, folder))
    encoded, _ = transcode(msgs, on_error="fail")
    with pytest.raises(Exception):
        encoded.write.format("noop").mode("overwrite").save()


LINE = '192.0.2.1 - - [{}] "GET https://user.shopfront.test/ HTTP/1.1" 200 5000\n'


def test_late_messages_and_copies_across_batches(spark):
    """Files out of time order, one batch each: a message days older than the
    rest arrives, and copies of earlier messages are not written again."""
    import datetime as dt

    work = tempfile.mkdtemp(prefix="late-test-")
    day = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    files = [[(0, 0), (1, 0), (1, 0)], [(2, -3), (0, 0)], [(3, 1), (2, -3), (4, -6)]]  # (offset, days after)
    for i, rows in enumerate(files):
        rows = [("user", 0, o, day + dt.timedelta(days=d), 0, None,
                 bytearray(LINE.format((day + dt.timedelta(days=d)).strftime("%Y-%m-%dT%H:%M:%SZ")), "ascii") if o != 3 else None) for o, d in rows]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{work}/staged{i}")
        part = next(n for n in os.listdir(f"{work}/staged{i}") if n.endswith(".parquet"))
        os.makedirs(f"{work}/source", exist_ok=True)
        os.link(f"{work}/staged{i}/{part}", f"{work}/source/{i}.parquet")
        os.utime(f"{work}/source/{i}.parquet", (1e9 + i, 1e9 + i))
    for start, raw in ((start_transcode, {}), (start_load, {"raw": True})):
        out, rejects, ck = (f"{work}/{start.__name__}-{p}" for p in ("out", "rejects", "ck"))
        run_bounded(spark, start, read_topic_files(spark, f"{work}/source", stream=True, max_files_per_trigger=1), out, rejects, ck, **raw)
        assert sorted(r.offset for r in spark.read.parquet(out).collect()) == [0, 1, 2, 4]
        assert [r.offset for r in spark.read.parquet(rejects).collect()] == [3]
        # A retry of the last batch must not take its own first attempt for a copy.
        again = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/source/2.parquet")
        assert sorted(r.offset for r in unseen_messages(again, [out, rejects], 2).collect()) == [3, 4]


def test_floor_division_at_both_ends_of_the_range(spark):
    values = [-(2**63), -(2**63) + 1, -1_000_000_001, -1, 0, 1, 999, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert [r[0] for r in df.select(floor_div(F.col("x"), 1000)).collect()] == [v // 1000 for v in values]


def test_narrow_rows_fill_several_files(spark, monkeypatch):
    monkeypatch.setattr("logtide.streaming.sinks.FILE_ROWS", 100)
    path = os.path.join(tempfile.mkdtemp(prefix="files-test-"), "keys")
    overwrite_partitions(spark.range(1000).withColumn("batch_id", F.lit(1)), path, ["batch_id"])
    written = spark.read.parquet(path)
    assert written.count() == 1000 and len(written.inputFiles()) >= 10
