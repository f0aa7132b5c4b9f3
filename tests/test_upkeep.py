"""Merging small files and erasing clients, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from logtide.operators.wire import encoded_value
from logtide.schema import MESSAGE_SCHEMA, POINT_SCHEMA, RECORD_FIELDS
from logtide.streaming.compaction import CompactedPoints
from logtide.streaming.erasure import dated_copy, erase, in_encoded_messages, in_raw_messages, in_rows
from tests.compare import normalise

DAY = dt.datetime(2026, 3, 1, 12, tzinfo=dt.timezone.utc)


def points(spark, *rows):  # (day, batch, byte)
    made = [dict(date=(DAY + dt.timedelta(days=d)).date(), time=DAY + dt.timedelta(days=d), batch_id=b, byte=n, url="u" * 50) for d, b, n in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in POINT_SCHEMA.names) for r in made], POINT_SCHEMA)


def seen(table):
    return sorted((r.date.day, r.batch_id or 0, r.byte) for r in table.read().collect())


def test_compaction_keeps_rows_and_replays(spark, monkeypatch):
    table = CompactedPoints(spark)
    assert table.read().count() == 0 and table.compact() == []
    rows = [(0, None, 1), (0, None, 1), (0, 1, 2), (0, 2, 3), (1, 2, 4), (2, 3, 5), (2, 4, 6)]
    table.load(points(spark, *rows))
    want = sorted((d + 1, b or 0, n) for d, b, n in rows)
    # Stopped after the merged dates were written and before the batches went.
    with monkeypatch.context() as broken:
        broken.setattr("logtide.streaming.compaction.remove_folder", lambda *_: 1 / 0)
        try:
            table.compact()
        except ZeroDivisionError:
            pass
    assert seen(table) == want
    assert [d.day for d in table.compact()] == [1, 3]  # the day between has one file
    assert seen(table) == want and {r.files for r in table.files().collect()} == {1}
    assert table.compact() == []
    table.load(points(spark, (2, 4, 60), (2, 4, 61)))  # the batch is replayed with other rows
    table.load(points(spark, (0, None, 7)))
    want = [(1, 0, 7), (1, 1, 2), (1, 2, 3), (2, 2, 4), (3, 3, 5), (3, 4, 60), (3, 4, 61)]
    assert seen(table) == want
    assert [d.day for d in table.compact()] == [1, 3] and seen(table) == want


def test_large_dates_keep_several_files(spark):
    table, target = CompactedPoints(spark), 20_000
    for batch in range(4):
        rows = spark.range(6000).select(F.lit(DAY.date()).alias("date"), F.lit(batch).cast("long").alias("batch_id"), F.sha2(F.concat(F.lit(batch), "id"), 256).alias("url"))
        table.load(rows.repartition(12).select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in POINT_SCHEMA.fields]))
    table.compact(target)
    [day] = table.files().collect()
    assert 1 < day.files <= 1 + 2 * day.bytes / target and table.read().select("url").distinct().count() == table.read().count() == 24_000


def message(offset, key, value):
    return ("t", 0, offset, DAY + dt.timedelta(hours=offset), 0, key, value)


def test_clients_are_erased_from_messages(spark):
    values = [b"10.0.0.1 - -", b"x10.0.0.1", b"110.0.0.1", b"10.0.0.12", b"\xff1.10.0.0.1\xfe", None, b"", b"9.9.9.9,8.8.8.8", b"10.0.0.1 - -"]
    rows = [message(i, None, v and bytearray(v)) for i, v in enumerate(values)] + [message(50, bytearray(b"8.8.8.8"), None)]
    table = dated_copy(spark.createDataFrame(rows, MESSAGE_SCHEMA), "timestamp", "m")
    assert erase(table, in_raw_messages(["10.0.0.1"])) == (4, 6)
    assert erase(table, in_raw_messages(["10.0.0.1"])) == (0, 6) and erase(table, in_raw_messages([])) == (0, 6)
    assert erase(table, in_raw_messages(["7.7.7.7", "8.8.8.8"])) == (2, 4)
    at_once = dated_copy(spark.createDataFrame(rows, MESSAGE_SCHEMA), "timestamp", "m")
    erase(at_once, in_raw_messages(["8.8.8.8", "10.0.0.1", "7.7.7.7"]))
    assert normalise(at_once.read().collect()) == normalise(table.read().collect())
    assert sorted(r.offset for r in table.read().collect()) == [2, 3, 5, 6]
    query = table.read(stream=True).writeStream.format("memory").queryName("left_over").trigger(availableNow=True).start()
    query.awaitTermination()
    assert sorted(r.offset for r in spark.table("left_over").collect()) == [2, 3, 5, 6]


def test_clients_are_erased_from_encoded_messages(spark):
    # A url of 24 characters has the length byte '0', right before its text.
    urls = ["10.0.0.1/" + "x" * 15, "https://a.test/?c=10.0.0.1", "https://a.test/110.0.0.1", "https://a.test/"]
    fields = [tuple(u if f == "url" else "1" for f in RECORD_FIELDS) for u in urls]
    data = [bytes(r.value) for r in spark.createDataFrame(fields, RECORD_FIELDS).select(encoded_value().alias("value")).collect()]
    data += [data[0][:-3], data[2][:-3], data[3][:-3], None]  # cut off behind the url
    rows = [message(i, None, v and bytearray(v)) for i, v in enumerate(data)]
    table = dated_copy(spark.createDataFrame(rows, MESSAGE_SCHEMA), "timestamp", "a")
    erased = erase(table, in_encoded_messages(["10.0.0.1"]))
    left = sorted(r.offset for r in table.read().collect())
    assert (erased, left) == ((4, 4), [2, 3, 6, 7])


def test_clients_are_erased_from_rows(spark):
    rows = [("10.0.0.1", "x", DAY), ("a", "see 10.0.0.1.", None), ("a", None, None), (None, "10.0.0.10", DAY)]
    table = dated_copy(spark.createDataFrame(rows, "ip string, note string, seen timestamp"), "seen", "r")
    assert erase(table, in_rows(["10.0.0.1"])) == (2, 2)


def test_merged_files_are_written_without_sorting(spark, monkeypatch):
    """A partitioned write sorts each task's rows, which holds a whole file's."""
    table = CompactedPoints(spark)
    table.load(points(spark, (0, 1, 1), (0, 2, 2), (1, 1, 3), (1, 2, 4)))
    monkeypatch.setattr("pyspark.sql.readwriter.DataFrameWriter.partitionBy", lambda *_: 1 / 0)
    assert [d.day for d in table.compact()] == [1, 2] and seen(table) == [(1, 1, 1), (1, 2, 2), (2, 1, 3), (2, 2, 4)]
