"""Merging batches into kept tables, ranking and spikes, on rows made up for the tests."""

import datetime as dt

import numpy as np

from logtide.operators.sessions import page_rank
from logtide.plans.models import error_spikes, merge_into_rollup


def at(hour, minute=0):
    return dt.datetime(2026, 3, 2, hour, minute)


def test_a_replayed_batch_does_not_count_twice(spark, tmp_path):
    schema = "service string, broker_time timestamp, event_time timestamp, byte long, status string"
    first = [("user", at(1, 5), at(1, 4), 10, "200"), ("user", at(1, 9), at(0, 59), 5, "404")]
    second = [("user", at(2, 1), at(1, 30), 7, "500")]
    want = {("user", at(0), 1, 5, 1, at(1, 9)), ("user", at(1), 2, 17, 1, at(2, 1))}
    for batch in (first, second, first, second, []):
        rollup = merge_into_rollup(spark.createDataFrame(batch, schema), str(tmp_path / "rollup"))
    assert {tuple(r) for r in rollup.collect()} == want


def test_ranks_solve_the_equation(spark):
    moves = [("a", "b", 3), ("b", "a", 1), ("b", "c", 1), ("a", "a", 1), ("d", "c", 2)]
    rows = [("s", a, "s", b, n) for a, b, n in moves]
    schema = "from_service string, from_path string, to_service string, to_path string, transitions long"
    ranks = {r.path: r["rank"] for r in page_rank(spark.createDataFrame(rows, schema), lambda df: df.checkpoint(), tolerance=1e-4).collect()}
    names = "abcd"
    flow = np.zeros((4, 4))
    for a, b, n in moves:
        flow[names.index(b), names.index(a)] = n
    flow[:, flow.sum(0) == 0] = 1
    flow /= flow.sum(0)
    want = np.linalg.solve(np.eye(4) - 0.85 * flow, np.full(4, 0.15 / 4))
    assert np.allclose([ranks[n] for n in names], want, atol=1e-4)
    assert page_rank(spark.createDataFrame([], schema), lambda df: df.checkpoint()).count() == 0


def test_spikes_against_an_hour_with_empty_buckets(spark):
    rows = [("s", dt.datetime(1700, 1, 1), 1, 0), ("s", at(1), 9, 2), ("s", at(1, 30), 9, 1), ("s", at(2), 20, 9), ("s", at(2, 5), 20, 4)]
    spikes = error_spikes(spark.createDataFrame(rows, "service string, bucket_start timestamp, requests long, server_errors long")).collect()
    before = [2, 0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0]
    assert [r.bucket_start for r in spikes] == [at(2)]
    assert np.allclose([spikes[0].baseline_mean, spikes[0].baseline_sd, spikes[0].z], [np.mean(before), np.std(before), (9 - np.mean(before)) / np.std(before)])


def test_merge_rewrites_only_the_dates_that_it_changes(spark, tmp_path):
    """Points made up for the test: a message stored twice, one that is loaded
    again, one without a key, and dates that have nothing to do with them."""
    import datetime as dt
    import os

    from logtide.schema import POINT_SCHEMA
    from logtide.streaming.versions import VersionedPoints

    def points(*rows):  # (day, offset, byte)
        made = [dict(date=dt.date(2026, 3, d), time=dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc), offset=o, topic=o and "t", partition=o and 0, byte=b, batch_id=d) for d, o, b in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in POINT_SCHEMA.names) for r in made], POINT_SCHEMA)

    def files():
        return {os.path.join(root, n) for root, _, names in os.walk(tmp_path) for n in names if n.endswith(".parquet") and "_versions" not in root}

    table, stored = VersionedPoints(spark, str(tmp_path)), points((1, 1, 10), (2, 2, 20), (3, 2, 21), (4, 3, 30), (5, None, 0), (5, None, 0), (6, 4, 40))
    table.replace(stored, stored.select("date").distinct())
    before = files()
    fresh = points((9, 3, 31), (9, 5, 50))
    assert [d.day for d in table.merge(fresh)] == [2, 3, 4, 9]
    assert before <= files() and {f.split("date=")[1][:10] for f in files() - before} == {"2026-03-03", "2026-03-09"}
    expected = [(0, 0), (0, 0), (1, 10), (2, 21), (3, 31), (4, 40), (5, 50)]
    assert sorted((r.offset or 0, r.byte) for r in table.read().collect()) == expected
    assert [d.day for d in table.merge(fresh)] == [9]  # once more: nothing else changes
    assert sorted((r.offset or 0, r.byte) for r in table.read().collect()) == expected


def test_a_table_is_copied_without_a_shuffle(spark, tmp_path):
    from logtide.schema import POINT_SCHEMA
    from logtide.streaming.versions import VersionedPoints

    made = [dict(measurement="log", date=dt.date(2026, 3, 1 + i % 2), byte=i) for i in range(40)]
    stored = spark.createDataFrame([tuple(r.get(c) for c in POINT_SCHEMA.names) for r in made], POINT_SCHEMA).repartition(2).persist()
    table = VersionedPoints(spark, str(tmp_path))
    table.replace(stored, stored.select("date").distinct(), rebalance=False)
    assert len(list(tmp_path.glob("date=*/version=*/*.parquet"))) == 4  # each of two tasks writes its rows of each date
    assert sorted(r.byte for r in table.read().collect()) == list(range(40))
    stored.unpersist()
