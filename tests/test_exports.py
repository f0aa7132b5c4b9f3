"""Text exports, load and return visits against plain Python, on rows made up for
the tests. Small partitions aren't merged, so that order crosses several tasks."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest

from logtide.operators.cohorts import cohort_retention
from logtide.operators.exports import number_lines, ranged_lines, store_lines, write_log_files
from logtide.operators.in_flight import requests_in_flight

START = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)
POINT = "measurement string, time timestamp, byte long, http_version string, ip string, method string, status string, timestamp long, url string"


@pytest.fixture
def many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def escaped(text):
    return text.replace("\\", "\\\\").replace('"', '\\"')


def test_store_times_are_spread_without_gaps_or_clashes(many_tasks, tmp_path):
    rng = random.Random(4)
    urls = ['https://a.test/x y', 'https://a.test/"q"', "https://a.test/\\", "https://a.test/é", "https://a.test/\U0001f600", ""]
    # Thousands of points in one microsecond run over into the next ones.
    times = [0] * 6 + [1, 2, 3, 9]
    rows = [("log data,x", START + dt.timedelta(microseconds=rng.choice(times)), rng.randrange(3), "1.1", None if rng.random() < 0.1 else "10.0.0.1", "GET",
             rng.choice(["200", "404"]), rng.randrange(40), rng.choice(urls)) for _ in range(6000)]
    want, last = Counter(), -1
    epoch = int(START.timestamp()) * 10**9

    def text(row):
        quoted = {"http_version": row[3], "ip": row[4], "method": row[5], "status": row[6]}
        parts = [f"byte={row[2]}i", *[f'{k}="{escaped(v)}"' for k, v in quoted.items() if v is not None], f"timestamp={row[7]}i", f'url="{escaped(row[8])}"']
        return f"log\\ data\\,x {','.join(parts)} "

    for micros, line in sorted(((r[1] - START).microseconds, text(r).encode()) for r in rows):
        last = max(epoch + micros * 1000, last + 1)
        want[(last, f"{line.decode()}{last}")] += 1
    got = store_lines(many_tasks.createDataFrame(rows, POINT).repartition(5), str(tmp_path / "lines"))
    assert Counter(map(tuple, got.collect())) == want
    assert many_tasks.read.parquet(str(tmp_path / "lines")).select("range").distinct().count() > 2
    assert store_lines(many_tasks.createDataFrame([], POINT), str(tmp_path / "none")).count() == 0


def test_store_lines_are_shuffled_once_and_copies_counted(many_tasks, capsys):
    rows = [("log", START, 1, "1.1", "10.0.0.1", "GET", "200", i // 3000, "/") for i in range(6000)]
    ranged = ranged_lines(many_tasks.createDataFrame(rows, POINT).coalesce(1))
    ranged.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1
    found = ranged.collect()
    assert len(found) == 2 and sorted(r.n for r in found) == [3000, 3000]


def test_log_files_are_in_order_and_replaced(many_tasks, tmp_path):
    rng, out = random.Random(5), tmp_path / "files"
    rows = [(rng.choice("aaab"), rng.randrange(60), rng.randrange(3), i, f"line {i}") for i in range(900)]
    frame = many_tasks.createDataFrame(rows, "file string, event_ns long, partition int, offset long, line string")
    want = defaultdict(list)
    for file, *_, line in sorted(rows):
        want[file].append(line)
    (out / "file=old").mkdir(parents=True)
    (out / "file=old" / "part-0.txt").write_text("stays\n")
    for attempt in range(2):
        numbered = number_lines(frame.repartition(3 + attempt), str(tmp_path / f"lines{attempt}"))
        assert sorted(map(tuple, numbered.collect())) == [(f, i + 1, line) for f in "ab" for i, line in enumerate(want[f])]
        write_log_files(numbered, str(out))
        for file, lines in {**want, "old": ["stays"]}.items():
            pieces = sorted(p for p in os.listdir(out / f"file={file}") if p.startswith("part"))
            assert "".join((out / f"file={file}" / p).read_text() for p in pieces).splitlines() == lines
    assert len([p for p in os.listdir(out / "file=a") if p.startswith("part")]) > 1


def test_requests_in_flight(many_tasks):
    rng, minute = random.Random(6), 60 * 10**9
    # Starts and ends that meet, on the borders of minutes and seconds too; some take no time, one takes for ever.
    starts = [0, 1000, 10**9, minute - 1000, minute, minute + 10**9, 3 * minute]
    rows = [(rng.choice("ab"), rng.choice(starts) + rng.choice([0, 0, 1000, 7]), rng.choice([0, 1, 2, 10**6, 60 * 10**6, 179_999_999, 180_000_000]))
            for _ in range(300)] + [("c", -5, (1 << 63) - 1), ("c", minute, 0), ("d", 5, 0)]
    want = {}
    for service, at in {(s, t // minute) for s, t, _ in rows}:
        spans = [(t, t + d * 1000) for s, t, d in rows if s == service]
        instants = [at * minute] + [t for t, _ in spans if t // minute == at]
        want[service, at] = (sum(t // minute == at for t, _ in spans), max(sum(b <= i < e for b, e in spans) for i in instants))
    found = requests_in_flight(many_tasks.createDataFrame(rows, "service string, timestamp long, duration_us long"))
    got = {(r.service, r.at): (r.started, r.peak) for r in found.selectExpr("*", "cast(floor(unix_seconds(minute) / 60) as long) as at").collect()}
    assert got == want
    assert want["d", 0] == (1, 0) and want["c", 1] == (1, 1)


def test_clients_that_come_back(spark):
    days = {"a": [0, 0, 1, 3], "b": [0, 3], "c": [1], "d": [0, 0], None: [2, 1]}
    rows = [(ip, START.date() + dt.timedelta(days=d)) for ip, seen in days.items() for d in seen]
    got = cohort_retention(spark.createDataFrame(rows, "ip string, date date")).collect()
    assert sorted(((r.cohort - START.date()).days, r.day, r.clients, r.share) for r in got) == [
        (0, 0, 3, 1), (0, 1, 1, 1 / 3), (0, 3, 2, 2 / 3), (1, 0, 2, 1), (1, 1, 1, 0.5)]
