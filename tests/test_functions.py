"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from logtide.functions.avro import decode_records, encode_record
from logtide.functions.grammar import line_matches, parse_fields
from logtide.functions.numbers import is_error, strict_long
from logtide.functions.text import first_invalid_utf8_index, payload_text
from logtide.functions.timefmt import render_seoul, render_utc_micros, rfc3339_to_epoch_ns
from logtide.schema import RECORD_FIELDS

BASE = '10.0.0.1 - - [2023-06-12T21:00:00+09:00] "GET https://a.example/x HTTP/1.1" 200 5000'

MATCHES = [
    BASE,
    BASE + "\n",
    BASE.replace(" ", "\t"),
    BASE.replace("10.0.0.1", "999.999.999.999"),
    BASE.replace("2023-06-12T21:00:00+09:00", "12/Jun/2023:21:00:00 +0900"),
    BASE.replace("GET", "get"),
    BASE.replace("https://a.example/x", "https://a.example/"),
    BASE.replace("https://a.example/x", "https://a b.example/x"),
    BASE.replace(" 200 ", " 7 "),
    BASE.replace(" 5000", " 99999999999999999999"),
]
NO_MATCH = [
    BASE + "\r\n",
    BASE + "\n\n",
    " " + BASE,
    BASE + " ",
    BASE + ' "-" "curl/8"',
    "",
    BASE.replace("10.0.0.1", "::1"),
    BASE.replace("- - [", "- bob ["),
    BASE.replace("https://a.example/x", "/x"),
    BASE.replace("https://a.example/x", "https://a.example"),
    BASE.replace("https://a.example/x", "https://a.example/x y"),
    BASE.replace("HTTP/1.1", "HTTP/2"),
    BASE.replace(" 5000", " -"),
    BASE.replace(" 5000", " ١٢"),
]


def test_grammar_cases(spark):
    rows = [(t, True) for t in MATCHES] + [(t, False) for t in NO_MATCH] + [(None, None)]
    df = spark.createDataFrame(rows, "log string, expected boolean")
    got = df.select("log", "expected", line_matches(F.col("log")).alias("m")).collect()
    for r in got:
        assert r.m == r.expected, r.log


def test_parse_fields_of_base_line(spark):
    df = spark.createDataFrame([(BASE + "\n",), ("garbage",)], "log string")
    rows = df.select(*parse_fields(F.col("log"))).collect()
    assert tuple(rows[0]) == ("10.0.0.1", "2023-06-12T21:00:00+09:00", "GET", "https://a.example/x", "1.1", "200", "5000")
    assert tuple(rows[1]) == (None,) * 7


def test_relative_urls_only_when_asked(spark):
    line = BASE.replace("https://a.example/x", "/x?q=1")
    df = spark.createDataFrame([(line,)], "log string")
    assert df.select(line_matches(F.col("log")).alias("m")).first().m is False
    assert df.select(line_matches(F.col("log"), relative_urls=True).alias("m")).first().m is True


TIMES = [
    ("2023-06-12T21:00:00+09:00", 1686571200000000000),
    ("2023-06-12T12:00:00Z", 1686571200000000000),
    ("2023-06-12T12:00:00.123456789Z", 1686571200123456789),
    ("2023-06-12T12:00:00.5-01:30", 1686576600500000000),
    ("1969-12-31T23:59:59.999999999Z", -1),
    ("2023-06-12 12:00:00", None),
    ("2023-06-12T12:00:00", None),
    ("2023-06-12", None),
    ("2023-06-12T12:00:00+0900", None),
    ("2023-02-30T00:00:00Z", None),
    ("2023-06-12T24:00:00Z", None),
    ("2023-06-12T12:00:60Z", None),
    ("2300-01-01T00:00:00Z", None),
    ("2023-06-12T12:00:00+19:00", None),
    ("2023-06-12t12:00:00z", None),
    ("2023-06-12T12:00:00,5Z", None),
    ("12/Jun/2023:21:00:00 +0900", None),
    ("2023-06-12T12:00:00Z\n", None),
    (None, None),
]


def test_strict_rfc3339(spark):
    df = spark.createDataFrame(TIMES, "t string, want bigint")
    for r in df.select("t", "want", rfc3339_to_epoch_ns(F.col("t")).alias("ns")).collect():
        assert r.ns == r.want, r.t


INTEGERS = [
    ("5000", 5000), ("+5", 5), ("-5", -5), ("007", 7), ("9223372036854775807", 9223372036854775807),
    ("", None), (" 5", None), ("5.0", None), ("1e3", None), ("1_0", None),
    ("9223372036854775808", None), ("١٢", None), ("5\n", None), (None, None),
]


def test_strict_long(spark):
    df = spark.createDataFrame(INTEGERS, "s string, want bigint")
    for r in df.select("s", "want", strict_long(F.col("s")).alias("v")).collect():
        assert r.v == r.want, repr(r.s)


def test_error_status_of_any_length(spark):
    rows = [("399", False), ("400", True), ("0400", True), ("99", False), ("1000", True), ("000000", False)]
    df = spark.createDataFrame(rows, "s string, want boolean")
    for r in df.select("s", "want", is_error(F.col("s")).alias("e")).collect():
        assert r.e == r.want, r.s


def test_render_round_trips_through_strict_parse(spark):
    df = spark.createDataFrame([(1686571200123456789,), (0,), (1772412827000000000,)], "ns bigint")
    out = df.select(
        "ns",
        render_seoul(F.col("ns")).alias("seoul"),
        render_utc_micros(F.col("ns")).alias("utc"),
    ).select("ns", "seoul", "utc", rfc3339_to_epoch_ns(F.col("seoul")).alias("a"), rfc3339_to_epoch_ns(F.col("utc")).alias("b"))
    rows = out.collect()
    assert rows[0].seoul == "2023-06-12T21:00:00+09:00"
    assert rows[0].utc == "2023-06-12T12:00:00.123456Z"
    for r in rows:
        assert r.a == r.ns // 10**9 * 10**9
        assert r.b == r.ns // 1000 * 1000


BASE_DATUM = bytes.fromhex(
    "10" "31302E302E302E31"
    "32" "323032332D30362D31325432313A30303A30302B30393A3030"
    "06" "474554"
    "26" "68747470733A2F2F612E6578616D706C652F78"
    "06" "312E31"
    "06" "323030"
    "08" "35303030"
)


def test_avro_encode_matches_known_bytes(spark):
    fields = ("10.0.0.1", "2023-06-12T21:00:00+09:00", "GET", "https://a.example/x", "1.1", "200", "5000")
    df = spark.createDataFrame([fields], ", ".join(f"{f} string" for f in RECORD_FIELDS))
    value = df.select(encode_record(*[F.col(f) for f in RECORD_FIELDS]).alias("v")).first().v
    assert bytes(value) == BASE_DATUM
    assert len(BASE_DATUM) == 72


@pytest.mark.parametrize("length,prefix", [(0, "00"), (63, "7E"), (64, "8001"), (8191, "FE7F"), (8192, "808001")])
def test_avro_length_prefixes(spark, length, prefix):
    df = spark.createDataFrame([("a" * length,)], "s string")
    value = bytes(df.select(encode_record(F.col("s")).alias("v")).first().v)
    assert value[: len(prefix) // 2] == bytes.fromhex(prefix)
    assert len(value) == len(prefix) // 2 + length


def test_avro_hangul_prefix(spark):
    df = spark.createDataFrame([("한글",)], "s string")
    value = bytes(df.select(encode_record(F.col("s")).alias("v")).first().v)
    assert value[0:1] == bytes.fromhex("0C") and len(value) == 7


def test_avro_decode_edge_cases(spark):
    cases = [
        (0, BASE_DATUM + b"extra bytes", False),
        (1, bytes(7), False),
        (2, None, True),
        (3, b"", True),
        (4, BASE_DATUM[:-1], True),
        (5, b"\x01" + BASE_DATUM[1:], True),
        (6, b"\xff" * 12, True),
    ]
    df = spark.createDataFrame([(i, v) for i, v, _ in cases], "id int, value binary")
    out = {r.id: r for r in decode_records(df).collect()}
    for i, _, bad in cases:
        assert out[i].bad_avro is bad, i
        if bad:
            assert all(out[i][f] is None for f in RECORD_FIELDS)
    assert out[0].url == "https://a.example/x" and out[0].byte == "5000"
    assert all(out[1][f] == "" for f in RECORD_FIELDS)


def test_avro_round_trip_on_varied_strings(spark):
    import random

    rnd = random.Random(3)
    alphabet = ["a", "é", "한", "\U0001F600", " ", "\n", "\"", "\\", "\x00"]
    rows = []
    for i in range(300):
        rows.append(tuple(
            "".join(rnd.choice(alphabet) for _ in range(rnd.choice([0, 1, 5, 63, 64, 200, 9000])))
            for _ in RECORD_FIELDS
        ))
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in RECORD_FIELDS))
    enc = df.select(*RECORD_FIELDS, encode_record(*[F.col(f) for f in RECORD_FIELDS]).alias("value"))
    renamed = enc.select(*[F.col(f).alias(f"o_{f}") for f in RECORD_FIELDS], "value")
    dec = decode_records(renamed).collect()
    assert len(dec) == 300
    for r in dec:
        assert r.bad_avro is False
        for f in RECORD_FIELDS:
            assert r[f] == r[f"o_{f}"]


def test_payload_text_and_first_bad_byte(spark):
    # Made-up payloads with deliberately broken UTF-8.
    samples = [b"ok\xffx", b"\xe2\x82", b"a\xed\xa0\x80b", b"\xc0\xaf", "한글".encode(), b"", None]
    df = spark.createDataFrame([(s,) for s in samples], "v binary")
    rows = df.select(payload_text(F.col("v")).alias("t"), first_invalid_utf8_index(F.col("v")).alias("i")).collect()
    for s, r in zip(samples, rows):
        if s is None:
            assert r.t is None and r.i is None
            continue
        assert r.t == s.decode("utf-8", "replace")
        try:
            s.decode("utf-8")
            assert r.i is None
        except UnicodeDecodeError as e:
            assert r.i == e.start
