"""Jobs over single messages: text, parsing, typing and the Avro wire format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import first_invalid_utf8_index, is_valid_utf8, payload_text
from logtide.functions import urls
from logtide.operators.messages import distinct_messages
from logtide.operators.parse import parse_messages, unmatched, unwrap_envelopes, with_fields, with_text, wrap_envelope
from logtide.operators.validate import accepted_requests, classify_raw, typed_columns
from logtide.operators.wire import classify_encoded, decode_messages, encoded_value
from logtide.plans.common import avro_messages, raw_messages
from logtide.schema import MEASUREMENT, RECORD_FIELDS, SERVICES
from logtide.functions.timefmt import instant, utc_date

KEY = ["topic", "partition", "offset"]
DEFAULT_NOW = "2026-03-09 00:00:00"


def payload_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw payload as text, broker metadata dropped, invalid UTF-8 replaced."""
    df = raw_messages(spark, tables)
    return distinct_messages(df.select(*KEY, payload_text(F.col("value")).alias("log")))


def parse_lines_job(spark: SparkSession, tables: str, envelope: bool = False, relative_urls: bool = False) -> DataFrame:
    """The seven string fields of each raw line; unmatched lines keep nulls."""
    parsed = parse_messages(raw_messages(spark, tables), envelope, relative_urls)
    return distinct_messages(parsed.select(*KEY, *RECORD_FIELDS))


def unmatched_lines_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw messages with a null payload or a line outside the grammar."""
    df = unmatched(raw_messages(spark, tables))
    return distinct_messages(df.select(*KEY, "value", "reject_reason"))


def unwrap_envelope_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw line, unwrapped from a one-member JSON envelope when it has one."""
    df = unwrap_envelopes(raw_messages(spark, tables))
    return distinct_messages(df.select(*KEY, "log", "wrapped"))


def json_envelope_job(spark: SparkSession, tables: str) -> DataFrame:
    """Plain raw lines wrapped as UTF-8 JSON ``{"log": line}``."""
    df = unwrap_envelopes(raw_messages(spark, tables))
    df = df.filter(F.col("log").isNotNull() & ~F.col("wrapped"))
    return distinct_messages(df.select(*KEY, wrap_envelope(F.col("log")).alias("value")))


def reject_reasons_job(spark: SparkSession, tables: str) -> DataFrame:
    """First failing check of every raw message (null when accepted)."""
    df = classify_raw(raw_messages(spark, tables))
    return distinct_messages(df.select(*KEY, "reject_reason"))


def typed_records_job(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted raw lines as typed records (epoch-ns time, 64-bit byte count)."""
    return accepted_requests(raw_messages(spark, tables))


def event_time_ns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Strict RFC 3339 epoch nanoseconds of each matched line's timestamp."""
    df = classify_raw(raw_messages(spark, tables)).filter(F.col("matched"))
    return distinct_messages(df.select(*KEY, F.col("timestamp").alias("ts_text"), "event_ns"))


def byte_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """Strict 64-bit integer of each decoded record's byte-count text."""
    df = classify_encoded(distinct_messages(avro_messages(spark, tables))).filter(~F.col("bad_avro"))
    return df.select(*KEY, F.col("byte").alias("byte_text"), F.col("byte_value").alias("byte"))


def point_projection_job(spark: SparkSession, tables: str, now: str = DEFAULT_NOW) -> DataFrame:
    """Accepted requests shaped as points with a constant measurement and time."""
    typed = accepted_requests(raw_messages(spark, tables))
    t = instant(now)
    return typed.select(
        *KEY,
        F.lit(MEASUREMENT).alias("measurement"),
        t.alias("time"),
        "ip", "timestamp", "method", "url", "http_version", "status", "byte", "service", "event_time",
        utc_date(t).alias("date"),
    )


def avro_encode_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each matched raw line as a bare Avro datum of its seven strings."""
    df = parse_messages(raw_messages(spark, tables)).filter(F.col("matched"))
    return distinct_messages(df.select(*KEY, encoded_value().alias("value")))


def avro_decode_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each encoded message decoded to its seven strings, or flagged bad_avro."""
    df = decode_messages(distinct_messages(avro_messages(spark, tables).select(*KEY, "value")))
    return df.select(*KEY, "bad_avro", *RECORD_FIELDS)


def avro_rejects_job(spark: SparkSession, tables: str) -> DataFrame:
    """Encoded messages the loader sets aside, with the first failing check."""
    df = classify_encoded(distinct_messages(avro_messages(spark, tables).select(*KEY, "value")))
    return df.filter(F.col("reject_reason").isNotNull()).select(*KEY, "value", "reject_reason")


def avro_round_trip_check_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: matched lines, and how many survive encode then decode intact."""
    parsed = parse_messages(raw_messages(spark, tables)).filter(F.col("matched"))
    parsed = distinct_messages(parsed.select(*KEY, *RECORD_FIELDS))
    encoded = parsed.select(
        "topic", *[F.col(f).alias(f"orig_{f}") for f in RECORD_FIELDS], encoded_value().alias("value")
    )
    decoded = decode_messages(encoded)
    same = F.lit(True)
    for f in RECORD_FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"orig_{f}"))
    ok = (~F.col("bad_avro")) & same
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(ok, 1)).alias("round_trip_ok"),
    ).withColumn("mismatches", F.col("records") - F.col("round_trip_ok"))


def union_services_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed records of each service topic read on its own, unioned by name."""
    raw = raw_messages(spark, tables)
    parts = [accepted_requests(raw.filter(F.col("topic") == s)) for s in SERVICES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*KEY, "service", "ip", "timestamp", "method", "url", "http_version", "status", "byte")


def lenient_parse_recovery_job(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic, strict and lenient reject reasons side by side, counted."""
    raw = raw_messages(spark, tables)
    strict = classify_raw(raw).withColumnRenamed("reject_reason", "strict_reason").select(*KEY, "value", "strict_reason")
    lenient = classify_raw(strict, envelope=True, relative_urls=True)
    df = distinct_messages(lenient.select(*KEY, "strict_reason", F.col("reject_reason").alias("lenient_reason")))
    return df.groupBy("topic", "strict_reason", "lenient_reason").agg(F.count(F.lit(1)).alias("messages"))


def invalid_utf8_payloads_job(spark: SparkSession, tables: str) -> DataFrame:
    """Raw payloads that are not well-formed UTF-8, with the first bad byte."""
    raw = raw_messages(spark, tables).filter(F.col("value").isNotNull() & ~is_valid_utf8(F.col("value")))
    df = distinct_messages(raw.select(*KEY, "value"))
    return df.select(
        *KEY,
        first_invalid_utf8_index(F.col("value")).alias("first_bad"),
        F.octet_length("value").alias("length"),
        "value",
    )


def url_parts_job(spark: SparkSession, tables: str) -> DataFrame:
    """Scheme, host, port, path and query of each accepted request URL."""
    typed = accepted_requests(raw_messages(spark, tables), columns=["url"]).select(*KEY, "url")
    u = F.col("url")
    return typed.select(
        *KEY,
        urls.url_scheme(u).alias("scheme"),
        urls.url_host(u).alias("host"),
        urls.url_port(u).alias("port"),
        urls.url_path(u).alias("path"),
        urls.url_query(u).alias("query"),
    )
