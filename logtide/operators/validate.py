"""Typing and validation: strict event times and byte counts, reject reasons.

Checks run in a fixed order and the first failure names the reject reason:
``null_payload``, ``no_match`` (raw lines), ``bad_avro`` (encoded records),
``bad_timestamp``, ``bad_byte``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.numbers import strict_long
from logtide.functions.timefmt import epoch_ns_to_timestamp, with_epoch_ns
from logtide.operators.messages import distinct_messages
from logtide.operators.parse import parse_messages

TYPED_COLUMNS = [
    "topic", "partition", "offset", "service", "ip", "timestamp", "event_time",
    "method", "url", "http_version", "status", "byte",
]


def with_types(parsed: DataFrame) -> DataFrame:
    """Add ``event_ns``, ``event_time`` and ``byte_value`` to rows holding the
    parsed ``timestamp`` and ``byte`` strings."""
    return (
        with_epoch_ns(parsed, "timestamp", "event_ns")
        .withColumn("event_time", epoch_ns_to_timestamp(F.col("event_ns")))
        .withColumn("byte_value", strict_long(F.col("byte")))
    )


# Reject reasons of raw lines as small codes (0 = accepted), in precedence order.
RAW_REASON_CODES = ["null_payload", "no_match", "bad_timestamp", "bad_byte"]


def raw_reject_code() -> F.Column:
    """First failing check of a raw line as a code; 0 when accepted."""
    return (
        F.when(F.col("value").isNull(), 1)
        .when(~F.col("matched"), 2)
        .when(F.col("event_ns").isNull(), 3)
        .when(F.col("byte_value").isNull(), 4)
        .otherwise(0)
    )


def raw_reject_reason() -> F.Column:
    """First failing check of a raw line (null when accepted)."""
    return (
        F.when(F.col("value").isNull(), "null_payload")
        .when(~F.col("matched"), "no_match")
        .when(F.col("event_ns").isNull(), "bad_timestamp")
        .when(F.col("byte_value").isNull(), "bad_byte")
    )


def classify_raw(messages: DataFrame, envelope: bool = False, relative_urls: bool = False) -> DataFrame:
    """Parse, type and give every raw message its ``reject_reason``."""
    return with_types(parse_messages(messages, envelope, relative_urls)).withColumn(
        "reject_reason", raw_reject_reason()
    )


def typed_columns(df: DataFrame, service_col: str = "topic") -> list:
    """The typed record columns of classified rows."""
    return [
        F.col("topic"), F.col("partition"), F.col("offset"),
        F.col(service_col).alias("service"),
        F.col("ip"), F.col("event_ns").alias("timestamp"), F.col("event_time"),
        F.col("method"), F.col("url"), F.col("http_version"), F.col("status"),
        F.col("byte_value").alias("byte"),
    ]


def accepted_requests(
    messages: DataFrame,
    extra: list[str] | None = None,
    envelope: bool = False,
    relative_urls: bool = False,
    columns: list[str] | None = None,
) -> DataFrame:
    """Typed records of the accepted raw messages, one per distinct message.

    Parsing and typing run before the key shuffle, so the deduplicating
    exchange carries typed fields, not raw payloads. ``columns`` narrows the
    typed fields kept (the message key is always kept): grouping keys cannot
    be pruned by the optimizer, so callers name what they use and the
    exchange carries only that."""
    parsed = with_types(parse_messages(messages, envelope, relative_urls))
    cols = typed_columns(parsed)
    if columns is not None:
        wanted = set(columns) | {"topic", "partition", "offset"}
        cols = [c for c, name in zip(cols, TYPED_COLUMNS) if name in wanted]
    cols = cols + [F.col(c) for c in (extra or [])]
    staged = parsed.select(*cols, raw_reject_code().alias("__code"))
    keep = [c for c in staged.columns if c != "__code"]
    # Deduplicate and decide in one hash aggregation: the reject code is an
    # aggregate, so the acceptance filter stays above it and the parse runs
    # once per row instead of being copied into a pushed-down filter.
    grouped = staged.groupBy(*keep).agg(F.min("__code").alias("__code"))
    return grouped.filter(F.col("__code") == 0).select(*keep)
