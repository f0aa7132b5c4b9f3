"""Avro wire format of the log record: encode parsed rows, decode payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.avro import decode_records, encode_record
from logtide.functions.numbers import strict_long
from logtide.functions.timefmt import epoch_ns_to_timestamp, with_epoch_ns
from logtide.schema import RECORD_FIELDS


def encoded_value():
    """The datum of the seven parsed string columns (null if any is null)."""
    return encode_record(*[F.col(f) for f in RECORD_FIELDS])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Encoded messages with ``bad_avro`` and the seven decoded fields."""
    return decode_records(messages, "value")


def classify_encoded(messages: DataFrame) -> DataFrame:
    """Decode, type and give every encoded message its ``reject_reason``:
    'bad_avro', then 'bad_timestamp', then 'bad_byte'; null when accepted."""
    df = decode_messages(messages)
    df = (
        with_epoch_ns(df, "timestamp", "event_ns")
        .withColumn("event_time", epoch_ns_to_timestamp(F.col("event_ns")))
        .withColumn("byte_value", strict_long(F.col("byte")))
    )
    reason = (
        F.when(F.col("bad_avro"), "bad_avro")
        .when(F.col("event_ns").isNull(), "bad_timestamp")
        .when(F.col("byte_value").isNull(), "bad_byte")
    )
    return df.withColumn("reject_reason", reason)


def service_of(topic_col: str = "topic"):
    """Service name of an encoded topic: the topic without its '_avro' suffix."""
    return F.regexp_replace(F.col(topic_col), r"_avro\z", "")
