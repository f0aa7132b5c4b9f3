"""Repair of rejected log lines whose fault is a known habit of a producer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.grammar import SEPARATOR
from logtide.functions.numbers import strict_long
from logtide.functions.timefmt import epoch_ns_to_timestamp, with_epoch_ns
from logtide.operators.parse import unwrap_envelopes
from logtide.schema import RECORD_FIELDS

#: The line grammar, relaxed: a user name, relative URLs, a version of one digit,
#: no byte count, and referer and agent at the end.
LENIENT_LINE = SEPARATOR.join([
    r"\A((?:[0-9]{1,3}\.){3}[0-9]{1,3})", "-", r"\S+", r"\[([^\]]+)\]", r'"([A-Za-z0-9_]+)', r"((?:https?://[^/]+)?/[^ ]*?)",
    r'HTTP/([0-9](?:\.[0-9])?)"', "([0-9]+)", r"([0-9]+|-)",
]) + rf'(?:{SEPARATOR}"[^"]*"{SEPARATOR}"[^"]*")?\z'
MONTHS = "JanFebMarAprMayJunJulAugSepOctNovDec"
#: Day, month, year, time and offset, as web servers write them.
SERVER_TIME = r"\A([0-9]{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{2})([0-9]{2})\z"


def standard_time(text: Column, wrapped: Column) -> Column:
    """``text`` as RFC 3339 has it. Producers that wrap lines write Seoul time
    and call it Z."""
    part = lambda i: F.regexp_extract(text, SERVER_TIME, i)
    month = F.lpad(((F.instr(F.lit(MONTHS), part(2)) + 2) / 3).cast("int").cast("string"), 2, "0")
    server = F.concat(part(3), F.lit("-"), month, F.lit("-"), part(1), F.lit("T"), part(4), part(5), F.lit(":"), part(6))
    return F.when(text.rlike(SERVER_TIME), server).when(wrapped & text.endswith("Z"), F.regexp_replace(text, r"Z\z", "+09:00")).otherwise(text)


def with_repairs(rejects: DataFrame) -> DataFrame:
    """``rejects`` (topic, partition, offset, value, reject_reason) with the fields
    of a typed record, null where a line can't be repaired, and ``recovered``."""
    lines = unwrap_envelopes(rejects).withColumn("log", F.regexp_replace("log", r"\s+\z", ""))
    fits = F.coalesce(F.col("log").rlike(LENIENT_LINE), F.lit(False))
    fields = lines.select("*", *[F.when(fits, F.regexp_extract("log", LENIENT_LINE, i + 1)).alias(name) for i, name in enumerate(RECORD_FIELDS)])
    typed = with_epoch_ns(fields.withColumn("standard", standard_time(F.col("timestamp"), F.col("wrapped"))), "standard", "event_ns")
    typed = typed.withColumn("size", strict_long(F.when(F.col("byte") == "-", "0").otherwise(F.col("byte"))))
    return typed.select(
        "topic", "partition", "offset", "value", "reject_reason", F.col("topic").alias("service"), "ip", F.col("event_ns").alias("timestamp"),
        epoch_ns_to_timestamp(F.col("event_ns")).alias("event_time"), "method", "url", "http_version", "status", F.col("size").alias("byte"),
        (F.col("event_ns").isNotNull() & F.col("size").isNotNull()).alias("recovered"))
