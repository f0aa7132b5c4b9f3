"""Raw payloads to parsed records: text, envelopes and the line grammar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.grammar import fields_from_split, split_line
from logtide.functions.text import payload_text
from logtide.schema import RECORD_FIELDS

# A JSON object may start after JSON white space.
_JSON_OBJECT_START = r"\A[ \t\n\r]*\{"


def unwrap_envelope_expr(log: Column) -> tuple[Column, Column]:
    """(line, wrapped) for text that may be a JSON object ``{"log": "..."}``.

    When the text is a JSON object whose member ``log`` is a string, the line
    is that string with escapes resolved and ``wrapped`` is true; otherwise
    the text is returned unchanged and ``wrapped`` is false. Only text that
    starts like an object is parsed at all."""
    candidate = log.rlike(_JSON_OBJECT_START)
    doc = F.try_parse_json(F.when(candidate, log))
    member = F.try_variant_get(doc, "$.log", "variant")
    is_string = F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))
    wrapped = candidate & is_string
    line = F.when(wrapped, F.try_variant_get(doc, "$.log", "string")).otherwise(log)
    return line, F.coalesce(wrapped, F.lit(False))


def with_text(messages: DataFrame, envelope: bool = False) -> DataFrame:
    """Add ``log``: the payload as text (invalid UTF-8 replaced), unwrapped
    from a JSON envelope when ``envelope`` is set."""
    log = payload_text(F.col("value"))
    df = messages.withColumn("log", log)
    if envelope:
        line, _ = unwrap_envelope_expr(F.col("log"))
        df = df.withColumn("log", line)
    return df


def with_fields(df: DataFrame, relative_urls: bool = False, text_col: str = "log") -> DataFrame:
    """Add ``matched`` and the seven parsed string fields of the text column;
    a text that does not match keeps its row with seven nulls."""
    log = F.col(text_col)
    staged = df.withColumn("__parts", split_line(log, relative_urls))
    return staged.select("*", *fields_from_split(log, F.col("__parts"), relative_urls)).drop("__parts")


def parse_messages(messages: DataFrame, envelope: bool = False, relative_urls: bool = False) -> DataFrame:
    """Messages with ``log``, ``matched`` and the seven record fields."""
    return with_fields(with_text(messages, envelope), relative_urls)


def unwrap_envelopes(messages: DataFrame) -> DataFrame:
    """Messages with ``log`` (unwrapped when enveloped) and ``wrapped``."""
    text = payload_text(F.col("value"))
    df = messages.withColumn("__text", text)
    line, wrapped = unwrap_envelope_expr(F.col("__text"))
    return df.withColumn("log", line).withColumn("wrapped", wrapped).drop("__text")


def wrap_envelope(line: Column) -> Column:
    """UTF-8 bytes of the JSON object ``{"log": line}``."""
    return F.encode(F.to_json(F.struct(line.alias("log"))), "UTF-8")


def unmatched(messages: DataFrame) -> DataFrame:
    """Strict-mode rejects of the grammar: null payloads and unmatched text,
    with ``reject_reason`` 'null_payload' or 'no_match'."""
    df = with_fields(with_text(messages))
    reason = F.when(F.col("value").isNull(), "null_payload").when(~F.col("matched"), "no_match")
    return df.withColumn("reject_reason", reason).filter(F.col("reject_reason").isNotNull())


__all__ = [
    "RECORD_FIELDS",
    "parse_messages",
    "unmatched",
    "unwrap_envelope_expr",
    "unwrap_envelopes",
    "with_fields",
    "with_text",
    "wrap_envelope",
]
