"""Fixed schemas of the pipeline: topic messages, records, points and rejects."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# The seven fields of a log record, in wire order (Avro binary is positional).
RECORD_FIELDS = ["ip", "timestamp", "method", "url", "http_version", "status", "byte"]

# Columns of a topic message as a topic scan returns them.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE_KEY = ["topic", "partition", "offset"]

# Columns of a topic folder written by this library (no key, no broker time
# beyond the append instant).
TOPIC_FOLDER_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)

POINT_SCHEMA = T.StructType(
    [
        T.StructField("measurement", T.StringType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_version", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("byte", T.LongType()),
        T.StructField("service", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch_id", T.LongType()),
    ]
)
POINT_COLUMNS = [f.name for f in POINT_SCHEMA.fields]

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)
REJECT_COLUMNS = [f.name for f in REJECT_SCHEMA.fields]

# Measurement name of every point.
MEASUREMENT = "access-log-data"

# Reject reasons, in order of precedence.
REJECT_REASONS = ["null_payload", "no_match", "bad_avro", "bad_timestamp", "bad_byte"]

# Consumer groups: one transcoder per raw topic, one loader for all encoded topics.
TRANSCODER_GROUP_PREFIX = "log-transcoder-"
LOADER_GROUP = "point-loader"

# Services and their topics; an encoded topic is the raw one plus this suffix.
SERVICES = ["user", "post", "mail"]
ENCODED_SUFFIX = "_avro"


def avro_record_schema_json() -> str:
    """The Avro schema of the encoded record: seven non-null strings."""
    return json.dumps(
        {
            "type": "record",
            "name": "LogRecord",
            "fields": [{"name": f, "type": "string"} for f in RECORD_FIELDS],
        }
    )
