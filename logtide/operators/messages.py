"""Message identity: a message is a distinct (topic, partition, offset).

Replayed fetches repeat whole rows, so copies of a key are equal and any one
of them stands for the message. Deduplication is a hash aggregation on the
key (map-side partial dedup, then one shuffle); keys are unique per message,
so no key is hot even when one client or payload dominates the traffic.
Callers project to the columns they need *before* deduplicating, so the
shuffle carries parsed fields rather than raw payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.schema import MESSAGE_KEY


def distinct_messages(df: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One row per message key.

    Copies of a key are equal rows, and every column callers keep is derived
    from the row alone, so a whole-row ``distinct`` equals deduplication by
    key. It runs as a hash aggregation with no per-key buffers (a
    ``dropDuplicates`` on the key would keep string buffers and fall back to
    a sort-based aggregation). The key must be among the columns."""
    missing = [k for k in (key or MESSAGE_KEY) if k not in df.columns]
    if missing:
        raise ValueError(f"deduplication needs the key columns {missing}")
    return df.distinct()


def count_copies(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset) with broker_time, key, value
    and ``copies``, the number of input rows carrying the key."""
    # Copies are equal rows, so grouping by the whole row groups by key, and
    # the only aggregation buffer is the count (a hash aggregation).
    return messages.groupBy(*MESSAGE_KEY, "broker_time", "key", "value").agg(F.count(F.lit(1)).alias("copies"))
