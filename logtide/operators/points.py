"""The point table: last-write-wins, retention, merges and rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.timefmt import render_seoul, render_utc_micros, utc_date
from logtide.schema import MESSAGE_KEY, POINT_COLUMNS


def latest_points(points: DataFrame, key: list[str] | None = None) -> DataFrame:
    """One point per key (rows with a null key part excluded): the one with
    the greatest time, then the greatest batch_id. A hash aggregation keeps
    the winning row as a struct, so no key's rows are ever sorted."""
    key = key or MESSAGE_KEY
    keyed = points.filter(F.lit(True) if not key else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key)))
    others = [c for c in points.columns if c not in key]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct(F.col("time"), F.col("batch_id")))
    return keyed.groupBy(*key).agg(winner.alias("__row")).select(
        *[F.col(c) if c in key else F.col(f"__row.{c}").alias(c) for c in points.columns]
    )


def retain_since(df: DataFrame, time_col: str, boundary) -> DataFrame:
    """Rows with ``time_col`` at or after ``boundary`` (inclusive, exact)."""
    return df.filter(F.col(time_col) >= boundary)


def merge_points(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored points merged with fresh ones by message key.

    Keyed rows end with one row per key: a fresh point replaces any stored
    one; among stored-only keys the latest time (then batch_id) wins. Stored
    rows with a null key part are kept exactly as stored."""
    key_ok = F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in MESSAGE_KEY))
    legacy = stored.filter(~key_ok | key_ok.isNull())
    tagged = stored.filter(key_ok).select(*POINT_COLUMNS, F.lit(0).alias("__fresh")).unionByName(
        fresh.select(*POINT_COLUMNS, F.lit(1).alias("__fresh"))
    )
    others = [c for c in POINT_COLUMNS if c not in MESSAGE_KEY]
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("__fresh", "time", "batch_id"))
    merged = tagged.groupBy(*MESSAGE_KEY).agg(winner.alias("__row")).select(
        *[F.col(c) if c in MESSAGE_KEY else F.col(f"__row.{c}").alias(c) for c in POINT_COLUMNS]
    )
    return merged.unionByName(legacy.select(*POINT_COLUMNS))


def render_timestamps(points: DataFrame) -> DataFrame:
    """Stored epoch-ns event times as Seoul-second and UTC-microsecond text."""
    ns = F.col("timestamp")
    return points.select("timestamp", render_seoul(ns).alias("seoul"), render_utc_micros(ns).alias("utc_micro"))


def render_line(points_cols=None) -> F.Column:
    """The access-log line of a point (always HTTP/1.1 and a final newline)."""
    return F.concat(
        F.col("ip"), F.lit(" - - ["), render_seoul(F.col("timestamp")), F.lit('] "'),
        F.col("method"), F.lit(" "), F.col("url"), F.lit(' HTTP/1.1" '),
        F.col("status"), F.lit(" "), F.col("byte").cast("string"), F.lit("\n"),
    )


def render_lines(points: DataFrame) -> DataFrame:
    """Points rendered back into log lines, with topic, partition, offset, time."""
    return points.select("topic", "partition", "offset", "time", render_line().alias("line"))


def with_date(points: DataFrame) -> DataFrame:
    return points.withColumn("date", utc_date(F.col("time")))
