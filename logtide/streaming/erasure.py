"""Every trace of given clients erased from tables.

A text names a client when it contains the address with no digit directly before
or after it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.wire import decode_messages
from logtide.schema import RECORD_FIELDS
from logtide.session import work_folder
from logtide.streaming.versions import VersionedTable

FIRST_OCTETS = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\."
UNDATED = "1970-01-01"


def _found(text: Column, pattern: str, clients: list[str]) -> Column:
    """Whether the pattern's first group is one of the clients anywhere. All
    addresses of a text are taken out first, so many clients cost no more than one."""
    wanted = F.array(*[F.lit(c) for c in clients]).cast("array<string>")
    return F.coalesce(F.arrays_overlap(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), wanted), F.lit(False))


def names_client(clients: list[str], *texts: Column) -> Column:
    """Whether any of the texts names a client; nulls name nobody."""
    return _found(F.concat_ws("\n", *texts), rf"(?<![0-9])(?=({FIRST_OCTETS}[0-9]{{1,3}})(?![0-9]))", clients)


def latin(data: Column) -> Column:
    """Bytes as text, a character for each."""
    return F.decode(data, "ISO-8859-1")


def in_rows(clients: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Mark (column ``named``) the rows in which any text column names a client."""
    return lambda rows: rows.withColumn("named", names_client(clients, *[F.col(f.name) for f in rows.schema.fields if f.dataType == T.StringType()]))


def in_raw_messages(clients: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Mark the messages whose key or value names a client."""
    return lambda rows: rows.withColumn("named", names_client(clients, latin(F.col("key")), latin(F.col("value"))))


def in_encoded_messages(clients: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Mark the messages whose key or any decoded field names a client. In a value
    that can't be decoded, a length may look like a digit, so an address counts
    there whatever surrounds it."""
    def mark(rows: DataFrame) -> DataFrame:
        decoded = decode_messages(rows.withColumnRenamed("timestamp", "broker_time"))
        anywhere = [_found(latin(F.col("value")), f"(?=({FIRST_OCTETS}[0-9]{{{digits}}}))", clients) for digits in (1, 2, 3)]
        named = names_client(clients, latin(F.col("key")), *[F.col(f) for f in RECORD_FIELDS]) | (F.col("bad_avro") & (anywhere[0] | anywhere[1] | anywhere[2]))
        return decoded.withColumn("named", named).select(*[F.col("broker_time").alias(c) if c == "timestamp" else c for c in rows.columns], "named")
    return mark


def dated_copy(rows: DataFrame, time: str, name: str) -> VersionedTable:
    """A copy of ``rows`` in a new folder, in parts by the date of ``time``. A
    column date is added unless there is one."""
    if "date" not in rows.columns:
        rows = rows.withColumn("date", F.coalesce(F.to_date(time), F.lit(UNDATED).cast("date")))
    table = VersionedTable(rows.sparkSession, work_folder(rows.sparkSession, name), rows.schema)
    table.replace(rows, rows.select("date").distinct())
    return table


def erase(table: VersionedTable, mark: Callable[[DataFrame], DataFrame]) -> tuple[int, int]:
    """Delete the rows that ``mark`` marks, and return how many went and how many
    are left. Only dates with such rows are written again; their old files go."""
    marked = mark(table.read())
    days = marked.groupBy("date").agg(F.count_if("named").alias("erased"), F.count("*").alias("n")).collect()
    if touched := [(r.date,) for r in days if r.erased]:
        dates = table.spark.createDataFrame(touched, "date date")
        table.replace(marked.where(~F.col("named")).join(F.broadcast(dates), "date", "left_semi"), dates)
        table.remove_old()
    erased = sum(r.erased for r in days)
    return erased, sum(r.n for r in days) - erased
