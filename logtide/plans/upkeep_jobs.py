"""Jobs that keep tables in order: small files merged, clients erased. Each works
on a copy of its tables, as the tables folder belongs to others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.common import client_labels, spread, stored_points
from logtide.schema import MESSAGE_SCHEMA
from logtide.sources.tables import read_table
from logtide.streaming.compaction import CompactedPoints
from logtide.streaming.erasure import dated_copy, erase, in_encoded_messages, in_raw_messages, in_rows

UPTIME_CHECKER = "198.51.100.23"


def compact_points_job(spark: SparkSession, tables: str, target: int = 128 << 20) -> DataFrame:
    """The point table after its small files were merged and its last batch was
    replayed: the same rows as before."""
    stored, table = stored_points(spark, tables), CompactedPoints(spark)
    table.load(stored)
    table.compact(target)
    last = stored.agg(F.max("batch_id")).first()[0]
    table.load(stored.where(F.col("batch_id") == last))
    return table.read()


def erase_clients_job(spark: SparkSession, tables: str, clients: Sequence[str] = (UPTIME_CHECKER,)) -> DataFrame:
    """Topics, points and labels without any trace of the given addresses: how many
    rows of each table were erased and how many are left."""
    clients, columns = list(clients), [F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields]
    work = [
        ("raw_messages", spread(read_table(spark, tables, "raw_messages")).select(columns), "timestamp", in_raw_messages(clients)),
        ("avro_messages", spread(read_table(spark, tables, "avro_messages")).select(columns), "timestamp", in_encoded_messages(clients)),
        ("stored_points", stored_points(spark, tables), "time", in_rows(clients)),
        ("client_labels", client_labels(spark, tables), "labeled_at", in_rows(clients)),
    ]
    report = [(name, *erase(dated_copy(rows, time, name), mark)) for name, rows, time, mark in work]
    return spark.createDataFrame(report, "target string, erased long, kept long")
