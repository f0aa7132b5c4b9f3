"""Tables of which whole dates are rewritten, one version beside the other.

A change writes only the dates that it touches, as a new version beside the old
one, and then notes which version of these dates holds. Readers see the table
before or after a change, never in between, and a change that is stopped leaves
nothing behind that counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.points import merge_points
from logtide.schema import MESSAGE_KEY, POINT_SCHEMA
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty, remove_folder


class VersionedTable:
    """The table in ``folder``. ``schema`` has a column date, never null."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType):
        self.spark, self.folder, self.schema, self.notes = spark, folder, schema, f"{folder}/_versions"
        self.written = set()

    def versions(self) -> DataFrame:
        """(date, version): what holds, a row for each date."""
        return read_table_or_empty(self.spark, self.notes, "date date, version long").groupBy("date").agg(F.max("version").alias("version"))

    def read(self, stream: bool = False, extra: dict[str, Column] | None = None) -> DataFrame:
        """The rows that hold. ``extra`` are columns to add at the scan, such as
        those that tell a row's file. A running stream isn't shown rows again
        because their date was rewritten."""
        files = T.StructType([*self.schema.fields, T.StructField("version", T.LongType())])
        rows = self.spark.readStream.schema(files).parquet(self.folder) if stream else read_table_or_empty(self.spark, self.folder, files)
        return rows.withColumns(extra or {}).join(F.broadcast(self.versions()), ["date", "version"]).select(*self.schema.names, *(extra or {}))

    def replace(self, rows: DataFrame, dates: DataFrame, piece: Column | None = None, rebalance: bool = True) -> None:
        """Make ``rows`` all that the table has of ``dates``. With ``piece``, the
        rows of a date that are equal in it go to one file. Without ``rebalance``,
        rows are written by the tasks that read them."""
        version = (read_table_or_empty(self.spark, self.notes, "date date, version long").agg(F.max("version")).first()[0] or 0) + 1
        days = dates.select("date").collect()
        if piece is None:
            overwrite_partitions(rows.select(*self.schema.names, F.lit(version).cast("long").alias("version")), self.folder, ["date", "version"], rebalance)
        else:
            # Date by date, as tasks that write to several folders sort their rows first and hold a whole file's.
            for row in days:
                rows.where(F.col("date") == F.lit(row.date)).select(*[c for c in self.schema.names if c != "date"], piece.alias("piece")) \
                    .repartition("piece").drop("piece").write.mode("overwrite").parquet(f"{self.folder}/date={row.date}/version={version}")
        noted = [(row.date, version) for row in days]
        self.spark.createDataFrame(noted, "date date, version long").coalesce(1).write.mode("append").parquet(self.notes)
        self.written.update(noted)

    def remove_old(self) -> None:
        """Delete the versions that this object wrote and that hold no more."""
        old = self.written - {tuple(row) for row in self.versions().select("date", "version").collect()}
        for date, version in old:
            remove_folder(self.spark, f"{self.folder}/date={date}/version={version}")
        self.written -= old


class VersionedPoints(VersionedTable):
    """A point table into which loads are merged date by date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, POINT_SCHEMA)

    def merge(self, fresh: DataFrame) -> list:
        """Merge fresh points by message key as ``merge_points`` does, and return
        the dates that were written: those of the fresh points, and those that
        hold a message which occurs more than once."""
        stored, key = self.read(), F.concat(*[F.col(k).cast("string") for k in MESSAGE_KEY]).isNotNull()
        places = stored.where(key).select(*MESSAGE_KEY, "date").unionByName(fresh.select(*MESSAGE_KEY, "date"))
        several = places.groupBy(*MESSAGE_KEY).agg(F.count("*").alias("rows"), F.collect_set("date").alias("dates")).where("rows > 1")
        touched = several.select(F.explode("dates").alias("date")).union(fresh.select("date")).distinct().collect()
        dates = self.spark.createDataFrame(touched, "date date")  # a row for each date
        self.replace(merge_points(stored.join(F.broadcast(dates), "date", "left_semi"), fresh), dates)
        return sorted(row.date for row in touched)
