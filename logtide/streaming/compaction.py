"""A point table whose many small files are merged, while batches keep coming.

Loads write each batch of each date to a folder of its own. Merged dates lie
beside these folders, and a batch that has a folder replaces its merged rows. So
a batch can be replayed after it was merged, and a run that stops between writing
a merged date and deleting its batches repeats nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.schema import POINT_COLUMNS, POINT_SCHEMA
from logtide.session import work_folder
from logtide.streaming.sinks import overwrite_partitions, remove_folder
from logtide.streaming.versions import VersionedPoints

# The folder of rows without a batch.
NO_BATCH = "__HIVE_DEFAULT_PARTITION__"


class CompactedPoints:
    """A new, empty table. It deletes nothing outside the folder that it made."""

    def __init__(self, spark: SparkSession):
        self.spark, root = spark, work_folder(spark, "compacted-points")
        self.loaded, self.merged = f"{root}/loaded", VersionedPoints(spark, f"{root}/merged")
        for folder in (self.loaded, self.merged.folder):
            spark.createDataFrame([], POINT_SCHEMA).write.partitionBy("date").parquet(folder)

    def load(self, points: DataFrame) -> None:
        """Write batches, replacing what the table has of them on the same dates."""
        overwrite_partitions(points.select(*POINT_COLUMNS), self.loaded, ["date", "batch_id"])

    def _rows(self, extra: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
        return self.spark.read.schema(POINT_SCHEMA).parquet(self.loaded).withColumns(extra), self.merged.read(extra=extra)

    def read(self, extra: dict[str, Column] | None = None) -> DataFrame:
        loaded, merged = self._rows(extra or {})
        own = loaded.select(F.col("date").alias("day"), F.col("batch_id").alias("batch")).distinct()
        merged = merged.join(own, (F.col("date") == F.col("day")) & F.col("batch_id").eqNullSafe(F.col("batch")), "left_anti")
        return merged.unionByName(loaded).select(*POINT_COLUMNS, *(extra or {}))

    def files(self) -> DataFrame:
        """(date, files, bytes) on disk."""
        loaded, merged = self._rows({"file": F.col("_metadata.file_path"), "size": F.col("_metadata.file_size")})
        return loaded.select("date", "file", "size").unionByName(merged.select("date", "file", "size")).distinct() \
            .groupBy("date").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))

    def compact(self, target: int = 128 << 20) -> list:
        """Leave each date at most 1 + 2 * size / ``target`` files, and return the
        dates rewritten. Dates that are within that already aren't touched, so a
        small late batch doesn't cause a large date to be written again."""
        done = set()
        # Merged files can take much less room than small ones. Then the dates are merged once more, by their new size.
        while crowded := self.files().where(F.col("files") > 1 + 2 * F.col("bytes") / target).collect():
            dates = self.spark.createDataFrame([(r.date, 1 + r.bytes // target) for r in crowded], "date date, pieces long")
            batches = self.spark.read.schema(POINT_SCHEMA).parquet(self.loaded).join(F.broadcast(dates), "date").select("date", "batch_id").distinct().collect()
            # Rows are dealt by where they lie, so equal ones spread as well.
            rows = self.read({"place": F.xxhash64("_metadata.file_path", "_metadata.row_index")}).join(F.broadcast(dates), "date")
            self.merged.replace(rows, dates, F.pmod("place", "pieces"))
            for row in batches:
                remove_folder(self.spark, f"{self.loaded}/date={row.date}/batch_id={NO_BATCH if row.batch_id is None else row.batch_id}")
            self.merged.remove_old()
            done |= {r.date for r in crowded}
        return sorted(done)
