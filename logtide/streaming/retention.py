"""Tables that forget their oldest rows.

A table's rows lie in a folder for each hour or day. Expiring them first notes
the new boundary, which readers apply, and then deletes the folders that hold
expired rows only. So readers see an exact boundary, a stream is never shown a
row again because its file was rewritten, and an interrupted deletion is made up
for by the next one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.timefmt import floor_div
from logtide.schema import MESSAGE_KEY
from logtide.session import work_folder
from logtide.streaming.sinks import overwrite_partitions, read_table_or_empty

HOUR, DAY = 3600, 24 * 3600
BOUNDARY = "boundary long"


class ExpiringTable:
    """A copy of ``rows`` in a new folder, from which rows expire by the
    timestamp column ``time``. Rows without a time never do. It deletes nothing
    outside the folder that it made."""

    def __init__(self, rows: DataFrame, time: str, name: str, seconds: int = DAY):
        self.spark, self.schema, self.time, self.seconds = rows.sparkSession, rows.schema, time, seconds
        self.folder = work_folder(self.spark, name)
        overwrite_partitions(rows.withColumn("slice", floor_div(F.unix_micros(time), seconds * 1_000_000)), self.folder, ["slice"])

    def boundaries(self) -> list[int]:
        """All boundaries so far, in microseconds since 1970."""
        return sorted(r[0] for r in read_table_or_empty(self.spark, f"{self.folder}/_boundaries", BOUNDARY).distinct().collect())

    def past(self, boundary: int) -> bool:
        """Whether all rows from before ``boundary`` have expired already."""
        return any(boundary <= b for b in self.boundaries())

    def read(self, stream: bool = False) -> DataFrame:
        """The rows that haven't expired, repeated ones as often as written."""
        reader = self.spark.readStream if stream else self.spark.read
        rows = reader.schema(self.schema).parquet(self.folder)
        for last in self.boundaries()[-1:]:
            rows = rows.where(F.col(self.time).isNull() | (F.unix_micros(self.time) >= last))
        return rows.select(self.schema.names)

    def expire(self, boundary: int) -> int:
        """Forget the rows from before ``boundary`` (microseconds since 1970), and
        return how many folders were deleted. Earlier boundaries change nothing."""
        if not self.past(boundary):
            self.spark.createDataFrame([(boundary,)], BOUNDARY).coalesce(1).write.mode("append").parquet(f"{self.folder}/_boundaries")
        last, deleted = self.boundaries()[-1], 0
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for entry in files.listStatus(root):
            name, _, number = entry.getPath().getName().partition("=")
            if name == "slice" and number.lstrip("-").isdigit() and (int(number) + 1) * self.seconds * 1_000_000 <= last:
                deleted += files.delete(entry.getPath(), True)
        return deleted


def partition_losses(messages: DataFrame, positions: DataFrame, boundary: int) -> DataFrame:
    """What expiry at ``boundary`` leaves of each partition: kept, expired,
    first_offset (null if nothing is left) and lost, the expired messages that
    the reading group hadn't reached. ``messages`` has a group_id, the group that
    reads the topic; a group without a position has read nothing."""
    key = ["group_id", "topic", "partition"]
    kept = F.unix_micros("timestamp") >= boundary
    lost = ~kept & (F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    return messages.select(*key, "offset", "timestamp").distinct().join(F.broadcast(positions.select(*key, "committed_offset")), key, "left") \
        .groupBy("topic", "partition").agg(
            F.count_if(kept).alias("kept"), F.count_if(~kept).alias("expired"), F.min(F.when(kept, F.col("offset"))).alias("first_offset"),
            F.count_if(lost).alias("lost"))


def service_of_url(url: Column) -> Column:
    """The first label of the host, null without one."""
    return F.when(F.contains(url, F.lit("://")), F.regexp_extract(url, "://([^./]*)", 1))


def failed(status: Column) -> Column:
    """Whether a status is a number from 400 on, whatever its length."""
    digits = F.regexp_replace(status, "^0+", "")
    return F.coalesce(status.rlike(r"\A[0-9]+\z") & ((F.length(digits) > 3) | ((F.length(digits) == 3) & (digits >= "400"))), F.lit(False))


class HourlyHistory:
    """Sums of the points that a table has forgotten, by service and hour of
    ingestion."""

    def __init__(self, points: ExpiringTable):
        self.points, self.folder = points, work_folder(points.spark, "history")

    def archive(self, boundary: int) -> None:
        """Add up the points from before ``boundary``, then let them expire.

        A message counts when its last copy expires, so copies on both sides of
        the boundary count later, once. The sums are a part of their own until
        the points' boundary is noted, which makes them valid. Stopped before
        that, the same step writes its part again; stopped after, only deletion
        is left to do."""
        if not self.points.past(boundary):
            rows, old = self.points.read(), F.unix_micros("time") < boundary
            keyed = F.concat(*[F.col(k).cast("string") for k in MESSAGE_KEY]).isNotNull()
            later = rows.where(~old & keyed).select(*MESSAGE_KEY)
            last = F.max_by(F.struct("service", "url", "time", "byte", "status"), F.struct("time", "batch_id"))
            counted = rows.where(old & keyed).join(later, MESSAGE_KEY, "left_anti").groupBy(*MESSAGE_KEY).agg(last.alias("p")).select("p.*")
            counted = counted.unionByName(rows.where(old & ~keyed).select(counted.columns))
            hour = F.timestamp_micros(floor_div(F.unix_micros("time"), HOUR * 1_000_000) * (HOUR * 1_000_000))
            sums = counted.groupBy(F.coalesce("service", service_of_url(F.col("url"))).alias("service"), hour.alias("hour")).agg(
                F.count("*").alias("requests"), F.sum(F.col("byte").cast("decimal(20,0)")).alias("bytes"), F.count_if(failed(F.col("status"))).alias("errors"))
            overwrite_partitions(sums.select("*", F.lit(boundary).alias("part")), self.folder, ["part"])
        self.points.expire(boundary)

    def read(self) -> DataFrame:
        parts = read_table_or_empty(self.points.spark, self.folder, "service string, hour timestamp, requests long, bytes decimal(30,0), errors long, part long")
        return parts.where(F.col("part").isin(self.points.boundaries())).groupBy("service", "hour").agg(
            F.sum("requests").alias("requests"), F.sum("bytes").cast("decimal(38,0)").alias("bytes"), F.sum("errors").alias("errors"))
