"""Jobs that write text files for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators.exports import access_log_lines, number_lines, store_lines, write_log_files
from logtide.plans.common import raw_messages
from logtide.plans.tables_jobs import reload_points_upsert_job
from logtide.session import work_folder


def daily_log_files_job(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Each service's requests in one access-log file for each Seoul day, written
    below ``folder`` (by default a new one) and returned with line numbers."""
    numbered = number_lines(access_log_lines(raw_messages(spark, tables)), work_folder(spark, "log-lines"))
    write_log_files(numbered, folder or work_folder(spark, "access-logs"))
    return numbered


def store_line_export_job(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The point table as write lines for the dashboard's time-series store, in
    gzipped text files, as stores import them, in ``folder`` (by default a new one)."""
    lines = store_lines(reload_points_upsert_job(spark, tables), work_folder(spark, "store-lines"))
    lines.select("line").write.mode("overwrite").option("compression", "gzip").text(folder or work_folder(spark, "store-export"))
    return lines
