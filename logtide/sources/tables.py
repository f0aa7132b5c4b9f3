"""Reading the pipeline's tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | str) -> DataFrame:
    """Table ``name`` (one Parquet file or folder) of ``folder`` as a file stream."""
    path, reader = table_path(folder, name), spark.readStream.schema(schema)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # Streams read folders only, so a file is picked out of the one it lies in.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(folder)
