"""Clients that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(sightings: DataFrame) -> DataFrame:
    """(cohort, day, clients, share): of the clients first seen on the date
    ``cohort``, those seen ``day`` days later. ``sightings`` has ip and date; a
    client's dates are gathered once each, so a busy client is one small row."""
    clients = sightings.groupBy("ip").agg(F.collect_set("date").alias("dates")).select(F.array_min("dates").alias("cohort"), F.explode("dates").alias("date"))
    counts = clients.groupBy("cohort", F.date_diff("date", "cohort").alias("day")).agg(F.count("*").alias("clients"))
    # Everyone is there on day 0, which therefore has the most clients.
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("cohort")))
