"""Connected components of a link table, by contracting it to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.tables import keep


def smallest_reachable(links: DataFrame, name: str = "components") -> DataFrame:
    """(id, root) for every id that occurs in ``links`` (columns a, b) and is
    not the smallest of its component; root is that smallest id.

    Each link points from its larger to its smaller end. A round first hangs
    every id from the smallest parent of its parent, then joins an id's several
    parents to the smallest of them. Paths halve in each round, so long chains
    need a logarithmic number of rounds, and no step gathers a component in one
    place: minima are partial aggregations, the rest are joins of written
    tables, whose hot keys adaptive execution splits. Links to itself or with a
    null end say nothing and are ignored."""
    edges = keep(
        links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("parent")).distinct(),
        name,
    )
    while True:
        lowest = keep(edges.groupBy("id").agg(F.min("parent").alias("low"), F.count("*").alias("parents")), name)
        parents = lowest.select(F.col("id").alias("parent"), F.col("low").alias("grandparent"))
        open_links = lowest.where("parents > 1").select("id").limit(1).count() or \
            edges.join(parents, "parent", "left_semi").limit(1).count()
        if not open_links:
            return lowest.select("id", F.col("low").alias("root"))
        hung = keep(
            edges.join(parents, "parent", "left")
            .select("id", F.coalesce("grandparent", "parent").alias("parent")).distinct(),
            name,
        )
        lowest = keep(hung.groupBy("id").agg(F.min("parent").alias("low")), name)
        paired = hung.join(lowest, "id")
        edges = keep(
            paired.select(F.when(F.col("parent") == F.col("low"), F.col("id")).otherwise(F.col("parent")).alias("id"),
                          F.col("low").alias("parent")).distinct(),
            name,
        )
