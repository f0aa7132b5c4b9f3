"""Credentials in texts, told apart by who else has them.

Every candidate is looked up in the whole corpus: by how many repositories and
owners it is used. A value that many owners share is an example copied from
some manual. One that a single owner has looks live; for tokens without any
telling form, only that makes them a finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.spans import count_of, located, of_kind, without_overlaps, written
from logtide.llm.tables import keep
from logtide.sources.tables import read_table

KEYWORDS = "password|passwd|secret|token|api_?key"
ASSIGNED = "[A-Za-z0-9+/_.=-]+"
#: A keyword in any case, a sign of assignment, and the value.
ASSIGN = rf"""(?i:{KEYWORDS})["']?\x20*[:=]\x20*["']?{ASSIGNED}"""
#: The value at the end of an assignment: at least 12 characters.
ASSIGN_VALUE = rf"""^(?i:{KEYWORDS})["']?\x20*[:=]\x20*["']?({ASSIGNED})$"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Long runs that hold small and capital letters and digits.
OPAQUE = "[A-Za-z0-9+/_-]{24,}"
KINDS = ("assign", "access", "hex")


def secret_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", repository: str = "source",
                 copied: int = 3, spread: int = 10) -> DataFrame:
    """One row for each of ``docs``: ``key``, n_assign, n_access, n_hex,
    base_sha256 (digest of these findings' kinds and places), spans (all
    findings as ``kind:start:end``), n_live and n_copied.

    A repository's owner is its name up to the first slash. A value that at
    least ``copied`` owners have counts in n_copied, any other in n_live.
    ``opaque`` tokens, which have no form of their own, are findings only if
    they overlap no other finding and belong to one owner, who has them in fewer
    than ``spread`` repositories: what is everywhere is a checksum or a setting. A null text is
    empty, and a null repository is one owner of its own. Repeated rows each
    keep their row; other columns are not looked at."""
    body = F.coalesce(F.col(text), F.lit(""))
    mixed = lambda v: v.rlike("[0-9]") & v.rlike("[a-z]") & v.rlike("[A-Z]")
    base = F.concat(
        of_kind(located(body, ASSIGN), "assign", 0, lambda v: F.length(F.regexp_extract(v, ASSIGN_VALUE, 1)) >= 12),
        of_kind(located(body, ACCESS), "access", 1),
        of_kind(located(body, HEX), "hex", 2),
    )
    found = keep(
        docs.select(F.uuid().alias("row"), F.col(key).alias("key"), F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
                    base.alias("base"), of_kind(located(body, OPAQUE), "opaque", 3, mixed).alias("opaque")),
        "secrets-found",
    )
    bare = F.when(F.col("span.kind") == "assign", F.regexp_extract("span.value", ASSIGN_VALUE, 1)).otherwise(F.col("span.value"))
    spans = found.select("row", "repository", F.explode(F.concat("base", "opaque")).alias("span"))
    candidates = keep(without_overlaps(spans, "opaque").withColumn("hash", F.sha2(bare, 256)), "secrets-candidates")
    owner = F.substring_index("repository", "/", 1)
    owners = keep(
        candidates.select("hash", "repository", owner.alias("owner")).distinct()
        .groupBy("hash").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories")),
        "secrets-owners",
    )
    opaque_of_one = (F.col("span.kind") == "opaque") & (F.col("owners") == 1) & (F.col("repositories") < spread)
    counted = (F.col("span.kind") != "opaque") | opaque_of_one
    judged = candidates.join(owners, "hash").groupBy("row").agg(
        F.collect_list(F.when(opaque_of_one, F.col("span"))).alias("added"),
        F.count_if(counted & (F.col("owners") < copied)).alias("n_live"),
        F.count_if(counted & (F.col("owners") >= copied)).alias("n_copied"),
    )
    return found.join(judged, "row", "left").select(
        F.col("key").alias(key), *[count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    )


def secret_spans_job(spark: SparkSession, tables: str) -> DataFrame:
    """Find the credentials in every document, and which of them look live."""
    return secret_spans(read_table(spark, tables, "documents"))
