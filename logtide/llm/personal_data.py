"""Personal data in texts: known forms first, then what stands in their place.

E-mail and IP addresses, card and phone numbers have forms of their own. They
are the seeds: the words they follow become patterns ("phone", "card no").
Patterns and the identifiers that follow them form a graph. A pattern is as
good as the identifiers it leads to, and an identifier as good as its best
pattern; a few rounds spread the seeds' certainty. Identifiers of no known form
that follow a pattern of high confidence are findings too."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.spans import count_of, located, of_kind, without_overlaps, written
from logtide.llm.tables import keep
from logtide.sources.tables import read_table

# Possessive quantifiers (++) keep the time linear on long runs; they match the
# same, as what follows can't begin with what they took. \G, the end of the last
# match, is where a run can go on although a character of its kind stands before.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ("email", "ip", "card", "phone")
#: Six or more letters, digits and joining signs, of which four are digits.
IDENTIFIER = r"(?<![\p{L}\p{N}._/@+-])(?=(?:[\p{L}._/@+-]*+[0-9]){4})[\p{L}0-9][\p{L}0-9._/@+-]{4,}+"
#: Word before an identifier.
LAST_WORD = r"(\p{L}+)[^\p{L}]{0,4}$"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(body: Column) -> Column:
    card = lambda v: F.length(digits(v)).between(12, 19) & F.call_function("luhn_check", digits(v))
    return F.concat(
        of_kind(located(body, EMAIL), "email", 0),
        of_kind(located(body, IP), "ip", 1, lambda v: v.rlike(rf"^{BYTE}\.{BYTE}\.{BYTE}\.{BYTE}$")),
        of_kind(located(body, CARD), "card", 2, card),
        of_kind(located(body, PHONE), "phone", 3, lambda v: F.length(digits(v)).between(9, 15)),
    )


def confident_patterns(uses: DataFrame, rounds: int, confidence: float, support: int) -> DataFrame:
    """(pattern) of those whose score reaches ``confidence``. ``uses`` has a row
    for each pattern and identifier: pattern, value, seed.

    A pattern's score is the mean score of its identifiers, counting one more of
    score 0. Seeds score 1, others as their best pattern did in the round before.
    A pattern needs ``support`` different identifiers that score ``confidence``
    or more, so what good patterns find leads to further patterns."""
    scored = uses.withColumn("score", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = keep(
            scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("worth"), F.count_if(F.col("score") >= confidence).alias("trusted"))
            .where(F.col("trusted") >= support), "personal-patterns")
        if turn < rounds - 1:
            best = keep(uses.where("not seed").join(patterns, "pattern").groupBy("value").agg(F.max("worth").alias("worth")), "personal-values")
            scored = uses.join(best, "value", "left") \
                .withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("worth", F.lit(0.0)))).drop("worth")
    return patterns.where(F.col("worth") >= confidence).select("pattern")


def personal_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", rounds: int = 3, confidence: float = 0.9, support: int = 5) -> DataFrame:
    """One row for each of ``docs``: ``key``, n_email, n_ip, n_card, n_phone,
    base_sha256 (digest of these findings' kinds and places) and spans (all
    findings as ``kind:start:end``, the discovered ones of kind ``identifier``).

    ``rounds``, ``confidence`` and ``support`` are those of the pattern scores.
    A null text is empty. Repeated rows each keep their row; other columns are
    not looked at."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = keep(
        docs.select(F.uuid().alias("row"), F.col(key).alias("key"), base_spans(body).alias("base"),
                    of_kind(located(body, IDENTIFIER), "identifier", 4).alias("others")),
        "personal-found",
    )
    uses = keep(
        without_overlaps(found.select("row", F.explode(F.concat("base", "others")).alias("span")), "identifier")
        .withColumn("pattern", F.lower(F.regexp_extract("span.before", LAST_WORD, 1)))
        .where("pattern != ''"), "personal-uses")
    graph = keep(uses.groupBy("pattern", F.col("span.value").alias("value")).agg(F.bool_or(F.col("span.kind") != "identifier").alias("seed")), "personal-graph")
    good = keep(confident_patterns(graph, rounds, confidence, support), "personal-confident")
    added = uses.where(F.col("span.kind") == "identifier").join(good, "pattern").groupBy("row").agg(F.collect_list("span").alias("added"))
    return found.join(added, "row", "left").select(
        F.col("key").alias(key), *[count_of(F.col("base"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.when(F.col("added").isNull(), F.col("base")).otherwise(F.concat("base", "added"))).alias("spans"),
    )


def personal_spans_job(spark: SparkSession, tables: str) -> DataFrame:
    """Find the personal data in every document."""
    return personal_spans(read_table(spark, tables, "documents"))
