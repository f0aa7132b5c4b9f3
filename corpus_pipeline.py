"""From raw documents to token ids: keep texts in a known language, one copy of
each text and of each group of near copies, nothing that gives away a benchmark,
and encode what is left.

Stages decide on rows, not ids: if several rows have one id, or none, each is
judged by its own text. Repeated rows are copies, of which one stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import language
from logtide.llm.bpe import token_arrays
from logtide.llm.decontaminate import benchmark_leaks
from logtide.llm.exact_dedup import exact_duplicates
from logtide.llm.simhash import near_duplicates
from logtide.llm.tables import free_name, keep
from logtide.sources.tables import read_table

#: Least probability of the language that a text is taken for.
CERTAIN = 0.5


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a whole number for each row, and that column's name. It is
    doc_id where ids are given once each."""
    row = free_name("row", docs.columns)
    if docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(row, F.col("doc_id")), row
    return keep(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def without(docs: DataFrame, dropped: DataFrame, row: str) -> DataFrame:
    """``docs`` without the rows in ``dropped``, and without their numbers."""
    return docs.join(keep(dropped.select(row).distinct(), "dropped"), row, "left_anti").drop(row)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose text is in one of the languages that ``lang`` names. Texts
    without a letter are in none, nor are those that fit several alike."""
    into = free_name("predicted", docs.columns)
    found = language.predict_languages(docs, language.train(language.training_rows(docs)), into=into)
    return found.where((F.col(f"{into}.lang_pred") != language.UNKNOWN) & (F.col(f"{into}.score") >= CERTAIN)).select(docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of documents that differ in white space only, the one with most characters."""
    rows, row = with_rows(docs)
    return without(rows, exact_duplicates(rows, key=row).where(~F.col("kept")), row).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    rows, row = with_rows(docs)
    return without(rows, near_duplicates(rows, shingle=3, radius=3, key=row).where(F.col(row) != F.col("component_id")), row).select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that give away no item of the benchmark table."""
    rows, row = with_rows(docs)
    return without(rows, benchmark_leaks(rows, read_table(spark, tables, "benchmark"), key=row), row).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids) with the ids as an array."""
    return token_arrays(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("benchmark passages", free_of_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written before the
    next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
