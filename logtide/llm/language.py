"""Language of whole texts: known words first, then shorter and shorter pieces.

A word seen in training is scored by its log frequency in each language. A word
that wasn't is scored by its character n-grams of the greatest length of which
any is known."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tables import held_out, keep, once_in_worker
from logtide.llm.words import WordTable, parts
from logtide.sources.tables import read_table

UNKNOWN = "und"
LONGEST = 5
#: About so many labelled documents of each language are learned from. This bounds
#: the model: 1,500 texts of some 400 words have at most 600,000 different words
#: in a language, and usually a tenth of that.
TRAINING_DOCUMENTS = 1500
#: Added to every count.
SMOOTHING = 0.5
#: Written words whose scores a worker remembers between batches.
REMEMBERED = 150_000
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")


def letters(written: str) -> list[str]:
    """The words of a string in lower case: its runs of letters."""
    written = written.lower()
    return [written] if written.isalpha() else LETTERS.findall(written)


@dataclass
class Model:
    """Log frequencies: a row of ``scores`` for each word and n-gram."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray

    def known_parts(self, word: str) -> list[int]:
        """The row of a known word, otherwise those of its longest known n-grams."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        marked = f"^{word}$"
        for size in range(min(LONGEST, len(marked)), 0, -1):
            found = [self.grams[g] for i in range(len(marked) - size + 1) if (g := marked[i : i + size]) in self.grams]
            if found:
                return found
        return []

    def of_written(self, written: list[str]) -> np.ndarray:
        """For each string between white space the summed scores of its words,
        where n-grams count with their mean, and its number of words."""
        counts, owners, parts, weights = [], [], [], []
        for i, words in enumerate(map(letters, written)):
            counts.append(len(words))
            for found in map(self.known_parts, words):
                owners += [i] * len(found)
                parts += found
                weights += [1 / len(found)] * len(found) if found else []
        scores = self.scores[np.array(parts, np.int64)] * np.array(weights)[:, None]
        sums = [np.bincount(np.array(owners, np.int64), column, len(written)) for column in scores.T]
        return np.stack([*sums, counts], axis=1)

    def word_table(self) -> WordTable:
        return WordTable(self.of_written, len(self.languages) + 1, REMEMBERED)

    def predict(self, texts: list[str | None], table: WordTable | None = None) -> list[tuple[str, float]]:
        """(language, probability) of each text. ``table`` carries what is known
        of words from one call to the next."""
        table = table or self.word_table()
        found = table.look_up(texts)
        return [self.decide(table.rows[at].sum(0, np.float64)) for at in found]

    def decide(self, total: np.ndarray) -> tuple[str, float]:
        if not total[-1] or not self.languages:
            return UNKNOWN, 0.0
        best = int(np.argmax(total[:-1]))
        return self.languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())


def train(labelled: DataFrame, *, text: str = "text", language: str = "lang", key: str = "doc_id",
          documents: int = TRAINING_DOCUMENTS) -> Model:
    """Learn from a sample of about ``documents`` rows of each language, chosen
    by a hash of their keys. Rows without text or language teach nothing.

    The model holds every word and n-gram of the sample, whose size doesn't
    depend on the table."""
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()) \
        .select(F.col(text).alias("text"), F.col(language).alias("language"), F.pmod(F.xxhash64(key), F.lit(1 << 20)).alias("draw"))
    sizes = dict(rows.groupBy("language").count().collect())
    languages = sorted(sizes)
    if not languages:
        return Model([], {}, {}, np.zeros((0, 0), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n) * (1 << 20))])
    sample = rows.where(F.col("draw") < share[F.col("language")])
    counts = keep(
        sample.select("language", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}[\p{L}\p{M}]*)"), F.lit(1))).alias("token"))
        .groupBy("language", "token").count(),
        "language-words",
    )
    marked = counts.select("language", "count", F.concat(F.lit("^"), "token", F.lit("$")).alias("token"))
    pieces = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda size: F.transform(
        F.when(F.length("token") >= size, F.sequence(F.lit(1), F.length("token") - size + 1)).otherwise(F.array().cast("array<int>")),
        lambda at: F.substring("token", at, size))))
    gram_counts = marked.select("language", "count", F.explode(pieces).alias("token")).groupBy("language", "token").agg(F.sum("count").alias("count"))

    tables, scores = [], []
    for found in (counts, gram_counts):
        by_language = [F.sum(F.when(F.col("language") == lang, F.col("count")).otherwise(0)).alias(f"n{i}") for i, lang in enumerate(languages)]
        known = found.groupBy("token").agg(*by_language).toPandas()
        table = known[[f"n{i}" for i in range(len(languages))]].to_numpy(np.float64) + SMOOTHING
        tables.append({t: i + len(tables and tables[0]) for i, t in enumerate(known["token"])})
        scores.append(np.log(table / table.sum(0)))
    return Model(languages, *tables, np.concatenate(scores).astype(np.float32))


def predict_languages(docs: DataFrame, model: Model, *, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with one more column ``into``, in place of any column of that
    name: a struct of lang_pred and score.

    lang_pred is ``und`` with score 0 for a text without any letter, null and
    empty ones included, and if the model has learned nothing; otherwise the
    likeliest language (of equal ones the first by name) and its probability."""
    shared, name = docs.sparkSession.sparkContext.broadcast(model), uuid.uuid4().hex

    def load() -> tuple[Model, WordTable]:
        return shared.value, shared.value.word_table()

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        model, table = once_in_worker(name, load)
        found = [row for _, part in parts(texts) for row in model.predict(part, table)]
        languages, scores = zip(*found) if found else ((), ())
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    return docs.withColumn(into, predict(F.col(text)))


def training_rows(docs: DataFrame) -> DataFrame:
    """The documents that models may learn from. A null id is in neither part."""
    return docs.where(~held_out(F.col("doc_id")))


def languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language, learned from four fifths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    found = predict_languages(docs.select("doc_id", "text"), train(training_rows(docs)))
    return found.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "language.*")
