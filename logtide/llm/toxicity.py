"""Toxic texts by a small convolutional network.

Words are hashed to embeddings; filters over one, two and three adjacent words
slide over the whole text, and the strongest answer of each filter feeds a
logistic output. The network learns from every labelled text: tasks train copies
of it on lots of texts, and the copies' mean starts the next pass. As languages
differ in how strongly the filters answer, each has its own threshold, which
scores are shifted by, so that 0.5 is the threshold for all."""

from __future__ import annotations

import copy
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import language
from logtide.llm.tables import held_out, keep, once_in_worker
from logtide.llm.words import WordTable, parts, split_words
from logtide.sources.tables import read_table

#: Training documents that a word's hash must occur in to have an embedding, and
#: their least share, which bounds the network. Other words are all alike to it,
#: so that rare ones can't mislead it.
COMMON = 3
COMMON_SHARE = 1e-5
#: Texts of either class that every word counts as seen in besides.
PRIOR = 5
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
#: Texts that one copy of the network learns from before copies are averaged.
LOT = 4096
EPOCHS = 2
RATE = 0.02
#: A language with fewer calibration documents of either class uses the common threshold.
LEAST = 15
#: Thresholds are chosen among strengths in steps of one part in so many.
STEPS = 1000


def hashed(written: str) -> int:
    """Hash of a word's letters, a signed number of 32 bits."""
    return zlib.crc32("".join(language.letters(written)).encode()) - (1 << 31)


class Hashes(dict):
    """Hashes of written words, worked out when first asked for."""

    def __missing__(self, written: str) -> int:
        self[written] = found = hashed(written)
        return found


@dataclass
class Network:
    """``hashes`` are those of the words with an embedding, in ascending order.
    Embedding 0 stands for all others and pads a text to the widest filter."""

    hashes: np.ndarray
    seed: int = 7
    thresholds: dict[str, float] = field(default_factory=dict)
    common: float = 0.0

    def __post_init__(self):
        rng = np.random.default_rng(self.seed)
        self.embeddings = rng.normal(0, 0.1, (len(self.hashes) + 1, DIMENSIONS)).astype(np.float32)
        self.embeddings[0] = 0
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.output = rng.normal(0, 0.3, (len(WIDTHS), FILTERS)).astype(np.float32)
        self.offset = np.zeros(1, np.float32)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The embeddings' numbers of words with these hashes."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def lean(self, seen: np.ndarray, sizes: np.ndarray) -> None:
        """Start the first dimension of the embeddings from how much more often
        a word occurs in toxic texts than in others, and let each filter's
        first word look there. ``seen`` has the number of other and of toxic
        texts with each word, ``sizes`` that of all."""
        sizes = np.maximum(sizes, 1)
        shares = seen / sizes + PRIOR / sizes.min()
        self.embeddings[1:, 0] = np.log(shares[:, 1] / shares[:, 0])
        for part in self.filters:
            part[0, 0] = np.abs(part[0, 0]) + 0.3
        self.output[:] = np.abs(self.output)

    def values(self) -> np.ndarray:
        """Everything that is learned, in rows as wide as an embedding."""
        rest = np.concatenate([a.ravel() for a in (*self.filters, self.bias, self.output, self.offset)])
        return np.concatenate([self.embeddings, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def with_values(self, values: np.ndarray) -> Network:
        """A copy that has learned ``values``."""
        new, rest = copy.copy(self), values[len(self.embeddings) :].ravel()
        new.embeddings, taken = values[: len(self.embeddings)].copy(), []
        for old in (*self.filters, self.bias, self.output, self.offset):
            taken.append(rest[: old.size].reshape(old.shape).copy())
            rest = rest[old.size :]
        *new.filters, new.bias, new.output, new.offset = taken
        return new

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> None:
        """Gradient steps text by text, scaled for each number by its past
        gradients. ``weights`` are those of the two classes."""
        past = {id(a): np.full(a.shape, 1e-2, np.float32) for a in (self.embeddings, *self.filters, self.bias, self.output, self.offset)}

        def step(array: np.ndarray, at, slope: np.ndarray) -> None:
            np.add.at(past[id(array)], at, slope * slope)
            np.subtract.at(array, at, RATE * slope / np.sqrt(past[id(array)][at]))

        def step_all(array: np.ndarray, slope: np.ndarray) -> None:
            past[id(array)] += slope * slope
            array -= RATE * slope / np.sqrt(past[id(array)])

        columns = np.arange(self.bias.size)
        for i in np.random.default_rng(self.seed).permutation(len(texts)):
            ids = texts[i]
            rows = self.embeddings[ids]
            answers = np.ascontiguousarray(windows(rows @ self.all_filters()).T)
            peaks = answers.argmax(1)
            strongest, peaks = answers[columns, peaks].reshape(self.bias.shape) + self.bias, peaks.reshape(self.bias.shape)
            active = np.maximum(strongest, 0)
            error = weights[labels[i]] * (1 / (1 + np.exp(-np.clip((active * self.output).sum() + self.offset[0], -30, 30))) - labels[i])
            back = (error * self.output * (strongest > 0)).astype(np.float32)
            step_all(self.output, (error * active).astype(np.float32))
            step_all(self.offset, np.array([error], np.float32))
            step_all(self.bias, back)
            words, changes = [], []
            for f, peak, slope in zip(self.filters, peaks, back):
                for j in range(len(f)):
                    words.append(ids[peak + j])
                    changes.append((f[j] * slope).T)
                step_all(f, np.stack([rows[peak + j].T * slope for j in range(len(f))]))
            words, changes = np.concatenate(words), np.concatenate(changes)
            step(self.embeddings, words[words > 0], changes[words > 0])

    def all_filters(self) -> np.ndarray:
        """The filters side by side: what all look for in a first word, then in a second and third."""
        return np.concatenate([f[j] for j in range(max(WIDTHS)) for f in self.filters if len(f) > j], axis=1)

    def prepare(self) -> None:
        """Apply the filters to every embedding once, so that scoring only adds."""
        self.answers = self.embeddings @ self.all_filters()

    def strength(self, ids: np.ndarray) -> float:
        peaks = windows(self.answers[ids]).max(0).reshape(self.bias.shape)
        return float((np.maximum(peaks + self.bias, 0) * self.output).sum() + self.offset[0])

    def calibrate(self, found: pd.DataFrame) -> None:
        """Choose the threshold of least error for all and for each language.
        ``found`` has the numbers of toxic and other texts by language and strength."""
        self.common = best_threshold(found)
        for name, own in found.groupby("language"):
            if min(own["toxic"].sum(), own["other"].sum()) >= LEAST:
                self.thresholds[name] = best_threshold(own)

    def score(self, strength: float, name: str) -> float:
        return float(1 / (1 + np.exp(-np.clip(strength - self.thresholds.get(name, self.common), -30, 30))))


def windows(answers: np.ndarray) -> np.ndarray:
    """Answers of all filters from each word on, given those to single words as
    ``all_filters`` orders them. At the end, windows hold padding only, to which
    every answer is 0, so it doesn't matter that some are cut short."""
    wide = len(WIDTHS) * FILTERS
    found, at = answers[:, :wide].copy(), wide
    for j in range(1, max(WIDTHS)):
        size = sum(w > j for w in WIDTHS) * FILTERS
        found[:-j, wide - size :] += answers[j:, at : at + size]
        at += size
    return found


def best_threshold(found: pd.DataFrame) -> float:
    """Where the shares of both classes on the wrong side are smallest in sum:
    the middle of the widest such gap."""
    counts = found.groupby("strength")[["toxic", "other"]].sum().sort_index()
    if not counts.sum().all():
        return 0.0
    shares, strengths = (counts.cumsum() / counts.sum()).to_numpy(), counts.index.to_numpy(np.float64)
    wrong, gaps = shares[:, 0] + 1 - shares[:, 1], np.diff(strengths)
    best = max(range(len(gaps)), key=lambda i: (-round(wrong[i], 9), gaps[i]), default=0)
    return float(strengths[best : best + 2].mean())


def labelled_words(docs: DataFrame, labels: DataFrame, languages: language.Model) -> DataFrame:
    """(calibrating, label, draw, words, language) of each labelled text: the
    hashes of its words in order. A fifth of the texts, chosen by a hash of their
    keys, is for the thresholds; only these have a language."""
    shared, name = docs.sparkSession.sparkContext.broadcast(languages), uuid.uuid4().hex

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table, known = once_in_worker(name, lambda: (shared.value, shared.value.word_table(), Hashes()))
        for batch in batches:
            for start, texts in parts(batch["text"]):
                rest = batch.slice(start, len(texts)).drop_columns(["text"])
                split = [split_words(t or "") for t in texts]
                if len(known) > language.REMEMBERED:
                    known.clear()
                chosen = rest["calibrating"].to_pylist()
                spoken = iter(languages.predict([t for t, c in zip(texts, chosen) if c], table))
                words = pa.array([np.fromiter(map(known.__getitem__, w), np.int32, len(w)) for w in split], pa.list_(pa.int32()))
                yield rest.append_column("words", words).append_column("language", pa.array([next(spoken)[0] if c else None for c in chosen], pa.string()))

    # The labels are the smaller side, so the texts needn't be sorted.
    rows = docs.join(labels.hint("shuffle_hash"), "key").select((F.pmod("draw", F.lit(5)) == 0).alias("calibrating"), "label", "draw", "text")
    found = rows.mapInArrow(encode, "calibrating boolean, label int, draw long, words array<int>, language string")
    return keep(found.sortWithinPartitions("draw"), "labelled-words")


def one_pass(texts: DataFrame, network: Network, sizes: np.ndarray) -> Network:
    """``network`` after all ``texts``: the mean of copies that learned from a lot
    each. An embedding is averaged over the copies that met its word."""
    shared, weights = texts.sparkSession.sparkContext.broadcast(network), sizes.sum() / 2 / np.maximum(sizes, 1)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, pad = shared.value, np.zeros(max(WIDTHS), np.int64)
        before, lot, labels = start.values(), [], []

        def learned() -> pa.RecordBatch:
            new = start.with_values(before)
            new.fit(lot, np.array(labels), weights)
            values = new.values()
            at = np.flatnonzero((values != before).any(1))
            return pa.RecordBatch.from_arrays([pa.array(at), pa.array(np.full(len(at), len(lot))), *map(pa.array, values[at].astype(np.float64).T)], names=columns)

        for batch in batches:
            for words, label in zip(batch["words"], batch["label"].to_pylist()):
                lot.append(np.append(start.numbers(words.values.to_numpy()), pad))
                labels.append(label)
                if len(lot) == LOT:
                    yield learned()
                    lot, labels = [], []
        if lot:
            yield learned()

    numbers = [f"v{i}" for i in range(DIMENSIONS)]
    columns = ["at", "texts", *numbers]
    # A task with fewer texts than a lot would learn little.
    copies = texts.select("words", "label").coalesce(max(1, int(sizes.sum()) // LOT)) \
        .mapInArrow(learn, "at long, texts long, " + ", ".join(f"{v} double" for v in numbers))
    mean = copies.groupBy("at").agg(*[(F.sum(F.col(v) * F.col("texts")) / F.sum("texts")).alias(v) for v in numbers]).toPandas()
    values = network.values()
    values[mean["at"].to_numpy(np.int64)] = mean[numbers].to_numpy(np.float32)
    return network.with_values(values)


def strengths(texts: DataFrame, network: Network) -> pd.DataFrame:
    """The numbers of toxic and other ``texts`` by language and strength."""
    shared, name = texts.sparkSession.sparkContext.broadcast(network), uuid.uuid4().hex

    def load() -> Network:
        shared.value.prepare()
        return shared.value

    @F.arrow_udf("double")
    def strength(words: pa.Array) -> pa.Array:
        network, pad = once_in_worker(name, load), np.zeros(max(WIDTHS), np.int64)
        return pa.array([network.strength(np.append(network.numbers(w.values.to_numpy()), pad)) for w in words], pa.float64())

    return texts.select("language", "label", (F.round(strength("words") * STEPS) / STEPS).alias("strength")).groupBy("language", "strength") \
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")).toPandas()


def train(docs: DataFrame, labels: DataFrame, languages: language.Model, *, text: str = "text", label: str = "toxic", key: str = "doc_id") -> Network:
    """Learn from every text of ``docs`` that ``labels`` gives a class: four fifths
    teach the network, the rest the thresholds. Rows without a key or without a
    label of 0 or 1 teach nothing."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), F.col(label).cast("int").alias("label"), F.xxhash64(key).alias("draw"))
    found = labelled_words(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), known, languages)
    texts = found.where("not calibrating")
    sizes = dict(texts.groupBy("label").count().collect())
    sizes = np.array([sizes.get(0, 0), sizes.get(1, 0)])
    seen = texts.select("label", F.explode(F.array_distinct("words")).alias("word")).groupBy("word") \
        .agg(F.sum(1 - F.col("label")).alias("other"), F.sum("label").alias("toxic")) \
        .where(F.col("other") + F.col("toxic") >= max(COMMON, COMMON_SHARE * int(sizes.sum()))).toPandas().sort_values("word")
    network = Network(seen["word"].to_numpy(np.int32))
    if sizes.any():
        network.lean(seen[["other", "toxic"]].to_numpy(np.float64), sizes)
        for _ in range(EPOCHS):
            network = one_pass(texts, network, sizes)
        network.calibrate(strengths(found.where("calibrating"), network))
    return network


def score_texts(docs: DataFrame, network: Network, languages: language.Model, *, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with one more column ``into``, in place of any column of that
    name: a struct of score (0 to 1) and predicted (1 from a score of 0.5 on). A null text is scored as an empty one.
    The language that sets the threshold is predicted from the text."""
    shared, name = docs.sparkSession.sparkContext.broadcast((network, languages)), uuid.uuid4().hex

    def load() -> tuple[Network, language.Model, WordTable]:
        """With a table that gives a word's language scores and its embedding's number."""
        network, languages = shared.value
        network.prepare()

        def learn(words: list[str]) -> np.ndarray:
            return np.column_stack([languages.of_written(words), network.numbers(np.array([hashed(w) for w in words], np.int32))])

        return network, languages, WordTable(learn, len(languages.languages) + 2, language.REMEMBERED)

    @F.arrow_udf("score double, predicted int")
    def score(texts: pa.Array) -> pa.Array:
        network, languages, table = once_in_worker(name, load)
        pad, scores = np.zeros(max(WIDTHS), np.int64), []
        for _, part in parts(texts):
            for at in table.look_up(part):
                rows = table.rows[at]
                spoken, _ = languages.decide(rows[:, :-1].sum(0, np.float64))
                scores.append(network.score(network.strength(np.append(rows[:, -1].astype(np.int64), pad)), spoken))
        scores = np.array(scores, np.float64)
        return pa.StructArray.from_arrays([pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], names=["score", "predicted"])

    return docs.withColumn(into, score(F.col(text)))


def toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document, learned from labels of four fifths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    languages = language.train(language.training_rows(docs))
    network = train(language.training_rows(docs), language.training_rows(read_table(spark, tables, "labels")), languages)
    return score_texts(docs.select("doc_id", "text"), network, languages) \
        .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "toxicity.*")
