"""Documents that contain benchmark passages, found by greedy string tiling.

A document and a benchmark item are compared if the seeds they share, runs of
five words, cover enough of the item: the longest run of words they have in
common is marked as a tile, then the longest among what is left, until no
unmarked run of five remains. The marked share of the item says how much of it
the document gives away, in whatever order its parts stand."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tables import keep, once_in_worker
from logtide.llm.words import slices, split_words
from logtide.sources.tables import read_table

#: Words in a seed, and in the shortest tile.
SEED = 5
#: An item is given away if so much of it is tiled.
COVERAGE = 0.8
#: Characters of benchmark text that are broadcast at once. A larger benchmark
#: is searched in several passes over the documents.
PASS_CHARS = 1 << 25
#: Multipliers of the rolling hash.
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
SIGNS = regex.compile(r"[^\p{L}\p{M}\p{N}]+")


def plain(word: str) -> str:
    """A word as it is compared: in lower case, letters and digits only."""
    return SIGNS.sub("", word).lower()


def rolling(ids: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``size`` word numbers, put together from
    runs of 1, 2, 4 ... words."""
    if len(ids) < size:
        return np.zeros(0, np.uint64)
    part, width, total, done = ids.astype(np.uint64) * SPREAD, 1, np.zeros(len(ids) + 1, np.uint64), 0
    while done < size:
        if size & width:
            total = total[: len(part) - done] * np.uint64(pow(BASE, width, 1 << 64)) + part[done : done + len(total)]
            done += width
        part = part[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + part[width:]
        width *= 2
    return total[: len(ids) - size + 1]


@dataclass
class Passages:
    """Benchmark items as word numbers, and where each seed occurs in them.
    ``short`` has the items that are shorter than a seed."""

    vocabulary: dict[str, int]
    short: dict[tuple[int, ...], list[int]]
    items: list[tuple[int, np.ndarray]]
    seeds: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Passages:
        vocabulary: dict[str, int] = {}
        items, short = [], {}
        for item, text in rows:
            words = [w for w in map(plain, split_words(text or "")) if w]
            ids = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words]
            if len(words) >= SEED:
                items.append((item, np.array(ids)))
            elif words:
                short.setdefault(tuple(ids), []).append(item)
        hashes = [rolling(ids, SEED) for _, ids in items]
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(seeds, kind="stable")
        owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        place = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(h)) for h in hashes]])
        return cls(vocabulary, short, items, seeds[order], owner[order], place[order])

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """Each text as word numbers; 0 is a word that no item has."""
        split = [split_words(t or "") for t in texts]
        number = {w: self.vocabulary.get(p, 0) if (p := plain(w)) else -1 for w in set().union(*split)}
        found = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split]
        return [ids[ids >= 0] for ids in found]

    def leaks(self, texts: list[str | None], coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """(index of the text, item, share of the item tiled, tiles)."""
        numbers = self.numbers(texts)
        for text, ids in enumerate(numbers):
            if len(ids) < SEED:
                for item in self.short.get(tuple(ids.tolist()), ()):
                    yield text, item, 1.0, 1
        ends = np.cumsum([len(n) for n in numbers])
        together = rolling(np.concatenate(numbers), SEED)
        hits = np.flatnonzero(np.isin(together, self.seeds))
        # Few texts have any seed. One across two texts doesn't do harm: it isn't found again below.
        for text in np.unique(np.searchsorted(ends, hits, "right")).tolist():
            ids = numbers[text]
            hashes = rolling(ids, SEED)
            found = np.unique(hashes[np.isin(hashes, self.seeds)])
            low, high = np.searchsorted(self.seeds, found), np.searchsorted(self.seeds, found, "right")
            width = high - low
            entry = np.arange(width.sum()) + np.repeat(low - np.cumsum(width) + width, width)
            entry = entry[np.lexsort((self.place[entry], self.owner[entry]))]
            for part in np.split(entry, np.flatnonzero(np.diff(self.owner[entry])) + 1) if len(entry) else ():
                item, passage = self.items[self.owner[part[0]]]
                # More than the shared seeds cover can't be tiled.
                if within(self.place[part], len(passage)).sum() >= coverage * len(passage):
                    at = np.flatnonzero(np.isin(hashes, self.seeds[part]))
                    sizes = tiles(np.where(within(at, len(ids)), ids, 0), passage)
                    if sum(sizes) >= coverage * len(passage):
                        yield text, item, sum(sizes) / len(passage), len(sizes)


def within(seeds: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words are in one of the seeds."""
    change = np.bincount(seeds, minlength=size + 1) - np.bincount(seeds + SEED, minlength=size + 1)
    return np.cumsum(change)[:size] > 0


def common(text: np.ndarray, passage: np.ndarray, size: int) -> tuple[int, int] | None:
    """The first places at which both have the same ``size`` words."""
    hashes, others = rolling(text, size), rolling(passage, size)
    for at in np.flatnonzero(np.isin(hashes, others)):
        for there in np.flatnonzero(others == hashes[at]):
            if (text[at : at + size] == passage[there : there + size]).all():  # hashes alone could mislead
                return int(at), int(there)
    return None


def tiles(text: np.ndarray, passage: np.ndarray) -> list[int]:
    """Lengths of the tiles: again and again the longest run that both have
    unmarked. 0 stands for a word that no item has."""
    # A gap of several such words separates as well as one.
    text = text[(text != 0) | (np.append(1, text[:-1]) != 0)].copy()
    passage, found, size = passage.copy(), [], len(passage)
    text[text == 0] = -1
    while size >= SEED:
        place = common(text, passage, size)
        if place is None:  # halve the range in which the next length lies
            low, high = SEED - 1, size - 1
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if common(text, passage, middle) else (low, middle - 1)
            size = low
            continue
        text[place[0] : place[0] + size], passage[place[1] : place[1] + size] = -1, -2
        found.append(size)
    return found


def passes(benchmark: DataFrame, item: str, text: str, chars: int) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's rows, fetched in groups of about ``chars`` characters."""
    rows = benchmark.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + total // chars
    for group in range(groups):
        yield [tuple(r) for r in rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(groups)) == group).collect()]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text", item: str = "item_id",
                    item_text: str = "text", coverage: float = COVERAGE, pass_chars: int = PASS_CHARS) -> DataFrame:
    """(``key``, item_id, coverage, tiles) for every document that gives away at
    least ``coverage`` of a benchmark item; documents that don't have no row.

    Case, punctuation and white space don't count. An item of fewer than five
    words occurs in many texts by chance, so only a document that says nothing
    else gives it away. Null texts and items without an id are not searched. Repeated documents each have their rows. Other columns
    are not looked at."""
    spark, kind = docs.sparkSession, dict(docs.dtypes)[key]
    schema, found = f"key {kind}, item_id long, coverage double, tiles int", None
    for rows in passes(benchmark, item, item_text, pass_chars):
        shared, name = spark.sparkContext.broadcast(Passages.of(rows)), uuid.uuid4().hex

        def search(batches: Iterator[pd.DataFrame], shared=shared, name=name) -> Iterator[pd.DataFrame]:
            passages = once_in_worker(name, lambda: shared.value)
            for batch in batches:
                texts = batch["text"].tolist()
                for a, b in slices(texts):
                    leaks = pd.DataFrame(passages.leaks(texts[a:b], coverage), columns=["at", "item_id", "coverage", "tiles"])
                    yield leaks.assign(key=batch["key"].to_numpy()[a:b][leaks["at"].to_numpy(int)])[["key", "item_id", "coverage", "tiles"]]

        part = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(search, schema)
        found = found.unionByName(part) if found else part
    return found.withColumnRenamed("key", key)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that give away a benchmark item."""
    leaks = keep(benchmark_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents give away which benchmark items."""
    return benchmark_leaks(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
