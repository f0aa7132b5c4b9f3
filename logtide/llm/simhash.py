"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A document's fingerprint takes, for each of 64 bits, the majority over the
hashes of its word shingles. Documents whose fingerprints differ in a few bits
are linked, and links are followed to whole groups.

Two fingerprints within ``r`` differing bits agree on at least one of ``r + 1``
pieces of the 64 bits. So fingerprints are dealt into shards by the value of
each piece; a BK-tree over a shard finds the close ones among its members. A
shard too large for one task is dealt again by pieces of its remaining bits,
which loses no pair for the same reason and ends at shards that cannot hold
more than a fixed number of distinct fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.components import smallest_reachable
from logtide.llm.tables import forget, keep
from logtide.llm.words import parts
from logtide.sources.tables import read_table

BITS = 64
ALL = (1 << BITS) - 1
SEED = 42
#: For each byte value, its eight bits.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Pairs of a query and a tree node looked at in one numpy step.
FRONTIER = 1 << 21


def fingerprint(text: bytes | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the word shingles.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than
    ``shingle`` make one shingle; no word at all gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingle = min(shingle, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(line[a:b], SEED) for a, b in zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())],
        dtype="<u8",
    )
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    majority = (2 * counts.ravel() > len(hashes)).astype(np.uint8)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, key: str, text: str) -> DataFrame:
    """(``key``, fingerprint as a signed long) for every row."""

    @F.arrow_udf("long")
    def of_text(texts: pa.Array) -> pa.Array:
        forget()
        return pa.array([fingerprint(t, shingle) for _, part in parts(texts) for t in part], pa.int64())

    return docs.select(F.col(key).alias("id"), of_text(F.col(text).cast("binary")).alias("fingerprint"))


def pieces(mask: int, count: int) -> list[int]:
    """The bits outside ``mask`` cut into ``count`` runs, each joined to ``mask``."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in run) for run in np.array_split(free, count)]


def signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def deal(members: DataFrame, masks: dict[int, list[int]]) -> DataFrame:
    """Deal each row again: once for every finer mask of its present one."""
    finer = F.create_map(*[x for m, subs in masks.items() for x in (F.lit(signed(m)), F.array(*[F.lit(signed(s)) for s in subs]))])
    return members.select("id", "fingerprint", F.explode(finer[F.col("mask")]).alias("mask")) \
        .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def shards(prints: DataFrame, radius: int, largest: int) -> DataFrame:
    """(id, fingerprint, mask, value): rows with the same mask and value form a
    shard of at most ``largest`` rows, or of fingerprints that share so many
    bits that there can't be more distinct ones than ``largest``."""
    level = [0]
    waiting = prints.withColumn("mask", F.lit(0).cast("long"))
    done = None
    while True:
        finer = {m: pieces(m, radius + 1) for m in level}
        level = sorted({s for subs in finer.values() for s in subs})
        dealt = keep(deal(waiting, finer), "simhash-shards")
        if 1 << (BITS - min(m.bit_count() for m in level)) <= largest:
            return done.unionByName(dealt) if done else dealt
        large = keep(dealt.groupBy("mask", "value").count().where(F.col("count") > largest), "simhash-large")
        if large.isEmpty():
            return done.unionByName(dealt) if done else dealt
        fitting = dealt.join(large, ["mask", "value"], "left_anti").select(dealt.columns)
        done = done.unionByName(fitting) if done else fitting
        waiting = dealt.join(large, ["mask", "value"], "left_semi").select("id", "fingerprint", "mask")
        left = {r["mask"] for r in large.select("mask").distinct().collect()}
        level = [m for m in level if signed(m) in left]


class Forest:
    """One BK-tree per shard, in arrays.

    A node's children are keyed by their Hamming distance to it. ``edges`` holds
    node * 65 + distance in order, so the children of a node within a range of
    distances are neighbours in it."""

    def __init__(self, prints: np.ndarray, shard: np.ndarray):
        self.prints = prints
        _, first, inverse = np.unique(shard, return_index=True, return_inverse=True)
        self.root = first[inverse]
        at, rest = self.root.copy(), np.flatnonzero(self.root != np.arange(len(prints)))
        keys, nodes = [], []
        while len(rest):
            key = at[rest] * (BITS + 1) + np.bitwise_count(prints[rest] ^ prints[at[rest]])
            found, first, inverse = np.unique(key, return_index=True, return_inverse=True)
            keys.append(found)
            nodes.append(rest[first])
            at[rest] = rest[first][inverse]
            rest = np.delete(rest, first)
        keys, nodes = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, nodes))
        order = np.argsort(keys)
        self.edges, self.nodes = keys[order], nodes[order]

    def close(self, queries: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, member of its shard) within ``radius`` bits, following
        only edges within ``radius`` of the query's distance to the node."""
        at = self.root[queries]
        while len(queries):
            distance = np.bitwise_count(self.prints[queries] ^ self.prints[at]).astype(np.int64)
            near = distance <= radius
            yield queries[near], at[near]
            low = np.searchsorted(self.edges, at * (BITS + 1) + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, at * (BITS + 1) + np.minimum(distance + radius, BITS), "right")
            width = high - low
            queries = np.repeat(queries, width)
            at = self.nodes[np.arange(len(queries)) + np.repeat(low - np.cumsum(width) + width, width)]


def unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of each pair; every entry of ``parent`` names its set's
    smallest member, before and after."""
    while True:
        a, b = parent[a], parent[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (higher := parent[parent]).tobytes() != parent.tobytes():
            parent[:] = higher


def close_links(ids: np.ndarray, prints: np.ndarray, shard: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever is connected within the shards: each id
    with the first of its set."""
    forest, parent = Forest(prints, shard), np.arange(len(prints))
    sizes = np.bincount(forest.root, minlength=len(prints))[forest.root]
    queries = np.flatnonzero(sizes > 1)
    step = np.cumsum(sizes[queries]) // FRONTIER
    for batch in np.split(queries, np.flatnonzero(np.diff(step)) + 1):
        for a, b in forest.close(batch, radius):
            unite(parent, a, b)
    linked = parent != np.arange(len(parent))
    return ids[linked], ids[parent[linked]]


def link_shards(radius: int, chunk: int):
    """A function over the batches of a partition sorted by shard. It searches
    whole shards together, about ``chunk`` rows at a time."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            shard = rows.groupby(["mask", "value"], sort=False).ngroup().to_numpy()
            a, b = close_links(rows["id"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), shard, radius)
            return pd.DataFrame({"a": a, "b": b})

        waiting = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= chunk:
                rows = pd.concat(waiting, ignore_index=True)
                last = (rows["mask"] == rows["mask"].iat[-1]) & (rows["value"] == rows["value"].iat[-1])
                if not last.all():
                    yield links(rows[~last])
                waiting = [rows[last]]
        if waiting and len(rows := pd.concat(waiting, ignore_index=True)):
            yield links(rows)

    return search


def near_duplicates(docs: DataFrame, *, shingle: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text",
                    largest_shard: int = 1 << 15) -> DataFrame:
    """(``key``, fingerprint, component_id) for every row of ``docs``.

    fingerprint is 16 hexadecimal digits; component_id is the smallest key that
    can be reached over fingerprints at most ``radius`` bits apart. Equal
    fingerprints are searched once, whatever the number of copies. Null or empty
    texts have fingerprint 0 and are linked like any other. A row with a null
    key gets its group's id, which is null if no other row has one. Repeated
    rows each keep their row, and other columns are not looked at."""
    prints = keep(fingerprints(docs, shingle, key, text), "simhash-prints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash-distinct")
    dealt = shards(distinct.where("id is not null"), radius, largest_shard)
    links = dealt.repartition("mask", "value").sortWithinPartitions("mask", "value") \
        .mapInPandas(link_shards(radius, largest_shard), "a long, b long")
    roots = smallest_reachable(links, "simhash-links")
    groups = keep(distinct.join(roots, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id")),
                  "simhash-groups")
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Group every document with its near copies: three-word shingles, three bits."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle=3, radius=3)
