"""Passages that repeat across documents, found by sorting suffixes.

A passage is repeated if a document with a smaller id holds the same run of
bytes. Suffixes are cut to the length of the shortest passage and sorted
deep-shallow: a multikey quicksort orders them to a shallow depth, then blind
tries order the groups that still share everything so far. Equal ones end side
by side.

Sorting every suffix of a corpus in one place, or sending each to another
machine, would cost many times the corpus. So the corpus is cut into blocks, and
every window of a text is represented by its anchor, the short gram with the
smallest hash in it. Equal windows have equal anchors. Blocks first learn which
of their anchors other documents have too, and only the suffixes around those
are sorted, each bucket of anchors in a task of its own."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.tables import keep
from logtide.sources.tables import read_table

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK = 1 << 21
#: Bytes of text whose anchors are looked up in one bucket, and whose suffixes
#: are sorted in one.
LOOKED_UP, SORTED = 1 << 24, 1 << 21
#: Documents with one anchor from which its windows are dealt over several buckets.
HOT = 1 << 14
#: Windows that can share an anchor: no more than a mask has bits.
REACH = 31
#: Bytes to which suffixes are sorted before blind tries take over.
SHALLOW = 16
#: Multiplier of the rolling hash, and one that spreads its bits.
BASE, SPREAD = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
#: Bytes of a text that are hashed at once.
SLICE = 1 << 16
LAST = np.iinfo(np.int64).max

BLOCKS = "block long, ids binary, sizes binary, text binary"
MESSAGE = "block long, bucket long, payload binary"


def spread(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(32))) * SPREAD
    return mixed ^ (mixed >> np.uint64(29))


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """A 32-bit hash of every run of ``size`` bytes, put together from runs of
    1, 2, 4 ... bytes."""
    part, width, total, done = data.astype(np.uint32) + np.uint32(1), 1, None, 0
    while True:
        if size & width:
            ahead = part[done:]
            total = ahead if total is None else total[: len(ahead)] * np.uint32(pow(BASE, width, 1 << 32)) + ahead[: len(total)]
            done += width
        if done == size:
            total = total[: max(0, len(data) - size + 1)] * np.uint32(0x85EBCA6B)
            return total ^ (total >> np.uint32(15))
        part = part[:-width] * np.uint32(pow(BASE, width, 1 << 32)) + part[width:]
        width *= 2


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` values, of equal ones the first."""
    at, size = np.arange(len(values), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        at = np.where(values[step:] < values[:-step], at[step:], at[:-step])
        values = np.minimum(values[step:], values[:-step])
        size += step
    return at


class Words:
    """The eight bytes from any place of a text on, as numbers that sort like them."""

    def __init__(self, data: np.ndarray):
        self.data = np.append(data, np.zeros(8, np.uint8))
        self.eight = np.ndarray(len(data) + 1, "<u8", self.data, strides=(1,))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return self.eight[at].byteswap()


def steps(length: int) -> list[int]:
    """Where the eight-byte characters of a string begin. The last one overlaps
    the one before if the length isn't a multiple of eight."""
    return list(range(0, length - 7, 8)) + [length - 8] * (length % 8 > 0)


def runs(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, number of windows, anchor's hash) for each run of windows
    of ``length`` bytes that have one anchor."""
    gram = max(length - REACH + 1, 8)
    found = [(np.zeros(0, np.int64),) * 3]
    for start in range(0, len(text) - length + 1, SLICE):
        at = smallest(rolling(text[start : start + SLICE + length - 1], gram), length - gram + 1)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        found.append((first + start, np.diff(np.append(first, len(at))), at[first] + start))
    first, count, anchor = map(np.concatenate, zip(*found))
    eight, total = Words(text), np.zeros(len(anchor), np.uint64)
    for step in steps(gram):
        total = spread(total + eight[anchor + step])
    return first, count, total


def deep_shallow(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes (at least 8) that start at ``at``.
    Returns their order, and for each place in it whether the string there
    differs from the one before.

    Characters are eight bytes wide, so the strings have few of them."""
    eight, places = Words(data), steps(length)
    shallow = min(len(places), SHALLOW // 8)
    order, fresh = np.arange(len(at)), np.zeros(len(at), bool)
    fresh[:1] = True

    def groups() -> tuple[np.ndarray, np.ndarray]:
        """Places in the order that are in groups of several, and their groups."""
        group = np.cumsum(fresh)
        held = np.flatnonzero(np.bincount(group)[group] > 1) if len(group) else group
        return held, group[held]

    for step in places[:shallow]:  # multikey quicksort: equal ones go on to the next character
        held, group = groups()
        character = eight[at[order[held]] + step]
        sort = np.lexsort((character, group)) if step else np.argsort(character)
        order[held] = order[held][sort]
        fresh[held[1:]] |= (np.diff(group) != 0) | (np.diff(character[sort].view(np.int64)) != 0)
    held, group = groups()
    while len(places) > shallow and len(held):
        # Each group's first string is a leaf of its blind trie. One comparison
        # tells where another string leaves the path to it, and on which side.
        start = np.flatnonzero(np.append(True, np.diff(group) != 0))
        leaf = at[order[held]][start].repeat(np.diff(np.append(start, len(held))))
        own = at[order[held]]
        left, character, side = np.zeros(len(held), np.int64), np.zeros(len(held), np.uint64), np.zeros(len(held), np.int8)
        for depth in range(len(places) - 1, shallow - 1, -1):
            here, there = eight[own + places[depth]], eight[leaf + places[depth]]
            differ = here != there
            left[differ], character[differ] = depth, here[differ]
            side[differ] = np.where(here[differ] > there[differ], 1, -1)
        sort = np.lexsort((character, -side * left, side, group))
        order[held] = order[held][sort]
        branch = [part[sort] for part in (character.view(np.int64), left, side, group)]
        fresh[held[1:]] |= np.any([np.diff(part) != 0 for part in branch], axis=0)
        open_ = np.flatnonzero(branch[2] != 0)  # the others equal their leaf
        group = np.cumsum(fresh)[held[open_]]
        several = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        held, group = held[open_][several], group[several]
    return order, fresh


def packed(data: bytes) -> bytes:
    """Compressed, after its length. What crosses the network is mostly text."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def cut_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (id, text) to blocks of about ``size`` bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, held = TaskContext.get().partitionId() << 32, [], 0

        def whole() -> pa.RecordBatch:
            rows.sort(key=lambda row: row[0])
            ids, texts = zip(*rows)
            columns = [[block], [np.array(ids, np.int64).tobytes()], [np.array([len(t) for t in texts], np.int64).tobytes()], [packed(b"".join(texts))]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.binary()] * 3))], names=["block", "ids", "sizes", "text"])

        for batch in batches:
            for key, text in zip(*batch.columns):
                rows.append((LAST if key.as_py() is None else key.as_py(), text.as_py() or b""))
                held += len(rows[-1][1]) + 64
                if held >= size:
                    yield whole()
                    block, rows, held = block + 1, [], 0
        if rows:
            yield whole()

    return cut


class Block:
    """The documents of a block, by id, and the runs of windows in them."""

    def __init__(self, row: dict, length: int):
        self.length = length
        self.ids, sizes = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["sizes"], np.int64)
        self.text = np.frombuffer(unpacked(row["text"]), np.uint8)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        first, count, self.anchor = runs(self.text, length)
        # Windows that go beyond their document are none.
        self.document = np.searchsorted(self.ends, first, "right")
        last = first + count - 1
        inside = np.minimum(last, self.ends[self.document] - length) - first + 1 if len(first) else count
        # A run that goes on in the next document is cut in two.
        over = np.flatnonzero(last >= self.ends[self.document]) if len(first) else first
        more = [(np.zeros(0, np.int64),) * 3]
        for run in over:
            for document in range(self.document[run] + 1, np.searchsorted(self.ends, last[run], "right") + 1):
                start = self.starts[document]
                more.append((np.array([start]), np.array([min(last[run], self.ends[document] - length) - start + 1]), np.array([run])))
        again = [np.concatenate(part) for part in zip(*more)]
        self.first, self.count = np.append(first, again[0]), np.append(inside, again[1])
        self.anchor = np.append(self.anchor, self.anchor[again[2]])
        self.select(self.count > 0)
        self.document = np.searchsorted(self.ends, self.first, "right")

    def select(self, kept: np.ndarray) -> None:
        self.first, self.count, self.anchor = self.first[kept], self.count[kept], self.anchor[kept]

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """(bucket, 32 other bits) of each run's anchor. Anchors that agree in
        both by chance cost a comparison, no more."""
        return ((self.anchor & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64), (self.anchor >> np.uint64(32)).astype(np.uint32)

    def owners(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """For each bucket its anchors, and in how many documents each occurs."""
        bucket, value = self.anchors(buckets)
        whole = bucket.astype(np.uint64) << np.uint64(32) | value
        order = np.lexsort((self.document, whole))
        whole, document = whole[order], self.document[order]
        once = np.append(True, (np.diff(whole.view(np.int64)) != 0) | (np.diff(document) != 0))[: len(whole)]
        found, counts = np.unique(whole[once], return_counts=True)
        for number, part in split_by((found >> np.uint64(32)).astype(np.int64)):
            yield number, found[part].astype(np.uint32).tobytes() + counts[part].astype(np.uint32).tobytes()

    def narrow(self, replies: list[dict], buckets: int) -> None:
        """Keep the runs whose anchor several documents have. Runs of a hot
        anchor become single windows, which are dealt over many buckets."""
        shared, parts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)]
        for reply in replies:
            size = len(reply["payload"]) // 5
            shared.append(np.frombuffer(reply["payload"], np.uint32, size).astype(np.uint64) | np.uint64(reply["bucket"] << 32))
            parts.append(np.frombuffer(reply["payload"], np.uint8, size, 4 * size))
        shared, parts = np.concatenate(shared), np.concatenate(parts)
        order = np.argsort(shared)
        shared, parts = shared[order], parts[order]
        bucket, value = self.anchors(buckets)
        whole = bucket.astype(np.uint64) << np.uint64(32) | value
        at = np.searchsorted(shared, whole)
        known = np.append(shared, np.uint64(0))[at] == whole if len(shared) else np.zeros(len(whole), bool)
        part = np.append(parts, np.uint8(0))[at][known].astype(np.int64)
        self.select(known)
        hot = part > 0
        size = np.where(hot, self.count, 1)
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        self.first = np.repeat(self.first, size) + inner
        self.anchor, part = np.repeat(self.anchor, size), np.repeat(part, size)
        self.count = np.where(np.repeat(hot, size), 1, np.repeat(self.count, size))
        single = np.flatnonzero(part)
        if len(single):
            total = np.zeros(len(single), np.uint64)
            for i in range(self.length):
                total = total * np.uint64(BASE) + self.text[self.first[single] + i]
            self.anchor[single] = spread(self.anchor[single] + spread(total) % (np.uint64(1) << part[single].astype(np.uint64)))
        self.document = np.searchsorted(self.ends, self.first, "right")

    def contexts(self, buckets: int) -> Iterator[tuple[int, bytes]]:
        """For each bucket its distinct contexts, and for each run its context,
        its document's id and where it begins. A context is the text that a run
        of windows covers, filled up with zeros, and the number of windows."""
        width = self.length + REACH - 1
        text, reach = np.append(self.text, np.zeros(width, np.uint8)), np.arange(width)
        for number, own in split_by((self.anchor >> np.uint64(7)).astype(np.int64) % buckets):
            rows = np.empty((len(own), width + 1), np.uint8)
            rows[:, :width] = text[self.first[own, None] + reach]
            rows[:, :width][reach >= (self.count[own] + self.length - 1)[:, None]] = 0
            rows[:, width] = self.count[own]
            found, which = np.unique(rows.view(f"S{width + 1}").ravel(), return_inverse=True)
            yield number, packed(b"".join([np.int64(len(own)).tobytes(), self.ids[self.document[own]].tobytes(), which.astype(np.uint32).tobytes(),
                                           self.first[own].astype(np.uint32).tobytes(), found.tobytes()]))


def split_by(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(number, places where it stands)."""
    order = np.argsort(numbers, kind="stable")
    cuts = np.flatnonzero(np.diff(numbers[order])) + 1
    for part in np.split(order, cuts):
        if len(part):
            yield int(numbers[part[0]]), part


def shared_anchors(rows: list[dict], hot: int) -> Iterator[bytes]:
    """Answers to ``Block.owners``: which anchors several documents have, and
    over how many buckets, as a power of two, their windows are dealt."""
    sizes = [len(row["payload"]) // 8 for row in rows]
    values = [np.frombuffer(row["payload"], np.uint32, n) for row, n in zip(rows, sizes)]
    counts = [np.frombuffer(row["payload"], np.uint32, n, 4 * n) for row, n in zip(rows, sizes)]
    found, which = np.unique(np.concatenate(values), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts))
    parts = np.ceil(np.log2(np.maximum(total / hot, 1))).astype(np.uint8)
    for value, at in zip(values, np.split(which, np.cumsum(sizes)[:-1])):
        several = total[at] > 1
        yield value[several].tobytes() + parts[at[several]].tobytes()


def repeated_windows(rows: list[dict], length: int) -> Iterator[bytes]:
    """Answers to ``Block.contexts``: where runs begin that have windows which a
    document with a smaller id has too, and a mask of these windows."""
    width, asked, contexts, before = length + REACH, [], [], 0
    for payload in (unpacked(row["payload"]) for row in rows):
        size = int(np.frombuffer(payload, np.int64, 1)[0])
        owner, which, first = (np.frombuffer(payload, kind, size, 8 + at * size) for kind, at in ((np.int64, 0), (np.uint32, 8), (np.uint32, 12)))
        contexts.append(np.frombuffer(payload, f"S{width}", offset=8 + 16 * size))
        asked.append((owner, which + before, first))
        before += len(contexts[-1])
    found, same = np.unique(np.concatenate(contexts), return_inverse=True)
    asked = [(owner, same[which], first) for owner, which, first in asked]
    lowest = np.full(len(found), LAST)
    for owner, which, _ in asked:
        np.minimum.at(lowest, which, owner)
    data = np.frombuffer(found.tobytes(), np.uint8)
    count = data[width - 1 :: width].astype(np.int64)
    window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    context = np.repeat(np.arange(len(found)), count)
    order, fresh = deep_shallow(data, context * width + window, length)
    first_owner = np.minimum.reduceat(lowest[context[order]], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    earlier = order[first_owner < lowest[context[order]]]
    # A context's first document is compared window by window; later ones have nothing new.
    masks, whole = np.bincount(context[earlier], 2.0 ** window[earlier], len(found)).astype(np.uint32), ((1 << count) - 1).astype(np.uint32)
    for owner, which, first in asked:
        mask = np.where(owner > lowest[which], whole[which], masks[which])
        yield first[mask > 0].tobytes() + mask[mask > 0].tobytes()


def covered(size: int, replies: list[dict], length: int) -> np.ndarray:
    """For each byte of a block whether a repeated window covers it."""
    change = np.zeros(size + 1, np.int32)
    for payload in (reply["payload"] for reply in replies):
        first, mask = np.frombuffer(payload, np.uint32).reshape(2, -1)
        for i in range(REACH):
            begin = first[(mask >> np.uint32(i)) & np.uint32(1) > 0].astype(np.int64) + i
            np.add.at(change, begin, 1)
            np.add.at(change, begin + length, -1)
    return np.cumsum(change)[:-1] > 0


def exchange(blocks: DataFrame, ask: Callable[[dict], Iterator[tuple[int, int, bytes]]], answer: Callable[[list[dict]], Iterator[bytes]], name: str) -> DataFrame:
    """(block, replies): each block asks buckets, and each bucket answers all
    blocks that asked it at once."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                rows = list(ask(batch.slice(row, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else ([],) * 3, (pa.int64(), pa.int64(), pa.binary()))],
                                                 names=["block", "bucket", "payload"])

    def answered(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        return pa.table({"block": table["block"], "bucket": table["bucket"], "payload": pa.array(list(answer(rows)), pa.binary())})

    replies = blocks.mapInArrow(asked, MESSAGE).groupBy("bucket").applyInArrow(answered, MESSAGE)
    return keep(replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "payload")).alias(name)), f"passages-{name}")


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 50, block: int = BLOCK, hot: int = HOT) -> DataFrame:
    """(``key``, n_bytes, spans, kept) for every row of ``docs``: which bytes of
    its text are repeated, as array of struct<start,end>, end exclusive, and the
    bytes that remain.

    A byte is repeated if a run of ``length`` bytes (16 at least) around it also
    stands in a document with a smaller key. Texts are UTF-8 bytes, as given,
    and a cut can fall inside a character. A null text is empty. Keys are whole
    numbers; a null key is greater than all others. Rows that share a key are no
    repeats of each other. Other columns are not looked at."""
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    blocks = keep(texts.mapInArrow(cut_blocks(block), BLOCKS), "passages-blocks")
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    looked_up, sorted_in = 1 + total // LOOKED_UP, 1 + total // SORTED

    def ask_owners(row: dict) -> Iterator[tuple[int, int, bytes]]:
        for bucket, payload in Block(row, length).owners(looked_up):
            yield row["block"], bucket, payload

    shared = exchange(blocks, ask_owners, lambda rows: shared_anchors(rows, hot), "shared")

    def ask_windows(row: dict) -> Iterator[tuple[int, int, bytes]]:
        own = Block(row, length)
        own.narrow(row["shared"] or [], looked_up)
        for bucket, payload in own.contexts(sorted_in):
            yield row["block"], bucket, payload

    repeated = exchange(blocks.join(shared, "block"), ask_windows, lambda rows: repeated_windows(rows, length), "repeated")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                body = np.frombuffer(unpacked(row["text"]), np.uint8)
                gone = covered(len(body), row["repeated"] or [], length)
                ends, rows = np.cumsum(np.frombuffer(row["sizes"], np.int64)), []
                for id_, start, end in zip(np.frombuffer(row["ids"], np.int64).tolist(), np.append(0, ends), ends):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[start:end], [False]])))
                    rows.append((None if id_ == LAST else id_, int(end - start), [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()],
                                 body[start:end][~gone[start:end]].tobytes()))
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), span, pa.binary()))],
                                                 names=["id", "n_bytes", "spans", "kept"])

    found = blocks.join(repeated, "block", "left") \
        .mapInArrow(cut, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return found.withColumnRenamed("id", key)


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, with a digest of the rest."""
    found = without_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
