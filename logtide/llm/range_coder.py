"""Compact storage of token ids by an adaptive range coder.

Ids are cut into blocks that are coded apart: each starts with an empty model
and carries a checksum, so any block can be read, or found damaged, alone. Many
blocks run side by side as the columns of numpy arrays, one id of each at a time.

Three models predict the next id: order 2 the id that last followed the present
two ids, order 1 the one that last followed the present id, order 0 any id seen
so far, in proportion to its count. The range is shared out between them by
mixing weights, learned for each situation (which models predict, and whether
they agree) from what happened before in the block. An id that none predicts
costs an escape and is stored as it is."""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"IDS2"
#: Blocks whose ids are sorted together, few enough for a processor's cache.
GROUP = 32
#: Ids in a block, as a power of two and in full.
BLOCK_BITS = 12
BLOCK = 1 << BLOCK_BITS
#: The range is shared out in this many parts.
TOTAL_BITS = 20
TOTAL = 1 << TOTAL_BITS
#: Positions in a block at which counts and weights are renewed.
RENEW = (16, 64, 128, 256, 384, 512, 768, 1024, 1536, 2048, 3072)
#: Order-1 and order-2 contexts of a block, hashed to so many places.
CONTEXT_BITS = 11
#: Bits for a place or a count among the ids of a block.
RUN_BITS = BLOCK_BITS + 1
#: Events, in the order of their parts of the range.
ORDER2, ORDER1, ORDER0, ESCAPE = range(4)
#: The situation in which neither order 2 nor order 1 predicts an id.
UNKNOWN = 1
#: A range below this makes room for the next 32 bits.
LEAST = np.uint64(1 << 32)
HALF, PART = np.uint64(32), np.uint64(TOTAL_BITS)


def stages(size: int) -> list[tuple[int, int]]:
    """Runs of positions that share counts and weights."""
    ends = [*(r for r in RENEW if r < size), size]
    return list(zip([0, *ends], ends))


def contexts(last: np.ndarray, older: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the order-2 and order-1 contexts that these ids (64 bits) make."""
    mixed, rest = last * np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - CONTEXT_BITS)
    return (mixed + older * np.uint64(0xC2B2AE3D27D4EB4F) >> rest).view(np.int64), (mixed >> rest).view(np.int64)


def situations(second: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The situation, given what order 2 and order 1 predict (-1: nothing)."""
    known = (second >= 0).view(np.int8)
    return known + known + (second == first).view(np.int8)


class Shares:
    """The parts of the range for each event, by situation and block."""

    def __init__(self, blocks: int):
        self.counts = np.ones((4, blocks, 4)) * (8, 4, 8, 16)
        self.counts[UNKNOWN] = (0, 0, 8, 16)
        self.counts = self.counts.reshape(-1, 4)

    def renew(self, seen: int) -> None:
        """Share out the range after ``seen`` ids."""
        sizes = np.maximum(self.counts / self.counts.sum(1, keepdims=True) * (TOTAL - 2 * BLOCK), 1).astype(np.int64)
        self.slot = np.maximum(sizes[:, ORDER0] // max(1, seen), 1)
        sizes[:, ORDER0] = self.slot * seen
        sizes[:, ESCAPE] = TOTAL - sizes[:, :ESCAPE].sum(1)
        self.sizes, self.starts = sizes, np.cumsum(sizes, 1) - sizes

    def learn(self, parts: np.ndarray) -> None:
        """Count parts that were used, numbered by situation, block and event."""
        self.counts += np.bincount(parts.ravel(), minlength=self.counts.size).reshape(-1, 4)


def last_followers(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each id the one that came last at the same place, in its block (a row); else -1."""
    positions, offsets = np.arange(table.shape[1], dtype=np.int32), np.arange(len(table))[:, None] * table.shape[1]
    keys = np.sort((places.astype(np.int32) << BLOCK_BITS) + positions, axis=1)
    same = (keys[:, 1:] ^ keys[:, :-1]) < BLOCK
    at = (keys & BLOCK - 1) + offsets
    found = np.full(table.size, -1, table.dtype)
    found[at[:, 1:][same]] = table.ravel()[at[:, :-1][same]]
    return found.reshape(table.shape)


def ranks(table: np.ndarray) -> np.ndarray:
    """For each id its place among the different ids of its block (a row)."""
    keys = np.sort((table << BLOCK_BITS) + np.arange(table.shape[1], dtype=table.dtype), axis=1)
    rank = np.zeros(table.shape, np.int32)
    np.cumsum((keys[:, 1:] ^ keys[:, :-1]) >= BLOCK, axis=1, out=rank[:, 1:])
    found = np.empty_like(rank)
    found.ravel()[(keys & BLOCK - 1) + np.arange(len(table))[:, None] * table.shape[1]] = rank
    return found


class Writer:
    """Range coders side by side. A word may get a carry after it is written, so
    carries are added at the end."""

    def __init__(self, size: int, blocks: int):
        self.low, self.width = np.zeros(blocks, np.uint64), np.full(blocks, ~np.uint64(0))
        self.words, self.written = np.zeros((size + 2, blocks), np.uint32), np.zeros((size + 2, blocks), bool)
        self.carried = np.zeros((size + 2, blocks), bool)

    def code(self, now: int, start: np.ndarray, size: np.ndarray) -> None:
        low, width = self.low, self.width
        width >>= PART
        start *= width
        low += start
        np.less(low, start, out=self.carried[now])
        width *= size
        full = np.less(width, LEAST, out=self.written[now])
        self.words[now] = low >> HALF
        bits = full * HALF
        low <<= bits
        width <<= bits

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """All words, block by block, and their number in each block."""
        self.written[-2:] = True
        self.words[-2:] = self.low >> HALF, self.low & (LEAST - np.uint64(1))
        found = []
        for at in range(0, len(self.low), GROUP):
            words, written, carried = (x[:, at : at + GROUP].T.ravel() for x in (self.words, self.written, self.carried))
            places, words = np.flatnonzero(written), words[written]
            before = np.searchsorted(places, np.flatnonzero(carried)) - 1
            while len(before):
                words[before] += np.uint32(1)
                before = before[words[before] == 0] - 1
            found.append(words)
        return np.concatenate(found).astype("<u4", copy=False), self.written.sum(0)


def intervals(table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each id of these blocks (rows) the start and size of its part of the
    range, and whether it is an escape."""
    blocks, size = table.shape
    before = np.zeros((blocks, size + 2), np.uint64)
    before[:, 2:] = table
    second, first = (last_followers(table, places) for places in contexts(before[:, 1:-1], before[:, :-2]))
    rank, columns, shares = ranks(table), np.arange(blocks)[:, None], Shares(blocks)
    seen = np.zeros((blocks, int(rank.max()) + 1), np.int64)
    starts, sizes, escapes = np.empty(table.shape, np.uint32), np.empty(table.shape, np.uint32), np.empty(table.shape, bool)
    for begin, end in stages(size):
        shares.renew(begin)
        now = slice(begin, end)
        at = rank[:, now] + columns * seen.shape[1]
        count, place = seen.ravel()[at], (np.cumsum(seen, 1) - seen).ravel()[at]
        event = np.where(count > 0, ORDER0, ESCAPE)
        event[first[:, now] == table[:, now]] = ORDER1
        event[second[:, now] == table[:, now]] = ORDER2
        situation = situations(second[:, now], first[:, now]).astype(np.int64) * blocks + columns
        part = situation * 4 + event
        slot = shares.slot[situation] * (event == ORDER0)
        starts[:, now] = shares.starts.ravel()[part] + place * slot
        sizes[:, now] = np.where(slot > 0, count * slot, shares.sizes.ravel()[part])
        escapes[:, now] = event == ESCAPE
        shares.learn(part)
        seen += np.bincount(at.ravel(), minlength=seen.size).reshape(seen.shape)
    return starts, sizes, escapes


def encode(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids. See ``decode``."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return MAGIC + np.array([0, 2], "<u4").tobytes()
    blocks, size, wide = -(-len(ids) // BLOCK), min(BLOCK, len(ids)), bool(ids.max() >> 16)
    checks = np.array([zlib.crc32(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)], "<u4")
    table = np.full((blocks, size), ids[-1], np.int64 if wide else np.int32)
    table.ravel()[: len(ids)] = ids
    parts, escapes, writer = np.empty((2, size, blocks), np.uint32), np.empty(table.shape, bool), Writer(size, blocks)
    for at in range(0, blocks, GROUP):
        group = slice(at, at + GROUP)
        starts, sizes, escapes[group] = intervals(table[group])
        parts[0, :, group], parts[1, :, group] = starts.T, sizes.T
    for now in range(size):
        writer.code(now, *parts[:, now].astype(np.uint64))
    words, used = writer.finish()
    return b"".join([
        MAGIC, np.array([len(ids), 4 if wide else 2], "<u4").tobytes(),
        used.astype("<u4").tobytes(), escapes.sum(1).astype("<u4").tobytes(), checks.tobytes(),
        words.tobytes(), table[escapes].astype("<u4" if wide else "<u2").tobytes(),
    ])


def runs(ids: np.ndarray) -> np.ndarray:
    """The ids of each block (a row) in order. Each holds, from its upper bits down,
    the id, the first place with the same id and the number of them."""
    ids = np.sort(ids, axis=1)
    new = np.ones(ids.size + 1, bool)
    new[:-1].reshape(ids.shape)[:, 1:] = ids[:, 1:] != ids[:, :-1]
    firsts = np.flatnonzero(new)
    counts = np.diff(firsts)
    firsts = firsts[:-1]
    return np.repeat((ids.ravel()[firsts].astype(np.int64) << RUN_BITS | firsts % ids.shape[1]) << RUN_BITS | counts, counts)


def decode(data: bytes, only: slice = slice(None)) -> np.ndarray:
    """The ids that ``encode`` was given, or those of some of the blocks.

    Layout, little-endian: magic; count of ids, bytes of an escaped id; for each
    block its 32-bit words, its escaped ids, the crc32 of its ids as 32-bit
    numbers; then all words and all escaped ids. The last block is filled up with
    its last id. A block that doesn't match its checksum is an error."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    count, bytes_of_id = np.frombuffer(data, "<u4", 2, 4).tolist()
    lengths = np.diff([*range(0, count, BLOCK), count])
    heads = np.frombuffer(data, "<u4", 3 * len(lengths), 12).reshape(3, -1)
    used = heads[:2].astype(np.int64)
    words = np.frombuffer(data, "<u4", int(used[0].sum()), 12 + heads.nbytes)
    escaped = np.frombuffer(data, f"<u{bytes_of_id}", int(used[1].sum()), 12 + heads.nbytes + words.nbytes)
    word_at, escape_at = (np.cumsum(used, 1) - used)[:, only]
    lengths, checks = lengths[only], heads[2][only]
    if not len(lengths):
        return np.zeros(0, "<u4")

    size, blocks = min(BLOCK, count), len(lengths)
    ids, shares = np.zeros((size, blocks), np.uint32), Shares(blocks)
    columns, offsets = np.arange(blocks), np.arange(blocks) << CONTEXT_BITS
    after2, after1 = np.full((2, blocks << CONTEXT_BITS), -1, np.int64 if bytes_of_id == 4 else np.int32)
    last = older = np.zeros(blocks, np.uint64)
    code, width = words[word_at].astype(np.uint64) << HALF | words[word_at + 1], np.full(blocks, ~np.uint64(0))
    word_at, escape_at = word_at + 2, escape_at.copy()
    for begin, end in stages(size):
        shares.renew(begin)
        known = np.concatenate([runs(ids[:begin, at : at + GROUP].T) for at in range(0, blocks, GROUP)])
        cuts, starts, sizes = shares.starts.T[1:].copy(), shares.starts.ravel(), shares.sizes.ravel()
        parts = np.empty((end - begin, blocks), np.int64)
        for now in range(begin, end):
            place2, place1 = contexts(last, older)
            place2 += offsets
            place1 += offsets
            second, first = after2[place2], after1[place1]
            situation = situations(second, first).astype(np.int64) * blocks + columns
            width >>= PART
            target = np.minimum(code // width, np.uint64(TOTAL - 1)).view(np.int64)
            at1, at0, at_escape = (target >= cut[situation] for cut in cuts)
            event = at1.view(np.int8) + at0.view(np.int8) + at_escape.view(np.int8)
            part = np.add(situation * 4, event.astype(np.int64), out=parts[now - begin])
            found = np.where(at1, first, second)
            start, share = starts[part], sizes[part]
            zero, new = (at0 > at_escape).nonzero()[0], at_escape.nonzero()[0]
            slot, low = shares.slot[situation[zero]], start[zero]
            run = known[(target[zero] - low) // slot + zero * begin]
            found[zero] = run >> 2 * RUN_BITS
            start[zero] = low + (run >> RUN_BITS & (1 << RUN_BITS) - 1) * slot
            share[zero] = (run & (1 << RUN_BITS) - 1) * slot
            at = escape_at[new]
            found[new] = escaped[at]
            escape_at[new] = at + 1
            code -= width * start.view(np.uint64)
            width *= share.view(np.uint64)
            rows = (width < LEAST).nonzero()[0]
            at = word_at[rows]
            code[rows] = code[rows] << HALF | words[at]
            width[rows] <<= HALF
            word_at[rows] = at + 1
            ids[now] = after2[place2] = after1[place1] = found
            last, older = found.astype(np.uint64), last
        shares.learn(parts)
    ids = np.ascontiguousarray(ids.T, "<u4")
    for row, (length, check) in enumerate(zip(lengths, checks)):
        if zlib.crc32(ids[row, :length]) != check:
            raise ValueError(f"block {row} is damaged")
    return ids.ravel()[: int(lengths.sum())]
