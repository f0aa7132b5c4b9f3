"""Splitting texts where tokenizers that drop white space always split."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode's White_Space characters.
SPACES = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
WHITE_SPACE = re.compile(f"[{SPACES}]+")
#: ``str.split`` also splits at these information separators, which tokenizers
#: count as signs.
SEPARATORS = "".join(map(chr, range(0x1C, 0x20)))
#: Words that a table learns in one step.
LOT = 1 << 15


def split_words(text: str) -> list[str]:
    """The runs of characters between white space."""
    if any(c in text for c in SEPARATORS):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


def slices(values: list, size: int = 1 << 23):
    """Cut a list of texts into runs of about ``size`` characters."""
    start = held = 0
    for i, value in enumerate(values):
        held += len(value or "")
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(values):
        yield start, len(values)


def parts(column: pa.Array, size: int = 1 << 21) -> Iterator[tuple[int, list]]:
    """Place of the first value, and values, of runs of about ``size`` bytes in a
    column of texts. Only one run at a time exists as Python strings."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        end = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right"))
        end = max(end, start + 1)
        yield start, column.slice(start, end - start).to_pylist()
        start = end


class WordTable:
    """A row of numbers for each written word (what stands between white space),
    worked out once and remembered between batches.

    After a batch that brings more than ``most`` words, only those that the next
    one uses are kept, so a worker's memory doesn't grow with the corpus."""

    def __init__(self, learn: Callable[[list[str]], np.ndarray], width: int, most: int):
        self.learn, self.most = learn, most
        self.known: dict[str, int] = {}
        self.rows = np.zeros((0, width), np.float32)

    def look_up(self, texts: list[str | None]) -> list[np.ndarray]:
        """For each text the rows of its words, in order."""
        split = [split_words(t or "") for t in texts]
        words = set().union(*split)
        if len(self.known) > self.most:
            kept = [w for w in self.known if w in words]
            self.rows, self.known = self.rows[[self.known[w] for w in kept]], dict(zip(kept, range(len(kept))))
        new = list(words.difference(self.known))
        if new:
            lots = [self.learn(new[i : i + LOT]).astype(np.float32) for i in range(0, len(new), LOT)]
            self.rows = np.concatenate([self.rows, *lots])
            self.known.update(zip(new, range(len(self.known), len(self.rows))))
        find = self.known.__getitem__
        return [np.fromiter(map(find, words), np.int64, len(words)) for words in split]
