"""Repeated passages against a plain search, on texts made up for the tests."""

import random

import numpy as np
import pytest

from logtide.llm import passages
from tests.llm.frames import ODD_TEXTS, documents


def by_hand(rows, length):
    """Bytes that remain of each text, in order of the rows."""
    first, texts = {}, [(k, (t or "").encode()) for k, t in rows]
    for key, text in texts:
        for i in range(len(text) - length + 1):
            window = text[i : i + length]
            first[window] = min(first.get(window, key), key)
    for key, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < key:
                gone[i : i + length] = b"\1" * length
        yield key, bytes(b for b, g in zip(text, gone) if not g), sum(gone), bytes(gone).strip(b"\0").count(b"\0\1") + (1 in gone)


@pytest.mark.parametrize("length, block, hot", [(50, 1 << 21, 1 << 14), (50, 3000, 2), (17, 900, 4)])
def test_same_as_plain_search(spark, length, block, hot):
    rng = random.Random(length + block)
    shared = ["".join(rng.choices("abcd é", k=rng.randint(length - 3, 4 * length))) for _ in range(12)]
    texts = ["".join(rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choices("abxyz ", k=rng.randint(1, 60))) for _ in range(rng.randint(0, 6)))
             for _ in range(150)]
    texts += [t if t is None or len(t) < 2000 else t[:2000] for t in ODD_TEXTS] + ["ab" * 300, "a" * 700, "a" * (length - 1), shared[0], shared[0]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    found = passages.without_repeats(documents(spark, rows).repartition(3), length=length, block=block, hot=hot).collect()
    got = sorted((r.doc_id, r.kept, sum(s.end - s.start for s in r.spans), len(r.spans)) for r in found)
    assert got == sorted(by_hand(rows, length))


def test_empty_table_null_keys_and_repeated_rows(spark):
    assert passages.without_repeats(documents(spark, [])).count() == 0
    text = "".join(random.Random(1).choices("abcdefgh", k=90))
    rows = passages.without_repeats(documents(spark, [(4, text), (4, text), (None, text), (None, text), (9, None)])).collect()
    assert sorted((r.doc_id or -1, len(r.kept)) for r in rows) == [(-1, 0), (-1, 0), (4, 90), (4, 90), (9, 0)]


@pytest.mark.parametrize("length", [8, 13, 16, 17, 24, 50])
def test_order_of_suffixes(length):
    rng = np.random.default_rng(length)
    data = np.concatenate([rng.integers(97, 99, 600), np.tile(rng.integers(0, 256, 40), 9), np.full(300, 255), np.zeros(100)]).astype(np.uint8)
    at = rng.permutation(len(data) - length)
    order, fresh = passages.deep_shallow(data, at, length)
    strings = [data[i : i + length].tobytes() for i in at[order]]
    assert strings == sorted(strings)
    assert fresh.tolist() == [i == 0 or strings[i] != strings[i - 1] for i in range(len(strings))]
