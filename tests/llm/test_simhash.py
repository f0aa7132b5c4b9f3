import random

import numpy as np
import pytest
import xxhash

from logtide.llm import simhash
from logtide.llm.components import smallest_reachable
from tests.llm.frames import ODD_TEXTS, documents


def slow_fingerprint(text, shingle=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ")
             .replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    grams = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints):
    """Smallest id reachable over at most three differing bits."""
    ids, out = sorted(prints), {}
    for start in ids:
        if start in out:
            continue
        queue = [start]
        while queue:
            a = queue.pop()
            if a not in out:
                out[a] = start
                queue += [b for b in ids if b not in out and (prints[a] ^ prints[b]).bit_count() <= 3]
    return out


def near_copies(seed, count):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = []
    while len(texts) < count:
        text = rng.choices(words, k=rng.choice([2, 40, 300]))
        for _ in range(rng.choice([1, 1, 4, 12])):
            texts.append(" ".join(text))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    return texts[:count]


@pytest.mark.parametrize("largest", [1 << 15, 1 << 11])
def test_same_as_comparing_all_pairs(spark, largest):
    texts = near_copies(5, 300) + ODD_TEXTS
    rows = simhash.near_duplicates(documents(spark, texts), largest_shard=largest).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert all(len(r.fingerprint) == 16 for r in rows)
    assert prints == {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == slow_components(prints)
    assert len({r.component_id for r in rows}) < len(rows)


def test_large_shards_are_dealt_again_without_losing_a_pair(spark):
    """Fingerprints that share most of their bits, with shards of 8 at most."""
    rng = random.Random(1)
    prints = {i: p for i, p in enumerate({sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(60)})}
    table = spark.createDataFrame([(i, simhash.signed(p)) for i, p in prints.items()], "id long, fingerprint long")
    dealt = simhash.shards(table, 3, 8).collect()
    together = {}
    for r in dealt:
        together.setdefault((r["mask"], r["value"]), set()).add(r["id"])
    close = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}
    assert close and all(any({a, b} <= s for s in together.values()) for a, b in close)


def test_tree_search_finds_all_close_members():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 1 << 12, 300, dtype=np.uint64))
    shard = np.sort(rng.integers(0, 3, len(prints)))
    found = {(int(a), int(b)) for x in simhash.Forest(prints, shard).close(np.arange(len(prints)), 2) for a, b in zip(*x)}
    assert found == {(a, b) for a in range(len(prints)) for b in range(len(prints))
                     if shard[a] == shard[b] and int(prints[a] ^ prints[b]).bit_count() <= 2}


def test_null_keys_repeated_rows_and_empty_table(spark):
    rows = simhash.near_duplicates(documents(spark, [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "q w e")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, x) for x in range(20, 60)] + [(3, 7), (5, 5), (None, 1)]
    random.Random(2).shuffle(links)
    found = {r.id: r.root for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, **{x: 3 for x in [7, *range(20, 60)]}}
