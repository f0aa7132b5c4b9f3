"""The trie against one built from dictionaries. All chat turns are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from logtide.llm.conversation_trie import branched, median_first, prefix_trie, turn_lists

TURN = "conv_id long, turn long, role string, text string"


def by_hand(rows):
    said = defaultdict(list)
    for conv, turn, role, text in rows:
        said[conv].append((-1 if turn is None else turn, role or "", text or ""))
    own = {c: [t[1:] for t in sorted(turns)] for c, turns in said.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(own):
        h = zlib.crc32(str(c).encode()) % 9
        path = tuple(own.get(c - c % 5, [])[:h] + own[c][h:])
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        inner = [below(p) for p in children[path]]
        size = len(path[-1][1].encode()) if path else 0
        return sum(i[0] for i in inner) or 1, sum(i[1] for i in inner) + (len(members[path]) - 1) * size

    return sorted((members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *below(p),
                   hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest()) for p in members)


@pytest.mark.parametrize("turns", [1 << 16, 40, 3])
def test_same_as_dictionaries(spark, turns):
    rng = random.Random(turns)
    rows = []
    for conv in rng.sample(range(400), 250):
        length = rng.choice([1, 2, 3, 5, 12, 14])
        rows += [(conv, t, rng.choice(["user", "assistant"]) if t > 9 else "user", rng.choice(["hi", "é 😀", "", None]) if t else "hello") for t in range(length)]
    rows += [(600 + i, t, "user", "the same") for i in range(60) for t in range(11)]
    rows += [(700, None, None, None), (700, 0, "user", "after nothing"), (801, 0, "user", "only"), (805, 3, "a", "b"), (805, 3, "a", "b")]
    rng.shuffle(rows)
    found = prefix_trie(branched(turn_lists(spark.createDataFrame(rows, TURN), "conv_id", "turn", "role", "text"), 5, 9), turns).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == by_hand(rows)


def test_empty_table_and_extra_columns(spark):
    turns = spark.createDataFrame([], TURN)
    assert prefix_trie(turn_lists(turns, "conv_id", "turn", "role", "text")).count() == 0
    turns = spark.createDataFrame([(1, 0, "user", "hi"), (None, 0, "user", "nobody's")], TURN).selectExpr("*", "1 conv", "2 path", "3 ends")
    assert prefix_trie(turn_lists(turns, "conv_id", "turn", "role", "text")).count() == 2


def test_every_place_comes_once_and_the_middle_first():
    order = list(median_first(11))
    assert sorted(order) == list(range(11)) and order[0] == 5
