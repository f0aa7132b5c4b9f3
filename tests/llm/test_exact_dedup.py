import hashlib
import re

import pytest

from logtide.llm.exact_dedup import exact_duplicates
from tests.llm.frames import ODD_TEXTS, documents


def by_hand(texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    return {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for _, i in g}


@pytest.mark.parametrize("block", [1, 7, 1 << 14])
def test_same_as_grouping_by_text(spark, block):
    texts = ["abcd efg", "ab cdefg", "abcdefg", "abcdefgh", "abc" * 30, " abc" * 30, "abc" * 29, "ABC", "é", " é ", "x" * 14, "x" * 13]
    texts += ODD_TEXTS if block > 1 else []
    found = exact_duplicates(documents(spark, texts * 2), block=block).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == by_hand(texts * 2)


def test_copies_spread_over_many_partitions(spark):
    """One text fills half of the rows, so that its range of the sort is split."""
    texts = ["the same  text"] * 3000 + [f"text {i % 900}" for i in range(3000)]
    docs = documents(spark, texts).repartition(9)
    found = exact_duplicates(docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == by_hand(texts)


def test_null_keys_repeated_rows_and_empty_table(spark):
    rows = exact_duplicates(documents(spark, [(None, "a"), (3, "a"), (3, "a"), (None, "b")])).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert exact_duplicates(documents(spark, [])).count() == 0
