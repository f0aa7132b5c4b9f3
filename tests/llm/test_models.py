"""Models on texts made up for the tests: each language has its own letters, and
invented insults mark toxic texts."""

import random

import numpy as np

from logtide.llm import decontaminate, language, toxicity
from tests.llm.frames import ODD_TEXTS, documents

SYLLABLES = {"en": ["the", "ing", "er", "sh"], "xx": ["zu", "ka", "mo", "ri"]}


def text(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def corpus(spark, count=400):
    rng = random.Random(8)
    rows = [(i, text(rng, lang := rng.choice(["en", "xx"])), lang) for i in range(count)]
    return documents(spark, [r[:2] for r in rows]).drop("lang").join(spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, lang string"), "doc_id")


def test_languages_of_held_out_texts(spark):
    docs = corpus(spark)
    model = language.train(language.training_rows(docs))
    rows = language.predict_languages(docs, model).collect()
    assert all(r.language.lang_pred == r.lang and 0 <= r.language.score <= 1 for r in rows)
    odd = language.predict_languages(documents(spark, ODD_TEXTS), model).collect()
    assert {r.doc_id for r in odd if r.language.lang_pred == language.UNKNOWN} == {i for i, t in enumerate(ODD_TEXTS) if not any(map(str.isalpha, t or ""))}


def test_nothing_to_learn_from(spark):
    model = language.train(documents(spark, []))
    assert language.predict_languages(documents(spark, ["a b"]), model).first().language == ("und", 0.0)
    network = toxicity.train(documents(spark, []), documents(spark, []).selectExpr("*", "1 toxic"), model)
    scores = [r.toxicity.score for r in toxicity.score_texts(documents(spark, ODD_TEXTS), network, model).collect()]
    assert len(scores) == len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)


def test_toxic_texts_of_held_out_documents(spark):
    rng = random.Random(3)
    insults = ["grobble", "snarfic", "plonkish"]
    rows = [(i, text(rng, "en") + (f" {rng.choice(insults)} " if i % 4 == 0 else " ") + text(rng, "en")) for i in range(800)]
    docs = documents(spark, rows).selectExpr("*", "if(doc_id % 4 = 0, 1, 0) toxic")
    model = language.train(docs)
    network = toxicity.train(docs, docs.where("doc_id < 600"), model)
    found = toxicity.score_texts(docs.where("doc_id >= 600"), network, model).collect()
    assert np.mean([r.toxicity.predicted == r.toxic for r in found]) > 0.95


def test_toxicity_learns_from_every_labelled_text(spark):
    """6,000 texts, of which twenty share each word."""
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(300)]
    docs = documents(spark, [words[i // 20] for i in range(6000)])
    network = toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id < 600) toxic"), language.train(docs.limit(0)))
    assert sorted(network.hashes) == sorted(map(toxicity.hashed, words))
    assert (network.embeddings[1:, 0] > 0).sum() == 30


def test_reordered_passages_leak_and_others_do_not(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    passage = rng.sample(words, 40)
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "too short"), (3, None), (None, "x " * 9)], "item_id long, text string")
    reordered = passage[20:] + ["filler"] + passage[:20]
    docs = ["a " + ", ".join(passage).upper() + ".", " ".join(reordered), " ".join(passage[:30]), " ".join(reversed(passage)), *ODD_TEXTS]
    rows = decontaminate.benchmark_leaks(documents(spark, docs), items, pass_chars=100).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in rows) == [(0, 1, 1.0, 1), (1, 1, 1.0, 2)]
    kept = decontaminate.clean_documents(documents(spark, docs), items)
    assert kept.count() == len(docs) - 2 and kept.columns == documents(spark, []).columns
    assert decontaminate.benchmark_leaks(documents(spark, []), items).count() == 0


def tiled_by_hand(text, passage):
    """Greedy tiling by comparing all places, length by length."""
    text, passage, found = list(text), list(passage), []
    for size in range(len(passage), 4, -1):
        for a in range(len(text) - size + 1):
            for b in range(len(passage) - size + 1):
                if text[a : a + size] == passage[b : b + size] and None not in text[a : a + size]:
                    text[a : a + size], passage[b : b + size] = [None] * size, [-1] * size
                    found.append(size)
    return found


def test_tiles_same_as_by_hand():
    rng = random.Random(9)
    for _ in range(150):
        text = [rng.choice([0, 1, 2, 3]) for _ in range(rng.randint(0, 60))]
        passage = [rng.choice([1, 2, 3]) for _ in range(rng.randint(5, 25))]
        by_hand = tiled_by_hand([x or None for x in text], passage)
        assert decontaminate.tiles(np.array(text, np.int64), np.array(passage)) == by_hand


def test_leaks_of_repetitive_texts_and_short_items(spark):
    items = spark.createDataFrame([(1, "word " * 1000), (2, "Too short!")], "item_id long, text string")
    docs = ["word " * 10_000, "this is too short", "too short", "word " * 799, "word " * 800]
    rows = decontaminate.benchmark_leaks(documents(spark, docs), items).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in rows) == [(0, 1, 1.0, 1), (2, 2, 1.0, 1), (4, 1, 0.8, 1)]
