"""The pipeline stage by stage, on texts made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from tests.llm.frames import documents

WORDS = {"en": "the thing ended with other sherds and then more thistles were there again while nobody looked".split(),
         "de": "und dieser einige keiten über schönes wetter wurde nicht berichtet obwohl jeder davon gewusst hatte".split()}


def prose(rng, lang="en", words=60):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randint(0, 99)) * rng.randint(0, 1) for _ in range(words))


def ids(df):
    return sorted([r.doc_id if r.doc_id is not None else -1 for r in df.collect()])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, " ".join(WORDS["de"]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_languages_keep_clashing_columns(spark, tables):
    rng = random.Random(1)
    texts = [prose(rng) for _ in range(40)] + ["12 34 -- ..", None, "", "x " * 3000]
    docs = documents(spark, texts).selectExpr("*", "'mine' predicted", "7 row")
    kept = pipeline.known_language(spark, docs, tables)
    assert kept.columns == docs.columns and {r.predicted for r in kept.collect()} == {"mine"}
    assert ids(kept) == [*range(40), 43]


@pytest.mark.parametrize("stage", [pipeline.one_of_each_text, pipeline.one_of_near_copies])
def test_copies_go_and_texts_that_share_an_id_stay(spark, tables, stage):
    rng = random.Random(2)
    a, b, c = prose(rng), prose(rng), prose(rng)
    docs = documents(spark, [(1, a), (2, a), (3, b), (3, b), (3, c), (None, c), (None, prose(rng)), (9, None), (9, None)]).selectExpr("*", "5 row")
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(rows) == 5 and len({text for _, text in rows}) == 5


def test_benchmark_passages_go_and_other_texts_of_the_id_stay(spark, tables):
    clean = prose(random.Random(3))
    docs = documents(spark, [(1, "so " + " ".join(WORDS["de"])), (1, clean), (2, clean)])
    assert ids(pipeline.free_of_benchmarks(spark, docs, tables)) == [1, 2]


def test_whole_run(spark, tables):
    rng = random.Random(4)
    texts = [prose(rng) for _ in range(30)]
    documents(spark, [*texts, texts[0], texts[1] + " ", "12 34", None, " ".join(WORDS["de"])]).write.parquet(f"{tables}/documents.parquet")
    rows = {r.doc_id: r for r in pipeline.run(spark, tables).collect()}
    assert sorted(rows) == [0, *range(2, 30), 31] and all(r.n_tokens == len(r.token_ids) > 0 for r in rows.values())
    assert [name for name, _ in pipeline.STAGES] == ["language", "exact copies", "near copies", "benchmark passages", "token ids"]


def test_empty_table(spark, tables):
    docs = documents(spark, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
