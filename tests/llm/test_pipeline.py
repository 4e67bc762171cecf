"""The corpus pipeline on rows with repeated, missing and odd values."""

from collections import Counter

import pytest

import corpus_pipeline
from tavola.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, kept_id string, size string"
STORY = "the old mill by the river was sold last week to a baker from the next town who wants to grind his own flour there"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", "which bird sings before the sun rises over the quiet northern hills in early spring"), (None, None)],
                          "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0), (1, 0, 0), (2, None, None), (None, 1, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(*pairs):
    return [(i, text, "en", "web", None, "k", "x", "s") for i, text in pairs]


def texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_rows_with_repeated_or_missing_ids_are_judged_one_by_one(spark, folder):
    different = [(None, "a harbour at night"), (None, "snow on the roof"), (7, "bread and salt"), (7, "seven green bottles"), (3, STORY)]
    copies = [(3, STORY), (9, STORY.replace(" ", "\n")), (None, STORY)]
    docs = spark.createDataFrame(rows(*different, *copies), SCHEMA)
    once = corpus_pipeline.without_copies(spark, docs, folder)
    assert once.columns == docs.columns
    assert texts(once) == Counter(different)
    near = corpus_pipeline.without_near_copies(spark, docs, folder)
    assert near.columns == docs.columns
    assert texts(near) == Counter(different)
    taken = corpus_pipeline.mixed(spark, once, folder).collect()
    assert sorted(r.text for r in taken) == sorted(t for _, t in different)
    assert all(r["size"] == len(r.text.split()) and 0 < r.taken <= 2 * r["size"] for r in taken)


def test_every_stage_takes_empty_tables_and_texts(spark, folder):
    for given in ([], rows((1, None), (2, ""), (None, None), (2, " \t"))):
        docs = spark.createDataFrame(given, SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, folder).count() <= len(given)


def test_stages_drop_what_they_are_for(spark, folder):
    item = "Which bird sings before the sun rises over the quiet northern hills in early spring"
    docs = spark.createDataFrame(rows((1, STORY), (2, STORY), (3, f"Answer this: {item}?"), (4, "12 34"), (5, "a clean line")), SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
    assert texts(docs) == Counter([(1, STORY), (5, "a clean line")])


def test_texts_with_letters_are_kept_where_no_language_can_be_learned(spark, folder, tmp_path):
    given = rows((1, STORY), (2, "12 34"), (3, None), (None, "Straße"), (5, "a clean line"), (6, "_ ?"))
    docs = spark.createDataFrame([(i, text, None, *more) for i, text, _, *more in given], SCHEMA)
    want = Counter([(1, STORY), (None, "Straße"), (5, "a clean line")])
    assert texts(corpus_pipeline.known_language(spark, docs, folder)) == want
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert texts(corpus_pipeline.run(spark, str(tmp_path))) == want


def test_near_copies_are_found_without_broadcasting_exploded_rows(spark, folder, monkeypatch):
    steps = []
    monkeypatch.setattr(simhash, "cut_lineage", lambda df: steps.append(df) or df.localCheckpoint())
    docs = spark.createDataFrame(rows(*((i, f"{STORY} {i} {i * i}") for i in range(50))), SCHEMA)
    corpus_pipeline.without_near_copies(spark, docs, folder)
    exploded = [df for df in steps if "Generate explode" in df._jdf.queryExecution().analyzed().toString()]
    assert exploded
    for df in exploded:
        df.collect()
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()
