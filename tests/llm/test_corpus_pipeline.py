"""Each stage of the corpus pipeline on small tables with odd rows."""

import pytest

import corpus_pipeline
from tests.conftest import rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(9001, None, None, None, None), (9002, "", "en", "web", 0), (9003, " \n ", None, "web", 3)]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def _ids(frame):
    return sorted(r["doc_id"] for r in rows_of(frame.select("doc_id")))


def test_foreign_and_encoded_texts_go_and_short_ones_stay(spark, docs, sf001):
    # Made-up junk beside the clean documents.
    junk = [(8001, "aGVsbG8gd29ybGQgdGhpcyBpcyBiYXNlNjQ" * 9, None, "web", 1), (8002, "это русский текст " * 9, None, "web", 1),
            (8003, "xqzv wkjp qqzx vbkw zzqj " * 9, None, "web", 1), (8004, "12345", None, "web", 1)]
    table = docs.unionByName(spark.createDataFrame(junk + ODD, SCHEMA))
    kept = corpus_pipeline.drop_unknown_languages(spark, table, sf001)
    assert kept.columns == docs.columns
    assert set(_ids(docs.where("text rlike '[A-Za-z]'"))) ^ set(_ids(kept)) == set()


def test_one_of_each_group_of_copies_stays(spark, sf0001):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "en", "a", 1), (2, text, "en", "b", 1), (2, text, "en", "b", 1), (3, text + " more", None, None, None),
            (4, "something else here", "en", "a", 1), *ODD]
    kept = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, SCHEMA), sf0001)
    assert _ids(kept) == [1, 4, 9001, 9002, 9003]


def test_private_values_are_hidden_and_lengths_follow(spark, sf0001):
    # A made-up address.
    rows = [(1, "Write to someone@mail.example today", "en", "a", 1), *ODD]
    out = {r["doc_id"]: r for r in rows_of(corpus_pipeline.hide_private_values(spark, spark.createDataFrame(rows, SCHEMA), sf0001))}
    assert "someone" not in out[1]["text"] and out[1]["n_chars"] == len(out[1]["text"])
    assert out[9001]["text"] is None and out[9002]["text"] == ""


def test_toxic_documents_go(spark, docs, sf001):
    # Insults from the labelled documents in a made-up text; many documents labelled toxic hold none.
    clean = set(_ids(spark.read.parquet(f"{sf001}/labels.parquet").where("toxic = 0")))
    rows = [(8001, "You idiot, what a pathetic clown you are", None, None, None), *ODD]
    kept = set(_ids(corpus_pipeline.drop_toxic(spark, docs.unionByName(spark.createDataFrame(rows, SCHEMA)), sf001)))
    assert {9001, 9002, 9003} <= kept and 8001 not in kept
    assert len(clean - kept) <= 0.01 * len(clean)


def test_every_stage_takes_an_empty_table(spark, sf0001):
    for _, stage in corpus_pipeline.STAGES:
        assert rows_of(stage(spark, spark.createDataFrame([], SCHEMA), sf0001)) == []
