"""Pipeline stages over odd rows; the texts are made up."""

import random

import pytest

from corpus_pipeline import drop_near_duplicates, drop_poor, drop_toxic, encode, mix_languages


@pytest.mark.parametrize("stage, label, unwanted", [(drop_toxic, "toxic", 1), (drop_poor, "quality", 0)])
def test_filters_leave_only_wanted_documents(spark, scratch, stage, label, unwanted):
    r = random.Random(3)
    wanted_words, other_words = "garden river morning letter bridge".split(), "zzgrak vlorn xxqued wurzk jjamp".split()
    texts = [" ".join(r.choices(other_words if i % 4 == 0 else wanted_words, k=30)) for i in range(400)]
    rows = [(i, t, f"s{i}") for i, t in enumerate(texts)] + [(400, None, "s"), (401, "", "s"), (None, texts[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = [(i, unwanted if i % 4 == 0 else 1 - unwanted) for i in range(300)] + [(None, 1), (5000, None)]
    spark.createDataFrame(labels, f"doc_id long, {label} int").write.parquet(f"{scratch}/labels.parquet")
    left = stage(spark, docs, scratch)
    assert left.columns == docs.columns
    left = {tuple(x) for x in left.collect()}
    assert {x for x in left if x[1]} == {x for x in rows if x[1] and x[1].split()[0] in wanted_words}
    assert (rows[400] in left) == (rows[401] in left)


def test_encoding_counts_tokens(spark):
    docs = spark.createDataFrame([(1, "one text", 9), (2, "", 9), (3, None, 9)], "doc_id long, text string, n_tokens int")
    encoded = encode(spark, docs, "").orderBy("doc_id").collect()
    assert [(len(x["token_ids"]), x["n_tokens"]) for x in encoded] == [(2, 2), (0, 0), (0, 0)]


def test_mixing_keeps_every_document_and_its_columns(spark):
    rows = [(i, f"word{i % 3} other", "aa" if i % 4 else "bb", i) for i in range(40)] + [(None, "no id", None, 7), (50, None, "aa", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, copies int")
    mixed = mix_languages(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} == set(rows)


def test_repeated_rows_stay_once(spark):
    rows = [(1, "one text"), (1, "one text"), (2, "one text"), (3, "other text"), (None, "no id"), (None, "no id"), (None, "also none")]
    left = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, {*rows} - {(2, "one text")}))
