"""The texts are made up: random syllables, with 'zonk' as the insult and repeated words as junk."""

import random

import numpy as np
import pytest

from tillhouse.llm.labelled import labelled_texts
from tillhouse.llm.mixing import fit_domains, memberships, mix_documents
from tillhouse.llm.outliers import judge_documents
from tillhouse.llm.quality_rank import KEEP, fit_quality, learn_quality, score_quality, text_statistics
from tillhouse.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def prose(r, n=60, syllables=("ta", "ri", "mo", "len", "su", "ka")):
    return " ".join("".join(r.choices(syllables, k=r.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    r, rows = random.Random(5), []
    for i in range(500):
        text = prose(r)
        if i % 5 == 0:
            text = text.replace(" ", " zonk ", 1)
        if i % 7 == 0:
            text = " ".join(w + "###" for w in text.split())
        rows.append((i, text, "aa", "s", "x"))
    return spark.createDataFrame([*rows, (1000, None, None, None, None), (1001, "", "aa", None, "x"), (1002, "q" * 200_000, "aa", "s", "x")], SCHEMA)


@pytest.mark.parametrize(("name", "period", "fit", "score", "cut"), [
    ("toxic", 5, fit_toxicity, score_toxicity, 0.5), ("quality", 7, fit_quality, score_quality, KEEP)])
def test_unseen_documents_are_told_apart(spark, docs, name, period, fit, score, cut):
    one = 1 if name == "toxic" else 0
    labels = spark.createDataFrame([(i, one if i % period == 0 else 1 - one) for i in range(300)] + [(None, 1), (3, None)],
                                   f"doc_id long, {name} int")
    got = {r["doc_id"]: r["score"] for r in score(docs, fit(labelled_texts(docs, labels, name))).collect()}
    assert len(got) == 503 and all(0 <= x <= 1 for x in got.values())
    right = sum((got[i] >= cut) == ((i % period == 0) == bool(one)) for i in range(300, 500))
    assert right >= 190
    nothing = fit(labelled_texts(docs, labels.limit(0), name))
    assert score(docs, nothing).count() == 503 and score(docs.limit(0), nothing).count() == 0


def test_quality_is_learned_from_every_pair(spark):
    r = random.Random(12)
    rows = [(prose(r, 30) + " a a" * r.randint(0, 4 + 3 * (i % 3 == 0)), int(i % 3 > 0)) for i in range(400)]
    model = fit_quality(spark.createDataFrame(rows, "text string, label int"))
    x, good = np.array([text_statistics(t) for t, _ in rows]), np.array([label == 1 for _, label in rows])
    scale = np.where(x.std(0) < 1e-7, np.inf, x.std(0))
    z, weights = (x - x.mean(0)) / scale, model.weights * np.where(np.isinf(scale), 0, scale)
    apart = (z[good][:, None] - z[~good]).reshape(-1, z.shape[1])
    slope = 1e-4 * weights - (apart / (1 + np.exp(apart @ weights))[:, None]).mean(0)
    assert np.abs(weights).max() > 0.1 and np.abs(slope).max() < 5e-4
    strengths = np.sort((x - model.mean) @ model.weights)
    assert model.cut == pytest.approx(strengths[(~good).sum() - 1:(~good).sum() + 1].mean())


def test_quality_is_learned_from_every_labelled_document(spark):
    r = random.Random(13)
    rows = [(i, prose(r, 30) + " a a" * r.randint(0, 4 + 3 * (i % 3 == 0)), int(i % 3 > 0)) for i in range(300)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = texts.select("doc_id", "quality").unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    model, expected = learn_quality(texts.drop("quality"), labels), fit_quality(texts.withColumnRenamed("quality", "label"))
    assert model.weights == pytest.approx(expected.weights, rel=1e-6) and model.cut == pytest.approx(expected.cut, rel=1e-6)


def test_outliers_are_rejected_and_prose_is_kept(docs):
    got = {r["doc_id"]: r for r in judge_documents(docs.where("doc_id <> 3").unionByName(docs.where("doc_id = 3"))).collect()}
    assert len(got) == 503
    assert all(got[i]["kept"] == (i % 7 != 0) for i in range(500))
    assert got[1000]["base_failed"] and got[1001]["n_words"] == 0 and not got[1002]["kept"]
    assert judge_documents(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_language_or_the_corpus(spark):
    r = random.Random(8)
    rows = [(i, prose(r), "aa", "large", None) for i in range(400)]
    junk = " ".join(w + "###" for w in prose(r).split())
    rows += [(900, junk, "aa", "small", None), (901, junk, "bb", "large", None)]
    few = spark.createDataFrame(rows, SCHEMA)
    got = {x["doc_id"]: x["kept"] for x in judge_documents(few).collect()}
    assert got == {i: i < 400 for i, *_ in rows}
    more = spark.createDataFrame([(902, prose(r), "aa", "small", None), (903, prose(r), "bb", "large", None)], SCHEMA)
    got = {x["doc_id"]: x["kept"] for x in judge_documents(few.unionByName(more)).collect()}
    assert len(got) == 404 and got[902] and got[903] and not got[900] and not got[901]


def test_repeated_windows_and_lines(spark):
    texts = ["a b c d e x a b c d e", "a a a a a a", "x y\nx y\n \n ", "\t one \x0b"]
    df = spark.createDataFrame([(i, t, "aa", "s", "") for i, t in enumerate(texts)], SCHEMA)
    got = judge_documents(df).orderBy("doc_id").select("n_words", "word_chars", "n_dup_lines", "n_repeat_words").collect()
    assert [tuple(r) for r in got] == [(11, 11, 0, 10), (6, 6, 0, 6), (4, 4, 1, 0), (1, 3, 0, 0)]


def test_mix_meets_its_targets(spark):
    r = random.Random(3)
    rows = [(i, prose(r, 50, ("ta", "ri") if i % 4 else ("vok", "dum")), None, None, None) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None)], SCHEMA)
    labelled = spark.createDataFrame([(i, "a" if i % 4 else "b") for i in range(100)], "doc_id long, domain string")
    got = mix_documents(docs, labelled, {"a": 0.5, "b": 0.5}).where("doc_id < 400").collect()
    tokens = {d: sum(x["rate"] * x["n_tokens"] * x["domains"][d] for x in got) for d in "ab"}
    assert all(abs(t - 10_000) < 20 for t in tokens.values())
    lifted = mix_documents(docs, labelled).collect()
    assert len(lifted) == 401 and min(x["copies"] for x in lifted) == 1 and max(x["copies"] for x in lifted) > 1
    assert mix_documents(docs, labelled.limit(0)).where("copies = 1").count() == 401
    assert mix_documents(docs.limit(0), labelled).count() == 0


def test_rare_domains_are_learned_and_keep_their_targets(spark):
    r = random.Random(6)
    rows = [(i, prose(r, 50, ("ta", "ri") if i < 2000 else ("vok", "dum")), None, None, None) for i in range(2003)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labelled = spark.createDataFrame([(i, "a" if i < 2000 else "b") for i in range(2003)], "doc_id long, domain string")
    shares, evidence = fit_domains(docs, labelled, max_labelled=100, max_words=40)
    assert shares == {"a": 2000 / 2003, "b": 3 / 2003}
    got = memberships(docs, shares, evidence).collect()
    assert all((x["p_1"] > 0.5) == (x["doc_id"] >= 2000) for x in got)
    with pytest.raises(ValueError, match="'c'"):
        mix_documents(docs, labelled, {"a": 0.5, "c": 0.5})
