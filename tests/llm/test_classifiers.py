"""Toxicity and language on made-up texts, with accuracy on texts held out from learning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm import language_id, toxicity

# Made up for the tests: syllables of three invented languages, and words that mark toxic texts.
SYLLABLES = {"aa": ["the", "ing", "er", "on"], "bb": ["eau", "ç", "oi", "re"], "cc": ["ung", "sch", "ß", "der"]}


def made(pick, language, n):
    return " ".join("".join(pick.choice(SYLLABLES[language]) for _ in range(pick.randrange(1, 4))) for _ in range(n))


def test_toxic_words_are_learnt(spark, documents):
    pick = random.Random(1)
    texts, labels = [], []
    for i in range(400):
        words = made(pick, "aa", pick.randrange(5, 80)).split()
        labels.append(i % 3 == 0)
        if labels[-1]:
            words.insert(pick.randrange(len(words)), pick.choice(["Grumbox!", "vilefink"]))
        texts.append(" ".join(words))
    docs = documents([*texts, None, ""])
    labelled = docs.filter("doc_id < 200").withColumn("label", (F.col("doc_id") % 3 == 0).cast("int"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit_scorer(labelled)).collect()}
    assert sum((scores[i] >= 0.5) == labels[i] for i in range(200, 400)) >= 190
    assert 0 <= scores[400] == scores[401] < 0.5
    none = toxicity.fit_scorer(labelled.limit(0))
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.5}
    assert toxicity.score(docs.limit(0), none).count() == 0


def test_languages_are_learnt_and_others_rejected(spark, documents):
    pick = random.Random(2)
    names = [pick.choice(list(SYLLABLES)) for _ in range(300)]
    texts = [made(pick, n, pick.randrange(3, 60)) for n in names]
    docs = documents([*texts, None, "", "12 + 3 = 15", "qvx zzk jjw qqp vvx kkz " * 5])
    languages = F.element_at(F.array(*map(F.lit, names)), (F.col("doc_id") + 1).cast("int"))
    model = language_id.fit_centroids(docs.filter("doc_id < 150").withColumn("lang", languages), centroids=2)
    found = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert sum(found[i].lang_pred == names[i] and not found[i].rejected for i in range(150, 300)) >= 147
    assert [(found[i].lang_pred, found[i].score, found[i].rejected) for i in (300, 301, 302)] == [("und", 0.0, True)] * 3
    assert found[303].rejected and found[303].lang_pred in SYLLABLES
    none = language_id.fit_centroids(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}


def test_rows_with_null_or_repeated_ids_are_judged_by_their_own_text(spark, documents):
    pick = random.Random(3)
    names = ["aa", "bb"] * 40
    learnt = documents([made(pick, n, 30) for n in names])
    languages = F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")
    texts = [made(pick, n, 30) for n in ("aa", "bb", "aa", "bb", "bb")]
    docs = documents(list(zip([None, None, 7, 7, 7], texts)))
    found = language_id.identify(docs, language_id.fit_centroids(learnt.withColumn("lang", languages), centroids=2)).collect()
    assert sorted((r.doc_id or 0, r.lang_pred) for r in found) == [(0, "aa"), (0, "bb"), (7, "aa"), (7, "bb"), (7, "bb")]
    scorer = toxicity.fit_scorer(learnt.withColumn("label", (languages == "bb").cast("int")))
    scores = sorted((r.doc_id or 0, r.score >= 0.5) for r in toxicity.score(docs, scorer).collect())
    assert scores == [(0, False), (0, True), (7, False), (7, True), (7, True)]
