"""Toxicity: accuracy on documents kept out of training, the sentences found, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ferrylane.llm import toxicity
from tests.llm.corpus import DOCS, documents, odd_texts, prose

#: Insults made up for these tests; endings vary.
STEMS = ("blorghead", "snivelwit", "mudbrain")


def insult(k: int) -> str:
    chance = random.Random(k)
    return f"{prose(k, 4)[:-1]} {STEMS[k % 3]}{chance.choice(['', 's', 'ish', 'ed'])} {prose(k + 1, 3)}"


@pytest.fixture(scope="module")
def judged(spark):
    """Documents of several sentences, one of them an insult in every fourth document, and their labels."""
    rows, labels = [], []
    for k in range(800):
        parts = [prose(10 * k + j, 8) for j in range(1 + k % 7)]
        if k % 4 == 0:
            parts.insert(k % len(parts), insult(k))
        rows.append((k, " ".join(parts), "en", "made up", 0))
        labels.append((k, int(k % 4 == 0)))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_unseen_documents_and_their_sentences(judged):
    docs, labels = judged
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    got = toxicity.score_toxicity(docs, labels).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    unseen = [r for r in got if r["held_out"]]
    assert len(unseen) > 200
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in unseen) >= 0.98 * len(unseen)
    toxic = [r for r in unseen if r["predicted"]]
    for r in toxic:
        found = [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["sentences"]]
        assert any(stem in text for text in found for stem in STEMS)
        assert all(len(text.split()) < 12 for text in found)


def test_cues_where_tasks_see_one_class_only(spark):
    rows = [(k % 2, insult(3 * k) if k % 2 else prose(k)) for k in range(20)]
    sample = spark.createDataFrame(rows, "label long, text string").repartitionByRange(2, "label")
    assert "blorgh-" in toxicity.find_cues(sample, {0: 10, 1: 10}, 2, 4.0, 100)


def test_score_is_the_noisy_or_of_the_sentences():
    model = toxicity.ToxicityModel({"vile": 2.0, "vile-": 3.0, "odd": -1.0}, -1.5)
    score, found = model.judge("A vile thing. Nothing here! An odd one.\nVilest of all")
    each = [1 / (1 + np.exp(-z)) for z in (0.5, -2.5, 1.5)]
    assert np.allclose([p for *_, p in found], each)
    assert np.isclose(score, 1 - np.prod(1 - np.array(each)))
    assert [a for a, *_ in found] == [0, 28, 40]


def test_sentences_cover_every_word():
    text = "One two. three\nfour!? " + "five " * 100 + "12 six"
    parts = list(toxicity.sentences(text))
    assert [w for *_, words in parts for w in sorted(words)][:4] == ["one", "two", "three", "four"]
    assert all(len(text[a:b].split()) <= toxicity.PIECE for a, b, _ in parts)
    assert parts[-1][1] == len(text)


def test_odd_rows_and_labels(spark, judged):
    docs, labels = judged
    model = toxicity.train(docs, labels.withColumnRenamed("toxic", "label"))
    odd = documents(spark, [*odd_texts(), (9, "mudbrain"), (10, "Mudbrains " * 50_000)]).withColumnRenamed("source", "score")
    got = [(r["doc_id"], r["score"]) for r in toxicity.score_texts(odd, model).collect()]
    scores = dict(got)
    assert len(got) == odd.count()
    assert scores[1] == scores[2] == scores[3] == scores[8] == 0
    assert scores[9] > 0.5 and 0.5 < scores[10] <= 1
    one_class = labels.selectExpr("doc_id", "0 AS toxic").union(spark.createDataFrame([(None, 1), (5, None)], labels.schema))
    assert {r["score"] for r in toxicity.score_toxicity(docs, one_class).collect()} == {0.0}
    nothing = spark.createDataFrame([], DOCS)
    assert toxicity.score_toxicity(nothing, labels).count() == 0
    assert toxicity.score_toxicity(docs, spark.createDataFrame([], labels.schema)).count() == docs.count()
