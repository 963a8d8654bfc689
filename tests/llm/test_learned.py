"""Operators that learn: accuracy on rows kept out of training, and odd rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from ferrylane.llm import language, mixing, quality_rules, secret_scan
from tests.llm.corpus import DOCS, WORDS, documents, odd_texts, prose


@pytest.fixture(scope="module")
def many_languages(spark):
    rows = [(k, prose(k, 3 + k % 40, lang), lang, "made up", 0) for k, lang in enumerate(sorted(WORDS) * 60)]
    return spark.createDataFrame(rows, DOCS)


def test_language_of_unseen_texts(many_languages):
    truth = {r["doc_id"]: r["lang"] for r in many_languages.collect()}
    got = [r for r in language.predict_held_out(many_languages).collect() if r["held_out"]]
    assert len(got) > 20
    assert sum(truth[r["doc_id"]] == r["lang_pred"] for r in got) >= 0.95 * len(got)
    assert all(0 <= r["score"] <= 1 for r in got)


def test_language_odd_rows(spark, many_languages):
    model = language.train(many_languages)
    docs = documents(spark, odd_texts()).withColumnRenamed("source", "score")
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.predict(docs, model).collect()}
    assert got[1] == got[2] == got[3] == got[8] == ("und", 0.0)
    assert got[7][0] == "en"
    kept = language.drop_unknown(docs, model)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {5, 7, None}
    nothing = language.train(spark.createDataFrame([], DOCS))
    assert {r["lang_pred"] for r in language.predict(docs, nothing).collect()} == {"und"}
    assert language.drop_unknown(docs, nothing).count() == docs.count()  # no model, no verdict
    assert language.predict(spark.createDataFrame([], DOCS), model).count() == 0


def poor(k: int) -> str:
    text = prose(k, 40)
    return [text.upper() + "!!", text.replace(" ", " | "), "again " * 30, text.replace(" ", "$$ ")][k % 4]


@pytest.fixture(scope="module")
def judged(spark):
    """Documents and labels: every third text is poor, and some of the others hold a made-up insult."""
    rows, labels = {}, []
    for k in range(600):
        toxic = k % 3 == 1 and k % 2
        rows[k] = poor(k) if k % 3 == 0 else prose(k, 40) + (" you blockhead, you blockhead" if toxic else "")
        labels.append((k, int(k % 3 != 0), int(toxic)))
    return documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_of_unseen_texts(judged):
    docs, labels = judged
    truth = {r["doc_id"]: r["quality"] for r in labels.collect()}
    got = quality_rules.score_quality(docs, labels).collect()
    unseen = [r for r in got if r["held_out"]]
    assert len(got) == 600 and len(unseen) > 60
    assert sum(truth[r["doc_id"]] == r["predicted"] for r in unseen) >= 0.95 * len(unseen)


def test_quality_odd_rows(spark, judged):
    docs = documents(spark, odd_texts())
    got = quality_rules.score_quality(docs, judged[1]).collect()
    assert len(got) == len(odd_texts())
    assert all(0 <= r["score"] <= 1 for r in got)
    none = judged[1].limit(0)
    assert {r["score"] for r in quality_rules.score_quality(docs, none).collect()} == {0.5}
    assert quality_rules.score_quality(spark.createDataFrame([], DOCS), judged[1]).count() == 0


def test_rules_follow_every_path():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2
  If (feature 0 <= 0.5)
   If (feature 3 <= 1.5E-4)
    Predict: 0.0
   Else (feature 3 > 1.5E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    low, high = (0, True, 0.5), (0, False, 0.5)
    assert quality_rules.tree_rules(tree) == {(low,), (high,), (low, (3, True, 1.5e-4)), (low, (3, False, 1.5e-4))}


def test_mix_meets_its_targets(judged):
    docs, labels = judged
    weights = {"clean": 0.8, "poor": 0.15, "toxic": 0.05}
    got = mixing.mixing_rates(docs, mixing.label_domains(labels), weights).collect()
    mixed = {d: sum(r["tokens"] * r["rate"] * r["domains"][d] for r in got) for d in weights}
    for domain, weight in weights.items():
        assert mixed[domain] / sum(mixed.values()) == pytest.approx(weight, abs=0.02)
    assert all(0 <= r["rate"] <= 1 for r in got)
    clean = {r["doc_id"] for r in labels.collect() if r["quality"] and not r["toxic"]}
    left = {r["doc_id"] for r in mixing.draw_mix(docs, mixing.label_domains(labels), weights).collect()}
    assert len(clean & left) >= 0.99 * len(clean)
    assert len(left) < 600


@pytest.mark.parametrize("poor_every", [3, 300])
def test_mix_keeps_clean_texts_when_others_are_rare(spark, poor_every):
    # the insults are made up
    rows = {k: poor(k) if k % poor_every == 0 else prose(k, 40) + (" you blockhead, you blockhead" if k % 400 == 1 else "") for k in range(1200)}
    labels = spark.createDataFrame([(k, int(k % poor_every != 0), int(k % 400 == 1)) for k in rows], "doc_id long, quality int, toxic int")
    left = {r["doc_id"] for r in mixing.draw_mix(documents(spark, rows), mixing.label_domains(labels)).collect()}
    clean = {k for k in rows if k % poor_every and k % 400 != 1}
    assert len(clean & left) >= 0.99 * len(clean)
    assert len(left - clean) <= 0.05 * len(left)


def test_mix_odd_rows(spark, judged):
    docs, domains = documents(spark, odd_texts()), mixing.label_domains(judged[1])
    assert mixing.mixing_rates(docs, domains).count() == len(odd_texts())
    unlabelled = mixing.mixing_rates(docs, domains.limit(0)).collect()
    assert {r["rate"] for r in unlabelled} == {1.0}
    assert {r["doc_id"]: r["tokens"] for r in unlabelled}[3] == 0
    assert mixing.mixing_rates(spark.createDataFrame([], DOCS), domains).count() == 0


def secret(k: int, size: int = 40) -> str:
    """A random string in the form of a key; made up for the test."""
    chance = random.Random(k)
    return "".join(chance.choice("0123456789abcdefABCDEFxyzXYZ") for _ in range(size))


def test_rules_find_secrets_where_they_stand(spark):
    # all credentials below are made up
    texts = {
        1: 'é my API_KEY = "abcdef-123456=" and token: short, secret:password:abcdefghijklmnop',
        2: "AKIAABCDEFGHIJKLMN AKIASHORT 0123456789abcdef 0123456789abcde",
        3: None,
    }
    got = {r["doc_id"]: r for r in secret_scan.secret_report(documents(spark, texts)).collect()}
    spans = {1: "assign:5:30", 2: "access:0:18,hex:29:45", 3: ""}
    for k, own in spans.items():
        counts = tuple(own.count(kind) for kind in ("assign", "access", "hex"))
        assert tuple(got[k]) == (k, *counts, hashlib.sha256(own.encode()).hexdigest(), own)


def test_network_adds_secrets_that_no_rule_names(spark):
    rows = {k: f'{prose(k, 9)} token = "{secret(k)}" {prose(k + 1, 9)} name{k}.{prose(k, 1)}example.com/page' for k in range(400)}
    model = secret_scan.train(secret_scan.labelled_findings(documents(spark, rows)))
    unseen = {k: f"{prose(k, 9)} {secret(k)} {prose(k, 9)} name{k}.{prose(k, 1)}example.com/page" for k in range(1000, 1100)}
    hits = misses = 0
    for row in secret_scan.find_secrets(documents(spark, unseen), model).collect():
        text = unseen[row["doc_id"]]
        found = {text[s["start"] : s["end"]] for s in row["spans"]}
        hits += secret(row["doc_id"]) in found
        misses += any("example" in x for x in found)
    assert hits >= 90 and misses <= 5


def test_network_tells_short_and_lower_case_secrets_from_words(spark):
    # all credentials below are made up
    long_words = "international straightforward responsibility Notwithstanding characteristics simultaneously environmental UNDERSTANDING".split()

    def key(k: int) -> str:
        return secret(k, 12) if k % 2 else "".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyz", k=16))

    rows = {k: f"{prose(k, 9)} token = {key(k)} {prose(k + 1, 9)} {long_words[k % 8]} {prose(k, k % 5)}" for k in range(1600)}
    model = secret_scan.train(secret_scan.labelled_findings(documents(spark, rows)))
    unseen = {k: f"{prose(k, 9)} {key(k)} {prose(k, 9)} {long_words[k % 8]} {prose(k, 3)}" for k in range(2000, 2100)}
    found = {r["doc_id"]: {unseen[r["doc_id"]][s["start"] : s["end"]] for s in r["spans"]} for r in secret_scan.find_secrets(documents(spark, unseen), model).collect()}
    for kind in (0, 1):
        assert sum(key(k) in found[k] for k in unseen if k % 2 == kind) >= 45
    assert sum(long_words[k % 8] in found[k] for k in unseen) <= 5


def test_threshold_reaches_the_required_recall():
    # every fifth of the made-up secrets looks like ordinary text
    labels = np.array([k // 4 % 2 for k in range(2400)])
    texts = [secret(k) if label and k % 5 else prose(k, 12)[:40] for k, label in enumerate(labels)]
    views = [secret_scan.windows(text, 0, len(text))[0] for text in texts]
    model = secret_scan.fit_network(views, labels, recall=0.98)
    calibration = [view for view, label in zip(views[3::4], labels[3::4], strict=True) if label]
    found = model.probability(model.raw(secret_scan._encode(calibration))) >= model.threshold
    assert found.mean() >= 0.98


def test_secrets_odd_rows(spark):
    got = secret_scan.secret_report(documents(spark, odd_texts())).collect()
    assert len(got) == len(odd_texts())
    assert secret_scan.secret_report(spark.createDataFrame([], DOCS)).count() == 0
