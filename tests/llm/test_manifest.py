"""The corpus manifest against a tree computed in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ferrylane.llm import manifest
from tests.llm.corpus import DOCS, documents, odd_texts, prose


def digest(data: bytes) -> bytes:
    return sha256(data).hexdigest().encode()


def leaf(row) -> bytes:
    values = [None if row[f] is None else str(row[f]).encode() for f in manifest.FIELDS]
    return digest(b"".join(b"-" if v is None else b"%d:%s" % (len(v), v) for v in values))


def whole_tree(nodes: list[bytes]) -> tuple[bytes, list[bytes]]:
    """The top, and for each node all siblings on its way there."""
    siblings, below = [b""] * len(nodes), [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 8):
            run = nodes[first : first + 8]
            for k, own in enumerate(below[first : first + 8]):
                for at in own:
                    siblings[at] += b"".join(run[:k] + run[k + 1 :])
        nodes = [digest(b"".join(nodes[k : k + 8])) for k in range(0, len(nodes), 8)]
        below = [sum(below[k : k + 8], []) for k in range(0, len(below), 8)]
    return nodes[0], siblings


def expected(rows: list) -> list[tuple]:
    """``doc_id, leaf, subroot, root, proof`` of each row."""
    trees = {}
    for row in rows:
        trees.setdefault(row["lang"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row)))
    named = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = [whole_tree([x[2] for x in sorted(trees[lang])]) for lang in named]
    root, upper = whole_tree([top for top, _ in built])
    out = []
    for lang, (top, siblings), above in zip(named, built, upper, strict=True):
        for (known, key, own), beside in zip(sorted(trees[lang]), siblings, strict=True):
            out.append((key if known else None, own.decode(), top.decode(), root.decode(), digest(beside + above).decode()))
    return out


def test_same_tree_as_in_plain_python(spark):
    """One language is higher than a block, others hold a few documents or one, and one has no name."""
    rows = [(k, f"text {k}", "en", None, k) for k in range(0, 10_000, 2)]
    rows += [(2 * k + 1, prose(k, 5), lang, "made up", 3) for k, lang in enumerate(["de"] * 9 + ["fr"] + [None] * 3 + ["é"] * 64 + ["x", "y", "z", ""])]
    docs = spark.createDataFrame(rows, DOCS).repartition(7)
    got = manifest.verify_documents(docs, docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected(docs.collect()), key=str)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got)


def test_changes_show_where_they_are(spark):
    docs = documents(spark, {k: prose(k, 5) for k in range(100)})
    now = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") == 42, F.upper("text")).otherwise(F.col("text")))
    got = {r["doc_id"]: r for r in manifest.verify_documents(docs, now).collect()}
    assert {k for k, r in got.items() if not r["verified"]} == {7, 42}
    assert got[7]["folded_root"] is None
    # the folded root is that of a corpus with just this change
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 42, F.upper("text")).otherwise(F.col("text")))
    assert got[42]["folded_root"] == expected(changed.collect())[0][3]


@pytest.mark.parametrize("single", [True, False])
def test_odd_rows(spark, single):
    texts = [(5, "only one")] if single else [*odd_texts(), (None, None), (None, prose(3))]
    docs = documents(spark, texts).withColumn("position", F.lit("x")).withColumn("digest", F.lit(1)).withColumn("id", F.lit(2))
    got = manifest.verify_documents(docs, docs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(expected(docs.collect()), key=str)
    assert all(r["verified"] for r in got)
    assert manifest.verify_documents(docs.limit(0), docs).count() == 0
