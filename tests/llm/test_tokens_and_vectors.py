"""Token counts and packing against the tokenizer library, and vector search against all products."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ferrylane.llm import packing, token_counts, vector_search
from ferrylane.llm.words import read_vocabulary
from tests.llm.corpus import DOCS, documents, odd_texts, prose

TEXTS = [
    "", "a", "aaaaaaa aaa aaaa", "  x  y\n\n z \t", " lead", "foo<|endoftext|>bar  <|endoftext|>  baz <|endoftext|>", "don't I'll 'S we've",
    "日本語 テスト 🙂🙂 é́ß", "a\x1c b \x1c c\x85 d\xa0 e  f", "ab" * 3000 + " " * 50, "\n\n\n \n ", "١٢٣ ½ ² x² 4,000.5", "՘ \U00016ea0 \x00",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_str(vocabulary)


def test_counts_are_those_of_the_library(spark, vocabulary, tokenizer):
    texts = dict(enumerate(TEXTS + [prose(k, 300, lang) for k, lang in enumerate(("en", "de", "fr"))]))
    got = token_counts.token_counts(documents(spark, texts), vocabulary, limit=100).collect()
    for row in got:
        n = len(tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids)
        assert tuple(row) == (row["doc_id"], len(texts[row["doc_id"]].encode()), n, n > 100)
    assert len(got) == len(texts)


def test_counts_odd_rows(spark, vocabulary):
    got = token_counts.token_counts(documents(spark, odd_texts()), vocabulary).collect()
    assert len(got) == len(odd_texts())
    assert {r["doc_id"]: r["n_tokens"] for r in got}[1] == 0
    assert token_counts.token_counts(spark.createDataFrame([], DOCS), vocabulary).count() == 0


def test_packed_pieces_hold_every_token_once(spark, vocabulary, tokenizer):
    texts = dict(enumerate([*TEXTS, None, *[prose(k, 7 + 41 * k % 3000) for k in range(150)]]))
    pieces = packing.pack(documents(spark, texts), vocabulary, capacity=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for k, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(by_doc[k], key=lambda p: p["start"]):
            assert (p["start"], p["doc_tokens"]) == (at, len(ids))
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : at].tobytes())
        assert at == len(ids)
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 256
    assert sum(p["length"] for p in pieces) > 0.98 * 256 * len(by_sequence)
    assert sorted(by_sequence) == list(range(len(by_sequence)))


def test_packing_odd_rows(spark, vocabulary):
    got = packing.pack(documents(spark, odd_texts()), vocabulary).collect()
    assert {r["doc_id"] for r in got} == {k for k, _ in odd_texts()}
    assert packing.pack(spark.createDataFrame([], DOCS), vocabulary).count() == 0


def test_patterns_use_few_sequences():
    plan = packing.plan_patterns({700: 300, 600: 300, 350: 300, 100: 40}, 1000)
    used = defaultdict(int)
    for count, pattern in plan:
        assert sum(size * n for size, n in pattern.items()) <= 1000
        for size, n in pattern.items():
            used[size] += count * n
    assert used == {700: 300, 600: 300, 350: 300, 100: 40}
    assert sum(count for count, _ in plan) <= 602  # each long piece needs a sequence of its own


def plain_search(rows, k):
    good = [(i, v) for i, v in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    result = []
    for q, u in {i: v for i, v in reversed(good) if i % 5 == 0}.items():
        scores = sorted((-int(np.dot(u, v)), i) for i, v in good if i != q and len(v) == len(u))
        result += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(result)


@pytest.mark.parametrize("spread", [2, 60])
def test_search_finds_the_best_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "BLOCK", 16)
    random = np.random.default_rng(spread)
    rows = [(i, random.integers(-spread, spread, 6).astype(float).tolist()) for i in range(300)]
    rows += [(i, [3.0] * 6) for i in range(400, 480)]  # many equal vectors
    rows += [(500, None), (505, [1.0, None]), (510, [float("nan")] * 6), (515, []), (None, [1.0] * 6), (520, [2.0, 1.0]), (525, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_products(table, table["vec_id"] % 5 == 0, 4)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, 4)


def test_stored_vectors_that_are_not_finite_take_no_part(spark, tmp_path):
    chance = np.random.default_rng(5)
    rows = [(k, chance.integers(-50, 50, 4).astype(float).tolist()) for k in range(1, 120)]
    odd = [float("nan"), float("inf"), float("-inf"), None]
    rows += [(200 + 25 * k, [x, 1.0, -1.0, x]) for k, x in enumerate(odd * 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(k, [256 * x for x in v]) for k, v in rows if k < 200]
    expected = [
        (q, rank, -other, score)
        for q, vector in whole if q % 50 == 0
        for rank, (score, other) in enumerate(sorted(((int(np.dot(vector, v)), -k) for k, v in whole if k != q), reverse=True)[:5], 1)
    ]
    assert sorted(map(tuple, vector_search.neighbours_at(spark, str(tmp_path)).collect())) == expected


def test_search_in_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<double>, score long")
    assert vector_search.top_products(table, table["vec_id"] % 5 == 0, 4).count() == 0
