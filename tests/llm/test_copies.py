"""Exact and near copies, and shared lines, against plain Python over small tables."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import xxhash

from ferrylane.llm import components, digest_index, line_dedup, simhash
from tests.llm.corpus import DOCS, documents, odd_texts, prose


def low(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_equal_texts_keep_the_largest_id(spark):
    texts = {1: "Same Text", 2: "same text", 3: "ÄSame", 4: "äSame", 5: None, 6: "", 7: "same text ", 8: "SAME TEXT"}
    got = {r["doc_id"]: r for r in digest_index.copy_groups(documents(spark, texts), digest_index.scratch_index(spark)).collect()}
    groups = defaultdict(list)
    for k, text in texts.items():
        groups[low(text)].append(k)
    for own in groups.values():
        for k in own:
            digest = hashlib.sha256(low(texts[k]).encode()).hexdigest()
            assert tuple(got[k]) == (k, max(own), len(own), k == max(own), digest)


def test_later_batches_lose_texts_that_the_index_holds(spark):
    index = digest_index.scratch_index(spark)
    first = digest_index.drop_copies(documents(spark, {1: "a", 2: "b", 3: "a"}), index)
    assert sorted(r["doc_id"] for r in first.collect()) == [2, 3]
    second = digest_index.drop_copies(documents(spark, {4: "a", 5: "c", 6: "c"}), index)
    assert [r["doc_id"] for r in second.collect()] == [6]
    assert digest_index.index_rows(index, spark).count() == 3


def test_index_is_joined_where_it_lies(spark):
    index = digest_index.scratch_index(spark)
    digest_index.drop_copies(documents(spark, {k: prose(k) for k in range(50)}), index)
    table = spark.table(index.table).groupBy(digest_index.DIGEST).count()
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()


def test_copies_odd_rows(spark):
    docs = documents(spark, odd_texts())
    kept = digest_index.drop_copies(docs, digest_index.scratch_index(spark))
    assert kept.columns == docs.columns
    # the null and the empty text are equal; the repeated row is one document
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "3", "4", "5", "7", "7", "8", "None"]
    empty = spark.createDataFrame([], DOCS)
    assert digest_index.copy_groups(empty, digest_index.scratch_index(spark)).count() == 0


def plain_fingerprint(text):
    words = low(text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits=4):
    name = {k: k for k in prints}

    def root(k):
        while name[k] != k:
            k = name[k]
        return k

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {k: root(k) for k in prints}


def test_near_copies_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLICE", 20)  # so that a group of copies fills several slices
    texts = {k: prose(k) for k in range(60)}
    for k in range(100, 260):  # near copies of one long text, each with a word of its own
        words = prose(1, 400).split()
        words[k] = f"changed{k}"
        texts[k] = " ".join(words)
    texts |= {300: "", 301: None, 302: "one", 303: "One", 304: "two words"}
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {k: plain_fingerprint(text) for k, text in texts.items()}
    assert {r["doc_id"]: r["fingerprint"] for r in got} == {k: f"{x:016x}" for k, x in prints.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == plain_components(prints)
    assert len(set(prints.values()) & {prints[k] for k in range(100, 260)}) > 40


def test_near_copies_odd_rows(spark):
    docs = documents(spark, odd_texts())
    kept = simhash.one_of_each(docs)
    assert kept.columns == ["doc_id", *docs.columns[1:]]
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "7", "7", "8", "None"]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_chains_and_rings(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    links = spark.createDataFrame([*chain, (7, 9), (9, 8), (8, 7), (5, 5), (200, 140)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {k: 100 for k in [*range(100, 141), 200]} | {7: 7, 8: 7, 9: 7}


def plain_lines(texts, min_chars=40, min_docs=5):
    key = lambda line: low(line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(k)
    result = {}
    for k, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < min_docs or max(holders[key(x)]) == k]
        result[k] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_shared_lines_go_from_all_but_the_last_document(spark):
    notice, exact = "All Rights reserved by the owners of this page", "é" * 40
    texts = {k: f"{prose(k)}\n \t{notice if k % 2 else notice.upper()} \r\n{exact}\n\n{notice}" for k in range(9)}
    texts |= {20: notice, 21: None, 22: "", 23: "\n", 24: "short\nshort", 25: f"{exact}e", 26: f"{notice}\n" * 3}
    got = line_dedup.drop_shared_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"]) for r in got} == plain_lines(texts)


def test_shared_lines_odd_rows(spark):
    docs = documents(spark, odd_texts()).withColumnRenamed("source", "n_lines")  # replaced by the count
    got = line_dedup.drop_shared_lines(docs).collect()
    assert Counter(r["doc_id"] for r in got) == Counter(k for k, _ in odd_texts())
    assert all(r["n_dropped"] == 0 for r in got)
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_rows_without_an_id_or_with_a_repeated_one_keep_their_own_lines(spark):
    notice = "This notice stands at the end of very many pages."
    own = [f"The first line of text {k}, which no other document has." for k in range(12)]
    rows = [(k, f"{own[k]}\n{notice}") for k in range(8)]
    rows += [(None, f"{own[8]}\n{notice}"), (None, f"{notice}\n{own[9]}"), (3, f"{notice}\n{own[10]}"), (3, own[11])]
    docs = documents(spark, rows).withColumnRenamed("source", "_drop").withColumnRenamed("n_chars", "text_hash")
    kept = line_dedup.drop_shared_lines(docs)
    assert kept.columns[:5] == docs.columns
    assert sorted(r["text"] for r in kept.collect()) == sorted([*(own[k] for k in range(12) if k != 7), f"{own[7]}\n{notice}"])
