"""Periodic runs against a search of all periods and starts."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from ferrylane.llm import repeats
from tests.llm.corpus import documents, odd_texts, prose


def every_run(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """All maximal runs by trying every period from every start."""
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(all(a == b for a, b in zip(run, run[q:])) for q in range(1, period))
            if len(run) >= max(shortest, 2 * period) and not smaller:
                found.add((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=50), st.integers(0, 49), st.integers(1, 12), st.sampled_from([2, 5, 12]))
def test_all_maximal_runs(words, start, period, shortest):
    words = [w if i < start else words[start + (i - start) % period] if start + period <= len(words) else w for i, w in enumerate(words)]
    assert repeats.find_runs(words, shortest) == every_run(words, shortest)


def test_pieces_keep_every_run():
    chance = random.Random(3)
    for _ in range(200):
        words = [chance.randrange(60) for _ in range(80)]
        at, period = chance.randrange(60), chance.randrange(1, 9)
        words[at:] = [words[at + k % period] for k in range(len(words) - at)]
        assert repeats.find_runs(words) == every_run(words, 12)


def test_repetition_goes(spark):
    said = "so it goes "
    docs = documents(spark, {1: "first " + said * 5 + "last", 2: prose(1), 3: "no " * 11, 4: "no\t\n" * 12})
    got = {r["doc_id"]: r for r in repeats.periodic_runs(docs).collect()}
    assert [tuple(x) for x in got[1]["runs"]] == [(1, 15, 3)]
    assert got[1]["collapsed"] == "first so it goes last"
    assert got[3]["runs"] == [] and got[3]["collapsed"] == ("no " * 11).strip()
    assert got[4]["collapsed"] == "no"


def test_report_of_odd_rows(spark):
    docs = documents(spark, [*odd_texts(), (9, "a b " * 100_000), (10, "u v w x y z " * 2 + "- " + "k l m " * 4)]).withColumnRenamed("source", "runs")
    got = repeats.run_report(docs).collect()
    assert len(got) == docs.count()
    by_id = {r["doc_id"]: r for r in got}
    empty = hashlib.sha256(b"").hexdigest()
    for k in (1, 2, 3):
        assert tuple(by_id[k])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(by_id[9])[1:6] == (1, 0, 200_000, 2, 100_000_000)
    assert tuple(by_id[10])[1:6] == (2, 0, 12, 6, 2000)
    assert by_id[10]["runs_sha256"] == hashlib.sha256(b"0,12,6\n13,12,3\n").hexdigest()
    assert by_id[10]["collapsed_sha256"] == hashlib.sha256(b"u v w x y z - k l m").hexdigest()
    assert repeats.run_report(docs.limit(0)).count() == 0
