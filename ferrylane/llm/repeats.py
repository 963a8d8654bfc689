"""Periodic runs of words: stretches that say the same thing over and over.

A run is a stretch of consecutive words that has a period, so that words one period
apart are equal, is at least two periods long, and cannot be extended. All maximal
runs of a text are found, whatever their period, with its smallest period each.

The words go into a suffix automaton. Its links form a tree in which the path from a
prefix to the root holds all suffixes of that prefix. Appending word ``i`` visits this
path in a link-cut tree: stretch by stretch it tells where the suffixes ended last
before, and then marks them all as ending at ``i``. Suffixes of ``low + 1`` to ``high``
words that ended last at ``j`` reveal a square, a stretch said twice in a row, if the
distance ``i - j`` lies within these lengths. Squares of one period that end at
consecutive words make a run. Every text costs time in proportion to its length and the
logarithm of it.

A word that does not recur ends every run, so texts are cut at such words first, and the
automaton sees only the pieces that could hold a run.

A null, empty or blank text has no words and no runs. Repeated rows are treated alike.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrylane.llm.text import text_blocks

RUNS = "array<struct<start: long, length: long, period: long>>"
Run = tuple[int, int, int]  # start, length, period


def suffix_links(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton's links and longest lengths by state, and the state of each prefix.

    State 1 is the empty word; its link is 0.
    """
    following, link, length = [{}, {}], [0, 0], [0, 0]
    prefix, last = [], 1
    for word in words:
        new = len(link)
        following.append({})
        link.append(1)
        length.append(length[last] + 1)
        at = last
        while at and word not in following[at]:
            following[at][word] = new
            at = link[at]
        if at:
            next_at = following[at][word]
            if length[next_at] == length[at] + 1:
                link[new] = next_at
            else:
                copy = len(link)
                following.append(following[next_at].copy())
                link.append(link[next_at])
                length.append(length[at] + 1)
                link[next_at] = link[new] = copy
                while at and following[at].get(word) == next_at:
                    following[at][word] = copy
                    at = link[at]
        prefix.append(new)
        last = new
    return link, length, prefix


class LastEnds:
    """For each state the last prefix that it ends, kept in a link-cut tree.

    States with the same last end that follow each other on a path to the root are one
    splay tree, ordered by depth; ``end`` is kept at its root. A root's ``parent`` is the
    state above its path.
    """

    def __init__(self, link: list[int]):
        self.parent = [0 if up == 1 else up for up in link]
        self.above, self.below = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)

    def _lift(self, node: int) -> None:
        """Make ``node`` the root of its splay tree."""
        parent, above, below = self.parent, self.above, self.below

        def rotate(x: int, y: int) -> None:
            z = parent[y]
            if above[y] == x:
                inner = above[y] = below[x]
                below[x] = y
            else:
                inner = below[y] = above[x]
                above[x] = y
            if inner:
                parent[inner] = y
            parent[x], parent[y] = z, x
            if z:
                if above[z] == y:
                    above[z] = x
                elif below[z] == y:
                    below[z] = x
                else:
                    self.end[x] = self.end[y]
            else:
                self.end[x] = self.end[y]

        while (up := parent[node]) and (above[up] == node or below[up] == node):
            top = parent[up]
            if top and (above[top] == up or below[top] == up):
                rotate(*((up, top) if (above[top] == up) == (above[up] == node) else (node, up)))
            rotate(node, parent[node])

    def append(self, state: int, position: int) -> list[tuple[int, int]]:
        """Mark the path from ``state`` to the root as ending at ``position``.

        Returns, from the longest suffixes to the shortest, the deepest state of each
        stretch of the path and where it ended last, -1 for nowhere.
        """
        found, done = [], 0
        while state:
            self._lift(state)
            end = self.end[state]
            found.append((state, end))
            if cut := self.below[state]:
                self.end[cut] = end
            self.below[state] = done
            done, state = state, self.parent[state]
        self.end[done] = position
        return found


def runs_of_piece(words: list, shortest: int) -> list[Run]:
    """All maximal runs of at least ``shortest`` words, unordered."""
    link, length, prefix = suffix_links(words)
    ends = LastEnds(link)
    current: dict[int, list[int]] = {}  # by period: the first and last end of the latest squares in a row
    runs = []
    for i, state in enumerate(prefix):
        low = 0
        for at, end in reversed(ends.append(state, i)):
            period, high = i - end, length[at]
            if end >= 0 and low < period <= high:
                if (run := current.get(period)) and run[1] == i - 1:
                    run[1] = i
                else:
                    if run:
                        runs.append((run[0] - 2 * period + 1, run[1] - run[0] + 2 * period, period))
                    current[period] = [i, i]
            low = high
    runs += [(first - 2 * period + 1, last - first + 2 * period, period) for period, (first, last) in current.items()]
    return [run for run in runs if run[1] >= shortest]


def recurring_pieces(words: list, shortest: int, cuts: int = 3) -> Iterator[tuple[int, int]]:
    """Start and end of the pieces of at least ``shortest`` words that are left after cutting at words that occur once."""
    pending = [(0, len(words), cuts)]
    while pending:
        start, end, left = pending.pop()
        if end - start < shortest:
            continue
        own = words[start:end]
        counts = Counter(own)
        if not left or min(counts.values()) > 1:
            yield start, end
            continue
        once = [start - 1, *(k for k, word in enumerate(own, start) if counts[word] == 1), end]
        pending += [(a + 1, b, left - 1) for a, b in zip(once, once[1:]) if b - a > shortest]


def find_runs(words: list, shortest: int = 12) -> list[Run]:
    """Start, length and period of all maximal runs of at least ``shortest`` words, by start, then period."""
    pieces = recurring_pieces(words, max(shortest, 2))
    return sorted((start + a, length, period) for start, end in pieces for a, length, period in runs_of_piece(words[start:end], shortest))


def without_repetition(words: list, runs: list[Run]) -> list:
    """The words that are left when of each run only the first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs``.

    ``runs`` lists the runs of at least ``shortest`` words of ``text``, counted from 0, by
    start and period. ``collapsed`` is the text's words, one space between them, without
    the repetitions: of each run only the first period stays. Words are what lies between
    ASCII white space.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            words = [text.encode().split() for text in texts]
            runs = [find_runs(own, shortest) for own in words]
            left = [b" ".join(without_repetition(own, found)).decode() for own, found in zip(words, runs, strict=True)]
            named = [[{"start": a, "length": b, "period": c} for a, b, c in found] for found in runs]
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "runs": pa.array(named, kind), "collapsed": left})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number, digest and longest of the runs of each text, and the digest of what is left without repetition.

    ``start, length, period`` and ``exponent_milli``, a thousand times the number of
    periods, describe the longest run: of equally long ones the first, and of those
    the one with the smallest period. They are null where there is none.
    """

    def as_line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run"))))["run"]
    listed = F.array_join(F.transform("runs", lambda r: F.concat(as_line(r), F.lit("\n"))), "")
    return (
        periodic_runs(docs)
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "longest.start",
            "longest.length",
            "longest.period",
            F.floor(1000 * F.col("longest.length") / F.col("longest.period")).alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
