"""Packing tokenised documents into training sequences of a fixed capacity.

This is a cutting-stock problem. Each document is cut into whole sequences, one
piece whose length is a multiple of ``GRAIN``, and a tail shorter than that, so that
all pieces have one of few lengths whatever the corpus. The histogram of lengths is
all that reaches Spark's driver. There a linear program chooses patterns, each a set
of lengths that fit one sequence together. It starts from patterns of a single
length; a knapsack over the current prices of lengths finds the pattern that helps
most, until none does. Pattern counts are rounded down and the few pieces left over
are packed greedily, the longest first. Pieces are numbered within their length,
and a piece's number gives its place in a pattern.

A null text counts as empty. Every document ends with ``end_id``, so an empty one is
a piece of one token. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrylane.llm.text import stored, text_blocks
from ferrylane.llm.words import WordCache, byte_characters, read_vocabulary, special_strings
from ferrylane.session import read_table

GRAIN = 32
#: How a byte-level BPE tokenizer cuts a text before it merges bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
only_latin = re.compile("[\0-\u024f]+").fullmatch
_PIECE = "doc_id long, start long, length int, ids_crc32 long, doc_tokens long, task int, place long"


@lru_cache(1)
def _encoder(vocabulary: str) -> WordCache:
    """One cache for each Python worker and vocabulary: the ids of a word as little-endian 32-bit integers.

    Words of Latin characters, nearly all, go through ``tiktoken``. It gives the same ids
    in a third of the time; on newer characters its version of Unicode may differ.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    tokenizer, special = Tokenizer.from_str(vocabulary), special_strings(vocabulary)
    byte_of = {char: b for b, char in enumerate(byte_characters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): key for token, key in json.loads(vocabulary)["model"]["vocab"].items() if token not in special}
    latin = tiktoken.Encoding("latin", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(words: list[str]) -> list[bytes]:
        ids = [latin.encode_ordinary(w) if only_latin(w) else tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        return [struct.pack(f"<{len(own)}I", *own) for own in ids]

    return WordCache(encode, {text: struct.pack("<I", key) for text, key in special.items()})


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenise whole texts and cut them, numbering pieces of equal length within each task."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = struct.pack("<I", end_id)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, places = _encoder(shared.value), TaskContext.get().partitionId(), Counter()
        for doc_ids, texts in text_blocks(batches):
            rows = []
            for doc_id, words in zip(doc_ids, encoder.look_up(texts), strict=True):
                ids = b"".join(words) + end
                total = len(ids) // 4
                whole = total - total % capacity
                for a, b in zip(bounds := [*range(0, whole + 1, capacity), total - total % GRAIN, total], bounds[1:], strict=False):
                    if a < b:
                        rows.append((doc_id, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), total, task, places[b - a]))
                        places[b - a] += 1
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [field.split()[0] for field in _PIECE.split(", ")]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The most valuable set of sizes that fits, by dynamic programming over the room used."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if fits:
            gain = value[room - sizes[:fits]] + prices[:fits]
            if gain[k := int(gain.argmax())] > value[room] + 1e-12:
                value[room], last[room] = gain[k], k
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern, value[capacity]


def plan_patterns(histogram: dict[int, int], capacity: int, rounds: int = 400) -> list[tuple[int, dict[int, int]]]:
    """(how many sequences, {length: pieces in each}) such that every piece of the histogram has a place.

    Ends when no pattern can save a thousandth of the sequences, or after ``rounds``
    patterns; stopping early costs padding only.
    """
    sizes = np.array(sorted(histogram), int)
    left = np.array([histogram[s] for s in sizes], int)
    plan = []
    if len(sizes):
        basis = np.diag(capacity // sizes).astype(float)
        for _ in range(rounds):
            uses = np.linalg.solve(basis, left)
            pattern, value = _best_pattern(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
            if value <= 1 + 1e-9 or uses.sum() * (1 - 1 / value) < max(0.5, uses.sum() / 1000):
                break
            change = np.linalg.solve(basis, pattern)
            ratio = np.divide(uses, change, out=np.full(len(sizes), np.inf), where=change > 1e-9)
            basis[:, ratio.argmin()] = pattern
        for count, pattern in zip(np.floor(np.linalg.solve(basis, left) + 1e-9).astype(int), basis.T.astype(int), strict=True):
            count = min([count, *(left[pattern > 0] // pattern[pattern > 0])])
            if count > 0:
                plan.append((int(count), pattern))
                left = left - count * pattern
    while left.any():
        pattern, room = np.zeros(len(sizes), int), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        plan.append((1, pattern))
        left = left - pattern
    return [(count, {int(s): int(n) for s, n in zip(sizes, pattern, strict=True) if n}) for count, pattern in plan]


def place_pieces(pieces: DataFrame, plan: list[tuple[int, dict[int, int]]]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces numbered by ``rank`` within their length."""
    slots: dict[int, list[tuple[int, int, int, int]]] = {}  # length: (first rank, pieces a sequence, first sequence, offset)
    filled, sequence = Counter(), 0
    for count, pattern in plan:
        offset = 0
        for length, n in pattern.items():
            slots.setdefault(length, []).append((filled[length], n, sequence, offset))
            filled[length] += count * n
            offset += length * n
        sequence += count
    tables = {length: np.array(rows, np.int64) for length, rows in slots.items()}
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            ids, offsets = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for size in np.unique(length):
                own, table = length == size, tables[size]
                row = table[np.searchsorted(table[:, 0], rank[own], "right") - 1]
                turn, slot = np.divmod(rank[own] - row[:, 0], row[:, 1])
                ids[own], offsets[own] = row[:, 2] + turn, row[:, 3] + slot * size
            yield pa.record_batch([*(batch.column(x) for x in names), pa.array(ids), pa.array(offsets)], [*names, "sequence_id", "offset"])

    return pieces.select(*names, "rank").mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it starts there and where it lies in which sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``; the
    checksum is that of the piece's ids as little-endian 32-bit integers.
    """
    if capacity % GRAIN:
        raise ValueError(f"the capacity must be a multiple of {GRAIN}, not {capacity}")
    pieces = stored(cut_pieces(docs, vocabulary, capacity, end_id))
    of_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    plan = plan_patterns({r["length"]: r["n"] for r in of_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = of_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(firsts, ["length", "task"]).withColumn("rank", F.col("first") + F.col("place"))
    return place_pieces(ranked.withColumn("length", F.col("length").cast("long")), plan)


def pack_at(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` in sequences of 2048 tokens of the 50k byte-level vocabulary."""
    return pack(read_table(spark, folder, "documents"), read_vocabulary())
