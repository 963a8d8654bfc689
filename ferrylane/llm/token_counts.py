"""Token counts of a byte-level BPE vocabulary, merged in numpy for many words at once.

The words of a batch lie behind one another in one flat array of symbols. In each
round every word finds its pair of neighbours with the lowest merge rank and merges
all places where that pair stands, all words at the same time. A word without a
pair to merge leaves the array, and the symbols it has left are its tokens. Words
recur, so each task keeps the counts of those it has seen.

Counts are those of the ``tokenizers`` library for the same vocabulary file without
added tokens: special strings inside a text count as one token. A null text counts
as empty and has no tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ferrylane.llm.text import text_blocks
from ferrylane.llm.words import WordCache, byte_characters, is_latin, read_vocabulary, special_strings
from ferrylane.session import read_table

NO_RANK = np.iinfo(np.int32).max


class PairMerger:
    """The merge table of a BPE vocabulary as sorted arrays."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        ids = model["vocab"]
        self.size = len(ids) + 1
        left, right = (np.array([ids[pair[k]] for pair in model["merges"]], np.int64) for k in (0, 1))
        merged = np.array([ids[a + b] for a, b in model["merges"]], np.int32)
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys = (left * self.size + right)[order]
        self.ranks = order.astype(np.int32)
        self.merged = merged[order]
        self.symbol = np.array([ids[char] for char in byte_characters()], np.int32)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each word keeps; no word is empty."""
        left = np.zeros(len(words), np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = self.symbol[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        while len(ids):
            first = np.concatenate(([True], word[1:] != word[:-1]))
            starts = np.flatnonzero(first)
            pairs = ids[:-1] * np.int64(self.size) + ids[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & ~first[1:]
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            merge = (rank == lowest) & (rank != NO_RANK)
            if (merge[1:] & merge[:-1]).any():  # in a run like "aaa" pairs overlap: every other one merges
                place = np.arange(len(merge))
                run = np.maximum.accumulate(np.where(merge, 0, place + 1))
                merge &= (place - run) % 2 == 0
            where = np.flatnonzero(merge)
            ids[where] = self.merged[at[where]]
            stays = np.ones(len(ids), bool)
            stays[where + 1] = False
            done = lowest == NO_RANK
            left += np.bincount(word[done], minlength=len(words))
            stays &= ~done
            ids, word = ids[stays], word[stays]
        return left


@lru_cache(1)
def _counter(vocabulary: str) -> WordCache:
    """One cache for each Python worker and vocabulary."""
    merger, tokenizer = PairMerger(vocabulary), Tokenizer.from_str(vocabulary)
    split = tokenizer.pre_tokenizer.pre_tokenize_str

    def pieces(word: str) -> list[bytes]:
        if is_latin(word):
            return [word.encode()] if word[-1] not in ".," else [word[:-1].encode(), word[-1].encode()]
        return [word[a:b].encode() for _, (a, b) in split(word)]

    def count(words: list[str]) -> list[int]:
        parts = list(map(pieces, words))
        counts = merger.counts([piece for own in parts for piece in own])
        ends = np.cumsum([len(own) for own in parts])
        sums = np.concatenate(([0], np.cumsum(counts)))
        return np.diff(sums[ends], prepend=0).tolist()

    return WordCache(count, dict.fromkeys(special_strings(vocabulary), 1))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file with a byte-level BPE
    model. ``over_limit`` marks texts of more than ``limit`` tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = _counter(shared.value)
        for ids, texts in text_blocks(batches):
            tokens = [sum(counts) for counts in cache.look_up(texts)]
            sizes = [len(text.encode()) for text in texts]
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(tokens, pa.int64())})

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of ``folder`` for the 50k byte-level vocabulary."""
    return token_counts(read_table(spark, folder, "documents"), read_vocabulary())
