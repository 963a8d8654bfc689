"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set when more than half of the text's word
shingles have it set in their hash. Documents whose fingerprints differ in a few
bits are linked, and links join into components.

Close fingerprints are found by the pigeonhole principle. The bits are cut into
``max_bits + spare`` blocks. Two fingerprints within ``max_bits`` differ in at most
that many blocks, so they agree on at least ``spare`` whole ones. Every choice of
``spare`` blocks makes a bucket key; close pairs meet in at least one bucket, where
their distance is checked. ``spare`` grows with the number of fingerprints, to keep
buckets of unrelated ones small.

A group of near copies fills a bucket with close fingerprints. Listing their pairs
would take the square of its size, so each bucket returns a spanning forest of its
links instead: as many rows as fingerprints. A large bucket is cut into cells that
hold two of its slices each; every pair of slices meets in one cell, so nothing is
lost and no task holds more than two slices.

A text without words has the fingerprint zero, linked like any other. Equal
fingerprints are one node, whatever the number of their documents. A row without a
``doc_id`` gets its component's id like any other but never names a component that
has another row; repeated rows are linked like copies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.components import connected_components
from ferrylane.llm.text import stored, text_blocks
from ferrylane.session import read_table

SEED = 42
#: Fingerprints in one slice of a large bucket.
SLICE = 1000
#: Unrelated fingerprints that a fingerprint may meet, over all its buckets.
CHANCE_MEETINGS = 4


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of one text: A-Z lower-cased, words between ASCII white space."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit integer."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "fingerprint": prints})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _bucket_keys(fingerprint: Column, max_bits: int, count: int) -> Column:
    """An array of one key per choice of blocks; ``count`` is the number of fingerprints."""
    for spare in range(1, 5):
        cuts = [64 * k // (max_bits + spare) for k in range(max_bits + spare + 1)]
        choices = list(combinations(range(max_bits + spare), spare))
        shared = sum(2.0 ** -sum(cuts[k + 1] - cuts[k] for k in choice) for choice in choices)
        if count * shared <= CHANCE_MEETINGS:
            break
    masks = [reduce(int.__or__, (((1 << (cuts[k + 1] - cuts[k])) - 1) << cuts[k] for k in choice)) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(n).alias("choice"), fingerprint.bitwiseAND(F.lit(m)).alias("bits")) for n, m in enumerate(signed)])


def _forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join whatever is within ``max_bits`` of each other, one fewer than members in each group."""
    left = np.arange(len(prints))
    a, b = [], []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):  # breadth first from one fingerprint, in steps of bounded size
            now, front = front[:256], front[256:]
            near = np.bitwise_count(prints[left][:, None] ^ prints[now][None, :]) <= max_bits
            hit = near.any(1)
            a.append(prints[left[hit]])
            b.append(prints[now[near[hit].argmax(1)]])
            front = np.concatenate((front, left[hit]))
            left = left[~hit]
    return (np.concatenate(a), np.concatenate(b)) if a else (prints[:0], prints[:0])


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other."""
    keys = F.explode(_bucket_keys(F.col("fingerprint"), max_bits, prints.count()))
    members = prints.select("fingerprint", keys.alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(sizes, "bucket"))

    pairs = shared.where(F.col("size") <= 16)
    other = pairs.select("bucket", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("b"))) <= max_bits
    few = pairs.join(other, (pairs["bucket"] == other["bucket"]) & (F.col("fingerprint") < F.col("b")) & near)

    slices = F.ceil(F.col("size") / SLICE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    cells = (
        shared.where(F.col("size") > 16)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), slices - 1)))
        .select("fingerprint", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def link(cell: pa.Table) -> pa.Table:
        a, b = _forest(np.unique(cell.column("fingerprint").to_numpy()), max_bits)
        return pa.table({"a": a, "b": b})

    many = cells.groupBy("bucket", "low", "high").applyInArrow(link, "a long, b long")
    return few.select(F.col("fingerprint").alias("a"), "b").union(many)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself included.
    """
    prints = stored(fingerprints(docs, shingle_words))
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    components = connected_components(close_links(nodes.select("fingerprint"), max_bits))
    joined = nodes.join(components, nodes["fingerprint"] == components["node"], "left")
    component = F.coalesce("component", "fingerprint")
    named = stored(joined.select("fingerprint", "first", component.alias("component")))
    # stored, the names are a plain table, and a join with them can split a large component
    names = stored(named.groupBy("component").agg(F.min("first").alias("component_id")))
    of_print = stored(named.join(names, "component").select("fingerprint", "component_id"))
    return prints.join(of_print, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their component, and all rows without a ``doc_id``."""
    copies = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all documents of ``folder``: four-word shingles, at most four different bits."""
    return near_duplicates(read_table(spark, folder, "documents"))
