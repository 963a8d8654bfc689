"""Language identification by multinomial naive Bayes over character trigrams.

Letters are lower-cased and everything else becomes a space, so only words count.
Each trigram falls into one of ``buckets`` hash buckets. Training sums the
buckets' counts per language on the executors; the model is one matrix of log
probabilities, languages by buckets, whose size does not depend on the corpus.
Scoring gathers the matrix's columns for all trigrams of a batch and adds them up
per document.

Trigrams of one text overlap and repeat, so they are not as independent as the method
takes them to be, and scores of long texts would all be close to 1. The evidence of a
text is therefore scaled down to that of ``evidence`` trigrams at most.

A text that is null or has no letter gets the language ``und`` and the score 0.
Rows without a language teach nothing. With nothing to learn from, every text is
``und``, and none is dropped for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import text_blocks
from ferrylane.session import read_table

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    prior: np.ndarray
    log_probability: np.ndarray  # languages x (buckets + 1)
    evidence: float = 40


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _trigrams(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each trigram, the start of each text's trigrams, and whether a text has a letter."""
    joined = " " + "  ".join(texts) + "  "
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
    sizes = np.fromiter((len(t) + 2 for t in texts), np.int64, len(texts))
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    hashed = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - buckets.bit_length() + 1)
    has_letter = np.add.reduceat(codes[:-2] != 32, starts) > 0
    # a trigram of three spaces says nothing; it goes to a bucket of its own
    hashed[(codes[:-2] == 32) & (codes[1:-1] == 32)] = buckets
    return hashed, starts, has_letter


def train(docs: DataFrame, buckets: int = 1 << 15, docs_per_language: int = 20_000, evidence: float = 40) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``.

    From each language about ``docs_per_language`` documents are read, chosen by
    hash; a language with fewer is read whole. ``buckets`` is a power of two.
    """
    labelled = docs.where(F.col("lang").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros(0), np.zeros((0, buckets + 1)))
    languages = tuple(sorted(sizes))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, docs_per_language / sizes[k])])[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for langs, texts in text_blocks(batches):
            hashed, starts, _ = _trigrams(texts, buckets)
            ends = np.append(starts[1:], len(hashed))
            for lang in set(langs):
                own = np.concatenate([hashed[a:b] for a, b, x in zip(starts, ends, langs, strict=True) if x == lang])
                counts[lang] = counts.get(lang, 0) + np.bincount(own, minlength=buckets + 1)
        for lang, n in counts.items():
            full = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(full), pa.string()), "bucket": full.astype(np.int32), "n": n[full].astype(np.int64)})

    found = chosen.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    sums = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(languages), buckets + 1))
    counts[sums["lang"].map(languages.index).to_numpy(int), sums["bucket"]] = sums["n"]
    counts[:, buckets] = 0
    logs = np.log((counts + 0.5) / (counts + 0.5).sum(1, keepdims=True))
    logs[:, buckets] = 0
    total = np.array([sizes[k] for k in languages], float)
    return LanguageModel(languages, np.log(total / total.sum()), logs, evidence)


def judge(model: LanguageModel, texts: list[str]) -> tuple[list[str], np.ndarray]:
    """The language of each text and its posterior probability."""
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    buckets = model.log_probability.shape[1] - 1
    hashed, starts, has_letter = _trigrams(texts, buckets)
    sums = np.stack([np.add.reduceat(row[hashed], starts) for row in model.log_probability], 1)
    used = np.maximum(1, np.add.reduceat(hashed != buckets, starts, dtype=np.int64))
    sums = sums * np.minimum(1, model.evidence / used)[:, None] + model.prior
    odds = np.exp(sums - sums.max(1, keepdims=True))
    langs = [model.languages[k] if ok else UNKNOWN for k, ok in zip(odds.argmax(1), has_letter, strict=True)]
    return langs, np.where(has_letter, 1 / odds.sum(1), 0.0)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row; the score is the language's posterior probability."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            langs, scores = judge(shared.value, texts)
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "lang_pred": langs, "score": scores})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def drop_unknown(docs: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is known with a probability of at least ``least``.

    A model that has learnt no language can't tell, and all rows stay.
    """
    if not model.languages:
        return docs
    shared, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbered = pa.record_batch([pa.array(range(len(batch))), batch.column(column)], ["row", "text"])
            kept = []
            for rows, texts in text_blocks([numbered]):
                langs, scores = judge(shared.value, texts)
                kept += [row for row, lang, score in zip(rows, langs, scores, strict=True) if lang != UNKNOWN and score >= least]
            yield batch.take(pa.array(kept, pa.int64()))

    return docs.mapInArrow(keep, docs.schema)


def predict_held_out(docs: DataFrame) -> DataFrame:
    """Predict every document's language with a model that has not seen a quarter of them.

    ``held_out`` marks the documents kept out of training, chosen by the checksum
    of their id; accuracy is measured on those.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    return predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def predict_held_out_at(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`predict_held_out` over all documents of ``folder``."""
    return predict_held_out(read_table(spark, folder, "documents"))
