"""Toxic texts and their offending sentences, by multiple-instance learning.

Labels say which documents are toxic, not where. A document is therefore a bag of
sentences: it is toxic when at least one of them is. A logistic model gives each
sentence a probability, and noisy-or joins them: a document is clean only if every
sentence is. The model is fitted to the labels of the documents through that formula,
and afterwards points at the sentences that made a document toxic.

A sentence is judged by its cues, which are its words and the beginnings that words
share, so that other endings of a known insult count too. Cues are those that toxic
documents hold several times as often as clean ones. A sentence without any is clean.
Texts without full stops or line breaks are cut every ``PIECE`` words.

Repeated rows get equal scores; copies of a text teach once. A null, empty or wordless
text scores 0. Null labels teach nothing, and where the labels hold one class or none
there are no cues, so that every text scores 0.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import stored, text_blocks
from ferrylane.session import read_table

#: Most words of one sentence.
PIECE = 40
_WORD = re.compile(r"[^\W\d_]+")
_WORD_OR_END = re.compile(r"[^\W\d_]+|[.!?\n]")
SENTENCES = "array<struct<start: int, end: int, score: double>>"


def cues_of(word: str) -> list[str]:
    """A lower-case word itself, and its proper beginnings of 4 to 9 letters, marked by a hyphen."""
    return [word, *(word[:k] + "-" for k in range(4, min(len(word), 10)))]


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-case words of each sentence that has a word."""
    words, start, end, size = set(), 0, 0, 0
    for found in _WORD_OR_END.finditer(text):
        stop = found[0] in ".!?\n"
        if words and (stop or size == PIECE):
            yield start, end, words
            words, size = set(), 0
        if not stop:
            start = start if words else found.start()
            end, size = found.end(), size + 1
            words.add(found[0].lower())
    if words:
        yield start, end, words


@dataclass
class ToxicityModel:
    """``weights`` of the cues and the ``bias`` of a sentence that has some."""

    weights: dict[str, float]
    bias: float = 0.0
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_weight(self, word: str) -> float:
        if word not in self.known:
            if len(self.known) > 1_000_000:
                self.known.clear()
            self.known[word] = sum(self.weights.get(cue, 0.0) for cue in cues_of(word))
        return self.known[word]

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's probability of being toxic, and start, end and probability of each sentence that has cues."""
        if not any(self.word_weight(w) for w in set(_WORD.findall(text.lower()))):
            return 0.0, []
        found, clean = [], 0.0
        for start, end, words in sentences(text):
            if weights := [x for w in words if (x := self.word_weight(w))]:
                odds = math.exp(min(50.0, self.bias + math.fsum(weights)))
                found.append((start, end, odds / (1 + odds)))
                clean -= math.log1p(odds)
        return -math.expm1(clean), found


def _count_cues(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each cue occurs."""
    counts = {0: Counter(), 1: Counter()}
    for labels, texts in text_blocks(batches):
        for label, text in zip(labels, texts, strict=True):
            counts[label].update({cue for word in set(_WORD.findall(text.lower())) for cue in cues_of(word)})
    for label, own in counts.items():
        yield pa.record_batch({"cue": pa.array(own.keys(), pa.string()), "label": pa.array([label] * len(own), pa.int64()), "n": pa.array(own.values(), pa.int64())})


def find_cues(sample: DataFrame, texts: dict[int, int], min_docs: int, lift: float, most: int) -> list[str]:
    """The ``most`` frequent cues that are ``lift`` times as common in toxic texts as in clean ones."""
    counted = sample.select("label", "text").mapInArrow(_count_cues, "cue string, label long, n long")
    toxic, clean = F.sum(F.col("n") * F.col("label")), F.sum(F.col("n") * (1 - F.col("label")))
    totals = counted.groupBy("cue").agg(toxic.alias("toxic"), clean.alias("clean"))
    telling = totals.where((F.col("toxic") >= min_docs) & (F.col("toxic") / texts[1] >= lift * (F.col("clean") + 1) / texts[0]))
    return [r["cue"] for r in telling.orderBy(F.desc("toxic"), "cue").limit(most).collect()]


def fit_noisy_or(bags: list[list[list[int]]], labels: np.ndarray, importance: np.ndarray, cues: int, penalty: float = 1e-5, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights of ``cues`` and a bias that fit the labels of bags of sentences, each a list of cue numbers.

    Gradient descent with adaptive steps on the noisy-or likelihood. Labels may err, so
    a bag is believed to be toxic with a probability of 0.01 at least.
    """
    sizes = [len(bag) for bag in bags]
    bag_of = np.repeat(np.arange(len(bags)), sizes)
    cue = np.array([c for bag in bags for own in bag for c in own], np.int64)
    sentence_of = np.repeat(np.arange(len(bag_of)), [len(own) for bag in bags for own in bag])
    values, slope_mean, slope_square = np.append(np.zeros(cues), -1.0), np.zeros(cues + 1), np.zeros(cues + 1)
    share = importance / importance.sum()
    for step in range(1, steps + 1):
        score = values[-1] + np.bincount(sentence_of, values[cue], len(bag_of))
        softplus = np.logaddexp(0, score)
        clean = np.exp(-np.bincount(bag_of, softplus, len(bags)))
        pull = np.where(labels == 1, -clean / np.maximum(1 - clean, 0.01), 1.0) * share
        by_sentence = pull[bag_of] * np.exp(score - softplus)
        slope = np.append(np.bincount(cue, by_sentence[sentence_of], cues), by_sentence.sum()) + penalty * values
        slope_mean = 0.9 * slope_mean + 0.1 * slope
        slope_square = 0.99 * slope_square + 0.01 * slope**2
        values -= 0.1 * (slope_mean / (1 - 0.9**step)) / (np.sqrt(slope_square / (1 - 0.99**step)) + 1e-8)
    return values[:-1], float(values[-1])


def train(docs: DataFrame, labels: DataFrame, docs_per_class: int = 10_000, min_docs: int = 4, lift: float = 4.0, most_cues: int = 20_000) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the column ``label`` of ``labels``, 1 for toxic and 0 for clean.

    From each class about ``docs_per_class`` documents are read, chosen by hash; a
    smaller class is read whole. The ids chosen are so few that they are sent to the texts.
    """
    known = labels.where(F.col("label").isin(0, 1)).select("doc_id", F.col("label").cast("long").alias("label")).distinct()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({})
    share = F.when(F.col("label") == 1, docs_per_class / sizes[1]).otherwise(docs_per_class / sizes[0])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text").distinct())
    texts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    cues = find_cues(sample, texts, min_docs, lift, most_cues) if all(texts.values()) else []
    if not cues:
        return ToxicityModel({})
    number = {cue: k for k, cue in enumerate(cues)}

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, own in text_blocks(batches):
            found = [[sorted({number[c] for w in words for c in cues_of(w) if c in number}) for _, _, words in sentences(text)] for text in own]
            told = [[cues for cues in bag if cues] for bag in found]
            yield pa.record_batch({"label": labels, "bag": pa.array(told, pa.list_(pa.list_(pa.int32())))})

    table = sample.select("label", "text").mapInArrow(bags, "label long, bag array<array<int>>").toArrow()
    labels = table.column("label").to_numpy()
    importance = np.where(labels == 1, sizes[1] / texts[1], sizes[0] / texts[0])
    weights, bias = fit_noisy_or(table.column("bag").to_pylist(), labels, importance, len(cues))
    return ToxicityModel({cue: float(w) for cue, w in zip(cues, weights, strict=True) if abs(w) > 1e-3}, bias)


def score_texts(docs: DataFrame, model: ToxicityModel, offending: float = 0.5) -> DataFrame:
    """``doc_id, score, sentences`` for each row of ``docs``.

    ``sentences`` holds the start, end and score of each sentence that scores at least
    ``offending``; both count code points, the end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            judged = [shared.value.judge(text) for text in texts]
            spans = [[{"start": a, "end": b, "score": p} for a, b, p in found if p >= offending] for _, found in judged]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "score": [score for score, _ in judged], "sentences": pa.array(spans, kind)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, f"doc_id long, score double, sentences {SENTENCES}")


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted, sentences`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``. A third of the documents, chosen by the
    checksum of their id and marked ``held_out``, is kept out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs, labels.where(~held_out).select("doc_id", F.col("toxic").alias("label")))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted, "sentences")


def score_toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents of ``folder``, learnt from its table ``labels``."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
