"""Mixing a corpus so that its domains have given shares of the tokens.

A document belongs to every domain to some degree. A classifier that learns from a
table of labelled documents gives each one the probabilities of its domains. Each
document then gets a rate, how often it is to occur in the mix. A domain's expected
tokens are the sum of rate, tokens and probability over all documents; the rates are
fitted so that they come closest to the targets.

The fit is a projected gradient descent on least squares. A step moves a document's
rate by its probabilities times one number for each domain, then back into the
allowed range. Only these numbers leave the executors, so a step is one aggregation
over the scored documents, however many there are.

Tokens are words between white space. A null text counts as empty; it has no tokens,
and its rate is fitted like any other. Repeated rows get equal rates. Rows without a
label teach nothing. Without any labels all rates are 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.quality_rules import STATISTICS, describe
from ferrylane.llm.text import stored, text_blocks
from ferrylane.session import read_table

BUCKETS = 1 << 15
#: Mostly clean text, with a little of the rest so that a model knows it.
TARGETS = {"clean": 0.97, "poor": 0.02, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from the marks ``quality`` and ``toxic``."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where(F.col("domain").isNotNull())


def _features(text: str, known: dict[bytes, int]) -> tuple[int, np.ndarray, list[float]]:
    """Number of words, buckets of its distinct words, and the text's statistics."""
    words = text.lower().encode().split()
    distinct = set(words)
    for word in distinct:
        if word not in known:
            known[word] = zlib.crc32(word.strip(b".,;:!?")) % BUCKETS
    return len(words), np.unique(np.fromiter(map(known.__getitem__, distinct), np.int64, len(distinct))), describe(text)


@dataclass
class DomainModel:
    domains: tuple[str, ...]
    words: np.ndarray  # BUCKETS x domains
    statistics: np.ndarray  # (STATISTICS and an intercept) x domains
    centre: np.ndarray
    spread: np.ndarray

    def posteriors(self, buckets: list[np.ndarray], statistics: np.ndarray) -> np.ndarray:
        sums = np.stack([self.words[own].sum(0) for own in buckets])
        scores = sums + self.scaled(statistics) @ self.statistics
        odds = np.exp(scores - scores.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    def scaled(self, statistics: np.ndarray) -> np.ndarray:
        return np.append((statistics - self.centre) / self.spread, np.ones((len(statistics), 1)), 1)


def fit_domains(labelled: DataFrame, most: int = 10_000, epochs: int = 12) -> DomainModel | None:
    """A softmax regression of ``domain`` on the words and statistics of ``text``, from about ``most`` rows chosen by hash."""
    share = F.lit(most / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for domains, texts in text_blocks(batches):
            found = [_features(text, {}) for text in texts]
            yield pa.record_batch({"domain": pa.array(domains, pa.string()), "buckets": [x[1] for x in found], "statistics": [x[2] for x in found]})

    table = sample.select("domain", "text").mapInArrow(compute, "domain string, buckets array<long>, statistics array<double>").toPandas()
    if table.empty:
        return None
    domains = tuple(sorted(table["domain"].unique()))
    truth = (table["domain"].to_numpy()[:, None] == np.array(domains)).astype(float)
    buckets, statistics = table["buckets"].tolist(), np.stack(table["statistics"].to_numpy())
    model = DomainModel(domains, np.zeros((BUCKETS, len(domains))), np.zeros((len(STATISTICS) + 1, len(domains))), statistics.mean(0), statistics.std(0) + 1e-9)
    scaled, seen_words, seen_statistics = model.scaled(statistics), np.full_like(model.words, 1e-6), np.full_like(model.statistics, 1e-6)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for own in np.array_split(order.permutation(len(truth)), max(1, len(truth) // 200)):
            mine = [buckets[k] for k in own]
            error = (model.posteriors(mine, statistics[own]) - truth[own]) / len(own)
            spread = np.repeat(error, [len(x) for x in mine], 0)
            where = np.concatenate(mine).astype(np.int64)
            slope = np.stack([np.bincount(where, column, BUCKETS) for column in spread.T], 1)
            seen_words += slope**2
            model.words -= 0.05 * slope / np.sqrt(seen_words)
            slope = scaled[own].T @ error
            seen_statistics += slope**2
            model.statistics -= 0.1 * slope / np.sqrt(seen_statistics)
    return model


def score_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, tokens`` and ``domains``, the probabilities in the order of the model's domains."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for ids, texts in text_blocks(batches):
            if len(known) > 400_000:
                known.clear()
            found = [_features(text, known) for text in texts]
            chances = model.posteriors([x[1] for x in found], np.array([x[2] for x in found]))
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "tokens": pa.array([x[0] for x in found], pa.int64()), "domains": list(chances)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, tokens long, domains array<double>")


def _moved(rate: Column, step: np.ndarray, most: float) -> Column:
    move = sum((F.col("domains")[k] * float(x) for k, x in enumerate(step)), F.lit(0.0))
    return F.greatest(F.lit(0.0), F.least(F.lit(most), rate - move))


def fit_rates(scored: DataFrame, domains: tuple[str, ...], weights: Mapping[str, float], most: float = 1.0, steps: int = 25) -> Column:
    """The rate of a document, as an expression over ``tokens`` and ``domains``.

    ``weights`` are the domains' shares. The mix is as large as the domain with the
    highest share allows without repeats, and a little larger, so that this domain keeps
    all of its documents. Another domain with too little text for its share falls short
    of it: it takes no part in the fit and keeps its documents too. No rate exceeds
    ``most``. Ends when a step changes no domain by a thousandth of the mix.
    """
    size = range(len(domains))
    share = [F.col("domains")[k] for k in size]
    first = scored.agg(*[F.sum(F.col("tokens") * share[a] * share[b]) for a in size for b in size], *[F.sum(F.col("tokens") * share[a]) for a in size]).first()
    sums = np.array([x or 0.0 for x in first], float)
    together, there = sums[: -len(domains)].reshape(len(domains), -1), sums[-len(domains) :]
    wanted = np.array([weights.get(name, 0.0) for name in domains])
    if not there.sum() or not wanted.sum():
        return F.lit(1.0)
    main = wanted.argmax()
    target = 1.05 * wanted * there[main] / wanted[main]
    fitted = (there >= target) | (np.arange(len(domains)) == main)
    inverse = np.zeros_like(together)
    inverse[np.ix_(fitted, fitted)] = np.linalg.pinv(together[np.ix_(fitted, fitted)] + 1e-9 * there.sum() * np.eye(fitted.sum()))
    rate, now = F.lit(1.0), there
    for _ in range(steps):
        step = inverse @ (now - target)
        rate = _moved(rate, step, most)
        before, now = now, np.array(scored.agg(*[F.sum(F.col("tokens") * share[a] * rate) for a in size]).first(), float)
        if abs(now - before).max() < target.sum() / 1000:
            break
    return rate


def mixing_rates(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] = TARGETS) -> DataFrame:
    """``doc_id, tokens, domains, rate`` for each row of ``docs``; ``domains`` maps names to probabilities.

    ``labelled`` has ``doc_id`` and ``domain``, one of the keys of ``weights``.
    """
    model = fit_domains(docs.select("doc_id", "text").join(labelled, "doc_id"))
    if model is None:
        tokens = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"\s+"), lambda w: w != "")).cast("long")
        return docs.select("doc_id", tokens.alias("tokens"), F.create_map().cast("map<string,double>").alias("domains"), F.lit(1.0).alias("rate"))
    scored = stored(score_domains(docs, model))
    rate = fit_rates(scored, model.domains, weights)
    names = F.array(*map(F.lit, model.domains))
    return scored.select("doc_id", "tokens", F.map_from_arrays(names, F.col("domains")).alias("domains"), rate.alias("rate"))


def draw_mix(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs`` that the mix holds: each stays with its rate as probability, decided by a hash of its id.

    Rows without a ``doc_id`` stay.
    """
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    left_out = mixing_rates(docs, labelled, weights).where(chance >= F.col("rate")).select("doc_id")
    return docs.join(left_out, "doc_id", "left_anti")


def mixing_rates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for all documents of ``folder``, with domains learnt from its table ``labels``."""
    return mixing_rates(read_table(spark, folder, "documents"), label_domains(read_table(spark, folder, "labels")))
