"""Finding credentials in texts: fixed rules, and a small character network for the rest.

The rules find assigned passwords and tokens, access keys and long hexadecimal
strings. Every other run of at least 12 characters, ordinary words among them, is a
candidate. A convolutional network reads it with the characters around it and
says how likely it is a secret. The network learns from labelled findings. A part of
them is kept aside to turn its output into a probability and to choose a threshold
that finds the required share of the secrets: the highest, or a lower one where nearly
all ordinary runs lie well below it.

Positions are code points and ends are exclusive. A null text counts as empty and has
no findings; repeated rows have equal ones. Without labelled findings of both kinds
there is no network, and the rules stand alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import text_blocks
from ferrylane.session import read_table

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
_KEYWORDS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)

BEFORE, INSIDE, AFTER = 16, 40, 8
WIDTH = BEFORE + INSIDE + AFTER
TAPS, FILTERS, SYMBOLS = 4, 16, 98  # printable ASCII, other characters, and the void beyond the text
_IN_RUN = np.array([bool(_RUN.fullmatch(chr(k + 30) * 12)) for k in range(SYMBOLS)])  # by the codes of _encode
Span = tuple[int, int, int]  # start, place in KINDS, end


def rule_spans(text: str) -> list[Span]:
    """What the rules find, each kind from left to right without overlaps."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if _KEYWORDS.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int]]:
    """All long runs; which of them are ordinary words is for the network to tell."""
    return [m.span() for m in _RUN.finditer(text)]


def windows(text: str, start: int, end: int) -> list[str]:
    """A candidate with its context; a long one takes several windows, side by side."""
    padded = "\0" * BEFORE + text[max(0, start - BEFORE) : end + AFTER] + "\0" * WIDTH
    at = min(start, BEFORE)
    return [padded[k : k + WIDTH] for k in range(at, at + end - start, INSIDE)]


def _encode(texts: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), WIDTH)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1)).astype(np.int64)


def _moved(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The candidates of ``codes``, each with the text around the candidate of ``places``."""
    runs, others = (np.logical_and.accumulate(_IN_RUN[x[:, BEFORE:]], axis=1) for x in (codes, places))
    after = np.arange(WIDTH - BEFORE) - runs.sum(1)[:, None]
    source = np.clip(BEFORE + others.sum(1)[:, None] + after, 0, WIDTH - 1)
    rest = np.where(after < AFTER, np.take_along_axis(places, source, 1), 0)
    return np.concatenate((places[:, :BEFORE], np.where(runs, codes[:, BEFORE:], rest)), 1)


@dataclass
class SecretModel:
    """One convolution, its strongest and mean responses, and a weighted sum of these."""

    taps: np.ndarray  # TAPS x SYMBOLS x FILTERS
    bias: np.ndarray
    weights: np.ndarray  # 2 * FILTERS and the intercept
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, codes: np.ndarray) -> np.ndarray:
        steps = WIDTH - TAPS + 1
        return np.maximum(0, sum(self.taps[j][codes[:, j : j + steps]] for j in range(TAPS)) + self.bias)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        parts = []
        for at in range(0, len(codes), 2048):
            hidden = self.responses(codes[at : at + 2048])
            parts.append(np.concatenate((hidden.max(1), hidden.mean(1)), 1) @ self.weights[:-1] + self.weights[-1])
        return np.concatenate(parts) if parts else np.zeros(0)

    def probability(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -50, 50)))


def fit_network(texts: list[str], labels: np.ndarray, recall: float = 0.98, epochs: int = 8) -> SecretModel | None:
    """Learn from windows labelled 1 for secrets and 0 for others; every fourth is kept for calibration."""
    aside = np.arange(len(labels)) % 4 == 3
    if min(np.bincount(labels[aside], minlength=2)) == 0 or min(np.bincount(labels[~aside], minlength=2)) == 0:
        return None
    random, codes = np.random.default_rng(7), _encode(texts)
    model = SecretModel(random.normal(0, 0.1, (TAPS, SYMBOLS, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.1, 2 * FILTERS + 1))
    parameters = [model.taps, model.bias, model.weights]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    x, y = codes[~aside], labels[~aside]
    ordinary = x[y == 0]
    balance = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    turn, steps = 0, WIDTH - TAPS + 1
    for _ in range(epochs):
        order = random.permutation(len(y))
        for own in np.array_split(order, max(1, len(y) // 128)):
            # half of the windows get the text around some ordinary run, so that a secret is known without its keyword
            seen = x[own].copy()
            moved = random.random(len(own)) < 0.5
            seen[moved] = _moved(seen[moved], random.choice(ordinary, moved.sum()))
            hidden = model.responses(seen)
            top = hidden.argmax(1)
            pooled = np.concatenate((hidden.max(1), hidden.mean(1)), 1)
            error = (1 / (1 + np.exp(-(pooled @ model.weights[:-1] + model.weights[-1]))) - y[own]) * balance[own] / len(own)
            back = np.repeat((error[:, None] * model.weights[FILTERS:-1] / steps)[:, None, :], steps, 1)
            rows = np.arange(len(own))[:, None]
            back[rows, top, np.arange(FILTERS)] += error[:, None] * model.weights[:FILTERS]
            back *= hidden > 0
            flat = back.reshape(-1, FILTERS)
            taps = np.stack([np.eye(SYMBOLS)[seen[:, j : j + steps].ravel()].T @ flat for j in range(TAPS)])
            slopes = [taps, flat.sum(0), np.append(pooled.T @ error, error.sum())]
            turn += 1
            for p, slope, (mean, square) in zip(parameters, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                p -= 0.01 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    alone = _moved(codes[aside], random.choice(ordinary, aside.sum()))
    raw, truth = model.raw(np.concatenate((codes[aside], alone))), np.tile(labels[aside], 2)
    for _ in range(500):  # a logistic curve from the raw output to a probability
        miss = model.probability(raw) - truth
        model.slope -= 0.05 * float((miss * raw).mean())
        model.shift -= 0.05 * float(miss.mean())
    # the recall has to be reached both where the secrets stand and in ordinary text
    secrets = np.sort(raw[truth == 1].reshape(2, -1), axis=1)
    reached = secrets[:, int((1 - recall) * secrets.shape[1])].min()
    # if ordinary runs leave a gap below that, its upper half is for secrets unlike those labelled
    middle = (reached + np.quantile(raw[truth == 0], 0.9995)) / 2
    model.threshold = float(model.probability(min(reached, middle)))
    return model


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``window`` and ``label`` of all candidates; those that the rules find are the secrets."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_blocks(batches):
            rows = []
            for text in texts:
                known = rule_spans(text)
                rows += [(w, int(_overlaps(known, a, b))) for a, b in candidates(text) for w in windows(text, a, b)]
            yield pa.record_batch({"window": pa.array([r[0] for r in rows], pa.string()), "label": pa.array([r[1] for r in rows], pa.int32())})

    return docs.select(F.lit(0), "text").mapInArrow(collect, "window string, label int")


def train(findings: DataFrame, most: int = 3000, recall: float = 0.98) -> SecretModel | None:
    """Learn from up to ``most`` distinct findings of each label, chosen by hash."""
    order = F.xxhash64("window")
    kept = [findings.where(F.col("label") == k).select("window", "label").distinct().orderBy(order, "window").limit(most) for k in (0, 1)]
    table = kept[0].union(kept[1]).toPandas()
    table = table.sort_values("window").sample(frac=1, random_state=7)
    return fit_network(table["window"].tolist(), table["label"].to_numpy(int), recall)


def _overlaps(spans: list[Span], start: int, end: int) -> bool:
    return any(a < end and start < b for a, _, b in spans)


def find_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind, start, end`` in the order of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for ids, texts in text_blocks(batches):
            spans = [rule_spans(text) for text in texts]
            if model:
                rest = [(n, a, b) for n, text in enumerate(texts) for a, b in candidates(text) if not _overlaps(spans[n], a, b)]
                views = [windows(texts[n], a, b) for n, a, b in rest]
                if rest:
                    scores = model.probability(model.raw(_encode([w for own in views for w in own])))
                    firsts = np.cumsum([0] + [len(own) for own in views[:-1]])
                    for (n, a, b), score in zip(rest, np.maximum.reduceat(scores, firsts), strict=True):
                        if score >= model.threshold:
                            spans[n].append((a, 3, b))
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(own)] for own in spans]
            yield pa.record_batch({"doc_id": pa.array(ids, pa.int64()), "spans": pa.array(found, pa.list_(span))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(docs: DataFrame, training_docs: int = 20_000) -> DataFrame:
    """Counts by rule, a digest of the rules' spans, and all spans as text, for each row of ``docs``.

    The network learns from the findings in about ``training_docs`` documents, chosen by hash.
    """
    share = F.lit(training_docs / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    found = find_secrets(docs, train(labelled_findings(sample)))
    counts = [_count(kind) for kind in KINDS[:3]]
    by_rule = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *counts, F.sha2(_written(by_rule), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))


def secret_report_at(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`secret_report` over all documents of ``folder``."""
    return secret_report(read_table(spark, folder, "documents"))
