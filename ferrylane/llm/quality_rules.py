"""Text quality by a sparse ensemble of rules.

Each text is described by a few statistics. Shallow trees learn to tell good texts
from bad ones by them, and every path of a tree from its root becomes a rule, a
conjunction of comparisons. A logistic regression with a lasso penalty gives each
rule a weight, most of them zero. The rules that are left are compiled into one
Spark column expression, so scoring needs no model object and no Python.

Repeated rows get equal scores. A null text counts as empty, and an empty one has
all statistics zero. Null labels teach nothing. Where the labels hold one class or
none, the score is the share of good labels, smoothed towards a half.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.llm.text import stored, text_blocks
from ferrylane.session import read_table

STATISTICS = (
    "log_bytes", "word_length", "longest_word", "upper_share", "digit_share", "stop_share", "mark_share", "symbol_share",
    "space_share", "wide_share", "distinct_words", "commonest_word", "repeated_neighbours", "distinct_lines", "line_length",
)
Rule = tuple[tuple[int, bool, float], ...]  # (statistic, whether it must be at most the bound, bound)


def _byte_classes() -> np.ndarray:
    kinds = np.zeros(256, np.int64)
    for kind, chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", b" \t\n\x0b\f\r", bytes(range(128, 256))), 1):
        kinds[list(chars)] = kind
    return kinds


_KINDS = _byte_classes()


def describe(text: str) -> list[float]:
    """The values of ``STATISTICS`` for one text."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    if not words:
        return [0.0] * len(STATISTICS)
    _, upper, digit, stop, mark, symbol, space, wide = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=8) / len(data)
    counts, size = Counter(words), len(words)
    return [
        math.log1p(len(data)), sum(map(len, words)) / size, float(max(map(len, counts))), upper, digit, stop, mark, symbol,
        space, wide, len(counts) / size, max(counts.values()) / size, sum(map(bytes.__eq__, words, words[1:])) / size,
        len(set(lines)) / len(lines), math.log1p(len(data) / len(lines)),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and one column for each of ``STATISTICS``, over whole texts."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_blocks(batches):
            columns = np.array([describe(text) for text in texts], float).T
            yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, columns)], ["doc_id", *STATISTICS])

    schema = "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, schema)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """The probability of a good text, from the columns ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule_column(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def rule_column(rule: Rule) -> Column:
    holds = F.lit(True)
    for statistic, at_most, bound in rule:
        value = F.col(STATISTICS[statistic])
        holds = holds & (value <= bound if at_most else value > bound)
    return holds


def tree_rules(description: str) -> set[Rule]:
    """All paths from the root of a tree, given as Spark ML's ``toDebugString`` prints it."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = path[: len(found[1]) - 2] + [(int(found[2]), found[3] == "<=", float(found[4]))]
            rules.add(tuple(sorted(path)))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleEnsemble:
    """Learn from ``STATISTICS`` and a column ``label`` of 0 and 1."""
    labelled = labelled.where(F.col("label").isin(0, 1)).select(*STATISTICS, F.col("label").cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        good, bad = counts.get(1.0, 0) + 1, counts.get(0.0, 0) + 1
        return RuleEnsemble(math.log(good / bad), ())
    table = labelled.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=7).fit(table)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    holds = table.select("label", array_to_vector(F.array(*[rule_column(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(holds)
    weights = lasso.coefficients.toArray()
    return RuleEnsemble(float(lasso.intercept), tuple((r, float(w)) for r, w in zip(rules, weights, strict=True) if w))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``. A fifth of the documents, chosen by the
    checksum of their id and marked ``held_out``, is kept out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    statistics = stored(text_statistics(docs)).withColumn("held_out", held_out)
    known = labels.select("doc_id", F.col("quality").alias("label"))
    ensemble = fit_rules(statistics.where(~F.col("held_out")).join(known, "doc_id"))
    scored = statistics.select("doc_id", "held_out", ensemble.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def score_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of ``folder``, learnt from its table ``labels``."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
