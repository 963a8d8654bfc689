"""Made-up documents for the tests of corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = {
    "en": "the of and to in is that with for shore wheel stone bright water under letter morning window through".split(),
    "de": "der die und das nicht ein mit auf schöne straße über gebäude fenster wasser unter morgen zwischen durch".split(),
    "fr": "le la et les des une dans être très château fenêtre eau sous matin lettre travers après déjà".split(),
}
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60, lang: str = "en") -> str:
    chance = random.Random(f"{lang}{seed}")
    return " ".join(chance.choice(WORDS[lang]) for _ in range(words)) + "."


def documents(spark: SparkSession, texts: dict[int | None, str | None] | list[tuple], lang: str | None = None) -> DataFrame:
    """A table like ``documents`` from ids and texts; a list may repeat ids."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(k, t, lang, "made up", len(t or "")) for k, t in rows], DOCS)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts, a missing id, and a repeated row."""
    return [(1, None), (2, ""), (3, " \n\t\n "), (4, "x" * 300_000), (5, prose(5) + "\n" + "é" * 50), (None, prose(6)), (7, prose(7)), (7, prose(7)), (8, "🙂 ☂ 12")]
