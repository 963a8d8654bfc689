"""The corpus pipeline: what each stage keeps, and that no text is lost on the way."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.corpus import DOCS, WORDS, documents, odd_texts, prose

LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Sixty texts in three languages, an exact copy and a near copy of each of the first ten, and some without letters."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, prose(k, 900, lang), lang, "made up", 0) for k, lang in enumerate(sorted(WORDS) * 20)]
    rows += [(100 + k, rows[k][1].encode().upper().decode(), None, "copies", 0) for k in range(10)]
    rows += [(200 + k, rows[k][1] + " end", None, "near copies", 0) for k in range(10)]
    rows += [(300 + k, "123 " * k, None, "numbers", 0) for k in range(5)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(60)], LABELS).write.parquet(f"{path}/labels.parquet")
    return path


def kept_ids(spark, folder, docs) -> list[set]:
    """The ids that each stage but the last keeps, and those of the packed pieces."""
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    return kept


def test_what_each_stage_keeps(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    language, exact, near, mixed, packed = kept_ids(spark, folder, docs)
    originals = set(range(60))
    assert language == originals | set(range(100, 110)) | set(range(200, 210))
    assert exact == language - set(range(10))  # the copy with the larger id stays
    assert len(near) == 60 and {k % 100 for k in near} == originals  # one of each group
    assert mixed == near  # nothing is poor or toxic
    assert packed == mixed
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == packed


def test_without_languages_all_texts_stay(spark, folder):
    docs = documents(spark, {k: prose(k, 80) for k in range(30)})
    assert [len(ids) for ids in kept_ids(spark, folder, docs)] == [30] * 5


def test_odd_rows(spark, folder):
    docs = documents(spark, odd_texts(), "en")
    language, *_, packed = kept_ids(spark, folder, docs)
    assert {5, 7} <= packed <= language
    assert kept_ids(spark, folder, docs.limit(0)) == [set()] * 5
