"""Streams into partitioned targets: latest versions, repeated batches, and few files for each partition."""

from __future__ import annotations

import pytest

from ferrylane.operators.writes import create_empty_target
from ferrylane.plans import sync
from ferrylane.session import scratch_database, scratch_path
from ferrylane.streaming import streams

SCHEMA = "k long, v string, day string, at int"
FIRST = [(1, "a", "mon", 1), (1, "a", "mon", 1), (2, "b", "mon", 5), (3, None, None, 1), (5, "stays", "thu", 1)]
SECOND = [(1, "corrected", "tue", 2), (2, "late", "tue", 4), (3, "c", None, 1), (4, "new", "wed", None)]
LATEST = [(1, "corrected", "tue", 2), (2, "b", "mon", 5), (3, "c", None, 1), (4, "new", "wed", None), (5, "stays", "thu", 1)]


def held(df):
    return sorted(map(tuple, df.collect()))


def files(spark, table):
    return {tuple(r) for r in spark.table(table).selectExpr("day", "_metadata.file_path").distinct().collect()}


@pytest.fixture
def stream(spark):
    """Writes rows as a new file, and runs the stream into its target until it is drained."""
    folder, progress = scratch_path(spark, "arrivals"), scratch_path(spark, "progress")
    target = f"{scratch_database(spark, 'upserted')}.t"
    create_empty_target(spark.createDataFrame([], SCHEMA), target, ["day"])

    def run(name=None, rows=(), checkpoint=progress):
        if rows:
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")
        source = streams.file_stream(spark, f"{folder}/*", spark.createDataFrame([], SCHEMA).schema, max_files_per_trigger=1)
        streams.run_until_drained(streams.upsert_stream(source, target, checkpoint, "k", ["at"]))
        return target

    return run


def test_a_stream_keeps_the_latest_version(spark, stream):
    target = stream("1", FIRST)
    assert held(spark.table(target).select("k", "at")) == [(1, 1), (2, 5), (3, 1), (5, 1)]
    before = files(spark, target)
    stream("2", SECOND)
    assert held(spark.table(target).select("k", "v", "day", "at")) == LATEST
    assert {f for f in before if f[0] == "thu"} <= files(spark, target)  # no change, so not written again


def test_repeated_batches_change_nothing(spark, stream):
    stream("1", SECOND)
    target = stream("2", FIRST)
    before = files(spark, target)
    stream(checkpoint=scratch_path(spark, "forgotten"))
    assert held(spark.table(target).select("k", "v", "day", "at")) == LATEST
    assert files(spark, target) == before


def test_a_failed_batch_is_repeated(spark, stream, monkeypatch):
    target = stream("1", FIRST)

    def fail(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(sync, "insert_into", fail)
        stream("2", SECOND)
    stream()
    assert held(spark.table(target).select("k", "v", "day", "at")) == LATEST


def test_appended_batches_add_few_files_to_a_partition(spark):
    folder, target = scratch_path(spark, "arrivals"), scratch_path(spark, "appended")
    rows = spark.range(1000).selectExpr("id", "id % 3 AS day")
    rows.repartition(8).write.parquet(folder)
    source = streams.file_stream(spark, folder, rows.schema)
    streams.run_until_drained(streams.incremental_transfer(spark, source, target, scratch_path(spark, "p"), None, None, ["day"]))
    got = spark.read.parquet(target)
    assert held(got.select("id")) == [(i,) for i in range(1000)]
    assert got.selectExpr("_metadata.file_path").distinct().count() <= 3 * streams.WRITERS
