"""Applying differences to a target: what is reported, what is written, and failed runs."""

from __future__ import annotations

import pytest

from ferrylane.operators import partitions
from ferrylane.operators.writes import write_table
from ferrylane.plans.sync import latest_rows, sync_target
from ferrylane.session import scratch_database

SCHEMA = "k long, v string, p string"
HELD = [(1, "same", "a"), (2, "old", "a"), (3, "twice", "b"), (3, "twice", "b"), (4, "moves", "b"), (5, "gone", "c"), (6, None, "d"), (None, "no key", "e"), (8, "stays", "f"), (9, "gone", None)]
WANTED = [(1, "same", "a"), (2, "Old", "a"), (3, "twice", "b"), (4, "moves", "g"), (6, None, "d"), (7, "new", None), (8, "stays", "f")]
CHANGES = [(None, "delete", None, None), (2, "update", "Old", "a"), (3, "update", "twice", "b"), (4, "update", "moves", "g"), (5, "delete", None, None), (7, "insert", "new", None), (9, "delete", None, None)]


@pytest.fixture
def target(spark):
    table = f"{scratch_database(spark, 'sync')}.t"
    write_table(spark.createDataFrame(HELD, SCHEMA), table, "overwrite", ["p"])
    return table


def held(df):
    return sorted(map(tuple, df.collect()), key=str)


def files(spark, table):
    return {r[0]: r[1] for r in spark.table(table).selectExpr("p", "_metadata.file_path").distinct().collect()}


def test_only_differences_are_reported_and_written(spark, target):
    source, before = spark.createDataFrame(WANTED, SCHEMA), files(spark, target)
    assert held(sync_target(source, target, "k")) == sorted(CHANGES, key=str)
    assert held(spark.table(target)) == sorted(WANTED, key=str)
    after = files(spark, target)
    assert {p for p in after if before.get(p) == after[p]} == {"d", "f"}
    assert sync_target(source, target, "k").count() == 0
    assert files(spark, target) == after


def test_a_failed_run_is_completed_or_repeated(spark, target, monkeypatch):
    source = spark.createDataFrame(WANTED, SCHEMA)

    def fail(*_):
        raise RuntimeError("stopped")

    for step in ("set_table_property", "_switch"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(partitions, step, fail)
            sync_target(source, target, "k")
        assert held(spark.table(target)) == sorted(HELD, key=str)
    sync_target(source, target, "k")
    assert held(spark.table(target)) == sorted(WANTED, key=str)


def test_an_empty_source_empties_the_target(spark, target):
    changes = sync_target(spark.createDataFrame([], SCHEMA), target, "k")
    assert {r["action"] for r in changes.collect()} == {"delete"} and changes.count() == 9
    assert spark.table(target).count() == 0


def test_latest_rows_put_nulls_last(spark):
    rows = [(1, "x", 5, None), (1, "y", 5, 2), (1, "z", None, 9), (2, "only", None, None)]
    df = spark.createDataFrame(rows, "k int, v string, at int, n int")
    assert held(latest_rows(df, "k", ["at", "n"])) == [(1, "y", 5, 2), (2, "only", None, None)]
