"""Replacing partitions: runs stopped at every step, odd partition values, and what is left on disk."""

from __future__ import annotations

import itertools

import pytest

from ferrylane.operators import partitions, writes
from ferrylane.session import scratch_database
from ferrylane.spec import SpecError

OLD = [(1, "a", 1), (2, "a", 1), (3, "b", 1), (4, "c", 2)]
NEW = [(10, "a", 1), (11, "b", 1), (12, "d", 3)]
AFTER = sorted([*NEW, (4, "c", 2)])
SCHEMA = "v long, p string, q int"


class Stopped(RuntimeError):
    """Stands for the end of the process."""


def held(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


def make_table(spark, rows=OLD):
    table = f"{scratch_database(spark, 'parts')}.t"
    writes.write_table(spark.createDataFrame(rows, SCHEMA), table, "overwrite", ["p", "q"])
    return table


def stop_at(monkeypatch, spark, step):
    """Let the catalog statement number ``step`` and all later ones fail; returns the statements that ran."""
    run, done = type(spark).sql, []

    def sql(session, text, *args, **kwargs):
        if text.startswith(("CREATE", "ALTER", "DROP")):
            if len(done) >= step:
                raise Stopped(text)
            done.append(text)
        return run(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    return done


@pytest.mark.parametrize("resume", ["finish", "append", "replace"])
def test_a_run_stopped_at_any_step_loses_no_row(spark, monkeypatch, resume):
    new = spark.createDataFrame(NEW, SCHEMA)
    for step in itertools.count():
        table = make_table(spark)
        stop_at(monkeypatch, spark, step)
        try:
            writes.insert_into(new, table, overwrite=True)
            stopped = False
        except Stopped:
            stopped = True
        monkeypatch.undo()
        spark.catalog.refreshTable(table)
        rows = held(spark, table)
        for p in "abcd":  # each partition is the old one or the new one
            own = [r for r in rows if r[1] == p]
            assert own in ([r for r in OLD if r[1] == p], [r for r in AFTER if r[1] == p])
        switching = rows != sorted(OLD)
        if resume == "finish":
            partitions.finish_replacement(spark, table)
            assert held(spark, table) == AFTER or not switching
        elif resume == "append":
            writes.insert_into(spark.createDataFrame([(99, "b", 1)], SCHEMA), table)
            expected = AFTER if switching else held(spark, table)
            assert set(expected) | {(99, "b", 1)} == set(held(spark, table))
        writes.insert_into(new, table, overwrite=True)
        assert held(spark, table) == AFTER
        assert [t.name for t in spark.catalog.listTables(table.split(".")[0])] == ["t"]
        if not stopped:
            break
    assert step > 5


def test_a_failed_write_changes_nothing(spark):
    table = make_table(spark)
    failing = spark.createDataFrame(NEW, SCHEMA).selectExpr("v + raise_error('no more rows') AS v", "p", "q")
    with pytest.raises(Exception, match="no more rows"):
        writes.insert_into(failing, table, overwrite=True)
    assert held(spark, table) == sorted(OLD)
    assert partitions.finish_replacement(spark, table) == 0
    assert held(spark, table) == sorted(OLD)


def test_partitions_may_be_read_while_they_are_replaced_and_emptied(spark):
    table = make_table(spark)
    doubled = spark.table(table).where("p = 'a'").selectExpr("2 * v AS v", "p", "q")
    partitions.replace_partitions(doubled, table, emptied=["p=c/q=2", "p=a/q=1"])
    assert held(spark, table) == [(2, "a", 1), (3, "b", 1), (4, "a", 1)]
    writes.insert_into(spark.createDataFrame([(7, "c", 2)], SCHEMA), table)
    assert (7, "c", 2) in held(spark, table)


def test_odd_partition_values(spark):
    values = [None, "it's", 'a/b:c="d"', "50%", "back\\slash", "ü *", "x y"]
    rows = [(k, p, None if k % 2 else k) for k, p in enumerate(values)]
    table = make_table(spark, rows)
    for factor in (10, 100):
        writes.insert_into(spark.createDataFrame([(v * factor, p, q) for v, p, q in rows], SCHEMA), table, overwrite=True)
        assert sorted(map(tuple, spark.table(table).collect()), key=str) == sorted([(v * factor, p, q) for v, p, q in rows], key=str)


def test_unused_folders_are_listed(spark):
    table = make_table(spark)
    assert partitions.unused_folders(spark, table).count() == 0
    writes.insert_into(spark.createDataFrame(NEW, SCHEMA), table, overwrite=True)
    left = partitions.unused_folders(spark, table).collect()
    assert sorted(r["folder"].split("/t/")[1] for r in left) == ["p=a/q=1", "p=b/q=1"]
    assert all(r["files"] and r["bytes"] for r in left)
    writes.insert_into(spark.createDataFrame(NEW[:1], SCHEMA), table, overwrite=True)
    assert partitions.unused_folders(spark, table).count() == 3
    with pytest.raises(SpecError, match="in-memory catalog"):
        writes.recover_partitions(spark, table)


def test_nested_fields_are_inserted_by_name(spark):
    table = f"{scratch_database(spark, 'nested')}.t"
    have = "struct<b:int, A:struct<y:string,x:string>>"
    spark.sql(f"CREATE TABLE {table} (k int, s struct<a:struct<x:string,y:string>,b:int>, l array<struct<a:struct<x:string,y:string>,b:int>>, m map<string,struct<a:struct<x:string,y:string>,b:int>>) USING parquet")
    row = {"b": 2, "A": {"y": "why", "x": "ex"}}
    df = spark.createDataFrame([([row, None], {"k": row, "n": None}, row, 1), (None, None, None, 2)], f"l array<{have}>, m map<string,{have}>, s {have}, k int")
    writes.insert_into(df, table)
    writes.write_table(df, table, "append")
    value = (("ex", "why"), 2)
    for found in spark.table(table).where("k = 1").collect():
        assert found["s"] == value and found["l"] == [value, None] and found["m"] == {"k": value, "n": None}
    assert [tuple(r)[1:] for r in spark.table(table).where("k = 2").collect()] == [(None, None, None)] * 2
    with pytest.raises(SpecError, match="s field names differ from the target's; missing: b; not in target: c"):
        writes.insert_into(df.selectExpr("l", "m", "named_struct('a', s.a, 'c', 1) AS s", "k"), table)


def test_a_table_with_replaced_partitions_can_be_overwritten(spark, monkeypatch):
    table = make_table(spark)
    writes.insert_into(spark.createDataFrame(NEW, SCHEMA), table, overwrite=True)
    rename = writes.rename_table
    monkeypatch.setattr(writes, "rename_table", lambda *_: (_ for _ in ()).throw(Stopped()))
    with pytest.raises(Stopped):
        writes.write_table(spark.createDataFrame(OLD, SCHEMA), table, "overwrite", ["p", "q"])
    assert held(spark, table) == AFTER
    monkeypatch.setattr(writes, "rename_table", rename)
    writes.write_table(spark.createDataFrame(OLD, SCHEMA), table, "overwrite", ["p", "q"])
    assert held(spark, table) == sorted(OLD)
