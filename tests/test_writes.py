"""Write modes, inserts and target creation against absent and existing targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrylane.operators import writes
from ferrylane.operators.catalog import table_location
from ferrylane.session import scratch_database
from ferrylane.spec import SpecError

SCHEMA = "p string, a string, b string"


@pytest.fixture
def db(spark):
    return scratch_database(spark, "t")


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def table_rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("p", "a", "b").collect())


OLD = [("x", "1", "old"), ("y", "2", "old")]
NEW = [("x", "3", "new"), ("z", "4", "new")]


@pytest.mark.parametrize("partitioned", [False, True])
@pytest.mark.parametrize("mode", ["overwrite", "APPEND", "ignore", "errorifexists"])
def test_mode_against_absent_target(spark, db, mode, partitioned):
    t = f"{db}.absent_{mode.lower()}_{int(partitioned)}"
    out = writes.write_table(rows(spark, NEW), t, mode, ["p"] if partitioned else [])
    assert out.created and not out.skipped
    assert table_rows(spark, t) == sorted(NEW)


@pytest.mark.parametrize("partitioned", [False, True])
def test_modes_against_existing_target(spark, db, partitioned):
    parts = ["p"] if partitioned else []
    for mode, expected in [
        ("overwrite", sorted(NEW)),
        ("append", sorted(OLD + NEW)),
        ("ignore", sorted(OLD)),
    ]:
        t = f"{db}.existing_{mode}_{int(partitioned)}"
        writes.write_table(rows(spark, OLD), t, "overwrite", parts)
        out = writes.write_table(rows(spark, NEW), t, mode, parts)
        assert out.skipped == (mode == "ignore")
        assert table_rows(spark, t) == expected, mode
    t = f"{db}.existing_error_{int(partitioned)}"
    writes.write_table(rows(spark, OLD), t, "overwrite", parts)
    with pytest.raises(writes.TargetExistsError):
        writes.write_table(rows(spark, NEW), t, "Error", parts)
    assert table_rows(spark, t) == sorted(OLD)


def test_unknown_mode_is_refused_before_any_io(spark, db):
    with pytest.raises(SpecError):
        writes.write_table(rows(spark, NEW), f"{db}.never", "apend")
    assert not spark.catalog.tableExists(f"{db}.never")


def test_partition_columns_must_leave_a_data_column(spark, db):
    df = spark.createDataFrame([("x", "1")], "p string, q string")
    with pytest.raises(SpecError):
        writes.write_table(df, f"{db}.all_parts", "overwrite", ["p", "q"])
    with pytest.raises(SpecError):
        writes.write_table(df, f"{db}.bad_parts", "overwrite", ["nope"])


def test_null_and_empty_partition_values_share_a_partition(spark, db):
    t = f"{db}.odd_parts"
    data = [(None, "1", "n"), ("", "2", "e"), ("a/b:c", "3", "s")]
    writes.write_table(rows(spark, data), t, "overwrite", ["p"])
    got = sorted(((r.p, r.a) for r in spark.table(t).collect()), key=repr)
    assert got == sorted([(None, "1"), (None, "2"), ("a/b:c", "3")], key=repr)


def test_overwrite_keeps_old_table_when_the_source_fails(spark, db):
    t = f"{db}.survivor"
    writes.write_table(rows(spark, OLD), t, "overwrite", ["p"])

    @F.udf("string")
    def explode_on_read(v):
        raise ValueError("source failed mid-read")

    failing = rows(spark, NEW).withColumn("b", explode_on_read("b"))
    with pytest.raises(Exception):
        writes.write_table(failing, t, "overwrite", ["p"])
    assert table_rows(spark, t) == sorted(OLD)
    assert [x for x in spark.catalog.listTables(db) if "staging" in x.name] == []


def test_overwrite_replaces_schema_and_is_idempotent(spark, db):
    t = f"{db}.reshaped"
    writes.write_table(spark.createDataFrame([(1, 2.0)], "k int, v double"), t, "overwrite")
    new = spark.createDataFrame([(1, "a")], "k int, w string")
    writes.write_table(new, t, "overwrite")
    writes.write_table(new, t, "overwrite")
    assert spark.table(t).columns == ["k", "w"] and spark.table(t).count() == 1


def test_append_matches_columns_by_name(spark, db):
    t = f"{db}.by_name"
    writes.write_table(rows(spark, OLD), t, "overwrite")
    reordered = rows(spark, NEW).select("b", "a", "p")
    writes.write_table(reordered, t, "append")
    assert table_rows(spark, t) == sorted(OLD + NEW)


def test_insert_aligns_by_name_and_overwrites_only_input_partitions(spark, db):
    t = f"{db}.inserted"
    writes.write_table(rows(spark, OLD), t, "overwrite", ["p"])
    assert spark.table(t).columns == ["a", "b", "p"]
    writes.insert_into(rows(spark, [("w", "5", "ins")]), t)
    assert ("w", "5", "ins") in table_rows(spark, t)
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    writes.insert_into(rows(spark, [("x", "9", "rep")]), t, overwrite=True)
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == before
    assert table_rows(spark, t) == sorted([("x", "9", "rep"), ("y", "2", "old"), ("w", "5", "ins")])


def test_insert_with_different_names_needs_position(spark, db):
    t = f"{db}.positional"
    writes.write_table(rows(spark, OLD), t, "overwrite")
    other = spark.createDataFrame([("q", "7", "z")], "c1 string, c2 string, c3 string")
    with pytest.raises(SpecError):
        writes.insert_into(other, t)
    writes.insert_into(other, t, by_position=True)
    assert ("q", "7", "z") in table_rows(spark, t)


def test_create_empty_target_is_a_no_op_when_present(spark, db):
    t = f"{db}.empty_target"
    df = rows(spark, NEW)
    assert writes.create_empty_target(df, t, ["p"]) is True
    assert spark.table(t).count() == 0 and spark.table(t).columns[-1] == "p"
    writes.insert_into(df, t)
    assert writes.create_empty_target(df, t, ["p"]) is False
    assert spark.table(t).count() == 2


def test_create_empty_target_does_not_create_the_database(spark):
    with pytest.raises(Exception):
        writes.create_empty_target(spark.createDataFrame([(1,)], "k int"), "no_such_db_here.t")


def test_recover_partitions_registers_directories_written_by_path(spark, db):
    t = f"{db}.recovered"
    writes.write_table(rows(spark, OLD), t, "overwrite", ["p"])
    rows(spark, [("new", "8", "late")]).write.mode("append").partitionBy("p").parquet(table_location(spark, t))
    assert spark.table(t).count() == 2
    writes.recover_partitions(spark, t)
    assert spark.table(t).count() == 3


def test_orc_format_round_trips_nested_values(spark, db):
    t = f"{db}.orc_table"
    df = spark.createDataFrame(
        [("a", ["x", "y"], (1, None)), ("b", [], None), ("c", None, (None, 2))],
        "k string, tags array<string>, dims struct<w:int,l:int>",
    )
    writes.write_table(df, t, "overwrite", fmt="orc")
    assert all(f.endswith(".orc") for f in spark.table(t).inputFiles())
    assert all("snappy" in f for f in spark.table(t).inputFiles())
    assert sorted(spark.table(t).collect()) == sorted(df.collect())


def test_a_failing_rename_keeps_the_old_table(spark, monkeypatch):
    db = scratch_database(spark, "swap")
    table = f"{db}.t"
    writes.write_table(spark.range(3).selectExpr("id", "id % 2 AS part"), table, "overwrite", ["part"])
    rename = writes.rename_table

    def fail_on_staging(session, old, new):
        if "__staging_" in old:
            raise RuntimeError("the catalog is away")
        rename(session, old, new)

    monkeypatch.setattr(writes, "rename_table", fail_on_staging)
    with pytest.raises(RuntimeError, match="the catalog is away"):
        writes.write_table(spark.range(9).selectExpr("id", "id % 2 AS part"), table, "overwrite", ["part"])
    assert spark.table(table).count() == 3
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]
    monkeypatch.undo()
    writes.write_table(spark.range(9).selectExpr("id", "id % 2 AS part"), table, "overwrite", ["part"])
    assert spark.table(table).count() == 9


def test_an_append_keeps_the_format_of_the_target(spark):
    table = f"{scratch_database(spark, 'orc')}.t"
    writes.write_table(spark.range(3), table, "overwrite", fmt="orc")
    writes.write_table(spark.range(2), table, "append")
    assert spark.table(table).count() == 5


def test_compaction_merges_small_files_and_leaves_other_partitions_unwritten(spark):
    table = f"{scratch_database(spark, 'compact')}.t"
    batches = [[(1, "a"), (2, None), (2, None)], [(3, "a"), (None, None)], [(4, "b")]]
    for rows in batches:
        writes.write_table(spark.createDataFrame(rows, "v bigint, p string"), table, "append", ["p"])

    def files():
        return {r.p: (r.row_count, r.files) for r in writes.partition_files(spark, table).collect()}

    def paths():
        return {(r.p, r.file_path) for r in spark.table(table).select("p", "_metadata.file_path").collect()}

    assert files() == {"a": (2, 2), None: (3, 2), "b": (1, 1)}
    untouched = {x for x in paths() if x[0] == "b"}
    writes.compact_partitions(spark, table)
    assert files() == {"a": (2, 1), None: (3, 1), "b": (1, 1)}
    assert untouched <= paths()
    assert sorted(map(tuple, spark.table(table).collect()), key=repr) == sorted(sum(batches, []), key=repr)
    once = paths()
    writes.compact_partitions(spark, table)
    assert paths() == once
