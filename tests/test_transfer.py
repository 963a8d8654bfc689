"""Transfer jobs: gates, failures that do not stop a job, counts, audit rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrylane.operators import writes
from ferrylane.operators.schema import compare_columns
from ferrylane.plans import transfer as tx
from ferrylane.plans.audit import AUDIT_COLUMNS
from ferrylane.plans.dry_run import dry_run
from ferrylane.plans.specs import spec_validation
from ferrylane.session import read_table, scratch_database, scratch_path
from ferrylane.sources.jdbc import choose_split_column
from ferrylane.spec import Endpoint, SpecError, TableSpec, normalize_mode, specs_from_rows


@pytest.fixture
def setup(spark):
    folder = scratch_path(spark, "files")
    spark.createDataFrame(
        [(1, "a", "B"), (2, "b", "B"), (2, "b", "B"), (3, "c", "A"), (None, "d", None)],
        "id bigint, name string, region string",
    ).write.parquet(f"{folder}/people.parquet")
    spark.createDataFrame([(10, "p")], "item_id bigint, label string").write.parquet(f"{folder}/items.parquet")
    db = scratch_database(spark, "tgt")
    endpoints = {
        "src": Endpoint("src", "files", path=folder),
        "tgt": Endpoint("tgt", "catalog", database=db),
        "locked": Endpoint("locked", "catalog", database=db, kerberos_enabled=True, principal=" "),
    }
    return folder, db, endpoints


def spec(seq, source, target, **kw):
    return TableSpec(source, target, source_endpoint="src", target_endpoint="tgt", seq=seq, **kw)


def test_job_continues_after_failures_and_audits_each_attempt(spark, setup):
    _, db, endpoints = setup
    writes.write_table(spark.createDataFrame([(9,)], "id bigint"), f"{db}.exists_already", "overwrite")
    specs = [
        spec(1, "people", "people_b", columns=("id", "name"), filter_condition="region = 'B'"),
        spec(2, "missing_table", "nowhere"),
        spec(3, "items", "items", columns=("*",), filter_condition="   "),
        spec(4, "people", "exists_already", columns=("id",), write_mode=" ERROR "),
        spec(5, "people", "people_b", columns=("id", "name"), write_mode="ignore"),
        spec(6, "people", "bad_mode", write_mode="apend"),
        TableSpec("people", "locked_t", source_endpoint="src", target_endpoint="locked", seq=7),
    ]
    audit = f"{db}.audit_log"
    out = {r.seq: r for r in tx.transfer_job(spark, "job-1", specs, endpoints, audit).collect()}
    assert out[1].success and out[1].rows_read == 3 and out[1].rows_transferred == 3
    assert not out[2].success and out[2].rows_transferred == 0 and out[2].error_message
    assert out[3].success and out[3].rows_transferred == 1
    assert not out[4].success and "exists" in out[4].error_message
    assert out[5].success and out[5].skipped and out[5].rows_transferred == 0
    assert not out[6].success and "unknown_write_mode" in out[6].error_message
    assert not out[7].success and "kerberos_without_principal" in out[7].error_message
    assert all(r.audited for r in out.values())
    assert all(r.duration_ms >= 0 for r in out.values())
    log = spark.table(audit)
    assert log.columns == list(AUDIT_COLUMNS) and log.count() == 7
    first = log.where("rows_transferred = 3").first()
    assert first.source_cluster == "src" and first.columns_selected == "id,name"
    assert first.filter_applied == "region = 'B'"
    assert log.where("NOT success").where("rows_transferred <> 0").count() == 0
    assert tx.job_failed(tx.transfer_job(spark, "job-1", specs[:2], endpoints))


def test_schema_gate_blocks_missing_columns(spark, setup):
    _, db, endpoints = setup
    writes.write_table(spark.createDataFrame([(1,)], "id bigint"), f"{db}.narrow", "overwrite")
    out = tx.transfer_job(spark, "j", [spec(1, "people", "narrow", columns=("id", "name"))], endpoints).first()
    assert not out.success and "name" in out.error_message


def test_gate_rules():
    assert compare_columns(["a", "B"], None, "append").passed
    assert compare_columns(["a", "B"], ["A", "b"], "overwrite").passed
    gate = compare_columns(["a", "c"], ["a", "b"], "overwrite")
    assert not gate.passed and gate.missing_columns == ("c",) and gate.extra_columns == ("b",)
    assert compare_columns(["a"], ["a", "b"], "overwrite").passed
    assert not compare_columns(["a"], ["a", "b"], "append").passed
    assert not compare_columns(["A"], ["a"], "overwrite", case_sensitive=True).passed


def test_adhoc_transfer_counts_and_refuses_bad_modes(spark, setup):
    _, db, endpoints = setup
    n = tx.transfer_adhoc(spark, endpoints["src"], "people", f"{db}.adhoc", " id , name ", "region = 'B'")
    assert n == 3 and spark.table(f"{db}.adhoc").columns == ["id", "name"]
    with pytest.raises(SpecError):
        tx.transfer_adhoc(spark, endpoints["src"], "people", f"{db}.adhoc2", "*", None, None, "bogus")
    with pytest.raises(writes.TargetExistsError):
        tx.transfer_adhoc(spark, endpoints["src"], "people", f"{db}.adhoc", "*", None, None, "error")
    n = tx.transfer_adhoc(spark, endpoints["src"], "people", f"{db}.adhoc_all", "id, *", None, "region ")
    assert n == 5 and spark.table(f"{db}.adhoc_all").columns == ["id", "name", "region"]


def test_counts_come_from_the_write_scan(spark, setup):
    folder, db, _ = setup
    df = spark.read.parquet(f"{folder}/people.parquet").where(F.col("region") == "B")
    assert tx.load_counted(df, f"{db}.counted", "overwrite") == (3, 3, False)
    assert tx.load_counted(df, f"{db}.counted", "ignore") == (0, 0, True)
    assert tx.load_counted(df.where("false"), f"{db}.counted_empty", "overwrite") == (0, 0, False)


def test_mode_names_and_split_key_rules():
    assert normalize_mode(None) == "overwrite" and normalize_mode(" Error ") == "errorifexists"
    assert choose_split_column([("order_id", "int"), ("id", "bigint")]) == "id"
    assert choose_split_column([("order_id", "int"), ("some_key", "bigint")]) == "order_id"
    assert choose_split_column([("account_key", "bigint")]) == "account_key"
    assert choose_split_column([]) is None


def test_specs_in_memory_are_checked_like_stored_ones(spark, small_dir):
    """The codes found in plain Python equal those of the report over the stored configuration."""
    stored = {name: read_table(spark, small_dir, name) for name in ("transfer_specs", "endpoints", "catalog_columns")}
    endpoints = {r["endpoint_name"]: Endpoint(r["endpoint_name"], kerberos_enabled=r["kerberos_enabled"], principal=r["principal"]) for r in stored["endpoints"].collect()}
    columns = {}
    for r in stored["catalog_columns"].where("catalog = 'source'").collect():
        columns.setdefault(r["table_name"], []).append(r["column_name"])
    reported = spec_validation(stored["transfer_specs"], stored["endpoints"], stored["catalog_columns"]).collect()
    expected = {r["spec_id"]: [p for p in r["problems"] if p != "unknown_source_table"] for r in reported}
    specs = specs_from_rows([r.asDict() for r in stored["transfer_specs"].collect()])
    assert {s.spec_id: tx.spec_problems(s, endpoints, columns.get(s.source_table)) for s in specs} == expected
    assert sum(map(len, expected.values())) > 3


def test_specs_side_by_side_give_the_results_of_one_after_the_other(spark, setup, monkeypatch):
    """Specs that share a table keep their order; others overlap."""
    _, db, endpoints = setup
    running, most, run_spec = set(), [], tx.run_spec

    def watched(session, job_id, spec, *args):
        running.add(spec.seq)
        most.append(set(running))
        try:
            return run_spec(session, job_id, spec, *args)
        finally:
            running.discard(spec.seq)

    monkeypatch.setattr(tx, "run_spec", watched)

    def specs(suffix):
        copied = TableSpec(f"first{suffix}", f"copy{suffix}", source_endpoint="tgt", target_endpoint="tgt", seq=4)
        return [
            spec(1, "people", f"first{suffix}", columns=("id", "name"), partition_by=("name",)),
            spec(2, "people", f"second{suffix}", filter_condition="region = 'B'"),
            spec(3, "items", f"third{suffix}"),
            copied,
            spec(5, "people", f"FIRST{suffix}", columns=("id", "name"), write_mode="append"),
            spec(6, "missing", f"nowhere{suffix}"),
        ]

    def outcome(suffix, at_once):
        rows = tx.transfer_job(spark, "j", specs(suffix), endpoints, f"{db}.log{suffix}", at_once=at_once).collect()
        assert spark.table(f"{db}.log{suffix}").count() == 6
        return [(r.seq, r.success, r.audited, r.rows_read, r.rows_transferred) for r in rows]

    one_by_one = outcome("_a", 1)
    assert max(map(len, most)) == 1
    assert one_by_one == outcome("_b", 4) == [(1, True, True, 5, 5), (2, True, True, 3, 3), (3, True, True, 1, 1), (4, True, True, 5, 5), (5, True, True, 5, 5), (6, False, True, 0, 0)]
    assert max(map(len, most)) > 1
    assert not any({1, 4} <= m or {1, 5} <= m or {4, 5} <= m for m in most)
    assert spark.table(f"{db}.first_b").count() == 10 and spark.table(f"{db}.copy_b").count() == 5


def test_a_dry_run_tells_what_the_job_then_does(spark, setup):
    _, db, endpoints = setup
    writes.write_table(spark.createDataFrame([(9,)], "id bigint"), f"{db}.narrow", "overwrite")
    specs = [
        spec(1, "people", "fresh", columns=("id", "name"), filter_condition="region = 'B'", spec_id=1),
        spec(2, "people", "fresh", columns=("id", "name"), write_mode="append", spec_id=2),
        spec(3, "people", "FRESH", columns=("id",), write_mode="append", spec_id=3),  # lacks a column by then
        spec(4, "people", "fresh", columns=("id",), filter_condition=" ", spec_id=4),
        spec(5, "people", "fresh", columns=("id",), write_mode="ignore", spec_id=5),
        spec(6, "people", "fresh", columns=("id",), write_mode="error", spec_id=6),
        spec(7, "people", "narrow", columns=("id", "name"), spec_id=7),
        spec(8, "missing", "nowhere", spec_id=8),
        spec(9, "people", "nowhere", write_mode="apend", spec_id=9),
        spec(10, "people", "nowhere", columns=("id", "nmae"), spec_id=10),
    ]
    before = {t.name for t in spark.catalog.listTables(db)}
    plan = [tuple(r)[3:] for r in dry_run(spark, "j", specs, endpoints).orderBy("seq").collect()]
    assert plan == [
        ("create", None, 3), ("append", None, 5), ("fail", "schema_mismatch", None), ("replace", None, 5), ("skip", None, 0),
        ("fail", "target_exists", None), ("fail", "schema_mismatch", None), ("fail", "missing_source", None),
        ("fail", "invalid_spec", None), ("fail", "invalid_spec", None),
    ]
    assert {t.name for t in spark.catalog.listTables(db)} == before
    done = tx.transfer_job(spark, "j", specs, endpoints).orderBy("seq").collect()
    assert [(r.success, r.rows_transferred) for r in done] == [(problem is None, rows or 0) for _, problem, rows in plan]
