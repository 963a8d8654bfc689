"""Runs of resumes, retries and audit repairs over small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ferrylane.plans import audit, recovery
from ferrylane.plans.transfer import specs_frame
from ferrylane.session import scratch_database, scratch_path
from ferrylane.spec import Endpoint, TableSpec


@pytest.fixture
def job(spark):
    """A job of two appends whose second source does not exist yet."""
    folder, db = scratch_path(spark, "sources"), scratch_database(spark, "recovery")
    spark.range(3).write.parquet(f"{folder}/first.parquet")
    ends = {"source": Endpoint("source", "files", path=folder), "target": Endpoint("target", "catalog", database=db)}
    specs = [
        TableSpec(name, name, ("*",), None, (), "append", source_endpoint="source", target_endpoint="target", seq=n)
        for n, name in enumerate(("first", "second"), 1)
    ]
    return folder, db, ends, specs


def test_retries_repeat_only_failed_specs_and_stop_at_the_limit(spark, job):
    _, db, ends, specs = job
    results = recovery.run_with_retries(spark, "nightly", specs, ends, max_retries=1, audit_table=f"{db}.log")
    got = sorted((r.seq, r.attempt, r.success) for r in results.collect())
    assert got == [(1, 1, True), (2, 1, False), (2, 2, False)]
    assert spark.table(f"{db}.first").count() == 3
    assert spark.table(f"{db}.log").count() == 3


def test_a_resume_runs_what_failed_under_the_same_run_and_never_repeats_an_append(spark, job):
    folder, db, ends, specs = job
    log = f"{db}.log"
    first = recovery.run_with_retries(spark, "nightly", specs, ends, max_retries=0, audit_table=log)
    runs = first.withColumn("job_run_id", F.lit(7).cast("bigint")).withColumn("attempt_id", F.col("seq").cast("bigint"))
    plan = recovery.resume_plan(specs_frame(spark, "nightly", specs), runs)
    assert {r.seq: r.action for r in plan.collect()} == {1: "kept", 2: "rerun"}

    spark.range(5).write.parquet(f"{folder}/second.parquet")
    again = recovery.resume_job(spark, plan, 7, specs, ends, log).collect()
    assert [(r.job_run_id, r.seq, r.success, r.rows_transferred) for r in again] == [(7, 2, True, 5)]
    assert spark.table(f"{db}.first").count() == 3 and spark.table(f"{db}.second").count() == 5
    assert spark.table(log).count() == 3


def test_a_repair_adds_lost_audit_rows_once_and_drops_repeats(spark, job):
    _, db, ends, specs = job
    log = f"{db}.log"
    results = recovery.run_with_retries(spark, "nightly", specs, ends, max_retries=0, audit_table=log)
    runs = results.withColumn("job_run_id", F.lit(7).cast("bigint")).withColumn("attempt_id", F.col("seq").cast("bigint"))
    kept = spark.table(log).where("success").collect()
    damaged = f"{db}.damaged"
    audit.audit_init(spark, damaged)
    assert audit.audit_append(spark.createDataFrame(kept * 2, audit.AUDIT_SCHEMA), damaged)
    for _ in range(2):
        audit.repair_audit(spark, damaged, runs, specs_frame(spark, "nightly", specs))
        rows = {r.table_name: r for r in spark.table(damaged).collect()}
        assert spark.table(damaged).count() == 2
        assert rows["first"] == kept[0]
        assert rows["second"].executed_by is None and not rows["second"].success
        assert rows["second"].source_cluster == "source"
