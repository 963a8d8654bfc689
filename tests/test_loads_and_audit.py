"""Upserts, validated loads, partition refreshes and audit lookups on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ferrylane.functions.columns import utc_midnight
from ferrylane.operators import writes
from ferrylane.operators.ordering import ordered_positions
from ferrylane.plans import audit, loads, recovery
from ferrylane.session import scratch_database, scratch_path

UTC = dt.timezone.utc
PROFILE = "customer_id bigint, email string, updated_at timestamp"


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


def test_upsert_keeps_latest_version_whatever_the_batching(spark):
    db = scratch_database(spark, "ups")
    versions = [(1, "a@x", ts(1)), (1, "A@x ", ts(3)), (2, "b@x", ts(2)), (2, "b@x", ts(2)), (3, None, ts(1))]
    everything = spark.createDataFrame(versions, PROFILE)
    one, two = f"{db}.one_batch", f"{db}.two_batches"
    for t in (one, two):
        loads.create_upsert_target(everything, t, "customer_id", buckets=4)
    loads.upsert_latest(everything, one, "customer_id", "updated_at")
    loads.upsert_latest(spark.createDataFrame(versions[3:], PROFILE), two, "customer_id", "updated_at")
    loads.upsert_latest(spark.createDataFrame(versions[:3], PROFILE), two, "customer_id", "updated_at")
    loads.upsert_latest(everything, two, "customer_id", "updated_at")
    want = sorted([(1, "A@x ", ts(3)), (2, "b@x", ts(2)), (3, None, ts(1))], key=repr)
    for t in (one, two):
        got = sorted((tuple(r) for r in spark.table(t).drop("_bucket").collect()), key=repr)
        got = [(k, e, u.replace(tzinfo=UTC) if u.tzinfo is None else u) for k, e, u in got]
        assert got == want


def test_validated_load_quarantines_incomplete_rows(spark):
    folder = scratch_path(spark, "raw")
    schema = "id bigint, amount decimal(18,2), day date, note string"
    rows = [(1, D("1.5"), dt.date(2024, 1, 1), " x "), (None, D("2"), dt.date(2024, 1, 1), None), (3, None, None, "")]
    spark.createDataFrame(rows, schema).write.parquet(folder)
    declared = spark.createDataFrame([], schema).schema
    db = scratch_database(spark, "val")
    target, quarantine = loads.validated_load(
        spark, folder, declared, ["id", "amount", "day"], f"{db}.ok", f"{db}.bad", ["day"]
    )
    assert [tuple(r) for r in spark.table(target).select("id", "note").collect()] == [(1, " x ")]
    bad = sorted(((r.id, r.reason) for r in spark.table(quarantine).collect()), key=repr)
    assert bad == sorted([(None, "id"), (3, "amount,day")], key=repr)
    other = spark.createDataFrame([], "id int, amount decimal(18,2), day date, note string").schema
    with pytest.raises(loads.FileSchemaError):
        loads.validated_load(spark, folder, other, ["id"], f"{db}.ok2", f"{db}.bad2")


def test_one_file_without_a_column_is_refused(spark):
    folder = scratch_path(spark, "files")
    for k in range(3):
        spark.createDataFrame([(k, "x")], "id long, note string").write.parquet(f"{folder}/a b={k}")
    spark.createDataFrame([(9,)], "id long").write.parquet(f"{folder}/odd")
    declared = spark.createDataFrame([], "id long, note string").schema
    loads.check_file_schema(spark, f"{folder}/a b=1", declared)
    with pytest.raises(loads.FileSchemaError, match="odd"):
        loads.check_file_schema(spark, f"{folder}/*", declared)


def test_refresh_rewrites_only_touched_partitions(spark):
    db = scratch_database(spark, "refresh")
    t = f"{db}.target"
    schema = "id bigint, v string, day date"
    d1, d2, d3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    old = spark.createDataFrame([(1, "old", d1), (2, "old", d2), (3, "old", None)], schema)
    writes.write_table(old, t, "overwrite", ["day"])
    src = spark.createDataFrame(
        [(10, "new", d1, ts(1)), (11, "new", d2, ts(9)), (12, "new", d3, ts(9))],
        "id bigint, v string, day date, loaded_at timestamp",
    )
    loads.refresh_partitions(src, t, "day", "loaded_at", utc_midnight("2024-01-05"))
    got = sorted((tuple(r) for r in spark.table(t).select("id", "v", "day").collect()), key=repr)
    assert got == sorted([(1, "old", d1), (11, "new", d2), (12, "new", d3), (3, "old", None)], key=repr)


AUDIT_ROW = "job_id string, table_name string, transfer_timestamp timestamp, success boolean, rows_transferred bigint, duration_ms bigint"


def audit_frame(spark, rows):
    df = spark.createDataFrame(rows, AUDIT_ROW)
    for c in audit.AUDIT_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df.select(*audit.AUDIT_COLUMNS)


def test_history_lookups_take_names_with_quotes_and_break_ties(spark):
    rows = [
        ("j", "o'brien_accounts", ts(1), True, 5, 10),
        ("j", "o'brien_accounts", ts(2), True, 7, 10),
        ("j", "o'brien_accounts", ts(2), False, 0, 10),
        ("k", "other", ts(3), True, 1, 1),
    ]
    log = audit_frame(spark, rows)
    hist = audit.table_history(log, "o'brien_accounts", 2).orderBy("position").collect()
    assert [(h.position, h.success) for h in hist] == [(1, False), (2, True)]
    jobs = audit.job_history(log, "j").orderBy("position").collect()
    assert [j.position for j in jobs] == [1, 2, 3] and jobs[-1].transfer_timestamp.day == 1


def test_failing_streak_ignores_failures_at_the_last_success_instant(spark):
    rows = [
        ("j", "t", ts(1), False, 0, 1),
        ("j", "t", ts(2), True, 1, 1),
        ("j", "t", ts(2), False, 0, 1),
        ("j", "t", ts(3), False, 0, 1),
        ("j", "t", ts(3), False, 0, 1),
        ("j", "never", ts(1), False, 0, 1),
    ]
    got = {r.table_name: r.failing_streak for r in audit.failing_streaks(audit_frame(spark, rows)).collect()}
    assert got == {"t": 2, "never": 1}


def test_ordered_positions_number_every_row_once(spark):
    df = spark.range(1000).select((F.col("id") % 37).alias("g"), F.col("id"))
    out = ordered_positions(df, [F.col("g").desc(), F.col("id")], num_partitions=7).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 1001))
    assert [(r.g, r.id) for r in out] == sorted(((r.g, r.id) for r in df.collect()), key=lambda x: (-x[0], x[1]))


def test_audit_append_reports_failure_instead_of_raising(spark):
    log = audit_frame(spark, [("j", "t", ts(1), True, 1, 1)])
    assert audit.audit_append(log, "no_such_database_anywhere.audit") is False


def test_resume_plan_keeps_successes_and_reruns_the_rest(spark):
    specs = spark.createDataFrame([("job", 1), ("job", 2), ("job", 3)], "job_id string, seq int")
    runs = spark.createDataFrame(
        [(1, 7, "job", 1, True), (2, 7, "job", 2, False), (3, 7, "job", 2, False)],
        "attempt_id bigint, job_run_id bigint, job_id string, seq int, success boolean",
    )
    plan = {(r.seq): (r.action, r.last_attempt_id) for r in recovery.resume_plan(specs, runs).collect()}
    assert plan == {1: ("kept", 1), 2: ("rerun", 3), 3: ("rerun", None)}


def test_merges_use_the_bucket_count_of_the_table_and_read_touched_buckets_only(spark):
    db = scratch_database(spark, "merge")
    target = f"{db}.profiles"
    rows = spark.range(50).selectExpr("id AS customer_id", "'v' AS name", "1 AS version")
    loads.create_upsert_target(rows, target, "customer_id", buckets=4)
    for version in (1, 2):
        loads.upsert_latest(rows.selectExpr("customer_id", "name", f"{version} AS version"), target, "customer_id", "version")
    untouched = set(spark.table(target).where("customer_id <> 7").inputFiles())
    loads.upsert_latest(rows.where("customer_id = 7").selectExpr("customer_id", "name", "3 AS version"), target, "customer_id", "version")
    merged = spark.table(target)
    assert merged.count() == merged.select("customer_id").distinct().count() == 50
    assert merged.where("version = 3").count() == 1
    assert len(untouched & set(merged.inputFiles())) >= 3
    assert [t.name for t in spark.catalog.listTables(db)] == ["profiles"]


def test_history_keeps_every_version_whatever_the_order_of_batches(spark):
    db = scratch_database(spark, "hist")
    rows = [(1, "a", ts(1)), (1, "b", ts(3)), (1, "b", ts(3)), (1, "c", ts(3)), (1, None, ts(2)), (2, "b", ts(2))]
    everything = spark.createDataFrame(rows, PROFILE)
    target = f"{db}.history"
    loads.create_history_target(everything, target, "customer_id", "updated_at", buckets=4)
    for part in (rows[1:3], rows[:1], rows[3:], rows):
        loads.merge_history(spark.createDataFrame(part, PROFILE), target, "customer_id", "updated_at")
    got = {(r.customer_id, r.email, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in spark.table(target).collect()}
    want = {(1, "a", 1, 2, False), (1, None, 2, 3, False), (1, "b", 3, None, True), (1, "c", 3, None, True), (2, "b", 2, None, True)}
    assert got == want and spark.table(target).count() == 5


def test_bucket_report_counts_every_row_and_lists_empty_buckets(spark):
    target = f"{scratch_database(spark, 'buckets')}.t"
    rows = spark.createDataFrame([(k, "x", ts(1)) for k in (1, 2)], PROFILE)
    loads.create_upsert_target(rows, target, "customer_id", buckets=5)
    assert [r.share for r in loads.upsert_bucket_report(spark, target).collect()] == [0.0] * 5
    loads.upsert_latest(rows, target, "customer_id", "updated_at")
    report = loads.upsert_bucket_report(spark, target).collect()
    assert len(report) == 5 and sum(r.row_count for r in report) == 2 and sum(r.share for r in report) == 1
