"""Restarting and retrying jobs without repeating completed work.

A job run records one result row per spec attempt. :func:`resume_plan` decides,
for every run, which specs are kept (some attempt succeeded, skips included) and
which must run again (failed or never attempted), so a restart never repeats an
append that already committed. :func:`retry_plan` lists the specs whose latest
attempt failed and whether a bounded number of retries allows another one.
Both are joins and aggregates over the result history; :func:`resume_job` and
:func:`run_with_retries` run the chosen specs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.plans.transfer import RESULT_SCHEMA, transfer_job
from ferrylane.session import read_table
from ferrylane.spec import Endpoint, TableSpec

# Retries allowed after a spec's first failed attempt before the job is reported failed.
DEFAULT_MAX_RETRIES = 2


def resume_plan(specs: DataFrame, runs: DataFrame) -> DataFrame:
    """Per job run and spec of its job: 'kept' or 'rerun', and the latest attempt id."""
    run_jobs = runs.select("job_run_id", "job_id").distinct()
    per_spec = runs.groupBy("job_run_id", "seq").agg(
        F.max(F.col("success").cast("int")).alias("_ok"), F.max("attempt_id").alias("last_attempt_id")
    )
    planned = run_jobs.join(specs.select("job_id", "seq"), "job_id").join(per_spec, ["job_run_id", "seq"], "left")
    return planned.select(
        "job_run_id",
        "job_id",
        "seq",
        F.when(F.coalesce(F.col("_ok"), F.lit(0)) == 1, F.lit("kept")).otherwise(F.lit("rerun")).alias("action"),
        "last_attempt_id",
    )


def retry_plan(runs: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Specs whose latest attempt in a run failed: failed attempts so far and the next action.

    ``retry`` while the failed attempts number at most ``max_retries``, else
    ``give_up``, which marks the run failed.
    """
    per_spec = runs.groupBy("job_run_id", "job_id", "seq").agg(
        F.max_by(F.struct("success", "table_name"), "attempt_id").alias("last"),
        F.max("attempt_id").alias("last_attempt_id"),
        F.count_if(~F.col("success")).cast("bigint").alias("failed_attempts"),
    )
    failing = per_spec.where(~F.col("last.success"))
    return failing.select(
        "job_run_id",
        "job_id",
        "seq",
        F.col("last.table_name").alias("table_name"),
        "failed_attempts",
        "last_attempt_id",
        F.when(F.col("failed_attempts") <= max_retries, F.lit("retry")).otherwise(F.lit("give_up")).alias("action"),
    )


def resume_job(
    spark: SparkSession,
    plan: DataFrame,
    job_run_id: int,
    specs: Sequence[TableSpec],
    endpoints: Mapping[str, Endpoint],
    audit_table: str | None = None,
) -> DataFrame:
    """Run again, in seq order, only the specs the plan marks 'rerun' for one job run."""
    rerun = {
        r["seq"]
        for r in plan.where((F.col("job_run_id") == job_run_id) & (F.col("action") == "rerun")).select("seq").collect()
    }
    chosen = [s for s in specs if s.seq in rerun]
    job_ids = {r["job_id"] for r in plan.where(F.col("job_run_id") == job_run_id).select("job_id").distinct().collect()}
    job_id = next(iter(job_ids)) if job_ids else ""
    if not chosen:
        return spark.createDataFrame([], RESULT_SCHEMA).withColumn("job_run_id", F.lit(job_run_id).cast("bigint"))
    results = transfer_job(spark, job_id, chosen, endpoints, audit_table)
    return results.withColumn("job_run_id", F.lit(job_run_id).cast("bigint"))


def run_with_retries(
    spark: SparkSession,
    job_id: str,
    specs: Sequence[TableSpec],
    endpoints: Mapping[str, Endpoint],
    max_retries: int = DEFAULT_MAX_RETRIES,
    audit_table: str | None = None,
) -> DataFrame:
    """Run a job, then retry only its failed specs up to ``max_retries`` times.

    Every attempt is a result row with an ``attempt`` number; the job failed if
    some spec's last attempt failed.
    """
    pending = list(specs)
    frames = []
    for attempt in range(max_retries + 1):
        results = transfer_job(spark, job_id, pending, endpoints, audit_table).withColumn(
            "attempt", F.lit(attempt + 1)
        )
        frames.append(results)
        failed = {r["seq"] for r in results.where(~F.col("success")).select("seq").collect()}
        pending = [s for s in pending if s.seq in failed]
        if not pending:
            break
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Entry points over a folder of tables -------------------------------------------------


def resume_transfer_job_at(spark: SparkSession, folder: str) -> DataFrame:
    return resume_plan(read_table(spark, folder, "transfer_specs"), read_table(spark, folder, "transfer_runs"))


def retry_failed_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    return retry_plan(read_table(spark, folder, "transfer_runs"), DEFAULT_MAX_RETRIES)


RESUME_TRANSFER_JOB_SQL = """
WITH runs AS (SELECT DISTINCT job_run_id, job_id FROM transfer_runs),
a AS (SELECT job_run_id, seq, bool_or(success) AS ok, max(attempt_id) AS last_attempt_id
      FROM transfer_runs GROUP BY job_run_id, seq)
SELECT r.job_run_id, r.job_id, s.seq, CASE WHEN coalesce(a.ok, false) THEN 'kept' ELSE 'rerun' END AS action,
       a.last_attempt_id
FROM runs r JOIN transfer_specs s ON s.job_id = r.job_id
LEFT JOIN a ON a.job_run_id = r.job_run_id AND a.seq = s.seq
"""

RETRY_FAILED_TABLES_SQL = """
WITH g AS (
  SELECT job_run_id, job_id, seq, arg_max(success, attempt_id) AS last_ok, arg_max(table_name, attempt_id) AS table_name,
         max(attempt_id) AS last_attempt_id, count(*) FILTER (WHERE NOT success) AS failed_attempts
  FROM transfer_runs GROUP BY job_run_id, job_id, seq
)
SELECT job_run_id, job_id, seq, table_name, CAST(failed_attempts AS BIGINT) AS failed_attempts, last_attempt_id,
       CASE WHEN failed_attempts <= 2 THEN 'retry' ELSE 'give_up' END AS action
FROM g WHERE NOT last_ok
"""
