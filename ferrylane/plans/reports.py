"""Reports over transfer results: one row per attempt of a table spec in a job run.

Input columns (any DataFrame that has them, e.g. many jobs' stored results):
``attempt_id, job_run_id, job_id, seq, table_name, target_table, success,
skipped, rows_read, rows_transferred, started_at, ended_at, error_message``.
``ended_at`` is null when the attempt never finished. Every report is a hash
aggregate (partial per task, then merged) or a filter, so it scales with the
result history and never collects rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.functions.columns import elapsed_ms, message_or_unknown, rate_per_second
from ferrylane.session import read_table

RUNS = "transfer_runs"


def job_summary(runs: DataFrame) -> DataFrame:
    """Per job run: successes (skips included), failures, rows moved, summed attempt durations."""
    dur = F.when(F.col("ended_at").isNotNull(), elapsed_ms("started_at", "ended_at"))
    return runs.groupBy("job_run_id", "job_id").agg(
        F.count_if(F.col("success")).cast("bigint").alias("success_count"),
        F.count_if(~F.col("success")).cast("bigint").alias("failure_count"),
        F.sum("rows_transferred").cast("bigint").alias("total_rows"),
        F.sum(dur).cast("bigint").alias("total_duration_ms"),
    )


def table_throughput(runs: DataFrame) -> DataFrame:
    """Per attempt: duration in ms and rows transferred per second (0.0 at zero duration)."""
    d = elapsed_ms("started_at", "ended_at")
    return runs.select(
        "attempt_id",
        "table_name",
        d.alias("duration_ms"),
        rate_per_second("rows_transferred", d).alias("rows_per_second"),
    )


def job_metrics(runs: DataFrame) -> DataFrame:
    """Per job run: tables processed, rows read and moved, wall-clock span and overall rate.

    A table recorded twice in a run keeps only its entry with the greatest seq;
    the span runs from the earliest start to the latest end of all attempts.
    Two aggregates: per (run, table), then per run.
    """
    per_table = runs.groupBy("job_run_id", "job_id", "table_name").agg(
        F.max_by(F.struct("rows_read", "rows_transferred"), "seq").alias("last"),
        F.min("started_at").alias("first_start"),
        F.max("ended_at").alias("last_end"),
    )
    per_run = per_table.groupBy("job_run_id", "job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("tables_processed"),
        F.sum("last.rows_read").cast("bigint").alias("total_rows_read"),
        F.sum("last.rows_transferred").cast("bigint").alias("total_rows_transferred"),
        F.min("first_start").alias("first_start"),
        F.max("last_end").alias("last_end"),
    )
    d = elapsed_ms("first_start", "last_end")
    return per_run.select(
        "job_run_id",
        "job_id",
        "tables_processed",
        "total_rows_read",
        "total_rows_transferred",
        d.alias("duration_ms"),
        rate_per_second("total_rows_transferred", d).alias("records_per_second"),
    )


def failed_tables(runs: DataFrame) -> DataFrame:
    """Failed attempts with their message, or 'Unknown error' when none was recorded."""
    return runs.where(~F.col("success")).select(
        "attempt_id", "job_run_id", "table_name", message_or_unknown("error_message").alias("error_message")
    )


def job_run_outcome(runs: DataFrame) -> DataFrame:
    """Per job run: attempts, failures, and the outcome with its process exit code."""
    agg = runs.groupBy("job_run_id", "job_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(~F.col("success")).cast("bigint").alias("failures"),
    )
    failed = F.col("failures") > 0
    return agg.select(
        "job_run_id",
        "job_id",
        "attempts",
        "failures",
        F.when(failed, F.lit("failed")).otherwise(F.lit("succeeded")).alias("outcome"),
        F.when(failed, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("exit_code"),
    )


def rows_read_mismatch(runs: DataFrame) -> DataFrame:
    """Successful, unskipped attempts that wrote a different number of rows than they read."""
    return runs.where(
        F.col("success") & ~F.col("skipped") & (F.col("rows_read") != F.col("rows_transferred"))
    ).select(
        "attempt_id",
        "job_id",
        "table_name",
        "rows_read",
        "rows_transferred",
        (F.col("rows_read") - F.col("rows_transferred")).alias("missing_rows"),
    )


def transfer_duration_model(runs: DataFrame) -> DataFrame:
    """Per table, least-squares line ``duration_ms = intercept_ms + ms_per_row * rows``.

    Fitted on successful, unskipped, finished attempts with the built-in
    population moments (numerically stable, mergeable across tasks). Null
    coefficients below two attempts or when rows do not vary; r_squared is null
    when durations do not vary.
    """
    train = runs.where(F.col("success") & ~F.col("skipped") & F.col("ended_at").isNotNull()).select(
        "table_name",
        F.col("rows_transferred").cast("double").alias("x"),
        elapsed_ms("started_at", "ended_at").cast("double").alias("y"),
    )
    agg = train.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
        (F.min("x") == F.max("x")).alias("x_flat"),
        (F.min("y") == F.max("y")).alias("y_flat"),
    )
    fit = (F.col("attempts") >= 2) & ~F.col("x_flat")
    slope = F.col("cxy") / F.col("vx")
    return agg.select(
        "table_name",
        "attempts",
        F.when(fit, slope).alias("ms_per_row"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept_ms"),
        F.when(fit & ~F.col("y_flat"), (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy"))).alias(
            "r_squared"
        ),
    )


# Entry points over a folder of tables -------------------------------------------------


def job_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return job_summary(read_table(spark, folder, RUNS))


def table_throughput_at(spark: SparkSession, folder: str) -> DataFrame:
    return table_throughput(read_table(spark, folder, RUNS))


def job_metrics_at(spark: SparkSession, folder: str) -> DataFrame:
    return job_metrics(read_table(spark, folder, RUNS))


def failed_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    return failed_tables(read_table(spark, folder, RUNS))


def job_run_outcome_at(spark: SparkSession, folder: str) -> DataFrame:
    return job_run_outcome(read_table(spark, folder, RUNS))


def rows_read_mismatch_at(spark: SparkSession, folder: str) -> DataFrame:
    return rows_read_mismatch(read_table(spark, folder, RUNS))


def transfer_duration_model_at(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_duration_model(read_table(spark, folder, RUNS))


# Reference SQL (DuckDB) for the same reports --------------------------------------------

_MS = "((epoch_us(ended_at) - epoch_us(started_at)) // 1000)"

JOB_SUMMARY_SQL = f"""
SELECT job_run_id, job_id,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failure_count,
       CAST(sum(rows_transferred) AS BIGINT) AS total_rows,
       CAST(sum(CASE WHEN ended_at IS NOT NULL THEN {_MS} END) AS BIGINT) AS total_duration_ms
FROM transfer_runs GROUP BY job_run_id, job_id
"""

TABLE_THROUGHPUT_SQL = f"""
SELECT attempt_id, table_name, {_MS} AS duration_ms,
       CASE WHEN ended_at IS NULL THEN NULL
            WHEN {_MS} > 0 THEN rows_transferred / ({_MS} / 1000.0)
            ELSE 0.0 END AS rows_per_second
FROM transfer_runs
"""

JOB_METRICS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY job_run_id, table_name ORDER BY seq DESC) AS rn FROM transfer_runs
), kept AS (
  SELECT job_run_id, count(*) AS tables_processed, sum(rows_read) AS rr, sum(rows_transferred) AS rt
  FROM ranked WHERE rn = 1 GROUP BY job_run_id
), span AS (
  SELECT job_run_id, any_value(job_id) AS job_id,
         (epoch_us(max(ended_at)) - epoch_us(min(started_at))) // 1000 AS duration_ms
  FROM transfer_runs GROUP BY job_run_id
)
SELECT s.job_run_id, s.job_id, CAST(k.tables_processed AS BIGINT) AS tables_processed,
       CAST(k.rr AS BIGINT) AS total_rows_read, CAST(k.rt AS BIGINT) AS total_rows_transferred,
       s.duration_ms,
       CASE WHEN s.duration_ms IS NULL THEN NULL
            WHEN s.duration_ms > 0 THEN k.rt / (s.duration_ms / 1000.0) ELSE 0.0 END AS records_per_second
FROM span s JOIN kept k USING (job_run_id)
"""

FAILED_TABLES_SQL = """
SELECT attempt_id, job_run_id, table_name, coalesce(error_message, 'Unknown error') AS error_message
FROM transfer_runs WHERE NOT success
"""

JOB_RUN_OUTCOME_SQL = """
SELECT job_run_id, job_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failures,
       CASE WHEN count(*) FILTER (WHERE NOT success) > 0 THEN 'failed' ELSE 'succeeded' END AS outcome,
       CAST(CASE WHEN count(*) FILTER (WHERE NOT success) > 0 THEN 1 ELSE 0 END AS INTEGER) AS exit_code
FROM transfer_runs GROUP BY job_run_id, job_id
"""

ROWS_READ_MISMATCH_SQL = """
SELECT attempt_id, job_id, table_name, rows_read, rows_transferred, rows_read - rows_transferred AS missing_rows
FROM transfer_runs WHERE success AND NOT skipped AND rows_read <> rows_transferred
"""

TRANSFER_DURATION_MODEL_SQL = f"""
WITH t AS (
  SELECT table_name, CAST(rows_transferred AS DOUBLE) AS x, CAST({_MS} AS DOUBLE) AS y
  FROM transfer_runs WHERE success AND NOT skipped AND ended_at IS NOT NULL
), a AS (
  SELECT table_name, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
         avg(x) AS mx, avg(y) AS my, min(x) = max(x) AS xf, min(y) = max(y) AS yf
  FROM t GROUP BY table_name
)
SELECT table_name, CAST(n AS BIGINT) AS attempts,
       CASE WHEN n >= 2 AND NOT xf THEN cxy / vx END AS ms_per_row,
       CASE WHEN n >= 2 AND NOT xf THEN my - (cxy / vx) * mx END AS intercept_ms,
       CASE WHEN n >= 2 AND NOT xf AND NOT yf THEN cxy * cxy / (vx * vy) END AS r_squared
FROM a
"""
