"""The audit log: one row per transfer attempt, and the reports read from it.

The audit table is an unpartitioned Parquet catalog table with twelve columns
(:data:`AUDIT_SCHEMA`). :func:`audit_init` creates it if absent and never touches
existing rows; :func:`audit_append` adds rows and is best effort, so a failed
audit write is reported, not raised. History lookups use Column expressions
(never SQL text spliced with values), so any table or job name works, quotes
included. Ties in time order are broken by the remaining columns.
"""

from __future__ import annotations

import getpass
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from ferrylane.functions.columns import elapsed_ms, first_line_message, utc_date, utc_midnight
from ferrylane.operators.catalog import quote_table, split_table
from ferrylane.operators.ordering import broadcast_if_small, ordered_positions, top_k_positions
from ferrylane.operators.writes import insert_into, replace_table
from ferrylane.session import read_table, scratch_database

log = logging.getLogger(__name__)

AUDIT_LOG = "transfer_audit_log"

AUDIT_SCHEMA = StructType(
    [
        StructField("job_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("transfer_timestamp", TimestampType(), False),
        StructField("source_cluster", StringType(), True),
        StructField("target_cluster", StringType(), True),
        StructField("rows_transferred", LongType(), False),
        StructField("duration_ms", LongType(), False),
        StructField("success", BooleanType(), False),
        StructField("error_message", StringType(), True),
        StructField("executed_by", StringType(), True),
        StructField("filter_applied", StringType(), True),
        StructField("columns_selected", StringType(), True),
    ]
)
AUDIT_COLUMNS = tuple(AUDIT_SCHEMA.fieldNames())

# Default reporting window of the per-table statistics, in days.
DEFAULT_STATS_DAYS = 30


def audit_init(spark: SparkSession, table: str) -> None:
    """Create the audit database and table if absent; existing history is kept."""
    db, _ = split_table(table)
    if db:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in AUDIT_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({cols}) USING parquet")


def audit_rows(
    results: DataFrame,
    specs: DataFrame | None = None,
    logged_at: Column | None = None,
    executed_by: str | None = None,
) -> DataFrame:
    """Audit rows for finished attempts of a results DataFrame.

    ``results`` has ``job_id, seq, table_name, success, rows_transferred,
    started_at, ended_at, error_message``. ``specs`` (optional) supplies per
    ``(job_id, seq)`` the ``source_endpoint``, ``target_endpoint``,
    ``filter_condition`` and ``columns`` of the spec, recorded as endpoint names,
    the filter (null if blank) and the comma-joined column list (null if empty).
    A failed attempt records 0 rows. ``logged_at`` defaults to the later of the
    current instant and the attempt's end.
    """
    done = results.where(F.col("ended_at").isNotNull())
    if specs is not None:
        spec_cols = specs.select(
            "job_id",
            "seq",
            F.col("source_endpoint").alias("_src"),
            F.col("target_endpoint").alias("_tgt"),
            F.when(F.trim("filter_condition") != F.lit(""), F.col("filter_condition")).alias("_filter"),
            F.when(F.size("columns") > 0, F.array_join("columns", ",")).alias("_cols"),
        )
        done = done.join(spec_cols, ["job_id", "seq"], "left")
    else:
        done = done.select(
            "*",
            F.lit(None).cast("string").alias("_src"),
            F.lit(None).cast("string").alias("_tgt"),
            F.lit(None).cast("string").alias("_filter"),
            F.lit(None).cast("string").alias("_cols"),
        )
    ts = logged_at if logged_at is not None else F.greatest(F.current_timestamp(), F.col("ended_at"))
    user = executed_by if executed_by is not None else _os_user()
    return done.select(
        F.col("job_id").cast("string"),
        F.col("table_name").cast("string"),
        ts.alias("transfer_timestamp"),
        F.col("_src").alias("source_cluster"),
        F.col("_tgt").alias("target_cluster"),
        F.when(F.col("success"), F.col("rows_transferred")).otherwise(F.lit(0)).cast("bigint").alias("rows_transferred"),
        elapsed_ms("started_at", "ended_at").cast("bigint").alias("duration_ms"),
        F.col("success").cast("boolean"),
        F.col("error_message").cast("string"),
        F.lit(user).cast("string").alias("executed_by"),
        F.col("_filter").alias("filter_applied"),
        F.col("_cols").alias("columns_selected"),
    )


def _os_user() -> str | None:
    try:
        return getpass.getuser()
    except Exception:
        return None


def audit_append(rows: DataFrame, table: str) -> bool:
    """Append audit rows by name; returns False instead of raising when the write fails."""
    try:
        insert_into(rows.select(*AUDIT_COLUMNS), table)
        return True
    except Exception:
        log.exception("audit rows could not be written to %s", table)
        return False


def read_audit(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table).select(*AUDIT_COLUMNS)


# History lookups ----------------------------------------------------------------------


def _newest_first() -> list[Column]:
    rest = [F.col(c).asc_nulls_first() for c in AUDIT_COLUMNS if c != "transfer_timestamp"]
    return [F.col("transfer_timestamp").desc_nulls_last(), *rest]


def table_history(audit: DataFrame, table_name: str, limit: int = 100) -> DataFrame:
    """The newest ``limit`` audit rows of one table, numbered from 1 (a top-k, no full sort)."""
    rows = audit.where(F.col("table_name") == F.lit(table_name))
    out = top_k_positions(rows, _newest_first(), limit)
    return out.select("position", *AUDIT_COLUMNS)


def job_history(audit: DataFrame, job_id: str) -> DataFrame:
    """Every audit row of one job, newest first, numbered from 1 across all tasks."""
    rows = audit.where(F.col("job_id") == F.lit(job_id))
    out = ordered_positions(rows, _newest_first())
    return out.select("position", *AUDIT_COLUMNS)


# Statistics -----------------------------------------------------------------------------


def transfer_stats(audit: DataFrame, as_of: date | str | None = None, days: int = DEFAULT_STATS_DAYS) -> DataFrame:
    """Per table since midnight UTC ``days`` before ``as_of`` (default today): attempts,
    rows, mean duration (failures included), successes and failures; busiest first."""
    day = as_of if as_of is not None else date.today()
    since = utc_midnight(day, days)
    recent = audit.where(F.col("transfer_timestamp") >= F.lit(since))
    return (
        recent.groupBy("table_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transfer_count"),
            F.sum("rows_transferred").cast("bigint").alias("total_rows"),
            F.avg("duration_ms").alias("avg_duration_ms"),
            F.count_if(F.col("success")).cast("bigint").alias("success_count"),
            F.count_if(~F.col("success")).cast("bigint").alias("failure_count"),
        )
        .orderBy(F.col("transfer_count").desc(), F.col("table_name").asc())
    )


def daily_transfer_volume(audit: DataFrame) -> DataFrame:
    """Per UTC calendar day and table: attempts, successes and rows moved."""
    return audit.groupBy(utc_date("transfer_timestamp").alias("transfer_date"), "table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("success")).cast("bigint").alias("successes"),
        F.sum("rows_transferred").cast("bigint").alias("rows_transferred"),
    )


def table_success_rate(audit: DataFrame) -> DataFrame:
    """Per table: attempts, successes and their ratio."""
    agg = audit.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("success")).cast("bigint").alias("successes"),
    )
    return agg.withColumn("success_rate", F.col("successes").cast("double") / F.col("attempts").cast("double"))


def slowest_transfers(audit: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` slowest successful transfers, ranked from 1."""
    order = [
        F.col("duration_ms").desc_nulls_last(),
        F.col("transfer_timestamp").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in AUDIT_COLUMNS if c not in ("duration_ms", "transfer_timestamp")],
    ]
    top = top_k_positions(audit.where(F.col("success")), order, k, position="rank")
    return top.select("rank", "job_id", "table_name", "transfer_timestamp", "duration_ms", "rows_transferred")


def failing_streaks(audit: DataFrame) -> DataFrame:
    """Per table: failed attempts after its last success (all failures if it never succeeded).

    The per-table last success is a small aggregate joined back to the log
    (broadcast after a size check), so the log is never shuffled by table,
    whose sizes can be very uneven.
    """
    last = audit.groupBy("table_name").agg(
        F.max(F.when(F.col("success"), F.col("transfer_timestamp"))).alias("last_success_at")
    )
    last = broadcast_if_small(last)
    fails = (
        audit.where(~F.col("success"))
        .join(last, "table_name")
        .where(F.col("last_success_at").isNull() | (F.col("transfer_timestamp") > F.col("last_success_at")))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("failing_streak"))
    )
    return last.join(fails, "table_name", "left").select(
        "table_name", F.coalesce("failing_streak", F.lit(0)).cast("bigint").alias("failing_streak"), "last_success_at"
    )


def stale_tables(audit: DataFrame, as_of: date | str | None = None, days: int = 7) -> DataFrame:
    """Job and table pairs whose last success is missing or before midnight UTC ``days`` before ``as_of``."""
    cutoff = utc_midnight(as_of if as_of is not None else date.today(), days)
    last = audit.groupBy("job_id", "table_name").agg(
        F.max(F.when(F.col("success"), F.col("transfer_timestamp"))).alias("last_success_at")
    )
    return last.where(F.col("last_success_at").isNull() | (F.col("last_success_at") < F.lit(cutoff)))


def error_message_breakdown(audit: DataFrame) -> DataFrame:
    """Failed attempts grouped by first message line, trimmed and lower-cased."""
    return (
        audit.where(~F.col("success"))
        .groupBy(first_line_message("error_message").alias("message"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("failures"),
            F.count_distinct("table_name").cast("bigint").alias("tables"),
        )
    )


def executed_by_activity(audit: DataFrame) -> DataFrame:
    """Per user (trimmed, case kept; null is its own group): attempts, rows, first and last activity."""
    return audit.groupBy(F.trim("executed_by").alias("executed_by")).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.sum("rows_transferred").cast("bigint").alias("rows_transferred"),
        F.min("transfer_timestamp").alias("first_at"),
        F.max("transfer_timestamp").alias("last_at"),
    )


def duration_percentiles(audit: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per table, approximate median and 95th percentile of successful durations.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the group), so one very busy table costs no more memory than any other.
    """
    agg = audit.where(F.col("success")).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.percentile_approx("duration_ms", [0.5, 0.95], accuracy).alias("p"),
    )
    return agg.select(
        "table_name",
        "attempts",
        F.col("p")[0].cast("bigint").alias("p50_ms"),
        F.col("p")[1].cast("bigint").alias("p95_ms"),
    )


def duplicate_audit_rows(audit: DataFrame) -> DataFrame:
    """Audit rows logged more than once (all twelve columns equal), with their copy count."""
    return (
        audit.groupBy(*AUDIT_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def row_count_anomalies(audit: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Successful transfers whose row count lies more than ``threshold`` population
    standard deviations from their table's mean."""
    ok = audit.where(F.col("success"))
    stats = ok.groupBy("table_name").agg(
        F.avg("rows_transferred").alias("mean"), F.stddev_pop("rows_transferred").alias("sd")
    )
    stats = broadcast_if_small(stats.where(F.col("sd") > 0))
    z = (F.col("rows_transferred") - F.col("mean")) / F.col("sd")
    return (
        ok.join(stats, "table_name")
        .select("job_id", "table_name", "transfer_timestamp", "rows_transferred", z.alias("z_score"))
        .where(F.abs("z_score") > F.lit(threshold))
    )


def audit_run_reconciliation(runs: DataFrame, audit: DataFrame) -> DataFrame:
    """Finished attempts that left no matching audit row.

    A match has equal job, table, outcome, rows and duration, and a logging time
    from 1 second before to 15 minutes after the attempt's end. The equality keys
    drive a shuffle join and the time window is a join condition on each key.
    """
    done = runs.where(F.col("ended_at").isNotNull()).select(
        "attempt_id",
        "job_run_id",
        "job_id",
        "table_name",
        "ended_at",
        "success",
        "rows_transferred",
        elapsed_ms("started_at", "ended_at").alias("duration_ms"),
    )
    a = audit.select(
        F.col("job_id").alias("a_job"),
        F.col("table_name").alias("a_table"),
        F.col("success").alias("a_success"),
        F.col("rows_transferred").alias("a_rows"),
        F.col("duration_ms").alias("a_ms"),
        F.col("transfer_timestamp").alias("a_ts"),
    )
    cond = (
        (F.col("job_id") == F.col("a_job"))
        & (F.col("table_name") == F.col("a_table"))
        & (F.col("success") == F.col("a_success"))
        & (F.col("rows_transferred") == F.col("a_rows"))
        & (F.col("duration_ms") == F.col("a_ms"))
        & (F.col("a_ts") >= F.col("ended_at") - F.expr("INTERVAL 1 SECOND"))
        & (F.col("a_ts") <= F.col("ended_at") + F.expr("INTERVAL 15 MINUTES"))
    )
    return done.join(a, cond, "left_anti").select("attempt_id", "job_run_id", "job_id", "table_name", "ended_at")


def repair_audit(spark: SparkSession, table: str, runs: DataFrame, specs: DataFrame) -> None:
    """Add a row for every finished attempt of ``runs`` that left none, and drop repeated rows.

    Added rows are logged at the attempt's end, by an unknown user. The repaired log is
    written beside the old one and then takes its place. A second repair changes nothing.
    """
    log_rows = spark.table(table)
    lost = runs.join(audit_run_reconciliation(runs, log_rows).select("attempt_id"), "attempt_id", "left_semi")
    added = audit_rows(lost, specs, F.col("ended_at")).withColumn("executed_by", F.lit(None).cast("string"))
    replace_table(log_rows.unionByName(added).distinct(), table)


# Entry points over a folder of tables -------------------------------------------------

# Reporting date of the stored history's entry points (the day after it ends).
HISTORY_AS_OF = "2024-07-01"


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, AUDIT_LOG)


def transfer_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_stats(_audit(spark, folder), HISTORY_AS_OF, 30)


def table_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return table_history(_audit(spark, folder), "customer_transactions", 100)


def job_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return job_history(_audit(spark, folder), "ledger-copy")


def daily_transfer_volume_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_transfer_volume(_audit(spark, folder))


def table_success_rate_at(spark: SparkSession, folder: str) -> DataFrame:
    return table_success_rate(_audit(spark, folder))


def slowest_transfers_at(spark: SparkSession, folder: str) -> DataFrame:
    return slowest_transfers(_audit(spark, folder), 20)


def failing_streaks_at(spark: SparkSession, folder: str) -> DataFrame:
    return failing_streaks(_audit(spark, folder))


def stale_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    return stale_tables(_audit(spark, folder), HISTORY_AS_OF, 7)


def error_message_breakdown_at(spark: SparkSession, folder: str) -> DataFrame:
    return error_message_breakdown(_audit(spark, folder))


def executed_by_activity_at(spark: SparkSession, folder: str) -> DataFrame:
    return executed_by_activity(_audit(spark, folder))


def duration_percentiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return duration_percentiles(_audit(spark, folder))


def duplicate_audit_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_audit_rows(_audit(spark, folder))


def row_count_anomalies_at(spark: SparkSession, folder: str) -> DataFrame:
    return row_count_anomalies(_audit(spark, folder))


def audit_append_at(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows for every finished run attempt, appended to a new audit table and read back."""
    table = f"{scratch_database(spark, 'audit')}.{AUDIT_LOG}"
    audit_init(spark, table)
    rows = audit_rows(read_table(spark, folder, "transfer_runs"), read_table(spark, folder, "transfer_specs"))
    if not audit_append(rows, table):
        raise RuntimeError(f"audit rows could not be appended to {table}")
    return read_audit(spark, table)


def audit_run_reconciliation_at(spark: SparkSession, folder: str) -> DataFrame:
    return audit_run_reconciliation(read_table(spark, folder, "transfer_runs"), _audit(spark, folder))


# Reference SQL (DuckDB) ------------------------------------------------------------------

TRANSFER_STATS_SQL = """
SELECT table_name, CAST(count(*) AS BIGINT) AS transfer_count,
       CAST(sum(rows_transferred) AS BIGINT) AS total_rows, avg(duration_ms) AS avg_duration_ms,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS success_count,
       CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failure_count
FROM transfer_audit_log
WHERE transfer_timestamp >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
GROUP BY table_name
"""

_HISTORY_ORDER = """transfer_timestamp DESC, job_id ASC NULLS FIRST, table_name ASC NULLS FIRST,
       source_cluster ASC NULLS FIRST, target_cluster ASC NULLS FIRST, rows_transferred ASC NULLS FIRST,
       duration_ms ASC NULLS FIRST, success ASC NULLS FIRST, error_message ASC NULLS FIRST,
       executed_by ASC NULLS FIRST, filter_applied ASC NULLS FIRST, columns_selected ASC NULLS FIRST"""

TABLE_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {_HISTORY_ORDER}) AS INTEGER) AS position, *
  FROM transfer_audit_log WHERE table_name = 'customer_transactions'
) WHERE position <= 100
"""

JOB_HISTORY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_HISTORY_ORDER}) AS INTEGER) AS position, *
FROM transfer_audit_log WHERE job_id = 'ledger-copy'
"""

DAILY_TRANSFER_VOLUME_SQL = """
SELECT CAST(timezone('UTC', transfer_timestamp) AS DATE) AS transfer_date, table_name,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes,
       CAST(sum(rows_transferred) AS BIGINT) AS rows_transferred
FROM transfer_audit_log GROUP BY 1, 2
"""

TABLE_SUCCESS_RATE_SQL = """
SELECT table_name, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE success) AS BIGINT) AS successes,
       count(*) FILTER (WHERE success) / count(*) AS success_rate
FROM transfer_audit_log GROUP BY table_name
"""

SLOWEST_TRANSFERS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY duration_ms DESC, transfer_timestamp DESC, job_id ASC NULLS FIRST,
       table_name ASC NULLS FIRST, source_cluster ASC NULLS FIRST, target_cluster ASC NULLS FIRST,
       rows_transferred ASC NULLS FIRST, success ASC NULLS FIRST, error_message ASC NULLS FIRST,
       executed_by ASC NULLS FIRST, filter_applied ASC NULLS FIRST, columns_selected ASC NULLS FIRST) AS INTEGER) AS rank,
       job_id, table_name, transfer_timestamp, duration_ms, rows_transferred
  FROM transfer_audit_log WHERE success
) WHERE rank <= 20
"""

FAILING_STREAKS_SQL = """
WITH last AS (
  SELECT table_name, max(transfer_timestamp) FILTER (WHERE success) AS last_success_at
  FROM transfer_audit_log GROUP BY table_name
)
SELECT l.table_name,
       CAST((SELECT count(*) FROM transfer_audit_log a WHERE a.table_name = l.table_name AND NOT a.success
             AND (l.last_success_at IS NULL OR a.transfer_timestamp > l.last_success_at)) AS BIGINT) AS failing_streak,
       l.last_success_at
FROM last l
"""

STALE_TABLES_SQL = """
SELECT * FROM (
  SELECT job_id, table_name, max(transfer_timestamp) FILTER (WHERE success) AS last_success_at
  FROM transfer_audit_log GROUP BY job_id, table_name
) WHERE last_success_at IS NULL OR last_success_at < TIMESTAMPTZ '2024-06-24 00:00:00+00'
"""

ERROR_MESSAGE_BREAKDOWN_SQL = """
WITH f AS (
  SELECT table_name, lower(trim(regexp_extract(error_message, '^([^\\r\\n]*)', 1))) AS m
  FROM transfer_audit_log WHERE NOT success
)
SELECT CASE WHEN m IS NULL OR m = '' THEN 'unknown error' ELSE m END AS message,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT table_name) AS BIGINT) AS tables
FROM f GROUP BY 1
"""

EXECUTED_BY_ACTIVITY_SQL = """
SELECT trim(executed_by) AS executed_by, CAST(count(*) AS BIGINT) AS attempts,
       CAST(sum(rows_transferred) AS BIGINT) AS rows_transferred,
       min(transfer_timestamp) AS first_at, max(transfer_timestamp) AS last_at
FROM transfer_audit_log GROUP BY 1
"""

DURATION_PERCENTILES_SQL = """
WITH r AS (
  SELECT table_name, duration_ms,
         row_number() OVER (PARTITION BY table_name ORDER BY duration_ms) AS rk,
         count(*) OVER (PARTITION BY table_name) AS n
  FROM transfer_audit_log WHERE success
)
SELECT table_name, CAST(any_value(n) AS BIGINT) AS attempts,
       CAST(max(duration_ms) FILTER (WHERE rk = ceil(0.5 * n)) AS BIGINT) AS p50_ms,
       CAST(max(duration_ms) FILTER (WHERE rk = ceil(0.95 * n)) AS BIGINT) AS p95_ms
FROM r GROUP BY table_name
"""

DUPLICATE_AUDIT_ROWS_SQL = """
SELECT job_id, table_name, transfer_timestamp, source_cluster, target_cluster, rows_transferred, duration_ms,
       success, error_message, executed_by, filter_applied, columns_selected, CAST(count(*) AS BIGINT) AS copies
FROM transfer_audit_log
GROUP BY ALL HAVING count(*) >= 2
"""

ROW_COUNT_ANOMALIES_SQL = """
WITH ok AS (SELECT * FROM transfer_audit_log WHERE success),
s AS (SELECT table_name, avg(rows_transferred) AS m, stddev_pop(rows_transferred) AS sd FROM ok GROUP BY table_name)
SELECT ok.job_id, ok.table_name, ok.transfer_timestamp, ok.rows_transferred,
       (ok.rows_transferred - s.m) / s.sd AS z_score
FROM ok JOIN s USING (table_name)
WHERE s.sd > 0 AND abs((ok.rows_transferred - s.m) / s.sd) > 3
"""

AUDIT_RUN_RECONCILIATION_SQL = """
SELECT r.attempt_id, r.job_run_id, r.job_id, r.table_name, r.ended_at
FROM transfer_runs r
WHERE r.ended_at IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM transfer_audit_log a
  WHERE a.job_id = r.job_id AND a.table_name = r.table_name AND a.success = r.success
    AND a.rows_transferred = r.rows_transferred
    AND a.duration_ms = (epoch_us(r.ended_at) - epoch_us(r.started_at)) // 1000
    AND a.transfer_timestamp BETWEEN r.ended_at - INTERVAL 1 SECOND AND r.ended_at + INTERVAL 15 MINUTE
)
"""
