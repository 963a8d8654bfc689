"""Loading the whole history of a table month by month, so that a stopped run can be resumed.

Each month becomes one replacement of partitions (:mod:`ferrylane.operators.partitions`),
and the same replacement notes the month as finished among the target's properties. So a
month is either complete and noted, or absent: a run that stops while it writes leaves
nothing half done, and the next one reads only the months that are left.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrylane.operators.catalog import set_table_property, table_properties
from ferrylane.operators.partitions import finish_replacement
from ferrylane.operators.writes import create_empty_target, insert_into
from ferrylane.plans.transfer import audited
from ferrylane.spec import TableSpec

#: Property of the target that counts its runs, and the start of those that name the run of each month.
RUNS = "ferrylane.backfill.runs"
FINISHED = "ferrylane.backfill.month:"
#: Stands for the month of rows that have no date.
UNDATED = "none"


def in_month(column: str, month: str) -> Column:
    """Whether the date is in the month, such as ``2024-01``; a plain range, which scans can use."""
    if month == UNDATED:
        return F.col(column).isNull()
    first = date.fromisoformat(f"{month}-01")
    following = date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return F.col(column).isNotNull() & (F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(following))


def finished_months(spark: SparkSession, target: str) -> dict[str, int]:
    """The finished months of a target and the number of the run that loaded each."""
    properties = table_properties(spark, target)
    return {k.removeprefix(FINISHED): int(v) for k, v in properties.items() if k.startswith(FINISHED)}


def backfill(source: DataFrame, target: str, date_column: str, job_id: str, source_name: str, audit_table: str | None = None) -> int:
    """Load the months of ``source`` that ``target`` lacks, oldest first, rows without a date last; returns the rows moved.

    The target is partitioned by ``date_column`` and created by the first run. Rows that
    reach a month after it was finished stay behind. With ``audit_table`` each run leaves
    one row there; that of a failed run counts no rows, though its finished months stay.
    """
    spark = source.sparkSession
    spec = TableSpec(source_name, target, tuple(source.columns), partition_by=(date_column,))
    with audited(spark, job_id, spec, audit_table) as attempt:
        create_empty_target(source, target, [date_column])
        finish_replacement(spark, target)
        done = finished_months(spark, target)
        left = source
        for month in done:
            left = left.where(~in_month(date_column, month))
        name = F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit(UNDATED))
        months = sorted(r[0] for r in left.select(name).distinct().collect())  # digits sort before letters
        if months:
            run = int(table_properties(spark, target).get(RUNS, 0)) + 1
            set_table_property(spark, target, RUNS, str(run))
        for month in months:
            insert_into(source.where(in_month(date_column, month)), target, overwrite=True, properties={FINISHED + month: str(run)})
            attempt.rows_read += spark.table(target).where(in_month(date_column, month)).count()  # reads file footers only
        attempt.rows_transferred = attempt.rows_read
    return attempt.rows_transferred


def backfill_report(spark: SparkSession, target: str, date_column: str) -> DataFrame:
    """``month, row_count, loaded_by_run`` for each finished month: its first day, null for rows without a date."""
    runs = [(None if m == UNDATED else date.fromisoformat(f"{m}-01"), run) for m, run in finished_months(spark, target).items()]
    known = spark.createDataFrame(runs, "known date, loaded_by_run int")
    month = F.trunc(date_column, "month").alias("month")
    counts = spark.table(target).groupBy(month).agg(F.count("*").alias("row_count"))
    return counts.join(known, F.col("month").eqNullSafe(F.col("known"))).select("month", "row_count", "loaded_by_run")
