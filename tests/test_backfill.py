"""Backfills by month: runs stopped at a month or within one, and what later runs read."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ferrylane.operators import partitions
from ferrylane.plans.backfill import UNDATED, backfill, backfill_report, finished_months
from ferrylane.session import scratch_database

DEC, JAN, FEB = date(2023, 12, 31), date(2024, 1, 1), date(2024, 2, 29)
ROWS = [(1, DEC), (1, DEC), (2, JAN), (3, date(2024, 1, 31)), (4, FEB), (5, None)]


@pytest.fixture
def source(spark):
    return spark.createDataFrame(ROWS, "k long, day date")


@pytest.fixture
def database(spark):
    return scratch_database(spark, "backfill")


def held(df):
    return sorted(map(tuple, df.collect()), key=str)


def breaking(source, day):
    """A source that fails when rows from ``day`` on are read in full."""
    return source.withColumn("k", F.when(F.col("day") >= day, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("k")))


def test_a_stopped_backfill_goes_on_where_it_was(spark, source, database):
    target, log = f"{database}.t", f"{database}.log"
    with pytest.raises(Exception, match="stopped"):
        backfill(breaking(source, date(2024, 1, 31)), target, "day", "job", "t", log)
    assert held(spark.table(target)) == held(source.where("day < '2024-01-01'"))
    unreadable = source.withColumn("k", F.when(F.col("day") == DEC, F.raise_error(F.lit("read again")).cast("long")).otherwise(F.col("k")))
    assert backfill(unreadable, target, "day", "job", "t", log) == 4
    assert held(spark.table(target)) == held(source)
    assert backfill(source, target, "day", "job", "t", log) == 0
    assert held(backfill_report(spark, target, "day")) == sorted([(date(2023, 12, 1), 2, 1), (JAN, 2, 2), (date(2024, 2, 1), 1, 2), (None, 1, 2)], key=str)
    assert held(spark.table(log).select("success", "rows_transferred")) == [(False, 0), (True, 0), (True, 4)]


@pytest.mark.parametrize("step", ["set_table_property", "_switch"])
def test_a_month_stopped_between_two_steps_stays_whole(spark, source, database, monkeypatch, step):
    target = f"{database}.t"

    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(partitions, step, fail)
        backfill(source, target, "day", "job", "t")
    assert spark.table(target).count() == 0
    backfill(source, target, "day", "job", "t")
    assert held(spark.table(target)) == held(source)
    assert set(finished_months(spark, target)) == {"2023-12", "2024-01", "2024-02", UNDATED}


def test_an_empty_source_leaves_an_empty_target(spark, source, database):
    assert backfill(source.where("false"), f"{database}.t", "day", "job", "t") == 0
    assert spark.table(f"{database}.t").count() == 0
